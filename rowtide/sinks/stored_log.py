"""A change log stored as Parquet, partitioned by version bucket so range reads scan only the relevant partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import LongType, StringType, StructType

from rowtide.files import HadoopDirectory
from rowtide.functions.columns import floor_div, empty_dataframe
from rowtide.model import ALL_HISTORY, SEQ, VERSION, ChangeLog, require_retained
from rowtide.scaling.sizing import prefilter_by_keys

VERSION_BUCKET = "version_bucket"
DEFAULT_BUCKET_VERSIONS = 10_000_000

_ORIGIN = "_origin"
_METADATA_FILE = "_log.json"


class StoredLog:
    """A persisted change log, partitioned by VERSION_BUCKET, that tracks its minimum valid start version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        metadata = self.folder.read_note(_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(f"there is no stored log at {path}")
        self.schema = StructType.fromJson(metadata["schema"])
        self.bucket_versions = metadata["bucket_versions"]
        self.min_valid_version = metadata["min_valid_version"]

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return HadoopDirectory(spark, path).holds(_METADATA_FILE)

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_versions: int = DEFAULT_BUCKET_VERSIONS,
        min_valid_version: int | None = None,
    ) -> StoredLog:
        directory = HadoopDirectory(spark, path)
        if not directory.holds(_METADATA_FILE):
            settings = {
                "bucket_versions": bucket_versions,
                "min_valid_version": min_valid_version,
            }
            directory.write_note(
                _METADATA_FILE, {"schema": schema.jsonValue(), **settings}
            )
        return cls(spark, path)

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        min_valid_version: int | None = None,
        bucket_versions: int = DEFAULT_BUCKET_VERSIONS,
        regroup: bool = True,
    ) -> StoredLog:
        """Atomically write `rows` and the metadata file to a new directory.

        Disable `regroup` to skip the shuffle when the rows are already clustered by version.
        """
        spark = rows.sparkSession
        target_dir = HadoopDirectory(rows.sparkSession, path)
        if target_dir.exists():
            raise FileExistsError(path)
        bucketed = rows.withColumn(
            VERSION_BUCKET, floor_div(col(VERSION), bucket_versions)
        )
        with target_dir.parent.temporary() as temp_dir:
            staging_dir = temp_dir / "log"
            _partitioned_writer(bucketed, regroup).parquet(staging_dir.path)
            cls.open_or_create(
                spark, staging_dir.path, rows.schema, bucket_versions, min_valid_version
            )
            staging_dir.publish_as(target_dir)
        return cls(spark, path)

    def read(self, start: int = ALL_HISTORY) -> DataFrame:
        """Read the changes after version `start`, including VERSION_BUCKET. Raises if any have expired."""
        require_retained(start, self.min_valid_version)
        buckets = self.folder.numbers(VERSION_BUCKET)
        if start < 0:
            return self._read_buckets(buckets).drop(_ORIGIN)
        buckets_to_read = [
            bucket for bucket in buckets if bucket >= start // self.bucket_versions
        ]
        return (
            self._read_buckets(buckets_to_read)
            .filter(col(VERSION) > start)
            .drop(_ORIGIN)
        )

    def as_change_log(self, keys: str | Sequence[str]) -> ChangeLog:
        """Return a `ChangeLog` snapshot for the operators. Reads from a start version prune earlier buckets."""
        return _BucketedLog(self, keys)

    def append_new(
        self,
        changes: DataFrame,
        origin: str,
        dedup_keys: Sequence[str] = (SEQ,),
        regroup: bool = True,
    ) -> DataFrame:
        """Append the `changes` that aren't stored yet and return all rows `origin` wrote in their version range.

        Duplicates share a version, so detecting them only reads the `dedup_keys` of the affected versions,
        however late they arrive. The call is idempotent: a retry, even after a partial write, adds no
        duplicates and returns the same rows. With `regroup`, the new files are sorted by version.
        """
        dedup_keys = list(dedup_keys)
        changes = changes.withColumn(
            VERSION_BUCKET, floor_div(col(VERSION), self.bucket_versions)
        )
        buckets, min_version, max_version = changes.agg(
            collect_set(VERSION_BUCKET), F.min(VERSION), F.max(VERSION)
        ).first()
        if not buckets:
            return empty_dataframe(self.spark, self.schema)

        def read_stored_changes() -> DataFrame:
            existing_buckets = set(buckets).intersection(
                self.folder.numbers(VERSION_BUCKET)
            )
            return self._read_buckets(existing_buckets).filter(
                col(VERSION).between(min_version, max_version)
            )

        existing_keys = prefilter_by_keys(
            read_stored_changes().select(*dedup_keys), changes.select(*dedup_keys)
        )
        new_changes = changes.dropDuplicates(dedup_keys).join(
            existing_keys, dedup_keys, "left_anti"
        )
        _partitioned_writer(
            new_changes.withColumn(_ORIGIN, lit(origin)), regroup
        ).parquet(self.folder.path, mode="append")
        return (
            read_stored_changes()
            .filter(col(_ORIGIN) == origin)
            .select(*self.schema.names)
        )

    def _read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add(_ORIGIN, StringType())
            .add(VERSION_BUCKET, LongType())
        )
        paths = [f"{self.folder.path}/{VERSION_BUCKET}={bucket}" for bucket in buckets]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class _BucketedLog(ChangeLog):
    def __init__(self, stored_log: StoredLog, keys: str | Sequence[str]):
        self._bucketed = stored_log.read()
        self._bucket_versions = stored_log.bucket_versions
        super().__init__(
            self._bucketed.drop(VERSION_BUCKET), keys, stored_log.min_valid_version
        )

    def _above(self, version: int) -> DataFrame:
        partition_filter = col(VERSION_BUCKET) >= version // self._bucket_versions
        return self._bucketed.filter(partition_filter & (col(VERSION) > version)).drop(
            VERSION_BUCKET
        )


def _partitioned_writer(rows: DataFrame, regroup: bool) -> DataFrameWriter:
    if regroup:
        rows = rows.hint("rebalance", VERSION_BUCKET).sortWithinPartitions(
            VERSION_BUCKET, VERSION, SEQ
        )
    return rows.write.partitionBy(VERSION_BUCKET)
