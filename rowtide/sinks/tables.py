"""Parquet tables that a feed updates by key or by partition.

Plain Parquet can't be updated in place, so every update creates a new *revision*: a subdirectory with only
the changed data, plus metadata (`notes`) such as the last synced version. A revision is committed by
renaming it into place, which saves data and metadata atomically.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rowtide.files import HadoopDirectory
from rowtide.functions.columns import all_of, empty_dataframe
from rowtide.scaling.sizing import prefilter_by_keys, split_by_keys, prune_by_key_bounds

REMOVE = "_remove"

_REVISION = "_revision"
_REPLACED = "replaced"
_MANIFEST = "_manifest.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_EDIT_REVISIONS = 8
_MAX_EDIT_REVISIONS = 500


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.revision = max(self._revisions.numbers(_REVISION), default=-1)
        self._manifest = self._revision_folder(self.revision).read_note(_MANIFEST) or {
            "notes": {}
        }

    @property
    def exists(self) -> bool:
        return self.revision >= 0

    @property
    def notes(self) -> dict:
        """Metadata merged across all revisions; later values override earlier ones."""
        return self._manifest["notes"]

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return StructType.fromJson(self._manifest["schema"])

    @property
    def _revisions(self) -> HadoopDirectory:
        return self.folder

    def _require_new(self) -> None:
        if self.exists:
            raise FileExistsError(f"there is already a table at {self.folder.path}")

    def _revision_folder(self, revision: int) -> HadoopDirectory:
        return self._revisions / f"{_REVISION}={revision}"

    @contextmanager
    def _next_revision(self, notes: dict) -> Iterator[tuple[HadoopDirectory, dict]]:
        """Yield a staging directory and a mutable manifest, and commit both if the block succeeds."""
        manifest = {**self._manifest, "notes": {**self.notes, **notes}}
        with self.folder.temporary() as temp_dir:
            staging_dir = temp_dir / "rows"
            yield staging_dir, manifest
            staging_dir.write_note(_MANIFEST, manifest)
            staging_dir.publish_as(self._revision_folder(self.revision + 1))
        self.revision += 1
        self._manifest = manifest


class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per key: a base snapshot plus revisions of upserts and deletes.

    Null is a valid key. Write cost scales with the size of the edits, not of the table. Once the edits exceed
    the snapshot's size or span several hundred revisions, they are compacted into a new snapshot, which keeps
    read cost proportional to the table size.
    """

    @property
    def keys(self) -> list[str]:
        return self._manifest["keys"]

    def create(self, rows: DataFrame, keys: Sequence[str], **notes) -> KeyedTable:
        self._require_new()
        self._write_full_copy(rows, keys, notes)
        return self

    def create_if_missing(
        self, fields: Iterable[StructField], keys: Sequence[str]
    ) -> KeyedTable:
        """Create an empty table if none exists."""
        if not self.exists:
            with self._next_revision({}) as (_, manifest):
                schema = StructType(list(fields)).jsonValue()
                manifest.update(
                    schema=schema, keys=list(keys), base=0, base_bytes=0, edit_bytes=0
                )
        return self

    def read(
        self, matching: DataFrame | None = None, exactly: bool = True
    ) -> DataFrame:
        """Read the table at its current revision; later revisions don't affect the result.

        `matching` contains some or all key columns and restricts the result to rows that match one of its rows.
        With `exactly=False`, the filter may return false positives but avoids a shuffle on those columns.
        """
        columns = self.schema.names
        base_revision = self._manifest["base"]
        base_df = self._read_folders(
            [f"{_REVISION}={base_revision}"] if self._manifest["base_bytes"] else []
        )
        edits = self._read_folders(
            (f"{_REVISION}={n}" for n in range(base_revision + 1, self.revision + 1)),
            StructField(REMOVE, BooleanType()),
        )
        if matching is not None:
            base_df = _filter_matching_keys(base_df, matching, exactly)
            edits = _filter_matching_keys(edits, matching, exactly)
        if self.revision == base_revision:
            return base_df.select(*columns)
        candidates_df, unchanged_df = split_by_keys(base_df, edits.select(*self.keys))
        unchanged_df = unchanged_df.unionByName(
            _null_safe_filter_join(candidates_df, edits.select(*self.keys), "left_anti")
        )
        if self.revision > base_revision + 1:
            value_columns = [name for name in columns if name not in self.keys]
            latest_edit = max_by(struct(REMOVE, *value_columns), _REVISION).alias(
                "_edit"
            )
            edits = (
                edits.groupBy(*self.keys).agg(latest_edit).select(*self.keys, "_edit.*")
            )
        return unchanged_df.select(*columns).unionByName(
            edits.filter(~col(REMOVE)).select(*columns)
        )

    def apply(self, edits: DataFrame, **notes) -> None:
        """Upsert `edits` (at most one row per key), deleting the keys whose REMOVE column is true.

        Extra columns are stored in the revision for `last_edits`, but aren't part of the table schema.
        """
        actual_types = dict(edits.dtypes)
        required_types = {
            **{field.name: field.dataType.simpleString() for field in self.schema},
            REMOVE: "boolean",
        }
        if not required_types.items() <= actual_types.items():
            raise ValueError(
                f"edits to {self.folder.path} need the columns {required_types}, but have {actual_types}"
            )
        edits_exceed_base = self._manifest["edit_bytes"] > self._manifest["base_bytes"]
        if self.revision - self._manifest["base"] >= (
            _MIN_EDIT_REVISIONS if edits_exceed_base else _MAX_EDIT_REVISIONS
        ):
            self.compact()
        with self._next_revision(notes) as (staging_dir, manifest):
            edits.write.parquet(staging_dir.path)
            manifest.update(
                edit_bytes=manifest["edit_bytes"] + staging_dir.size(),
                edit_schema=edits.schema.jsonValue(),
            )

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add columns to the schema without rewriting data. Existing rows are null in the new columns."""
        with self._next_revision({}) as (_, manifest):
            manifest.update(schema=StructType([*self.schema, *fields]).jsonValue())

    def last_edits(self) -> DataFrame:
        """Read back the edits applied by the latest revision."""
        schema = StructType.fromJson(self._manifest["edit_schema"])
        return self.spark.read.schema(schema).parquet(
            self._revision_folder(self.revision).path
        )

    def compact(self) -> None:
        """Merge the edits into a new base snapshot, sorted by key to enable data skipping on key ranges."""
        self._write_full_copy(self.read().orderBy(*self.keys), self.keys, {})

    def superseded_paths(self) -> list[str]:
        """Return the directories that new reads no longer use, for the table's owner to archive or delete."""
        revisions = self.folder.numbers(_REVISION)
        return [
            self._revision_folder(n).path
            for n in revisions
            if n < self._manifest["base"]
        ]

    def _read_folders(
        self, names: Iterable[str], *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType(
            [*self.schema, *extra_fields, StructField(_REVISION, LongType())]
        )
        return _read_subfolders(self.folder, names, schema)

    def _write_full_copy(
        self, rows: DataFrame, keys: Sequence[str], notes: dict
    ) -> None:
        with self._next_revision(notes) as (staging_dir, manifest):
            rows.write.parquet(staging_dir.path)
            manifest.pop("edit_schema", None)
            manifest.update(
                schema=rows.schema.jsonValue(), keys=list(keys), base=self.revision + 1
            )
            manifest.update(base_bytes=staging_dir.size(), edit_bytes=0)


class PartitionedTable(_StoredTable):
    """A date-partitioned table with Hive-style `column=date` directories, readable by any Parquet reader.

    Overwriting some partitions leaves the others untouched. New partitions are first committed to a hidden
    revision and then swapped with the old ones. An interrupted swap is completed when the table is next opened.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists:
            self._swap_folders()

    @property
    def partition_column(self) -> str:
        return self._manifest["partition_column"]

    def create(
        self, rows: DataFrame, partition_column: str, **notes
    ) -> PartitionedTable:
        self._require_new()
        if dict(rows.dtypes)[partition_column] != "date":
            raise ValueError(f"the partition column {partition_column} must be a date")
        self._manifest.update(
            schema=rows.schema.jsonValue(), partition_column=partition_column
        )
        self.replace(rows, [], **notes)
        return self

    def read(self, partitions: Iterable[date | None] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is valid only until they are next overwritten."""
        if partitions is None:
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.folder.path)
                .select(*self.schema.names)
            )
        values = set(self.folder.partitions(self.partition_column)) & set(
            map(_format_partition_value, partitions)
        )
        names = [f"{self.partition_column}={value}" for value in sorted(values)]
        return _read_subfolders(self.folder, names, self.schema).select(
            *self.schema.names
        )

    def replace(
        self, rows: DataFrame, partitions: Iterable[date | None], **notes
    ) -> None:
        """Overwrite the partitions present in `rows`, and clear any others listed in `partitions`."""
        column = self.partition_column
        with self._next_revision(notes) as (staging_dir, manifest):
            rows.hint("rebalance", column).write.partitionBy(column).parquet(
                staging_dir.path
            )
            manifest["emptied"] = sorted(
                set(map(_format_partition_value, partitions))
                - set(staging_dir.partitions(column))
            )
        self._swap_folders()

    def superseded_paths(self) -> list[str]:
        """Return the replaced partition directories, for the table's owner to archive or delete."""
        revision_dirs = map(self._revision_folder, self._revisions.numbers(_REVISION))
        return [
            f"{directory.path}/{_REPLACED}={value}"
            for directory in revision_dirs
            for value in sorted(directory.partitions(_REPLACED))
        ]

    @property
    def _revisions(self) -> HadoopDirectory:
        return self.folder / "_revisions"

    def _swap_folders(self) -> None:
        """Swap the latest revision's pending partitions into the table directory."""
        column = self.partition_column
        revision_dir = self._revision_folder(self.revision)
        pending_partitions = revision_dir.partitions(column)
        for value in [*pending_partitions, *self._manifest["emptied"]]:
            name = f"{column}={value}"
            if self.folder.holds(name):
                self.folder.move(name, revision_dir, f"{_REPLACED}={value}")
            if value in pending_partitions:
                revision_dir.move(name, self.folder, name)


def _format_partition_value(value: date | None) -> str:
    return _NULL_PARTITION if value is None else value.isoformat()


def _read_subfolders(
    directory: HadoopDirectory, names: Iterable[str], schema: StructType
) -> DataFrame:
    paths = [f"{directory.path}/{name}" for name in names]
    if not paths:
        return empty_dataframe(directory.spark, schema)
    return (
        directory.spark.read.schema(schema)
        .option("basePath", directory.path)
        .parquet(*paths)
    )


def _filter_matching_keys(
    rows: DataFrame, keys_df: DataFrame, exactly: bool
) -> DataFrame:
    candidates_df = prefilter_by_keys(prune_by_key_bounds(rows, keys_df), keys_df)
    return (
        _null_safe_filter_join(candidates_df, keys_df, "left_semi")
        if exactly
        else candidates_df
    )


def _null_safe_filter_join(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of `keys_df`."""
    aliases = {name: f"_key{index}" for index, name in enumerate(keys_df.columns)}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return rows.join(keys_df.toDF(*aliases.values()), join_condition, how)
