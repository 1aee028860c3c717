"""Readers for change logs and other append-only tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.files import HadoopDirectory
from rowtide.functions.columns import quoted
from rowtide.model import ChangeLog
from rowtide.sinks.batch_folder import FIRST_BATCH_NO, BatchFolder
from rowtide.sinks.stored_log import StoredLog

# By default Spark skips files more than a week older than the newest one seen, which would lose changes.
_UNLIMITED_FILE_AGE = "36500d"


def read_log(
    spark: SparkSession,
    path: str,
    keys: str | Sequence[str],
    schema: StructType | str | None = None,
) -> ChangeLog:
    """Read a change log from a file or directory. For a StoredLog, include its minimum valid version."""
    if StoredLog.is_at(spark, path):
        return StoredLog(spark, path).as_change_log(keys)
    return ChangeLog(spark.read.load(path, "parquet", schema), keys)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from a single Parquet file or from the files arriving in a directory.

    If `schema` is omitted, it is inferred from the existing files and stays fixed.
    """
    schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or spark.read.parquet(path).schema
    )
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopDirectory(spark, path).is_file():
        # The file source accepts only directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path).select(*map(quoted, schema.names))


def stream_log(
    spark: SparkSession,
    path: str,
    keys: str | Sequence[str],
    schema: StructType | str | None = None,
    files_per_batch: int | None = None,
) -> ChangeLog:
    """Stream a change log from a single file or from the files arriving in a directory."""
    if not StoredLog.is_at(spark, path):
        return ChangeLog(stream_table(spark, path, schema, files_per_batch), keys)
    stored_log = StoredLog(spark, path)
    changes = stream_table(spark, path, schema or stored_log.schema, files_per_batch)
    return ChangeLog(changes, keys, stored_log.min_valid_version)


def stream_sink(spark: SparkSession, path: str) -> DataFrame:
    """Read the existing and future rows of a feed's sink as an append-mode stream.

    Use this to forward a feed to any other Spark sink; any number of consumers can read the same feed. A
    micro-batch may contain several feed batches, whose order is given by the `batch_no` column.
    """
    return stream_table(spark, path, BatchFolder(spark, path).stored_schema).drop(
        FIRST_BATCH_NO
    )
