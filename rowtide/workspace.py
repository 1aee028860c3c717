"""Storage of intermediate results in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import HadoopDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[HadoopDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> HadoopDirectory:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
        path = sc.getCheckpointDir()
    return HadoopDirectory(spark, path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).path}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables `materialize` wrote inside the block. Long-running streams need this cleanup.

    DataFrames materialized inside the block are bound to `spark`. This matters in a micro-batch, whose own
    session may have adaptive query execution disabled.
    """
    with shared_folder(spark).temporary() as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads from it.

    This truncates the lineage and gives Spark accurate size statistics for planning the next join. The
    table is kept until the enclosing `scratch_scope` exits or, without one, until the application ends.
    """
    return _write_and_reload(_scratch_folder(rows.sparkSession), rows)


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `steps`, then delete the intermediate tables it materialized."""
    folder = _scratch_folder(spark)
    with scratch_scope(folder.spark):
        return _write_and_reload(folder, steps())


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` in the shared directory, preserving partitioning and row order within partitions."""
    sc = rows.sparkSession.sparkContext
    path = shared_folder(rows.sparkSession).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return rows.checkpoint()


def _scratch_folder(spark: SparkSession) -> HadoopDirectory:
    return _scratch_scope.get() or shared_folder(spark).temporary_until_exit()


def _write_and_reload(folder: HadoopDirectory, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)
