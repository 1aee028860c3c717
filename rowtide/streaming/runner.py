"""Helpers for running `foreachBatch` streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.files import HadoopDirectory
from rowtide.workspace import scratch_scope

ORIGIN = "origin"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Use RocksDB because a feed keeps state for every key of its table, which is too large for the executor heap.
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query startup so that one query can't unset the defaults that another is about to copy.
_query_start_lock = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    poll_every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, origin)` for each micro-batch.

    `origin` is the batch's idempotency key: it is stable across replays and differs between checkpoints.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = HadoopDirectory(spark, checkpoint).read_note("metadata")["id"]
        with scratch_scope(spark):
            process_batch(batch_df, f"{query_id}/{batch_id}")

    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with _query_start_lock, _temporary_defaults(spark, _stream_defaults(spark)):
        return writer.option("checkpointLocation", checkpoint).start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    if not spark.sparkContext.master.startswith("local"):
        return _ROCKSDB_SETTINGS
    # Each shuffle partition has its own state store, and Spark's default of 200 is meant for a cluster.
    return {
        **_ROCKSDB_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user hasn't configured, while a starting query clones the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
