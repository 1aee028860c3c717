"""Streaming metrics for change logs, each maintained in a KeyedTable.

These jobs count changes, so they must detect duplicates however late they arrive. Keeping every change in
streaming state would not scale. Instead, each job appends the few columns it needs to a StoredLog in its
checkpoint directory, which deduplicates each batch against the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.clock import micros_between
from rowtide.functions.columns import union_all
from rowtide.model import (
    COMMITTED_AT,
    DELETE,
    INSERT,
    LANDED_AT,
    OP,
    SEQ,
    TABLE_NAME,
    UPDATE,
    VERSION,
    WRITER,
    ChangeLog,
)
from rowtide.operators.views import merge_increments
from rowtide.sinks.stored_log import StoredLog
from rowtide.sinks.tables import REMOVE, KeyedTable
from rowtide.streaming.runner import ORIGIN, start_foreach_batch
from rowtide.workspace import materialize

_OPERATION_COUNTS = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
_FIRST = "first_landed_at"
_LAST = "last_landed_at"


def start_change_rates(
    logs: Mapping[str, ChangeLog],
    path: str,
    checkpoint: str,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Count inserts, updates and deletes by table (as named in `logs`) and ingestion hour."""
    changes = _union_changes(logs, OP, LANDED_AT)

    def count_by_hour(df: DataFrame) -> DataFrame:
        windowed_df = df.withColumn("hour_start", window(LANDED_AT, "1 hour")["start"])
        counts = [
            count_if(col(OP) == op).alias(name)
            for name, op in _OPERATION_COUNTS.items()
        ]
        return windowed_df.groupBy(TABLE_NAME, "hour_start").agg(*counts)

    rates = KeyedTable(changes.sparkSession, path).create_if_missing(
        count_by_hour(changes).schema, [TABLE_NAME, "hour_start"]
    )
    deduplicate = _make_batch_deduplicator(changes, [SEQ, TABLE_NAME], checkpoint)

    def process_batch(batch_df: DataFrame, origin: str) -> None:
        if rates.notes.get(ORIGIN) != origin:
            merge_increments(
                rates,
                count_by_hour(deduplicate(batch_df, origin)),
                dict.fromkeys(_OPERATION_COUNTS, F.sum),
                origin=origin,
            )

    return start_foreach_batch(changes, process_batch, checkpoint, poll_every)


def start_transactions(
    logs: Mapping[str, ChangeLog],
    commits: DataFrame,
    path: str,
    checkpoint: str,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Track each version's commit record, last ingestion time, and change counts in columns named after the logs.

    Commits and changes are merged into the same row regardless of arrival order, which a stream-stream
    join could do only within a watermark. Read the table with `read_transactions`.
    """
    changes = _union_changes(logs, LANDED_AT)
    events = union_all([changes, commits.select(VERSION, COMMITTED_AT, WRITER)])

    def aggregate_by_version(df: DataFrame) -> DataFrame:
        return df.groupBy(VERSION).agg(
            *[count_if(col(TABLE_NAME) == name).alias(name) for name in logs],
            F.max(COMMITTED_AT).alias(COMMITTED_AT),
            F.max(WRITER).alias(WRITER),
            F.max(LANDED_AT).alias(_LAST),
        )

    merge_functions = dict.fromkeys(logs, F.sum) | dict.fromkeys(
        [COMMITTED_AT, WRITER, _LAST], F.max
    )
    transactions = KeyedTable(events.sparkSession, path).create_if_missing(
        aggregate_by_version(events).schema, [VERSION]
    )
    deduplicate = _make_batch_deduplicator(changes, [SEQ, TABLE_NAME], checkpoint)
    is_change = col(TABLE_NAME).isNotNull()

    def process_batch(batch_df: DataFrame, origin: str) -> None:
        if transactions.notes.get(ORIGIN) != origin:
            new_changes = deduplicate(
                batch_df.filter(is_change).select(*changes.columns), origin
            )
            merge_increments(
                transactions,
                aggregate_by_version(
                    union_all([new_changes, batch_df.filter(~is_change)])
                ),
                merge_functions,
                origin=origin,
            )

    return start_foreach_batch(events, process_batch, checkpoint, poll_every)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the versions from `start_transactions` that have changes, adding the lag from commit to last ingestion."""
    ingested_df = KeyedTable(spark, path).read().filter(col(_LAST).isNotNull())
    return ingested_df.withColumn(
        "lag_micros", micros_between(col(COMMITTED_AT), col(_LAST))
    )


def start_bursts(
    log: ChangeLog,
    gap: timedelta,
    path: str,
    checkpoint: str,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Sessionize changes into one row per key and burst: a run of changes ingested at most `gap` apart.

    A late change may extend a burst or merge two bursts. Read the table with `read_bursts`.
    """
    changes = log.rows.select(SEQ, VERSION, OP, *log.keys, LANDED_AT)

    def build_partial_bursts(df: DataFrame) -> DataFrame:
        """Pre-aggregate changes by key and tumbling window of length `gap`.

        A key's changes within one window always belong to the same burst, so even a hot key yields one row per window.
        """
        time_window = window(
            LANDED_AT, f"{gap // timedelta(microseconds=1)} microseconds"
        )
        return (
            df.withColumn("_cell", time_window["start"])
            .groupBy(*log.keys, "_cell")
            .agg(
                F.min(LANDED_AT).alias(_FIRST),
                F.max(LANDED_AT).alias(_LAST),
                count("*").alias("changes"),
                F.max(struct(VERSION, SEQ, OP)).alias("_newest"),
            )
            .drop("_cell")
        )

    bursts = KeyedTable(changes.sparkSession, path).create_if_missing(
        build_partial_bursts(changes).schema, [*log.keys, _FIRST]
    )
    deduplicate = _make_batch_deduplicator(changes, [SEQ], checkpoint)

    def process_batch(batch_df: DataFrame, origin: str) -> None:
        if bursts.notes.get(ORIGIN) != origin:
            incoming_df = materialize(
                build_partial_bursts(deduplicate(batch_df, origin))
            )
            is_merge_candidate = (
                col(_LAST) >= incoming_df.select(F.min(_FIRST) - lit(gap)).scalar()
            )
            existing_df = bursts.read(
                matching=incoming_df.select(*log.keys).distinct()
            ).filter(is_merge_candidate)
            bursts.apply(
                _build_burst_edits(existing_df, incoming_df, log.keys, gap),
                origin=origin,
            )

    return start_foreach_batch(changes, process_batch, checkpoint, poll_every)


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `start_bursts`, with the version and operation of each burst's latest change."""
    latest_change = col("_newest")
    bursts = KeyedTable(spark, path).read()
    return bursts.withColumns(
        {"last_version": latest_change[VERSION], "last_op": latest_change[OP]}
    ).drop("_newest")


def _build_burst_edits(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Build upserts for bursts with new changes, and deletes for stored bursts that now start earlier."""
    window_spec = Window.partitionBy(*keys).orderBy(_FIRST, "_new")
    previous_end = F.max(_LAST).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = (
        union_all(
            [
                existing_df.withColumn("_new", lit(False)),
                incoming_df.withColumn("_new", lit(True)),
            ]
        )
        .withColumn(
            "_opens",
            when(
                previous_end.isNull() | (col(_FIRST) > previous_end + lit(gap)),
                col(_FIRST),
            ),
        )
        .withColumn("_burst", F.max("_opens").over(window_spec))
    )
    # Every interval contributes to its burst. A stored one whose start changed also emits a delete for its old start.
    start_changed = col(_FIRST) != col("_burst")
    start_times = when(start_changed & ~col("_new"), array("_burst", _FIRST)).otherwise(
        array("_burst")
    )
    return (
        intervals_df.withColumn(_FIRST, explode(start_times))
        .groupBy(*keys, _FIRST, start_changed.alias(REMOVE))
        .agg(
            F.sum("changes").alias("changes"),
            *[F.max(name).alias(name) for name in (_LAST, "_newest", "_new")],
        )
        .filter(col("_new") | col(REMOVE))
        .select(*existing_df.columns, REMOVE)
    )


def _union_changes(logs: Mapping[str, ChangeLog], *columns: str) -> DataFrame:
    return union_all(
        log.rows.select(lit(name).alias(TABLE_NAME), SEQ, VERSION, *columns)
        for name, log in logs.items()
    )


def _make_batch_deduplicator(
    changes: DataFrame, dedup_keys: Sequence[str], checkpoint: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that takes a micro-batch of `changes` and its origin, and drops rows seen in other batches."""
    seen_log = StoredLog.open_or_create(
        changes.sparkSession, f"{checkpoint}/seen", changes.schema
    )
    return lambda batch_df, origin: seen_log.append_new(
        batch_df, origin, dedup_keys, regroup=False
    )
