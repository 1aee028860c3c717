"""Streaming table maintenance for change streams with late, out-of-order or duplicate events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.changes import IS_DELETE, last_row
from rowtide.functions.columns import union_all, unpack_struct
from rowtide.model import DELETE, OP, ROW_VERSION, SEQ, VERSION, ChangeLog
from rowtide.operators.history import VALID_FROM, VALID_TO
from rowtide.operators.views import TotalsSpec
from rowtide.scaling.joins import spread_join
from rowtide.scaling.windows import (
    SlicedOrdering,
    apply_to_ordered_groups,
    nearest_non_null,
)
from rowtide.sinks.stored_log import DEFAULT_BUCKET_VERSIONS, StoredLog
from rowtide.sinks.tables import REMOVE, KeyedTable
from rowtide.streaming.runner import ORIGIN, start_foreach_batch
from rowtide.workspace import materialize


def start_landing(
    changes: DataFrame,
    path: str,
    checkpoint: str,
    bucket_versions: int = DEFAULT_BUCKET_VERSIONS,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Append changes to a StoredLog, deduplicating against the log itself so no streaming state is needed."""
    stored_log = StoredLog.open_or_create(
        changes.sparkSession, path, changes.schema, bucket_versions
    )
    return start_foreach_batch(changes, stored_log.append_new, checkpoint, poll_every)


def start_replica(
    log: ChangeLog, path: str, checkpoint: str, poll_every: str | None = None
) -> StreamingQuery:
    """Maintain a KeyedTable with the latest values and ROW_VERSION of each non-deleted key.

    The streaming state holds the latest change per key, including deletes, so a late change cannot
    overwrite a newer one or restore a deleted key.
    """
    latest = col("_last")
    edits = _get_latest_rows(log.rows, log).select(
        *log.keys,
        *unpack_struct(latest, log.values),
        latest[VERSION].alias(ROW_VERSION),
        latest[IS_DELETE].alias(REMOVE),
    )
    replica = KeyedTable(edits.sparkSession, path).create_if_missing(
        edits.drop(REMOVE).schema, log.keys
    )
    # Applying a batch is idempotent, so no replay check is needed.
    return start_foreach_batch(
        edits,
        lambda batch_df, _: replica.apply(batch_df),
        checkpoint,
        poll_every,
        "update",
    )


def start_totals(
    log: ChangeLog,
    totals: TotalsSpec,
    path: str,
    checkpoint: str,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain a KeyedTable of `totals` over non-deleted rows, retracting superseded values.

    A state table in the checkpoint directory holds the latest change per key. Each batch first upserts into
    that table, recording the previous values, then applies the deltas to the totals. Each step is applied
    exactly once.
    """
    spark = log.rows.sparkSession
    latest, previous = col("_last"), col("_old")
    state_table = KeyedTable(spark, f"{checkpoint}/counted").create_if_missing(
        _get_latest_rows(log.rows, log).schema, log.keys
    )
    totals_table = KeyedTable(spark, path).create_if_missing(
        totals.of(log.rows).schema, totals.groups
    )

    def sort_key(change: Column) -> Column:
        return array(change[VERSION], change[SEQ])

    def row_unless_deleted(change: Column) -> Column:
        return when(
            ~change[IS_DELETE], struct(*log.keys, *unpack_struct(change, log.values))
        )

    def process_batch(batch_df: DataFrame, origin: str) -> None:
        if state_table.notes.get(ORIGIN) != origin:
            incoming = materialize(_get_latest_rows(batch_df, log))
            existing = state_table.read(
                matching=incoming.select(*log.keys)
            ).withColumnRenamed("_last", "_old")
            upserts = incoming.join(existing, log.keys, "left").filter(
                previous.isNull() | (sort_key(latest) > sort_key(previous))
            )
            state_table.apply(upserts.withColumn(REMOVE, lit(False)), origin=origin)
        if totals_table.notes.get(ORIGIN) != origin:
            deltas = totals.of_replacements(
                state_table.last_edits(),
                row_unless_deleted(previous),
                row_unless_deleted(latest),
            )
            totals.add_to(totals_table, deltas, origin=origin)

    return start_foreach_batch(log.rows, process_batch, checkpoint, poll_every)


def start_history(
    log: ChangeLog, path: str, checkpoint: str, poll_every: str | None = None
) -> StreamingQuery:
    """Maintain an SCD Type 2 table of each key's state after each commit and the version range it is valid for.

    A late change splits the range that contains it. For each key, a batch recomputes only the stored ranges
    that end after its earliest incoming change, usually just the open one. Read the table with `read_history`.
    """
    primary_key = [*log.keys, VALID_FROM]
    state = col("_state")
    events = log.rows.select(
        *log.keys,
        col(VERSION).alias(VALID_FROM),
        lit(None).cast(log.rows.schema[VERSION].dataType).alias(VALID_TO),
        struct(SEQ, (col(OP) == DELETE).alias(IS_DELETE), *log.values).alias("_state"),
    )
    history = KeyedTable(events.sparkSession, path).create_if_missing(
        events.schema, primary_key
    )

    def get_latest_per_commit(states: DataFrame) -> DataFrame:
        return states.groupBy(*primary_key).agg(
            max_by(state, state[SEQ]).alias("_state")
        )

    def build_validity_ranges(states: DataFrame, ordering: SlicedOrdering) -> DataFrame:
        return ordering.following(
            get_latest_per_commit(states),
            **{VALID_TO: nearest_non_null(col(VALID_FROM))},
        )

    def ends_after(version: Column) -> Column:
        return col(VALID_TO).isNull() | (col(VALID_TO) > version)

    def process_batch(batch_df: DataFrame, origin: str) -> None:
        if history.notes.get(ORIGIN) == origin:
            return
        incoming = materialize(get_latest_per_commit(batch_df))
        earliest_per_key = incoming.groupBy(*log.keys).agg(
            F.min(VALID_FROM).alias("_earliest")
        )
        (min_version,) = incoming.agg(F.min(VALID_FROM)).first()
        candidates = materialize(
            history.read(incoming.select(*log.keys), exactly=False).filter(
                ends_after(lit(min_version))
            )
        )
        existing = spread_join(
            candidates, earliest_per_key, log.keys, spread_by=[VALID_FROM], how="inner"
        )
        affected = materialize(existing.filter(ends_after(col("_earliest"))))
        ranges = apply_to_ordered_groups(
            union_all([affected.select(*incoming.columns), incoming]),
            log.keys,
            [VALID_FROM],
            build_validity_ranges,
        )
        history.apply(ranges.withColumn(REMOVE, lit(False)), origin=origin)

    return start_foreach_batch(events, process_batch, checkpoint, poll_every)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `start_history`, excluding the tombstones stored to close validity ranges."""
    history = KeyedTable(spark, path)
    non_deleted = history.read().filter(~col("_state")[IS_DELETE])
    return non_deleted.select(*history.keys, VALID_TO, "_state.*").drop(SEQ, IS_DELETE)


def _get_latest_rows(changes: DataFrame, log: ChangeLog) -> DataFrame:
    return changes.groupBy(*log.keys).agg(last_row(*log.values).alias("_last"))
