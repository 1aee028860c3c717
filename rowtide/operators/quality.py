"""Data quality checks for ingested change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from rowtide.functions.changes import IS_DELETE, last_change, last_row
from rowtide.functions.clock import epoch_micros
from rowtide.functions.columns import rows_differ
from rowtide.model import (
    DELETE,
    FEED_VERSION,
    INSERT,
    LANDED_AT,
    OP,
    SEQ,
    UPDATE,
    VERSION,
    ChangeLog,
)
from rowtide.operators.audit import PREVIOUS, with_previous_change
from rowtide.operators.feed import value_columns
from rowtide.scaling.joins import spread_join, salted_log_join
from rowtide.scaling.windows import greatest, with_preceding_aggregates
from rowtide.workspace import materialize


def find_integrity_violations(log: ChangeLog, commits: DataFrame) -> DataFrame:
    """Return one row per change and failed integrity check.

    An invalid sequence of operations for a key indicates a missing change. A key's first change may be an
    insert, update or delete, since rows can predate the log.
    """
    changes = with_previous_change(log, []).select(
        SEQ, VERSION, OP, *log.keys, col(PREVIOUS)[OP].alias("previous_op")
    )
    known_commits = commits.select(VERSION, lit(True).alias("_recorded"))
    op, previous_op = col(OP), col("previous_op")
    checks = {
        "insert_on_live": (op == INSERT) & previous_op.isin(INSERT, UPDATE),
        "update_on_deleted": (op == UPDATE) & (previous_op == DELETE),
        "delete_on_deleted": (op == DELETE) & (previous_op == DELETE),
        "unknown_op": ~op.isin(INSERT, UPDATE, DELETE),
        "unknown_commit": col("_recorded").isNull(),
    }
    violations = array(*[when(condition, name) for name, condition in checks.items()])
    return (
        spread_join(changes, known_commits, [VERSION], spread_by=[SEQ], like=log.rows)
        .select(*changes.columns, explode(violations).alias("problem"))
        .filter(col("problem").isNotNull())
    )


def find_payload_races(log: ChangeLog, table: DataFrame) -> DataFrame:
    """Return the keys whose current table row does not match their latest logged change.

    For these keys, the feed pairs the logged version with values written later. `finding` is 'gone' (deleted),
    'back' (reinserted) or 'newer' (updated).
    """
    value_cols = value_columns(table, log.keys)
    logged_row = col("_last")
    current_row = col("_now")
    finding = (
        when(logged_row[IS_DELETE], when(current_row.isNotNull(), "back"))
        .when(current_row.isNull(), "gone")
        .when(rows_differ(logged_row, current_row, value_cols), "newer")
    )
    return (
        log.rows.groupBy(*log.keys)
        .agg(last_row(*value_cols).alias("_last"))
        .join(
            table.select(*log.keys, struct(*value_cols).alias("_now")), log.keys, "left"
        )
        .select(
            *log.keys, logged_row[VERSION].alias(FEED_VERSION), finding.alias("finding")
        )
        .filter(col("finding").isNotNull())
    )


def find_late_arrivals(log: ChangeLog) -> DataFrame:
    """Return changes that arrived after a higher version and would be skipped by a reader using version offsets.

    `high_version` is the highest version that arrived strictly earlier. `is_newest` marks changes that are not
    superseded by a later change to the same key.
    """
    arrivals = log.rows.groupBy(LANDED_AT).agg(
        F.min(VERSION).alias("_low"), F.max(VERSION).alias("_high")
    )
    arrivals = materialize(arrivals.withColumn("_micros", epoch_micros(col(LANDED_AT))))
    late_arrival_times = (
        with_preceding_aggregates(
            arrivals, [], ["_micros"], high_version=greatest(col("_high"))
        )
        .filter("_low < high_version")
        .select(LANDED_AT, "high_version")
    )
    changes = log.rows.select(SEQ, VERSION, *log.keys, LANDED_AT)
    candidates = salted_log_join(changes, late_arrival_times, [LANDED_AT], "inner")
    latest_changes = (
        log.rows.groupBy(*log.keys)
        .agg(last_change()[SEQ].alias(SEQ))
        .select(SEQ, lit(True).alias("_newest"))
    )
    return (
        candidates.filter(col(VERSION) < col("high_version"))
        .dropDuplicates([SEQ])
        .join(latest_changes, SEQ, "left")
        .select(
            *changes.columns,
            "high_version",
            col("_newest").isNotNull().alias("is_newest"),
        )
    )
