"""Propagate source deletes to downstream copies that still contain the deleted rows' personal data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    regexp_extract_all,
    when,
)

from rowtide.model import ALL_HISTORY, DELETE, FEED_OP, ChangeLog, require_columns
from rowtide.operators.feed import get_latest_changes
from rowtide.operators.messages import BODY, MESSAGE_ID
from rowtide.scaling.joins import spread_join, salted_log_join
from rowtide.workspace import materialize

_ERASED = "_erased"


def find_erased_keys(log: ChangeLog, table: DataFrame) -> DataFrame:
    """Return the keys whose latest change is a delete and that haven't been reinserted into the table."""
    deleted_keys = (
        get_latest_changes(log, ALL_HISTORY)
        .filter(col(FEED_OP) == DELETE)
        .select(*log.keys)
    )
    return materialize(deleted_keys.join(table, log.keys, "left_anti"))


def erase_in_log(
    changes: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set `columns` to null for changes matching `keys`, then deduplicate. The change records are kept for replay."""
    require_columns(changes.columns, columns, "the change log")
    flagged = salted_log_join(
        changes, keys.withColumn(_ERASED, lit(True)), keys.columns
    )
    return _nullify_erased_columns(flagged, columns).distinct()


def erase_in_messages(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Set message bodies to null if they contain one of `keys` (a single integer column) as a JSON field.

    Bodies are matched by regex rather than parsed, because truncated JSON can still contain personal data.
    """
    (key,) = keys.columns
    extracted_keys = array_distinct(
        regexp_extract_all(BODY, lit(f'"{re.escape(key)}": *(-?[0-9]+)'))
    )
    key_refs = materialize(
        messages.select(MESSAGE_ID, explode(extracted_keys).alias(key))
    )
    matches = spread_join(
        key_refs,
        keys.select(col(key).cast("string")),
        [key],
        spread_by=[MESSAGE_ID],
        how="left_semi",
    )
    erasure_flags = matches.select(MESSAGE_ID, lit(True).alias(_ERASED)).distinct()
    return _nullify_erased_columns(
        messages.join(erasure_flags, MESSAGE_ID, "left"), [BODY]
    )


def _nullify_erased_columns(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    return flagged.withColumns(
        {name: when(col(_ERASED).isNull(), col(name)) for name in columns}
    ).drop(_ERASED)
