"""Aggregate expressions that reduce a group of changes to its net change.

Each is a min or max over a struct whose first field is the version. Spark can therefore partially aggregate
hot keys before the shuffle, duplicates have no effect, and the same expression works as streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, max_by, struct, when

from rowtide.model import DELETE, INSERT, OP, SEQ, UPDATE, VERSION

IS_DELETE = "_deletes"
IS_INSERT = "_inserts"


def last_change(*payload_cols: Column | str) -> Column:
    """Return the group's last change as a struct of version, `change_seq`, IS_DELETE and the payload columns."""
    return F.max(
        struct(VERSION, SEQ, (col(OP) == DELETE).alias(IS_DELETE), *payload_cols)
    )


def first_change(where: Column | None = None) -> Column:
    """Return the group's first change matching `where` as a struct of version, `change_seq` and IS_INSERT."""
    change = struct(VERSION, SEQ, (col(OP) == INSERT).alias(IS_INSERT))
    return F.min(change if where is None else when(where, change))


def first_change_of_last_commit(*payload_cols: Column | str) -> Column:
    """Return the first change in the group's latest version, with that version, IS_INSERT and the payload columns."""
    inverted_seq = bitwise_not(SEQ).alias("_earliness")
    return F.max(
        struct(
            VERSION, inverted_seq, (col(OP) == INSERT).alias(IS_INSERT), *payload_cols
        )
    )


def last_row(*payload_cols: Column | str, where: Column | None = None) -> Column:
    """Like `last_change`, but supports payload columns of any type. Return null if no change matches `where`."""
    sort_key = struct(VERSION, SEQ)
    row = struct(VERSION, SEQ, (col(OP) == DELETE).alias(IS_DELETE), *payload_cols)
    return max_by(row, sort_key if where is None else when(where, sort_key))


def net_operation(first: Column, last: Column) -> Column:
    """Return the net operation: D if the last change is a delete, else I if the first is an insert, else U."""
    return (
        when(last[IS_DELETE], DELETE).when(first[IS_INSERT], INSERT).otherwise(UPDATE)
    )


def null_if_deleted(change: Column) -> Column:
    """Return the change struct, or null if its operation is a delete, since a delete's values are ignored."""
    return when(change[OP] != DELETE, change)
