"""Helpers for operator tests: a small change-tracked table and a pure-Python reference for its change feeds."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowtide import ChangeLog

NOON = datetime(2025, 3, 8, 12)


class Change(NamedTuple):
    change_version: int
    change_seq: int
    change_op: str
    item: int
    shelf: str | None = None
    units: int | None = None
    landed_at: datetime = NOON


_TYPES = [
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.int64(),
    pa.timestamp("us"),
]
LOG_SCHEMA = pa.schema(zip(Change._fields, _TYPES, strict=True))
TABLE_SCHEMA = pa.schema(
    [LOG_SCHEMA.field(name) for name in ("item", "shelf", "units")]
)


def to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_change_log(spark: SparkSession, changes: Iterable[tuple]) -> ChangeLog:
    return ChangeLog(
        spark.createDataFrame(
            to_arrow_table((Change(*row) for row in changes), LOG_SCHEMA)
        ),
        "item",
    )


def make_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, TABLE_SCHEMA))


def add_input_file(
    directory: Path, rows: Iterable[tuple], schema: pa.Schema = LOG_SCHEMA
) -> None:
    """Atomically add a Parquet file to the directory, with a later modification time than the existing files."""
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.glob("*.parquet")))
    staging_path = directory / f"_draft-{file_index}"
    pq.write_table(
        to_arrow_table(
            (Change(*row) for row in rows) if schema is LOG_SCHEMA else rows, schema
        ),
        staging_path,
    )
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(directory / f"{file_index}.parquet")


def random_changes(seed: int, count: int = 300, items: int = 40) -> list[Change]:
    """Generate unordered changes with duplicates, skewed so item 0 and version 50 each account for about a third."""
    rng = random.Random(seed)
    changes = [
        Change(
            rng.choice([50, rng.randint(1, 100), rng.randint(1, 100)]),
            seq,
            rng.choice("IUUD"),
            rng.choice([0, rng.randrange(items), rng.randrange(items)]),
            rng.choice([None, "", "a", "A", "a "]),
            rng.choice([None, -3, 0, 7]),
            NOON + timedelta(minutes=5 * rng.randrange(400)),
        )
        for seq in rng.sample(range(-count, count), count)
    ]
    changes += rng.choices(changes, k=count // 5)
    rng.shuffle(changes)
    return changes


def group_changes_by_item(changes: Iterable[Change]) -> dict[int, list[Change]]:
    """Return each item's changes, deduplicated and sorted by version and sequence number."""
    changes_by_item = defaultdict(list)
    for change in sorted(set(changes)):
        changes_by_item[change.item].append(change)
    return changes_by_item


def replay(changes: Iterable[Change]) -> list[tuple]:
    """Return the table's rows after applying all changes."""
    latest_changes = (
        history[-1] for history in group_changes_by_item(changes).values()
    )
    return [
        (change.item, change.shelf, change.units)
        for change in latest_changes
        if change.change_op != "D"
    ]


def net_operation(changes: list[Change]) -> str:
    if changes[-1].change_op == "D":
        return "D"
    return "I" if changes[0].change_op == "I" else "U"


def expected_feed(
    changes: Iterable[Change], table: Iterable[tuple], start: int = 0, end: int = 2**63
) -> list[tuple]:
    current_values = {item: tuple(values) for item, *values in table}
    feed = []
    for item, history in group_changes_by_item(changes).items():
        version = history[-1].change_version
        operation = net_operation(
            [change for change in history if change.change_version == version]
        )
        values = current_values.get(item) if operation != "D" else None
        if start < version <= end:
            feed.append((version, operation, item, *(values or (None, None))))
    return feed
