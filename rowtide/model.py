"""Core data model: change logs, feeds and their column names.

A *change log* has one row per row-level change to a tracked table. A *version* is the number of the commit
that made the change. Changes are ordered by version, then by `change_seq`, which also identifies them:
rows with the same `change_seq` are duplicates. A log may contain duplicate and out-of-order rows.

A *feed* is the consumer's view of a log: one row per changed key, with the key's latest version, its net
operation and its current values in the tracked table.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

# Change log columns. Only some operators require LANDED_AT, and only compacted logs have FOLDED_CHANGES.
VERSION = "change_version"
SEQ = "change_seq"
OP = "change_op"
LANDED_AT = "landed_at"
FOLDED_CHANGES = "folded_changes"

# Commit log columns, in addition to VERSION.
COMMITTED_AT = "committed_at"
WRITER = "writer_app"

# Metadata columns that feeds and replicas add to the tracked table's columns.
FEED_VERSION = "SYS_CHANGE_VERSION"
FEED_OP = "SYS_CHANGE_OPERATION"
HAS_ROW = "has_row"
BATCH_NO = "batch_no"
ROW_VERSION = "row_version"

# The column that identifies a tracked table in catalogs, messages and reports.
TABLE_NAME = "dbtable"

INSERT = "I"
UPDATE = "U"
DELETE = "D"

DEFAULT_MAX_CHANGES = 1000
NO_CAP = 0
ALL_HISTORY = -1


class FeedConfigError(ValueError):
    """Raised for an invalid feed configuration, before any rows are read."""


class HistoryExpiredError(ValueError):
    """Raised when a read starts before the log's minimum valid version."""


def parse_keys(keys: str | Sequence[str]) -> list[str]:
    """Parse key column names from a comma-separated string or a sequence, preserving order."""
    names = (
        [name.strip(" ") for name in keys.split(",")]
        if isinstance(keys, str)
        else list(keys)
    )
    if not names or not all(names):
        raise FeedConfigError(f"key columns must not be empty: {keys!r}")
    if len(set(names)) < len(names):
        raise FeedConfigError(f"a key column is named twice: {keys!r}")
    return names


def require_columns(
    available: Sequence[str], required: Sequence[str], source_name: str
) -> None:
    """Raise if any required column is missing. Matching is exact and case-sensitive."""
    missing = [name for name in required if name not in available]
    if missing:
        raise FeedConfigError(
            f"{source_name} lacks the columns {missing}; it has {list(available)}"
        )


def require_retained(start_version: int, min_valid_version: int | None) -> None:
    """Raise if changes after `start_version` may have expired, since the reader would silently miss them."""
    if min_valid_version is not None and 0 <= start_version < min_valid_version:
        raise HistoryExpiredError(
            f"version {start_version} is below the oldest valid version {min_valid_version}; start from a full copy"
        )


class ChangeLog:
    """The change log of one tracked table: a batch or streaming DataFrame and the table's key columns.

    `min_valid_version` is the oldest version from which a consumer may still read, if history expires.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: str | Sequence[str],
        min_valid_version: int | None = None,
    ):
        self.rows = rows
        self.keys = parse_keys(keys)
        self.min_valid_version = min_valid_version
        require_columns(rows.columns, [VERSION, SEQ, OP, *self.keys], "the change log")

    @property
    def values(self) -> list[str]:
        """Names of the value columns, which hold the after image of each change."""
        non_value_columns = {VERSION, SEQ, OP, LANDED_AT, FOLDED_CHANGES, *self.keys}
        return [name for name in self.rows.columns if name not in non_value_columns]

    def after(self, start_version: int) -> DataFrame:
        """Return the changes after `start_version`, or all retained changes if it is negative."""
        require_retained(start_version, self.min_valid_version)
        return self.rows if start_version < 0 else self._above(start_version)

    def history(self) -> DataFrame:
        """Return every retained change. Raises for a compacted log, where individual changes have been merged."""
        if FOLDED_CHANGES in self.rows.columns:
            raise HistoryExpiredError(
                f"the log's single changes up to version {self.min_valid_version} are compacted"
            )
        return self.rows

    def with_values(self, *names: str) -> ChangeLog:
        """Return the `history` as a log with only the given value columns."""
        return ChangeLog(
            self.history().select(SEQ, VERSION, OP, *self.keys, *names),
            self.keys,
            self.min_valid_version,
        )

    def newest_version(self) -> int | None:
        """Return the latest logged version, or None if the log is empty."""
        return self.rows.agg(F.max(VERSION)).first()[0]

    def version_reached_from(self, start_version: int) -> int:
        """Return the version a consumer at `start_version` reaches once caught up. Earlier changes aren't read."""
        return (
            self._above(start_version)
            .agg(coalesce(F.max(VERSION), lit(start_version)))
            .first()[0]
        )

    def oldest_valid_version(self, latest_version: int | None, retention: int) -> int:
        """Return the minimum valid version if only `retention` versions before `latest_version` are retained."""
        return max((latest_version or 0) - retention, self.min_valid_version or 0, 0)

    def with_retention(self, retention: int) -> ChangeLog:
        """Return a copy of this log that rejects reads starting more than `retention` versions before the latest."""
        log = copy.copy(self)
        log.min_valid_version = self.oldest_valid_version(
            self.newest_version(), retention
        )
        return log

    def _above(self, version: int) -> DataFrame:
        return self.rows.filter(col(VERSION) > version)
