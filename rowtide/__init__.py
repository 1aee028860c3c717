"""Net row-change feeds on Apache Spark, and the replicas, histories and checks built on them."""

from rowtide.model import ChangeLog, FeedConfigError, HistoryExpiredError
from rowtide.operators.feed import change_feed, changes_since
from rowtide.session import build_session
from rowtide.sinks.stored_log import StoredLog
from rowtide.sinks.tables import KeyedTable, PartitionedTable
from rowtide.sources.parquet import read_log, stream_log, stream_sink
from rowtide.streaming.feed import FeedSettings, start_feed, start_feeds

__all__ = [
    "ChangeLog",
    "FeedConfigError",
    "FeedSettings",
    "HistoryExpiredError",
    "KeyedTable",
    "PartitionedTable",
    "StoredLog",
    "build_session",
    "change_feed",
    "changes_since",
    "read_log",
    "start_feed",
    "start_feeds",
    "stream_log",
    "stream_sink",
]
