"""Streaming feed that reads a change log and appends each key's net change and current row to a sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, max_by, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.files import HadoopDirectory
from rowtide.functions.changes import first_change_of_last_commit, last_change
from rowtide.functions.columns import quoted
from rowtide.model import (
    ALL_HISTORY,
    BATCH_NO,
    DEFAULT_MAX_CHANGES,
    ChangeLog,
    FeedConfigError,
    parse_keys,
    require_retained,
)
from rowtide.operators.feed import (
    join_table_values,
    feed_schema,
    net_change_columns,
    snapshot_rows,
)
from rowtide.scaling.sizing import prefilter_by_keys
from rowtide.sinks.batch_folder import BatchFolder
from rowtide.sources.parquet import read_log, stream_log
from rowtide.streaming.delivery import START_METADATA_FILE, Consumer, FeedWriter
from rowtide.streaming.runner import start_foreach_batch
from rowtide.workspace import materialize


@dataclass(frozen=True)
class FeedSettings:
    """Configuration for a single feed.

    - `log`: the change log, as a Parquet path or a streaming DataFrame from any source.
    - `table`: the tracked table, as a Parquet path or a function that reads it. It is re-read for each
      micro-batch, using the schema it had at startup.
    - `keys`: the table's key columns, as a comma-separated string or a sequence.
    - `sink`, `checkpoint`: directories used only by this feed. The sink is a BatchFolder.
    - `max_changes`: approximate number of rows per batch; 0 or less for no limit.
    - `start_version`: the version after which a new feed begins. By default it reads all retained changes or,
      with a snapshot, those after a Parquet log's latest version. A restart resumes from the checkpoint instead.
    - `snapshot_first`: write a full table snapshot as batch 0.
    - `flag_rows`: add the HAS_ROW column.
    - `log_schema`, `files_per_batch`: see `stream_table`. `poll_every`: see `rowtide.streaming`.
    - `on_batch`: see `FeedWriter`.
    """

    log: str | DataFrame
    table: str | Callable[[], DataFrame]
    keys: str | Sequence[str]
    sink: str
    checkpoint: str
    max_changes: int = DEFAULT_MAX_CHANGES
    start_version: int | None = None
    snapshot_first: bool = False
    flag_rows: bool = False
    log_schema: StructType | str | None = None
    files_per_batch: int | None = None
    poll_every: str | None = None
    on_batch: Consumer | None = None


def start_feed(spark: SparkSession, settings: FeedSettings) -> StreamingQuery:
    """Validate the settings, then start or resume the feed."""
    return _ValidatedFeed(spark, settings).start()


def start_feeds(
    spark: SparkSession, feeds: Sequence[FeedSettings]
) -> list[StreamingQuery]:
    """Start several concurrent feeds. All settings are validated before any feed starts."""
    paths = [
        path.rstrip("/")
        for settings in feeds
        for path in (settings.sink, settings.checkpoint)
    ]
    if len(set(paths)) < len(paths):
        raise FeedConfigError("every feed needs a sink and a checkpoint of its own")
    validated_feeds = [_ValidatedFeed(spark, settings) for settings in feeds]
    queries = []
    try:
        queries.extend(feed.start() for feed in validated_feeds)
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries


def get_latest_rows(sink_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key among the rows read from a feed's sink."""
    value_columns = [quoted(name) for name in sink_df.columns if name not in keys]
    latest_df = sink_df.groupBy(*map(quoted, keys)).agg(
        max_by(struct(*value_columns), BATCH_NO).alias("_row")
    )
    return latest_df.select(*map(quoted, keys), "_row.*").select(
        *map(quoted, sink_df.columns)
    )


def _stream_net_changes(log: ChangeLog, start_version: int) -> DataFrame:
    """Return an update-mode stream of the net changes that differ from those already emitted for their key.

    The state holds the first and last change of each key's latest commit. Each is tagged with the timestamp of
    the micro-batch in which it first arrived, so duplicate and stale changes produce no output.
    """
    # Negate the timestamp so that the max aggregate keeps the earliest arrival among duplicates.
    negated_batch_time = -unix_millis(current_timestamp())
    state_df = (
        log.after(start_version)
        .withColumn("_seen", negated_batch_time)
        .groupBy(*map(quoted, log.keys))
        .agg(
            first_change_of_last_commit("_seen").alias("_first"),
            last_change("_seen").alias("_last"),
        )
    )
    first, last = col("_first"), col("_last")
    return state_df.filter(
        (first["_seen"] == negated_batch_time) | (last["_seen"] == negated_batch_time)
    ).select(*net_change_columns(first, last, log.keys))


class _ValidatedFeed:
    """A feed whose settings have been validated against the schemas. Nothing is written until it is started."""

    def __init__(self, spark: SparkSession, settings: FeedSettings):
        self.spark, self.settings = spark, settings
        self.keys = parse_keys(settings.keys)
        if not isinstance(settings.max_changes, int):
            raise FeedConfigError(
                f"the batch cap must be an integer: {settings.max_changes!r}"
            )
        table_df = (
            settings.table()
            if callable(settings.table)
            else spark.read.parquet(settings.table)
        )
        self.table_schema = table_df.schema
        self.schema = feed_schema(self.table_schema, self.keys, settings.flag_rows)
        if isinstance(settings.log, str):
            self.log = stream_log(
                spark,
                settings.log,
                self.keys,
                settings.log_schema,
                settings.files_per_batch,
            )
        elif settings.log.isStreaming:
            self.log = ChangeLog(settings.log, self.keys)
        else:
            raise FeedConfigError(
                "the change log must be a path or a streaming DataFrame"
            )

    def start(self) -> StreamingQuery:
        settings = self.settings
        sink = BatchFolder(self.spark, settings.sink, self.schema)
        writer = FeedWriter(sink, self.keys, settings.max_changes, settings.on_batch)
        start_version = self._saved_start_version()
        if settings.snapshot_first:
            writer.begin_with(
                lambda: snapshot_rows(
                    self._table_now(), self.keys, start_version, settings.flag_rows
                )
            )
        process_batch = partial(self._deliver, writer)
        return start_foreach_batch(
            _stream_net_changes(self.log, start_version),
            process_batch,
            settings.checkpoint,
            settings.poll_every,
            "update",
        )

    def _deliver(self, writer: FeedWriter, changes: DataFrame, origin: str) -> None:
        # Even a replayed batch must be computed, so that the streaming state is updated.
        changes = materialize(changes)
        if not writer.resume(origin):
            lookup_df = prefilter_by_keys(
                self._table_now(), changes.select(*map(quoted, self.keys))
            )
            writer.send(
                changes,
                origin,
                lambda df: join_table_values(
                    df, lookup_df, self.keys, self.settings.flag_rows
                ),
            )

    def _saved_start_version(self) -> int:
        """Return the start version from the checkpoint, resolving and saving it on the first run.

        It is saved before any snapshot is taken, so that changes made during the snapshot still reach the feed.
        """
        checkpoint = HadoopDirectory(self.spark, self.settings.checkpoint)
        start_version = self.settings.start_version
        if not checkpoint.holds(START_METADATA_FILE):
            if (
                start_version is None
                and self.settings.snapshot_first
                and isinstance(self.settings.log, str)
            ):
                log = read_log(
                    self.spark, self.settings.log, self.keys, self.log.rows.schema
                )
                start_version = log.version_reached_from(log.min_valid_version or 0)
            if start_version is None:
                start_version = ALL_HISTORY if self.log.min_valid_version else 0
            require_retained(start_version, self.log.min_valid_version)
            checkpoint.write_note(START_METADATA_FILE, {"start_version": start_version})
        return checkpoint.read_note(START_METADATA_FILE)["start_version"]

    def _table_now(self) -> DataFrame:
        if callable(self.settings.table):
            return self.settings.table().to(self.table_schema)
        return self.spark.read.schema(self.table_schema).parquet(self.settings.table)
