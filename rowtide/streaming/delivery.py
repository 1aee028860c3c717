"""Exactly-once delivery of feed rows to a sink in size-limited batches."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import BATCH_NO, FEED_VERSION, NO_CAP
from rowtide.plans.batches import BatchCut
from rowtide.sinks.batch_folder import BatchFolder

Consumer = Callable[[DataFrame, int], None]

# Metadata file in a feed's checkpoint that records the feed's starting position.
START_METADATA_FILE = "_start.json"
_SNAPSHOT = "snapshot"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedWriter:
    """Appends feed rows to `sink` in version order, in batches of about `max_changes` rows, never splitting a commit.

    All batches from one call are written atomically, in files sorted by version. `on_batch(df, batch_no)` is then
    called for each in order. After a crash it may be called again with the same rows and batch number.
    """

    sink: BatchFolder
    keys: list[str]
    max_changes: int
    on_batch: Consumer | None = None

    def begin_with(self, read_snapshot: Callable[[], DataFrame]) -> None:
        """Write a full table snapshot as batch 0, unless the sink already has that batch."""
        if not self.resume(_SNAPSHOT) and self.sink.next_number == 0:
            replace(self, max_changes=NO_CAP).send(read_snapshot(), _SNAPSHOT)

    def resume(self, origin: str) -> bool:
        """Replay `on_batch` for the batches written by `origin` before a crash, and return whether there were any."""
        written_batches = self.sink.last_batches_from(origin)
        self._announce(written_batches)
        return bool(written_batches)

    def last_version(self) -> int | None:
        """Return the highest version in the sink's last batch, or None if there is no batch or it is empty."""
        if self.sink.next_number == 0:
            return None
        return (
            self.sink.read(self.sink.next_number - 1)
            .agg(F.max(FEED_VERSION))
            .first()[0]
        )

    def send(
        self,
        changes: DataFrame,
        origin: str,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Write materialized net changes to the sink. `enrich` adds the remaining feed columns."""
        batch_plan = BatchCut.of(changes, self.max_changes)
        batched_df = batch_plan.number(enrich(changes), self.keys).sortWithinPartitions(
            FEED_VERSION
        )
        written_batches = self.sink.append_batches(batched_df, batch_plan.count, origin)
        logger.info(
            "batches %d to %d are in %s",
            written_batches[0],
            written_batches[-1],
            self.sink.folder.path,
        )
        self._announce(written_batches)

    def _announce(self, batch_numbers: range) -> None:
        if self.on_batch:
            for batch_no in batch_numbers:
                self.on_batch(self.sink.read(batch_no).drop(BATCH_NO), batch_no)
