"""Track a stored table's sync position in a change log and find its pending changes.

A version alone is not enough because changes can arrive late, so the table's metadata also stores a watermark: the
maximum LANDED_AT seen by its last sync. Metadata and rows are committed atomically, so they stay consistent on a crash.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from rowtide.model import LANDED_AT, VERSION, ChangeLog
from rowtide.scaling.joins import salted_log_join
from rowtide.scaling.sizing import prefilter_by_keys
from rowtide.workspace import materialize

# Metadata keys for the last applied version, the initial snapshot version and the arrival-time watermark.
SYNC_VERSION = "sync_version"
FIRST_VERSION = "first_version"
LANDED_UP_TO = "landed_up_to"


def get_pending_changes(
    metadata: Mapping, log: ChangeLog, since: int | None = None
) -> ChangeLog:
    """Return the changes a table needs to apply, starting after its sync version, or after `since` if given.

    For each key with a late-arriving change, this also includes all changes since the initial snapshot, so the
    key's latest change is always present. Changes that arrived exactly at the watermark are replayed, which is
    harmless. A log without LANDED_AT must receive its changes in version order.
    """
    sync_version = metadata[SYNC_VERSION]
    if since is not None and since > sync_version:
        raise ValueError(
            f"the replica stands at version {sync_version}; starting at {since} would skip changes"
        )
    since = sync_version if since is None else since
    first_version = metadata.get(FIRST_VERSION, sync_version)
    pending = log.after(since)
    if first_version < since and LANDED_AT in pending.columns:
        history = log.rows.filter(
            (col(VERSION) > first_version) & (col(VERSION) <= since)
        )
        late_keys = materialize(
            history.filter(_landed_since_last_sync(metadata))
            .select(*log.keys)
            .distinct()
        )
        pending = pending.unionByName(
            salted_log_join(
                prefilter_by_keys(history, late_keys), late_keys, log.keys, "left_semi"
            )
        )
    return ChangeLog(pending, log.keys)


def build_sync_metadata(metadata: Mapping, log: ChangeLog) -> dict:
    """Build the metadata to save after applying the changes from `get_pending_changes`."""
    sync_version = metadata[SYNC_VERSION]
    if LANDED_AT not in log.rows.columns:
        return {SYNC_VERSION: log.version_reached_from(sync_version)}
    new_changes = log.rows.filter(
        (col(VERSION) > sync_version) | _landed_since_last_sync(metadata)
    )
    version, watermark = new_changes.agg(
        greatest(F.max(VERSION), lit(sync_version)), F.max(LANDED_AT).cast("string")
    ).first()
    return {
        SYNC_VERSION: version,
        FIRST_VERSION: metadata.get(FIRST_VERSION, sync_version),
        LANDED_UP_TO: watermark or metadata.get(LANDED_UP_TO),
    }


def _landed_since_last_sync(metadata: Mapping) -> Column:
    """Match changes the last sync may have missed. Logs are stored in arrival order, so this filter skips most data."""
    watermark = metadata.get(LANDED_UP_TO)
    return (
        lit(True)
        if watermark is None
        else col(LANDED_AT).isNull() | (col(LANDED_AT) >= watermark)
    )
