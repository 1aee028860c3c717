"""Stored replica tests: replicas must converge to the source table over several syncs, and syncs must be idempotent."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from rowtide import HistoryExpiredError, KeyedTable, PartitionedTable
from rowtide.jobs import history, replicas
from rowtide.operators import replica
from rowtide.operators.audit import undo_commit
from rowtide.operators.history import table_as_of
from rowtide.operators.views import TotalsSpec, update_totals
from tests.compare import to_multiset
from tests.logs import NOON, Change, make_change_log, random_changes, replay, make_table

CHANGES = random_changes(seed=10)
LATEST_VERSION = max(change.change_version for change in CHANGES)


def get_changes_up_to(version: int) -> list[Change]:
    return [change for change in CHANGES if change.change_version <= version]


def build_source_at_version(spark, version: int):
    return make_change_log(spark, get_changes_up_to(version)), make_table(
        spark, replay(get_changes_up_to(version))
    )


def test_merge_matches_source_and_persists_sync_version(spark, tmp_path):
    replica_df = make_table(spark, replay(get_changes_up_to(30))).withColumn(
        "row_version", lit(None).cast("long")
    )
    KeyedTable(spark, str(tmp_path)).create(replica_df, ["item"], sync_version=30)
    for version in (50, LATEST_VERSION):
        replica.merge_feed(
            KeyedTable(spark, str(tmp_path)), *build_source_at_version(spark, version)
        )
        target = KeyedTable(spark, str(tmp_path))
        assert target.notes["sync_version"] == version
        assert to_multiset(target.read().drop("row_version")) == to_multiset(
            replay(get_changes_up_to(version))
        )

    replica.merge_feed(
        target, *build_source_at_version(spark, LATEST_VERSION), since=30
    )
    assert target.last_edits().filter("NOT _remove").count() == 0
    assert to_multiset(target.read().drop("row_version")) == to_multiset(
        replay(CHANGES)
    )


def test_merge_raises_if_changes_would_be_skipped(spark, tmp_path):
    log, source_df = build_source_at_version(spark, LATEST_VERSION)
    replica_df = source_df.withColumn("row_version", lit(None).cast("long"))
    target = KeyedTable(spark, str(tmp_path)).create(
        replica_df, ["item"], sync_version=30
    )
    with pytest.raises(ValueError, match="would skip"):
        replica.merge_feed(target, log, source_df, since=31)
    with pytest.raises(HistoryExpiredError):
        replica.merge_feed(target, log.with_retention(10), source_df)


def build_late_arriving_batches() -> list[list[Change]]:
    """Return cumulative log snapshots for three syncs, with late-arriving versions and item 77's commit split in two."""
    split_commit = [
        Change(40, 900, "U", 77, "a", 1),
        Change(40, 901, "D", 77, landed_at=NOON + timedelta(hours=20)),
    ]
    cutoffs = [NOON + timedelta(hours=hours) for hours in (10, 25, 99)]
    return [
        [change for change in CHANGES + split_commit if change.landed_at <= cutoff]
        for cutoff in cutoffs
    ]


@pytest.mark.parametrize("kind", ["merge", "soft_delete", "resync", "partitions"])
def test_incremental_syncs_with_late_changes_match_single_sync(spark, tmp_path, kind):
    replica_df = make_table(spark, replay(get_changes_up_to(30)))
    source_df = make_table(spark, [*replay(CHANGES), (77, "back", 2)])
    day = date_from_unix_date(col("units").cast("int"))
    initial_df, sync = {
        "merge": (
            replica_df.withColumn("row_version", lit(30).cast("long")),
            lambda *args: replica.merge_feed(*args, source_df),
        ),
        "soft_delete": (
            replica.with_delete_flags(replica_df),
            replica.merge_keeping_deleted,
        ),
        "resync": (replica_df, lambda *args: replica.resync(*args, source_df)),
        "partitions": (
            replica_df.withColumn("day", day),
            lambda *args: replica.refresh_partitions(*args, source_df, day),
        ),
    }[kind]
    table_cls, layout = (
        (PartitionedTable, "day") if kind == "partitions" else (KeyedTable, ["item"])
    )

    def sync_and_collect(name: str, log_snapshots: list[list[Change]]):
        table_cls(spark, f"{tmp_path}/{name}").create(
            initial_df, layout, sync_version=30
        )
        for changes in log_snapshots:
            sync(
                table_cls(spark, f"{tmp_path}/{name}"), make_change_log(spark, changes)
            )
        return to_multiset(table_cls(spark, f"{tmp_path}/{name}").read())

    assert sync_and_collect("often", build_late_arriving_batches()) == sync_and_collect(
        "once", build_late_arriving_batches()[-1:]
    )


def test_totals_include_late_changes_and_recover_after_crash(
    spark, tmp_path, monkeypatch
):
    replica_df = make_table(spark, replay(get_changes_up_to(30)))
    source_df = make_table(spark, replay(CHANGES))
    spec = TotalsSpec(["shelf"], count="items", sums={"units": col("units")})
    replica_table = KeyedTable(spark, f"{tmp_path}/counted").create(
        replica_df, ["item"], sync_version=30
    )
    totals_table = KeyedTable(spark, f"{tmp_path}/totals").create(
        spec.of(replica_df), spec.groups
    )
    partial_log, _, complete_log = (
        make_change_log(spark, changes) for changes in build_late_arriving_batches()
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(totals_table, "apply", Mock(side_effect=OSError("power cut")))
        update_totals(totals_table, spec, replica_table, partial_log, source_df)
    update_totals(totals_table, spec, replica_table, complete_log, source_df)
    assert to_multiset(totals_table.read()) == to_multiset(spec.of(source_df))


def test_soft_deleted_rows_are_flagged_and_retain_last_values(spark, tmp_path):
    replica_df = replica.with_delete_flags(
        make_table(spark, [(1, "held", 1), (2, "held", 2), (3, "held", 3)])
    )
    target = KeyedTable(spark, str(tmp_path)).create(
        replica_df, ["item"], sync_version=0
    )
    log = make_change_log(
        spark,
        [
            (1, 1, "D", 1),
            (1, 2, "U", 2, "new", 5),
            (2, 3, "D", 2),
            (1, 4, "D", 3),
            (2, 5, "I", 3),
        ],
    )
    for _ in range(2):
        replica.merge_keeping_deleted(target, log, since=0)
        assert sorted(to_multiset(target.read()).elements()) == [
            (1, "held", 1, True, 1),
            (2, "new", 5, True, 2),
            (3, None, None, False, None),
        ]


@pytest.mark.parametrize(
    ("retention", "mode", "drift"),
    [(90, "incremental", []), (10, "full", [(999, "stray", 1)])],
)
def test_resync_makes_replica_match_source(spark, tmp_path, retention, mode, drift):
    log, source_df = build_source_at_version(spark, LATEST_VERSION)
    replica_df = make_table(spark, replay(get_changes_up_to(30)) + drift)
    target = KeyedTable(spark, str(tmp_path)).create(
        replica_df, ["item"], sync_version=30
    )
    corrections_df = replica.resync(target, log.with_retention(retention), source_df)
    assert {row.sync_mode for row in corrections_df.collect()} == {mode}
    assert (to_multiset(target.read()), target.notes["sync_version"]) == (
        to_multiset(source_df),
        LATEST_VERSION,
    )
    assert replica.resync(target, log.with_retention(retention), source_df).count() == 0


def test_partition_refresh_moves_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    day = date_from_unix_date(col("units").cast("int"))
    before_df = make_table(
        spark,
        [(1, "stays", 1), (2, "moves", 2), (3, "neighbour", 2), (4, "goes", None)],
    )
    after_df = make_table(
        spark, [(1, "stays", 1), (2, "moved", 3), (3, "neighbour", 2)]
    )
    target = PartitionedTable(spark, str(tmp_path)).create(
        before_df.withColumn("day", day), "day", sync_version=0
    )
    original_files = set(target.read().inputFiles())

    replica.refresh_partitions(
        target, make_change_log(spark, [(1, 1, "U", 2), (1, 2, "D", 4)]), after_df, day
    )
    assert to_multiset(target.read()) == to_multiset(after_df.withColumn("day", day))
    assert [
        file.split("/")[-2] for file in original_files & set(target.read().inputFiles())
    ] == ["day=1970-01-02"]


def test_daily_delta_rerun_overwrites_only_requested_partition(
    spark, small_data_dir, tmp_path
):
    initial_df = history.daily_net_deltas(spark, small_data_dir, out=str(tmp_path))
    original_rows = to_multiset(initial_df)
    original_files = set(initial_df.inputFiles())
    rerun_df = history.daily_net_deltas(
        spark, small_data_dir, day="2025-03-10", out=str(tmp_path)
    )
    assert (
        to_multiset(rerun_df)
        == to_multiset(spark.read.parquet(str(tmp_path)))
        == original_rows
    )
    rewritten_files = set(rerun_df.inputFiles()) ^ original_files
    assert {file.split("/")[-2] for file in rewritten_files} == {
        "change_day=2025-03-10"
    }


def test_aggregate_and_erasure_jobs_can_rerun_on_existing_output(
    spark, small_data_dir, tmp_path
):
    initial_df, rerun_df = (
        replicas.incremental_aggregate(spark, small_data_dir, f"{tmp_path}/totals")
        for _ in range(2)
    )
    expected_df = initial_df.filter("accounts_after > 0").select(
        "tier", *["accounts_after"] * 2, *["balance_after"] * 2
    )
    assert to_multiset(rerun_df) == to_multiset(expected_df)
    initial_df, rerun_df = (
        replicas.erase_deleted_accounts(spark, small_data_dir, out=f"{tmp_path}/erased")
        for _ in range(2)
    )
    assert sorted(rerun_df.inputFiles()) == sorted(initial_df.inputFiles())
    with pytest.raises(FileExistsError):
        replicas.erase_deleted_accounts(
            spark, small_data_dir, columns="tier", out=f"{tmp_path}/erased"
        )


def test_time_travel_and_undo_reject_expired_versions(spark):
    log, source_df = build_source_at_version(spark, LATEST_VERSION)
    log = log.with_retention(LATEST_VERSION - 50)
    with pytest.raises(HistoryExpiredError):
        table_as_of(log, source_df, 49)
    with pytest.raises(HistoryExpiredError):
        undo_commit(log, 50)


def test_undoing_latest_commit_restores_previous_state(spark):
    changes = [
        Change(0, 1000 + item, "I", item, "first", item) for item in range(40)
    ] + get_changes_up_to(50)
    undo_rows = undo_commit(make_change_log(spark, changes), 50).collect()
    assert {row.status for row in undo_rows} == {"ready"}
    changes += [
        Change(51, 2000 + row.item, row.undo_op, row.item, row.shelf, row.units)
        for row in undo_rows
    ]
    assert to_multiset(replay(changes)) == to_multiset(
        replay(change for change in changes if change.change_version < 50)
    )
