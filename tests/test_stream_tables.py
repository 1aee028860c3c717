"""Streaming table tests. Changes arrive out of order and duplicated in three micro-batches; the second is replayed."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id

from rowtide import KeyedTable, StoredLog, stream_log
from rowtide.operators.views import TotalsSpec
from rowtide.sources.parquet import stream_table
from rowtide.streaming import monitors, tables
from tests.compare import to_multiset
from tests.logs import (
    NOON,
    add_input_file,
    group_changes_by_item,
    random_changes,
    replay,
)

CHANGES = random_changes(seed=7)
SESSION_GAP = timedelta(minutes=10)


@pytest.fixture
def log(spark, tmp_path):
    for file_index in range(3):
        add_input_file(tmp_path / "log", CHANGES[file_index::3])
    return stream_log(spark, f"{tmp_path}/log", "item", files_per_batch=1)


@pytest.fixture
def run_with_replay(tmp_path, crash):
    """Return a function that crashes a streaming job, reruns it to completion and returns its table path."""

    def run(start_query, *args, **kwargs) -> str:
        paths = f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        crash(lambda: start_query(*args, *paths, **kwargs), batch=2)
        start_query(*args, *paths, **kwargs).awaitTermination()
        return paths[0]

    return run


def compute_shelf_totals() -> list[tuple]:
    units_by_shelf = defaultdict(list)
    for _, shelf, units in replay(CHANGES):
        units_by_shelf[shelf].append(units or 0)
    return [(shelf, len(units), sum(units)) for shelf, units in units_by_shelf.items()]


def test_landing_writes_each_change_once_to_its_version_bucket(
    spark, log, run_with_replay, tmp_path
):
    stored_log = StoredLog(
        spark, run_with_replay(tables.start_landing, log.rows, bucket_versions=40)
    )
    assert to_multiset(stored_log.read()) == to_multiset(
        (*change, change.change_version // 40) for change in set(CHANGES)
    )
    assert sorted(path.name for path in tmp_path.glob("table/version_*")) == [
        f"version_bucket={n}" for n in range(3)
    ]


def test_landing_deduplicates_against_large_log(spark, log, large_tables, tmp_path):
    tables.start_landing(
        log.rows, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert to_multiset(
        StoredLog(spark, f"{tmp_path}/table").read().drop("version_bucket")
    ) == to_multiset(set(CHANGES))


def test_replica_converges_to_source(spark, log, run_with_replay):
    replica = KeyedTable(spark, run_with_replay(tables.start_replica, log))
    changes_by_item = group_changes_by_item(CHANGES)
    assert to_multiset(replica.read()) == to_multiset(
        (*row, changes_by_item[row[0]][-1].change_version) for row in replay(CHANGES)
    )


def test_totals_retract_superseded_values(spark, log, run_with_replay):
    spec = TotalsSpec(["shelf"], count="items", sums={"units": col("units")})
    totals_table = KeyedTable(spark, run_with_replay(tables.start_totals, log, spec))
    assert to_multiset(totals_table.read()) == to_multiset(compute_shelf_totals())
    assert totals_table.revision == 3


def test_totals_recover_from_crash_between_writes(spark, log, tmp_path, monkeypatch):
    def fail(*_, **__) -> None:
        raise RuntimeError("power cut")

    def run() -> None:
        spec = TotalsSpec(["shelf"], count="items", sums={"units": col("units")})
        tables.start_totals(
            log, spec, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TotalsSpec, "add_to", fail)
        run()
    run()
    assert to_multiset(KeyedTable(spark, f"{tmp_path}/table").read()) == to_multiset(
        compute_shelf_totals()
    )


def test_late_changes_split_history_validity_intervals(spark, log, run_with_replay):
    expected = []
    for item, item_changes in group_changes_by_item(CHANGES).items():
        states = {change.change_version: change for change in item_changes}
        for version, next_version in pairwise([*states, None]):
            if states[version].change_op != "D":
                expected.append(
                    (
                        item,
                        version,
                        next_version,
                        states[version].shelf,
                        states[version].units,
                    )
                )
    assert to_multiset(
        tables.read_history(spark, run_with_replay(tables.start_history, log))
    ) == to_multiset(expected)


def test_rates_count_each_change_once_per_log(spark, log, run_with_replay, tmp_path):
    add_input_file(tmp_path / "other", CHANGES[:20])
    logs = {"all": log, "some": stream_log(spark, f"{tmp_path}/other", "item")}
    counts = defaultdict(Counter)
    for name, changes in {"all": CHANGES, "some": CHANGES[:20]}.items():
        for change in set(changes):
            counts[name, change.landed_at.replace(minute=0)][change.change_op] += 1
    rates_table = KeyedTable(spark, run_with_replay(monitors.start_change_rates, logs))
    assert to_multiset(rates_table.read()) == to_multiset(
        (*group_key, ops["I"], ops["U"], ops["D"]) for group_key, ops in counts.items()
    )


def test_late_changes_extend_and_merge_bursts(spark, log, run_with_replay):
    expected = []
    for item, item_changes in group_changes_by_item(CHANGES).items():
        bursts = []
        for change in sorted(item_changes, key=lambda change: change.landed_at):
            if not bursts or change.landed_at - bursts[-1][-1].landed_at > SESSION_GAP:
                bursts.append([])
            bursts[-1].append(change)
        for burst in bursts:
            version, _, operation, *_ = max(burst)
            expected.append(
                (
                    item,
                    burst[0].landed_at,
                    burst[-1].landed_at,
                    len(burst),
                    version,
                    operation,
                )
            )
    assert to_multiset(
        monitors.read_bursts(
            spark, run_with_replay(monitors.start_bursts, log, SESSION_GAP)
        )
    ) == to_multiset(expected)


def test_change_at_exact_session_gap_extends_stored_burst(spark, tmp_path):
    after_session_gap = NOON + 2 * SESSION_GAP + timedelta(microseconds=1)
    for seq, landed_at in enumerate([NOON, NOON + SESSION_GAP, after_session_gap]):
        add_input_file(tmp_path / "log", [(seq, seq, "U", 1, None, None, landed_at)])
    log = stream_log(spark, f"{tmp_path}/log", "item", files_per_batch=1)
    monitors.start_bursts(
        log, SESSION_GAP, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    bursts_df = monitors.read_bursts(spark, f"{tmp_path}/table")
    assert to_multiset(bursts_df) == to_multiset(
        [
            (1, NOON, NOON + SESSION_GAP, 2, 1, "U"),
            (1, after_session_gap, after_session_gap, 1, 2, "U"),
        ]
    )


def test_commits_join_to_changes_regardless_of_arrival_order(
    spark, log, run_with_replay, tmp_path
):
    schema = pa.schema(
        {
            "change_version": pa.int64(),
            "committed_at": pa.timestamp("us"),
            "writer_app": pa.string(),
        }
    )
    commits = {
        version: (NOON + timedelta(hours=version), "till") for version in range(10, 120)
    }
    for file_index in range(3):
        add_input_file(
            tmp_path / "commits",
            [(version, *commit) for version, commit in commits.items()][file_index::3],
            schema,
        )
    commit_stream = stream_table(spark, f"{tmp_path}/commits", files_per_batch=1)
    path = run_with_replay(monitors.start_transactions, {"rows": log}, commit_stream)

    expected = []
    for version in {change.change_version for change in CHANGES}:
        arrival_times = [
            change.landed_at
            for change in set(CHANGES)
            if change.change_version == version
        ]
        committed_at, writer_app = commits.get(version, (None, None))
        lag_micros = committed_at and (max(arrival_times) - committed_at) // timedelta(
            microseconds=1
        )
        expected.append(
            (
                version,
                len(arrival_times),
                committed_at,
                writer_app,
                max(arrival_times),
                lag_micros,
            )
        )
    assert to_multiset(monitors.read_transactions(spark, path)) == to_multiset(expected)


def test_key_skewed_only_in_stored_history_is_split_across_partitions(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_join = tables.spread_join
    partition_sizes = Counter()

    def spy_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        partition_sizes.update(
            row.task
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
        )
        return joined_df

    monkeypatch.setattr(tables, "spread_join", spy_join)
    add_input_file(tmp_path / "log", [(2 * seq, seq, "U", 0) for seq in range(1, 2001)])
    add_input_file(tmp_path / "log", [(2001, 9000, "U", 0)])
    log = stream_log(spark, f"{tmp_path}/log", "item", files_per_batch=1)
    tables.start_history(
        log, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert partition_sizes.total() == 1001 and max(partition_sizes.values()) < 1001 / 3
