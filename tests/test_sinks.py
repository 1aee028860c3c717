"""Tests for stored tables, stored logs, batch directories and the shared directory for intermediate results."""

from __future__ import annotations

import random
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from rowtide import (
    HistoryExpiredError,
    KeyedTable,
    PartitionedTable,
    StoredLog,
    changes_since,
    read_log,
)
from rowtide.files import HadoopDirectory
from rowtide.model import ALL_HISTORY, FOLDED_CHANGES
from rowtide.operators.history import row_history, table_as_of
from rowtide.operators.upkeep import compact_log, expire_log
from rowtide.sinks.tables import REMOVE
from rowtide.workspace import materialize, scratch_scope, shared_folder
from tests.compare import to_multiset
from tests.logs import make_change_log, random_changes, make_table

CHANGES = random_changes(seed=8)


def get_scan_metric(collected_df, name: str) -> int:
    """Return a metric from the plan's first scan. The DataFrame must have been collected with AQE disabled."""
    return (
        collected_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(name)
        .value()
    )


def test_keyed_table_matches_reference_dict_across_edits_and_compaction(
    spark, tmp_path
):
    rng, expected = random.Random(9), {1: 0, None: 0}
    table = KeyedTable(spark, str(tmp_path))
    initial_df = table.create(
        spark.createDataFrame(list(expected.items()), "key long, value long"), ["key"]
    ).read()
    for step in range(1, 11):
        edits = [
            (key, step, rng.random() < 0.3) for key in rng.sample([None, *range(6)], 4)
        ]
        table.apply(
            spark.createDataFrame(edits, f"key long, value long, {REMOVE} boolean"),
            step=step,
        )
        for key, value, is_delete in edits:
            expected[key] = value
            if is_delete:
                del expected[key]
        reopened = KeyedTable(spark, str(tmp_path))
        assert (to_multiset(reopened.read()), reopened.notes) == (
            to_multiset(expected.items()),
            {"step": step},
        )
    assert table.superseded_paths()
    assert to_multiset(initial_df) == to_multiset([(1, 0), (None, 0)])


@pytest.mark.parametrize("key", ["id", "date_from_unix_date(id)"])
def test_large_table_skips_files_outside_requested_key_range(
    spark, tmp_path, large_tables, configure, key
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(1000, numPartitions=10).selectExpr(
        f"if(id = 7, NULL, {key}) AS key", "id"
    )
    table = KeyedTable(spark, str(tmp_path)).create(df, ["key"])
    matched_df = table.read(matching=df.filter("id IN (7, 900, 950)").select("key"))
    assert sorted(row.id for row in matched_df.collect()) == [7, 900, 950]
    assert get_scan_metric(matched_df, "numOutputRows") == 200


def test_large_table_applies_upserts_and_deletes_including_null_keys(
    spark, tmp_path, large_tables
):
    table = KeyedTable(spark, str(tmp_path)).create(
        spark.range(500).selectExpr("nullif(id, 0) AS key", "id"), ["key"]
    )
    table.apply(
        spark.createDataFrame(
            [(None, -1, False), (1, 1, True)], f"key long, id long, {REMOVE} boolean"
        )
    )
    assert to_multiset(table.read()) == to_multiset(
        [(None, -1), *((key, key) for key in range(2, 500))]
    )


def test_revision_limit_triggers_compaction_even_for_small_edits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowtide.sinks.tables._MAX_EDIT_REVISIONS", 2)
    table = KeyedTable(spark, str(tmp_path)).create(spark.range(50_000), ["id"])
    for key in range(3):
        table.apply(
            spark.range(key, key + 1, numPartitions=1).withColumn(REMOVE, lit(True))
        )
    assert len(table.superseded_paths()) == 3
    assert table.read().count() == 49_997


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    df = make_table(spark, [(1, "a", 1), (2, "b", 2)])
    table = KeyedTable(spark, str(tmp_path)).create(df, ["item"], sync_version=1)
    failing_df = df.withColumn(
        REMOVE, when(col("item") == 1, True).otherwise(raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.apply(failing_df, sync_version=2)
    reopened = KeyedTable(spark, str(tmp_path))
    assert (to_multiset(reopened.read()), reopened.notes) == (
        to_multiset(df),
        {"sync_version": 1},
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_concurrent_writer_cannot_overwrite_revision(spark, tmp_path):
    df = make_table(spark, [(1, "a", 1)])
    first_writer = KeyedTable(spark, str(tmp_path)).create(df, ["item"])
    second_writer = KeyedTable(spark, str(tmp_path))
    first_writer.apply(df.withColumn(REMOVE, lit(True)))
    with pytest.raises(FileExistsError):
        second_writer.apply(df.withColumn(REMOVE, lit(False)))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "value long, day date")

    unchanged_day = date(2025, 3, 1)
    replaced_day = date(2025, 3, 2)
    table = PartitionedTable(spark, str(tmp_path)).create(
        make_df((1, unchanged_day), (2, replaced_day), (3, None)), "day"
    )
    original_files = table.read([unchanged_day]).inputFiles()
    table.replace(make_df((4, replaced_day)), [replaced_day, None])
    assert to_multiset(PartitionedTable(spark, str(tmp_path)).read()) == to_multiset(
        [(1, unchanged_day), (4, replaced_day)]
    )
    assert table.read([unchanged_day]).inputFiles() == original_files
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(
        [(1, unchanged_day), (4, replaced_day)]
    )
    assert sorted(path.name for path in tmp_path.glob("day=*")) == [
        "day=2025-03-01",
        "day=2025-03-02",
    ]
    assert [
        spark.read.parquet(path).first().value for path in table.superseded_paths()
    ] == [2, 3]


@pytest.mark.parametrize("moves_done", [0, 1, 2])
def test_interrupted_partition_swap_completes_on_reopen(
    spark, tmp_path, monkeypatch, moves_done
):
    day = date(2025, 3, 1)
    original_move = HadoopDirectory.move
    move_counter = count()

    def failing_move(*args):
        if next(move_counter) == moves_done:
            raise OSError("power cut")
        original_move(*args)

    df = spark.createDataFrame([(1, day), (2, None)], "value long, day date")
    table = PartitionedTable(spark, str(tmp_path)).create(df, "day", step=0)
    monkeypatch.setattr(HadoopDirectory, "move", failing_move)
    with pytest.raises(OSError, match="power cut"):
        table.replace(spark.createDataFrame([(3, day)], df.schema), [None], step=1)
    reopened = PartitionedTable(spark, str(tmp_path))
    assert (to_multiset(reopened.read()), reopened.notes) == (
        to_multiset([(3, day)]),
        {"step": 1},
    )


def test_version_range_read_prunes_buckets(spark, tmp_path):
    range_df = StoredLog.write(
        make_change_log(spark, CHANGES).rows, f"{tmp_path}/log", bucket_versions=30
    ).read(start=65)
    assert {Path(file).parent.name for file in range_df.inputFiles()} == {
        "version_bucket=2",
        "version_bucket=3",
    }
    assert to_multiset(range_df.drop("version_bucket")) == to_multiset(
        change for change in CHANGES if change.change_version > 65
    )


def test_operators_prune_buckets_before_start_version(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    log = make_change_log(spark, CHANGES)
    StoredLog.write(log.rows, f"{tmp_path}/log", bucket_versions=30)
    changes_df = changes_since(
        read_log(spark, f"{tmp_path}/log", "item").with_retention(50), 65
    )
    assert to_multiset(changes_df) == to_multiset(changes_since(log, 65))
    assert get_scan_metric(changes_df, "numPartitions") == 2


def test_repeated_compaction_preserves_later_net_changes_and_change_count(
    spark, tmp_path
):
    log = make_change_log(spark, CHANGES)
    compacted_once = compact_log(log, 40, f"{tmp_path}/once").as_change_log("item")
    compacted_twice = compact_log(
        compacted_once, 70, f"{tmp_path}/twice"
    ).as_change_log("item")
    assert (
        compacted_twice.rows.count() < compacted_once.rows.count() < len(set(CHANGES))
    )
    assert compacted_twice.rows.agg(F.sum(FOLDED_CHANGES)).first()[0] == len(
        set(CHANGES)
    )
    assert to_multiset(changes_since(compacted_twice, 70)) == to_multiset(
        changes_since(log, 70)
    )
    assert compacted_twice.values == log.values


def test_compacted_log_rejects_reads_before_compaction_horizon(spark, tmp_path):
    log = make_change_log(spark, CHANGES)
    source_df = make_table(spark, [])
    compact_log(log, 60, f"{tmp_path}/log")
    compacted = read_log(spark, f"{tmp_path}/log", "item")
    assert to_multiset(table_as_of(compacted, source_df, 60)) == to_multiset(
        table_as_of(log, source_df, 60)
    )
    expired_reads = [
        (table_as_of, source_df, 59),
        (changes_since, 0),
        (changes_since, ALL_HISTORY),
        (row_history,),
    ]
    for read_fn, *args in expired_reads:
        with pytest.raises(HistoryExpiredError):
            read_fn(compacted, *args)


def test_failed_metadata_write_leaves_no_partial_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        HadoopDirectory, "write_note", Mock(side_effect=OSError("power cut"))
    )
    with pytest.raises(OSError, match="power cut"):
        expire_log(make_change_log(spark, CHANGES), 50, f"{tmp_path}/log")
    assert not list(tmp_path.iterdir())


def test_expired_log_rejects_reads_before_oldest_version(spark, tmp_path):
    log = make_change_log(spark, CHANGES)
    expire_log(log, 50, f"{tmp_path}/log")
    reopened = read_log(spark, f"{tmp_path}/log", "item")
    assert to_multiset(changes_since(reopened, 50)) == to_multiset(
        changes_since(log, 50)
    )
    with pytest.raises(HistoryExpiredError):
        changes_since(reopened, 49)


def test_intermediate_results_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_configured_shared_directory():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
