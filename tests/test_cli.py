"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from rowtide.cli import main
from rowtide.jobs import all_jobs, feeds
from tests.compare import to_multiset


@pytest.fixture
def follow(spark, small_data_dir, tmp_path) -> list[str]:
    table_args = [
        "--log",
        f"{small_data_dir}/stock_changes.parquet",
        "--table",
        f"{small_data_dir}/stock_levels.parquet",
    ]
    return [
        "follow",
        *table_args,
        "--sink",
        f"{tmp_path}/sink",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]


def test_follow_appends_feed_to_sink(spark, follow, small_data_dir, tmp_path):
    main(
        [
            *follow,
            "--keys",
            "depot_code,sku_id",
            "--start-version",
            "5000",
            "--max-changes",
            "100",
        ]
    )
    sink_df = spark.read.parquet(f"{tmp_path}/sink")
    assert sink_df.select("batch_no").distinct().count() > 1
    expected = feeds.enriched_feed_composite(spark, small_data_dir, start=5000)
    assert to_multiset(sink_df.drop("batch_no", "first_batch_no")) == to_multiset(
        expected
    )


def test_follow_show_prints_and_logs_each_batch(follow, capsys, caplog):
    main([*follow, "--keys", "depot_code,sku_id", "--show"])
    assert "SYS_CHANGE_OPERATION" in capsys.readouterr().out
    assert "batches 0 to 0 are in" in caplog.text


def test_invalid_config_exits_with_error_message(follow, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([*follow, "--keys", "colour"])
    assert "lacks the columns ['colour']" in capsys.readouterr().err


def test_job_parameters_are_exposed_as_cli_options(spark, small_data_dir, tmp_path):
    main(
        [
            "run",
            "change_batch",
            small_data_dir,
            "--start",
            "0",
            "--end",
            "70000000",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(
        feeds.change_batch(spark, small_data_dir, 0, 70_000_000)
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())
