"""Fixtures shared by all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from rowtide import build_session
from rowtide.scaling import sizing
from rowtide.streaming import runner
from tests.ledgers import make_edge_case_tables, write_ledger


def shared_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run many short queries, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_ledger(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_ledger(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["data", "awkward", "empty"])
def ledger_dir(request) -> str:
    """Parametrize a test over the standard, edge-case and empty databases."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffled_joins(configure):
    """Disable adaptive query execution and automatic broadcast joins."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def large_tables(monkeypatch):
    """Force the library to use its large-table query plans for every table."""
    monkeypatch.setattr(sizing, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "MAX_FILTER_SHARE", 1)


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a stream and fails its n-th batch after all writes, before the checkpoint commit."""

    def run_until_crash(start, batch: int = 1) -> None:
        original_scope = runner.scratch_scope
        completed = []

        @contextmanager
        def failing_scope(session):
            with original_scope(session):
                yield
            completed.append(session)
            if len(completed) == batch:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(runner, "scratch_scope", failing_scope)
            start().awaitTermination()

    return run_until_crash
