"""Tests for JDBC feeds using embedded Derby, which ships with Spark and runs in the test JVM without a port."""

from __future__ import annotations

import json
import re
import sqlite3
import uuid

import pytest
from rowtide.cli import main
from tests.compare import to_multiset
from tests.logs import expected_feed, random_changes, replay

CHANGES = random_changes(seed=11)
TABLE = replay(CHANGES[::2])
CONSTANT_QUERY = "SELECT {} AS n FROM SYSIBM.SYSDUMMY1".format


class Derby:
    def __init__(self, spark):
        system = spark._jvm.java.lang.System
        url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        self.connection = spark._jvm.java.sql.DriverManager.getConnection(
            f"{url};create=true"
        )
        self.options = {
            "URL": url,
            "driver": "org.apache.derby.jdbc.EmbeddedDriver",
            "queryTimeout": "60",
            "dbtable": "app.items",
            "changeLog": "changes",
            "primaryKeyColumns": "item",
        }

    def execute(self, statement: str) -> None:
        self.connection.createStatement().execute(statement)

    def insert(self, table: str, rows) -> None:
        for row in rows:
            self.execute(
                f"INSERT INTO {table} VALUES ({', '.join('NULL' if v is None else repr(v) for v in row)})"
            )

    def create_log(self, name: str, key_columns: str) -> None:
        header = "change_version BIGINT, change_seq BIGINT, change_op VARCHAR(1)"
        self.execute(f"CREATE TABLE {name} ({header}, {key_columns})")


@pytest.fixture
def derby(spark):
    database = Derby(spark)
    database.execute(
        'CREATE TABLE items ("item" BIGINT PRIMARY KEY, "shelf" VARCHAR(9), "units" BIGINT)'
    )
    database.create_log("changes", '"item" BIGINT')
    database.insert("items", TABLE)
    database.insert("changes", (change[:4] for change in CHANGES))
    yield database
    database.connection.close()


def test_cli_reads_and_follows_database(spark, derby, tmp_path):
    options_path = tmp_path / "options.json"
    options_path.write_text(json.dumps(derby.options))
    main(
        [
            "read-database",
            str(options_path),
            "--out",
            f"{tmp_path}/range",
            "--end",
            "80",
        ]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/range")) == to_multiset(
        expected_feed(CHANGES, TABLE, end=80)
    )
    main(
        [
            "follow-database",
            str(options_path),
            "--sink",
            f"{tmp_path}/sink",
            "--checkpoint",
            f"{tmp_path}/checkpoint",
        ]
    )
    sink_df = spark.read.parquet(f"{tmp_path}/sink").drop("batch_no", "first_batch_no")
    assert to_multiset(sink_df) == to_multiset(expected_feed(CHANGES, TABLE))
