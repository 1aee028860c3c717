"""Replica reconciliation tests: exact findings for edge cases, with minimal shuffle of value columns."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from rowtide import ChangeLog
from rowtide.operators.replica import reconcile
from tests.shuffles import shuffled_bytes

SYNCED_VERSION = 10


def build_change_log(spark, changes: list[tuple]) -> ChangeLog:
    df = spark.createDataFrame(changes, "id bigint, change_version bigint")
    return ChangeLog(
        df.selectExpr("*", "change_version AS change_seq", "'U' AS change_op"), "id"
    )


def collect_findings(result_df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, result_df.collect()), key=repr)


def test_null_keys_never_match_and_duplicate_keys_are_compared_pairwise(spark):
    source_rows = [
        (None, "a", 1),
        (1, "a", 1),
        (1, "b", 1),
        (2, None, None),
        (3, None, None),
        (4, "", 1),
        (5, "a", 1),
    ]
    replica_rows = [
        (None, "a", 1, None),
        *[(1, "a", 1, 12)] * 2,
        (3, None, None, 1),
        (4, None, 2, 20),
        (6, None, None, None),
    ]
    result_df = reconcile(
        spark.createDataFrame(
            replica_rows, "id bigint, name string, amount int, row_version bigint"
        ),
        build_change_log(
            spark,
            [
                (None, 30),
                (1, 11),
                (1, 13),
                (1, 13),
                (2, None),
                (4, 20),
                (5, SYNCED_VERSION),
                (6, 14),
            ],
        ),
        spark.createDataFrame(source_rows, "id bigint, name string, amount int"),
        SYNCED_VERSION,
    )
    assert result_df.columns == ["id", "finding", "differing_columns", "is_pending"]
    assert collect_findings(result_df) == [
        *[(1, "different", ["name"], True)] * 2,
        (2, "missing", [], False),
        (4, "different", ["name", "amount"], False),
        (5, "missing", [], False),
        (6, "extra", [], True),
        (None, "extra", [], False),
        (None, "missing", [], False),
    ]


def test_values_of_mismatched_rows_are_not_reshuffled(spark, shuffled_joins):
    # If the two sides differed only in literals, Spark would reuse one shuffle exchange for both.
    source_df = spark.range(500).selectExpr(
        "id", "id AS amount", *[f"id + {n} AS value{n}" for n in range(40)]
    )
    replica_dfs = [
        source_df.drop("amount").selectExpr(
            "*", f"id + {n} AS amount", "id AS row_version"
        )
        for n in (0, 1)
    ]
    match_bytes, mismatch_bytes = (
        shuffled_bytes(
            reconcile(df, build_change_log(spark, []), source_df, SYNCED_VERSION)
        )
        for df in replica_dfs
    )
    assert match_bytes < mismatch_bytes < 1.25 * match_bytes


def test_longer_strings_do_not_increase_shuffle_size(spark, shuffled_joins):
    def measure_shuffle_bytes(length: int) -> int:
        source_df = spark.range(100).selectExpr(
            "id", f"rpad(string(id), {length}, '.') AS note"
        )
        return shuffled_bytes(
            reconcile(
                source_df.selectExpr("*", "1L AS row_version"),
                build_change_log(spark, []),
                source_df,
                SYNCED_VERSION,
            )
        )

    assert measure_shuffle_bytes(10_000) == measure_shuffle_bytes(40)


def test_strings_of_any_length_compare_exactly(spark):
    suffixes = ["", " ", "e", "E", "\u00e9", "e\u0301"]
    strings = [
        None,
        *(
            "x" * length + suffix
            for length in (0, 30, 31, 32, 5000)
            for suffix in suffixes
        ),
    ]
    pairs = [(row_id, *pair) for row_id, pair in enumerate(product(strings, strings))]
    pairs_df = spark.createDataFrame(pairs, "id bigint, one string, other string")
    source_df = pairs_df.selectExpr("id", "one AS note")
    replica_df = pairs_df.selectExpr("id", "other AS note", "1L AS row_version")
    expected = [
        (row_id, "different", ["note"], False)
        for row_id, left, right in pairs
        if left != right
    ]
    assert collect_findings(
        reconcile(replica_df, build_change_log(spark, []), source_df, SYNCED_VERSION)
    ) == sorted(expected, key=repr)


def test_equality_respects_collations_and_casts_and_distinguishes_strings_from_digests(
    spark,
):
    source_df = spark.range(1).selectExpr(
        "id",
        "collate(repeat('a', 50), 'UTF8_LCASE') AS name",
        "'007' AS code",
        "repeat('a', 50) AS note",
    )
    replica_df = source_df.selectExpr(
        "id",
        "upper(name) AS name",
        "7 AS code",
        "string(unhex(sha2(note, 256))) AS note",
        "1L AS row_version",
    )
    assert collect_findings(
        reconcile(replica_df, build_change_log(spark, []), source_df, SYNCED_VERSION)
    ) == [(0, "different", ["note"], False)]


def test_matching_rows_shuffle_no_more_than_their_raw_columns(spark, shuffled_joins):
    source_df = spark.range(100).selectExpr("id * 2 AS id", "id AS amount")
    replica_df = source_df.selectExpr("*", "id AS row_version")
    result_df = reconcile(
        replica_df.selectExpr("*", "id AS own_column"),
        build_change_log(spark, []),
        source_df,
        SYNCED_VERSION,
    )
    assert shuffled_bytes(result_df) == sum(
        shuffled_bytes(df.repartition("id")) for df in (source_df, replica_df)
    )
