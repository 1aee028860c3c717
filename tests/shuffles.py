"""Helpers for reading shuffle metrics. Adaptive query execution must be off, e.g. via the `shuffled_joins` fixture."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled_bytes(df: DataFrame) -> int:
    """Run the query and return its total uncompressed shuffle size in bytes."""
    return _sum_shuffle_metric(df, "dataSize")


def shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
