"""Connected components of a graph with integer node IDs, computed by graph contraction.

Each iteration relabels every node with the smallest ID among itself and its neighbours, until no edges remain.
Labels are then propagated back through the merges in reverse order. This contracts stars and cliques quickly
but barely shortens a sorted chain. After an iteration with poor contraction, nodes therefore choose among
their lower-ID neighbours by hash, which removes a roughly constant fraction of any chain
(based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rowtide.scaling.joins import SaltingPlan
from rowtide.workspace import materialize, materialize_with_cleanup

# Contraction is poor if more than this fraction of the edges remains after an iteration.
_POOR_CONTRACTION_RATIO = 0.75


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, the smallest reachable node ID.

    Nodes with only self-loops are excluded. The result is materialized and intermediate results are cleaned up.
    """
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(raw_edges: DataFrame) -> DataFrame:
    edges = materialize(_normalize_edges(raw_edges))
    iterations = []
    use_hash = False
    edge_count = edges.count()
    while edge_count:
        merges = materialize(
            _find_merge_targets(edges, seed=len(iterations) if use_hash else None)
        )
        salting = SaltingPlan.of(
            edges.select(explode(array("a", "b")).alias("node")),
            ["node"],
            spread_by=["other"],
        )
        iterations.append((merges, salting))
        for _ in range(2):
            edges = salting.join(edges.toDF("node", "other"), merges, "inner").select(
                "other", "into"
            )
        edges = materialize(_normalize_edges(edges))
        previous_edge_count = edge_count
        edge_count = edges.count()
        use_hash = (
            not use_hash and edge_count > _POOR_CONTRACTION_RATIO * previous_edge_count
        )

    labels = edges.limit(0).toDF("node", "component")
    for merges, salting in reversed(iterations):
        labelled = replace(salting, on=["into"], spread_by=["node"]).join(
            merges, labels.toDF("into", "component")
        )
        labels = labelled.select(
            "node", coalesce("component", "into").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    """Pick each `node`'s merge target `into`: itself or a lower-ID neighbour, by minimum ID (or hash, if seeded)."""

    def sort_key(name: str) -> Column:
        return col(name) if seed is None else xxhash64(lit(seed), name)

    target = when(sort_key("a") < sort_key("node"), col("a")).otherwise(col("node"))
    candidates = edges.select("a", explode(array("a", "b")).alias("node")).select(
        "node", target.alias("into")
    )
    return candidates.groupBy("node").agg(
        min_by("into", sort_key("into")).alias("into")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges as (a, b) with a < b, dropping self-loops."""
    endpoints = [col(name).cast("bigint") for name in edges.columns]
    return (
        edges.select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .filter("a < b")
        .distinct()
    )
