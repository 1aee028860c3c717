"""Tests for batch boundaries and graph algorithms against sequential reference implementations."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest

from rowtide import workspace
from rowtide.files import HadoopDirectory
from rowtide.operators.components import connected_components
from rowtide.plans.spacing import select_spaced_points
from rowtide.plans.versions import next_versions, pending_versions
from tests.compare import to_multiset
from tests.logs import group_changes_by_item, random_changes

CHANGES = random_changes(seed=3, count=400, items=300)
LATEST_VERSIONS = sorted(
    item_changes[-1].change_version
    for item_changes in group_changes_by_item(CHANGES).values()
)


def expected_next_batch(start: int, max_changes: int) -> list[int]:
    """Return the version of each feed row in the next batch after `start`."""
    pending = [version for version in LATEST_VERSIONS if version > start]
    return [
        version for version in pending if version <= pending[: max_changes or None][-1]
    ]


def test_multilevel_spacing_matches_sequential_scan(spark):
    rng = random.Random(4)
    positions = list(
        accumulate((rng.choice([1, 1, 1, 2, 3, 60]) for _ in range(150)), initial=0)
    )
    expected = [0]
    for position in positions:
        if position >= expected[-1] + 5:
            expected.append(position)
    points = spark.createDataFrame([(position,) for position in positions], "at long")
    assert to_multiset(
        select_spaced_points(points, "at", 5, "number", max_fan_out=8).select(
            "number", "at"
        )
    ) == to_multiset(enumerate(expected))


def test_connected_components_are_labeled_by_min_node_id(spark):
    chain = range(-20, 20)
    star = range(100, 400)
    inward_star = range(600, 700)
    ring = [500, 501, 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((100, leaf) for leaf in star),
        *((699, leaf) for leaf in inward_star),
        *pairwise(ring * 2),
    ]
    components = connected_components(
        spark.createDataFrame([*edges, (900, 900)], "x long, y long")
    )
    assert to_multiset(components) == to_multiset(
        (node, nodes[0]) for nodes in (chain, star, inward_star, ring) for node in nodes
    )
    assert "Arrow" not in components._jdf.queryExecution().executedPlan().toString()


def test_connected_components_cleans_up_intermediate_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        workspace,
        "shared_folder",
        lambda session: HadoopDirectory(session, str(tmp_path)),
    )
    components = connected_components(
        spark.createDataFrame(list(pairwise(range(4))), "x long, y long")
    )
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
    assert to_multiset(components) == to_multiset((node, 0) for node in range(4))
