"""Dependency analysis for changed rows and commits.

Both operators are iterative, and the number of iterations is logarithmic in the length of the longest
chain. Every iteration is materialized, so losing an executor recomputes only part of one iteration.
Intermediate results are cleaned up after the final iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from rowtide.functions.columns import union_all
from rowtide.model import FEED_VERSION, VERSION, ChangeLog
from rowtide.operators.components import connected_components
from rowtide.operators.feed import get_latest_versions
from rowtide.scaling.joins import spread_join
from rowtide.scaling.windows import SlicedOrdering, apply_to_ordered_groups, total
from rowtide.workspace import materialize, materialize_with_cleanup


def find_affected_descendants(
    log: ChangeLog, table: DataFrame, parent_column: str, since: int
) -> DataFrame:
    """Return the rows of a parent-child hierarchy that changed after `since`, along with their descendants.

    `changed_id` is the nearest changed ancestor (or the row itself), `hops` the distance to it and
    `changed_version` its latest version. A changed parent counts even if it is missing from the table.
    Cycles are handled safely.

    Uses pointer jumping: each iteration replaces a row's ancestor pointer with that ancestor's own pointer,
    doubling the distance covered. Distances are contiguous, so the search stops once an iteration resolves no rows.
    """
    return materialize_with_cleanup(
        table.sparkSession,
        lambda: _find_changed_ancestors(log, table, parent_column, since),
    )


def _find_changed_ancestors(
    log: ChangeLog, table: DataFrame, parent_column: str, since: int
) -> DataFrame:
    (key,) = log.keys
    changed_keys = get_latest_versions(log, since)
    is_resolved = col(FEED_VERSION).isNotNull()
    pointers = materialize(
        table.select(key, parent_column, lit(True).alias("_in_table"))
        .join(changed_keys, key, "full")
        .select(
            key,
            "_in_table",
            when(is_resolved, col(key)).otherwise(col(parent_column)).alias("_up"),
            when(is_resolved, 0).otherwise(1).alias("hops"),
            FEED_VERSION,
        )
        .filter(col("_up").isNotNull())
    )
    resolved = [pointers.filter(is_resolved)]
    while all(pointers.agg(count_if(is_resolved), count_if(~is_resolved)).first()):
        unresolved = pointers.filter(~is_resolved)
        targets = union_all([*resolved, unresolved]).select(
            col(key).alias("_up"), struct("_up", "hops", FEED_VERSION).alias("_next")
        )
        pointers = materialize(
            spread_join(
                unresolved, targets, ["_up"], spread_by=[key], how="inner"
            ).select(
                key,
                "_in_table",
                "_next._up",
                expr("hops + _next.hops").alias("hops"),
                f"_next.{FEED_VERSION}",
            )
        )
        resolved.append(pointers.filter(is_resolved))
    return (
        union_all(resolved)
        .filter("_in_table")
        .select(
            key,
            col("_up").alias("changed_id"),
            "hops",
            col(FEED_VERSION).alias("changed_version"),
        )
    )


def independent_commit_groups(log: ChangeLog, since: int) -> DataFrame:
    """Split the versions after `since` into groups that share no keys and can be replayed in parallel.

    `group_version` is the group's minimum version, `group_commits` its size and `replay_position` the
    version's 1-based position in the group.
    """
    changes = log.after(since)
    key_versions = changes.select(*log.keys, VERSION).distinct()
    # Linking each commit to the key's first commit gives the same components as linking every pair.
    first_versions = changes.groupBy(*log.keys).agg(F.min(VERSION).alias("_first"))
    edges = spread_join(
        key_versions,
        first_versions,
        log.keys,
        spread_by=[VERSION],
        how="inner",
        like=changes,
    )
    components = connected_components(
        edges.select(VERSION, "_first")
    ).withColumnRenamed("node", VERSION)
    members = changes.select(VERSION).distinct().join(components, VERSION, "left")
    members = materialize(
        members.select(VERSION, coalesce("component", VERSION).alias("group_version"))
    )

    def count_preceding_commits(
        commits: DataFrame, ordering: SlicedOrdering
    ) -> DataFrame:
        return ordering.preceding(commits, _earlier=total(lit(1)))

    group_sizes = members.groupBy("group_version").agg(
        count("*").alias("group_commits")
    )
    ranked = apply_to_ordered_groups(
        members, ["group_version"], [VERSION], count_preceding_commits
    )
    return spread_join(
        ranked, group_sizes, ["group_version"], spread_by=[VERSION], like=members
    ).select(
        VERSION,
        "group_version",
        "group_commits",
        (coalesce("_earlier", lit(0)) + 1).alias("replay_position"),
    )
