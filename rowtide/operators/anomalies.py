"""Anomaly detection for commits, using per-writer baselines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    signum,
    sqrt,
    struct,
    when,
    zip_with,
)

from rowtide.model import VERSION, WRITER, ChangeLog
from rowtide.operators.activity import commit_profiles
from rowtide.scaling.joins import spread_join
from rowtide.workspace import materialize

DEFAULT_THRESHOLD = 4.0
DEFAULT_PRIOR_COMMITS = 10

# Lower bound on the standard deviation of log(size), for writers whose commit sizes barely vary.
_MIN_SIZE_STDDEV = 0.25
# Changes within a commit aren't independent. This correlation caps a commit's effective sample size at 50.
_CORRELATION_WITHIN_COMMIT = 0.02


def score_commits(
    logs: Iterable[ChangeLog],
    commits: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    prior_commits: int = DEFAULT_PRIOR_COMMITS,
) -> DataFrame:
    """Return each commit with its writer's baseline, anomaly scores in standard deviations, and a `finding`.

    A commit is a 'mass_delete' if its delete ratio is unusually high (`delete_score`) and its delete count exceeds
    the baseline's 84th percentile commit size. Otherwise it is 'oversized' if it is unusually large (`size_score`).

    Each writer's baseline is shrunk toward the pooled baseline of all writers. The writer's weight increases
    smoothly with its commit count and reaches 0.5 at `prior_commits`.
    """
    changes = col("changes")
    deletes = col("deletes")
    # Wrap the writer in an array to make the join key null-safe.
    profiles = materialize(
        commit_profiles(logs, commits).withColumn("_writer", array(WRITER))
    )
    writer_stats = profiles.groupBy("_writer").agg(
        _aggregate_baseline().alias("_own"), count("*").alias("_commits")
    )
    weight = 1 / (1 + (prior_commits / col("_commits")) ** 2)
    baselines = writer_stats.withColumn(
        "_pooled", profiles.select(_aggregate_baseline()).scalar()
    ).select(
        "_writer", _blend_baselines(col("_own"), col("_pooled"), weight).alias("_usual")
    )
    joined = spread_join(profiles, baselines, ["_writer"], spread_by=[VERSION])

    median = col("_usual.sizes")[0]
    p84 = col("_usual.sizes")[1]
    delete_ratio = col("_usual.delete_share")
    metrics = {
        "usual_changes": median,
        "usual_delete_share": delete_ratio,
        "size_score": log(changes / median)
        / greatest(log(p84 / median), lit(_MIN_SIZE_STDDEV)),
        "delete_score": _binomial_deviance_residual(
            deletes / changes, delete_ratio, changes
        ),
    }
    is_mass_delete = (col("delete_score") > threshold) & (deletes > p84)
    is_oversized = col("size_score") > threshold
    finding = when(is_mass_delete, "mass_delete").when(is_oversized, "oversized")
    return joined.withColumns(metrics).select(
        *profiles.drop("_writer").columns, *metrics, finding.alias("finding")
    )


def _aggregate_baseline() -> Column:
    """Aggregate commit profiles into a baseline. Commits are weighted equally so a mass delete can't dominate it."""
    # In a normal distribution, the 84th percentile is one standard deviation above the median.
    sizes = percentile_approx("changes", [0.5, 0.84])
    # Smooth with a pseudocount of 0.5 to keep the ratio strictly between 0 and 1.
    delete_ratio = (F.sum(col("deletes") / col("changes")) + 0.5) / (count("*") + 1)
    return struct(sizes.alias("sizes"), delete_ratio.alias("delete_share"))


def _blend_baselines(per_writer: Column, pooled: Column, weight: Column) -> Column:
    """Interpolate from the `pooled` to the `per_writer` baseline by `weight`, using a log scale for sizes."""
    sizes = zip_with(
        per_writer["sizes"],
        pooled["sizes"],
        lambda size, prior: prior * (size / prior) ** weight,
    )
    delete_ratio = (
        weight * per_writer["delete_share"] + (1 - weight) * pooled["delete_share"]
    )
    return struct(sizes.alias("sizes"), delete_ratio.alias("delete_share"))


def _binomial_deviance_residual(
    observed: Column, expected: Column, n_changes: Column
) -> Column:
    """Return the signed square root of the binomial deviance between the `observed` and `expected` proportions."""

    def relative_entropy(p: Column, q: Column) -> Column:
        return when(p > 0, p * log(p / q)).otherwise(0.0)

    effective_n = n_changes / (1 + (n_changes - 1) * _CORRELATION_WITHIN_COMMIT)
    deviance = (
        2
        * effective_n
        * (
            relative_entropy(observed, expected)
            + relative_entropy(1 - observed, 1 - expected)
        )
    )
    return signum(observed - expected) * sqrt(greatest(deviance, lit(0.0)))
