"""Parallel greedy selection of points that are a minimum distance apart.

Selecting the first point, then the next one at least `gap` after it, and so on, is a sequential traversal.
However, the traversal can enter a segment of the range at no more than `gap + 1` points, so each segment
precomputes the exit for every candidate entry point. These jumps form the same problem on far fewer points.
Solving it recursively gives each segment its actual entry point, from which it is traversed independently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rowtide.functions.columns import floor_div, union_all
from rowtide.workspace import materialize

# Each task processes one segment: at most _MAX_POINTS points, or twice the gap if that is larger.
_MAX_POINTS = 1_000_000
_MAX_FAN_OUT = 256


def select_spaced_points(
    points: DataFrame,
    position_col: str,
    gap: int,
    output_col: str,
    max_fan_out: int = _MAX_FAN_OUT,
) -> DataFrame:
    """Greedily select points at least `gap` apart and number them from 0 in `output_col`.

    `points` should be materialized. Positions must be distinct integers with a minimum of 0.
    """
    max_position = points.agg(F.max(position_col)).first()[0] or 0
    if gap > max_position:
        return points.where(col(position_col) == 0).withColumn(
            output_col, lit(0).cast("bigint")
        )
    fan_out = min(max(_MAX_POINTS // gap, 2), max_fan_out)

    # A jump starts at position `at`, selects `picks` points and resumes at the first point at or after `reach`.
    def traverse(jumps: DataFrame, segment_width: int) -> DataFrame:
        segment = floor_div(col("at"), segment_width)
        if segment_width > max_position:
            entries = jumps.where("at = 0").select("at", lit(0).alias("picks"))
        else:
            segment_jumps = jumps.groupBy(segment).applyInPandas(
                _make_segment_jumper(gap, segment_width), jumps.schema
            )
            entries = traverse(materialize(segment_jumps), segment_width * fan_out)
        jumps_with_entries = union_all([jumps, entries.withColumn("reach", lit(-1))])
        return jumps_with_entries.groupBy(segment).applyInPandas(
            _make_segment_walker(), "at bigint, picks bigint"
        )

    position = col(position_col).cast("bigint")
    steps = points.select(
        position.alias("at"),
        (position + gap).alias("reach"),
        lit(1).cast("bigint").alias("picks"),
    )
    return points.join(
        traverse(steps, gap * fan_out).toDF(position_col, output_col), position_col
    )


# The pandas functions are closures, which Spark serializes by value, so executors don't need this package.


def _make_segment_jumper(gap: int, segment_width: int):
    def compute_segment_jumps(jumps: pd.DataFrame) -> pd.DataFrame:
        """Return one jump across the whole segment for each candidate entry point."""
        positions, reach, picks = (
            jumps.sort_values("at")[["at", "reach", "picks"]].to_numpy().T
        )
        next_idx = np.searchsorted(positions, reach)
        entry_idx = np.arange(
            min(
                np.searchsorted(
                    positions, positions[0] // segment_width * segment_width + gap
                )
                + 1,
                len(positions),
            )
        )
        current_idx = entry_idx.copy()
        pick_counts = picks[entry_idx]
        while (active := next_idx[current_idx] < len(positions)).any():
            current_idx[active] = next_idx[current_idx[active]]
            pick_counts[active] += picks[current_idx[active]]
        return pd.DataFrame(
            {
                "at": positions[entry_idx],
                "reach": reach[current_idx],
                "picks": pick_counts,
            }
        )

    return compute_segment_jumps


def _make_segment_walker():
    def traverse_segment(rows: pd.DataFrame) -> pd.DataFrame:
        """Return the points visited from the entry row (`reach` = -1), each with its count of earlier picks."""
        positions, reach, picks = (
            rows[rows["reach"] >= 0]
            .sort_values("at")[["at", "reach", "picks"]]
            .to_numpy()
            .T
        )
        visited = []
        for entry_position, pick_count in rows.loc[
            rows["reach"] < 0, ["at", "picks"]
        ].to_numpy():
            idx = np.searchsorted(positions, entry_position)
            while idx < len(positions):
                visited.append((positions[idx], pick_count))
                idx, pick_count = (
                    np.searchsorted(positions, reach[idx]),
                    pick_count + picks[idx],
                )
        return pd.DataFrame(visited, columns=["at", "picks"], dtype="int64")

    return traverse_segment
