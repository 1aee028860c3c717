"""Near-duplicate clustering with ProbMinHash signatures, LSH banding, exact verification and connected components.

Two texts are candidates if their signatures match in a band, and share an edge if their exact similarity reaches the
threshold. Bucket sizes aren't capped, and candidate pairs are never materialized as rows:

1. Exact duplicates are collapsed to one text.
2. Buckets with the same minimum id, their pivot, form a group. Each text is shuffled once to each of its groups.
3. Each group is split into blocks of bounded size. One task verifies a block and emits at most one edge per text.
4. Across a group's blocks, only texts not yet in the group's largest cluster can add an edge. Their blocks are compared
   with every other block. So the cost is linear for a large cluster, and higher only for the texts outside it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from rowtide.llm import probminhash
from rowtide.llm.arrays import build_list_array
from rowtide.llm.runtime import apply_text_kernel, sanitize_text
from rowtide.llm.words import Words
from rowtide.operators.components import connected_components
from rowtide.scaling.joins import SaltingPlan, spread_join
from rowtide.scaling.sizing import sift
from rowtide.workspace import materialize, materialize_with_cleanup

# Each text counts as at least this many bytes, which bounds the number of texts per block.
_MIN_LOAD = 2048
# One in this many texts is replicated to a second block of its group, so that clusters connect across blocks.
_BRIDGE_INTERVAL = 8
# A text is keyed by its minimum id and a 64-bit hash, which distinguishes different texts with the same id.
_TEXT_KEY = ["node", "variant"]
_MEMBER_KEY = ["pivot", *_TEXT_KEY]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for near-duplicate matching and candidate generation.

    With the defaults, a pair at the threshold becomes a candidate with probability 0.9999. `block_bytes` is the
    amount of text per block; it affects memory use and run time, but never the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.bands <= 64):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and there must be 1 to 64 bands"
            )


def near_duplicate_classes(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the minimum id in its connected component) and `is_duplicate` for each row.

    Texts without words, including null and empty ones, match only exact duplicates. Rows with the same id are treated
    as one document, which is connected to anything that one of its texts matches. Rows with a null id are excluded
    from matching: their `class_id` is null and `is_duplicate` is false.
    """
    docs = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    docs = docs.withColumn("variant", xxhash64("text"))
    sketches = materialize(
        docs.select(
            "doc_id",
            "variant",
            unhex(sha2("text", 256)).alias("digest"),
            greatest(octet_length("text"), lit(_MIN_LOAD)).alias("load"),
            apply_text_kernel(
                partial(_lsh_buckets, matching=matching), "array<bigint>", "text"
            ).alias("buckets"),
        )
    )
    sketches_with_id = sketches.filter(col("doc_id").isNotNull())
    text_aggs = [first(name).alias(name) for name in ("variant", "load", "buckets")]
    distinct_sketches = materialize(
        sketches_with_id.groupBy("digest").agg(
            F.min("doc_id").alias("node"), *text_aggs
        )
    )
    exact_matches = spread_join(
        sketches_with_id.select("doc_id", "digest"),
        distinct_sketches.select("digest", "node"),
        ["digest"],
        ["doc_id"],
    )

    members = materialize(_group_members(distinct_sketches))
    candidate_docs, _ = sift(
        docs.withColumnRenamed("doc_id", "node"), members.select(*_TEXT_KEY)
    )
    # Deduplicate on the join key used below, so that both steps share one shuffle and sort of the texts.
    texts = candidate_docs.dropDuplicates(_TEXT_KEY)
    salting_plan = SaltingPlan.of(members, ["pivot"], spread_by=_TEXT_KEY)
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum("load") / matching.block_bytes).alias("blocks")
    )
    members = materialize(
        salting_plan.join(members, block_counts, "inner").join(texts, _TEXT_KEY)
    )

    edges = _verify_candidates(_intra_block_tiles(members), matching).union(
        exact_matches.select("doc_id", "node")
    )
    components = connected_components(edges)
    multi_block_members = members.filter("blocks > 1")
    tiles = _cross_block_tiles(
        materialize(_with_labels(multi_block_members.drop("text"), components)),
        salting_plan,
        matching,
    )
    tiles = tiles.join(multi_block_members.select(*_MEMBER_KEY, "text"), _MEMBER_KEY)
    label_mapping = connected_components(_verify_candidates(tiles, matching))

    labelled = _with_labels(sketches.select(col("doc_id").alias("node")), components)
    sample_source = components.toDF("node", "label")
    merged = spread_join(
        labelled,
        label_mapping.toDF("label", "merged"),
        ["label"],
        spread_by=["node"],
        like=sample_source,
    )
    result = merged.select(
        col("node").alias("doc_id"), coalesce("merged", "label").alias("class_id")
    )
    return result.withColumn("is_duplicate", ~col("doc_id").eqNullSafe(col("class_id")))


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep one row per cluster, with all its columns: the one with the lowest id, then the lowest text hash.

    Rows with a null id are always kept. Only rows that may be duplicates or have a repeated id are shuffled.
    """

    def find_affected_ids() -> DataFrame:
        id_counts = (
            near_duplicate_classes(docs, matching)
            .dropna()
            .groupBy("doc_id", "is_duplicate")
            .count()
        )
        return id_counts.filter("is_duplicate OR count > 1")

    affected_ids = materialize_with_cleanup(docs.sparkSession, find_affected_ids)
    has_id = col("doc_id").isNotNull()
    keyed_docs = docs.filter(has_id).select(
        col("doc_id").cast("bigint"), struct("*").alias("doc")
    )
    candidate_docs, unaffected = sift(keyed_docs, affected_ids.select("doc_id"))
    deduped_by_id = candidate_docs.groupBy("doc_id").agg(
        min_by("doc", xxhash64("doc.text")).alias("doc")
    )
    deduped = unaffected.union(
        deduped_by_id.join(affected_ids.filter("is_duplicate"), "doc_id", "left_anti")
    )
    return deduped.select("doc.*").union(docs.filter(~has_id))


def _group_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return one row per text and group. `bands` is a bitmask of the buckets the text shares with the group's pivot."""
    entries = distinct_sketches.select(
        *_TEXT_KEY, "load", posexplode("buckets").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    pivots = materialize(buckets.filter("size > 1").drop("size"))
    candidate_entries, _ = sift(entries, pivots.select("bucket"))
    return (
        spread_join(
            materialize(candidate_entries),
            pivots,
            ["bucket"],
            spread_by=_TEXT_KEY,
            how="inner",
        )
        .groupBy("pivot", *_TEXT_KEY)
        .agg(
            bit_or(expr("shiftleft(1L, band)")).alias("bands"),
            F.max("load").alias("load"),
        )
    )


def _with_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").select(
        *nodes.columns, coalesce("component", "node").alias("label")
    )


def _block(n_blocks: Column | str, seed: int = 0) -> Column:
    return pmod(xxhash64("pivot", *_TEXT_KEY, lit(seed)), n_blocks)


def _intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign group members to one verification tile per block."""
    bridge_block = when(
        _block(lit(_BRIDGE_INTERVAL), seed=1) == 0, _block("blocks", seed=2)
    )
    tile_ids = array_distinct(array_compact(array(_block("blocks"), bridge_block)))
    return members.select(
        "pivot",
        explode(tile_ids).alias("tile"),
        "bands",
        col("node").alias("label"),
        "text",
    )


def _cross_block_tiles(
    members: DataFrame, salting_plan: SaltingPlan, matching: MatchConfig
) -> DataFrame:
    """Build a tile for each pair of blocks in a group where at least one is outside the largest cluster.

    Blocks outside the largest cluster are numbered first.
    """
    cluster_sizes = members.groupBy("pivot", "label").agg(F.sum("load").alias("load"))
    groups = cluster_sizes.groupBy("pivot").agg(
        max_by("label", struct("load", "label")).alias("largest"),
        ceil(F.max("load") / matching.block_bytes).alias("inside"),
        ceil((F.sum("load") - F.max("load")) / matching.block_bytes).alias("outside"),
    )
    in_largest_cluster = col("label") == col("largest")
    n_outside_blocks = col("outside")
    n_blocks = expr("inside + outside")
    block_id = when(in_largest_cluster, n_outside_blocks + _block("inside")).otherwise(
        _block(n_outside_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest_cluster, n_outside_blocks).otherwise(n_blocks) - 1
    )
    tile_id = least("own", "partner") * n_blocks + greatest("own", "partner")
    return (
        salting_plan.join(members, groups.filter(n_outside_blocks > 0), "inner")
        .select("*", block_id.alias("own"), explode(partner_blocks).alias("partner"))
        .filter("own != partner")
        .select("pivot", tile_id.alias("tile"), *_TEXT_KEY, "bands", "label")
    )


def _verify_candidates(tiles: DataFrame, matching: MatchConfig) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, matching)

    return tiles.groupBy("pivot", "tile").applyInArrow(
        verify, "label bigint, linked bigint"
    )


def _lsh_buckets(texts: pa.Array, matching: MatchConfig) -> pa.Array:
    shingles = Words(texts).shingles(matching.shingle_words)
    non_empty_indices = np.flatnonzero(np.diff(shingles.offsets))
    keys = probminhash.band_keys(shingles, matching.bands, matching.band_size)[
        non_empty_indices
    ]
    return build_list_array(
        keys.ravel(), np.repeat(non_empty_indices, matching.bands), len(texts)
    )


def _link_tile(tile: pa.Table, matching: MatchConfig) -> pa.Table:
    """Merge the labels of similar candidates in a tile, skipping pairs that are already in the same cluster."""
    shingles = Words(tile["text"].combine_chunks()).shingles(matching.shingle_words)
    initial_labels = tile["label"].to_numpy()
    band_masks = tile["bands"].to_numpy()
    labels = initial_labels.copy()
    threshold = matching.threshold - 1e-9
    for i, upper_bounds in enumerate(probminhash.similarity_upper_bounds(shingles)):
        is_candidate = (
            (upper_bounds >= threshold)
            & (band_masks & band_masks[i] != 0)
            & (labels != labels[i])
        )
        for j in np.flatnonzero(is_candidate[:i]):
            if (
                labels[i] != labels[j]
                and probminhash.similarity(shingles, i, j) >= threshold
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    is_changed = labels != initial_labels
    return pa.table({"label": initial_labels[is_changed], "linked": labels[is_changed]})
