"""SimHash fingerprints and near-duplicate search within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling" (2007).
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from rowtide.llm.runtime import apply_text_kernel
from rowtide.llm.words import Words
from rowtide.scaling.joins import spread_join
from rowtide.workspace import materialize

FINGERPRINT_BITS = 64
# The self-join within each (table, prefix) bucket is split into tiles of about this many fingerprints per side.
TILE_SIZE = 256

# Lookup table from byte value to per-bit votes: +1 for a set bit, -1 otherwise.
_VOTES = 2.0 * ((np.arange(256)[:, None] >> np.arange(8)) & 1) - 1


def simhash(text: Column | str, term_words: int = 2) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a bigint.

    Terms are shingles of `term_words` words. Each term votes for the bits of its hash, weighted by log-scaled
    term frequency. Tied bits are set to 0, so null, empty and wordless texts have fingerprint 0.
    """
    return apply_text_kernel(
        partial(_fingerprints, term_words=term_words), "bigint", text
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_close_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Find all unique pairs of distinct `fingerprint` values within Hamming distance `radius`.

    Returns `fingerprint`, `other` (the larger value) and `distance`. Nulls and duplicates are ignored.

    Fingerprints are split into `blocks` blocks, so a close pair matches on at least `blocks - radius` of them.
    Each such combination of blocks forms the prefix of one permuted table, and only fingerprints with the same
    prefix are compared.
    """
    masks = [lit(mask).cast("bigint") for mask in _table_masks(radius, blocks)]
    bucket_keys = ["table", "prefix"]
    fingerprint = col("fingerprint")
    other = col("other")

    def get_prefixes(bits: Column) -> Column:
        return array(*[bits.bitwiseAND(mask) for mask in masks])

    distinct = materialize(fingerprints.select(fingerprint).dropna().distinct())
    entries = distinct.select(
        fingerprint, posexplode(get_prefixes(fingerprint)).alias(*bucket_keys)
    )
    bucket_sizes = materialize(
        entries.groupBy(*bucket_keys).count().filter("count > 1")
    )
    candidates = materialize(
        spread_join(
            entries, bucket_sizes, bucket_keys, spread_by=["fingerprint"], how="inner"
        )
    )

    grid_size = ceil(col("count") / TILE_SIZE)
    salt = pmod(xxhash64(fingerprint), grid_size)
    all_salts = explode(sequence(lit(0), grid_size - 1))
    left = candidates.select(
        *bucket_keys, salt.alias("row"), all_salts.alias("column"), fingerprint
    )
    right = candidates.select(
        *bucket_keys,
        all_salts.alias("row"),
        salt.alias("column"),
        fingerprint.alias("other"),
    )
    first_common_table = (
        array_position(get_prefixes(fingerprint.bitwiseXOR(other)), 0) - 1
    )
    return (
        left.join(right, [*bucket_keys, "row", "column"])
        .withColumn("distance", hamming_distance(fingerprint, other))
        .filter(
            (fingerprint < other)
            & (col("distance") <= radius)
            & (col("table") == first_common_table)
        )
        .select(fingerprint, other, "distance")
    )


def with_close_counts(df: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Add `n_close`, the number of other rows within Hamming distance `radius`.

    Requires `doc_id` and `fingerprint` columns. Duplicate rows count each other, and a null fingerprint yields null.
    Rows with identical fingerprints are counted by aggregation rather than compared pairwise.
    """
    wrapped = materialize(df.select("doc_id", "fingerprint", struct("*").alias("row")))
    exact_counts = wrapped.groupBy("fingerprint").agg(count("*").alias("n"))
    pairs = materialize(find_close_pairs(wrapped, radius, blocks).drop("distance"))
    neighbors = pairs.union(pairs.select("other", "fingerprint")).join(
        exact_counts.toDF("other", "n"), "other"
    )
    counts = (
        exact_counts.unionByName(neighbors.drop("other"))
        .groupBy("fingerprint")
        .agg((F.sum("n") - 1).alias("n"))
    )
    joined = spread_join(wrapped, counts, ["fingerprint"], spread_by=["doc_id"])
    return joined.select(col("row").withField("n_close", col("n")).alias("row")).select(
        "row.*"
    )


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return a signed 64-bit mask of the prefix bits for each permuted table."""
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"a radius of {radius} needs more blocks than that, and at most {FINGERPRINT_BITS}; got {blocks}"
        )
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, blocks - radius)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _fingerprints(texts: pa.Array, term_words: int) -> pa.Array:
    terms = Words(texts).shingles(term_words)
    # Round weights to integers so that sums are exact regardless of order.
    weights = np.rint(16 * (1 + np.log(terms.counts)))
    bin_offsets = terms.owners * 256
    vote_totals = [
        np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ _VOTES
        for byte in terms.hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(np.hstack(vote_totals) > 0, axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )
