"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text's bytes (Xia et al., "FastCDC", 2016). In each sliding window of word
starts, the one with the minimum hash becomes a chunk boundary. Boundaries depend only on nearby text, so a passage
is chunked the same way wherever it appears, and an insertion affects only the surrounding chunks. Hashes and digests
use normalized words, so matching ignores case, punctuation and whitespace.

Chunks are short so that little of a duplicate passage is left behind. In a large corpus, however, nearly every short
chunk also occurs elsewhere. The digests of consecutive chunks are therefore combined, and a chunk is a duplicate only
if it is part of a run that appears in full in another document. Only these run digests are grouped and joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    explode,
    lit,
    size,
    when,
    xxhash64,
)

from rowtide.llm.arrays import (
    GOLDEN_GAMMA,
    code_point_offsets,
    to_byte_buffers,
    hash_ranges,
    build_list_array,
    mix64,
    run_starts,
    build_struct_array,
)
from rowtide.llm.runtime import apply_text_kernel
from rowtide.llm.spans import replace_in_texts
from rowtide.llm.words import Words
from rowtide.scaling.joins import spread_join
from rowtide.scaling.sizing import sift
from rowtide.workspace import materialize, materialize_with_cleanup

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
_HASH_BYTES = 16
# 16 bytes can span 16 words. Use only the last few, or preceding text would affect boundaries deep into a passage.
_HASH_WORDS = 3
_GEAR_TABLE = mix64(GOLDEN_GAMMA * np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# Lowest UTF-8 lead byte for U+3000 and above. These scripts use no spaces, so each character counts as a word.
_IDEOGRAPH_LEAD_BYTE = 0xE3
_INVERSE_GOLDEN_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_CLEANED_SCHEMA = f"struct<shared_chars: bigint, spans: {_SPANS_SCHEMA}, text: string>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. A chunk has at most `window_words` words, and about half as many on average.

    Chunks count as duplicates only in runs of at least `min_run_words` words, so common phrases are kept. Chunks
    that straddle either end of a passage differ between documents and are also kept. They contain at most
    `2 * window_words + 2` of its words, regardless of word length. With the defaults that is about 10 words and
    never more than 22, so every duplicate passage of 50 words or more is detected.
    """

    window_words: int = 10
    min_run_words: int = 28

    def __post_init__(self):
        if min(self.window_words, self.min_run_words) < 1:
            raise ValueError("windows and runs must have at least one word")


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a lower `doc_id`.

    The result has `doc_id`, `shared_chars` (characters in passages shared with any other document), `removed_chars`,
    the removed `spans` and the remaining `text`. Duplicates within a document, or between rows with the same id, are
    ignored. Rows with a null id are excluded from matching and keep their text. A null text stays null.

    Only texts that may share a passage are shuffled and chunked a second time.
    """
    docs = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("row"))
    shared_runs = materialize_with_cleanup(
        docs.sparkSession, partial(_find_shared_runs, docs, chunking)
    )
    candidates, unmatched = sift(docs, shared_runs.select("row"))

    cleaned = apply_text_kernel(
        partial(_remove_copied_runs, chunking=chunking),
        _CLEANED_SCHEMA,
        "text",
        col("owned"),
        col("copied"),
    )
    zero = lit(0).cast("bigint")
    removed_chars = aggregate(
        "cleaned.spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return (
        candidates.join(shared_runs, "row", "left")
        .withColumn("cleaned", cleaned)
        .select(
            "doc_id",
            "cleaned.shared_chars",
            removed_chars.alias("removed_chars"),
            "cleaned.spans",
            when(size("cleaned.spans") > 0, col("cleaned.text"))
            .otherwise(col("text"))
            .alias("text"),
        )
        .union(
            unmatched.select("doc_id", zero, zero, array().cast(_SPANS_SCHEMA), "text")
        )
    )


def _find_shared_runs(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return shared run digests per `row`: `owned` where it has the run's lowest `doc_id`, and `copied` otherwise."""
    digests = apply_text_kernel(
        partial(_distinct_digests, chunking=chunking), "array<bigint>", "text"
    )
    chunked = materialize(
        docs.filter(col("doc_id").isNotNull()).select(
            "doc_id", "row", digests.alias("digests")
        )
    )
    runs = chunked.select("doc_id", "row", explode("digests").alias("digest"))
    doc_id_ranges = runs.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = materialize(doc_id_ranges.filter("first < last").drop("last"))
    candidate_runs, _ = sift(runs, duplicates.select("digest"))
    return (
        spread_join(
            candidate_runs,
            duplicates,
            ["digest"],
            spread_by=["row"],
            how="inner",
            like=runs,
        )
        .groupBy("row")
        .agg(
            collect_set(when(col("doc_id") == col("first"), col("digest"))).alias(
                "owned"
            ),
            collect_set(when(col("doc_id") > col("first"), col("digest"))).alias(
                "copied"
            ),
        )
    )


class Chunks:
    """Content-defined chunks for a slice of texts. A text's chunks cover it exactly, unless it has no words."""

    def __init__(self, texts: pa.Array, window_words: int):
        words = Words(texts)
        word_bytes, byte_offsets = to_byte_buffers(words.strings())
        is_start = word_bytes >= _IDEOGRAPH_LEAD_BYTE
        is_start[byte_offsets[:-1]] = True
        word_starts = np.flatnonzero(is_start)
        text_starts = np.searchsorted(
            word_starts, byte_offsets[words.offsets[:-1][words.counts > 0]]
        )

        cut_points = _window_minima(
            _hashes_before(word_bytes, word_starts, text_starts),
            text_starts,
            window_words,
        )
        boundaries = np.append(word_starts[cut_points], len(word_bytes))
        self.digests = hash_ranges(word_bytes, boundaries[:-1], boundaries[1:])
        self.word_offsets = np.append(cut_points, len(word_starts))

        first_words = np.searchsorted(byte_offsets, boundaries[:-1], side="right") - 1
        self.data = words.data
        self.origins = words.text_offsets[:-1] + 1
        self.owners = words.owners[first_words]
        starts = words.starts[first_words] + boundaries[:-1] - byte_offsets[first_words]
        self.starts = np.where(
            run_starts(self.owners), self.origins[self.owners], starts
        )
        self.ends = np.minimum(
            np.append(self.starts, len(self.data))[1:],
            words.text_offsets[self.owners + 1],
        )

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end (in code points) of each contiguous span of chunks in `mask`."""
        starts = np.flatnonzero(run_starts(mask) | run_starts(self.owners))
        stops = np.append(starts, len(mask))[1:]
        starts, stops = starts[mask[starts]], stops[mask[starts]]
        text_indices = self.owners[starts]
        byte_offsets = np.stack(
            [self.origins[text_indices], self.starts[starts], self.ends[stops - 1]]
        )
        text_starts, span_starts, span_ends = code_point_offsets(
            self.data, byte_offsets
        )
        return text_indices, span_starts - text_starts, span_ends - text_starts


class ChunkRuns:
    """The shortest runs of at least `min_run_words` words that start or end at each chunk of a slice.

    Any longer run is covered by the minimal runs it contains, so only these need to be compared.
    """

    def __init__(self, texts: pa.Array, chunking: ChunkingConfig):
        self.chunks = chunks = Chunks(texts, chunking.window_words)
        word_offsets = chunks.word_offsets
        boundaries = np.arange(len(chunks.word_offsets))
        stops = np.searchsorted(word_offsets, word_offsets + chunking.min_run_words)
        extra_stops = np.flatnonzero(~np.isin(boundaries, stops))
        extra_starts = (
            np.searchsorted(
                word_offsets,
                word_offsets[extra_stops] - chunking.min_run_words,
                side="right",
            )
            - 1
        )
        starts = np.append(boundaries, extra_starts)
        stops = np.append(stops, extra_stops)

        valid = np.flatnonzero((starts >= 0) & (stops < len(boundaries)))
        valid = valid[chunks.owners[starts[valid]] == chunks.owners[stops[valid] - 1]]
        valid = valid[np.argsort(starts[valid], kind="stable")]
        self.firsts = starts[valid]
        self.stops = stops[valid]
        self.owners = chunks.owners[starts[valid]]
        self.digests = _polynomial_hashes(chunks.digests, self.firsts, self.stops).view(
            np.int64
        )

    def among(self, digests: pa.Array) -> np.ndarray:
        """Return a mask of the runs whose digest appears in their own text's list in `digests`."""
        lookup_keys = (
            digests.flatten().to_numpy() + pc.list_parent_indices(digests).to_numpy()
        )
        return pc.is_in(
            pa.array(self.digests + self.owners), pa.array(lookup_keys)
        ).to_numpy(zero_copy_only=False)

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end (in code points) of each span covered by the runs in `mask`."""
        count_at = partial(np.bincount, minlength=len(self.chunks.word_offsets))
        coverage = np.cumsum(count_at(self.firsts[mask]) - count_at(self.stops[mask]))
        return self.chunks.spans(coverage[:-1] > 0)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte, doubling the window size on each vectorized pass."""
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _HASH_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _hashes_before(
    word_bytes: np.ndarray, word_starts: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return the rolling hash before each word start, limited to the last `_HASH_WORDS` words of the same text."""
    hashes = np.insert(gear_hashes(word_bytes), 0, 0)
    first_words = np.repeat(text_starts, np.diff(text_starts, append=len(word_starts)))
    window_starts = word_starts[
        np.maximum(first_words, np.arange(len(word_starts)) - _HASH_WORDS)
    ]
    return (
        hashes[word_starts]
        - (
            hashes[window_starts]
            << np.minimum(word_starts - window_starts, _HASH_BYTES)
        )
    ).astype(np.uint16)


def _window_minima(
    hashes: np.ndarray, text_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the indices of words that start a text or have the minimum hash among `window` consecutive words in it.

    Ties go to the leftmost word. A sequence of one repeated word is therefore split at every word, and such
    sequences produce the same runs regardless of their length.
    """
    minima = (hashes.astype(np.int64) + 1) << 32 | np.arange(len(hashes))
    minima[text_starts] = text_starts
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    is_cut_point = np.zeros(len(hashes), bool)
    is_cut_point[minima & 0xFFFFFFFF] = True
    is_cut_point[text_starts] = True
    return np.flatnonzero(is_cut_point)


def _polynomial_hashes(
    digests: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of digests from a single prefix sum."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(digests), base))
        for base in (GOLDEN_GAMMA, _INVERSE_GOLDEN_GAMMA)
    )
    prefix_sums = np.insert(np.cumsum(digests * powers), 0, 0)
    return (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]


def _distinct_digests(texts: pa.Array, chunking: ChunkingConfig) -> pa.Array:
    runs = ChunkRuns(texts, chunking)
    unique_indices = np.sort(
        np.unique(runs.digests + runs.owners, return_index=True)[1]
    )
    return build_list_array(
        runs.digests[unique_indices], runs.owners[unique_indices], len(texts)
    )


def _remove_copied_runs(
    texts: pa.Array, owned: pa.Array, copied: pa.Array, chunking: ChunkingConfig
) -> pa.Array:
    """Remove the `copied` runs from each text. Only modified texts are returned; the rest are empty strings."""
    runs = ChunkRuns(texts, chunking)
    is_copied = runs.among(copied)
    shared_rows, starts, ends = runs.spans(is_copied | runs.among(owned))
    shared_chars = np.bincount(shared_rows, ends - starts, len(texts)).astype(np.int64)
    affected_rows, starts, ends = runs.spans(is_copied)
    spans = build_list_array(
        build_struct_array(start=starts, end=ends), affected_rows, len(texts)
    )
    affected_texts = pc.if_else(
        np.isin(np.arange(len(texts)), affected_rows), texts, ""
    )
    return build_struct_array(
        shared_chars=shared_chars,
        spans=spans,
        text=replace_in_texts(affected_texts, spans),
    )
