"""Detect and remove benchmark passages in a corpus, using one FM-index per shard.

Each task indexes its documents shard by shard and searches each index for every benchmark window (n-gram). The
corpus is never shuffled. The benchmark is broadcast in blocks of bounded size, with one pass per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    col,
    greatest,
    lit,
    struct,
)

from rowtide.llm.arrays import (
    code_point_offsets,
    expand_list_indices,
    build_list_array,
    merge_ranges,
    build_struct_array,
)
from rowtide.llm.fm_index import FmIndex
from rowtide.llm.runtime import apply_text_kernel, sanitize_text
from rowtide.llm.spans import replace_spans, unwrap_with_text
from rowtide.llm.words import Words
from rowtide.workspace import materialize

_OVERLAP_SCHEMA = (
    "struct<n_words: bigint, item_ids: array<string>, "
    "spans: array<struct<start: bigint, end: bigint, first_word: bigint, words: bigint>>>"
)
# Separator symbol appended to each document in a shard. Word codes start above this value.
_BOUNDARY = 1


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document as contaminated if benchmark windows cover at least 1 / `one_word_in` of its words.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. `shard_bytes` is the
    text size per index and `block_bytes` is the benchmark text size per broadcast; neither affects the result.
    """

    window_words: int = 13
    one_word_in: int = 20
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Compute the overlap between each row of `docs` and the items (`item_id`, `text`) in `benchmark`.

    The result has `doc_id`, `n_words`, `n_hit` (words covered by a matching window), `item_ids` (sorted strings),
    `contaminated` and the merged `spans` to remove. Null texts have no words. Rows are evaluated independently,
    regardless of id. Items with a null id count towards `n_hit` but are not listed, and `item_ids` is deduplicated.
    """
    return _with_overlap(docs.select("doc_id", "text"), benchmark, rule).select(
        "doc.doc_id",
        "overlap.n_words",
        _matched_word_count().alias("n_hit"),
        array_sort(array_distinct(array_compact("overlap.item_ids"))).alias("item_ids"),
        _is_contaminated(rule).alias("contaminated"),
        "overlap.spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `benchmark_overlap` flags as contaminated and return the rest unchanged."""
    return (
        _with_overlap(docs, benchmark, rule)
        .filter(~_is_contaminated(rule))
        .select("doc.*")
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return all rows, with the spans found by `benchmark_overlap` removed from their text."""
    return unwrap_with_text(
        _with_overlap(docs, benchmark, rule),
        replace_spans(col("doc.text"), col("overlap.spans")),
    )


def _matched_word_count() -> Column:
    return aggregate(
        "overlap.spans.words", lit(0).cast("bigint"), lambda acc, count: acc + count
    )


def _is_contaminated(rule: ContaminationRule) -> Column:
    return _matched_word_count() * rule.one_word_in >= greatest(
        "overlap.n_words", lit(1)
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Wrap each row in a `doc` struct and add its `overlap`, accumulated over one pass per benchmark block."""
    result = docs.select(
        struct("*").alias("doc"), lit(None).cast(_OVERLAP_SCHEMA).alias("overlap")
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, rule.block_bytes)
    ):
        windows = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkWindows.of(items, rule.window_words)
        )
        known_cols = col("overlap.spans"), col("overlap.item_ids")
        overlap = apply_text_kernel(
            partial(_search_shard, windows),
            _OVERLAP_SCHEMA,
            "doc.text",
            *known_cols,
            slice_bytes=rule.shard_bytes,
        )
        result = (materialize(result) if block_index else result).withColumn(
            "overlap", overlap
        )
    return result


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield one or more blocks of items, each at most `block_bytes`. An oversized item gets its own block."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    block, current_bytes = [], 0
    for item in items.toLocalIterator():
        item_bytes = len(f"{item.item_id} {item.text}".encode())
        if block and current_bytes + item_bytes > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += item_bytes
    yield block


@dataclass(frozen=True)
class _BenchmarkWindows:
    """A tokenised benchmark block, with the start and end word offsets and the item index of each window."""

    item_ids: pa.Array
    words: pa.DictionaryArray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, block: Sequence[Row], window_words: int) -> _BenchmarkWindows:
        words = Words(pa.array([item.text for item in block], pa.large_string()))
        item_indices, positions = expand_list_indices(
            np.maximum(words.counts - window_words + 1, np.minimum(words.counts, 1))
        )
        starts = words.offsets[item_indices] + positions
        ends = starts + np.minimum(words.counts[item_indices], window_words)
        item_ids = pa.array([item.item_id for item in block], pa.string())
        return cls(
            item_ids, words.strings().dictionary_encode(), starts, ends, item_indices
        )


def _search_shard(
    block: Broadcast, texts: pa.Array, known_spans: pa.Array, known_items: pa.Array
) -> pa.Array:
    windows, words = block.value, Words(texts)
    starts, ends, (doc_indices, item_indices) = _find_occurrences(words, windows)

    flat_spans = known_spans.flatten()
    known_starts = (
        words.offsets[pc.list_parent_indices(known_spans).to_numpy()]
        + flat_spans.field("first_word").to_numpy()
    )
    starts = np.append(starts, known_starts)
    ends = np.append(ends, known_starts + flat_spans.field("words").to_numpy())
    doc_indices = np.append(doc_indices, pc.list_parent_indices(known_items).to_numpy())
    order = np.argsort(doc_indices, kind="stable")
    item_ids = pa.concat_arrays(
        [windows.item_ids.take(item_indices), known_items.flatten()]
    ).take(order)
    return build_struct_array(
        n_words=words.counts,
        item_ids=build_list_array(item_ids, doc_indices[order], len(texts)),
        spans=_build_spans(words, *merge_ranges(starts, ends)),
    )


def _find_occurrences(
    words: Words, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word offsets of every window match, and the distinct (document, item) index pairs."""
    encoded = words.strings().dictionary_encode()
    text = np.insert(
        encoded.indices.to_numpy() + _BOUNDARY + 1, words.offsets[1:], _BOUNDARY
    )
    index = FmIndex(text)
    codes = (
        pc.add(pc.index_in(windows.words.dictionary, encoded.dictionary), _BOUNDARY + 1)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.find(
        codes[windows.words.indices.to_numpy()], windows.starts, windows.ends
    )

    # Windows with the same length and first suffix array row are the same phrase. Deduplicate to locate it only once.
    matched = np.flatnonzero(counts)
    lengths = windows.ends - windows.starts
    keys = lengths[matched] * (len(text) + 1) + first_rows[matched]
    matched = matched[np.argsort(keys)]
    _, group_starts, group_sizes = np.unique(
        np.sort(keys), return_index=True, return_counts=True
    )
    phrase_indices, positions = index.locate(
        first_rows[matched[group_starts]], counts[matched[group_starts]]
    )

    doc_indices = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, side="right"
        )
        - 1
    )
    starts = positions - doc_indices
    pair_docs, pair_phrases = np.unique([doc_indices, phrase_indices], axis=1)
    pair_indices, group_positions = expand_list_indices(group_sizes[pair_phrases])
    item_indices = windows.items[
        matched[group_starts[pair_phrases[pair_indices]] + group_positions]
    ]
    return (
        starts,
        starts + lengths[matched[group_starts]][phrase_indices],
        np.unique([pair_docs[pair_indices], item_indices], axis=1),
    )


def _build_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Convert a shard's sorted word ranges to one list of spans per document."""
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    byte_offsets = np.stack(
        [
            words.text_offsets[doc_indices] + 1,
            words.starts[starts],
            words.ends[ends - 1],
        ]
    )
    doc_start, char_start, char_end = code_point_offsets(words.data, byte_offsets)
    first_words = starts - words.offsets[doc_indices]
    spans = build_struct_array(
        start=char_start - doc_start,
        end=char_end - doc_start,
        first_word=first_words,
        words=ends - starts,
    )
    return build_list_array(spans, doc_indices, len(words.counts))
