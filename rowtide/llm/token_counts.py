"""BPE token counting without materializing tokens: a word's count is its symbol count minus its merge count."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from rowtide.llm.arrays import lengths_to_offsets
from rowtide.llm.fragments import (
    FRAGMENT_SLICE_BYTES,
    FragmentCache,
    PreTokenizer,
    load_tokenizer,
    read_tokenizer,
)
from rowtide.llm.runtime import apply_text_kernel

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Count the tokens in a text using the byte-level BPE tokenizer in a `tokenizers` JSON file.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token. Null and empty
    texts return 0. The file is read on the driver and broadcast, so executors don't need access to it.
    """
    definition = read_tokenizer(tokenizer_path)
    model = json.loads(definition)["model"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"{tokenizer_path} must hold a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    kernel = partial(
        _count_tokens, SparkSession.active().sparkContext.broadcast(definition)
    )
    return apply_text_kernel(kernel, "bigint", text, slice_bytes=FRAGMENT_SLICE_BYTES)


def count_after_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left after applying all BPE merges, lowest rank first and leftmost on ties.

    Symbols are stored in a linked list and candidate pairs in a heap, so a word of n symbols takes O(n log n).
    Heap entries invalidated by an earlier merge are detected by a rank mismatch when popped.
    """
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    count = len(symbols)
    # A single empty symbol is the sentinel for both ends of the list.
    symbols = [*symbols, ""]
    prev_index = list(range(-1, count))
    next_index = list(range(1, count + 2))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], ""
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        count -= 1
        for first, second in (prev_index[left], left), (left, next_index[left]):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heappush(heap, (rank, first))
    return count


class _FragmentTokenCounter:
    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        model = json.loads(definition)["model"]
        self._splitter = PreTokenizer(tokenizer)
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def __call__(self, fragment: str) -> int:
        if word := self._splitter.latin_word(fragment):
            return self._count(word)
        segments = self._special.split(fragment)
        words = (word for segment in segments for word in self._splitter.words(segment))
        return len(segments) - 1 + sum(map(self._count, words))

    def _count(self, word: str) -> int:
        return count_after_merges([*word[:-1], word[-1] + self._word_end], self._ranks)


@lru_cache(maxsize=1)
def _get_token_count_cache(definition: str) -> FragmentCache:
    return FragmentCache(_FragmentTokenCounter(definition), pa.int64())


def _count_tokens(definition: Broadcast, texts: pa.Array) -> pa.Array:
    counts, offsets = _get_token_count_cache(definition.value).of_texts(texts)
    return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))
