"""Word tokenization and shingling for an Arrow slice of texts.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are case-folded, so results
don't depend on the locale or Unicode version.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    GOLDEN_GAMMA,
    from_byte_buffers,
    expand_list_indices,
    hash_ranges,
    mix64,
    lengths_to_offsets,
    run_starts,
    encode_utf8,
)

# Lowercases word bytes and maps all other bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# Shingles are sorted by a packed 64-bit key: the text index in the high bits, the hash in this many low bits.
_HASH_BITS = 48


class Words:
    """Tokenized texts. `starts` and `ends` are word byte offsets in `data`, where a space precedes each text."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = encode_utf8(texts, prefix=" ")
        self._folded = self.data.tobytes().translate(_CASE_FOLD_TABLE) + b"\0"
        is_word_byte = np.frombuffer(self._folded, np.uint8) != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_ranges(
            np.frombuffer(self._folded, np.uint8), self.starts, self.ends
        )

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self._folded.translate(None, b"\0"), np.uint8)
        return from_byte_buffers(
            word_bytes, lengths_to_offsets(self.ends - self.starts), pa.large_string()
        )

    def shingles(self, width: int) -> Shingles:
        """Build shingles of `width` consecutive words. A shorter text with at least one word yields one shingle."""
        if len(self.counts) > 1 << (64 - _HASH_BITS):
            raise ValueError(f"{len(self.counts)} texts are too many for one slice")
        # Zero-pad each text so that shingles don't cross text boundaries.
        padding = width - 1
        size = len(self.starts) + padding * len(self.counts)
        padded_hashes = np.zeros(size + padding, np.uint64)
        padded_hashes[np.arange(len(self.starts)) + padding * self.owners] = self.hashes
        window_hashes = padded_hashes[:size].copy()
        for step in range(1, width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded_hashes[step : size + step]

        text_ids, positions = expand_list_indices(
            np.maximum(self.counts - padding, np.minimum(self.counts, 1))
        )
        hashes = mix64(
            window_hashes[self.offsets[text_ids] + padding * text_ids + positions]
        ) >> (64 - _HASH_BITS)
        sorted_keys = np.sort(text_ids.astype(np.uint64) << _HASH_BITS | hashes)
        first_indices = np.flatnonzero(run_starts(sorted_keys))
        distinct_keys = sorted_keys[first_indices]
        text_ids = (distinct_keys >> _HASH_BITS).astype(np.int64)
        return Shingles(
            hashes=mix64(distinct_keys & ((1 << _HASH_BITS) - 1)),
            counts=np.diff(first_indices, append=len(sorted_keys)),
            owners=text_ids,
            offsets=np.searchsorted(text_ids, np.arange(len(self.offsets))),
        )


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text, with their hashes, occurrence counts and text indices (`owners`)."""

    hashes: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def of(self, text_index: int) -> slice:
        """Return the slice that selects the shingles of the given text."""
        return slice(self.offsets[text_index], self.offsets[text_index + 1])
