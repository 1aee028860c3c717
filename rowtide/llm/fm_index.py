"""An FM-index over one shard's sequence of integer symbols, with vectorised queries.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet tree is laid out
level by level, as in Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

from __future__ import annotations

import numpy as np

from rowtide.llm.arrays import expand_list_indices, run_starts


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(self._ones_before[-1] + popcounts[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet matrix with one bit vector per symbol bit. Each level stably partitions the symbols, zeros first."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        for bit in range(alphabet.bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each query symbol, count all smaller symbols plus the equal symbols before its position.

        `symbols` defaults to the symbols stored at `positions`. Levels start at the least significant bit, so the
        symbols end up sorted and a single traversal of the levels gives the sum of both counts.
        """
        for bit, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive `symbols`, with suffixes sampled every `sample_every` text positions."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1], alphabet=int(text.max()))
        is_sampled = suffixes % sample_every == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase `symbols[start:end]`. Symbols absent from the text must be negative.

        Returns the first matching suffix array row and the match count for each phrase.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active, depth = np.flatnonzero(ends > starts), 0
        while len(active):
            depth += 1
            next_symbols = symbols[ends[active] - depth]
            low[active] = self._transform.sorted_rank(low[active], next_symbols)
            high[active] = np.where(
                next_symbols < 0,
                low[active],
                self._transform.sorted_rank(high[active], next_symbols),
            )
            active = active[
                (low[active] < high[active]) & (ends[active] - depth > starts[active])
            ]
        return low, high - low

    def locate(
        self, first_rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match reported by `find`."""
        phrase_indices, row_offsets = expand_list_indices(counts)
        rows = first_rows[phrase_indices] + row_offsets
        positions = np.empty(len(phrase_indices), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return phrase_indices, positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end with a unique 0 sentinel.

    Suffixes are first sorted by as many leading symbols as fit in an int64. Ties are then broken by the rank of the
    suffix `depth` positions later, which doubles the sorted prefix length on each iteration.
    """
    size = len(text)
    bit_width = max(int(text.max()).bit_length(), 1)
    depth = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bit_width
        keys[: size - offset] |= text[offset:]

    suffixes = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    rows = tied = np.arange(size, dtype=np.int32)
    while len(rows):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = run_starts(keys[order])
        suffixes[rows] = tied
        ranks[tied] = groups = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = groups[unresolved].astype(np.int64) * size + ranks[tied + depth]
        depth *= 2
    return suffixes
