"""The longest common subsequence (LCS) of two lists of lines, computed in linear space.

See Hirschberg, "A linear space algorithm for computing maximal common subsequences" (1975), and Hyyrö,
"Bit-parallel LCS-length computation revisited" (2004).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

# Process columns in blocks of this many bits to bound the size of the match masks on very long pages.
_STRIP = 8192


def lcs_indices(lines: Sequence[Hashable], other_lines: Sequence[Hashable]) -> set[int]:
    """Return the indices in `lines` of a longest common subsequence with `other_lines`."""
    common = set(lines) & set(other_lines)
    indices = [i for i, line in enumerate(lines) if line in common]
    aligned = _align(
        [lines[i] for i in indices], [line for line in other_lines if line in common], 0
    )
    return {indices[i] for i in aligned}


def _align(lines: list, other_lines: list, offset: int) -> Iterator[int]:
    if lines == other_lines or (len(lines) == 1 and lines[0] in other_lines):
        yield from range(offset, offset + len(lines))
    elif len(lines) > 1 and other_lines:
        mid = len(lines) // 2
        forward = _lcs_lengths(lines[:mid], other_lines)
        backward = _lcs_lengths(lines[mid:][::-1], other_lines[::-1])[::-1]
        split = max(range(len(forward)), key=lambda i: forward[i] + backward[i])
        yield from _align(lines[:mid], other_lines[:split], offset)
        yield from _align(lines[mid:], other_lines[split:], offset + mid)


def _lcs_lengths(lines: list, other_lines: list) -> list[int]:
    """Return the LCS length of `lines` and each prefix of `other_lines`, starting with the empty prefix."""
    carries, increments = [0] * len(lines), []
    for start in range(0, len(other_lines), _STRIP):
        block, match_masks = other_lines[start : start + _STRIP], {}
        for bit, line in enumerate(block):
            match_masks[line] = match_masks.get(line, 0) | 1 << bit
        row = block_mask = (1 << len(block)) - 1
        for i, line in enumerate(lines):
            matched = row & match_masks.get(line, 0)
            total = row + matched + carries[i]
            row, carries[i] = (total | row - matched) & block_mask, total >> len(block)
        increments += [bit == "0" for bit in reversed(f"{row:0{len(block)}b}")]
    return list(accumulate(increments, initial=0))
