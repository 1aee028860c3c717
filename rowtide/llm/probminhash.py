"""Probability Jaccard similarity of weighted shingles, computed exactly or estimated from signatures.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions" (2018),
and Ertl, "ProbMinHash" (2020). Shingles are weighted by their occurrence count. If no shingle repeats within a
text, the similarity equals the standard Jaccard index.
"""

from __future__ import annotations

import numpy as np

from rowtide.llm.arrays import GOLDEN_GAMMA, mix64
from rowtide.llm.words import Shingles

# Maximum number of cells in each of the two matrices that `similarity_upper_bounds` multiplies.
_BOUND_CELLS = 1 << 21


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute `size` registers per text. Two texts match in a register with probability equal to their similarity.

    Each shingle seeds a Poisson process whose rate is its weight and whose arrivals go to random registers. Each
    register stores the shingle that arrives first. A shingle stops once every register of its text has an arrival
    earlier than its latest one, so most shingles of a long text need only one or two draws. Draws are vectorized
    across the active shingles, in batches of increasing size. Texts without shingles get an all-zero signature.
    """
    min_arrivals = np.full(shingles.n_texts * size, np.inf)
    signatures = np.zeros(len(min_arrivals), np.uint64)
    hashes = shingles.hashes
    text_indices = shingles.owners
    weights = shingles.counts
    last_arrivals, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(n_draws, n_draws + 1 + n_draws // 2, dtype=np.uint64)
        bits = mix64(hashes + (GOLDEN_GAMMA * draw_indices)[:, None])
        wait_times = -np.log(((bits >> 32) + 0.5) / 2**32) / weights
        arrivals = last_arrivals + (
            np.cumsum(wait_times, axis=0) if len(draw_indices) > 1 else wait_times
        )
        registers = text_indices * size + ((bits & 0xFFFFFFFF) * size >> 32).astype(
            np.int64
        )
        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(arrivals == min_arrivals[registers])
        signatures[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, size).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        text_indices = text_indices[active]
        weights = weights[active]
        last_arrivals = arrivals[-1][active]
        n_draws += len(draw_indices)
    return signatures.reshape(-1, size)


def band_keys(shingles: Shingles, bands: int, band_size: int) -> np.ndarray:
    """Return an LSH key per text and band: a signed hash of the band number and its `band_size` registers."""
    registers = compute_signatures(shingles, bands * band_size).reshape(
        -1, bands, band_size
    )
    keys = GOLDEN_GAMMA * np.arange(1, bands + 1, dtype=np.uint64)
    for position in range(band_size):
        keys = mix64(keys + registers[:, :, position])
    return keys.view(np.int64)


def similarity(shingles: Shingles, left: int, right: int) -> float:
    """Return the exact similarity of two texts: the sum over shared shingles i of 1 / sum_j max(x_j/x_i, y_j/y_i)."""
    x = shingles.counts[shingles.of(left)]
    y = shingles.counts[shingles.of(right)]
    _, x_indices, y_indices = np.intersect1d(
        shingles.hashes[shingles.of(left)],
        shingles.hashes[shingles.of(right)],
        assume_unique=True,
        return_indices=True,
    )
    # With shingles sorted by ascending x/y, the maximum is the y term for j <= i and the x term for j > i.
    order = np.argsort(x[x_indices] / y[y_indices])
    shared_x = x[x_indices[order]]
    shared_y = y[y_indices[order]]
    x_suffix_sums = x.sum() - np.cumsum(shared_x)
    y_prefix_sums = y.sum() - shared_y.sum() + np.cumsum(shared_y)
    return float(np.sum(1 / (x_suffix_sums / shared_x + y_prefix_sums / shared_y)))


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Compute an upper bound on the similarity of every pair of texts with a single matrix product.

    If shared shingles account for fractions s and t of the two texts' weights, the similarity is at most
    1 / (1/s + 1/t - 1). Only shingles that occur in multiple texts get a column. Column collisions can only
    overestimate the fractions, so the bound still holds.
    """
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    width = max(
        1, min(np.count_nonzero(doc_freqs > 1), _BOUND_CELLS // shingles.n_texts)
    )
    columns = np.empty(len(doc_freqs), np.int64)
    columns[np.argsort(-doc_freqs, kind="stable")] = np.arange(len(doc_freqs)) % width
    shared = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    text_indices = shingles.owners[shared]
    fractions = (
        shingles.counts[shared]
        / np.bincount(shingles.owners, shingles.counts)[text_indices]
    )
    weights = np.bincount(
        text_indices * width + columns[shingle_ids[shared]],
        fractions,
        shingles.n_texts * width,
    )
    weights = weights.reshape(-1, width).astype(np.float32)

    reciprocals = weights @ np.sign(weights).T
    # Add a margin for float32 rounding error.
    reciprocals += 1e-3
    np.reciprocal(reciprocals, out=reciprocals)
    return 1 / (reciprocals + reciprocals.T - 1)
