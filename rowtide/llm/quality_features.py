"""Text quality features: character, word, repetition, line and sentence statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.arrays import hash_ranges
from rowtide.llm.words import Words

FEATURES = (
    "bytes",
    "upper_case_share",
    "digit_share",
    "space_share",
    "full_stop_share",
    "comma_share",
    "symbol_share",
    "non_ascii_share",
    "top_symbol_share",
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "function_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_shingle_share",
    "mean_line_length",
    "short_line_share",
    "finished_line_share",
    "repeated_line_share",
    "mean_sentence_words",
    "capitalised_sentence_share",
)

# The most common function words (stop words) in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for was with "
    "der die und den von zu das mit ist nicht "
    "le la les de des et un une est du "
    "el los las que y en por con una"
)


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_UPPER = _byte_class(string.ascii_uppercase)
_SENTENCE_END = _byte_class(".?!")
_SYMBOL = _byte_class(string.punctuation) & ~_byte_class(".,'\"-")
_BYTE_SHARES = {
    "upper_case_share": _UPPER,
    "digit_share": _byte_class(string.digits),
    "space_share": _byte_class(string.whitespace),
    "full_stop_share": _byte_class("."),
    "comma_share": _byte_class(","),
    "symbol_share": _SYMBOL,
    "non_ascii_share": np.arange(256) >= 0x80,
}
_FUNCTION_HASHES = Words(pa.array([_FUNCTION_WORDS])).hashes


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row per text and one column per name in FEATURES. Ratios and means over empty input are 0."""
    words = Words(texts)
    features = (
        _character_features(words)
        | _word_features(words)
        | _repetition_features(words)
        | _line_features(words)
    )
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean `values` in each segment delimited by `offsets`."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _character_features(words: Words) -> dict[str, np.ndarray]:
    text_ranges = zip(words.text_offsets[:-1] + 1, words.text_offsets[1:], strict=True)
    counts = np.array(
        [
            np.bincount(words.data[start:end], minlength=256)
            for start, end in text_ranges
        ]
    )
    sizes = counts.sum(axis=1)
    byte_freqs = _safe_ratio(counts, sizes[:, None])
    return {
        name: _safe_ratio(counts[:, mask].sum(axis=1), sizes)
        for name, mask in _BYTE_SHARES.items()
    } | {
        "bytes": sizes,
        "top_symbol_share": byte_freqs[:, _SYMBOL].max(axis=1),
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    def mean(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(_segment_sums(values, words.offsets), words.counts)

    lengths = words.ends - words.starts
    is_capitalised = _UPPER[words.data[words.starts]]
    is_first = np.zeros(len(lengths), bool)
    is_first[words.offsets[:-1][words.counts > 0]] = True
    is_sentence_start = is_first | np.roll(
        _SENTENCE_END[words.data.take(words.ends, mode="clip")], 1
    )
    sentence_counts = _segment_sums(is_sentence_start, words.offsets)
    return {
        "words": words.counts,
        "mean_word_length": mean(lengths),
        "short_word_share": mean(lengths <= 3),
        "long_word_share": mean(lengths >= 15),
        "capitalised_word_share": mean(is_capitalised),
        "function_word_share": mean(
            pc.is_in(pa.array(words.hashes), pa.array(_FUNCTION_HASHES)).to_numpy(False)
        ),
        "doubled_word_share": mean(
            ~is_first & (words.hashes == np.roll(words.hashes, 1))
        ),
        "mean_sentence_words": _safe_ratio(words.counts, sentence_counts),
        "capitalised_sentence_share": _safe_ratio(
            _segment_sums(is_sentence_start & is_capitalised, words.offsets),
            sentence_counts,
        ),
    }


def _repetition_features(words: Words) -> dict[str, np.ndarray]:
    def duplicate_ngram_ratio(width: int) -> np.ndarray:
        shingles = words.shingles(width)
        return _safe_ratio(
            _segment_sums(shingles.counts - 1, shingles.offsets),
            _segment_sums(shingles.counts, shingles.offsets),
        )

    vocabulary = words.shingles(1)
    top_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_counts, vocabulary.owners, vocabulary.counts)
    return {
        "distinct_word_share": _safe_ratio(np.diff(vocabulary.offsets), words.counts),
        "top_word_share": _safe_ratio(top_counts, words.counts),
        "repeated_pair_share": duplicate_ngram_ratio(2),
        "repeated_shingle_share": duplicate_ngram_ratio(5),
    }


def _line_features(words: Words) -> dict[str, np.ndarray]:
    breaks = np.union1d(np.flatnonzero(words.data == ord("\n")), words.text_offsets)
    non_empty = np.flatnonzero(np.diff(breaks) > 1)
    starts = breaks[non_empty] + 1
    ends = breaks[non_empty + 1]
    offsets = np.searchsorted(starts, words.text_offsets)
    counts, lengths = np.diff(offsets), ends - starts
    text_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(
            hash_ranges(words.data, starts, ends) + text_indices, return_index=True
        )[1]
    ] = False
    return {
        "mean_line_length": _safe_ratio(_segment_sums(lengths, offsets), counts),
        "short_line_share": _safe_ratio(_segment_sums(lengths < 30, offsets), counts),
        "finished_line_share": _safe_ratio(
            _segment_sums(_SENTENCE_END[words.data[ends - 1]], offsets), counts
        ),
        "repeated_line_share": _safe_ratio(
            _segment_sums(lengths * is_duplicate, offsets),
            _segment_sums(lengths, offsets),
        ),
    }
