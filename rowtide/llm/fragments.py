"""Fragment-level caching, so that each distinct text fragment is tokenized only once.

Byte-level tokenizers first split a text into words, and no token crosses a word boundary. Splitting a slice of texts
at guaranteed word boundaries produces short fragments, most of which have been seen before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowtide.llm.arrays import from_byte_buffers, encode_utf8

# Fragments are looked up once per slice, so a larger slice size than usual amortizes the lookup cost.
FRAGMENT_SLICE_BYTES = 4 << 20
# The cache stays in worker memory, so its size is capped in bytes. This fits about 500,000 words and their token ids.
_CACHE_BYTES = 20 << 20
_MAX_CACHED_CHARS = 48

_LATIN_LETTERS = "".join(char for char in map(chr, range(0x100)) if char.isalpha())
_PROBE_TEXT = (
    "One, two...  it's 3.5% \n\n of the rest.\nCafé, naïve . x.y,z 日本語 end "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a `tokenizers` JSON definition. Raise ValueError if tokens cross the fragment boundaries of a probe text."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    probe = _PROBE_TEXT + "".join(
        f"a  {token.content} b"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    expected_ids, *ids_per_fragment = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *split_fragments(pa.array([probe]))[0].to_pylist()]
    )
    if expected_ids != [token_id for ids in ids_per_fragment for token_id in ids]:
        raise ValueError(
            f"the tokenizer in {path} doesn't split texts at spaces and punctuation"
        )
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of fragments, and return it with each text's offset into that array.

    Texts are split before a full stop or comma that follows a letter, before a line break that follows a visible
    character, and before a space unless more whitespace or a special token might follow it.
    """
    data, offsets = encode_utf8(texts)
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    follows_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    precedes_visible = (
        (next_byte > 0x20)
        & (next_byte != ord("<"))
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : 1 + len(curr_byte)] = (
        follows_letter & ((curr_byte == ord(".")) | (curr_byte == ord(",")))
        | follows_visible & (curr_byte == ord("\n"))
        | precedes_visible & (curr_byte == ord(" "))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries, pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class PreTokenizer:
    """Produces the words a tokenizer passes to its model: normalised, split and mapped to its byte-level alphabet.

    Most fragments are a single Latin word and take a fast path: a precomputed per-letter translation table bypasses
    the tokenizer's regular expressions. All others fall back to the tokenizer itself, so Unicode handling is identical.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._spelling = {
            ord(letter): "".join(self.words(letter)) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = "".join(self.words(" a")).removesuffix("a")
        samples = _LATIN_LETTERS, f" {_LATIN_LETTERS[::-1]}"
        supports_fast_path = all(
            self.words(sample) == [sample.translate(self._spelling)]
            for sample in samples
        )
        self._is_latin_word = re.compile(
            f" ?[{_LATIN_LETTERS}]+" if supports_fast_path else "(?!)"
        ).fullmatch

    def latin_word(self, fragment: str) -> str | None:
        """Return the pre-tokenized fragment if it is a single Latin word, otherwise None."""
        return (
            fragment.translate(self._spelling)
            if self._is_latin_word(fragment)
            else None
        )

    def words(self, text: str) -> list[str]:
        """Pre-tokenize a text into words. The text must not contain special tokens."""
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]


class FragmentCache:
    """Caches the results of `compute_fn` for short fragments, evicting all entries when full.

    Fragments and values are stored as two Arrow arrays. Python objects would take several times the memory.
    """

    def __init__(self, compute_fn: Callable[[str], object], kind: pa.DataType):
        self._compute = compute_fn
        self._fragments = pa.array([], pa.large_string())
        self._values = pa.array([], kind)

    def of_texts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array with the value of every fragment, and each text's offset into that array."""
        fragments, offsets = split_fragments(texts)
        fragments = fragments.dictionary_encode()
        return self._of_distinct(fragments.dictionary).take(fragments.indices), offsets

    def _of_distinct(self, fragments: pa.Array) -> pa.Array:
        # Look up the cached fragments in the slice, so that the hash table is built on the slice only.
        match_indices = pc.index_in(self._fragments, fragments)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_values = self._values.filter(match_indices.is_valid())
        miss_indices = np.delete(np.arange(len(fragments)), hit_indices)
        new_fragments = fragments.take(miss_indices)
        new_values = pa.array(
            list(map(self._compute, new_fragments.to_numpy(zero_copy_only=False))),
            self._values.type,
        )
        self._remember(new_fragments, new_values)
        return pa.concat_arrays([cached_values, new_values]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, fragments: pa.Array, values: pa.Array) -> None:
        is_cacheable = pc.less_equal(pc.utf8_length(fragments), _MAX_CACHED_CHARS)
        fragments = fragments.filter(is_cacheable)
        values = values.filter(is_cacheable)
        remaining_bytes = _CACHE_BYTES - fragments.nbytes - values.nbytes
        if self._fragments.nbytes + self._values.nbytes <= remaining_bytes:
            self._fragments = pa.concat_arrays([self._fragments, fragments])
            self._values = pa.concat_arrays([self._values, values])
        elif remaining_bytes >= 0:
            self._fragments, self._values = fragments, values
