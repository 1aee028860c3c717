"""A distributed Bloom filter, stored as a DataFrame with one row per block.

This is a split-block filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): a key sets one bit in each word of one block. It is built with an aggregation and probed with a join,
so it never has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rowtide.functions.columns import all_of, quoted

# 14 bits per key gives a false positive rate of about 0.2%.
DEFAULT_BITS_PER_KEY = 14

_BLOCK = "_block"
_WORDS = [f"_word{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)

BLOCKS_SCHEMA = ", ".join(f"{name} bigint" for name in [_BLOCK, *_WORDS])


@dataclass(frozen=True)
class BloomLayout:
    """Parameters that must match between build and probe: the block count and the key types used for hashing."""

    blocks: int
    key_types: Sequence[str]

    @classmethod
    def fitting(
        cls, keys: DataFrame, bits_per_key: int = DEFAULT_BITS_PER_KEY
    ) -> BloomLayout:
        """Size a layout for the approximate distinct count of `keys`. Scans `keys` once."""
        distinct_count = keys.agg(
            approx_count_distinct(xxhash64(*map(quoted, keys.columns)))
        ).first()[0]
        return cls(
            max(1, math.ceil(distinct_count * bits_per_key / _BLOCK_BITS)),
            [dtype for _, dtype in keys.dtypes],
        )

    @property
    def size(self) -> int:
        """Total size of all blocks in bytes, an upper bound on the filter size for any set of keys."""
        return self.blocks * _BLOCK_BITS // 8

    def build(self, keys: DataFrame) -> DataFrame:
        """Build the filter from `keys`, returning one row per non-empty block."""
        typed_keys = self._typed(keys.columns)
        words = [bit_or(_key_bit_mask(typed_keys, word)).alias(word) for word in _WORDS]
        return keys.groupBy(self._block(typed_keys).alias(_BLOCK)).agg(*words)

    def probe(
        self, rows: DataFrame, keys: Sequence[str], blocks: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the non-null boolean column `output_col`, which is true for every key inserted into `blocks`."""
        typed_keys = self._typed(keys)
        all_bits_set = all_of(
            col(word).bitwiseAND(_key_bit_mask(typed_keys, word)) != 0
            for word in _WORDS
        )
        return rows.join(blocks, self._block(typed_keys) == col(_BLOCK), "left").select(
            *map(quoted, rows.columns),
            (col(_BLOCK).isNotNull() & all_bits_set).alias(output_col),
        )

    def _typed(self, keys: Sequence[str]) -> list[Column]:
        return [
            col(quoted(name)).try_cast(dtype)
            for name, dtype in zip(keys, self.key_types, strict=True)
        ]

    def _block(self, typed_keys: Sequence[Column]) -> Column:
        return pmod(xxhash64(*typed_keys), lit(self.blocks))


def _key_bit_mask(typed_keys: Sequence[Column], word: str) -> Column:
    """Return the key's bit mask for `word`. Each word uses a different six bits of a second hash as the position."""
    bit_position = shiftright(
        xxhash64(lit(1), *typed_keys), 6 * _WORDS.index(word)
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position.cast("int"))
