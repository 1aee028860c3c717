"""Tests for the helpers shared by all text operators."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lead

from rowtide.llm.ordered import overlapping_slices
from rowtide.llm.runtime import iter_slices
from rowtide.llm.spans import replace_in_texts
from rowtide.llm.words import Words
from tests.compare import to_multiset
from tests.llm.corpus import count_shingles, words_of

TEXTS = st.lists(st.text("aAbZ09é日 _.\n\x00", max_size=60), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_reference_regex_and_hash_consistently(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    strings = words.strings().to_pylist()
    assert [strings[start:end] for start, end in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )
    assert (
        len(set(strings))
        == len(set(words.hashes))
        == len(set(zip(strings, words.hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_are_counted_per_text(texts, width):
    shingles = Words(pa.array(texts)).shingles(width)
    for index, text in enumerate(texts):
        assert sorted(shingles.counts[shingles.of(index)]) == sorted(
            count_shingles(text, width).values()
        )
    assert len(set(shingles.hashes)) == len(
        {shingle for text in texts for shingle in count_shingles(text, width)}
    )


def test_slice_exceeds_size_limit_only_for_a_single_oversized_text():
    texts = pa.array(["aa", "bb", "cc", "d" * 9, "", "e"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 4)] == [
        ["aa", "bb"],
        ["cc"],
        ["d" * 9],
        ["", "e"],
    ]


def test_overlapping_spans_are_replaced_once():
    spans = [
        [{"start": 4, "end": 6}, {"start": 0, "end": 1}, {"start": 3, "end": 5}],
        None,
    ]
    assert replace_in_texts(
        pa.array(["é1234567", "same"]), pa.array(spans), "#"
    ).to_pylist() == ["#12#67", "same"]


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_overlapping_slices_preserve_lag_and_lead_for_every_row(spark, count):
    df = spark.range(count).select((col("id") * 7).alias("key"))
    slice_window = Window.partitionBy("slice").orderBy("side", "key")
    sliced_df = overlapping_slices(df, "key", circular=True)
    result = sliced_df.select(
        "key", "side", lag("key").over(slice_window), lead("key").over(slice_window)
    ).filter("side = 0")
    assert to_multiset(result) == to_multiset(
        (7 * n, 0, 7 * n - 7 if n else None, (n + 1) % count * 7) for n in range(count)
    )
    assert all(
        size <= max(count / 8, 2)
        for _, size in sliced_df.groupBy("slice").count().collect()
    )
