"""Tests for token counts, using the `tokenizers` library as the reference."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from rowtide.llm import jobs
from rowtide.llm.fragments import tokenizer_file
from rowtide.llm.token_counts import count_after_merges, token_count
from tests.compare import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_tokenizer_edge_cases


@pytest.mark.parametrize(
    ("word", "merges", "expected"),
    [
        ("", [], 0),
        ("aaaaa", [("a", "a")], 3),
        ("aaaaa", [("a", "a"), ("aa", "aa"), ("aaaa", "a")], 1),
        ("abc", [("b", "c"), ("a", "b"), ("ab", "c")], 2),
        ("abc", [("a", "b"), ("b", "c"), ("ab", "c")], 1),
    ],
)
def test_bpe_merges_lowest_rank_first(word, merges, expected):
    assert (
        count_after_merges(list(word), {pair: rank for rank, pair in enumerate(merges)})
        == expected
    )


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    long_word = "".join(random.Random(0).choices("abcdefghé", k=50_000))
    rows = [*EDGE_CASE_ROWS, *enumerate([*make_tokenizer_edge_cases(3000), long_word])]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert to_multiset(
        make_documents(spark, rows).select(
            "doc_id", token_count("text", tokenizer_file(name))
        )
    ) == to_multiset(expected)
    assert (
        make_documents(spark, [])
        .select(token_count("text", tokenizer_file(name)))
        .collect()
        == []
    )


def test_rejects_tokenizer_incompatible_with_fragment_splitting(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    with pytest.raises(ValueError, match="doesn't split"):
        token_count("text", f"{tmp_path}/prefixed.json")


def test_job_counts_bytes_and_tokens(spark, small_data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.COUNTING_TOKENIZER))
    expected = []
    for doc in jobs.read_table(spark, small_data_dir, "documents").collect():
        n_tokens = len(tokenizer.encode(doc.text, add_special_tokens=False))
        expected.append((doc.doc_id, len(doc.text.encode()), n_tokens, n_tokens > 2048))
    assert to_multiset(jobs.token_counts(spark, small_data_dir)) == to_multiset(
        expected
    )
