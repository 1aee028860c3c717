"""Tests for sequence packing: subset sums match brute force, and tokens round-trip exactly."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import jobs
from rowtide.llm.fragments import tokenizer_file
from rowtide.llm.packing import (
    solve_subset_sum,
    pack_documents,
    assign_to_sequences,
    build_training_sequences,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_prose,
    make_tokenizer_edge_cases,
)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return tokenizer_file(jobs.PACKING_TOKENIZER)


def expected_pieces(rows, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), piece.tobytes(), len(token_ids)))
    return pieces


def check_packing_and_get_padding_ratio(pieces, capacity: int) -> float:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return 1 - sum(piece.length for piece in pieces) / (capacity * len(sequences))


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    selected = solve_subset_sum(length_counts, capacity)
    sums = map(
        sum,
        product(
            *(
                range(0, length * count + 1, length)
                for length, count in length_counts.items()
            )
        ),
    )
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(length_counts)


def test_subset_sum_fills_sequences_where_greedy_packing_would_not():
    lengths = np.array([5, 4, 4, 3, 2, 2] * 10)
    sequence_ids, _ = assign_to_sequences(lengths, 10)
    assert np.bincount(sequence_ids, lengths).tolist() == [10] * 20


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, tokenizer_path):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            make_tokenizer_edge_cases(2000)
            + [random_prose(n, n) for n in range(1, 100)]
        ),
    ]
    packed_df = pack_documents(
        make_documents(spark, rows), tokenizer_path, capacity=64, pool_tokens=5000
    )
    pieces = packed_df.coalesce(1).collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        expected_pieces(rows, tokenizer_path, 64)
    )
    assert check_packing_and_get_padding_ratio(pieces, 64) < 0.01
    assert pack_documents(make_documents(spark, []), tokenizer_path).collect() == []


def test_packing_is_independent_of_row_order_within_a_partition(spark, tokenizer_path):
    rows = [(n, random_prose(n % 5, 7)) for n in range(40)]
    forward_df, reversed_df = (
        pack_documents(
            make_documents(spark, ordering).coalesce(1), tokenizer_path, capacity=50
        )
        for ordering in (rows, rows[::-1])
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df)


def test_sequences_contain_pieces_followed_by_padding(spark, tokenizer_path):
    pieces_df = pack_documents(
        make_documents(spark, [(n, random_prose(n, n)) for n in range(1, 30)]),
        tokenizer_path,
        capacity=32,
    )
    expected = defaultdict(lambda: np.full(32, 7, "<u4"))
    for piece in pieces_df.collect():
        expected[piece.sequence_id][piece.offset : piece.offset + piece.length] = (
            np.frombuffer(piece.ids, "<u4")
        )
    sequences_df = build_training_sequences(pieces_df, capacity=32, pad_id=7).select(
        "sequence_id", "ids"
    )
    assert to_multiset(sequences_df) == to_multiset(
        (sequence_id, token_ids.tobytes())
        for sequence_id, token_ids in expected.items()
    )


def test_job_packs_with_low_padding_and_no_shuffle(
    spark, small_data_dir, tokenizer_path
):
    rows = (
        jobs.read_table(spark, small_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_df = jobs.packed_pieces(spark, small_data_dir)
    pieces = packed_df.collect()
    expected = expected_pieces(rows, tokenizer_path, 1024)
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        (*row[:3], zlib.crc32(row[3]), row[4]) for row in expected
    )
    assert check_packing_and_get_padding_ratio(pieces, 1024) < 0.03
    assert "Exchange" not in packed_df._jdf.queryExecution().executedPlan().toString()
