"""Tests for the FM-index and benchmark decontamination, checked against brute-force scans."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import jobs
from rowtide.llm.arrays import lengths_to_offsets
from rowtide.llm.decontamination import (
    ContaminationRule,
    benchmark_overlap,
    remove_benchmark_passages,
    drop_contaminated,
)
from rowtide.llm.fm_index import FmIndex, suffix_array
from tests.compare import assert_matches_sql, to_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    random_prose,
    collect_texts,
    words_of,
)

PASSAGE = random_prose(1, 30)
ITEMS = [
    (10, PASSAGE),
    (10, PASSAGE),
    (9, PASSAGE[40:] + " " + random_prose(2, 20)),
    (3, "Quick ZEBRA"),
    (4, "one"),
    (5, None),
    (6, "..."),
    (None, "nameless item"),
    (7, LONG_TEXT[-200:]),
]
ROWS = [
    (1, f"Ünï, {PASSAGE} Fin"),
    (2, random_prose(3, 700) + " " + PASSAGE),
    (3, "quick zebra quick zebra, nameless item"),
    (4, "ends with quick"),
    (5, "zebra starts the next"),
    (6, " ".join(PASSAGE.split()[:12])),
    (7, "one" + " pad" * 19),
    (8, "one" + " pad" * 20),
    *EDGE_CASE_ROWS,
]


def expected_scan_result(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in ITEMS:
        item_words = words_of(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return spark.createDataFrame(ITEMS, "item_id bigint, text string").coalesce(1)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=5), min_size=1, max_size=8
    ),
)
def test_fm_index_locates_every_occurrence(text, phrases):
    symbols = np.array(
        [symbol if symbol in text else -1 for phrase in phrases for symbol in phrase]
    )
    offsets = lengths_to_offsets(list(map(len, phrases)))
    index = FmIndex(np.array(text, np.int32), sample_every=5)
    matches = zip(
        *index.locate(*index.find(symbols, offsets[:-1], offsets[1:])), strict=True
    )
    assert sorted(matches) == [
        (n, pos)
        for n, phrase in enumerate(phrases)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("text", [[0], [7] * 500 + [0], [70_000, 2, 3] * 90 + [0]])
def test_suffix_array_is_sorted_for_repetitive_text(text):
    assert suffix_array(np.array(text, np.int32)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(shard_bytes=100, block_bytes=500)]
)
def test_overlap_matches_brute_force_across_shard_and_block_sizes(
    spark, benchmark_items, rule
):
    result = benchmark_overlap(
        make_documents(spark, ROWS), benchmark_items, rule
    ).collect()
    actual = to_multiset(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in result
    )
    assert actual == to_multiset(expected_scan_result(*row) for row in ROWS)


def test_drops_contaminated_documents_or_removes_passages(spark, benchmark_items):
    docs = make_documents(spark, ROWS)
    filtered_docs = drop_contaminated(docs, benchmark_items)
    cleaned_docs = remove_benchmark_passages(docs, benchmark_items)
    assert collect_texts(filtered_docs) == to_multiset(
        row for row in ROWS if row[0] not in (1, 3, 7, 9005)
    )
    assert to_multiset(
        cleaned_docs.filter("doc_id IN (1, 3, 4, 9001)").select(
            "doc_id", "text", "n_chars"
        )
    ) == to_multiset(
        [
            (1, "Ünï, . Fin", 10),
            (3, " , ", 3),
            (4, "ends with quick", 15),
            (9001, None, None),
        ]
    )
    assert_columns_preserved(filtered_docs, docs)
    assert_columns_preserved(cleaned_docs, docs)


def test_empty_inputs_produce_no_matches(spark, benchmark_items):
    assert benchmark_overlap(make_documents(spark, []), benchmark_items).collect() == []
    assert (
        drop_contaminated(
            make_documents(spark, ROWS[:8]), benchmark_items.limit(0)
        ).count()
        == 8
    )


def test_job_matches_reference_sql_without_shuffle(spark, small_data_dir):
    result = jobs.benchmark_contamination(spark, small_data_dir)
    assert_matches_sql(
        result, jobs.expected_sql("benchmark_contamination"), small_data_dir
    )
    assert result.filter("contaminated").count() > 0
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
