"""Tests for content-defined chunking and passage deduplication."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.repeated_passages import (
    ChunkingConfig,
    Chunks,
    ChunkRuns,
    gear_hashes,
    remove_repeated_passages,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    random_prose,
    collect_texts,
)


def chunk_texts(*texts: str) -> list[list[str]]:
    chunks = Chunks(pa.array(texts), window_words=6)
    chunks_by_text = [[] for _ in texts]
    for text_index, start, end in zip(
        chunks.owners, chunks.starts, chunks.ends, strict=True
    ):
        chunks_by_text[text_index].append(chunks.data[start:end].tobytes().decode())
    return chunks_by_text


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(random_prose(0, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(np.array([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("abé日  \n", max_size=120), min_size=1, max_size=5))
def test_chunks_cover_each_text_and_are_independent_of_batching(texts):
    batch_chunks = chunk_texts(*texts)
    assert list(map("".join, batch_chunks)) == [
        text if text.strip() else "" for text in texts
    ]
    assert batch_chunks == [chunk_texts(text)[0] for text in texts]


def test_insertion_changes_only_nearby_chunks():
    text = random_prose(1, 2000)
    before, after = chunk_texts(text, f"A new start. {text[:5000]}!{text[5000:]}")
    assert max(len(chunk.split()) for chunk in before) <= 6
    assert len(set(before) - set(after)) <= 8


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=8), min_size=2, max_size=2))
def test_shortest_runs_cover_the_same_chunks_as_all_shared_runs(phrase_seeds):
    texts = pa.array(
        [" ".join(random_prose(seed, 9) for seed in seeds) for seeds in phrase_seeds]
    )
    runs = ChunkRuns(texts, ChunkingConfig(window_words=4, min_run_words=7))
    chunks, long_runs = runs.chunks, ({}, {})
    for start, stop in combinations(range(len(chunks.word_offsets)), 2):
        is_long = chunks.word_offsets[stop] - chunks.word_offsets[start] >= 7
        if is_long and chunks.owners[start] == chunks.owners[stop - 1]:
            long_runs[chunks.owners[start]].setdefault(
                tuple(chunks.digests[start:stop]), []
            ).extend(range(start, stop))
    covered = [
        index
        for digests, indices in long_runs[1].items()
        if digests in long_runs[0]
        for index in indices
    ]

    is_duplicate = (runs.owners == 1) & np.isin(
        runs.digests, runs.digests[runs.owners == 0]
    )
    assert np.array_equal(
        runs.spans(is_duplicate),
        chunks.spans(np.isin(np.arange(len(chunks.digests)), covered)),
    )


def test_keeps_duplicate_passages_only_in_their_first_document(spark):
    passages = [random_prose(5000 + n, 51) for n in range(100)] + [
        random_prose(4000, 120)
    ] * 50
    parts_by_doc = {
        n: (random_prose(n, 5 + n % 40), passages[n % 150], random_prose(1000 + n, 30))
        for n in range(300)
    }
    clean = [
        (
            n,
            f"This stock phrase of nine words is found everywhere. {random_prose(n, 100)}",
        )
        for n in range(2000, 2100)
    ]
    result = remove_repeated_passages(
        make_documents(
            spark, [(n, " ".join(parts)) for n, parts in parts_by_doc.items()] + clean
        )
    )
    rows = {row.doc_id: row for row in result.collect()}

    assert all((rows[n].text, rows[n].shared_chars) == (text, 0) for n, text in clean)
    for n, (prefix, passage, suffix) in parts_by_doc.items():
        text, row = f"{prefix} {passage} {suffix}", rows[n]
        assert row.shared_chars > 0
        if n <= 100:
            assert row.text == text and row.removed_chars == 0
        else:
            ((start, end),) = row.spans
            assert (
                row.text == text[:start] + text[end:]
                and row.removed_chars == end - start > len(passage) / 3
            )
            assert len(prefix) - 20 <= start and end <= len(text) - len(suffix) + 20


def test_keeps_text_when_all_overlaps_are_below_minimum_length(spark):
    words = random_prose(8, 120).split()
    rows = [
        *((n, " ".join(words[n : n + 27])) for n in range(len(words))),
        (1000, " ".join(words)),
    ]
    result = remove_repeated_passages(make_documents(spark, rows))
    assert to_multiset(result.select("doc_id", "text", "shared_chars")) == to_multiset(
        (*row, 0) for row in rows
    )


def test_chunk_size_is_bounded_for_repeated_word_runs():
    (chunks,) = chunk_texts(f"{random_prose(1, 20)} {'of ' * 150}{random_prose(2, 20)}")
    assert max(len(chunk.split()) for chunk in chunks) <= 6


def test_deduplicates_repeated_word_runs_of_different_lengths(spark):
    # These low-quality texts are synthetic test data.
    texts = [
        f"{random_prose(n, 40)} {'of ' * count}{random_prose(10 + n, 40)}"
        for n, count in enumerate([60, 150, 55])
    ]
    first_row, *later_rows = (
        remove_repeated_passages(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )

    assert first_row.text == texts[0] and first_row.shared_chars > 0
    for row in later_rows:
        assert len(row.spans) == 1 and row.text.split().count("of") <= 22
        assert row.text.startswith(random_prose(row.doc_id, 40)) and row.text.endswith(
            random_prose(10 + row.doc_id, 40)
        )


@pytest.mark.parametrize(
    ("letters", "width"),
    [("0123456789", 1), ("01", 1), ("abcdefgh", 2), ("日本語文字", 1)],
)
@pytest.mark.parametrize("length", [50, 51])
def test_detects_long_passages_of_very_short_words(letters, width, length):
    rng = random.Random(0)

    def random_words(count: int) -> list[str]:
        return ["".join(rng.choices(letters, k=width)) for _ in range(count)]

    for _ in range(300):
        passage, prefixes = random_words(length), [
            random_words(rng.randrange(30)) for _ in range(2)
        ]
        runs = ChunkRuns(
            pa.array(
                [
                    " ".join(prefix + passage + random_words(rng.randrange(30)))
                    for prefix in prefixes
                ]
            ),
            ChunkingConfig(),
        )
        _, starts, ends = runs.spans(
            (runs.owners == 1) & np.isin(runs.digests, runs.digests[runs.owners == 0])
        )
        word_offsets = (width + 1) * (len(prefixes[1]) + np.arange(length))
        assert (
            sum(
                not any((starts <= offset) & (offset < ends)) for offset in word_offsets
            )
            <= 22
        )


def test_handles_edge_case_rows(spark):
    doubled = random_prose(7, 100) * 2
    unspaced = "".join(chr(0x4E00 + n * n % 997) for n in range(80))
    duplicates = [
        (9010, LONG_TEXT),
        (9011, doubled.replace(" ", " -\n").replace("a", "A")),
        (9012, unspaced),
    ]
    unchanged = [
        *EDGE_CASE_ROWS,
        (1, doubled),
        (None, doubled),
        (2, "spam " * 50),
        (4, unspaced),
    ]
    result = remove_repeated_passages(
        make_documents(spark, [*unchanged, *duplicates, (3, "spam " * 70 + "ham")])
    )
    assert collect_texts(result) == to_multiset(
        [*unchanged, (9010, ""), (9011, ""), (9012, ""), (3, "spam " * 9 + "ham")]
    )
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
