"""Tests for memory retained after tokenization in Python workers, which Spark reuses for other jobs."""

from __future__ import annotations

import tracemalloc
import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import fragments, jobs, packing
from rowtide.llm.arrays import from_byte_buffers
from rowtide.llm.fragments import FragmentCache, read_tokenizer, tokenizer_file
from tests.llm.corpus import random_prose, make_tokenizer_edge_cases


@pytest.fixture(scope="module")
def tokenizer() -> SimpleNamespace:
    return SimpleNamespace(value=read_tokenizer(tokenizer_file(jobs.PACKING_TOKENIZER)))


def make_record_batch(data: np.ndarray) -> pa.RecordBatch:
    text = from_byte_buffers(data, np.array([0, len(data)]), pa.large_string())
    return pa.record_batch({"doc_id": [0], "text": text, "partition": [0]})


def test_cache_memory_is_bounded_for_fragments_with_many_tokens():
    cache = FragmentCache(lambda fragment: fragment.encode() * 4, pa.large_binary())
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for start in range(0, 100_000, 10_000):
            cache.of_texts(
                pa.array([f"{'日' * 40}{n}" for n in range(start, start + 10_000)])
            )
            assert (
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_bytes
                < 24 << 20
            )
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("cache_bytes", [0, 20_000, 1 << 20])
def test_values_are_independent_of_cache_contents(monkeypatch, cache_bytes):
    monkeypatch.setattr(fragments, "_CACHE_BYTES", cache_bytes)
    cache = FragmentCache(str.encode, pa.large_binary())
    for texts in [
        [""],
        *(
            [random_prose(n, 200), "", "x" * 100, *make_tokenizer_edge_cases(n)]
            for n in range(20)
        ),
        [""],
    ]:
        values, offsets = cache.of_texts(pa.array(texts))
        joined = map(
            b"".join, pa.LargeListArray.from_arrays(offsets, values).to_pylist()
        )
        assert list(joined) == [text.encode() for text in texts]


def test_cached_fragments_are_not_recomputed():
    computed = []
    cache = FragmentCache(
        lambda fragment: computed.append(fragment) or len(fragment), pa.int64()
    )
    assert cache.of_texts(pa.array(["a bb bb ccc"]))[0].to_pylist() == [1, 3, 3, 4]
    assert cache.of_texts(pa.array(["a dddd ccc bb"]))[0].to_pylist() == [1, 5, 4, 3]
    assert computed == ["a", " bb", " ccc", " dddd"]


def test_packing_releases_processed_batches(tokenizer):
    buffer_refs = []

    def generate_batches():
        for n in range(4):
            assert all(ref() is None for ref in buffer_refs[:-1])
            data = np.frombuffer(random_prose(n, 50).encode(), np.uint8)
            buffer_refs.append(weakref.ref(data))
            yield make_record_batch(data)

    assert (
        sum(
            map(
                len,
                packing._pack_partition(tokenizer, 1024, 0, 1000, generate_batches()),
            )
        )
        == 4
    )


def test_packing_releases_unused_pool_memory_after_last_piece(monkeypatch, tokenizer):
    events = []
    for name in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(
            pa,
            name,
            lambda name=name: SimpleNamespace(
                release_unused=lambda: events.append(name)
            ),
        )
    batch = make_record_batch(np.frombuffer(random_prose(0, 50).encode(), np.uint8))
    for _ in packing._pack_partition(tokenizer, 1024, 0, 1000, iter([batch])):
        events.append("pieces")
    assert events[-3:] == ["pieces", "default_memory_pool", "system_memory_pool"]
