"""Pack tokenized documents into fixed-capacity training sequences using minimum bin slack.

Documents are split only at multiples of the capacity. Each full-length segment forms its own sequence, and the
remainder goes into a pool for bin packing. Each task packs its own pools, so tokens are never shuffled. See Gupta
and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999), and Fleszar and Hindi,
"New heuristics for one-dimensional bin-packing" (2002).
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
)

from rowtide.llm.arrays import (
    from_byte_buffers,
    expand_list_indices,
    to_byte_buffers,
    lengths_to_offsets,
)
from rowtide.llm.fragments import (
    FRAGMENT_SLICE_BYTES,
    FragmentCache,
    PreTokenizer,
    load_tokenizer,
    read_tokenizer,
)
from rowtide.llm.runtime import (
    sanitize_text,
    release_free_memory,
    ship_package,
    iter_slices,
)

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_ID_BYTES = 4
# The low bits of a sequence id are a per-task counter. The bits above them hold the partition id.
_COUNTER_BITS = 33


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    pool_tokens: int = 4 << 20,
) -> DataFrame:
    """Return one row per document segment, assigned to a sequence of at most `capacity` tokens.

    Each text is tokenized with the given `tokenizers` JSON file, and `end_id` is appended. The output has `doc_id`,
    `start` (within the document), `length`, `ids` (little-endian uint32), `doc_tokens`, `sequence_id` and `offset`
    (within the sequence). Every token belongs to exactly one segment, and sequences have no gaps.

    A null or empty text yields only `end_id`. Rows with null or duplicate ids are packed too. Segments of equal
    length are assigned in id order, so task retries are deterministic. Each task buffers `pool_tokens` at a time.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, not {capacity}")
    context = docs.sparkSession.sparkContext
    ship_package(context)
    pack = partial(
        _pack_partition,
        context.broadcast(read_tokenizer(tokenizer_path)),
        capacity,
        end_id,
        pool_tokens,
    )
    return (
        docs.select(col("doc_id").cast("bigint"), sanitize_text("text").alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack, _PIECE_SCHEMA)
    )


def build_training_sequences(
    segments: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into one row per `sequence_id`, with `n_tokens`, segment `offsets` and padded `ids`."""
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    padded = rpad(ids, capacity * _ID_BYTES, lit(struct.pack("<I", pad_id)))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter:
    """Return how many segments of each length to select to get closest to `target` without exceeding it.

    Bit s of the `reachable` bitset is set if some subset sums to s. Each count is split into groups of 1, 2, 4, ...
    (binary splitting), so any quantity can be selected. Lengths are tried in input order until `target` is reached.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length, count in length_counts.items():
        remaining = min(count, target // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & target_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def assign_to_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sequence index and its offset within that sequence.

    Each sequence starts with the longest remaining segment and is filled by subset sum, preferring long segments
    to save the short ones for small gaps. The resulting pattern is reused while enough segments remain.
    """
    length_counts = Counter(
        dict(sorted(Counter(lengths.tolist()).items(), reverse=True))
    )
    slot_lengths, segment_counts = [], []
    while length_counts:
        longest = next(iter(length_counts))
        length_counts[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(
            length_counts, capacity - longest
        )
        length_counts[longest] += 1
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        slot_lengths += list(pattern.elements()) * repeats
        segment_counts += [pattern.total()] * repeats
        for length, count in pattern.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                del length_counts[length]

    sequence_indices, positions = expand_list_indices(
        np.array(segment_counts, np.int64)
    )
    global_offsets = lengths_to_offsets(slot_lengths)[:-1]
    offsets = global_offsets - global_offsets[np.arange(len(slot_lengths)) - positions]
    slot_indices = np.empty(len(slot_lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return sequence_indices[slot_indices], offsets[slot_indices]


def _pack_partition(
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    first_id = first_batch["partition"][0].as_py() << _COUNTER_BITS
    # Reference the first batch only through an iterator, so it is freed like the others once it has been split.
    batches = chain(iter([first_batch]), batches)
    del first_batch
    segments = (
        _split_documents(
            batch[rows], _get_token_id_cache(tokenizer.value), capacity, end_id
        )
        for batch in batches
        for rows in iter_slices(batch["text"], FRAGMENT_SLICE_BYTES)
    )
    yield from _pack_pools(
        _iter_pools(segments, capacity, pool_tokens), capacity, first_id
    )
    release_free_memory()


def _pack_pools(
    pools: Iterator[pa.Table], capacity: int, next_id: int
) -> Iterator[pa.RecordBatch]:
    """Pack each pool and yield its segments with `sequence_id` and `offset`, numbering sequences from `next_id`."""
    for pool in pools:
        release_free_memory()
        if len(pool):
            sequence_indices, offsets = assign_to_sequences(
                pool["length"].to_numpy(), capacity
            )
            packed = pool.append_column(
                "sequence_id", [next_id + sequence_indices]
            ).append_column("offset", [offsets])
            next_id += int(sequence_indices.max()) + 1
            yield from packed.to_batches()


def _iter_pools(
    segments: Iterator[pa.Table], capacity: int, pool_tokens: int
) -> Iterator[pa.Table]:
    """Yield pools to pack: full-length segments immediately, and shorter ones once `pool_tokens` are buffered."""
    buffer, buffered_tokens = [], 0
    for table in segments:
        is_full = pc.equal(table["length"], capacity)
        yield table.filter(is_full)
        buffer.append(table.filter(pc.invert(is_full)))
        buffered_tokens += buffer[-1]["length"].to_numpy().sum()
        if buffered_tokens >= pool_tokens:
            yield pa.concat_tables(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _split_documents(
    docs: pa.RecordBatch, cache: FragmentCache, capacity: int, end_id: int
) -> pa.Table:
    fragment_ids, fragment_offsets = cache.of_texts(docs["text"])
    data, byte_offsets = to_byte_buffers(fragment_ids)
    text_ends = byte_offsets[fragment_offsets[1:]] // _ID_BYTES
    ids = np.insert(data.view("<u4"), text_ends, end_id)
    doc_tokens = np.diff(text_ends, prepend=0) + 1

    doc_indices, positions = expand_list_indices(-(-doc_tokens // capacity))
    lengths = np.minimum(doc_tokens[doc_indices] - positions * capacity, capacity)
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": positions * capacity,
            "length": lengths,
            "ids": from_byte_buffers(
                ids, lengths_to_offsets(lengths) * _ID_BYTES, pa.large_binary()
            ).cast(pa.binary()),
            "doc_tokens": doc_tokens[doc_indices],
        }
    )


@lru_cache(maxsize=1)
def _get_token_id_cache(definition: str) -> FragmentCache:
    tokenizer = load_tokenizer(definition)
    pre_tokenizer = PreTokenizer(tokenizer)
    model = tokenizer.model

    def encode(fragment: str) -> bytes:
        if word := pre_tokenizer.latin_word(fragment):
            ids = [token.id for token in model.tokenize(word)]
        else:
            ids = tokenizer.encode(fragment, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return FragmentCache(encode, pa.large_binary())
