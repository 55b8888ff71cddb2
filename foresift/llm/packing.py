"""Pack documents into training sequences using multiway differencing (Karmarkar and Karp, 1982).

A single shuffle partitions the documents by a seeded hash into pools of a few megabytes. Each pool is tokenized and
packed by one task, so the result depends on the rows and the seed, but not on the input partitioning or the cluster.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.batches import (
    ID_TYPE,
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
)
from foresift.llm.corpus import doc_id, text_or_empty
from foresift.llm.tokenizing import DocumentEncoder, broadcast_encoder
from foresift.runtime import SEED, task_count

_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
# Per-row overhead added to the text size, which limits the number of tiny documents in a pool.
_ROW_BYTES = 256
_SEQUENCES_PER_POOL = 1 << 32


def difference(
    sizes: Sequence[int], num_bins: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Partition items into at most ``num_bins`` bins of near-equal load, and return each bin's load and item indices.

    Every item starts in its own partition. The two partitions with the largest spread between maximum and minimum
    load are merged, pairing the heaviest bins with the lightest, until one remains. Empty bins are not stored.
    """
    partitions = [
        (-size, index, size, [(size, (index,))]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, left), (_, _, right_max, right) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        merged, pending = (left, right) if len(left) >= len(right) else (right, left)
        max_load = max(max_load, right_max)
        # The heaviest bins on each side pair with empty bins, so only the lightest need to be combined.
        overlap = range(len(merged) + len(pending) - num_bins)
        ascending = [heapq.heappop(merged) for _ in overlap]
        descending = reversed([heapq.heappop(pending) for _ in overlap])
        for (load, items), (other_load, other_items) in zip(ascending, descending):
            pending.append((load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        for pending_bin in pending:
            heapq.heappush(merged, pending_bin)
        min_load = merged[0][0] if len(merged) == num_bins else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, merged))
    return partitions[0][3] if partitions else []


def pack_bins(sizes: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack items into bins and return the item indices of each bin. No size may exceed ``capacity``.

    The bin count starts at its lower bound. While any bin overflows, the count grows by the number of bins needed to
    hold the overflow, or by the number of failed attempts if that is larger.
    """
    num_bins = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    failures = 0
    while True:
        bins = difference(sizes, num_bins)
        overflow = sum(max(load - capacity, 0) for load, _ in bins)
        if not overflow:
            return sorted(items for _, items in bins)
        failures += 1
        num_bins += max(math.ceil(overflow / capacity), failures)


def _split_into_pieces(
    doc_lengths: Iterable[int], capacity: int, piece_tokens: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each piece's document index, start and length: full sequences first, then chunks of the remainder."""
    for doc_index, length in enumerate(doc_lengths):
        tail_start = length - length % capacity
        for start, stop in pairwise(
            [
                *range(0, tail_start, capacity),
                *range(tail_start, length, piece_tokens),
                length,
            ]
        ):
            yield doc_index, start, stop - start


def _pack_pool(
    docs: pa.Table,
    encoder: DocumentEncoder,
    first_id: int,
    capacity: int,
    piece_tokens: int,
    pad_id: int,
) -> pa.RecordBatch:
    docs = docs.sort_by("draw").combine_chunks()
    encoded = [
        encoder.encode(batch["text"]) for batch in slice_batches(docs.to_batches())
    ]
    token_ids = np.concatenate([ids for ids, _ in encoded])
    doc_lengths = np.concatenate([np.diff(offsets) for _, offsets in encoded])

    doc_indices, starts, lengths = np.array(
        list(_split_into_pieces(doc_lengths.tolist(), capacity, piece_tokens))
    ).T
    bins = pack_bins(lengths.tolist(), capacity)
    order = np.concatenate(bins)
    doc_indices = doc_indices[order]
    starts = starts[order]
    lengths = lengths[order]

    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    bin_indices = np.repeat(np.arange(len(bins)), np.diff(bin_offsets))
    piece_offsets = lengths_to_offsets(lengths)
    offsets = piece_offsets[:-1] - piece_offsets[bin_offsets][bin_indices]
    loads = np.diff(piece_offsets[bin_offsets])
    bounds = lengths_to_offsets(np.where(loads & (loads - 1), capacity, loads))
    padded = np.full(bounds[-1], pad_id, ID_TYPE)
    spans = np.column_stack(
        [
            bounds[bin_indices] + offsets,
            lengths_to_offsets(doc_lengths)[doc_indices] + starts,
            lengths,
        ]
    )
    for target, source, length in spans.tolist():
        padded[target : target + length] = token_ids[source : source + length]

    pieces = pa.StructArray.from_arrays(
        [
            docs["doc_id"].take(doc_indices).combine_chunks(),
            starts,
            lengths,
            doc_lengths[doc_indices],
            offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(bins)),
            "n_tokens": loads,
            "ids": to_binary_array(padded, bounds),
            "pieces": pa.ListArray.from_arrays(bin_offsets.astype(np.int32), pieces),
        }
    )


def _split_pool(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a pool as one table, or as several if skew from duplicate rows pushes it over ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes + _ROW_BYTES * len(batch)
        if buffered_bytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2_048,
    piece_tokens: int | None = None,
    end_id: int = 1,
    pad_id: int = 0,
    pool_bytes: int = 4 << 20,
    seed: int = SEED,
) -> DataFrame:
    """Tokenize all rows and pack them into sequences with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``. Null text is treated as empty, and duplicate
    rows are kept. A long document fills whole sequences first. Its remainder, like a shorter document, is split only
    if it exceeds ``piece_tokens``; smaller pieces reduce padding. The seed breaks ties between pieces of equal length.

    ``ids`` holds little-endian unsigned 32-bit integers, padded to ``capacity`` unless ``n_tokens`` is a power of
    two. Each piece has a nullable ``doc_id``, its ``start`` in the document, its ``length``, the document's token
    count (``doc_tokens``) and its ``offset`` in the sequence. Sequence ids are unique but not consecutive.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    texts = docs.select(doc_id(), text_or_empty())
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
        or 1
    )
    num_pools = math.ceil(total_bytes / pool_bytes)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() * _SEQUENCES_PER_POOL
        for chunk in _split_pool(batches, 4 * pool_bytes):
            sequences = _pack_pool(
                chunk,
                encoder.get(),
                next_id,
                capacity,
                piece_tokens or capacity,
                pad_id,
            )
            next_id += len(sequences)
            yield sequences

    hashed = texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    pooled = hashed.withColumn("pool", F.pmod("draw", F.lit(num_pools)).cast("int"))
    partitioned = pooled.repartitionById(min(num_pools, task_count(spark)), "pool")
    return partitioned.groupBy("pool").applyInArrow(pack_pool, _SEQUENCES_SCHEMA)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_sequences` output into one row per piece, with its ``sequence_id`` and slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    id_bytes = ID_TYPE.itemsize
    return pieces.withColumn(
        "ids",
        F.expr(
            f"substring(ids, int({id_bytes} * offset + 1), int({id_bytes} * length))"
        ),
    )
