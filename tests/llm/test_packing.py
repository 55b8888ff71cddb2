"""Test sequence packing: Karmarkar-Karp differencing against a reference implementation, and document round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm.corpus import load_documents
from foresift.llm.packing import difference, pack_bins, pack_sequences, unpack_pieces
from foresift.llm.queries import WORD_VOCABULARY, packed_pieces
from foresift.llm.tokenizing import resolve_vocabulary_path
from tests.llm.built import (
    TEXT_SCHEMA,
    as_bytes,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sample_folder


def reference_differencing(sizes: list[int], num_bins: int) -> list[int]:
    partitions = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(map(sum, zip(left, reversed(right)))))
    return [load for load in partitions[0] if load]


def test_differencing_matches_textbook_example():
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 2)) == [14, 16]


@pytest.mark.parametrize("windows", [1, 2, 5, 17, 80])
def test_bin_loads_match_reference_differencing(windows):
    sizes = random.Random(windows).sample(range(1, 10**9), 60)
    bins = difference(sizes, windows)
    assert sorted(load for load, _ in bins) == reference_differencing(sizes, windows)
    assert all(load == sum(sizes[item] for item in items) for load, items in bins)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_each_item_is_packed_once_within_bin_capacity(sizes):
    bins = pack_bins(sizes, 50)
    assert sorted(chain(*bins)) == list(range(len(sizes)))
    assert all(sum(sizes[item] for item in items) <= 50 for items in bins)


def test_bin_count_increases_until_no_bin_overflows():
    assert len(pack_bins([4] * 10, 10)) == 5


def test_edge_case_rows_round_trip_through_padded_sequences(odd_docs):
    sequences = pack_sequences(
        odd_docs, resolve_vocabulary_path(WORD_VOCABULARY), capacity=500, pad_id=7
    ).collect()
    actual = Counter()
    for row in sequences:
        ends = list(accumulate(piece.length for piece in row.pieces))
        assert [piece.offset for piece in row.pieces] == [0, *ends[:-1]] and ends[
            -1
        ] == row.n_tokens <= 500
        assert row.ids[4 * row.n_tokens :] == as_bytes(
            [7] * (500 - row.n_tokens) * (row.n_tokens.bit_count() > 1)
        )
        for piece, end in zip(row.pieces, ends):
            actual[
                piece.doc_id,
                piece.start,
                piece.doc_tokens,
                row.ids[4 * piece.offset : 4 * end],
            ] += 1
    documents = zip(
        make_edge_case_documents(),
        reference_token_ids([row[1] for row in make_edge_case_documents()]),
    )
    assert actual == Counter(
        (row[0], i, len(ids), as_bytes(ids[i : i + 500]))
        for row, ids in documents
        for i in range(0, len(ids), 500)
    )


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(
    table, no_docs
):
    path = resolve_vocabulary_path(WORD_VOCABULARY)
    (sequence,) = pack_sequences(
        table([(1, "one two three")], TEXT_SCHEMA), path
    ).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (4, 16)
    assert unpack_pieces(pack_sequences(no_docs, path)).collect() == []


def test_packing_is_independent_of_input_partitioning(table):
    docs = table(
        [(doc_id, generate_text(doc_id % 50, doc_id % 70)) for doc_id in range(200)],
        TEXT_SCHEMA,
    )
    coalesced, repartitioned = (
        sorted(
            pack_sequences(
                df,
                resolve_vocabulary_path(WORD_VOCABULARY),
                capacity=300,
                pool_bytes=30_000,
            ).collect()
        )
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert (
        coalesced == repartitioned
        and len({row.sequence_id >> 32 for row in coalesced}) > 1
    )


def test_duplicate_rows_exceeding_pool_size_are_packed_in_batches(spark):
    docs = spark.range(3_000).selectExpr("7L AS doc_id", "repeat('word ', 400) AS text")
    sequences = pack_sequences(
        docs, resolve_vocabulary_path(WORD_VOCABULARY), pool_bytes=200_000
    )
    count, distinct_ids, total_tokens = sequences.selectExpr(
        "count(*)", "count(DISTINCT sequence_id)", "sum(n_tokens)"
    ).first()
    assert (distinct_ids, total_tokens) == (count, 3_000 * 401)


def test_sample_is_packed_losslessly_with_little_padding(spark):
    folder = sample_folder("sf0.001")
    texts = dict(load_documents(spark, folder).select("doc_id", "text").collect())
    ids = dict(zip(texts, reference_token_ids(list(texts.values()))))
    packed_counts = Counter()
    loads = defaultdict(int)
    for piece in sorted(packed_pieces(spark, folder).collect()):
        assert piece.start == packed_counts[piece.doc_id] and piece.doc_tokens == len(
            ids[piece.doc_id]
        )
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(ids[piece.doc_id][piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
        loads[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert max(loads.values()) <= 2_048 and sum(loads.values()) > 0.98 * 2_048 * len(
        loads
    )
