"""Tests for bit packing against integer arithmetic, and for full and random-access reads of token files."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from foresift.llm.corpus import load_documents
from foresift.llm.queries import WORD_VOCABULARY, token_file_index
from foresift.llm.token_files import (
    TokenFileReader,
    TokenFileWriter,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from foresift.llm.tokenizing import resolve_vocabulary_path
from tests.llm.built import as_bytes, reference_token_ids, make_edge_case_documents
from tests.support import sample_folder


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_contiguously_lsb_first(bits):
    for count in (0, 1, 7, 8, 29):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, dtype=np.uint32)
        expected = sum(
            int(token_id) << bits * index for index, token_id in enumerate(ids)
        )
        packed = pack_bits(ids, bits)
        assert packed == expected.to_bytes(-(-count * bits // 8), "little")
        assert np.array_equal(unpack_bits(packed, bits, count), ids)


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


def test_random_access_by_range_and_document():
    ids = np.random.default_rng(0).integers(0, 2**11, 100, dtype=np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits=11, block_ids=13)
    writer.add(pa.array([5, 6]), ids[:40], np.array([0, 1, 40]))
    writer.add(pa.array([None], pa.int64()), ids[40:], np.array([0, 60]))
    assert writer.finish() == (3, 100)
    data = stream.getvalue()

    reader = TokenFileReader(pa.BufferReader(data))
    assert reader.doc_ids.to_pylist() == [5, 6, None] and np.array_equal(
        reader.document(1), ids[1:40]
    )
    for start, stop in [(0, 100), (12, 14), (13, 26), (99, 100), (30, 31)]:
        assert np.array_equal(reader.read(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.read(90, 101)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_writes_edge_case_documents_in_doc_id_order(
    spark, odd_docs, tmp_path, vocabulary
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        odd_docs, output_dir, resolve_vocabulary_path(vocabulary), block_ids=1_000
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()

    expected = zip(
        make_edge_case_documents(),
        reference_token_ids([row[1] for row in make_edge_case_documents()], vocabulary),
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(
        (row[0], as_bytes(ids)) for row, ids in expected
    )
    assert [row.doc_id for row in rows] == [
        -5,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    with pa.memory_map(f"{output_dir}/{rows[0].file}") as source:
        assert TokenFileReader(source).bits == 16
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, resolve_vocabulary_path(vocabulary))


def test_empty_input_writes_no_token_files(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, str(tmp_path / "ids"), resolve_vocabulary_path(WORD_VOCABULARY)
    )
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == [] and not list(
        tmp_path.glob("ids/*.ids")
    )


def test_sample_data_round_trip_matches_reference_tokenizer(spark):
    data_dir = sample_folder("sf0.001")
    doc_ids, texts = zip(
        *sorted(load_documents(spark, data_dir).select("doc_id", "text").collect())
    )
    encoded_docs = reference_token_ids(list(texts))
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, start, ids in zip(doc_ids, starts, encoded_docs)
    ]
    assert sorted(map(tuple, token_file_index(spark, data_dir).collect())) == expected
