"""Test SentencePiece encoding against the reference library, against brute-force segmentation, and with round trips."""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from foresift.llm.batches import WordCache, split_words
from foresift.llm.corpus import load_documents
from foresift.llm.pieces import SentencePieceTokenizer, load_codec
from foresift.llm.queries import PIECE_VOCABULARY, sentence_piece_ids
from foresift.llm.tokenizing import resolve_vocabulary_path
from foresift.llm.viterbi import UNKNOWN, Segmenter
from tests.llm.built import as_bytes, make_edge_case_documents
from tests.support import sample_folder


@pytest.fixture(scope="module")
def codec():
    return load_codec(resolve_vocabulary_path(PIECE_VOCABULARY))()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_VOCABULARY))


def code_points(words: list[str]) -> np.ndarray:
    return np.array([list(map(ord, word)) for word in words])


def test_unigram_segmentation_matches_brute_force_optimum():
    rng = random.Random(1)
    ngrams = [
        "".join(chars)
        for length in (2, 3, 4)
        for chars in product("abc", repeat=length)
    ]
    ids = {piece: i for i, piece in enumerate([*"abc", *rng.sample(ngrams, 40)])}
    scores = np.array([-rng.uniform(1, 9) for _ in ids])

    def find_best_score(word: str) -> float:
        path_scores = (
            scores[ids[word[:end]]] + find_best_score(word[end:])
            for end in range(1, len(word) + 1)
            if word[:end] in ids
        )
        return max(path_scores, default=0.0)

    words = ["".join(rng.choices("abc", k=9)) for _ in range(60)]
    ends, pieces = Segmenter(ids, scores, by_merges=False).segment(code_points(words))
    for word, word_pieces in zip(words, np.split(pieces, np.cumsum(ends.sum(axis=1)))):
        assert "".join(list(ids)[piece] for piece in word_pieces) == word
        assert scores[word_pieces].sum() == pytest.approx(find_best_score(word))


def test_ties_prefer_longer_final_piece_and_unknown_characters_are_separate_tokens():
    segmenter = Segmenter({"a": 0, "aa": 1}, np.array([-1.0, -2.0]), by_merges=False)
    assert segmenter.segment(code_points(["aaa", "a?a"]))[1].tolist() == [
        0,
        1,
        0,
        UNKNOWN,
        0,
    ]


def test_ids_match_library_on_repeated_characters_and_mixed_scripts(codec, library):
    rng = random.Random(2)
    parts = [*"ab .-=*\n\t0é漢😀\U000e0041", "the", "ing", "tion", "при", "  ", "\r\n"]
    texts = [
        "".join(rng.choice(parts) * rng.choice([1, 1, 1, 2, 5, 19]) for _ in range(12))
        for _ in range(400)
    ]
    texts += [" " * count + "x" for count in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def make_long_words(length: int) -> list[str]:
    """Build long unbroken strings: repeated characters or syllables, random text, and variable-length runs."""
    rng = random.Random(3)
    units = ("a", "=", " ", "ha", "abc", "hello")
    runs = [
        prefix + unit * (length // len(unit)) for unit in units for prefix in ("", "in")
    ]
    noise = [
        "".join(rng.choices(parts, k=length // 2))
        for parts in ("ACGT", "aeinrst", ["the", "tion", "er", "a"])
    ]
    variable_runs = "".join(
        rng.choice("aeox") * rng.randrange(1, 300) for _ in range(length // 150)
    )
    return [*runs, *noise, variable_runs]


def test_long_words_are_segmented_in_small_chunks_and_match_library(
    codec, library, monkeypatch
):
    chunk_widths = []
    original_segment = Segmenter.segment
    monkeypatch.setattr(
        Segmenter,
        "segment",
        lambda self, chars: chunk_widths.append(chars.shape[1])
        or original_segment(self, chars),
    )
    texts = make_long_words(20_000)
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert max(chunk_widths) < 200


def test_falls_back_to_whole_word_when_split_attempts_are_exhausted(
    codec, library, monkeypatch
):
    monkeypatch.setattr("foresift.llm.viterbi._CUT_ATTEMPTS", 1)
    texts = make_long_words(700)
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a\n"), max_size=6))
def test_encode_decode_round_trip(codec, texts):
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_invalid_ids_decode_to_replacement_character(codec, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE6>")
    id_lists = pa.array(
        [[1, *word_ids, 2], [*word_ids, 10**6, -3, None], [lead_byte_id], [], None],
        pa.list_(pa.int32()),
    )
    assert codec.decode(id_lists).to_pylist() == [
        "word",
        "word\ufffd\ufffd\ufffd",
        "\ufffd",
        "",
        None,
    ]


def test_rejects_model_with_lossy_normalization(tmp_path):
    model = ModelProto.FromString(
        Path(resolve_vocabulary_path(PIECE_VOCABULARY)).read_bytes()
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_codec(str(tmp_path / "lossy.model"))


def test_word_cache_overflow_does_not_change_results():
    cache = WordCache(
        lambda words: [as_bytes(list(map(ord, word))) for word in words], limit=2
    )
    for text in ("a bc a", "d ef bc", " g a  d "):
        ids, offsets = cache.ids(split_words(pa.array([text, ""])))
        assert "".join(map(chr, ids)) == text.replace(" ", "") and offsets.tolist() == [
            0,
            len(ids),
            len(ids),
        ]


def test_tokenizer_round_trips_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    tokenizer = SentencePieceTokenizer(spark, resolve_vocabulary_path(PIECE_VOCABULARY))
    assert tokenizer.decode(tokenizer.encode(odd_docs)).collect() == [
        row[:2] for row in make_edge_case_documents()
    ]
    assert tokenizer.decode(tokenizer.encode(no_docs)).collect() == []


def test_sample_token_ids_match_library(spark, library):
    folder = sample_folder("sf0.001")
    rows = (
        sentence_piece_ids(spark, folder)
        .join(load_documents(spark, folder), "doc_id", "right")
        .collect()
    )
    assert all(
        row.round_trip
        and row.ids == library.encode(row.text)
        and row.n_tokens == len(row.ids)
        for row in rows
    )
