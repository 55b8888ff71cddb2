"""SentencePiece encoding and decoding of a corpus, in one pass without a shuffle.

Texts are pre-tokenized into words wherever no piece could span two adjacent bytes, so splitting does not affect the
result. Each distinct word is segmented once by :mod:`foresift.llm.viterbi`. The token ids match the ``sentencepiece``
library, except that a literal ``▁`` in a text is encoded with byte fallback instead of being treated as a space.
This makes the round trip lossless for every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from foresift.llm.batches import (
    ID_TYPE,
    WorkerSingleton,
    WordCache,
    WordBatch,
    as_list,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_batches,
)
from foresift.llm.corpus import doc_id
from foresift.llm.viterbi import UNKNOWN, Segmenter

_SPACE_MARK = "▁"
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class PieceCodec:
    """Encodes Arrow string arrays as token id lists and decodes them. ``token_bytes`` holds the bytes of each id."""

    def __init__(
        self,
        segmenter: Segmenter,
        token_bytes: list[bytes],
        byte_ids: np.ndarray,
        prefix: str,
    ):
        self._segmenter = segmenter
        self._byte_ids = byte_ids
        self._prefix = prefix
        self._spellings = pa.array([*token_bytes, "\ufffd".encode()], pa.large_binary())
        self._cache = WordCache(self._encode_words)

        data, offsets = get_bytes_and_offsets(self._spellings)
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[data[inner_positions - 1], data[inner_positions]] = False
        self._may_cut[:, 0x80:0xC0] = False

    def _split(self, texts: pa.Array) -> WordBatch:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, bounds).dictionary_encode()
        return WordBatch(
            words.dictionary.cast(pa.string()),
            words.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(list(map(len, words)))
        ends, pieces = self._segmenter.segment_words(chars, offsets)
        is_unknown = pieces == UNKNOWN
        unknown_chars = chars[ends][is_unknown]
        id_counts = np.ones(len(pieces), np.int64)
        id_counts[is_unknown] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, unknown_chars, "right"
        )
        ids = np.repeat(pieces, id_counts)
        fallback_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == UNKNOWN] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return as_list(
            to_binary_array(
                ids.astype(ID_TYPE),
                lengths_to_offsets(id_counts)[lengths_to_offsets(ends)[offsets]],
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        filled = texts.cast(pa.string()).fill_null("")
        prefixed = pc.if_else(
            pc.equal(filled, ""),
            filled,
            pc.binary_join_element_wise(self._prefix, filled, ""),
        )
        ids, offsets = self._cache.ids(self._split(prefixed))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.astype(np.int32), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        invalid = len(self._spellings) - 1
        data, offsets = get_bytes_and_offsets(
            self._spellings.take(np.where((ids < 0) | (ids > invalid), invalid, ids))
        )
        raw_texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self._prefix)
            for raw in as_list(raw_texts)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def load_codec(model_path: str) -> partial[PieceCodec]:
    """Load a unigram or BPE model file and return a factory for its codec.

    The model must be lossless: byte fallback enabled, no text normalization and no user-defined symbols.
    """
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model_type = model.trainer_spec.model_type
    normalizer = model.normalizer_spec
    types = ModelProto.SentencePiece
    normalizes = normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    has_custom_symbols = any(
        piece.type in (types.USER_DEFINED, types.UNUSED) for piece in model.pieces
    )
    is_supported = (
        model.trainer_spec.byte_fallback
        and not model.trainer_spec.treat_whitespace_as_suffix
    )
    if (
        model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or normalizes
        or has_custom_symbols
        or not is_supported
    ):
        raise ValueError(f"{model_path} is not a lossless unigram or byte-pair model")

    vocab = {}
    token_bytes = [b""] * len(model.pieces)
    byte_ids = np.zeros(256, np.int64)
    for token_id, piece in enumerate(model.pieces):
        if piece.type == types.NORMAL:
            text = piece.piece.replace(_SPACE_MARK, " ")
            vocab[text], token_bytes[token_id] = token_id, text.encode()
        elif piece.type == types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_ids[byte], token_bytes[token_id] = token_id, bytes([byte])
        elif piece.type == types.UNKNOWN:
            token_bytes[token_id] = model.trainer_spec.unk_surface.encode()
    scores = np.array([piece.score for piece in model.pieces])
    segmenter = Segmenter(vocab, scores, by_merges=model_type == TrainerSpec.BPE)
    return partial(
        PieceCodec,
        segmenter,
        token_bytes,
        byte_ids,
        " " if normalizer.add_dummy_prefix else "",
    )


def _encode(
    codec: WorkerSingleton, verify: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        columns = {"doc_id": batch["doc_id"], "ids": codec.get().encode(batch["text"])}
        if verify:
            columns["round_trip"] = pc.equal(
                codec.get().decode(columns["ids"]), batch["text"]
            ).fill_null(True)
        yield pa.record_batch(columns)


def _decode(
    codec: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes"):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}
        )


class SentencePieceTokenizer:
    """Tokenizer for the model at ``model_path``. The file is read on the driver and need not exist on executors."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._codec = WorkerSingleton(spark, load_codec(model_path))

    def encode(self, docs: DataFrame, *, verify: bool = False) -> DataFrame:
        """Return each row's ``doc_id`` and the token ``ids`` of its full text (empty or null if the text is).

        Ties between unigram paths go to the one with the longer last piece. With ``verify``, the ids are decoded
        again, and a ``round_trip`` column indicates whether the result matches the original text.
        """
        schema = "doc_id bigint, ids array<int>" + (
            ", round_trip boolean" if verify else ""
        )
        texts = docs.select(doc_id(), F.col("text").cast("string"))
        return texts.mapInArrow(partial(_encode, self._codec, verify), schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and decoded ``text``, which is null if ``ids`` is null.

        Control tokens decode to an empty string. Null elements, out-of-vocabulary ids and invalid UTF-8 become U+FFFD.
        """
        num_bytes = F.array_size("ids").cast("bigint") * ID_TYPE.itemsize
        id_lists = encoded.select(doc_id(), "ids", num_bytes.alias("bytes"))
        return id_lists.mapInArrow(
            partial(_decode, self._codec), "doc_id bigint, text string"
        )
