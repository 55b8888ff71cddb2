"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import partial
from itertools import batched, chain, filterfalse
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foresift.llm.batches import (
    ID_TYPE,
    WorkerSingleton,
    WordCache,
    as_list,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    split_words,
)

# Words that encode differently if the tokenizer uses context across whitespace.
_PROBE_WORDS = (
    "It's",
    "12",
    "o'clock,",
    "ΟΔΟΣ",
    "\u0301e",
    "(naïve)",
    "漢字",
    "--",
    "'s",
    "end.",
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_ENCODE_BATCH_SIZE = 256


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes whole documents without special tokens and appends ``eos_id`` to each.

    If the tokenizer ignores whitespace, texts are encoded word by word and each distinct word's ids are cached.
    Punctuation that the tokenizer always splits from a preceding letter starts a new word.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        self.id_limit = max(self._tokenizer.get_vocab_size(), eos_id + 1)

        self._cache = (
            WordCache(self._encode_words) if self._ignores_white_space() else None
        )
        self._starts_word = np.isin(
            np.arange(256), [*map(ord, filter(self._parts_from_letters, punctuation))]
        )
        self._ends_word = np.zeros(self.id_limit, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in self._tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True

    def _encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            encoding.ids
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in encode(list(batch))
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encodes_apart(self, text: str, parts: Sequence[str]) -> bool:
        return np.array_equal(self._encode([text])[0], self._encode(parts)[0])

    def _ignores_white_space(self) -> bool:
        return all(
            self._encodes_apart(sep + sep.join(_PROBE_WORDS) + sep, _PROBE_WORDS)
            for sep in (*whitespace, " \n ")
        )

    def _parts_from_letters(self, char: str) -> bool:
        in_added_token = any(
            char in token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        suffixes = (char + rest for rest in ("", char, *_PROBE_WORDS))
        return not in_added_token and all(
            self._encodes_apart(f"word{suffix}", ["word", suffix])
            for suffix in suffixes
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        # Encoding many words as one string is faster, but needs end-of-word tokens to recover the boundaries.
        encoded = {}
        for batch in (
            batched(filter(str.isalpha, words), _ENCODE_BATCH_SIZE)
            if self._ends_word.any()
            else ()
        ):
            ids = self._encode([" ".join(batch)])[0]
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(batch):
                encoded.update(
                    zip(batch, as_list(to_binary_array(ids, np.append(0, word_ends))))
                )
        remaining_words = list(filterfalse(encoded.__contains__, words))
        encoded.update(
            zip(
                remaining_words,
                as_list(to_binary_array(*self._encode(remaining_words))),
            )
        )
        return list(map(encoded.get, words))

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        punct_positions = np.flatnonzero(self._starts_word.take(data))
        splits = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
        return to_binary_array(
            np.insert(data, splits, ord(" ")),
            offsets + np.searchsorted(splits, offsets),
        ).view(pa.string())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        if self._cache:
            ids, offsets = self._cache.ids(split_words(self._with_marks_apart(texts)))
        else:
            ids, offsets = self._encode(as_list(texts))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def broadcast_encoder(spark: SparkSession, path: str, eos_id: int) -> WorkerSingleton:
    """Provide one :class:`DocumentEncoder` per worker. The file at ``path`` need not exist on the executors."""
    return WorkerSingleton(
        spark, partial(DocumentEncoder, Path(path).read_text(encoding="utf-8"), eos_id)
    )
