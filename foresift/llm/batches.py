"""Shared executor-side helpers: Arrow batch slicing, dictionary encoding of words, and caching."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_MAX_CACHED_WORDS = 600_000


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets into it."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding a few megabytes of ``column``. An integer column is read as row sizes."""
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        starts = find_run_starts(
            lengths_to_offsets(sizes.fill_null(0).to_numpy())[1:] // _SLICE_BYTES
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = as_list(self.distinct.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each code belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


class WordCache:
    """Caches token ids per distinct word. ``encode`` maps uncached words to their ids, as ``ID_TYPE`` bytes."""

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], limit: int = _MAX_CACHED_WORDS
    ):
        self._encode, self._limit = encode, limit
        self._known: dict[str, bytes] = {}

    def ids(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if len(self._known) > self._limit:
            # Evict the newest entries, since words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), self._limit // 2))
        encoded = pa.array(
            list(map(self._known.get, as_list(words.distinct))), pa.large_binary()
        )
        if encoded.null_count:
            uncached_words = as_list(words.distinct.filter(encoded.is_null()))
            new_ids = self._encode(uncached_words)
            self._known.update(zip(uncached_words, new_ids, strict=True))
            encoded = pc.replace_with_mask(
                encoded, encoded.is_null(), pa.array(new_ids, pa.large_binary())
            )
        data, offsets = get_bytes_and_offsets(encoded.take(words.codes))
        return data.view(ID_TYPE), offsets[words.offsets] // ID_TYPE.itemsize


class WorkerSingleton:
    """Lazily builds an object once per Python worker and reuses it, with its cached state, across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = pickle.loads(state["build"])()
        return state["built"]
