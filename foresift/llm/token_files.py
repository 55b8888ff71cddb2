"""Binary files of bit-packed token ids, using the minimum bit width for the vocabulary.

A folder contains ``part-<number>.ids`` files in ascending ``doc_id`` order, and a Parquet ``manifest`` table that
lists them and is committed last. All integers in a file are little-endian:

=========  ==========================================================================================
blocks     ``block_ids`` ids each (the last may be shorter), ``bits`` bits per id, LSB first
index      block byte offsets plus the end offset; document token offsets plus the end offset;
           document ids (64 bits each); a null mask of one byte per document, 1 if its id is null
footer     document and block counts (64 bits), ``block_ids`` and ``bits`` (32 bits), and ``TOKENS01``
=========  ==========================================================================================
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.llm.batches import (
    ID_TYPE,
    WorkerSingleton,
    to_binary_array,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
)
from foresift.llm.corpus import doc_id, text_or_empty
from foresift.llm.tokenizing import broadcast_encoder
from foresift.operators.ordering import with_running_sums
from foresift.runtime import task_count
from foresift.sources.filesystem import qualify_path, require_path_absent

_MAGIC = b"TOKENS01"
_FOOTER_FORMAT = "<qqii8s"
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_ids bigint"
_IDS_PER_READ = 1 << 20


def _iter_bit_lanes(
    rows: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Yield a 64-bit word view and bit shift for each of the eight ids packed into a row of ``bits`` bytes."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        yield rows[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], np.uint64(shift)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ``ids`` using ``bits`` bits per id, up to 32."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit in {bits} bits")
    id_groups = np.pad(ids, (0, -len(ids) % 8)).astype(np.uint64).reshape(-1, 8)
    rows = np.zeros((len(id_groups), bits + 8), np.uint8)
    for lane_ids, (word_view, shift) in zip(id_groups.T, _iter_bit_lanes(rows, bits)):
        word_view |= lane_ids << shift
    return rows[:, :bits].tobytes()[: math.ceil(len(ids) * bits / 8)]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids from ``data``. This is the inverse of :func:`pack_bits`."""
    rows = np.zeros((math.ceil(count / 8), bits + 8), np.uint8)
    rows[:, :bits] = np.frombuffer(
        data.ljust(len(rows) * bits, b"\0"), np.uint8
    ).reshape(-1, bits)
    ids = np.empty((len(rows), 8), ID_TYPE)
    for lane, (word_view, shift) in enumerate(_iter_bit_lanes(rows, bits)):
        ids[:, lane] = word_view >> shift & np.uint64((1 << bits) - 1)
    return ids.ravel()[:count]


class TokenFileWriter:
    """Appends documents to an open stream, buffering the index and up to one block of ids in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, ID_TYPE)
        self._block_bytes: list[int] = []
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self._block_ids):
            self._block_bytes.append(
                self._stream.write(
                    pack_bits(ids[start : start + self._block_ids], self._bits)
                )
            )

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append a batch of documents. ``offsets`` marks the document boundaries in ``ids``."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(np.diff(offsets))
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            ids, [len(ids) - len(ids) % self._block_ids]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the index and footer, and return the document and token counts."""
        self._write_blocks(self._pending)
        doc_ids = pa.concat_arrays(self._doc_ids)
        starts = lengths_to_offsets(np.concatenate(self._lengths))
        index_values = np.concatenate(
            [
                lengths_to_offsets(self._block_bytes),
                starts,
                doc_ids.fill_null(0).to_numpy(),
            ]
        )
        self._stream.write(
            index_values.astype("<i8").tobytes()
            + doc_ids.is_null().to_numpy(False).tobytes()
        )
        footer = (
            len(doc_ids),
            len(self._block_bytes),
            self._block_ids,
            self._bits,
            _MAGIC,
        )
        self._stream.write(struct.pack(_FOOTER_FORMAT, *footer))
        return len(doc_ids), int(starts[-1])


class TokenFileReader:
    """Random-access token file reader. Document ``i`` has id ``doc_ids[i]`` and spans ``starts[i]:starts[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = (
            source.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
            if footer_offset > 0
            else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        n_documents, n_blocks, self.block_ids, self.bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        n_index_values = n_blocks + 2 * n_documents + 2
        index = source.read_at(
            8 * n_index_values + n_documents,
            footer_offset - 8 * n_index_values - n_documents,
        )
        sections = np.split(
            np.frombuffer(index, "<i8", n_index_values),
            [n_blocks + 1, n_blocks + n_documents + 2],
        )
        self._source = source
        self._block_offsets = sections[0]
        self.starts = sections[1]
        self.doc_ids = pa.array(
            sections[2], mask=np.frombuffer(index, bool, offset=8 * n_index_values)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``start:stop``, reading only the blocks that contain them."""
        n_ids = int(self.starts[-1])
        if not 0 <= start < stop <= n_ids:
            raise IndexError(f"The positions {start}:{stop} are not within 0:{n_ids}")
        first_block = start // self.block_ids
        end_block = (stop - 1) // self.block_ids + 1
        offsets = self._block_offsets[first_block : end_block + 1].tolist()
        data = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        blocks = [
            unpack_bits(
                data[byte_start - offsets[0] : byte_end - offsets[0]],
                self.bits,
                min(self.block_ids, n_ids - token_offset),
            )
            for token_offset, (byte_start, byte_end) in zip(
                range(first_block * self.block_ids, n_ids, self.block_ids),
                pairwise(offsets),
            )
        ]
        return np.concatenate(blocks)[
            start - first_block * self.block_ids : stop - first_block * self.block_ids
        ]

    def document(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in this file."""
        return self.read(int(self.starts[position]), int(self.starts[position + 1]))


def _write_file(
    folder: str,
    shared: WorkerSingleton,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_iter = slice_batches(batches)
    if (first_batch := next(batch_iter, None)) is None:
        return
    encoder = shared.get()
    filename = f"part-{TaskContext.get().partitionId():08d}.ids"
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    # Write to a temporary file and rename it when complete, so a failed or retried task cannot corrupt the output.
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        writer = TokenFileWriter(
            stream, max(1, (encoder.id_limit - 1).bit_length()), block_ids
        )
        for batch in chain([first_batch], batch_iter):
            writer.add(
                batch["doc_id"].take(np.arange(len(batch))),
                *encoder.encode(batch["text"]),
            )
        n_documents, n_ids = writer.finish()
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"file": [filename], "n_documents": [n_documents], "n_ids": [n_ids]}
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int = 1,
    block_ids: int = 16_384,
    file_text_bytes: int = 128 << 20,
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write the ids to a new ``folder`` in ``doc_id`` order.

    Null text is treated as empty. Rows with a null ``doc_id`` sort last; rows with a duplicate ``doc_id`` are all
    written, ordered by text hash. Empty input produces only an empty manifest. ``folder`` must be accessible to the
    executors through PyArrow, e.g. on a shared mount, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    require_path_absent(spark, folder)
    texts = docs.select(doc_id(), text_or_empty())
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(task_count(spark), math.ceil(text_bytes / file_text_bytes))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text").asc()]
    write_partition = partial(
        _write_file,
        qualify_path(spark, folder),
        broadcast_encoder(spark, tokenizer_path, end_id),
        block_ids,
    )
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as source:
            reader = TokenFileReader(source)
            if reader.starts[-1] != entry["n_ids"]:
                raise ValueError(
                    f"{entry['file']} does not hold the ids that the manifest lists"
                )
            for first_doc, end_doc in pairwise(
                [
                    *find_run_starts(reader.starts[1:] // _IDS_PER_READ).tolist(),
                    len(reader.doc_ids),
                ]
            ):
                starts = reader.starts[first_doc : end_doc + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[first_doc:end_doc],
                        "start": entry["ids_so_far"] - entry["n_ids"] + starts[:-1],
                        "n_tokens": np.diff(starts),
                        "ids": to_binary_array(
                            reader.read(int(starts[0]), int(starts[-1])),
                            starts - starts[0],
                        ),
                        "file": pa.repeat(entry["file"], end_doc - first_doc),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` and ``file``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = with_running_sums(
        manifest, [], ["file"], {"ids_so_far": F.col("n_ids")}
    ).repartition(task_count(spark))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary, file string"
    return files.mapInArrow(partial(_read_files, qualify_path(spark, folder)), schema)
