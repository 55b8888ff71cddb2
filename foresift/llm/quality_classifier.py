"""Document quality scoring with a k-nearest-neighbour classifier in a latent semantic space.

Terms include lowercased words, word shapes and runs of repeated words, since low quality shows in structure more than
in vocabulary. The structural terms and the most frequent words are weighted by TF-IDF and projected onto their top
singular vectors (Deerwester et al., 1990). Only a bounded number of labelled vectors is broadcast; every document is
scored by exact search over all of them, block by block, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.batches import (
    WorkerSingleton,
    get_bytes_and_offsets,
    find_run_starts,
    slice_batches,
    split_words,
    value_counts,
)
from foresift.llm.corpus import doc_id, text_or_empty
from foresift.operators.ordering import dedupe_first
from foresift.runtime import SEED, materialize

# Term ids start with the word hash buckets, followed by word shapes, word lengths, run lengths and text lengths.
_WORD_HASH_BUCKETS = 1 << 18
_LENGTH_BUCKETS = 32
_LONG_RUN = 4
_SHAPE_OFFSET = _WORD_HASH_BUCKETS
_WORD_LENGTH_OFFSET = _SHAPE_OFFSET + 4 * 256
_RUN_LENGTH_OFFSET = _WORD_LENGTH_OFFSET + _LENGTH_BUCKETS
_TEXT_LENGTH_OFFSET = _RUN_LENGTH_OFFSET + _LONG_RUN + 1
_NUM_TERMS = _TEXT_LENGTH_OFFSET + _LENGTH_BUCKETS

_BLOCK_ROWS = 256
# The labelled sample is bounded, and a fixed partition count also bounds the number of partial Gram matrices to sum.
_SAMPLE_PARTITIONS = 6


def _bucketize_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.frexp(lengths)[1].astype(np.int64)


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case and trailing punctuation as an integer below 1,024."""
    data, offsets = get_bytes_and_offsets(words)
    punctuation_table = np.array(
        [byte if byte < 128 and not chr(byte).isalnum() else 0 for byte in range(256)]
    )
    trailing_punctuation = punctuation_table[np.append(data, 0)[offsets[1:] - 1]]
    is_lower, is_upper = (
        check(words).to_numpy(zero_copy_only=False)
        for check in (pc.utf8_is_lower, pc.utf8_is_upper)
    )
    return (is_lower + 2 * is_upper) * 256 + trailing_punctuation


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term id of every term occurrence. Even an empty text has a text length term."""
    words = split_words(texts)
    rows = words.owners()
    hash_buckets = (
        words._replace(distinct=pc.utf8_lower(words.distinct)).hashes()
        % _WORD_HASH_BUCKETS
    )
    word_terms = (
        hash_buckets.astype(np.int64),
        _SHAPE_OFFSET + _encode_word_shapes(words.distinct),
        _WORD_LENGTH_OFFSET
        + _bucketize_lengths(pc.utf8_length(words.distinct).to_numpy()),
    )
    runs = np.diff(find_run_starts(rows << 32 | words.codes), append=len(rows))
    terms = [
        *(ids[words.codes] for ids in word_terms),
        _RUN_LENGTH_OFFSET + np.minimum(runs, _LONG_RUN).repeat(runs),
    ]
    length_terms = _TEXT_LENGTH_OFFSET + _bucketize_lengths(np.diff(words.offsets))
    return np.concatenate(
        [*[rows] * len(terms), np.arange(len(texts))]
    ), np.concatenate([*terms, length_terms])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


@dataclass(frozen=True)
class TermWeights:
    """Term-to-column mapping and per-column IDF weights. Out-of-vocabulary terms map to column ``len(idf)``."""

    columns: np.ndarray
    idf: np.ndarray

    def matrix(self, texts: pa.Array) -> np.ndarray:
        """Return one L2-normalized TF-IDF row per text, using the square roots of the term counts."""
        rows, terms = extract_terms(texts)
        num_columns = len(self.idf) + 1
        counts = np.bincount(
            rows * num_columns + self.columns[terms], minlength=len(texts) * num_columns
        )
        return _normalize_rows(
            np.sqrt(counts.reshape(-1, num_columns)[:, :-1], dtype=np.float32)
            * self.idf
        )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the labelled ``vectors``, plus the TF-IDF ``weights`` and SVD ``basis`` used to embed texts."""

    weights: TermWeights
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(self.weights.matrix(texts) @ self.basis)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's neighbours, ignoring non-positive similarities."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = len(self.labels) - min(self.neighbours, len(self.labels))
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]], np.finfo(np.float32).tiny
        )
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= cutoffs), len(self.labels)
        )
        weights = similarities[rows, cols].astype(float)
        positive, total = (
            np.bincount(rows, votes, len(vectors))
            for votes in (weights * self.labels[cols], weights)
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(vectors), self.labels.mean()),
            where=total > 0,
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(_NUM_TERMS, np.int64)
    for batch in slice_batches(batches):
        rows, terms = extract_terms(batch["text"])
        doc_freqs += np.bincount(
            value_counts(rows << 32 | terms)[0] & 0xFFFFFFFF, minlength=_NUM_TERMS
        )
    seen_terms = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"term": seen_terms, "documents": doc_freqs[seen_terms]})


def _fit_idf_weights(docs: DataFrame, max_terms: int) -> TermWeights:
    counts = docs.select(text_or_empty()).mapInArrow(
        _count_document_frequencies, "term bigint, documents bigint"
    )
    totals = counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    vocab = (
        totals.orderBy(F.col("term") < _WORD_HASH_BUCKETS, F.desc("documents"), "term")
        .limit(max_terms)
        .toArrow()
    )
    columns = np.full(_NUM_TERMS, len(vocab), np.int32)
    columns[vocab["term"].to_numpy()] = np.arange(len(vocab))
    return TermWeights(
        columns,
        np.log1p(docs.count() / vocab["documents"].to_numpy()).astype(np.float32),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``sample_size`` labelled ids, sampled by a seeded hash."""
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
    )
    matched = mean_labels.join(docs.select(doc_id()).distinct(), "doc_id")
    sampled = matched.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        sample_size
    )
    texts = docs.select(doc_id(), text_or_empty()).join(F.broadcast(sampled), "doc_id")
    partitioned = dedupe_first(texts, ["doc_id"], ["text"]).repartitionById(
        _SAMPLE_PARTITIONS, F.hash("doc_id")
    )
    return materialize(partitioned.sortWithinPartitions("doc_id"))


def _compute_gram_matrix(
    weights: TermWeights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram_matrix = np.zeros((len(weights.idf),) * 2, np.float32)
    for block in _blocks(batches):
        tfidf = weights.matrix(block["text"])
        gram_matrix += tfidf.T @ tfidf
    yield pa.record_batch({"products": [gram_matrix.tobytes()]})


def _fit_svd_basis(
    sample: DataFrame, weights: TermWeights, dimensions: int
) -> np.ndarray:
    """Return the top right singular vectors of the sample's TF-IDF matrix, as columns."""
    gram_matrix = np.zeros((len(weights.idf),) * 2)
    for row in sample.mapInArrow(
        partial(_compute_gram_matrix, weights), "products binary"
    ).collect():
        gram_matrix += np.frombuffer(row.products, np.float32).reshape(
            gram_matrix.shape
        )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    basis = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues.max(initial=0)]
    return basis[:, ::-1][:, :dimensions].astype(np.float32)


def _embed(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        vectors = [vector.tobytes() for vector in model.embed(block["text"])]
        yield pa.record_batch({"label": block["label"], "vector": vectors})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 16_384,
    terms: int = 1_024,
    dimensions: int = 48,
    neighbours: int = 25,
    seed: int = SEED,
) -> QualityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Document frequencies are counted over all ``docs``. The SVD basis and training vectors come from a seeded sample
    of at most ``max_labelled`` labelled ids, which limits the broadcast to ``max_labelled * dimensions`` floats.
    Each id contributes one training example, using its mean label and its first text in sort order.
    """
    weights = _fit_idf_weights(docs, terms)
    sample = _sample_labelled_docs(docs, labels, max_labelled, seed)
    basis = _fit_svd_basis(sample, weights, dimensions)
    embedder = QualityModel(
        weights,
        basis,
        np.empty((0, basis.shape[1]), np.float32),
        np.empty(0),
        neighbours,
    )
    examples = sample.mapInArrow(
        partial(_embed, embedder), "label double, vector binary"
    ).toArrow()
    vectors = np.frombuffer(
        b"".join(examples["vector"].to_pylist()), np.float32
    ).reshape(len(examples), basis.shape[1])
    return QualityModel(
        weights, basis, vectors, examples["label"].to_numpy(), neighbours
    )


def _score(
    shared: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.get()
    for block in _blocks(batches):
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "score": model.vote(model.embed(block["text"]))}
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a quality ``score`` from 0 to 1, based only on its full text.

    Null text is treated as empty. All training examples tied with the k-th neighbour are included. A text with no
    positive similarity to any example gets the mean training label. If there are no examples, every text scores 0.5.
    """
    score_batches = partial(_score, WorkerSingleton(docs.sparkSession, lambda: model))
    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )
