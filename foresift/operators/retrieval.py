"""Exact top-k document retrieval by TF-IDF cosine similarity.

Joining questions to documents on their terms would approach a cross join because of common words like
"the". Instead, Spark builds one sparse vector per distinct text, blocks of questions are multiplied with blocks of
documents, and each tile emits only its top k hits per question.

If the questions fit in one block, they are scored against every document. Otherwise, the block-max bound (Ding and
Suel, 2011) prunes document blocks that cannot contain a question's top k. Both paths return the same result.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foresift.functions.text import terms
from foresift.limits import TILE_ROWS
from foresift.operators.joins import join_balanced
from foresift.operators.ordering import top_k, with_row_number
from foresift.operators.tiles import (
    top_k_indices_per_row,
    map_tiles,
    reduce_tiles,
    sparse_dot_products,
)
from foresift.runtime import (
    run_concurrently,
    materialize,
    materialize_columns,
    register_module_by_value,
    task_count,
)

register_module_by_value(__name__)

_DECIMALS = 9
_HIT_SCHEMA = "item_id bigint, doc_id bigint, similarity double"
# Number of highest-weighted texts kept per term, used to compute a lower bound on a question's top-k similarities.
_CHAMPION_LIST_SIZE = 128


def _count_terms(texts: DataFrame) -> DataFrame:
    """Return one row for each ``term`` of each ``text``, with its ``count``.

    Shuffling whole texts first is cheaper than shuffling their terms.
    """
    repartitioned = texts.repartition(task_count(texts.sparkSession), "id")
    exploded = repartitioned.withColumn("term", F.explode(terms(F.col("text")))).drop(
        "text"
    )
    return materialize_columns(
        exploded.groupBy(exploded.columns).count(), "term-counts"
    )


def _build_vocabulary(
    document_terms: DataFrame, question_terms: DataFrame, document_count: int
) -> DataFrame:
    """Return each document ``term`` with a unique ``code``, its document frequency (``holders``) and its ``idf``.

    ``asked`` flags the terms that also occur in a question.
    """
    all_terms = document_terms.selectExpr("term", "copies", "false AS asked").union(
        question_terms.selectExpr("term", "0L", "true")
    )
    term_stats = all_terms.groupBy("term").agg(
        F.sum("copies").alias("holders"), F.max("asked").alias("asked")
    )
    idf = F.log((1 + document_count) / (1 + F.col("holders"))) + 1
    return materialize(
        term_stats.filter("holders > 0").withColumns(
            {"code": F.monotonically_increasing_id(), "idf": idf}
        )
    )


def _build_tfidf_vectors(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    weighted = join_balanced(term_counts, vocabulary, ["term"]).withColumn(
        "weight", F.expr("count * idf")
    )
    vectors = weighted.groupBy("id").agg(
        F.expr("collect_list(IF(asked, struct(code, weight), NULL)) AS entries"),
        F.expr("sqrt(sum(weight * weight)) AS length"),
        F.expr("max_by(code, count * holders) AS theme"),
    )
    return vectors.selectExpr(
        "id", "entries.code AS codes", "entries.weight AS weights", "length", "theme"
    )


def _group_duplicate_documents(documents: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` smallest ``doc_id`` values per distinct text, with the minimum as ``id``."""
    first_copies = top_k(
        documents.select("doc_id", F.sha2("text", 256).alias("digest")),
        ["doc_id"],
        k,
        ["digest"],
    )
    return first_copies.select(
        F.min("doc_id").over(Window.partitionBy("digest")).alias("id"), "doc_id"
    )


def vectorize_texts(
    documents: DataFrame, questions: DataFrame, document_count: int, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return TF-IDF vectors for the questions and for the first ``k`` documents with each distinct text.

    Later duplicates are dropped because they always lose the tie-break. Each distinct text is tokenized once.

    A vector has an ``id``, the ``codes`` and ``weights`` of its terms that occur in any question, the L2 norm of all
    its weights (``length``), and a ``theme``: a common term that is also frequent in the text, which texts of the
    same language or type tend to share.
    """
    distinct_texts = documents.groupBy("text").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")
    )
    inputs = distinct_texts, questions.selectExpr("text", "item_id AS id")
    document_terms, question_terms = run_concurrently(
        documents.sparkSession, _count_terms, inputs
    )
    vocabulary = _build_vocabulary(document_terms, question_terms, document_count)
    doc_vectors = _build_tfidf_vectors(document_terms, vocabulary).join(
        _group_duplicate_documents(documents, k).hint("merge"), "id"
    )
    return _build_tfidf_vectors(
        question_terms, vocabulary.filter("asked")
    ), doc_vectors.drop("id").withColumnRenamed("doc_id", "id")


def assign_blocks(texts: DataFrame) -> DataFrame:
    """Add a zero-based ``block`` to the vectors in ``texts``, clustering them by ``theme`` and ``length``."""
    ranked = with_row_number(
        materialize_columns(texts, "vectors"), [], ["theme", "length", "id"]
    )
    block = F.expr(f"(position - 1) DIV {TILE_ROWS.of(texts.sparkSession)}")
    return materialize_columns(
        ranked.withColumn("block", block).drop("position", "theme"), "blocks"
    )


def _explode_normalized_weights(vectors: DataFrame, *keys: str) -> DataFrame:
    entries = vectors.select(
        *keys, "length", F.inline(F.arrays_zip("codes", "weights"))
    )
    return entries.selectExpr(*keys, "codes AS code", "weights / length AS weight")


def find_candidate_blocks(questions: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Pair each question's ``id`` with every ``block`` of ``texts`` that may contain one of its top ``k`` hits.

    Scoring a question against its terms' champion lists gives a lower bound on its k-th highest similarity.
    Scoring it against a block's maximum term weights gives an upper bound for every text in that block.
    """
    question_weights = _explode_normalized_weights(questions, "id")
    text_weights = _explode_normalized_weights(texts, "id", "block")

    def dot_products(weights: DataFrame, key_col: str) -> DataFrame:
        lookup = materialize(
            weights.selectExpr("code", f"{key_col} AS owner", "weight AS other")
        )
        joined = join_balanced(
            question_weights,
            lookup,
            ["code"],
            hot_rows=TILE_ROWS.of(question_weights.sparkSession),
        )
        return joined.groupBy("id", "owner").agg(
            F.expr("sum(weight * other) AS product")
        )

    champion_lists = top_k(
        text_weights, [F.desc("weight"), "id"], max(k, _CHAMPION_LIST_SIZE), ["code"]
    )
    lower_bounds = top_k(
        dot_products(champion_lists, "id"), [F.desc("product")], k, ["id"]
    ).filter(F.col("place") == k)
    upper_bounds = dot_products(
        text_weights.groupBy("code", "block").agg(F.max("weight").alias("weight")),
        "block",
    )
    bounds = upper_bounds.join(
        lower_bounds.selectExpr("id", "product AS least"), "id", "left"
    )
    # A similarity just below the lower bound may still tie with it once both are rounded.
    is_candidate = F.col("product") + 2 * 10**-_DECIMALS >= F.coalesce(
        "least", F.lit(0)
    )
    return bounds.filter(is_candidate).selectExpr("id", "owner AS block")


def _top_k_in_tile(k: int, questions: pa.Table, documents: pa.Table) -> pa.Table:
    documents = documents.sort_by("id")
    question_norms = questions["length"].to_numpy()
    document_norms = documents["length"].to_numpy()
    limit, hits = min(k, len(documents)), []
    for chunk, products in sparse_dot_products(questions, documents):
        cosines = products / question_norms[chunk, None] / document_norms
        rounded = cosines.round(_DECIMALS)
        question_idx, doc_idx = (
            (rounded >= np.partition(rounded, -limit)[:, [-limit]]) & (cosines > 0)
        ).nonzero()
        top = top_k_indices_per_row(question_idx, -rounded[question_idx, doc_idx], k)
        hits.append(
            (
                question_idx[top] + chunk.start,
                doc_idx[top],
                cosines[question_idx[top], doc_idx[top]],
            )
        )
    question_idx, doc_idx, similarity = (
        np.concatenate(arrays) for arrays in zip(*hits)
    )
    ids = {
        "item_id": questions["id"].take(question_idx),
        "doc_id": documents["id"].take(doc_idx),
    }
    return pa.table({**ids, "similarity": similarity})


def _search_candidate_blocks(
    questions: DataFrame, texts: DataFrame, row_counts: tuple[int, int], k: int
) -> DataFrame:
    """Return the top ``k`` hits per question and candidate block. Hot blocks are salted into several tiles."""
    tile_rows = TILE_ROWS.of(texts.sparkSession)
    max_salts, max_blocks = (math.ceil(rows / tile_rows) for rows in row_counts)
    questions = materialize_columns(questions.drop("theme"), "questions")
    texts = assign_blocks(texts)
    candidates = materialize(find_candidate_blocks(questions, texts, k))
    salt_counts = materialize(
        candidates.groupBy("block").agg(F.ceil(F.count("*") / tile_rows).alias("lots"))
    )

    block_questions = join_balanced(
        join_balanced(candidates, salt_counts, ["block"]), questions, ["id"]
    )
    salted = (
        block_questions.withColumn("lot", F.expr("pmod(xxhash64(id), lots)")),
        join_balanced(texts, salt_counts, ["block"]).withColumn(
            "lot", F.expr("explode(sequence(0, lots - 1))")
        ),
    )
    tiled = (
        df.withColumn("tile", F.col("lot") * max_blocks + F.col("block"))
        for df in salted
    )
    return reduce_tiles(
        *tiled, max_salts * max_blocks, partial(_top_k_in_tile, k), _HIT_SCHEMA
    )


def retrieve(documents: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` most similar documents (``doc_id``, ``text``) for each question (``item_id``, ``text``).

    Returns ``item_id``, ``place``, ``doc_id`` and ``similarity``. Similarities are compared at 9 decimals
    and ties go to the smaller id. Documents that share no term with a question are never returned.
    """
    row_counts = questions.count(), documents.count()
    vectors = vectorize_texts(documents, questions, row_counts[1], k)
    if row_counts[0] <= TILE_ROWS.of(documents.sparkSession):
        single_cell_vectors = (
            df.drop("theme").withColumn("cell", F.lit(0)) for df in vectors
        )
        hits = map_tiles(
            *single_cell_vectors,
            {0: row_counts},
            partial(_top_k_in_tile, k),
            _HIT_SCHEMA,
        )
    else:
        hits = _search_candidate_blocks(*vectors, row_counts, k)
    top_hits = top_k(
        hits, [F.round("similarity", _DECIMALS).desc(), "doc_id"], k, ["item_id"]
    )
    return top_hits.select("item_id", "place", "doc_id", "similarity")


def assemble_contexts(
    hits: DataFrame, documents: DataFrame, separator: str = "\n\n"
) -> DataFrame:
    """Build a ``context`` for each question with hits by concatenating its documents' texts in rank order."""
    passages = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    hits = materialize(hits)
    matched_docs = materialize(
        join_balanced(
            documents, hits.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
    )
    hits_with_text = join_balanced(hits, matched_docs, ["doc_id"])
    return hits_with_text.groupBy("item_id").agg(
        F.array_join(passages, separator).alias("context")
    )
