"""Tests for similarity joins, nearest neighbour search and retrieval against brute-force results."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foresift.limits import TILE_ROWS
from foresift.operators.match_tuning import sweep_thresholds
from foresift.operators.neighbours import (
    APPROXIMATE,
    nearest_neighbours,
    iter_candidate_batches,
    vote,
)
from foresift.operators.retrieval import (
    assemble_contexts,
    assign_blocks,
    find_candidate_blocks,
    retrieve,
    vectorize_texts,
)
from foresift.operators.similarity import find_similar_texts, find_similar_texts_approx
from foresift.operators.tiles import map_tiles
from foresift.plans.pharmacy import sql
from foresift.plans.pharmacy.matching import (
    match_threshold_sweep,
    similar_name_pairs_approx,
)
from tests.support import to_pandas, limits, run_sql, sample_folder

VECTOR_SCHEMA = "space int, id bigint, label int, vector array<double>"


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicate strings from one to hundreds of characters long, with synthetic misspellings."""
    rng, variants = random.Random(11), set()
    for length in (1, 2, 3, 5, 8, 13, 20, 30, 45, 60, 75, 90, 110, 130, 400):
        original = rng.choices("абвгдежзик ", k=length)
        for noise_level in range(8):
            variant = original + rng.choices("абвгд", k=rng.randrange(1 + length // 6))
            for _ in range(noise_level * length // 120 + noise_level // 6):
                variant[rng.randrange(length)] = rng.choice("лмн")
            variants.add("".join(variant))
    return sorted(variants)


def brute_force_similarities(texts, length, threshold):
    ngrams = {
        text: {
            f" {text} "[i : i + length] for i in range(max(1, len(text) + 3 - length))
        }
        for text in texts
    }
    pairs = {
        frozenset((a, b)): Fraction(
            len(ngrams[a] & ngrams[b]), len(ngrams[a] | ngrams[b])
        )
        for a, b in combinations(texts, 2)
    }
    return {
        pair: float(similarity)
        for pair, similarity in pairs.items()
        if similarity >= threshold
    }


def collect_pairs(df):
    rows = df.collect()
    pairs = {frozenset((row.text_a, row.text_b)): row.similarity for row in rows}
    assert len(pairs) == len(rows)
    return pairs


@pytest.mark.parametrize(
    ("length", "threshold"), [(3, "4/5"), (3, "7/10"), (2, "1/3"), (1, "1"), (5, "1/2")]
)
def test_exact_similarity_join_matches_brute_force(table, texts, length, threshold):
    df = table(([text] for text in [*texts, *texts, None]), "name string")
    expected = brute_force_similarities(texts, length, Fraction(threshold))
    assert expected
    assert (
        collect_pairs(find_similar_texts(df, "name", length, Fraction(threshold)))
        == expected
    )


def test_approximate_similarity_join_has_high_recall_and_no_false_positives(
    table, texts, either_strategy
):
    actual = collect_pairs(
        find_similar_texts_approx(
            table(([text] for text in texts), "name string"), "name", 3, Fraction(4, 5)
        )
    )
    expected = brute_force_similarities(texts, 3, Fraction(4, 5))
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.97 * len(expected)


def test_approximate_name_matching_keeps_all_exact_matches(spark):
    folder = sample_folder("sf0.01")
    expected = set(
        run_sql(sql.SIMILAR_NAME_PAIRS_SQL, folder).itertuples(index=False, name=None)
    )
    actual = {tuple(row) for row in similar_name_pairs_approx(spark, folder).collect()}
    fuzzy_matches = {pair for pair in expected if pair[1] != pair[3]}
    assert expected - fuzzy_matches <= actual <= expected
    assert len(actual & fuzzy_matches) >= 0.95 * len(fuzzy_matches)


@pytest.mark.parametrize("tolerance", [0, 0.3])
@pytest.mark.parametrize(
    "percents", [[5, 50], [60, 90]], ids=["by blocks", "by the exact join"]
)
def test_threshold_sweep_counts_match_brute_force(table, texts, tolerance, percents):
    items = {text: (f"shop{i % 3}", f"key{i // 3}") for i, text in enumerate(texts)}
    df = table(
        ((*labels, text) for text, labels in items.items()),
        "shop string, product string, name string",
    )
    with limits(df.sparkSession, {TILE_ROWS: 20}):
        actual = sweep_thresholds(
            df, "shop", "product", "name", [1, 4], percents, tolerance
        ).collect()
    assert len(actual) == 4
    for row in actual:
        similar_pairs = brute_force_similarities(
            texts, row.gram_length, Fraction(row.threshold_percent, 100)
        )
        is_true_match = [
            items[a][1] == items[b][1]
            for a, b in similar_pairs
            if items[a][0] != items[b][0]
        ]
        assert row.true_positives == is_true_match.count(True)
        assert abs(row.false_positives - is_true_match.count(False)) <= tolerance * len(
            is_true_match
        )


def test_estimated_false_positives_are_within_tolerance(spark):
    folder = sample_folder("sf0.01")
    key_cols = ["gram_length", "threshold_percent"]
    exact = (
        run_sql(sql.MATCH_THRESHOLD_SWEEP_SQL, folder).set_index(key_cols).sort_index()
    )
    with limits(spark, {TILE_ROWS: 80}):
        estimated = (
            to_pandas(match_threshold_sweep(spark, folder))
            .set_index(key_cols)
            .sort_index()
        )
    assert estimated[["true_positives", "false_negatives"]].equals(
        exact[["true_positives", "false_negatives"]]
    )
    errors = (estimated.false_positives - exact.false_positives).abs()
    assert (errors <= 0.05 * (exact.true_positives + exact.false_positives)).all()


@pytest.mark.parametrize("cells", [1, 4])
def test_tiles_cover_each_pair_in_cell_once_and_balance_partitions(
    spark, split_everything, capsys, cells
):
    df = spark.range(1_024).selectExpr("id", f"int(id % {cells}) AS cell")
    cell_sizes = dict.fromkeys(range(cells), (1_024 // cells,) * 2)
    tiles = map_tiles(
        df,
        df,
        cell_sizes,
        lambda a, b: pa.table({"pairs": [len(a) * len(b)]}),
        "pairs bigint",
    )
    tiles.explain()
    actual = to_pandas(tiles.withColumn("task", F.spark_partition_id()))
    assert capsys.readouterr().out.count("- Exchange") == 2
    assert actual.pairs.sum() == 1_024**2 // cells
    assert actual.task.nunique() > 1 and np.ptp(actual.task.value_counts()) <= 1


def test_exact_knn_handles_duplicates_and_spaces_smaller_than_k(table, either_strategy):
    rng = np.random.default_rng(2)
    clustered = rng.normal(size=(500, 6)) + 4 * rng.integers(0, 3, (500, 6))
    clustered[::3] = clustered[0]
    spaces = {0: clustered, 1: rng.normal(size=(90, 6)), 2: rng.normal(size=(3, 6))}
    rows = [
        (space, i, i % 4, vector)
        for space, points in spaces.items()
        for i, vector in enumerate(points.tolist())
    ]
    queries = table([*rows[::2], (9, 0, 0, [0.0] * 6)], VECTOR_SCHEMA)
    actual = (
        to_pandas(nearest_neighbours(queries, table(rows, VECTOR_SCHEMA), 5))
        .sort_values("place")
        .groupby(["space", "id"])
    )
    assert len(actual) == len(rows[::2])
    for (space, query_id), neighbours in actual:
        distances = np.linalg.norm(spaces[space] - spaces[space][query_id], axis=1)
        nearest = np.argsort(distances, kind="stable")[:5]
        assert neighbours.neighbour_id.tolist() == nearest.tolist()
        assert neighbours.distance.tolist() == pytest.approx(
            distances[nearest], abs=1e-12
        )


def test_exact_knn_resolves_distances_below_float32_precision(table, either_strategy):
    rng = np.random.default_rng(3)
    points = 1e6 + rng.integers(0, 2, (300, 1)) * 1e3 + rng.normal(size=(300, 5)) * 1e-5
    points[-1] = 1e12
    df = table(
        ((0, i, 0, vector) for i, vector in enumerate(points.tolist())), VECTOR_SCHEMA
    )
    actual = to_pandas(
        nearest_neighbours(df.where("id < 50"), df.where("id >= 50"), 3).orderBy(
            "id", "place"
        )
    )
    distances = np.linalg.norm(points[:50, None] - points[50:], axis=2)
    assert (
        actual.neighbour_id.tolist()
        == (50 + np.argsort(distances, kind="stable")[:, :3]).ravel().tolist()
    )


def test_pivot_pruning_skips_most_pairs_but_keeps_all_within_radius():
    rng = np.random.default_rng(5)
    references = rng.normal(size=(400, 16)) / 30
    queries = (
        rng.normal(size=(900, 16)) / 30
        + rng.normal(size=(6, 16)).repeat(150, axis=0) / 10
    )
    distances = np.linalg.norm(queries[:, None] - references, axis=2)
    radius = distances.min(1) * rng.choice([0, 0.5, 1], 900)
    comparison_counts = np.zeros(distances.shape, int)
    for query_indices, candidate_indices in iter_candidate_batches(
        queries, references, radius
    ):
        comparison_counts[np.ix_(query_indices, candidate_indices)] += 1
    assert (comparison_counts[distances <= radius[:, None]] == 1).all()
    assert comparison_counts.mean() < 0.5


def test_approximate_knn_has_high_recall(table, split_everything):
    points = np.random.default_rng(4).normal(size=(1_500, 12))
    df = table(
        ((0, i, 0, vector) for i, vector in enumerate(points.tolist())), VECTOR_SCHEMA
    )
    actual = to_pandas(
        nearest_neighbours(df.where("id < 300"), df.where("id >= 300"), 5, APPROXIMATE)
    )
    distances = np.linalg.norm(points[:300, None] - points[300:], axis=2)
    assert len(actual) == 1_500
    assert actual.distance.tolist() == pytest.approx(
        distances[actual.id, actual.neighbour_id - 300]
    )
    assert (actual.distance <= np.sort(distances)[actual.id, 4] + 1e-9).mean() >= 0.9


def test_vote_prefers_exact_matches_then_weight_then_smallest_label(table):
    neighbours = {
        1: [(0.0, 7), (0.1, 2), (0.1, 2)],
        2: [(0.0, 5), (0.0, 3), (0.2, 5)],
        3: [(1.0, 9), (3.0, 4), (3.0, 4)],
    }
    rows = (
        (0, query_id, 0, i, label, distance)
        for query_id, nearest in neighbours.items()
        for i, (distance, label) in enumerate(nearest)
    )
    schema = "space int, id int, label int, neighbour_id int, neighbour_label int, distance double"
    predictions = {
        row.id: (row.uniform_prediction, row.weighted_prediction)
        for row in vote(table(rows, schema)).collect()
    }
    assert predictions == {1: (2, 7), 2: (5, 3), 3: (4, 9)}


def test_retrieval_breaks_ties_by_id_and_requires_shared_term(table, either_strategy):
    duplicates = [(doc_id, "Red fox, red hen") for doc_id in range(300, 100, -1)]
    others = [(1, "blue whale"), (2, None), (3, "a b c"), (4, "red whale")]
    documents = table(duplicates + others, "doc_id bigint, text string")
    queries = table(
        [(1, "RED fox?"), (2, "whale unheard"), (3, "unheard"), (4, None)],
        "item_id bigint, text string",
    )
    hits = retrieve(documents, queries, 3)
    assert sorted(row[:3] for row in hits.collect()) == [
        (1, 1, 101),
        (1, 2, 102),
        (1, 3, 103),
        (2, 1, 4),
        (2, 2, 1),
    ]
    assert (
        dict(assemble_contexts(hits, documents).collect())[2]
        == "red whale\n\nblue whale"
    )


@pytest.fixture(scope="module")
def tongues():
    """Return 600 documents (including duplicates) and 90 queries in three synthetic languages that share one word."""
    rng = random.Random(7)

    def generate_text(index: int, max_words: int) -> str:
        words = [f"{'xyz'[index % 3]}{rank}" for rank in range(60)] + ["ok"]
        return " ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, 62)], k=rng.randint(1, max_words)
            )
        )

    documents = [generate_text(i, 60) for i in range(500)]
    return (
        documents + 5 * documents[:20],
        [generate_text(i, 8) for i in range(85)] + documents[:5],
    )


def make_texts_df(table, texts: list[str], id_col: str):
    return table(enumerate(texts), f"{id_col} bigint, text string")


def test_retrieval_matches_brute_force(table, tongues, either_strategy):
    documents, queries = tongues
    vocabulary = sorted({word for text in documents for word in text.split()})
    doc_vectors, query_vectors = (
        np.array([[text.split().count(word) for word in vocabulary] for text in corpus])
        for corpus in tongues
    )
    idf = np.log((1 + len(doc_vectors)) / (1 + (doc_vectors > 0).sum(0))) + 1
    doc_vectors, query_vectors = (
        tf * idf / np.linalg.norm(tf * idf, axis=1, keepdims=True)
        for tf in (doc_vectors, query_vectors)
    )
    similarities = query_vectors @ doc_vectors.T

    hits = retrieve(
        make_texts_df(table, documents, "doc_id"),
        make_texts_df(table, queries, "item_id"),
        3,
    )
    actual = to_pandas(hits).sort_values(["item_id", "place"])
    assert (
        actual.doc_id.tolist()
        == np.argsort(-similarities.round(9), kind="stable")[:, :3].ravel().tolist()
    )
    assert actual.similarity.tolist() == pytest.approx(
        similarities[actual.item_id, actual.doc_id], abs=1e-12
    )


def test_retrieval_prunes_most_blocks_in_other_languages(
    table, tongues, split_everything
):
    documents = make_texts_df(table, tongues[0], "doc_id")
    queries = make_texts_df(table, tongues[1], "item_id")
    query_vectors, doc_vectors = vectorize_texts(documents, queries, len(tongues[0]), 3)
    candidates = to_pandas(
        find_candidate_blocks(query_vectors, assign_blocks(doc_vectors), 3)
    )
    assert candidates.id.nunique() == 90
    assert len(candidates) < 0.6 * 90 * candidates.block.nunique()


def test_retrieval_returns_no_hits_for_empty_corpus(table, tongues, either_strategy):
    assert retrieve(
        make_texts_df(table, [], "doc_id"),
        make_texts_df(table, tongues[1], "item_id"),
        3,
    ).isEmpty()
