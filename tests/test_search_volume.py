"""Tests that shuffle volume in exact searches scales with input size, not with the number of pairs compared."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from foresift.operators import neighbours, similarity
from foresift.operators.tiles import map_tiles
from tests.support import to_pandas
from tests.test_search import VECTOR_SCHEMA, brute_force_similarities, collect_pairs


@pytest.fixture
def copied_queries(monkeypatch):
    """Record the number of queries shuffled to cells at each search step."""
    query_counts = []

    def map_tiles_spy(left, right, sizes, *args):
        query_counts.append(sum(num_queries for num_queries, _ in sizes.values()))
        return map_tiles(left, right, sizes, *args)

    monkeypatch.setattr(neighbours, "map_tiles", map_tiles_spy)
    return query_counts


def test_queries_are_not_replicated_to_every_probed_cell(
    table, split_everything, copied_queries
):
    points = np.random.default_rng(0).normal(size=(1_500, 24))
    df = table(
        ((0, i, i % 3, vector) for i, vector in enumerate(points.tolist())),
        VECTOR_SCHEMA,
    )
    actual = neighbours.nearest_neighbours(
        df.where("id < 200"), df.where("id >= 200"), 25
    )
    actual = to_pandas(actual.orderBy("id", "place"))
    distances = np.linalg.norm(points[:200, None] - points[200:], axis=2)
    assert (
        actual.neighbour_id.tolist()
        == (200 + distances.argsort()[:, :25]).ravel().tolist()
    )
    assert actual.distance.tolist() == pytest.approx(
        np.sort(distances)[:, :25].ravel(), abs=1e-12
    )
    assert (actual.neighbour_label == actual.neighbour_id % 3).all() and sum(
        copied_queries
    ) == 200


def test_streamed_search_preserves_tie_order_spaces_and_null_labels(
    table, split_everything, copied_queries
):
    rng = np.random.default_rng(1)
    spaces = {
        space: rng.integers(0, 2, (size, 12)).astype(float)
        for space, size in {0: 700, 3: 400, 4: 2}.items()
    }
    rows = [
        (space, i, i % 2 or None, vector)
        for space, points in spaces.items()
        for i, vector in enumerate(points.tolist())
    ]
    actual = to_pandas(
        neighbours.nearest_neighbours(
            table(rows[::5], VECTOR_SCHEMA), table(rows, VECTOR_SCHEMA), 5
        )
    )
    per_query = actual.sort_values("place").groupby(["space", "id"])
    assert len(per_query) == sum(copied_queries) == len(rows[::5])
    assert (actual.neighbour_label.isna() == (actual.neighbour_id % 2 == 0)).all()
    for (space, query_id), matches in per_query:
        distances = np.linalg.norm(spaces[space] - spaces[space][query_id], axis=1)
        assert (
            matches.neighbour_id.tolist()
            == np.argsort(distances, kind="stable")[:5].tolist()
        )


def test_texts_sharing_rare_ngrams_by_chance_are_not_shuffled(table, monkeypatch):
    # Synthetic random text. The small alphabet makes many texts share their rarest n-grams.
    rng = random.Random(2)
    texts = ["".join(rng.choices("абвгд", k=40)) for _ in range(800)]
    texts += [f"{text}е" for text in texts[:20]]
    original_verify = similarity._verify
    candidate_counts = []

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.select("id_a", "id_b").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verify", verify_spy)
    actual = similarity.find_similar_texts(
        table(([text] for text in texts), "name string"), "name", 3, Fraction(4, 5)
    )
    expected = brute_force_similarities(texts, 3, Fraction(4, 5))
    assert collect_pairs(actual) == expected and 20 <= sum(candidate_counts) <= 2 * len(
        expected
    )
