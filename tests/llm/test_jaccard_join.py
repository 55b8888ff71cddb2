"""Test the Jaccard join and connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from foresift.llm.corpus import load_documents
from foresift.llm.jaccard_join import JaccardJoin
from foresift.llm.queries import near_duplicate_components
from tests.llm.built import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    replace_random_words,
    brute_force_similar_pairs,
    make_edge_case_documents,
    generate_text,
    shingles,
)
from tests.support import component_labels, sample_folder


def make_near_duplicate_texts() -> list[str]:
    """Build clusters that straddle the threshold, a transitive chain, a shared passage, duplicates and short texts."""
    rng = random.Random(0)
    passage = generate_text(900, 60)
    texts = [
        replace_random_words(generate_text(cluster, 120), rng.randint(0, 4), seed)
        for cluster in range(4)
        for seed in range(25)
    ]
    texts += [
        " ".join(generate_text(10, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(0, 25))}" for seed in range(20, 60)
    ]
    texts += [" ".join(rng.choices("abAB", k=rng.randint(0, 14))) for _ in range(120)]
    texts += [generate_text(seed, 50) for seed in range(100, 130)]
    rng.shuffle(texts)
    return texts


def reference_components(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple[int, int, int]]:
    sets = [shingles(text, width) for text in texts]
    labels = component_labels(len(sets), brute_force_similar_pairs(sets, threshold))
    return [
        (doc_id, len(shingle_set), label)
        for doc_id, (shingle_set, label) in enumerate(zip(sets, labels))
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "group_size"),
    [(4, "17/20", 256), (5, "4/5", 3), (2, "1/2", 1)],
)
def test_components_and_links_match_brute_force(table, width, threshold, group_size):
    texts, threshold = make_near_duplicate_texts(), Fraction(threshold)
    join = JaccardJoin(
        table(enumerate(texts), TEXT_SCHEMA), width, threshold, group_size
    )
    assert sorted(map(tuple, join.components().collect())) == reference_components(
        texts, width, threshold
    )

    sets = [shingles(text, width) for text in texts]
    classes = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert sorted(map(tuple, join.classes().collect())) == list(enumerate(classes))
    assert sorted(map(tuple, join.links().collect())) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in brute_force_similar_pairs(sets, threshold)
        if (classes[a], classes[b]) == (a, b)
    ]


def test_large_table_strategy_returns_same_components(table, split_everything):
    texts = make_near_duplicate_texts()
    join = JaccardJoin(table(enumerate(texts), TEXT_SCHEMA), group_size=4)
    assert sorted(map(tuple, join.components().collect())) == reference_components(
        texts, 5, Fraction(4, 5)
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(table):
    words = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(words),
        " ".join(words[:17]).upper(),
        " ".join(words[4:]),
        "é",
        "É",
    ]
    components = JaccardJoin(
        table(enumerate(texts), TEXT_SCHEMA), width=1, threshold=0.85
    ).components()
    assert sorted(map(tuple, components.collect())) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 16, 2),
        (3, 1, 3),
        (4, 1, 4),
    ]


def test_large_cluster_avoids_all_pairs_comparison(table, monkeypatch):
    pair_counts = []
    original_compare = JaccardJoin._compare

    def spy_compare(self, pairs, every_link):
        pair_counts.append(pairs.count())
        return original_compare(self, pairs, every_link)

    monkeypatch.setattr(JaccardJoin, "_compare", spy_compare)
    base_text = generate_text(1, 200)
    join = JaccardJoin(
        table(
            ((seed, replace_random_words(base_text, 1, seed)) for seed in range(2_000)),
            TEXT_SCHEMA,
        ),
        group_size=8,
    )
    assert join.components().select("component_id").distinct().collect() == [(0,)]
    assert join.groups.count() >= 250 and sum(pair_counts) < 4_000


def test_clusters_edge_case_rows_by_text_and_keeps_one_per_component(odd_docs):
    join = JaccardJoin(odd_docs)
    rows = make_edge_case_documents()
    component_ids = [1, 1, 1, 3, 4, 5, 6, 7, 8, 9, 9, 9, None, -5]
    expected = [
        (row[0], len(shingles(row[1], 5)), component)
        for row, component in zip(rows, component_ids)
    ]
    assert Counter(map(tuple, join.components().collect())) == Counter(expected)
    retained_rows = [row for i, row in enumerate(rows) if i not in (1, 2, 11)]
    assert Counter(map(tuple, join.apply().collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in retained_rows
    )


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(no_docs):
    join = JaccardJoin(no_docs)
    assert (
        join.components().collect()
        == join.apply().collect()
        == join.links().collect()
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(no_docs, threshold=0)


def test_sample_components_match_brute_force(spark):
    folder = sample_folder("sf0.01")
    texts = [row.text for row in sorted(load_documents(spark, folder).collect())]
    actual = sorted(map(tuple, near_duplicate_components(spark, folder).collect()))
    assert actual == reference_components(texts, 4, Fraction(85, 100))
