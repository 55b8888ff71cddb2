"""Tests for connected components against a reference implementation that merges labels edge by edge."""

from __future__ import annotations

import random

from foresift.operators.components import compose_labels, connected_components, relabel
from tests.support import component_labels


def test_components_match_reference_on_path_star_and_random_graphs(table):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(400, leaf) for leaf in range(200, 300)]
        + [(450, 450)]
    )
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    actual = dict(connected_components(table(edges, "a int, b int")).collect())
    expected = component_labels(800, edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert all(
        expected[label] == expected[node] and actual[expected[node]] == label
        for node, label in actual.items()
    )


def test_composed_labels_apply_in_order_and_preserve_unmapped_nodes(table):
    first_labels_df, second_labels_df = (
        table(rows, "node int, label int")
        for rows in ([(1, 2), (2, 2)], [(2, 3), (4, 3)])
    )
    nodes_df = table(((node, node) for node in range(1, 6)), "id int, node int")
    assert dict(
        relabel(
            nodes_df, "node", compose_labels(first_labels_df, second_labels_df)
        ).collect()
    ) == {1: 3, 2: 3, 3: 3, 4: 3, 5: 5}
    assert connected_components(table([], "a int, b int")).collect() == []
