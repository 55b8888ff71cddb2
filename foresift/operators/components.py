"""Scalable connected components using local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.operators.joins import join_balanced
from foresift.runtime import materialize


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` through the materialized ``labels`` table (``node`` to ``label``), keeping unmatched values."""
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined = join_balanced(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def compose_labels(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return a label mapping equivalent to calling :func:`relabel` with ``first`` and then ``second``."""
    second_only = second.join(first, "node", "left_anti")
    return materialize(relabel(first, "label", second).unionByName(second_only))


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its leader: the node with the lowest seeded hash within two hops."""
    adjacency = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, label)")

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        min_hash_label = F.min(F.struct(F.xxhash64("label", F.lit(seed)), "label"))[
            "label"
        ]
        return materialize(
            candidates.groupBy("node").agg(min_hash_label.alias("label"))
        )

    return select_min_hash_label(
        relabel(adjacency, "label", select_min_hash_label(adjacency))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with a representative of its component as ``label``.

    Each iteration merges nodes that share a leader. Stars and cliques converge in one iteration, and long paths
    in a logarithmic number. A node's neighbours never have to fit in a single task.
    """
    edges = materialize(edges.select("a", "b"))
    labels = edges.selectExpr("a AS node", "b AS label")
    for iteration in count():
        if edges.isEmpty():
            return labels
        leaders = _find_leaders(edges, iteration)
        labels = (
            materialize(relabel(labels, "label", leaders)) if iteration else leaders
        )
        contracted = relabel(relabel(edges, "a", leaders), "b", leaders).filter(
            "a != b"
        )
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
