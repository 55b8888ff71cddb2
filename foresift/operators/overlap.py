"""Measure the overlap between the value sets of a small number of sources."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.functions.arrays import constant
from foresift.operators.joins import join_balanced
from foresift.runtime import materialize


def filter_shared_values(
    df: DataFrame, value_col: str, source_col: str, min_sources: int
) -> DataFrame:
    """Return the rows whose value occurs in at least ``min_sources`` distinct sources."""
    source_counts = (
        df.select(value_col, source_col).distinct().groupBy(value_col).count()
    )
    shared_values = materialize(
        source_counts.filter(F.col("count") >= min_sources).select(value_col)
    )
    return join_balanced(df, shared_values, [value_col], "left_semi")


def cross_source_pairs(
    df: DataFrame, join_keys: Sequence[str], source_col: str
) -> DataFrame:
    """Self-join on ``join_keys`` to get unordered pairs of rows from different sources, as structs ``a`` and ``b``.

    ``df`` must have at most one row per join key and source, so the number of source pairs bounds the pairs per key.
    """
    left, right = (
        df.select(*join_keys, F.struct(*df.drop(*join_keys).columns).alias(side))
        for side in "ab"
    )
    return left.join(right, list(join_keys)).filter(
        F.col("a")[source_col] < F.col("b")[source_col]
    )


def venn_regions(df: DataFrame, value_col: str, source_col: str) -> DataFrame:
    """Count the distinct non-null values (``value_count``) per exact combination of ``sources`` (a sorted array).

    The set collected for a value is bounded by the number of sources, regardless of how many rows contain it.
    """
    memberships = (
        df.dropna(subset=[value_col])
        .groupBy(value_col)
        .agg(F.sort_array(F.collect_set(source_col)).alias("sources"))
    )
    return memberships.groupBy("sources").agg(F.count("*").alias("value_count"))


def source_overlap(
    df: DataFrame, value_col: str, source_col: str, sources: Sequence[str]
) -> DataFrame:
    """Return the set sizes, ``shared_count`` and ``shared_by_all`` count for each pair of the sorted ``sources``.

    The pairs are formed from the Venn regions, not from the values, so the values are shuffled only once.
    """
    pairs = [
        {"source_a": source_a, "source_b": source_b}
        for source_a, source_b in combinations(sources, 2)
    ]
    empty_region = df.sparkSession.sql(
        "SELECT CAST(array() AS ARRAY<STRING>) AS sources, 0L AS value_count"
    )
    regions = venn_regions(df, value_col, source_col).unionByName(empty_region)
    has_a = "array_contains(sources, source_a)"
    has_b = "array_contains(sources, source_b)"
    conditions = {
        "size_a": has_a,
        "size_b": has_b,
        "shared_count": f"{has_a} AND {has_b}",
        "shared_by_all": f"size(sources) = {len(sources)}",
    }
    pair_regions = regions.select(
        "*",
        F.inline(constant(pairs, "array<struct<source_a: string, source_b: string>>")),
    )
    return pair_regions.groupBy("source_a", "source_b").agg(
        *(
            F.expr(f"sum(IF({condition}, value_count, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
