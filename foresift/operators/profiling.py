"""Data profiling: nulls, duplicates, ranges, frequencies and correlations."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from foresift.functions.arrays import double_array, constant
from foresift.operators.distributions import Distribution
from foresift.operators.joins import join_group_aggregates, cross_join_single_row
from foresift.operators.ordering import top_k
from foresift.runtime import materialize, small_table


def split_columns_by_type(
    df: DataFrame, exclude: Collection[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric and string column names of ``df``, in schema order. Dates and times are omitted."""
    fields = [field for field in df.schema if field.name not in exclude]
    return (
        [field.name for field in fields if isinstance(field.dataType, NumericType)],
        [field.name for field in fields if isinstance(field.dataType, StringType)],
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_template: str, *table_aggs: str
) -> DataFrame:
    """Compute one row per column in a single aggregation; ``{0}`` in ``agg_template`` is the column placeholder."""
    structs = ", ".join(
        f"struct({agg_template.format(f'`{name}`')})" for name in columns
    )
    summary = df.selectExpr(f"array({structs}) AS _figures", *table_aggs)
    name = constant(list(columns), "array<string>")[F.col("pos")].alias("column_name")
    return summary.select("*", F.posexplode("_figures")).select(
        name, "col.*", *summary.columns[1:]
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's type, null count and exact distinct count, with table-level row, null and duplicate counts."""
    distinct_rows = df.groupBy(*(f"`{name}`" for name in df.columns)).agg(
        F.count("*").alias("_copies")
    )
    nulls_in_row = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
    stats = _aggregate_per_column(
        distinct_rows,
        df.columns,
        "coalesce(sum(IF({0} IS NULL, _copies, 0)), 0) AS null_count, count(DISTINCT {0}) AS distinct_count",
        "coalesce(sum(_copies), 0) AS row_count",
        f"coalesce(sum(_copies * ({nulls_in_row})), 0) AS table_nulls",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
    )
    column_type = constant(dict(df.dtypes), "map<string, string>")[
        F.col("column_name")
    ].alias("column_type")
    return stats.select(
        "column_name",
        column_type,
        "row_count",
        "null_count",
        "distinct_count",
        "table_nulls",
        "duplicate_rows",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count``. Unlike :func:`profile`, this does not shuffle the input rows."""
    return _aggregate_per_column(df, df.columns, "count_if({0} IS NULL) AS null_count")


def value_ranges(
    df: DataFrame, columns: Sequence[str], low: float, high: float
) -> DataFrame:
    """Return each numeric column's null count, minimum, maximum and count of values outside ``[low, high]``."""
    agg_template = "count_if({0} IS NULL) AS null_count, min({0}) AS min_value, max({0}) AS max_value"
    return _aggregate_per_column(
        df,
        columns,
        f"{agg_template}, count_if({{0}} NOT BETWEEN {low} AND {high}) AS off_scale_count",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's count, mean, sample standard deviation, range and exact quartiles, ignoring nulls."""
    moments = _aggregate_per_column(
        df,
        columns,
        "count({0}) AS value_count, avg(double({0})) AS mean, "
        "IF(count({0}) > 1 AND min({0}) = max({0}), 0D, stddev_samp({0})) AS std",
    )
    long_df = df.unpivot([], list(columns), "column_name", "cell")
    quartiles = (
        Distribution.of(long_df, "cell", ["column_name"])
        .quantiles()
        .drop("value_count")
    )
    return moments.join(quartiles, "column_name", "left")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value's ``row_count`` and its ``share`` of all non-null values."""
    counts = materialize(
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    with_total = cross_join_single_row(
        counts, counts.agg(F.sum("row_count").alias("total"))
    )
    return with_total.selectExpr(
        f"`{column}`", "row_count", "row_count / total AS share"
    )


def with_share(
    df: DataFrame, by: Sequence[str], amount_col: str, share_col: str
) -> DataFrame:
    """Add each row's share of its group's ``amount_col`` total; null where that total is 0."""
    df = materialize(df)
    totals = df.groupBy(*by).agg(F.sum(amount_col).alias("_total"))
    return join_group_aggregates(df, totals, by).select(
        *df.columns, F.try_divide(amount_col, "_total").alias(share_col)
    )


def keep_top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """Keep rows with the ``k`` most frequent non-null values, ranked in ``place``; ties go to the smaller value."""
    counts = df.dropna(subset=[column]).groupBy(column).count()
    return df.join(
        F.broadcast(top_k(counts, [F.desc("count"), column], k).drop("count")), column
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each column pair, over the rows where both are non-null (counted in ``pair_rows``).

    ``column_a`` comes first in ``columns``. The ``correlation`` is null if either column is constant on those rows.
    """
    pairs = list(combinations(range(len(columns)), 2))
    pair_indices = constant(
        [{"a": a, "b": b} for a, b in pairs], "array<struct<a: int, b: int>>"
    )
    vectors = df.select(double_array(f"`{name}`" for name in columns).alias("cells"))
    value_pairs = vectors.select("cells", F.inline(pair_indices)).selectExpr(
        "a", "b", "cells[a] AS x", "cells[b] AS y"
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    pair_stats = (
        value_pairs.dropna()
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pair_rows"),
            F.expr(
                f"IF(min(x) < max(x) AND min(y) < max(y), greatest(-1, least(1, {pearson})), NULL) AS correlation"
            ),
        )
    )
    named_pairs = [(a, b, columns[a], columns[b]) for a, b in pairs]
    all_pairs = small_table(
        df.sparkSession, named_pairs, "a int, b int, column_a string, column_b string"
    )
    return (
        all_pairs.join(pair_stats, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["pair_rows"])
    )


def find_redundant_columns(
    correlations_df: DataFrame, threshold: float = 1 - 1e-9
) -> list[str]:
    """List the columns highly correlated with any earlier column, even a redundant one, given :func:`correlations`."""
    redundant_df = correlations_df.filter(F.abs("correlation") >= threshold).select(
        "column_b"
    )
    return sorted({row.column_b for row in redundant_df.collect()})


def group_centroids(
    df: DataFrame, by: Sequence[str], vector_col: str, index_col: str, mean_col: str
) -> DataFrame:
    """Compute the element-wise mean of an array column, with one row per group and zero-based index."""
    elements = df.select(*by, F.posexplode(vector_col).alias(index_col, "_element"))
    return elements.groupBy(*by, index_col).agg(F.avg("_element").alias(mean_col))
