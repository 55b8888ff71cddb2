"""Reshape between wide and long formats, and collect the bounded category lists that pivots need."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foresift.limits import MAX_CATEGORIES


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column that holds each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()
    )


def stack(exprs: Mapping[object, Column], name_col: str, value_col: str) -> Column:
    """Return a generator column with one row per expression: its key in ``name_col``, its result in ``value_col``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(key).alias(name_col), expr.alias(value_col))
                for key, expr in exprs.items()
            )
        )
    )


def collect_categories(df: DataFrame, num_lists: int = 1) -> list[Row]:
    """Collect sorted category rows to the driver, raising if there are more than ``MAX_CATEGORIES * num_lists``.

    The limit keeps the categories few enough to become columns.
    """
    limit = MAX_CATEGORIES.of(df.sparkSession) * num_lists
    rows = df.orderBy(*df.columns).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"More than {limit} categories in {df.columns}; group them or raise {MAX_CATEGORIES.key}"
        )
    return rows


def distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a categorical column."""
    return [row[0] for row in collect_categories(df.select(column).dropna().distinct())]


def vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the sorted distinct non-null values of each of the string ``columns``, computed in one pass."""
    categories = collect_categories(
        df.unpivot([], list(columns), "name", "value").dropna().distinct(), len(columns)
    )
    return {
        name: [row.value for row in categories if row.name == name] for name in columns
    }


def pivot_values(
    df: DataFrame, keys: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot to one column per category. ``df`` must have one row per ``keys`` and ``pivot_col``."""
    return (
        df.groupBy(*keys)
        .pivot(pivot_col, distinct_values(df, pivot_col))
        .agg(F.max(value_col))
    )
