"""Shared test helpers for sample data, DuckDB queries and order-insensitive DataFrame comparison."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from foresift.limits import Limit


def sample_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    data_dir = Path(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not data_dir.is_dir():
        pytest.skip("The sample with extra nulls and repeats is not installed")
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame([tuple(row) for row in df.collect()], columns=df.columns)


def collect_by_key(df: DataFrame, key: str, values: str) -> dict:
    """Collect ``df`` into a dict mapping ``key`` to ``values``, rounding floats to six decimals.

    Both arguments are space-separated column names. Keys must be unique.
    """

    def extract_values(row: Row, columns: str):
        fields = [
            round(row[name], 6) if isinstance(row[name], float) else row[name]
            for name in columns.split()
        ]
        return tuple(fields) if len(fields) > 1 else fields[0]

    pairs = [
        (extract_values(row, key), extract_values(row, values)) for row in df.collect()
    ]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def component_labels(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def _sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sort rows by non-float columns first so that floating-point error cannot change the order."""
    float_cols = [name for name in pdf.columns if pdf[name].dtype.kind == "f"]
    sort_keys = pdf[
        [name for name in pdf.columns if name not in float_cols] + float_cols
    ].round(7)
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    tolerance: float = 1e-9,
):
    """Assert that two DataFrames are equal within a relative or absolute ``tolerance``, ignoring row order."""
    actual, expected = (
        df if isinstance(df, pd.DataFrame) else to_pandas(df)
        for df in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    actual, expected = (
        _sort_rows(pdf.reset_index(drop=True)) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance
    )


@contextmanager
def limits(spark: SparkSession, values: dict[Limit, int]) -> Iterator[None]:
    """Temporarily override size limits so that small inputs exercise the large-input code paths."""
    for limit, value in values.items():
        spark.conf.set(limit.key, str(value))
    try:
        yield
    finally:
        for limit in values:
            spark.conf.unset(limit.key)
