"""Tests that every deterministic query returns the same rows as its DuckDB reference SQL."""

from __future__ import annotations

import importlib
import pkgutil
import re

import pytest

from foresift import plans
from foresift.limits import BROADCAST_BYTES, BATCH_ROWS, TILE_ROWS, WALK_ROWS
from tests.support import assert_same_rows, limits, run_sql, sample_folder


def _discover_sql_queries():
    """Yield a test case pairing each ``<QUERY>_SQL`` constant with the matching function in the same package."""
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not package.ispkg:
            continue
        members = {}
        for module in pkgutil.iter_modules(
            importlib.import_module(package.name).__path__, f"{package.name}."
        ):
            members |= vars(importlib.import_module(module.name))
        for name in sorted(name for name in members if name.endswith("_SQL")):
            query_name = name.removesuffix("_SQL").lower()
            yield pytest.param(members[query_name], members[name], id=query_name)


SQL_QUERIES = list(_discover_sql_queries())


@pytest.mark.parametrize(("query", "statement"), SQL_QUERIES)
def test_matches_sql_on_smallest_sample_without_cross_joins_or_row_udfs(
    spark, capsys, monkeypatch, query, statement
):
    data_dir = sample_folder("sf0.001")
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    result = query(spark, data_dir)
    assert_same_rows(result, run_sql(statement, data_dir))
    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize(("query", "statement"), SQL_QUERIES)
def test_matches_sql_on_edge_cases_with_large_table_strategies(spark, query, statement):
    data_dir = sample_folder("odd")
    with limits(
        spark, {BATCH_ROWS: 150, BROADCAST_BYTES: 0, WALK_ROWS: 200, TILE_ROWS: 256}
    ):
        assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))
