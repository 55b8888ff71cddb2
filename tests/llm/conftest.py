"""Edge-case and empty document DataFrames that every corpus operator must handle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.built import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
)


@pytest.fixture(scope="session")
def odd_docs(table):
    """Return the edge-case documents, with extra columns that collide with the operators' internal column names."""
    return (
        table(make_edge_case_documents(), DOCUMENT_SCHEMA)
        .coalesce(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


@pytest.fixture(scope="session")
def no_docs(table):
    return table([], DOCUMENT_SCHEMA)
