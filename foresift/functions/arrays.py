"""Numeric array expressions and helpers for embedding literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: list | dict, data_type: str) -> Column:
    """Embed a list or dictionary of any size as a single literal of SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def sql_string_literal(value: str) -> str:
    """Format any string as a SQL literal. Hex encoding avoids the need for escaping."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_array(expressions: Iterable[str]) -> Column:
    """Build a double array from SQL expressions. Parsing once is much faster than a Column call per element."""
    return F.expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>)")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def running_totals(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array, doubling the stride on each pass."""
    num_passes = F.ceil(F.log2(F.size(values) + 1)).cast("int")
    strides = F.transform(
        F.sequence(F.lit(0), num_passes), lambda step: F.pow(2, step).cast("int")
    )
    return F.aggregate(
        strides,
        values,
        lambda sums, stride: F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        ),
    )


def dominant(shares: Column) -> Column:
    """Return the zero-based argmax of an array, taking the first index on ties."""
    return (F.array_position(shares, F.array_max(shares)) - 1).cast("int")


def array_entropy(shares: Column) -> Column:
    """Compute the entropy, in nats, of an array of probabilities that sum to 1."""
    return -array_sum(F.transform(shares, lambda p: p * F.log(p + 1e-12)))
