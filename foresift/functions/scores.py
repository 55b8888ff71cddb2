"""Row-level business metrics: returns, budget overruns, ratings and score bands."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def roi(revenue: Column, investment: Column) -> Column:
    """Compute return on investment as a percentage, or null if the investment is 0 or null."""
    return F.try_divide(revenue - investment, investment) * 100


def risk_adjusted_score(gain: Column, alignment: Column, risk: Column) -> Column:
    """Compute gain times strategic alignment per unit of risk, or 0 if the risk is 0."""
    return F.when(risk == 0, 0.0).otherwise(gain * alignment / risk + 0.0)


def value_index(
    gain: Column, alignment: Column, risk: Column, duration: Column
) -> Column:
    """Compute gain times strategic alignment per unit of risk, divided by the square root of the duration."""
    return F.try_divide(gain * alignment, risk * F.sqrt(duration))


def budget_variance(actual: Column, planned: Column) -> dict[str, Column]:
    """Compare actual with planned spending, returning ``overrun_ratio``, ``overrun_percent`` and ``delta``."""
    ratio = F.try_divide(actual, planned)
    return {
        "overrun_ratio": ratio,
        "overrun_percent": (ratio - 1) * 100,
        "delta": actual - planned,
    }


def composite_score(rating_cols: Sequence[str]) -> Column:
    """Return the row-wise mean of the rating columns, or null if any rating is null."""
    return reduce(add, (F.col(name).cast("double") for name in rating_cols)) / len(
        rating_cols
    )


def band(value: Column, upper_bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Bin ``value`` by the first matching inclusive upper bound, defaulting to the last label. Null stays null."""
    bands = (
        F.when(value <= bound, label)
        for bound, label in zip(upper_bounds, labels[:-1], strict=True)
    )
    return F.coalesce(*bands, F.when(value.isNotNull(), labels[-1]))


def gap_priority(score: Column, weight: Column, target: float) -> Column:
    """Compute the weighted gap between a score and its target; negative if the score exceeds the target."""
    return (target - score) * weight
