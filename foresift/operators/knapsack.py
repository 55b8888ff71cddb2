"""Approximate 0/1 knapsack solver, within 1% of the optimum for groups of any size (Ibarra and Kim, 1975).

Spark first computes lower and upper bounds on each group's optimum and reduces the group to a bounded number of
candidates: individual high-value items, and bundles of low-value items in descending value-to-cost order. Each group
is then solved in one task, by dynamic programming over the high-value items, with bundles filling the remaining budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.functions.numeric import to_cents
from foresift.operators.joins import join_group_aggregates, group_key, join_balanced
from foresift.operators.ordering import with_running_sums, top_k
from foresift.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

# Items worth up to this fraction of the lower bound are low-value. Omitting one bundle loses at most twice that.
_SMALL_VALUE_FRACTION = 0.002
# High-value items are rounded down by at most this fraction. The two errors combined stay within 1%.
_ROUNDING_TOLERANCE = 0.005
# The optimum is at most twice the lower bound, so a solution contains at most this many high-value items.
_TOP_ITEM_COUNT = round(2 / _SMALL_VALUE_FRACTION)


def _solve(budget: int, candidates: pa.Table) -> pa.Table:
    """Return the selected candidates for one group. Bundles have zero ``steps`` and are taken in ``offer`` order."""
    candidates = candidates.sort_by("offer")
    scaled_values, costs, values = (
        candidates[name].to_numpy() for name in ("steps", "cents", "value")
    )
    large_items = np.flatnonzero(scaled_values)
    bundles = np.flatnonzero(scaled_values == 0)

    # For each total scaled value, track the minimum cost to reach it and the unrounded value of the items used.
    num_states = (
        min(
            scaled_values.sum(),
            round(2 / _SMALL_VALUE_FRACTION / _ROUNDING_TOLERANCE) + 1,
        )
        + 1
    )
    min_cost = np.full(num_states, budget + 1)
    true_value = np.zeros(num_states)
    updates = []
    min_cost[0] = 0
    for i in large_items:
        new_cost = min_cost[: num_states - scaled_values[i]] + costs[i]
        improves = new_cost < min_cost[scaled_values[i] :]
        if improves.any():
            true_value[scaled_values[i] :][improves] = (
                true_value[: num_states - scaled_values[i]][improves] + values[i]
            )
            min_cost[scaled_values[i] :][improves] = new_cost[improves]
            updates.append((i, np.packbits(improves, bitorder="little")))

    bundle_counts = np.searchsorted(
        np.cumsum(costs[bundles]), budget - min_cost, "right"
    )
    state = np.where(
        min_cost <= budget,
        true_value + np.cumsum([0, *values[bundles]])[bundle_counts],
        -1,
    ).argmax()
    selected = bundles[: bundle_counts[state]].tolist()
    for i, bitmask in reversed(updates):
        prev_state = int(state - scaled_values[i])
        if prev_state >= 0 and bitmask[prev_state // 8] >> prev_state % 8 & 1:
            selected.append(i)
            state = prev_state
    return candidates.select(["group", "offer"]).take(np.array(selected, np.int64))


def solve_knapsack(
    df: DataFrame,
    key: str,
    cost_col: str,
    value_col: str,
    budget: float,
    by: Sequence[str],
) -> DataFrame:
    """Return the unique ``key`` of each selected row. Each group's total value is at least 99% of its optimum.

    Every row must have a positive value and a cost between 0 and ``budget``. Costs are summed exactly, in cents.
    """
    capacity = round(budget * 100)
    cents = F.col("cents")
    value = F.col("value")
    items = df.select(
        group_key(by).alias("group"),
        F.col(key).alias("key"),
        to_cents(F.col(cost_col)).alias("cents"),
        F.col(value_col).cast("double").alias("value"),
    )
    sums = {"spent": cents, "gained": value, "turn": F.lit(1)}
    ranked = materialize(
        with_running_sums(materialize(items), ["group"], [cents / value, "key"], sums)
    )
    # ``price`` is the shadow price of the budget: the value-to-cost ratio of the first ranked item that does not fit.
    bounds = ranked.groupBy("group").agg(
        F.expr(f"greatest(max(value), max(IF(spent <= {capacity}, gained, 0))) AS low"),
        F.expr(
            f"least(max(gained), min(gained + try_divide(value, cents) * ({capacity} - spent))) AS high"
        ),
        F.expr(
            f"coalesce(max(IF(spent > {capacity}, try_divide(value, cents), 0)), 0) AS price"
        ),
    )
    eligible = join_group_aggregates(ranked, bounds, ["group"]).filter(
        "high - (price * cents - value) >= low * (1 - 1e-9)"
    )
    threshold = F.col("low") * _SMALL_VALUE_FRACTION

    scaled = eligible.filter(value > threshold).withColumn(
        "steps", F.floor(value / threshold / _ROUNDING_TOLERANCE)
    )
    cheapest = top_k(scaled, ["cents", "turn"], _TOP_ITEM_COUNT, ["group", "steps"])
    large_items = cheapest.filter(
        F.col("place") * F.col("steps") * threshold * _ROUNDING_TOLERANCE
        <= F.col("high") * (1 + 1e-9)
    )

    small_items = with_running_sums(
        eligible.filter(value <= threshold),
        ["group"],
        ["turn"],
        {"filled": value, "used": cents},
    )
    bundled = small_items.filter(F.col("used") <= capacity).withColumn(
        "steps", F.lit(0).cast("bigint")
    )
    members = materialize(
        large_items.select(
            "group", "key", "cents", "value", "steps", F.negative("turn").alias("offer")
        ).unionByName(
            bundled.select(
                "group",
                "key",
                "cents",
                "value",
                "steps",
                F.floor(F.col("filled") / threshold).alias("offer"),
            )
        )
    )
    candidates = members.groupBy("group", "offer", "steps").agg(
        F.sum(cents).alias("cents"), F.sum(value).alias("value")
    )
    schema = candidates.select("group", "offer").schema
    selected = materialize(
        candidates.groupBy("group").applyInArrow(
            lambda table: _solve(capacity, table), schema
        )
    )
    return join_balanced(members, selected, ["group", "offer"], "left_semi").select(
        F.col("key").alias(key)
    )
