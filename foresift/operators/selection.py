"""Greedy selection under a budget: scan the rows in order, select each one that still fits and skip the rest.

The algorithm is sequential, but no task has to process a whole large group. Small groups are folded as a single
array. Large groups are first reduced by two kinds of distributed pass:

- A prefix pass folds only a group's first rows, which usually leaves too little budget for most later rows.
- A halving pass uses prefix sums when the budget covers many rows. A row is *light* if it costs at most half of
  the remaining budget, and *heavy* otherwise. The cutoff is the first light row that does not fit or the first
  heavy row that does. Before it, exactly the light rows are selected; after it, less than half of the budget
  remains. The number of halving passes is therefore at most the bit length of the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.numeric import to_cents
from foresift.limits import WALK_ROWS
from foresift.operators.joins import group_key, join_balanced
from foresift.operators.ordering import Order, with_running_sums, top_k
from foresift.operators.reshape import union_all
from foresift.runtime import materialize

_UNLIMITED_PICKS = 2**62
# Largest per-group row limit that Spark applies before the shuffle.
_MAX_PREFIX_ROWS = 1_000


def select_under_budget(
    df: DataFrame,
    order: Order,
    cost_col: str,
    budget: float,
    by: Sequence[str] = (),
    max_picks: int | None = None,
) -> DataFrame:
    """Return the rows selected in each group, with a one-based ``pick_order`` and the cumulative amount ``spent``.

    ``order`` is ascending and must be unique within a group. Costs are summed exactly, in cents.
    Rows with a null, negative or over-budget cost are never selected. Each group yields at most ``max_picks`` rows.
    """
    budget_cents = round(budget * 100)
    limit = _UNLIMITED_PICKS if max_picks is None else max_picks
    # Each pending row carries its group's state: the remaining budget (``free``) and selected row count (``picked``).
    pending = df.select(
        group_key(by).alias("walk"),
        F.struct(*order).alias("turn"),
        to_cents(F.when(F.abs(cost_col) <= budget + 1, F.col(cost_col))).alias("cost"),
        F.struct("*").alias("item"),
        F.lit(budget_cents).cast("bigint").alias("free"),
        F.lit(0).cast("bigint").alias("picked"),
    )
    selections, use_prefix_pass = [], False
    while True:
        pending = materialize(
            pending.filter(f"cost BETWEEN 0 AND free AND picked < {limit}")
        )
        oversized_groups = _find_oversized_groups(pending)
        estimated_picks = oversized_groups.agg(F.max("likely_picks")).first()[0]
        if estimated_picks is None:
            break
        # Only the halving pass guarantees fast convergence, so run it at least every other iteration.
        use_prefix_pass = not use_prefix_pass and min(
            estimated_picks, limit
        ) <= _get_prefix_rows(df.sparkSession)
        joined = join_balanced(pending, oversized_groups, ["walk"], "left")
        is_oversized = F.col("likely_picks").isNotNull()
        selected, pending = (
            _select_from_prefixes(joined.filter(is_oversized), limit)
            if use_prefix_pass
            else _select_until_cutoff(joined.filter(is_oversized))
        )
        selections += [selected, _select_greedily(joined.filter(~is_oversized), limit)]
    picks = union_all([*selections, _select_greedily(pending, limit)]).filter(
        F.col("picked") <= limit
    )
    return picks.select(
        "item.*",
        F.col("picked").alias("pick_order"),
        ((budget_cents - F.col("free")) / 100).alias("spent"),
    )


def _get_prefix_rows(spark: SparkSession) -> int:
    return min(_MAX_PREFIX_ROWS, WALK_ROWS.of(spark))


def _find_oversized_groups(pending: DataFrame) -> DataFrame:
    """Return the groups too large for one array, estimating ``likely_picks`` as remaining budget over mean cost."""
    group_stats = pending.groupBy("walk", "free").agg(
        F.count("*").alias("length"), F.avg("cost").alias("mean_cost")
    )
    oversized = group_stats.filter(F.col("length") > WALK_ROWS.of(pending.sparkSession))
    return materialize(
        oversized.selectExpr(
            "walk", "coalesce(try_divide(free, mean_cost), length) AS likely_picks"
        )
    )


def _select_greedily(pending: DataFrame, limit: int) -> DataFrame:
    """Run the greedy selection to completion on groups of bounded size.

    Returns each selected ``item`` with its group key (``walk``) and the group's state after selecting it.
    """
    queues = pending.groupBy("walk", "free", "picked").agg(
        F.sort_array(F.collect_list(F.struct("turn", "cost", "item"))).alias("queue")
    )

    def append_if_fits(acc: Column, index: Column) -> Column:
        state = F.element_at(acc, -1)
        remaining = state["free"] - F.col("queue")[index]["cost"]
        pick = F.struct(
            index.alias("index"),
            remaining.alias("free"),
            (state["picked"] + 1).alias("picked"),
        )
        return F.when(
            (remaining >= 0) & (state["picked"] < limit), F.concat(acc, F.array(pick))
        ).otherwise(acc)

    initial = F.array(F.struct(F.lit(-1).alias("index"), "free", "picked"))
    picks = F.aggregate(
        F.sequence(F.lit(0), F.size("queue") - 1), initial, append_if_fits
    )
    selected_sql = "transform(slice(picks, 2, size(picks)), p -> struct(queue[p.index].item, p.free, p.picked))"
    return queues.withColumn("picks", picks).selectExpr(
        "walk", f"inline({selected_sql}) AS (item, free, picked)"
    )


def _rows_after_cutoff(df: DataFrame) -> DataFrame:
    """Return the rows after their group's cutoff (``stop``), updated with the group's state at the cutoff."""
    return df.filter("turn > stop.turn").select(
        "walk", "turn", "cost", "item", "stop.free", "stop.picked"
    )


def _select_from_prefixes(
    pending: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Run one prefix pass. Returns the rows selected from each group's prefix and the pending rows after it."""
    prefixes = materialize(
        top_k(pending, ["turn"], _get_prefix_rows(pending.sparkSession), ["walk"])
    )
    selected = materialize(_select_greedily(prefixes, limit))
    cutoff = F.struct(
        F.max("turn").alias("turn"),
        F.min("free").alias("free"),
        F.max("picked").alias("picked"),
    )
    cutoffs = materialize(
        union_all([prefixes, selected]).groupBy("walk").agg(cutoff.alias("stop"))
    )
    return selected, _rows_after_cutoff(join_balanced(pending, cutoffs, ["walk"]))


def _select_until_cutoff(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one halving pass. Returns the rows selected up to each group's cutoff and the pending rows after it."""
    cost = F.col("cost")
    remaining = F.col("free")
    pick_count = F.col("picked")
    sort_key = F.col("turn")
    is_light = cost * 2 <= remaining
    sums = {
        "light_cost": F.when(is_light, cost).otherwise(0),
        "light_rows": is_light.cast("int"),
    }
    with_state = materialize(
        with_running_sums(pending, ["walk"], ["turn"], sums).select(
            "walk",
            "turn",
            "cost",
            "item",
            is_light.alias("light"),
            (
                remaining - F.col("light_cost") - F.when(is_light, 0).otherwise(cost)
            ).alias("free"),
            (pick_count + F.col("light_rows") + (~is_light).cast("int")).alias(
                "picked"
            ),
        )
    )
    # From here on, ``free`` and ``picked`` hold the group's state as if the current row were selected.
    is_light = F.col("light")
    fits_budget = remaining >= 0
    skipped_state = F.struct(
        sort_key, (remaining + cost).alias("free"), (pick_count - 1).alias("picked")
    )
    state = F.when(fits_budget, F.struct(sort_key, remaining, pick_count)).otherwise(
        skipped_state
    )
    cutoffs = materialize(
        with_state.filter(is_light != fits_budget)
        .groupBy("walk")
        .agg(F.min(state).alias("stop"))
    )
    joined = join_balanced(with_state, cutoffs, ["walk"], "left")
    within_cutoff = F.coalesce(sort_key <= F.col("stop.turn"), F.lit(True))
    return joined.filter(within_cutoff & fits_budget).select(
        "walk", "item", "free", "picked"
    ), _rows_after_cutoff(joined)
