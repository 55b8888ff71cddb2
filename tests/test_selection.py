"""Tests that greedy selection exactly matches a sequential reference under every execution strategy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from foresift.operators.knapsack import solve_knapsack
from foresift.operators.selection import select_under_budget


def walk(costs, budget, max_picks=None):
    """Run greedy selection sequentially and return (index, pick order, cumulative cost) for each selected item."""
    picks, spent_cents = [], 0
    for index, cost in enumerate(costs):
        if (
            cost is not None
            and 0 <= round(cost * 100) <= round(budget * 100) - spent_cents
            and len(picks) != max_picks
        ):
            spent_cents += round(cost * 100)
            picks.append((index, len(picks) + 1, spent_cents / 100))
    return picks


def select(table, groups, budget, max_picks=None):
    rows = (
        (key, index, cost)
        for key, costs in groups.items()
        for index, cost in enumerate(costs)
    )
    candidates_df = table(rows, "key string, turn int, cost double")
    selected_df = select_under_budget(
        candidates_df, ["turn"], "cost", budget, ["key"], max_picks
    )
    selected_rows = selected_df.orderBy("turn").collect()
    return {
        key: [
            (row.turn, row.pick_order, row.spent)
            for row in selected_rows
            if row.key == key
        ]
        for key in groups
    }


def test_selection_skips_over_budget_row_and_continues(table):
    assert select(table, {"a": [6.0, 5.0, 3.0, 1.0]}, 10) == {
        "a": [(0, 1, 6), (2, 2, 9), (3, 3, 10)]
    }


def test_costs_accumulate_without_rounding_error(table):
    assert select(table, {"a": [0.1, 0.2, 0.01]}, 0.3) == {
        "a": [(0, 1, 0.1), (1, 2, 0.3)]
    }


@pytest.mark.parametrize("most", [None, 4])
def test_random_groups_match_sequential_reference(table, either_strategy, most):
    rng = random.Random(7)

    def generate_costs(count):
        return [
            rng.choice([None, -1.0, 0.0] + [round(rng.expovariate(1 / 30), 2)] * 40)
            for _ in range(count)
        ]

    groups = {
        "huge": generate_costs(150),
        "large": generate_costs(60),
        None: generate_costs(40),
        "small": generate_costs(5),
    }
    groups |= {"free": [0.0] * 40, "dear": [101.0]}
    assert select(table, groups, 100, most) == {
        key: walk(costs, 100, most) for key, costs in groups.items()
    }


def test_large_budget_matches_sequential_reference(table, split_everything):
    rng = random.Random(8)
    sizes = {"runs_out": 500, "all_fit": 60}
    groups = {
        key: [round(rng.paretovariate(1.2), 2) for _ in range(num_rows)]
        for key, num_rows in sizes.items()
    }
    assert select(table, groups, 600) == {
        key: walk(costs, 600) for key, costs in groups.items()
    }


def test_alternating_cheap_and_over_budget_rows_need_few_passes(
    table, split_everything
):
    # Repeatedly selecting the longest prefix within budget would need one pass per two rows on this input.
    costs = [
        cost
        for num_selected in range(1, 200)
        for cost in (1.0, 1000.0 - num_selected + 0.01)
    ]
    assert select(table, {"a": costs}, 1000) == {"a": walk(costs, 1000)}


def test_knapsack_is_within_one_percent_of_optimum(table, either_strategy):
    rng, budget = random.Random(5), 1_000
    groups = {
        "mixed": [(rng.randint(0, 400), rng.lognormvariate(0, 2)) for _ in range(300)],
        "proportional": [
            (cost, cost + rng.random()) for cost in rng.choices(range(150, 600), k=60)
        ],
        "slight": [(rng.randint(0, 3), rng.uniform(1, 2)) for _ in range(2_000)]
        + [(700, 1_000.0)],
        "copies": [(300, 5.0)] * 40 + [(100, 1.0)],
        "trap": [(1, 2.0), (1_000, 1_000.0)],
        "all fit": [(0, 1e-6), (400, 3.0), (600, 9.0)],
    }
    items = [
        (name, float(cost), value)
        for name, group_items in groups.items()
        for cost, value in group_items
    ]
    rows = ((item_id, *item) for item_id, item in enumerate(items))
    df = table(rows, "id int, name string, cost double, value double")
    selected = [
        items[row.id]
        for row in solve_knapsack(df, "id", "cost", "value", budget, ["name"]).collect()
    ]
    for name, group_items in groups.items():
        best_values = np.zeros(budget + 1)
        for cost, value in group_items:
            best_values[cost:] = np.maximum(
                best_values[cost:], best_values[: budget + 1 - cost] + value
            )
        total_cost, total_value = np.sum(
            [item[1:] for item in selected if item[0] == name], axis=0
        )
        assert (
            total_cost <= budget
            and 0.99 * best_values[-1] <= total_value <= best_values[-1] + 1e-6
        )
