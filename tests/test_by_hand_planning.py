"""Tests for portfolio selection, maturity assessment and budget variance against hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foresift.functions.scores import budget_variance
from foresift.plans.planning.maturity import Maturity
from foresift.plans.planning.portfolio import Portfolio
from foresift.sources.files import to_ddl
from foresift.sources.tables import MATURITY_SURVEY, PORTFOLIO_PROPOSALS
from tests.support import collect_by_key

# Fields: proposal ID, company ID, investment, revenue, risk, alignment, duration in months.
PROPOSALS = [
    (1, 1, 60.0, 180.0, 5, 5, 4),
    (2, 1, 50.0, 200.0, 9, 5, 1),
    (3, 1, 50.0, 200.0, 5, 3, 9),
    (4, 1, 30.1, 301.0, 1, 5, 0),
    (5, 1, 0.0, 10.0, 5, 1, 4),
    (6, 1, 20.0, 10.0, 9, 5, 1),
    (7, 2, 1e17, 3e17, 3, 2, 1),
    (8, 2, None, 5.0, 3, 4, 1),
    (9, 3, 10.0, 20.0, None, 3, 1),
]
SURVEY_RESPONSES = [
    (1, "operations", 2, 3, 2, 3),
    (1, "operations", 1, None, 1, 1),
    *[(1, "hr", 4, 4, 4, 4)] * 4,
    (1, "hr", 3, 3, 3, 3),
    (1, "HR", 5, 5, 5, 7),
    (2, "sales", None, 0, 3, 3),
    (2, None, 1, 1, 1, 1),
]


@pytest.fixture
def portfolio(table):
    rows = (
        (proposal_id, company_id, f"p{proposal_id}", *rest)
        for proposal_id, company_id, *rest in PROPOSALS
    )
    proposals_df = table(rows, to_ddl(PORTFOLIO_PROPOSALS.columns))
    return Portfolio(proposals_df, budget=100, short_list_budget=135, short_list_size=3)


@pytest.fixture
def maturity(table):
    return Maturity(table(SURVEY_RESPONSES, to_ddl(MATURITY_SURVEY.columns)))


def test_score_is_zero_at_min_risk_and_null_without_investment_or_normalization_range(
    portfolio,
):
    assert collect_by_key(
        portfolio.scores, "proposal_id", "roi risk_norm alignment_norm score"
    ) == {
        1: (200, 0.5, 1, 400),
        2: (300, 1, 1, 300),
        3: (300, 0.5, 0.5, 300),
        4: (900, 0, 1, 0),
        5: (None, 0.5, 0, None),
        6: (-50, 1, 1, -50),
        7: (200, None, 0, None),
        8: (None, None, 1, None),
        9: (100, None, None, None),
    }


def test_greedy_selection_skips_over_budget_proposals_of_any_size(portfolio):
    expected = {1: (1, 60), 4: (2, 90.1), 5: (3, 90.1), 9: (1, 10)}
    assert (
        collect_by_key(portfolio.selection, "proposal_id", "pick_order spent")
        == expected
    )
    assert sorted(portfolio.company_totals.collect()) == [
        (1, 6, 3, 90.1, 9.9),
        (2, 2, 0, 0, 100),
        (3, 1, 1, 10, 90),
    ]


def test_optimal_selection_outscores_greedy_selection(portfolio):
    actual = collect_by_key(
        portfolio.optimal, "proposal_id", "selected spent total_score greedy_score"
    )
    assert actual == {
        1: (False, 100, 600, 400),
        2: (True, 100, 600, 400),
        3: (True, 100, 600, 400),
    }


def test_short_list_prefers_short_projects_and_excludes_zero_duration(portfolio):
    actual = collect_by_key(
        portfolio.short_list, "proposal_id", "pick_order value_index spent"
    )
    assert actual == {2: (1, 166.666667, 50), 1: (2, 100, 110), 6: (3, -27.777778, 130)}


def test_departments_on_band_boundary_get_lower_band(maturity):
    assert collect_by_key(
        maturity.assessment,
        "department",
        "answers scored_answers maturity band size_weight priority",
    ) == {
        "operations": (2, 1, 2.5, "low", 1.5, 2.25),
        "hr": (5, 5, 3.8, "medium", 0.8, 0.16),
        "HR": (1, 1, 5.5, "high", 1, -1.5),
        "sales": (1, 0, None, None, 1.2, None),
    }


def test_recommends_initiatives_only_for_low_and_medium_maturity(maturity):
    assert collect_by_key(
        maturity.recommendations, "initiative", "department cost_min cost_max"
    ) == {
        "data_quality_monitoring": ("operations", 800_000, 1_500_000),
        "basic_automation": ("operations", 1_200_000, 2_500_000),
        "dashboards": ("hr", 600_000, 1_200_000),
        "infrastructure_upgrade": ("hr", 1_000_000, 2_000_000),
    }


def test_counts_out_of_range_ratings_separately_from_nulls(maturity):
    assert collect_by_key(
        maturity.rating_check,
        "column_name",
        "null_count min_value max_value off_scale_count",
    ) == {
        "data_quality": (1, 1, 5, 0),
        "automation_level": (1, 0, 5, 1),
        "analytics_capability": (0, 1, 5, 0),
        "it_infra_rating": (0, 1, 7, 1),
    }


def test_budget_variance_returns_delta_and_null_ratios_for_zero_budget(table):
    df = table(
        [(1, 150.0, 100.0), (2, 60.0, 80.0), (3, 5.0, 0.0), (4, None, 9.0)],
        "id int, a double, p double",
    )
    variance_df = df.withColumns(budget_variance(F.col("a"), F.col("p")))
    actual = collect_by_key(variance_df, "id", "overrun_ratio overrun_percent delta")
    assert actual == {
        1: (1.5, 50, 50),
        2: (0.75, -25, -20),
        3: (None, None, 5),
        4: (None, None, None),
    }
