"""Greedy portfolio selection: fund proposals in rank order, skipping any that exceed the remaining budget."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.numeric import money_sum, to_cents
from foresift.functions.scores import risk_adjusted_score, roi, value_index
from foresift.operators.joins import join_features, join_group_aggregates
from foresift.operators.knapsack import solve_knapsack
from foresift.operators.ordering import Order, descending
from foresift.operators.scaling import min_max_scale
from foresift.operators.selection import select_under_budget
from foresift.plans.job import Job, output
from foresift.runtime import materialize
from foresift.sources.tables import PORTFOLIO_PROPOSALS

_COMPANY_KEYS = ["company_id"]
_SELECTION_COLUMNS = ["proposal_id", "company_id", "pick_order"]


def _ranking_order(metric: str) -> Order:
    return [*descending(metric), "proposal_id"]


def _funding_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS funded_count"),
        F.expr("coalesce(max(spent), 0) AS total_investment"),
    ]


@dataclass
class Portfolio(Job):
    """Score proposals and select them within ``budget`` per company, or as a shortlist within a larger budget."""

    inputs = (PORTFOLIO_PROPOSALS,)
    proposals: DataFrame
    budget: float = 5_000_000.0
    short_list_budget: float = 15_000_000.0
    short_list_size: int = 5

    @output
    def scores(self) -> DataFrame:
        """Proposals with their ROI, ratings min-max scaled per company, and risk-adjusted score.

        The score divides by the scaled risk, so each company's lowest-risk proposals (scaled risk 0) score 0.
        """
        return self._scored(_COMPANY_KEYS)

    @output
    def selection(self) -> DataFrame:
        """Proposals selected greedily by score within each company's budget."""
        selected = select_under_budget(
            self.scores,
            _ranking_order("score"),
            "investment",
            self.budget,
            _COMPANY_KEYS,
        )
        return selected.select(
            *_SELECTION_COLUMNS, "project_name", "investment", "roi", "score", "spent"
        )

    @output
    def company_totals(self) -> DataFrame:
        """Proposal count, funded count, total investment and remaining budget per company."""
        proposal_counts = self.proposals.groupBy(_COMPANY_KEYS).agg(
            F.count("*").alias("proposal_count")
        )
        totals = proposal_counts.join(
            self.selection.groupBy(_COMPANY_KEYS).agg(*_funding_aggregates()),
            _COMPANY_KEYS,
            "left",
        ).fillna(0)
        return totals.withColumn(
            "remaining_budget", to_cents(self.budget - F.col("total_investment")) / 100
        )

    @output
    def optimal(self) -> DataFrame:
        """Proposals with a positive score and a cost within budget, flagged if in their company's knapsack solution.

        The solution's ``total_score`` is within 1% of the optimum; ``greedy_score`` is the total for :attr:`selection`.
        """
        scored = self.scores.select("proposal_id", "company_id", "investment", "score")
        candidates = materialize(
            scored.filter(
                (F.col("score") > 0) & F.col("investment").between(0, self.budget)
            )
        )
        solution = solve_knapsack(
            candidates, "proposal_id", "investment", "score", self.budget, _COMPANY_KEYS
        )
        selection_flags = [
            solution.withColumn("selected", F.lit(True)),
            self.selection.selectExpr("proposal_id", "true AS greedy"),
        ]
        flagged = materialize(
            join_features(candidates, selection_flags, "proposal_id").fillna(False)
        )
        totals = flagged.groupBy(_COMPANY_KEYS).agg(
            money_sum(F.expr("IF(selected, investment, 0)")).alias("spent"),
            F.expr("sum(IF(selected, score, 0)) AS total_score"),
            F.expr("sum(IF(greedy, score, 0)) AS greedy_score"),
        )
        return join_group_aggregates(flagged.drop("greedy"), totals, _COMPANY_KEYS)

    @output
    def pooled_selection(self) -> DataFrame:
        """Proposals selected within the pooled budget of all companies, with ratings scaled globally."""
        pooled_budget = (
            self.budget * self.proposals.select(_COMPANY_KEYS).distinct().count()
        )
        scored = self._scored([]).select(
            "proposal_id", "company_id", "investment", "score"
        )
        selected = select_under_budget(
            scored, _ranking_order("score"), "investment", pooled_budget
        )
        return selected.select(*_SELECTION_COLUMNS, "investment", "score", "spent")

    @output
    def pooled_totals(self) -> DataFrame:
        """Funded proposal count and total investment for the pooled selection."""
        return self.pooled_selection.agg(*_funding_aggregates())

    @output
    def short_list(self) -> DataFrame:
        """Top proposals per company by value index, which also favours shorter projects."""
        valid_proposals = self._with_roi.filter(
            "investment > 0 AND risk_score > 0 AND duration_months > 0"
        )
        index_expr = value_index(
            F.col("roi"),
            F.col("alignment_score"),
            F.col("risk_score"),
            F.col("duration_months"),
        )
        candidates = valid_proposals.select(
            "proposal_id",
            "company_id",
            "investment",
            "roi",
            index_expr.alias("value_index"),
        ).dropna()
        selected = select_under_budget(
            candidates,
            _ranking_order("value_index"),
            "investment",
            self.short_list_budget,
            _COMPANY_KEYS,
            self.short_list_size,
        )
        return selected.select(
            *_SELECTION_COLUMNS, "investment", "roi", "value_index", "spent"
        )

    @property
    def _with_roi(self) -> DataFrame:
        return self.proposals.withColumn(
            "roi", roi(F.col("expected_revenue"), F.col("investment"))
        )

    def _scored(self, group_by: Sequence[str]) -> DataFrame:
        scaled = min_max_scale(
            self._with_roi,
            {"risk_norm": "risk_score", "alignment_norm": "alignment_score"},
            group_by,
        )
        score = risk_adjusted_score(
            F.col("roi"), F.col("alignment_norm"), F.col("risk_norm")
        )
        return scaled.withColumn("score", score)


def proposal_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each proposal by ROI, strategic alignment and risk, with ratings scaled per company."""
    scores = Portfolio.load(spark, folder).scores
    return scores.select(
        "proposal_id", "company_id", "roi", "risk_norm", "alignment_norm", "score"
    )


def portfolio_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select each company's highest-scoring proposals within a budget of 5,000,000."""
    return Portfolio.load(spark, folder).selection


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's funding totals and the remainder of its 5,000,000 budget."""
    return Portfolio.load(spark, folder).company_totals


def optimal_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Solve the knapsack problem per company for a budget of 5,000,000, with the greedy score for comparison."""
    return Portfolio.load(spark, folder).optimal


def pooled_portfolio_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the highest-scoring proposals across all companies within a pooled budget of 5,000,000 per company."""
    return Portfolio.load(spark, folder).pooled_selection


def value_index_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to five proposals per company by value index within a budget of 15,000,000."""
    return Portfolio.load(spark, folder).short_list
