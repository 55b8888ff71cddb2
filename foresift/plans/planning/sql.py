"""DuckDB SQL for the portfolio and maturity queries, written for readability rather than scale."""

from itertools import combinations

from foresift.sources.tables import RATINGS

_ROI_EXPR = "(expected_revenue - investment) / nullif(investment, 0) * 100"


def _scored(scope: str) -> str:
    def min_max_scale(column: str) -> str:
        return f"({column} - min({column}) OVER w) / nullif(max({column}) OVER w - min({column}) OVER w, 0)"

    return f"""
scored AS (
    SELECT *, IF(risk_norm = 0, 0, roi * alignment_norm / risk_norm) AS score
    FROM (
        SELECT *, {scope} AS scope, {_ROI_EXPR} AS roi, {min_max_scale("risk_score")} AS risk_norm,
            {min_max_scale("alignment_score")} AS alignment_norm
        FROM portfolio_proposals WINDOW w AS (PARTITION BY {scope})
    )
)"""


def _greedy_selection_sql(metric: str, budget: str, max_proposals: str = "NULL") -> str:
    """Build the greedy selection CTEs. Each recursive step picks the next proposal per scope that fits the budget."""
    return f"""
queue AS MATERIALIZED (
    SELECT *, round(investment * 100)::BIGINT AS cents,
        row_number() OVER (PARTITION BY scope ORDER BY {metric} DESC NULLS LAST, proposal_id) AS turn
    FROM scored WHERE investment >= 0
),
walk AS (
    SELECT DISTINCT scope, 0::BIGINT AS turn, 0::BIGINT AS total, 0::BIGINT AS pick_order FROM queue
    UNION ALL
    SELECT w.scope, min(q.turn), w.total + arg_min(q.cents, q.turn), w.pick_order + 1
    FROM walk w JOIN queue q ON q.scope = w.scope AND q.turn > w.turn
    WHERE w.total + q.cents <= {budget}::BIGINT * 100 AND w.pick_order IS DISTINCT FROM {max_proposals}
    GROUP BY w.scope, w.total, w.pick_order
),
picks AS (SELECT *, total / 100 AS spent FROM walk JOIN queue USING (scope, turn))"""


PROPOSAL_SCORES_SQL = f"""
WITH {_scored("company_id")} SELECT proposal_id, company_id, roi, risk_norm, alignment_norm, score FROM scored
"""

PORTFOLIO_SELECTION_SQL = f"""
WITH RECURSIVE {_scored("company_id")}, {_greedy_selection_sql("score", "5000000")}
SELECT proposal_id, company_id, pick_order, project_name, investment, roi, score, spent FROM picks
"""

POOLED_PORTFOLIO_SELECTION_SQL = f"""
WITH RECURSIVE {_scored("'all'")},
{_greedy_selection_sql("score", "(SELECT 5000000 * count(DISTINCT company_id) FROM portfolio_proposals)")}
SELECT proposal_id, company_id, pick_order, investment, score, spent FROM picks
"""

VALUE_INDEX_PORTFOLIO_SQL = f"""
WITH RECURSIVE scored AS (
    SELECT *, company_id AS scope, {_ROI_EXPR} AS roi,
        roi * alignment_score / (risk_score * sqrt(duration_months)) AS value_index
    FROM portfolio_proposals
    WHERE investment > 0 AND risk_score > 0 AND duration_months > 0
        AND expected_revenue IS NOT NULL AND alignment_score IS NOT NULL
),
{_greedy_selection_sql("value_index", "15000000", "5")}
SELECT proposal_id, company_id, pick_order, investment, roi, value_index, spent FROM picks
"""

MATURITY_ASSESSMENT_SQL = f"""
SELECT company_id, department, count(*) AS answers, count(score) AS scored_answers, avg(score) AS maturity,
    CASE WHEN maturity <= 2.5 THEN 'low' WHEN maturity <= 3.8 THEN 'medium' WHEN maturity > 3.8 THEN 'high' END AS band,
    CASE department WHEN 'operations' THEN 1.5 WHEN 'support' THEN 1.3 WHEN 'sales' THEN 1.2
        WHEN 'marketing' THEN 0.9 WHEN 'research' THEN 0.9 WHEN 'hr' THEN 0.8 ELSE 1 END::DOUBLE AS size_weight,
    (4 - maturity) * size_weight AS priority
FROM (SELECT *, ({" + ".join(RATINGS)}) / 4 AS score FROM maturity_survey)
WHERE department IS NOT NULL GROUP BY company_id, department
"""

MATURITY_RECOMMENDATIONS_SQL = f"""
SELECT company_id, department, initiative, maturity, band, cost_min::BIGINT AS cost_min, cost_max::BIGINT AS cost_max,
    gain_min::DOUBLE AS gain_min, gain_max::DOUBLE AS gain_max
FROM ({MATURITY_ASSESSMENT_SQL}) JOIN (
    VALUES ('low', 'data_quality_monitoring', 800000, 1500000, 0.8, 1.2),
        ('low', 'basic_automation', 1200000, 2500000, 1.0, 1.5),
        ('medium', 'dashboards', 600000, 1200000, 0.5, 0.9),
        ('medium', 'infrastructure_upgrade', 1000000, 2000000, 0.6, 1.1)
) initiatives(band, initiative, cost_min, cost_max, gain_min, gain_max) USING (band)
"""

MATURITY_RATING_CHECK_SQL = f"""
SELECT column_name, count(*) - count(rating) AS null_count, min(rating) AS min_value, max(rating) AS max_value,
    count(*) FILTER (rating < 1 OR rating > 5) AS off_scale_count
FROM maturity_survey UNPIVOT INCLUDE NULLS (rating FOR column_name IN ({", ".join(RATINGS)})) GROUP BY column_name
"""

MATURITY_RATING_CORRELATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count({a} + {b}) AS pair_rows,
        nullif(corr({a}, {b}), 'nan') AS correlation
    FROM maturity_survey""" for a, b in combinations(RATINGS, 2))
