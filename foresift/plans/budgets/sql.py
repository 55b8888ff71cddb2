"""DuckDB reference SQL for the exact budget queries, written for clarity rather than scale."""

from foresift.timeseries.sql import boxcox_sql, decomposition_sql, snap_to_zero_sql


def _half_even_mean_sql(column: str) -> str:
    mean_hundredths = f"sum(({column}::DECIMAL(24, 6) * 1000000)::HUGEINT) / (10000 * nullif(count({column}), 0))"
    return f"round_even({mean_hundredths}, 0) / 100"


_MONTHS_CTE = """
totals AS (
    SELECT company_id, date_trunc('month', start_date)::DATE AS first_day, count(*) AS projects,
        sum(budget_actual::DECIMAL(18, 2)) AS spent, sum(budget_planned::DECIMAL(18, 2)) AS budgeted,
        avg(success_rate) AS success_rate
    FROM project_budgets WHERE start_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT company_id, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day
    FROM totals GROUP BY company_id
),
series AS (
    SELECT company_id, last_day(first_day) AS month_end, year(first_day)::INT AS year_no,
        month(first_day)::INT AS month_no, coalesce(projects, 0) AS project_count,
        coalesce(spent, 0)::DOUBLE AS actual, coalesce(budgeted, 0)::DOUBLE AS planned,
        (coalesce(spent, 0) - coalesce(budgeted, 0))::DOUBLE AS delta, success_rate
    FROM calendar LEFT JOIN totals USING (company_id, first_day)
)"""

BUDGET_CATEGORY_SUMMARY_SQL = f"""
SELECT category, count(*) AS project_count, {_half_even_mean_sql("budget_planned")} AS mean_planned,
    {_half_even_mean_sql("budget_actual")} AS mean_actual, {_half_even_mean_sql("success_rate")} AS mean_success
FROM project_budgets WHERE category IS NOT NULL GROUP BY category
"""

TOP_BUDGET_OVERRUNS_SQL = """
SELECT company_id,
    (row_number() OVER (
        PARTITION BY company_id ORDER BY budget_actual / budget_planned DESC, project_id
    ))::INT AS place,
    project_id, category, department, budget_planned, budget_actual, budget_actual / budget_planned AS overrun_ratio,
    (overrun_ratio - 1) * 100 AS overrun_percent, budget_actual - budget_planned AS delta
FROM project_budgets WHERE budget_actual IS NOT NULL AND budget_planned != 0 QUALIFY place <= 10
"""

BUDGET_MONTHLY_FEATURES_SQL = f"""
WITH {_MONTHS_CTE}
SELECT *, lag(actual, 1) OVER w AS lag_1, lag(actual, 3) OVER w AS lag_3, lag(actual, 12) OVER w AS lag_12,
    (actual + lag(actual, 1) OVER w + lag(actual, 2) OVER w) / 3 AS rolling_mean_3
FROM series WINDOW w AS (PARTITION BY company_id ORDER BY month_end)
"""

BUDGET_TREND_FORECAST_SQL = f"""
WITH {_MONTHS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY month_end) - 1 AS t FROM series),
fits AS (
    SELECT company_id, max(month_end) AS last_month, count(*) AS n, IF(n > 1, regr_slope(actual, t), 0) AS b,
        avg(actual) - b * avg(t) AS a
    FROM numbered GROUP BY company_id
)
SELECT company_id, step, last_day(last_month + to_months(step)) AS month_end, {snap_to_zero_sql("b")} AS slope,
    {snap_to_zero_sql("a")} AS intercept, {snap_to_zero_sql("a + b * (n - 1 + step)")} AS forecast
FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM fits)
"""

BUDGET_SEASONAL_DECOMPOSITION_SQL = f"""
WITH {_MONTHS_CTE},
long_enough AS (FROM series QUALIFY count(*) OVER (PARTITION BY company_id) >= 24),
{decomposition_sql("long_enough", "company_id", "month_end", "actual")}
"""

BUDGET_BOXCOX_DIFFERENCES_SQL = f"""
WITH {_MONTHS_CTE},
admitted AS (
    SELECT company_id, month_end, actual FROM series WINDOW whole AS (PARTITION BY company_id)
    QUALIFY count(*) OVER whole >= 24 AND min(actual) OVER whole >= 0 AND count(DISTINCT actual) OVER whole > 1
),
{boxcox_sql("admitted", "company_id", "(actual + 1)")}
SELECT *, transformed - lag(transformed) OVER w AS first_diff,
    transformed - lag(transformed, 12) OVER w AS seasonal_diff
FROM stabilized WINDOW w AS (PARTITION BY company_id ORDER BY month_end)
"""
