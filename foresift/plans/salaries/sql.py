"""DuckDB SQL for the exact salary queries, written for readability rather than scale."""

from foresift.timeseries.sql import boxcox_sql, decomposition_sql

_SERIES_CTE = """
dated AS (
    SELECT *, date_trunc('month', try_strptime(month_text, '%d.%m.%Y'))::DATE AS month_start FROM salary_reports
    WHERE salary IS NOT NULL AND regexp_full_match(month_text, ' *[0-9]{2}[.][0-9]{2}[.][0-9]{4} *')
),
latest AS (
    SELECT series_id, month_start, arg_max(salary, line_id) AS salary, count(*) AS reports
    FROM dated WHERE month_start IS NOT NULL GROUP BY ALL
),
verdicts AS (
    SELECT series_id,
        count(*) >= 60 AND count(*) = date_diff('month', min(month_start), max(month_start)) + 1
            AND min(salary) > 0 AND count(DISTINCT salary) > 1 AS usable
    FROM latest GROUP BY series_id
),
loaded AS (FROM latest JOIN verdicts USING (series_id)),
series AS (SELECT series_id, month_start, salary FROM loaded WHERE usable)"""

_DIFFERENCES_CTE = f"""{_SERIES_CTE},
{boxcox_sql("series", "series_id", "salary")},
differences AS (
    SELECT *, transformed - lag(transformed) OVER w AS first_diff,
        transformed - lag(transformed, 12) OVER w AS seasonal_diff,
        seasonal_diff - (lag(transformed) OVER w - lag(transformed, 13) OVER w) AS both_diff
    FROM stabilized WINDOW w AS (PARTITION BY series_id ORDER BY month_start)
)"""

SALARY_SERIES_LOAD_SQL = f"WITH {_SERIES_CTE} FROM loaded"

SALARY_SEASONAL_DECOMPOSITION_SQL = f"""
WITH {_SERIES_CTE}, {decomposition_sql("series", "series_id", "month_start", "salary")}
"""

SALARY_BOXCOX_DIFFERENCES_SQL = f"WITH {_DIFFERENCES_CTE} FROM differences"
