"""DuckDB SQL for the exact profiles, written for readability rather than scale."""

from foresift.sources import tables


def _column_profile_queries(table: tables.Table) -> list[str]:
    columns = [name for name in table.columns if name != "row_id"]
    total_nulls_expr = " + ".join(f"count(*) - count({name})" for name in columns)
    distinct_count_sql = (
        f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(columns)} FROM {table.name})"
    )
    return [f"""
        SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
            {total_nulls_expr} AS table_nulls, count(*) - ({distinct_count_sql}) AS duplicate_rows
        FROM {table.name}""" for name in columns]


TABLE_PROFILE_SQL = " UNION ALL ".join(
    statement
    for table in (
        tables.PHARMACY_OFFERS,
        tables.STORE_PRICE_SHEETS,
        tables.PROJECT_BUDGETS,
        tables.LEAD_EVENTS,
    )
    for statement in _column_profile_queries(table)
)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
        stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM {table.name})"""
    for table in (
        tables.PROJECT_BUDGETS,
        tables.PORTFOLIO_PROPOSALS,
        tables.MATURITY_SURVEY,
    )
    for name, dtype in table.columns.items()
    if dtype in ("int", "double")
)
