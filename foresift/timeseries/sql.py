"""DuckDB SQL fragments shared by the budget and salary queries."""


def snap_to_zero_sql(expr: str) -> str:
    """Return SQL that replaces near-zero values of ``expr`` with zero to remove floating-point noise."""
    return f"IF(abs({expr}) <= 1e-6, 0, {expr})"


def decomposition_sql(table: str, key: str, time: str, value: str) -> str:
    """Return the CTEs and final ``SELECT`` that decompose each series into trend, seasonal and residual components."""
    return f"""
trends AS (
    SELECT {key}, {time}, {value}, month({time}) AS phase,
        (lag({value}, 6) OVER w + lead({value}, 6) OVER w) / 24
            + sum({value}) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12 AS smooth
    FROM {table} WINDOW w AS (PARTITION BY {key} ORDER BY {time})
),
phases AS (
    SELECT {key}, phase, avg({value} - smooth) - avg(avg({value} - smooth)) OVER (PARTITION BY {key}) AS effect
    FROM trends GROUP BY {key}, phase
)
SELECT {key}, {time}, {value}, {snap_to_zero_sql("smooth")} AS trend, {snap_to_zero_sql("effect")} AS seasonal,
    {snap_to_zero_sql(f"{value} - smooth - effect")} AS residual
FROM trends JOIN phases USING ({key}, phase)"""


def boxcox_sql(table: str, key: str, value: str) -> str:
    """Return CTEs ending in ``stabilized``, which adds ``boxcox_lambda`` and ``transformed`` to ``table``.

    Lambda is selected by exhaustive grid search. Each series is divided by its geometric mean, which shifts
    all of its log-likelihoods by the same constant.
    """
    return f"""
relative AS (SELECT {key}, {value} / exp(avg(ln({value})) OVER (PARTITION BY {key})) AS x FROM {table}),
likelihoods AS (
    SELECT {key}, power,
        (power - 1) * sum(ln(x)) - count(*) / 2 * ln(var_pop(IF(power = 0, ln(x), (pow(x, power) - 1) / power))) AS fit
    FROM (SELECT *, unnest(range(-2000, 2001)) / 1000 AS power FROM relative) GROUP BY {key}, power
),
powers AS (SELECT {key}, first(power ORDER BY fit DESC, power) AS boxcox_lambda FROM likelihoods GROUP BY ALL),
stabilized AS (
    SELECT *, IF(boxcox_lambda = 0, ln({value}), (pow({value}, boxcox_lambda) - 1) / boxcox_lambda) AS transformed
    FROM {table} JOIN powers USING ({key})
)"""
