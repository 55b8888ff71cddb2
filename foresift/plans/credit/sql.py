"""DuckDB reference SQL for the exact credit queries, written for readability rather than scale."""

from foresift.sources.tables import CREDIT_ACCOUNTS, CREDIT_PROFILES

_COLUMNS = {**CREDIT_ACCOUNTS.columns, **CREDIT_PROFILES.columns}
_NUMERIC_COLUMNS = [
    name for name, dtype in _COLUMNS.items() if dtype in ("int", "double")
]
_APPLICANTS_JOIN = "credit_accounts JOIN credit_profiles USING (prospect_id)"

_OUTCOMES_CTE = """
outcomes AS (
    SELECT approved_flag AS actual,
        CASE WHEN credit_score >= 720 THEN 'P1' WHEN credit_score >= 660 THEN 'P2'
            WHEN credit_score >= 600 THEN 'P3' ELSE 'P4' END AS predicted
    FROM credit_profiles WHERE approved_flag IS NOT NULL AND credit_score IS NOT NULL
),
classes AS (SELECT actual AS class_name FROM outcomes UNION SELECT predicted FROM outcomes)"""

CREDIT_CLASS_BALANCE_SQL = f"""
SELECT approved_flag, (row_number() OVER (ORDER BY approved_flag) - 1)::INT AS class_code,
    count(*) AS applicant_count, count(*) / sum(count(*)) OVER () AS class_share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight
FROM {_APPLICANTS_JOIN} WHERE approved_flag IS NOT NULL GROUP BY approved_flag
"""

CREDIT_CORRELATION_PRUNING_SQL = f"""
WITH cells AS (
    SELECT prospect_id, name, list_position({_NUMERIC_COLUMNS}, name) AS place, cell::DOUBLE AS cell
    FROM (FROM {_APPLICANTS_JOIN}) UNPIVOT INCLUDE NULLS (cell FOR name IN ({", ".join(_NUMERIC_COLUMNS)}))
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(a.cell + b.cell) AS pair_rows,
        nullif(corr(a.cell, b.cell), 'nan') AS correlation
    FROM cells a JOIN cells b ON a.prospect_id = b.prospect_id AND a.place < b.place GROUP BY ALL
)
SELECT *, coalesce(max(abs(correlation)) OVER (PARTITION BY column_b) >= 1 - 1e-9, false) AS b_dropped FROM pairs
"""

CREDIT_PREPROCESSING_SQL = f"""
WITH applicants AS (
    SELECT *, IF(row_number() OVER (PARTITION BY approved_flag ORDER BY prospect_id) % 5 = 0, 'test', 'train') AS subset
    FROM {_APPLICANTS_JOIN} WHERE approved_flag IS NOT NULL
),
numbers AS (
    SELECT prospect_id, feature, subset, cell::DOUBLE AS cell
    FROM applicants UNPIVOT INCLUDE NULLS (cell FOR feature IN ({", ".join(_NUMERIC_COLUMNS)})) WHERE feature != 'credit_score'
),
medians AS (SELECT feature, median(cell) AS middle FROM numbers WHERE subset = 'train' GROUP BY feature),
filled AS (SELECT *, coalesce(cell, middle) AS x FROM numbers JOIN medians USING (feature) WHERE middle IS NOT NULL),
moments AS (SELECT feature, avg(x) AS mean, stddev_pop(x) AS std FROM filled WHERE subset = 'train' GROUP BY feature),
texts AS (FROM applicants UNPIVOT INCLUDE NULLS (cell FOR source IN (education, employment, housing, last_product))),
seen AS (SELECT source, cell, count(*) AS n FROM texts WHERE subset = 'train' AND cell IS NOT NULL GROUP BY ALL),
modes AS (SELECT source, first(cell ORDER BY n DESC, cell) AS commonest FROM seen GROUP BY source)
SELECT prospect_id, feature, subset, IF(std = 0, 0, (x - mean) / std) AS feature_value
FROM filled JOIN moments USING (feature)
UNION ALL
SELECT prospect_id, seen.source || '=' || seen.cell, subset, 1
FROM texts JOIN modes USING (source)
JOIN seen ON seen.source = texts.source AND seen.cell = coalesce(texts.cell, commonest)
"""

CREDIT_CONFUSION_MATRIX_SQL = f"""
WITH {_OUTCOMES_CTE},
cells AS (
    SELECT a.class_name AS actual, p.class_name AS predicted,
        (SELECT count(*) FROM outcomes o WHERE o.actual = a.class_name AND o.predicted = p.class_name)
            AS applicant_count
    FROM classes a, classes p
)
SELECT *, applicant_count / greatest(sum(applicant_count) OVER (PARTITION BY actual), 1) AS row_share FROM cells
"""

CREDIT_CLASSIFICATION_REPORT_SQL = f"""
WITH {_OUTCOMES_CTE},
per_class AS (
    SELECT class_name, count(*) FILTER (actual = class_name) AS support,
        coalesce(avg((actual = predicted)::INT) FILTER (predicted = class_name), 0) AS precision_rate,
        coalesce(avg((actual = predicted)::INT) FILTER (actual = class_name), 0) AS recall_rate,
        coalesce(2 * precision_rate * recall_rate / nullif(precision_rate + recall_rate, 0), 0) AS f1
    FROM classes, outcomes GROUP BY class_name
),
report AS (
    SELECT 'class' AS kind, * FROM per_class
    UNION ALL
    SELECT 'average', 'macro', sum(support)::BIGINT, avg(precision_rate), avg(recall_rate), avg(f1) FROM per_class
    UNION ALL
    SELECT 'average', 'weighted', sum(support)::BIGINT, weighted_avg(precision_rate, support),
        weighted_avg(recall_rate, support), weighted_avg(f1, support)
    FROM per_class
)
SELECT *, (SELECT avg((actual = predicted)::INT) FROM outcomes) AS accuracy FROM report
"""
