"""DuckDB reference SQL for the exact lead queries, written for readability rather than scale."""

from foresift.sources.tables import (
    COUNTER_DAYS,
    COUNTER_FAMILIES,
    LEAD_CATEGORIES,
    LEAD_NUMBERS,
)

_HISTORY_CTE = """
history AS (
    SELECT e.* EXCLUDE (item_price_log), e.item_price_log AS event_price, l.item_price_log AS assignment_price,
        e.event_ts::DATE AS event_day, epoch_us(l.assignment_ts) - epoch_us(e.event_ts) AS age_us,
        age_us / 86400e6 AS age_days
    FROM lead_events e JOIN leads l ON e.lead_id = l.lead_id AND e.event_ts < l.assignment_ts
)"""


def _feature_cross_sql(left: str, right: str) -> str:
    return f"coalesce({left}, 'nan') || '__' || coalesce({right}, 'nan')"


def _daily_row_number_sql(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY assignment_date ORDER BY {order_by} NULLS LAST, lead_id)"


def _daily_rank_sql(column: str) -> str:
    daily_count = f"count({column}) OVER (PARTITION BY assignment_date)"
    return f"CASE WHEN {column} IS NOT NULL THEN {_daily_row_number_sql(column)} / {daily_count} END"


LEAKAGE_AUDIT_SQL = """
SELECT count(*) AS total_events, count(*) FILTER (event_ts < assignment_ts) AS used_events,
    count(*) FILTER (event_ts >= assignment_ts) AS future_events,
    count(l.lead_id) FILTER (event_ts IS NULL) AS undated_events,
    count(*) FILTER (l.lead_id IS NULL) AS unmatched_events
FROM lead_events e LEFT JOIN leads l ON e.lead_id = l.lead_id
"""

LEAD_HISTORY_SQL = f"""
WITH {_HISTORY_CTE}
SELECT lead_id, event_id, event_ts, event_type, event_price, assignment_price, event_day, age_days FROM history
"""

LEAD_HISTORY_STATS_SQL = f"""
WITH {_HISTORY_CTE}
SELECT lead_id, count(event_id) AS event_count, count(DISTINCT event_type) AS type_count,
    count(DISTINCT event_day) AS active_days, count(DISTINCT src_slot) AS source_count,
    count(DISTINCT ctx_seq) AS context_count,
    min(age_days) AS age_min, avg(age_days) AS age_mean, max(age_days) AS age_max, age_max - age_min AS span_days,
    avg(event_price) AS price_mean, stddev_samp(event_price) AS price_std,
    min(event_price) AS price_min, max(event_price) AS price_max,
    avg(src_slot) AS source_mean, stddev_samp(src_slot) AS source_std,
    min(src_slot) AS source_min, max(src_slot) AS source_max
FROM leads LEFT JOIN history USING (lead_id) GROUP BY lead_id
"""

_WINDOW_HOURS = {
    "6h": 6,
    "12h": 12,
    **{f"{days}d": 24 * days for days in (1, 2, 3, 5, 7, 10, 14, 21, 30, 60, 90)},
}

LEAD_LOOKBACK_COUNTS_SQL = f"""
WITH {_HISTORY_CTE},
tagged AS (
    SELECT lead_id, 'all' AS dimension, 'all' AS category, age_us FROM leads LEFT JOIN history USING (lead_id)
    UNION ALL SELECT lead_id, 'type', event_type, age_us FROM history
    UNION ALL SELECT lead_id, 'context', ctx_seq, age_us FROM history
)
SELECT lead_id, dimension, category,
    {", ".join(f"count(*) FILTER (age_us <= {h * 3_600_000_000}) AS count_{name}" for name, h in _WINDOW_HOURS.items())}
FROM tagged WHERE category IS NOT NULL GROUP BY ALL
"""

LEAD_CATEGORY_RECENCY_SQL = f"""
WITH {_HISTORY_CTE},
tagged AS (
    SELECT lead_id, 'type' AS dimension, event_type AS category, age_days FROM history
    UNION ALL SELECT lead_id, 'context', ctx_seq, age_days FROM history
    UNION ALL SELECT lead_id, 'source', src_slot::BIGINT::VARCHAR, age_days FROM history
    UNION ALL SELECT lead_id, 'context_type', {_feature_cross_sql("ctx_seq", "event_type")}, age_days FROM history
)
SELECT lead_id, dimension, category, count(*) AS event_count,
    min(age_days) AS min_age_days, avg(age_days) AS mean_age_days
FROM tagged WHERE category IS NOT NULL GROUP BY ALL
"""

LEAD_ACTIVITY_PATTERN_SQL = f"""
WITH {_HISTORY_CTE},
steps AS (
    SELECT *, (lag(age_us) OVER (PARTITION BY lead_id ORDER BY event_ts) - age_us) / 3600e6 AS gap,
        count(*) OVER (PARTITION BY lead_id, event_day) AS day_events
    FROM history
),
patterns AS (
    SELECT lead_id, avg(gap) AS gap_mean_hours, stddev_samp(gap) AS gap_std_hours,
        min(gap) AS gap_min_hours, max(gap) AS gap_max_hours, max(day_events) AS peak_day_events,
        entropy(event_type) * ln(2) AS type_entropy, entropy(ctx_seq) * ln(2) AS context_entropy,
        entropy(src_slot) * ln(2) AS source_entropy
    FROM steps GROUP BY lead_id
)
SELECT lead_id, patterns.* EXCLUDE (lead_id) FROM leads LEFT JOIN patterns USING (lead_id)
"""

LEAD_LAST_EVENTS_SQL = f"""
WITH {_HISTORY_CTE},
lists AS (
    SELECT lead_id, list(event_type ORDER BY event_ts, event_id) AS raw_types,
        list(coalesce(event_type, 'nan') ORDER BY event_ts, event_id) AS kinds,
        list(coalesce(ctx_seq, 'nan') ORDER BY event_ts, event_id) AS contexts,
        list(event_price ORDER BY event_ts, event_id) AS prices, list(src_slot ORDER BY event_ts, event_id) AS sources
    FROM history GROUP BY lead_id
)
SELECT lead_id, raw_types[-1] AS last_type, prices[-1] AS last_price, sources[-1] AS last_source,
    kinds[-1] || '__' || contexts[-1] AS last1, kinds[-2] || '__' || contexts[-2] AS last2,
    kinds[-3] || '__' || contexts[-3] AS last3,
    kinds[-2] || '__' || kinds[-1] AS type_transition, contexts[-2] || '__' || contexts[-1] AS context_transition,
    prices[-1] - prices[1] AS price_change, prices[-1] - item_price_log AS price_vs_assignment
FROM leads LEFT JOIN lists USING (lead_id)
"""

LEAD_FEATURE_TABLE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT lead_id, minute(assignment_ts)::INT AS assignment_minute,
    round(sin(2 * pi() * hour(assignment_ts) / 24), 9) AS hour_sin,
    round(cos(2 * pi() * hour(assignment_ts) / 24), 9) AS hour_cos,
    count(event_id) AS event_count, count(*) FILTER (event_type = 'search' AND age_days <= 7) AS searches_7d,
    count(*) FILTER (age_days > 7 AND age_days <= 14) AS events_7_14d,
    count(*) FILTER (age_days <= 7) / (count(*) FILTER (age_days <= 30) + 1) AS events_ratio_7_30,
    count(*) FILTER (ctx_seq = 'c03') AS c03_count, min(age_days) FILTER (ctx_seq = 'c03') AS c03_min_age_days,
    (last(event_type ORDER BY event_ts, event_id) IS NOT DISTINCT FROM 'favorite')::INT AS last_is_favorite
FROM leads LEFT JOIN history USING (lead_id) GROUP BY lead_id, assignment_ts
"""

LEAD_COUNTER_TRENDS_SQL = " UNION ALL ".join(f"""
    SELECT lead_id, '{x}' AS family, {x}_3d - {x}_1d AS increment_1_3, {x}_7d - {x}_3d AS increment_3_7,
        {x}_14d - {x}_7d AS increment_7_14, {x}_30d - {x}_14d AS increment_14_30, {x}_90d - {x}_30d AS increment_30_90,
        {x}_1d / nullif({x}_7d + 1, 0) AS ratio_1_7, {x}_7d / nullif({x}_30d + 1, 0) AS ratio_7_30
    FROM leads""" for x in COUNTER_FAMILIES)

LEAD_FUNNEL_RATES_SQL = " UNION ALL ".join(f"""
    SELECT lead_id, {days} AS window_days,
        item_favorites_{days}d / nullif(item_views_{days}d + 1, 0) AS favorites_per_view,
        user_contacts_{days}d / nullif(item_views_{days}d + 1, 0) AS contacts_per_view,
        chat_opens_{days}d / nullif(item_views_{days}d + 1, 0) AS chats_per_view,
        call_clicks_{days}d / nullif(item_views_{days}d + 1, 0) AS calls_per_view,
        leadgen_prev_answered_{days}d / nullif(leadgen_prev_assigned_{days}d + 1, 0) AS answered_rate,
        leadgen_prev_positive_{days}d / nullif(leadgen_prev_assigned_{days}d + 1, 0) AS positive_rate
    FROM leads""" for days in COUNTER_DAYS)

LEAD_ROUNDED_COUNTERS_SQL = """
SELECT lead_id, round_even(seller_page_views_7d, 0) AS rounded_7d, round_even(seller_page_views_14d, 0) AS rounded_14d,
    round_even(seller_page_views_30d, 0) AS rounded_30d,
    seller_page_views_7d - rounded_7d AS residual_7d, seller_page_views_14d - rounded_14d AS residual_14d,
    seller_page_views_30d - rounded_30d AS residual_30d,
    abs(residual_7d) AS abs_residual_7d, abs(residual_14d) AS abs_residual_14d, abs(residual_30d) AS abs_residual_30d,
    rounded_14d - rounded_7d AS increment_7_14, rounded_30d - rounded_14d AS increment_14_30,
    seller_page_views_90d - rounded_30d AS increment_30_90
FROM leads
"""

LEAD_TREE_MATRIX_SQL = f"""
WITH cells AS (FROM leads UNPIVOT INCLUDE NULLS (cell FOR feature IN ({", ".join(LEAD_NUMBERS)}))),
medians AS (SELECT feature, median(cell) FILTER (target IS NOT NULL) AS middle FROM cells GROUP BY feature)
SELECT lead_id, feature, coalesce(cell, middle, 0) AS feature_value
FROM cells JOIN medians USING (feature) WHERE feature_value != 0
UNION ALL
SELECT lead_id, coalesce(source || '=' || cell, source || '_missing'), 1
FROM leads UNPIVOT INCLUDE NULLS (cell FOR source IN ({", ".join(LEAD_CATEGORIES)}))
"""

DAILY_RANK_BLEND_SQL = f"""
SELECT *, 0.2 * contacts_rank + 0.3 * calls_rank + 0.2 * favorites_rank + 0.3 * views_rank AS blend
FROM (
    SELECT lead_id, assignment_date, {_daily_rank_sql("user_contacts_30d")} AS contacts_rank,
        {_daily_rank_sql("call_clicks_30d")} AS calls_rank, {_daily_rank_sql("item_favorites_30d")} AS favorites_rank,
        {_daily_rank_sql("item_views_30d")} AS views_rank
    FROM leads
)
"""

# Scores use fixed-point integer arithmetic with a scale factor of 100,000,000 times the daily lead count.
LEAD_RULE_RERANK_SQL = f"""
WITH {_HISTORY_CTE},
flags AS (
    SELECT lead_id, assignment_date, coalesce(user_contacts_30d, 0) AS contacts,
        count(*) FILTER (event_type = 'chat_open' AND ctx_seq IN ('c05', 'c07')) > 0 AS chatted,
        count(*) FILTER (event_type = 'call_click' AND ctx_seq IN ('c05', 'c07')) > 0 AS phoned,
        count(*) FILTER (
            ctx_seq = 'c03' OR event_type IN ('item_view', 'search', 'favorite') AND ctx_seq IN ('c05', 'c07')
        ) > 0 AS promoted,
        count(*) FILTER (src_slot IN (24, 25)) > 0 AS demoted
    FROM leads LEFT JOIN history USING (lead_id) GROUP BY 1, 2, 3
),
placed AS (SELECT *, {_daily_row_number_sql("contacts")} AS k, count(*) OVER (PARTITION BY assignment_date) AS n FROM flags),
ruled AS (
    SELECT *, (100 * k - n * (3 * chatted::INT + 2 * phoned::INT)) * 1000000 AS penalized,
        IF(promoted, 200000000 * n + penalized // 1000, penalized) AS raised,
        IF(demoted, -100000000 * n + raised // 1000, raised) AS adjusted
    FROM placed
)
SELECT lead_id, assignment_date, IF(demoted, 'demoted', IF(promoted, 'promoted', 'plain')) AS tier,
    k / n AS base_score, adjusted / (100000000 * n) AS adjusted_score, {_daily_row_number_sql("adjusted")} / n AS score
FROM ruled
"""

DAILY_AVERAGE_PRECISION_SQL = f"""
WITH {_HISTORY_CTE},
scored AS (
    SELECT lead_id, assignment_date, target, count(*) FILTER (age_days <= 7) AS score
    FROM leads LEFT JOIN history USING (lead_id) WHERE target IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, avg(target) OVER (PARTITION BY assignment_date ORDER BY score DESC) AS hit_share FROM scored),
by_day AS (
    SELECT assignment_date, count(*) AS lead_count, count(*) FILTER (target = 1) AS positives,
        coalesce(avg(hit_share) FILTER (target = 1), 0) AS average_precision
    FROM shares GROUP BY ALL
)
SELECT *, avg(average_precision) OVER () AS mean_daily_ap FROM by_day
"""

LEAD_THRESHOLD_CURVES_SQL = """
WITH scored AS (
    SELECT score_name, threshold, target,
        rank() OVER (PARTITION BY score_name ORDER BY threshold)
            + (count(*) OVER (PARTITION BY score_name, threshold) - 1) / 2 AS mid_rank,
        (sum(target) OVER above)::BIGINT AS tp, (sum(1 - target) OVER above)::BIGINT AS fp
    FROM leads UNPIVOT (threshold FOR score_name IN (seller_page_views_30d, user_contacts_30d))
    WHERE target IS NOT NULL
    WINDOW above AS (PARTITION BY score_name ORDER BY threshold DESC)
),
totals AS (
    SELECT score_name, sum(target) AS p, sum(1 - target) AS n,
        (sum(target * mid_rank) - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_auc
    FROM scored GROUP BY score_name
)
SELECT DISTINCT score_name, threshold, tp AS true_positives, fp AS false_positives,
    tp / greatest(p, 1) AS true_positive_rate, fp / greatest(n, 1) AS false_positive_rate,
    tp / (tp + fp) AS precision_rate, 2 * tp / (tp + fp + p) AS f1, roc_auc
FROM scored JOIN totals USING (score_name)
"""
