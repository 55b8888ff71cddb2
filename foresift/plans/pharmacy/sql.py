"""DuckDB SQL equivalents of the exact (non-approximate) pharmacy queries, written for clarity rather than scale."""

from foresift.functions.products import MEDICINE_KEYWORDS
from foresift.sources.tables import STORES

_DOSE_PATTERN = "'[0-9]+ *(?:мг|мкг|г|мл)'"
_COUNT_PATTERN = "'[0-9]+ *(?:шт|таб|капс|доз|пакетиков)?'"
_QUARTILES = "quantile_cont(price, 0.25) AS q1, median(price) AS median, quantile_cont(price, 0.75) AS q3"


def _strip_digit_separators_sql(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, '([0-9])[ \x{{A0}}\x{{202F}}]([0-9])', '\1\2', 'g')"


def _sort_and_join_sql(list_expr: str) -> str:
    return f"coalesce(array_to_string(list_sort({list_expr}), ' '), '')"


def _ngrams_sql(text_expr: str, gram_length: str) -> str:
    start_positions = f"range(1, greatest(length({text_expr}) + 4 - {gram_length}, 2))"
    return f"list_distinct([substr(' ' || {text_expr} || ' ', i, {gram_length}) FOR i IN {start_positions}])"


def _box_stats_sql(table: str, group_by: str, count_alias: str) -> str:
    return f"""
boxes AS (SELECT {group_by}, count(*) AS {count_alias}, {_QUARTILES} FROM {table} GROUP BY ALL),
fenced AS (
    SELECT *, price BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
    FROM boxes JOIN {table} USING ({group_by})
)
SELECT {group_by}, {count_alias}, q1, median, q3, min(price) FILTER (inside) AS whisker_low,
    max(price) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL"""


def _density_sql(group_by: str) -> str:
    return f"""
grid AS (
    SELECT n::INT AS point_no, low + (high - low) * (n - 1) / 199 AS grid_price
    FROM (SELECT min(price) AS low, max(price) AS high, unnest(range(1, 201)) AS n FROM priced)
),
widths AS (
    SELECT {group_by}, stddev_samp(price) * pow(count(*), -0.2) AS bandwidth
    FROM priced GROUP BY {group_by} HAVING count(DISTINCT price) > 1
),
estimates AS (
    SELECT {group_by}, point_no, grid_price, bandwidth,
        avg(exp(-pow((grid_price - price) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM priced JOIN widths USING ({group_by}), grid GROUP BY ALL
)
SELECT * REPLACE (IF(density < 1e-12, 0, density) AS density) FROM estimates"""


_CATALOG_CTE = f"""
catalog AS (
    SELECT 'offer' AS layout, row_id, pharmacy AS store, pharmacy, product_name, maker,
        TRY_CAST(
            regexp_extract(replace({_strip_digit_separators_sql(_strip_digit_separators_sql("price_text"))}, ',', '.'), '[0-9]+([.][0-9]+)?') AS DOUBLE
        ) AS price
    FROM pharmacy_offers
    UNION ALL
    SELECT 'sheet', row_id, store, pharmacy, product_name, NULL, price
    FROM store_price_sheets UNPIVOT INCLUDE NULLS (price FOR store IN ({", ".join(STORES)}))
),
priced AS (FROM catalog WHERE price IS NOT NULL),
pharmacies AS (SELECT DISTINCT pharmacy FROM catalog)"""

_WORDS_EXPR = f"string_split(regexp_replace(regexp_replace(normalized_name, {_DOSE_PATTERN}, ' ', 'g'), {_COUNT_PATTERN}, ' ', 'g'), ' ')"

_PRODUCT_KEYS_CTE = f"""{_CATALOG_CTE},
normalized AS (
    SELECT DISTINCT product_name,
        trim(regexp_replace(replace(lower(product_name), 'ё', 'е'), '[^а-яa-z0-9]+', ' ', 'g')) AS normalized_name
    FROM catalog WHERE product_name IS NOT NULL
),
parts AS (
    SELECT *,
        {_sort_and_join_sql(f"[w FOR w IN {_WORDS_EXPR} IF length(w) > 1 AND w NOT IN {MEDICINE_KEYWORDS.packaging}]")} AS base_words,
        {_sort_and_join_sql(f"[replace(x, ' ', '') FOR x IN regexp_extract_all(normalized_name, {_DOSE_PATTERN})]")} AS doses,
        {_sort_and_join_sql(f"[replace(x, ' ', '') FOR x IN regexp_extract_all(normalized_name, {_COUNT_PATTERN})]")} AS counts
    FROM normalized
),
named AS (
    SELECT *, IF(normalized_name = '', NULL, trim(base_words || ' | ' || doses || ' | ' || counts)) AS product_key
    FROM parts
),
keyed AS (FROM catalog JOIN named USING (product_name) WHERE product_key IS NOT NULL)"""

_MEDIANS_CTE = f"""{_PRODUCT_KEYS_CTE},
medians AS (
    SELECT product_key, pharmacy, round(median(price), 4) AS price,
        count(*) OVER same AS listing_pharmacies, count(median(price)) OVER same AS priced_pharmacies
    FROM keyed GROUP BY product_key, pharmacy WINDOW same AS (PARTITION BY product_key)
),
shared AS (FROM medians WHERE listing_pharmacies >= 2 AND price IS NOT NULL),
spreads AS (
    SELECT product_key, listing_pharmacies, priced_pharmacies, min(price) AS min_price, max(price) AS max_price,
        max_price - min_price AS spread, 100 * spread / nullif(min_price, 0) AS spread_percent,
        first(pharmacy ORDER BY price, pharmacy) AS cheapest_pharmacy
    FROM shared GROUP BY 1, 2, 3
)"""

_NAME_PAIRS_CTE = f"""{_PRODUCT_KEYS_CTE},
listings AS (
    SELECT row_number() OVER (ORDER BY pharmacy, name) AS id, *, {_ngrams_sql("name", "3")} AS grams,
        regexp_extract(' ' || name, ' (таб|капс|капл|спрей|мазь|крем|гель|раствор|сироп)', 1) AS form
    FROM (SELECT DISTINCT pharmacy, normalized_name AS name, doses, counts, product_key FROM keyed)
),
postings AS (SELECT id, pharmacy, unnest(grams) AS gram FROM listings),
common AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared
    FROM postings a JOIN postings b ON a.gram = b.gram AND a.pharmacy < b.pharmacy GROUP BY ALL
),
pairs AS (
    SELECT a.pharmacy AS pharmacy_a, a.name AS name_a, b.pharmacy AS pharmacy_b, b.name AS name_b,
        a.doses, a.counts, a.form, shared, len(a.grams) + len(b.grams) - shared AS either,
        a.product_key = b.product_key AS same_key,
        a.doses = b.doses AND a.counts = b.counts AND a.form = b.form AS confirmed
    FROM common JOIN listings a ON a.id = id_a JOIN listings b ON b.id = id_b
)"""

CATALOG_UNIFY_SQL = f"WITH {_CATALOG_CTE} FROM catalog"

PRODUCT_KEYS_SQL = f"WITH {_PRODUCT_KEYS_CTE} FROM named"

PHARMACY_PRICE_COMPARISON_SQL = f"WITH {_MEDIANS_CTE} FROM spreads"

WIDEST_PRICE_SPREADS_SQL = f"""
WITH {_MEDIANS_CTE}
SELECT *, (row_number() OVER (ORDER BY spread_percent DESC, product_key))::INT AS place
FROM spreads WHERE spread_percent IS NOT NULL QUALIFY place <= 15
"""

CHEAPEST_PHARMACY_LEADERBOARD_SQL = f"""
WITH {_MEDIANS_CTE}
SELECT pharmacy, count(*) AS priced_products, count(*) FILTER (pharmacy = cheapest_pharmacy) AS times_cheapest,
    avg(price) AS mean_price
FROM shared JOIN spreads USING (product_key) GROUP BY pharmacy
"""

BASKET_COST_SQL = f"""
WITH {_MEDIANS_CTE},
basket AS (
    SELECT *, priced_pharmacies = listing_pharmacies AS comparable
    FROM medians WHERE listing_pharmacies = (SELECT count(*) FROM pharmacies)
)
SELECT pharmacy, count(product_key) AS basket_size, count(price) AS priced_products,
    coalesce(sum(price), 0) AS priced_total, count(*) FILTER (comparable) AS comparable_products,
    coalesce(sum(price) FILTER (comparable), 0) AS comparable_total
FROM pharmacies LEFT JOIN basket USING (pharmacy) GROUP BY pharmacy
"""

PHARMACY_OVERLAP_SQL = f"""
WITH {_PRODUCT_KEYS_CTE},
members AS (
    SELECT 'name' AS basis, pharmacy, normalized_name AS item FROM keyed
    UNION SELECT 'key', pharmacy, product_key FROM keyed
),
holders AS (SELECT basis, item, list(pharmacy) AS owners FROM members GROUP BY ALL)
SELECT basis, a.pharmacy AS pharmacy_a, b.pharmacy AS pharmacy_b,
    count(*) FILTER (list_contains(owners, a.pharmacy)) AS size_a,
    count(*) FILTER (list_contains(owners, b.pharmacy)) AS size_b,
    count(*) FILTER (list_has_all(owners, [a.pharmacy, b.pharmacy])) AS shared_count,
    count(*) FILTER (len(owners) = (SELECT count(*) FROM pharmacies)) AS shared_by_all
FROM pharmacies a JOIN pharmacies b ON a.pharmacy < b.pharmacy
JOIN (VALUES ('name'), ('key')) bases(basis) ON true LEFT JOIN holders USING (basis)
GROUP BY 1, 2, 3
"""

PHARMACY_VENN_REGIONS_SQL = f"""
WITH {_PRODUCT_KEYS_CTE}
SELECT array_to_string(owners, ',') AS pharmacies, len(owners)::INT AS pharmacy_count, count(*) AS product_count
FROM (SELECT list_sort(list(DISTINCT pharmacy)) AS owners FROM keyed GROUP BY product_key) GROUP BY owners
"""

SIMILAR_NAME_PAIRS_SQL = f"""
WITH {_NAME_PAIRS_CTE}
SELECT pharmacy_a, name_a, pharmacy_b, name_b, shared / either AS similarity FROM pairs WHERE 5 * shared >= 4 * either
"""

HYBRID_PRODUCT_MATCH_SQL = f"""
WITH {_NAME_PAIRS_CTE}
SELECT pharmacy_a, name_a, pharmacy_b, name_b, doses, counts, form, shared / either AS similarity, same_key
FROM pairs WHERE confirmed AND 10 * shared >= 7 * either
"""

MATCH_THRESHOLD_SWEEP_SQL = f"""
WITH {_PRODUCT_KEYS_CTE},
positions AS (
    SELECT pharmacy, product_key, first(normalized_name ORDER BY layout = 'offer', row_id) AS name
    FROM keyed GROUP BY ALL
),
grammed AS (SELECT *, {_ngrams_sql("name", "n")} AS grams FROM (SELECT *, unnest(range(1, 6)) AS n FROM positions)),
postings AS (SELECT n, pharmacy, product_key, len(grams) AS size, unnest(grams) AS gram FROM grammed),
pairs AS (
    SELECT a.n, a.product_key = b.product_key AS is_true, 100 * count(*) // (a.size + b.size - count(*)) AS reached
    FROM postings a JOIN postings b ON a.n = b.n AND a.gram = b.gram AND a.pharmacy < b.pharmacy
    GROUP BY a.n, a.pharmacy, a.product_key, a.size, b.pharmacy, b.product_key, b.size
),
levels AS (SELECT n, is_true, reached, count(*) AS found FROM pairs GROUP BY ALL),
counted AS (
    SELECT n::INT AS gram_length, t::INT AS threshold_percent,
        coalesce(sum(found) FILTER (reached >= t AND is_true), 0)::BIGINT AS true_positives,
        coalesce(sum(found) FILTER (reached >= t AND NOT is_true), 0)::BIGINT AS false_positives,
        (SELECT count(*) FROM positions a JOIN positions b USING (product_key) WHERE a.pharmacy < b.pharmacy)
            - true_positives AS false_negatives
    FROM (SELECT n, unnest(range(10, 100, 5)) AS t FROM range(1, 6) lengths(n)) LEFT JOIN levels USING (n)
    GROUP BY n, t
),
scored AS (
    SELECT *, true_positives / greatest(true_positives + false_positives, 1) AS match_precision,
        true_positives / greatest(true_positives + false_negatives, 1) AS match_recall,
        2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1
    FROM counted
),
placed AS (
    SELECT *, row_number() OVER (
        ORDER BY f1 DESC, match_precision DESC, match_recall DESC, gram_length, threshold_percent
    ) AS place
    FROM scored
)
SELECT * EXCLUDE (place), place = min(place) OVER (PARTITION BY gram_length) AS best_for_length,
    place = 1 AS best_overall
FROM placed
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {_CATALOG_CTE},
overall AS (
    SELECT IF(min(price) = max(price), 0.5, 0) AS pad, min(price) - pad AS low, max(price) + pad AS high,
        avg(price) AS overall_mean, median(price) AS overall_median
    FROM priced
),
bins AS (
    SELECT n::INT AS bin_no, low + (high - low) * (n - 1) / 35 AS bin_low, low + (high - low) * n / 35 AS bin_high,
        overall_mean, overall_median
    FROM (SELECT *, unnest(range(1, 36)) AS n FROM overall)
)
SELECT pharmacy, bin_no, bin_low, bin_high,
    count(*) FILTER (price >= bin_low AND (price < bin_high OR bin_no = 35)) AS price_count,
    overall_mean, overall_median
FROM priced, bins GROUP BY ALL
"""

STORE_PRICE_BOX_STATS_SQL = f"""
WITH {_CATALOG_CTE},
both_levels AS (SELECT pharmacy, unnest([store, '*']) AS store, price FROM priced),
{_box_stats_sql("both_levels", "pharmacy, store", "price_count")}
"""

SHARED_PRICE_BOX_STATS_SQL = (
    f"WITH {_MEDIANS_CTE}, {_box_stats_sql('shared', 'pharmacy', 'priced_products')}"
)

PRICE_SPREAD_HISTOGRAM_SQL = f"""
WITH {_MEDIANS_CTE},
measured AS (SELECT spread_percent AS x FROM spreads WHERE x IS NOT NULL),
ends AS (SELECT IF(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, max(x) + pad AS high FROM measured),
bins AS (
    SELECT n::INT AS bin_no, low + (high - low) * (n - 1) / 25 AS bin_low, low + (high - low) * n / 25 AS bin_high
    FROM (SELECT *, unnest(range(1, 26)) AS n FROM ends)
)
SELECT bin_no, bin_low, bin_high, count(*) FILTER (x >= bin_low AND (x < bin_high OR bin_no = 25)) AS product_count
FROM measured, bins GROUP BY ALL
"""

COMMON_PRODUCT_OFFERS_SQL = f"""
WITH {_PRODUCT_KEYS_CTE}
SELECT product_key, pharmacy, layout, row_id, product_name, store, price FROM keyed
QUALIFY count(DISTINCT pharmacy) OVER (PARTITION BY product_key) = (SELECT count(*) FROM pharmacies)
"""

TOP_MAKER_PRICES_SQL = f"""
WITH {_CATALOG_CTE}
SELECT maker, (row_number() OVER (ORDER BY count(*) DESC, maker))::INT AS place, count(*) AS offer_count,
    min(price) AS min_price, {_QUARTILES}, max(price) AS max_price
FROM priced WHERE maker IS NOT NULL GROUP BY maker QUALIFY place <= 15
"""

PRICE_DENSITY_SQL = f"WITH {_CATALOG_CTE}, {_density_sql('pharmacy')}"

STORE_PRICE_DENSITY_SQL = f"WITH {_CATALOG_CTE}, {_density_sql('pharmacy, store')}"

SMOOTHED_PRICE_CURVE_SQL = f"""
WITH {_CATALOG_CTE},
placed AS (
    SELECT pharmacy, row_number() OVER (PARTITION BY pharmacy ORDER BY price) AS place, price
    FROM (SELECT unnest([pharmacy, '*']) AS pharmacy, price FROM priced)
)
SELECT *,
    avg(price) OVER (PARTITION BY pharmacy ORDER BY place ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smoothed_price
FROM placed
"""

ASSORTMENT_SHARE_SQL = f"""
WITH {_CATALOG_CTE}
SELECT pharmacy, store, count(DISTINCT product_name) AS name_count,
    name_count / nullif(sum(name_count) OVER (PARTITION BY store = '*'), 0) AS name_share
FROM (SELECT pharmacy, unnest([store, '*']) AS store, product_name FROM catalog) GROUP BY pharmacy, store
"""
