"""DuckDB reference SQL for the corpus queries with exact expected results, used by the tests to verify them."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""

QUALITY_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), normal_lines AS (
    SELECT doc_id, source, md5(body) AS content,
           trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g'), ' ')
               AS normal
    FROM (SELECT doc_id, source, body, unnest(lines) AS line FROM docs)
), boilerplate AS (
    SELECT doc_id, sum(len(string_split(normal, ' '))) AS n_removed_words, count(*) AS n_removed_lines
    FROM (
        FROM normal_lines
        QUALIFY count(DISTINCT content) OVER (PARTITION BY source, normal)
            > greatest(4, 0.005 * count(DISTINCT content) OVER (PARTITION BY source))
    )
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words, coalesce(n_removed_lines, 0) AS n_removed_lines
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN boilerplate USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_removed_words <= n_words AS kept,
       2 * n_removed_words > n_words AS depleted, n_removed_words, n_removed_lines
FROM measures
"""
