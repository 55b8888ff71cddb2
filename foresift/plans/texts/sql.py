"""DuckDB SQL for the exact text queries, written for readability rather than scale."""


def _tokenize_sql(text_expr: str) -> str:
    return rf"unnest(regexp_extract_all(lower({text_expr}), '[\pL\pN_]{{2,}}'))"


_RECIPE_TERMS_CTE = f"""
postings AS (
    SELECT DISTINCT recipe_id, {_tokenize_sql("replace(item, ' ', '_')")} AS term
    FROM (SELECT recipe_id, unnest(ingredients) AS item FROM recipes)
),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS recipe_count
    FROM postings GROUP BY term
)"""

RECIPE_TERM_MATRIX_SQL = (
    f"WITH {_RECIPE_TERMS_CTE} FROM postings JOIN vocabulary USING (term)"
)

RECIPE_CORPUS_STATS_SQL = f"""
WITH {_RECIPE_TERMS_CTE},
corpus AS (
    SELECT count(*) AS total_recipes, count(DISTINCT cuisine) AS cuisine_count,
        (SELECT count(*) FROM vocabulary) AS vocabulary_size, avg(coalesce(len(ingredients), 0)) AS mean_ingredients
    FROM recipes
)
SELECT term, (row_number() OVER (ORDER BY recipe_count DESC, term))::INT AS place, recipe_count, corpus.*,
    (SELECT count(*) FROM postings) / (total_recipes * vocabulary_size) AS matrix_density
FROM vocabulary, corpus QUALIFY place <= 20
"""

CONTEXT_RETRIEVAL_SQL = f"""
WITH
in_documents AS (SELECT *, count(*) AS n FROM (SELECT doc_id, {_tokenize_sql("text")} AS term FROM documents) GROUP BY ALL),
in_questions AS (SELECT *, count(*) AS n FROM (SELECT item_id, {_tokenize_sql("text")} AS term FROM benchmark) GROUP BY ALL),
rarity AS (
    SELECT term, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf FROM in_documents GROUP BY term
),
d AS (
    SELECT doc_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
    FROM in_documents JOIN rarity USING (term)
),
q AS (
    SELECT item_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY item_id)) AS weight
    FROM in_questions JOIN rarity USING (term)
),
cosines AS (SELECT item_id, doc_id, sum(q.weight * d.weight) AS similarity FROM q JOIN d USING (term) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, doc_id))::INT AS place,
    doc_id, similarity
FROM cosines QUALIFY place <= 3
"""

QUESTION_CONTEXTS_SQL = f"""
SELECT item_id, string_agg(text, chr(10) || chr(10) ORDER BY place) AS context
FROM ({CONTEXT_RETRIEVAL_SQL}) JOIN documents USING (doc_id) GROUP BY item_id
"""
