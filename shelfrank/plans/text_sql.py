"""DuckDB reference queries for the text cleaning jobs."""

from shelfrank.plans.steps_sql import (
    PAIR_TEXT,
    BASE_CTES,
    lowercase_sql,
    normalize_sql,
    tokenize_sql,
    words,
)

STOP_WORDS = f"{BASE_CTES} FROM stop_table"

NORMALIZED_DESCRIPTIONS = f"""
SELECT product_uid, {normalize_sql("product_description")} AS normalized FROM product_descriptions
"""

DESCRIPTION_WORDS = f"""{BASE_CTES}
SELECT product_uid, {words(normalize_sql("product_description"))} AS words
FROM product_descriptions, stop_list WHERE product_uid IS NOT NULL
"""

JUDGMENT_WORDS = f"{BASE_CTES} SELECT id, product_uid, {words(normalize_sql(PAIR_TEXT))} AS words FROM judgments, stop_list"

ATTRIBUTE_WORD_COUNTS = f"""{BASE_CTES}
SELECT product_uid, word, count(*) AS n FROM catalog_words WHERE source = 'attribute' GROUP BY ALL
"""

SEARCH_TOKENS = f"SELECT id, product_uid, search_term, {tokenize_sql(lowercase_sql('search_term'))} AS tokens FROM judgments"

GRADES_AND_SPLIT = f"{BASE_CTES} SELECT id, grade, relevant, split FROM graded"

WORD_BAGS = f"""{BASE_CTES}
SELECT id, product_uid, coalesce(words, []) AS words, coalesce(ns, []) AS counts,
       coalesce(list_sum(ns), 0)::BIGINT AS n_words
FROM judgments
LEFT JOIN (SELECT id, list(word ORDER BY word) AS words, list(n ORDER BY word) AS ns FROM bags GROUP BY id) USING (id)
"""

CATALOG_COVERAGE = f"""{BASE_CTES}
SELECT coalesce(product_uid IN (SELECT product_uid FROM product_attributes), false) AS has_attributes,
       coalesce(product_uid IN (SELECT product_uid FROM product_descriptions), false) AS has_description,
       count(*) AS n_judgments, count(DISTINCT product_uid) AS n_products,
       count(*) - count(grade) AS n_ungraded, count(*) - count(n_words) AS n_empty_bags,
       sum(coalesce(n_words, 0))::BIGINT AS total_words, max(coalesce(n_words, 0))::BIGINT AS max_words
FROM graded LEFT JOIN (SELECT id, sum(n) AS n_words FROM bags GROUP BY id) USING (id)
GROUP BY has_attributes, has_description
"""
