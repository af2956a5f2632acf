"""DuckDB SQL equivalents of the vocabulary reports."""

from shelfrank.plans.steps_sql import (
    BASE_CTES,
    buckets,
    chi_square_sql,
    idf,
    lowercase_sql,
    normalize_sql,
    tokenize_sql,
    words,
)

WORD_FREQUENCIES = f"""{BASE_CTES}
SELECT word, count(*) AS df, sum(n)::BIGINT AS n_occurrences, {idf("judgments", "count(*)")} AS idf
FROM bags GROUP BY word
"""

WORD_WEIGHTS = f"""{BASE_CTES}
SELECT *, coalesce(tfidf / nullif(sqrt(sum(tfidf * tfidf) OVER (PARTITION BY id)), 0), 0) AS unit_weight
FROM (SELECT id, word, n AS tf, n * {idf("judgments", "count(*) OVER (PARTITION BY word)")} AS tfidf FROM bags)
"""

TOP_PRODUCT_WORDS = f"""{BASE_CTES}
SELECT product_uid, row_number() OVER (PARTITION BY product_uid ORDER BY round(n * idf, 9) DESC, word)::INT AS rank_no,
       word, n AS tf, n * idf AS tfidf
FROM product_words JOIN product_idf USING (word) QUALIFY rank_no <= 5
"""

WORD_CHI_SQUARE = f"""{BASE_CTES}
SELECT feature AS word, df, statistic, dof
FROM {chi_square_sql("(SELECT id, word AS feature, n AS value FROM bags)", "train")}
"""

WORDS_OF_SELECTED_FEATURES = f"""{BASE_CTES}
SELECT word, bucket, rank_no, count(*) AS df, sum(n) / sum(sum(n)) OVER (PARTITION BY bucket) AS bucket_share,
       avg(grade) AS mean_grade
FROM bags JOIN train USING (id) JOIN {buckets("bags", 20_000)} USING (word) JOIN selected USING (bucket)
GROUP BY word, bucket, rank_no
"""

HASH_COLLISIONS = f"""{BASE_CTES},
spaces AS (
    SELECT 'search' AS feature_space, bucket, word, n FROM search_words JOIN {buckets("search_words", 144)} USING (word)
    UNION ALL
    SELECT 'description', bucket, word, n FROM description_words JOIN {buckets("description_words", 1_000)} USING (word)
    UNION ALL
    SELECT 'bag', bucket, word, n FROM bags JOIN {buckets("bags", 20_000)} USING (word))
SELECT feature_space, bucket, count(*) AS n_words, sum(n)::BIGINT AS n_occurrences,
       first(word ORDER BY n DESC, word) AS top_word, max(n)::BIGINT AS top_occurrences
FROM (SELECT feature_space, bucket, word, sum(n) AS n FROM spaces GROUP BY ALL) GROUP BY feature_space, bucket
"""

CHANGED_TOKENS = f"""{BASE_CTES},
texts AS (
    SELECT source, text FROM catalog_texts
    UNION ALL SELECT 'title', product_title FROM judgments
    UNION ALL SELECT 'search', search_term FROM judgments)
SELECT source, token, count(*) FILTER (NOT rewritten) AS n_before, count(*) FILTER (rewritten) AS n_after
FROM (SELECT source, unnest({tokenize_sql(lowercase_sql("text"))}) AS token, false AS rewritten FROM texts
      UNION ALL
      SELECT source, unnest({tokenize_sql(normalize_sql("text"))}), true FROM texts)
GROUP BY source, token HAVING n_before <> n_after
"""

TYPO_SUGGESTIONS = f"""{BASE_CTES},
known AS (SELECT word, count(*) AS n_products FROM product_words GROUP BY word),
unknown AS (
    SELECT word AS typo, count(DISTINCT id) AS n_judgments
    FROM (SELECT id, unnest({words(normalize_sql("search_term"))}) AS word FROM judgments, stop_list)
    ANTI JOIN known USING (word) GROUP BY word)
SELECT typo, n_judgments, word AS correction, n_products
FROM (FROM unknown WHERE typo SIMILAR TO '[a-z]{{4,30}}')
JOIN (FROM known WHERE word SIMILAR TO '[a-z]{{4,30}}') ON levenshtein(typo, word) = 1
QUALIFY row_number() OVER (PARTITION BY typo ORDER BY n_products DESC, word) = 1
"""
