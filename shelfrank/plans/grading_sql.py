"""DuckDB reference queries for the baseline and naive Bayes jobs."""

from shelfrank.plans.steps_sql import BASE_CTES, naive_bayes_predictions_sql

BASELINE_ERRORS = f"""{BASE_CTES},
predicted AS (
    SELECT grade, unnest(['global_mean', 'search_mean', 'product_mean']) AS baseline,
           unnest([NULL, by_search, by_product]) AS own_mean
    FROM test
    LEFT JOIN (SELECT search_term, avg(grade) AS by_search FROM train GROUP BY ALL) USING (search_term)
    LEFT JOIN (SELECT product_uid, avg(grade) AS by_product FROM train GROUP BY ALL) USING (product_uid))
SELECT baseline, count(grade) AS n_test,
       count(grade) FILTER (own_mean IS NULL AND baseline <> 'global_mean') AS n_fallback,
       avg((grade - coalesce(own_mean, (SELECT avg(grade) FROM train))) ** 2) AS test_mse
FROM (VALUES ('global_mean'), ('search_mean'), ('product_mean')) names(baseline) LEFT JOIN predicted USING (baseline)
GROUP BY baseline
"""

GRADE_NOISE = f"""{BASE_CTES}
SELECT count(*) AS n_regraded, count(*) FILTER (n_flags > 1) AS n_disputed, sum(squares) / sum(n - 1) AS noise_mse
FROM (SELECT count(*) AS n, count(DISTINCT relevant) AS n_flags, n * var_pop(grade) AS squares FROM graded
      WHERE grade IS NOT NULL AND search_term IS NOT NULL AND product_uid IS NOT NULL
      GROUP BY search_term, product_uid HAVING n > 1)
"""

NAIVE_BAYES_PREDICTIONS = f"""{BASE_CTES}
SELECT id, split, grade, prediction, avg((grade - prediction) ** 2) FILTER (split = 'test') OVER () AS test_mse
FROM graded JOIN {naive_bayes_predictions_sql("bayes", "graded", "tfidf", "id")} USING (id) WHERE grade IS NOT NULL
"""
