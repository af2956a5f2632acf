"""DuckDB reference queries for the naive Bayes experiments."""

from shelfrank.plans.steps_sql import (
    BASE_CTES,
    bucket_ranking_sql,
    naive_bayes_sql,
    naive_bayes_predictions_sql,
)

NAIVE_BAYES_PARAMETERS = f"{BASE_CTES} FROM bayes"


def _sweep_query(fit_on: str, ranking: str, n_features: int) -> str:
    return f"""(
    WITH model AS {naive_bayes_sql(f"(FROM {ranking} WHERE rank_no <= {n_features})")}
    SELECT '{fit_on}' AS fit_on, {n_features} AS n_features, count(*) AS n_test,
           count(*) FILTER (prediction = grade) AS n_correct, avg((grade - prediction) ** 2) AS test_mse
    FROM test JOIN {naive_bayes_predictions_sql("model", "test", "tfidf", "id")} USING (id)
    HAVING EXISTS (FROM train))"""


_SWEEP_QUERIES = [
    _sweep_query(fit_on, ranking, n_features)
    for fit_on, ranking in (("train", "ranking"), ("all", "leaky_ranking"))
    for n_features in (50, 500, 1_000)
]

ERRORS_BY_FEATURE_COUNT = f"""{BASE_CTES},
all_graded AS (FROM graded WHERE grade IS NOT NULL),
leaky_ranking AS {bucket_ranking_sql("tfidf", "all_graded")}
{" UNION ALL ".join(_SWEEP_QUERIES)}
"""
