"""DuckDB reference queries for the search reports."""

from shelfrank.plans.steps_sql import BASE_CTES, idf, normalize_sql, words

_MATCHES = f"""{BASE_CTES},
fields AS (
    SELECT id, 'search' AS source, unnest({words(normalize_sql("search_term"))}) AS word FROM judgments, stop_list
    UNION ALL
    SELECT id, 'title', unnest({words(normalize_sql("product_title"))}) FROM judgments, stop_list
    UNION ALL
    SELECT id, source, word FROM judgments JOIN catalog_words USING (product_uid)),
sides AS (
    SELECT id, word, count(*) FILTER (source = 'search') AS s, count(*) FILTER (source <> 'search') AS p,
           list(DISTINCT source) AS sources
    FROM fields GROUP BY id, word),
weighted AS (SELECT *, {idf("judgments", "count(*) FILTER (p > 0) OVER (PARTITION BY word)")} AS idf FROM sides),
similarities AS (
    SELECT id,
           coalesce(sum(s * p * idf * idf) / nullif(sqrt(sum((s * idf) ** 2) * sum((p * idf) ** 2)), 0), 0) AS cosine,
           1 - count(*) FILTER (s > 0 AND p > 0) / count(*) AS jaccard_distance,
           coalesce(sqrt(sum((s - p) ** 2)), 0) AS euclidean_distance
    FROM judgments LEFT JOIN weighted USING (id) GROUP BY id),
by_threshold AS (
    SELECT *, n_hits / n_predicted AS precision_score,
           coalesce(n_hits / nullif(max(n_hits) OVER (), 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM (SELECT DISTINCT round(cosine, 6) AS threshold, count(*) OVER downward AS n_predicted,
                 (sum(relevant) OVER downward)::BIGINT AS n_hits
          FROM similarities JOIN graded USING (id) WHERE grade IS NOT NULL
          WINDOW downward AS (ORDER BY round(cosine, 6) DESC)))
"""

FIELD_OVERLAP = f"""{_MATCHES}
SELECT id, count(word)::INT AS n_search, (count(*) FILTER ('title' IN sources))::INT AS n_in_title,
       (count(*) FILTER ('attribute' IN sources))::INT AS n_in_attributes,
       (count(*) FILTER ('description' IN sources))::INT AS n_in_description,
       count(*) FILTER (p > 0) / count(*) AS coverage
FROM judgments LEFT JOIN (FROM sides WHERE s > 0) USING (id) GROUP BY id
"""

SEARCH_SIMILARITIES = f"{_MATCHES} FROM similarities"

SCORES_BY_THRESHOLD = f"{_MATCHES} FROM by_threshold"

BEST_THRESHOLDS = f"""{_MATCHES},
metrics AS (
    SELECT threshold, n_predicted, unnest(['precision', 'recall', 'f1-score']) AS metric,
           unnest([precision_score, recall_score, f1_score]) AS value
    FROM by_threshold)
SELECT metric, best_value, max(threshold) AS threshold, arg_max(n_predicted, threshold) AS n_predicted
FROM (SELECT *, max(value) OVER (PARTITION BY metric) AS best_value FROM metrics)
WHERE value >= best_value - 1e-12 GROUP BY metric, best_value
"""

RANKING_QUALITY = f"""{_MATCHES}
SELECT search_term, least(count(*), 10)::INT AS n_ranked,
       coalesce(sum(grade / log2(place + 1)) FILTER (place <= 10)
                / nullif(sum(grade / log2(ideal_place + 1)) FILTER (ideal_place <= 10), 0), 0) AS ndcg
FROM (SELECT search_term, grade,
             row_number() OVER (PARTITION BY search_term ORDER BY round(cosine, 9) DESC, id) AS place,
             row_number() OVER (PARTITION BY search_term ORDER BY grade DESC) AS ideal_place
      FROM similarities JOIN graded USING (id) WHERE grade IS NOT NULL AND search_term IS NOT NULL)
GROUP BY search_term
"""

BEST_PRODUCTS = f"""{BASE_CTES},
searches AS (
    SELECT search_term, word, count(*) AS n
    FROM (SELECT search_term, unnest({words(normalize_sql("search_term"))}) AS word
          FROM (SELECT DISTINCT search_term FROM judgments), stop_list)
    GROUP BY ALL),
scored AS (
    SELECT search_term, product_uid, sum(q * d) AS similarity
    FROM (SELECT search_term, word, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY search_term)) AS q
          FROM searches JOIN product_idf USING (word) WHERE idf > 0)
    JOIN (SELECT product_uid, word, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY product_uid)) AS d
          FROM product_words JOIN product_idf USING (word)) USING (word)
    GROUP BY ALL)
SELECT search_term,
       row_number() OVER (PARTITION BY search_term ORDER BY round(similarity, 9) DESC, product_uid)::INT AS rank_no,
       product_uid, similarity
FROM scored QUALIFY rank_no <= 10
"""
