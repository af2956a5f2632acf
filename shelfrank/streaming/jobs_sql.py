"""DuckDB SQL for the expected contents of the streaming tables after the entire feed has been processed."""

from shelfrank.plans.steps_sql import (
    PAIR_TEXT,
    BASE_CTES,
    bag_of_words_sql,
    hashed_counts_sql,
    idf,
    naive_bayes_predictions_sql,
    normalize_sql,
    words,
)

FEED_CTES = f"""{BASE_CTES},
delivered_bags AS {bag_of_words_sql("deliveries", "delivery_id")},
delivered_counts AS {hashed_counts_sql("delivered_bags", "delivery_id", 20_000)},
delivered_tfidf AS (
    SELECT delivery_id, bucket, n * {idf("judgments", "coalesce(df, 0)")} AS weight
    FROM delivered_counts LEFT JOIN bucket_df USING (bucket)),
scored AS (
    FROM deliveries JOIN {naive_bayes_predictions_sql("bayes", "deliveries", "delivered_tfidf", "delivery_id")}
    USING (delivery_id)),
merged AS (
    SELECT id, product_uid, product_title, search_term, grade, delivery_id FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY judged_at DESC NULLS LAST, delivery_id DESC) = 1
    UNION ALL
    SELECT id, product_uid, product_title, search_term, grade, NULL FROM graded ANTI JOIN deliveries USING (id))
"""

DELIVERED_VECTORS = f"""{FEED_CTES}
SELECT delivery_id, id, coalesce(buckets, []) AS buckets, coalesce(ns, []) AS counts
FROM deliveries
LEFT JOIN (SELECT delivery_id, list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS ns
           FROM delivered_counts GROUP BY delivery_id) USING (delivery_id)
"""

DELIVERED_PREDICTIONS = f"{FEED_CTES} SELECT delivery_id, id, prediction FROM scored"

DAILY_ERROR = f"""{FEED_CTES}
SELECT judged_at::DATE AS judged_on, count(*) AS n_deliveries, count(grade) AS n_graded,
       avg((grade - prediction) ** 2) AS mse
FROM scored WHERE judged_at IS NOT NULL GROUP BY judged_on
"""

DELIVERED_WORD_FREQUENCIES = f"""{BASE_CTES}
SELECT word, count(DISTINCT delivery_id) AS df, count(*) AS n_occurrences,
       {idf("deliveries", "count(DISTINCT delivery_id)")} AS idf
FROM (SELECT delivery_id, unnest({words(normalize_sql(PAIR_TEXT))}) AS word FROM deliveries, stop_list) GROUP BY word
"""

MERGED_JUDGMENTS = f"{FEED_CTES} FROM merged"
