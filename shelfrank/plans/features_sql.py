"""DuckDB reference queries for the feature jobs."""

from shelfrank.plans.ingest_sql import VALID_VECTORS
from shelfrank.plans.steps_sql import (
    BASE_CTES,
    bucket_ranking_sql,
    lowercase_sql,
    tokenize_sql,
)

HASHED_COUNTS = f"""{BASE_CTES}
SELECT id, coalesce(buckets, []) AS buckets, coalesce(ns, []) AS counts,
       {tokenize_sql(lowercase_sql("search_term"))} AS search_tokens
FROM judgments
LEFT JOIN (SELECT id, list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS ns FROM counts GROUP BY id)
USING (id)
"""

HASHED_WEIGHTS = f"{BASE_CTES} FROM tfidf"

SEARCH_VECTORS = f"{BASE_CTES} FROM search_vectors"

DESCRIPTION_VECTORS = f"{BASE_CTES} FROM product_vectors"

ASSEMBLED_VECTORS = f"{BASE_CTES} FROM assembled"

TOP_FEATURES = f"{BASE_CTES} FROM selected"

EXPORTED_LINE_CHECKSUMS = f"""{BASE_CTES}
SELECT grade AS label, count(bucket)::INT AS n_items, coalesce(sum(bucket + 1), 0)::BIGINT AS index_sum,
       coalesce(sum(weight), 0) AS value_sum
FROM graded LEFT JOIN tfidf USING (id) WHERE grade IS NOT NULL GROUP BY id, grade
"""

REDUCED_VECTORS = f"""
WITH vectors AS (SELECT line_id AS id, label AS grade, buckets, weights FROM ({VALID_VECTORS})),
entries AS (SELECT id, unnest(buckets) AS bucket, unnest(weights) AS weight FROM vectors)
SELECT id AS line_id, grade AS label, list(coalesce(weight, 0) ORDER BY bucket) AS features
FROM vectors CROSS JOIN (SELECT bucket FROM {bucket_ranking_sql("entries", "vectors")} WHERE rank_no <= 50)
LEFT JOIN entries USING (id, bucket) GROUP BY id, grade
"""
