"""DuckDB reference queries for the exact pair jobs, using brute-force all-pairs comparison."""

from shelfrank.plans.steps_sql import BASE_CTES

ALL_PAIRS = f"""{BASE_CTES},
unit AS (SELECT id, slot, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS weight FROM assembled),
cosines AS (
    SELECT a.id AS id_a, b.id AS id_b, sum(a.weight * b.weight) AS similarity
    FROM unit a JOIN unit b ON a.slot = b.slot AND a.id < b.id GROUP BY ALL),
sizes AS (
    SELECT id, count(bucket) AS size, coalesce(sum(n * n), 0) AS squares
    FROM judgments LEFT JOIN counts USING (id) GROUP BY id),
shared AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_shared, sum(a.n * b.n) AS dot
    FROM counts a JOIN counts b ON a.bucket = b.bucket AND a.id < b.id GROUP BY ALL),
jaccards AS (
    SELECT id_a, id_b, n_shared, a.size + b.size - n_shared AS n_union, (n_union - n_shared) / n_union AS distance
    FROM shared JOIN sizes a ON a.id = id_a JOIN sizes b ON b.id = id_b),
close_sets AS (FROM jaccards WHERE distance < 0.5),
euclideans AS (
    SELECT a.id AS id_a, b.id AS id_b, sqrt(a.squares + b.squares - 2 * coalesce(dot, 0)) AS distance
    FROM sizes a JOIN sizes b ON a.id < b.id LEFT JOIN shared ON a.id = shared.id_a AND b.id = shared.id_b),
signatures AS (
    SELECT id, table_no, min(md5(concat(table_no, ':', bucket))) AS signature
    FROM counts, (VALUES (1), (2), (3)) numbers(table_no) GROUP BY ALL),
collisions AS (
    SELECT a.id AS id_a, b.id AS id_b, min(table_no) AS first_table
    FROM signatures a JOIN signatures b USING (table_no, signature) WHERE a.id < b.id GROUP BY ALL)
"""


def _with_grades(pairs: str, metric_col: str) -> str:
    return f"""{ALL_PAIRS}
SELECT id_a, id_b, {metric_col}, a.grade AS grade_a, b.grade AS grade_b, a.relevant
FROM (FROM {pairs}) JOIN graded a ON a.id = id_a JOIN graded b ON b.id = id_b
"""


COSINE_PAIRS = _with_grades("cosines WHERE round(similarity, 9) >= 0.8", "similarity")

JACCARD_PAIRS = _with_grades("close_sets", "distance")

EUCLIDEAN_PAIRS = _with_grades("euclideans WHERE distance < 2.5", "distance")

MINHASH_SIGNATURES = f"{ALL_PAIRS} FROM signatures"

MINHASH_RECALL = f"""{ALL_PAIRS}
SELECT *, n_found / nullif(n_close, 0) AS recall_score
FROM (SELECT n_tables, (SELECT count(*) FROM collisions WHERE first_table <= n_tables) AS n_candidates,
             (SELECT count(*) FROM close_sets) AS n_close,
             (SELECT count(*) FROM close_sets JOIN collisions USING (id_a, id_b)
              WHERE first_table <= n_tables) AS n_found
      FROM (VALUES (1), (2), (3)) numbers(n_tables))
"""

GRADE_AGREEMENT = f"""{ALL_PAIRS}
SELECT (10 * (n_union - n_shared) // n_union)::INT AS band,
       coalesce(a.product_uid = b.product_uid, false) AS same_product,
       count(*) AS n_pairs, count(*) FILTER (a.relevant = b.relevant) AS n_agree,
       avg((a.grade - b.grade) ** 2) AS mean_squared_gap
FROM close_sets JOIN graded a ON a.id = id_a JOIN graded b ON b.id = id_b
WHERE a.grade IS NOT NULL AND b.grade IS NOT NULL GROUP BY band, same_product
"""

NEIGHBOR_PREDICTIONS = f"""{ALL_PAIRS},
neighbors AS (
    SELECT own_id, id AS neighbor_id, grade AS neighbor_grade,
           row_number() OVER (PARTITION BY own_id ORDER BY distance, id) AS rank_no
    FROM (SELECT unnest([id_a, id_b]) AS own_id, unnest([id_b, id_a]) AS id, distance FROM close_sets)
    JOIN train USING (id) QUALIFY rank_no <= 5)
SELECT id, grade, count(neighbor_id)::INT AS n_neighbors, arg_min(neighbor_id, rank_no) AS nearest_id,
       coalesce(avg(neighbor_grade), (SELECT avg(grade) FROM train)) AS prediction
FROM test LEFT JOIN neighbors ON own_id = id GROUP BY id, grade
"""
