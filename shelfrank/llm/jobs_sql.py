"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE label IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND a.row_no <> b.row_no
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT links.a, reached.other FROM reached JOIN links ON links.b = reached.vec_id WHERE reached.other < links.a
), named AS (
    SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM embeddings JOIN named USING (vec_id)
"""
