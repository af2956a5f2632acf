"""Brute-force checks for jobs that return approximate results or one of several valid clusterings."""

import numpy as np
import pandas as pd
from pytest import approx

from shelfrank.plans import pairs_sql, search_sql
from shelfrank.plans.pairs_sql import ALL_PAIRS
from shelfrank.plans.steps_sql import BASE_CTES, normalize_sql, words
from shelfrank.streaming.jobs_sql import FEED_CTES
from tests.support.compare import Database

PAIR_ID_COLUMNS = ["id_a", "id_b"]

_POPULATIONS = {
    "cosine_cluster": ("cosines", "similarity"),
    "jaccard_cluster": ("jaccards JOIN collisions USING (id_a, id_b)", "distance"),
    "euclidean_cluster": ("euclideans WHERE distance < 2.5", "distance"),
}


def check_vocabulary_sizes(result: pd.DataFrame, db: Database) -> None:
    tokens = db.frame(f"""{BASE_CTES}
        SELECT source, unnest({words(normalize_sql("text"))}) AS word
        FROM (SELECT source, text FROM catalog_texts UNION ALL SELECT 'title', product_title FROM judgments
              UNION ALL SELECT 'search', search_term FROM judgments), stop_list""")
    assert sorted(result.source) == [
        "all",
        "attribute",
        "description",
        "search",
        "title",
    ]
    for row in result.itertuples():
        source_tokens = (
            tokens if row.source == "all" else tokens[tokens.source == row.source]
        )
        assert row.n_occurrences == len(source_tokens)
        assert row.n_distinct == approx(source_tokens.word.nunique(), rel=0.05, abs=2)


def _in_cluster_one(values: pd.Series, centers: np.ndarray) -> pd.Series:
    return (values - centers[1]).abs() <= (values - centers[0]).abs()


def _assert_converged(
    result: pd.DataFrame, points: pd.DataFrame, is_distance: bool, tolerance: float
) -> pd.Series:
    """Assign each point to the nearest reported center, verify the centers and scores, and return the assignments."""
    if points.value.round(12).nunique() < 2:
        assert result.empty
        return pd.Series(dtype=bool)
    result = result.sort_values("cluster_no")
    assert list(result.cluster_no) == [0, 1]
    centers = result.center.to_numpy()
    assert (centers[1] < centers[0]) == is_distance
    is_similar = _in_cluster_one(points.value, centers)
    for row in result.itertuples():
        predicted = points[is_similar >= row.cluster_no]
        true_positives = predicted.relevant.sum()
        n_relevant = points.relevant.sum()
        assert row.center == approx(
            points.value[is_similar == row.cluster_no].mean(), abs=tolerance
        )
        assert row.precision_score == approx(
            true_positives / len(predicted), abs=tolerance
        )
        assert row.recall_score == approx(
            true_positives / max(n_relevant, 1), abs=tolerance
        )
        assert row.f1_score == approx(
            2 * true_positives / (len(predicted) + n_relevant), abs=tolerance
        )
    return is_similar


def _load_pair_points(db: Database, method: str) -> pd.DataFrame:
    from_clause, measure = _POPULATIONS[method]
    return db.frame(
        f"""{ALL_PAIRS}
        SELECT {measure} AS value, relevant FROM (FROM {from_clause}) JOIN graded ON id = id_a WHERE grade IS NOT NULL"""
    )


def possible_best_f1(db: Database, method: str) -> np.ndarray:
    """Return the best F1 score for each converged clustering of a method's pairs, trying every split point."""
    points = _load_pair_points(db, method)
    is_distance = _POPULATIONS[method][1] == "distance"
    points = points.assign(
        value=points.value.round(12) * (1 if is_distance else -1), n=1
    )
    sums = points.assign(total=points.value).groupby("value").sum()
    similar = sums.cumsum().iloc[:-1]
    overall = sums.sum()
    midpoint = (
        similar.total / similar.n
        + (overall.total - similar.total) / (overall.n - similar.n)
    ) / 2
    similar = similar[
        (sums.index[:-1] <= midpoint + 1e-4) & (midpoint - 1e-4 <= sums.index[1:])
    ]
    all_positive_f1 = 2 * overall.relevant / max(overall.n + overall.relevant, 1)
    return np.maximum(
        2 * similar.relevant / (similar.n + overall.relevant), all_positive_f1
    ).to_numpy()


def _assert_pair_clusters(
    result: pd.DataFrame, db: Database, method: str, tolerance: float
) -> None:
    labels = _assert_converged(
        result,
        _load_pair_points(db, method),
        _POPULATIONS[method][1] == "distance",
        tolerance,
    )
    for row in result.itertuples():
        assert row.pair_share == approx(
            (labels == row.cluster_no).mean(), abs=tolerance
        )
        assert row.best_f1 == result.f1_score.max()


def check_cosine_clusters(result: pd.DataFrame, db: Database) -> None:
    _assert_pair_clusters(result, db, "cosine_cluster", 0.005)


def check_jaccard_clusters(result: pd.DataFrame, db: Database) -> None:
    _assert_pair_clusters(result, db, "jaccard_cluster", 0.005)


def check_euclidean_clusters(result: pd.DataFrame, db: Database) -> None:
    _assert_pair_clusters(result, db, "euclidean_cluster", 1e-9)


def check_search_clusters(result: pd.DataFrame, db: Database) -> None:
    graded = db.frame(
        f"{BASE_CTES} SELECT id, relevant FROM graded WHERE grade IS NOT NULL"
    )
    measures = db.frame(search_sql.SEARCH_SIMILARITIES).merge(graded)
    for measure in ("cosine", "jaccard_distance", "euclidean_distance"):
        clusters = result[result.measure == measure]
        labels = _assert_converged(
            clusters,
            measures.assign(value=measures[measure]),
            measure != "cosine",
            1e-6,
        )
        for row in clusters.itertuples():
            members = measures[labels == row.cluster_no]
            assert (row.n_judgments, row.n_relevant) == (
                len(members),
                members.relevant.sum(),
            )


def _assert_labeled(result: pd.DataFrame, pairs: pd.DataFrame, measure: str) -> None:
    expected = pairs.dropna(subset="relevant")
    assert (
        len(result.merge(expected, on=[*PAIR_ID_COLUMNS, "relevant"]))
        == len(expected)
        == len(result)
    )
    assert (result.prediction + result.invert_prediction == 1).all()
    clusters = result.groupby("prediction").agg({"center": "first", measure: "mean"})
    assert clusters.center.to_numpy() == approx(clusters[measure].to_numpy(), abs=1e-8)
    if result[measure].round(9).nunique() > 1:
        assert (
            _in_cluster_one(result[measure], clusters.center.to_numpy())
            == result.prediction
        ).all()
        assert (clusters.center[1] > clusters.center[0]) == (measure == "similarity")
    else:
        assert (result.prediction == 1).all()


def check_labeled_cosine_pairs(result: pd.DataFrame, db: Database) -> None:
    _assert_labeled(result, db.frame(pairs_sql.COSINE_PAIRS), "similarity")


def check_labeled_jaccard_pairs(result: pd.DataFrame, db: Database) -> None:
    _assert_labeled(result, db.frame(pairs_sql.JACCARD_PAIRS), "distance")


def check_labeled_euclidean_pairs(result: pd.DataFrame, db: Database) -> None:
    _assert_labeled(result, db.frame(pairs_sql.EUCLIDEAN_PAIRS), "distance")


def check_cosine_quantiles(result: pd.DataFrame, db: Database) -> None:
    n_rows = len(db.frame(f"{BASE_CTES} SELECT DISTINCT id FROM assembled"))
    positive = db.frame(f"{ALL_PAIRS} FROM cosines").similarity
    values = np.r_[positive, np.zeros(n_rows * (n_rows - 1) // 2 - len(positive))]
    assert len(result) == (7 if len(values) else 0)
    for quantile, n_pairs, similarity in result.itertuples(index=False):
        rank_tolerance = min(0.01, (1 - quantile) / 2)
        assert n_pairs == len(values)
        assert (values < similarity - 0.001).mean() <= quantile + rank_tolerance
        assert (values <= similarity + 0.001).mean() >= quantile - rank_tolerance


def _match_exact_pairs(result: pd.DataFrame, exact: pd.DataFrame) -> pd.Series:
    """Assert that the result is a subset of the exact join and return a mask of the exact pairs it contains."""
    result = result.set_index(PAIR_ID_COLUMNS, verify_integrity=True)
    exact = exact.set_index(PAIR_ID_COLUMNS)
    pd.testing.assert_frame_equal(
        result, exact.loc[result.index], check_dtype=False, rtol=1e-9
    )
    return pd.Series(exact.index.isin(result.index))


def check_cosine_pair_recall(result: pd.DataFrame, db: Database) -> None:
    exact = db.frame(pairs_sql.COSINE_PAIRS)
    is_retrieved = _match_exact_pairs(result, exact)[exact.similarity >= 0.85]
    assert is_retrieved.sum() >= 0.95 * len(is_retrieved)
    assert result.similarity.between(0.8, 1).all()


def check_jaccard_pair_recall(result: pd.DataFrame, db: Database) -> None:
    exact = db.frame(pairs_sql.JACCARD_PAIRS)
    is_retrieved = _match_exact_pairs(result, exact)
    assert is_retrieved[exact.distance == 0].all()
    assert (
        is_retrieved[exact.distance > 0.3].sum() >= 0.9 * (exact.distance > 0.3).sum()
    )


def check_projection_buckets(result: pd.DataFrame, db: Database) -> None:
    ids = db.frame("SELECT id FROM judgments").id
    assert sorted(zip(result.id, result.table_no, strict=True)) == [
        (id_, n) for id_ in sorted(ids) for n in (1, 2, 3)
    ]
    buckets = result.pivot(index="id", columns="table_no", values="bucket")
    pairs = db.frame(f"{ALL_PAIRS} FROM euclideans")
    collisions = (
        buckets.loc[pairs.id_a].to_numpy() == buckets.loc[pairs.id_b].to_numpy()
    )
    near_collisions = collisions[pairs.distance < 2.5]
    far_collisions = collisions[pairs.distance > 15]
    assert collisions[pairs.distance == 0].all()
    # Gaussian projections have a collision probability of 0.30 at distance 2.5 and 0.05 at distance 15.
    assert near_collisions.sum() >= 0.25 * near_collisions.size
    assert far_collisions.sum() <= 0.08 * far_collisions.size


def check_nearest_judgments(result: pd.DataFrame, db: Database) -> None:
    candidates = db.frame(
        f"""{FEED_CTES}
        SELECT delivery_id, known.id AS match_id, graded.grade AS match_grade,
               1 - count(*) / (new.size + known.size - count(*)) AS exact
        FROM (SELECT *, count(*) OVER (PARTITION BY delivery_id) AS size FROM delivered_counts) new
        JOIN (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM counts) known USING (bucket)
        JOIN deliveries USING (delivery_id) JOIN graded ON graded.id = known.id
        WHERE graded.grade IS NOT NULL AND known.id <> deliveries.id
        GROUP BY delivery_id, match_id, match_grade, new.size, known.size HAVING exact < 0.5"""
    )
    matched = result.merge(candidates).set_index("delivery_id", verify_integrity=True)
    assert len(matched) == len(result)
    assert matched.distance.to_numpy() == approx(matched.exact.to_numpy())
    min_distances = candidates.groupby("delivery_id").exact.min()
    is_nearest = matched.exact.reindex(min_distances.index) == min_distances
    assert is_nearest.sum() >= 0.95 * len(min_distances)
    assert is_nearest[min_distances == 0].all()


def check_product_neighbors(result: pd.DataFrame, db: Database) -> None:
    exact = db.frame(f"""{BASE_CTES}
        SELECT a.product_uid, b.product_uid AS neighbor_uid, sum(a.weight * b.weight) AS exact
        FROM product_vectors a JOIN product_vectors b USING (bucket) WHERE a.product_uid <> b.product_uid
        GROUP BY ALL HAVING exact >= 0.5 ORDER BY exact DESC""")
    matched = result.merge(exact, validate="one_to_one")
    assert len(matched) == len(result)
    assert matched.similarity.to_numpy() == approx(matched.exact.to_numpy())
    ordered = matched.assign(far=-matched.similarity.round(9)).sort_values(
        ["product_uid", "far", "neighbor_uid"]
    )
    assert (ordered.groupby("product_uid").cumcount() + 1 == ordered.rank_no).all()
    assert (result.rank_no <= 5).all()
    exact_top_k = exact.groupby("product_uid").head(5)
    min_similarities = matched.product_uid.map(
        exact_top_k.groupby("product_uid").exact.min()
    )
    assert (matched.exact >= min_similarities - 1e-9).sum() == len(exact_top_k)
