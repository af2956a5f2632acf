"""Validate fitted models against NumPy where the solution is unique, and against model invariants otherwise."""

import numpy as np
import pandas as pd
from pytest import approx
from shelfrank.plans import features_sql, search_sql
from shelfrank.plans.steps_sql import BASE_CTES
from shelfrank.streaming.jobs_sql import FEED_CTES
from tests.support.compare import Database


def _load_features(
    db: Database, source_table: str, weights_table: str, key: str
) -> pd.DataFrame:
    return db.frame(
        f"""{FEED_CTES}
        SELECT {key}, list(coalesce(weight, 0) ORDER BY bucket) AS features
        FROM {source_table} CROSS JOIN selected LEFT JOIN {weights_table} USING ({key}, bucket) GROUP BY {key}"""
    )


def load_examples(db: Database) -> pd.DataFrame:
    """Load ``id``, ``split``, ``grade`` and 50 ``features`` per graded judgment; empty without training rows."""
    graded = db.frame(
        f"{BASE_CTES} SELECT id, split, grade FROM graded WHERE grade IS NOT NULL"
    )
    return graded.merge(_load_features(db, "graded", "tfidf", "id"))


def _mse(df: pd.DataFrame, split: str) -> float:
    return ((df.grade - df.prediction)[df.split == split] ** 2).mean()


def _train_grades(df: pd.DataFrame) -> pd.Series:
    return df.grade[df.split == "train"]


def fit_least_squares(
    df: pd.DataFrame, has_intercept: bool = False
) -> tuple[np.ndarray, float]:
    """Return the predictions and intercept of the minimum-norm least-squares fit."""
    features = np.stack(df.features)
    is_train = (df.split == "train").to_numpy()
    x_offset = features[is_train].mean(axis=0) * has_intercept
    y_offset = df.grade[is_train].mean() * has_intercept
    coefficients = np.linalg.lstsq(
        features[is_train] - x_offset, df.grade[is_train] - y_offset, rcond=1e-11
    )[0]
    return (
        features - x_offset
    ) @ coefficients + y_offset, y_offset - x_offset @ coefficients


def _assert_predictions(result: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    df = result.merge(expected, on=["id", "split", "grade"], validate="one_to_one")
    assert len(df) == len(result) == len(expected)
    assert (df.groupby(df.features.map(tuple)).prediction.nunique() == 1).all()
    assert list(df.test_mse) == approx([_mse(df, "test")] * len(df), nan_ok=True)
    return df


def _assert_beats_mean_baseline(df: pd.DataFrame) -> None:
    """Assert that training MSE is clearly below the mean baseline, or no worse if the training set is small."""
    grades = _train_grades(df)
    assert (
        df.empty
        or _mse(df, "train")
        <= (0.85 if len(grades) >= 20 else 1) * grades.var(ddof=0) + 1e-12
    )


def _assert_in_range(predictions: pd.Series, df: pd.DataFrame) -> None:
    assert predictions.between(
        _train_grades(df).min() - 1e-9, _train_grades(df).max() + 1e-9
    ).all()


def _assert_tree(df: pd.DataFrame) -> None:
    leaf_means = df[df.split == "train"].groupby("prediction").grade.mean()
    assert leaf_means.to_numpy() == approx(leaf_means.index.to_numpy())
    assert df.prediction.isin(leaf_means.index).all()
    _assert_beats_mean_baseline(df)


def _assert_linear(df: pd.DataFrame) -> None:
    assert df.empty or df.prediction.to_numpy() == approx(
        fit_least_squares(df)[0], rel=1e-6, abs=1e-8
    )


def decision_tree(result: pd.DataFrame, db: Database) -> None:
    _assert_tree(_assert_predictions(result, load_examples(db)))


def random_forest(result: pd.DataFrame, db: Database) -> None:
    df = _assert_predictions(result, load_examples(db))
    _assert_in_range(df.prediction, df)
    _assert_beats_mean_baseline(df)


def boosted_trees(result: pd.DataFrame, db: Database) -> None:
    _assert_beats_mean_baseline(_assert_predictions(result, load_examples(db)))


def check_linear_regression(result: pd.DataFrame, db: Database) -> None:
    _assert_linear(_assert_predictions(result, load_examples(db)))


def check_similarity_forest(result: pd.DataFrame, db: Database) -> None:
    features_df = db.frame(search_sql.FIELD_OVERLAP).merge(
        db.frame(search_sql.SEARCH_SIMILARITIES)
    )
    features_df = features_df[["id"]].assign(
        features=list(features_df.drop(columns="id").to_numpy())
    )
    df = _assert_predictions(
        result, load_examples(db).drop(columns="features").merge(features_df)
    )
    _assert_in_range(df.prediction, df)
    _assert_beats_mean_baseline(df)


def check_intercept_comparison(result: pd.DataFrame, db: Database) -> None:
    examples = load_examples(db)
    assert sorted(result.has_intercept) == ([] if examples.empty else [False, True])
    for fit in result.itertuples():
        examples["prediction"], intercept = fit_least_squares(
            examples, fit.has_intercept
        )
        expected = intercept, _mse(examples, "train"), _mse(examples, "test")
        assert (fit.intercept, fit.train_mse, fit.test_mse) == approx(
            expected, rel=1e-6, nan_ok=True
        )


def check_depth_trials(result: pd.DataFrame, db: Database) -> None:
    train = load_examples(db).query("split == 'train'")
    assert len(result) == (15 if (train.id % 3).nunique() == 3 else 0)
    for fold, trials in result.sort_values("max_depth").groupby("fold"):
        train_grades = train.grade[train.id % 3 != fold]
        val_grades = train.grade[train.id % 3 == fold]
        assert set(zip(trials.n_fit, trials.n_held, strict=True)) == {
            (len(train_grades), len(val_grades))
        }
        assert trials.fit_mse.iloc[0] == approx(train_grades.var(ddof=0))
        assert trials.held_mse.iloc[0] == approx(
            ((val_grades - train_grades.mean()) ** 2).mean()
        )
        assert (trials.fit_mse.diff().dropna() <= 1e-9).all()
        assert list(trials.max_depth[trials.chosen]) == [
            result.groupby("max_depth").held_mse.mean().idxmin()
        ]


def check_boosting_curve(result: pd.DataFrame, db: Database) -> None:
    examples = load_examples(db)
    curve = result.sort_values("n_trees")
    assert list(curve.n_trees) == ([] if examples.empty else list(range(1, 31)))
    assert (curve.n_train == len(_train_grades(examples))).all()
    assert (curve.n_train + curve.n_test == len(examples)).all()
    assert (
        np.diff(np.r_[_train_grades(examples).var(ddof=0), curve.train_mse]) <= 1e-9
    ).all()
    assert list(curve.index[curve.is_best]) == list(
        curve.test_mse.dropna().nsmallest(1).index
    )


def check_feature_importances(result: pd.DataFrame, db: Database) -> None:
    ranked = result.sort_values("rank_no")
    assert sorted(ranked.bucket) == sorted(db.frame(features_sql.TOP_FEATURES).bucket)
    assert list(ranked.rank_no) == list(range(1, len(ranked) + 1))
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == approx(
        float(_train_grades(load_examples(db)).nunique() > 1)
    )


def check_delivery_scores(result: pd.DataFrame, db: Database) -> None:
    expected = db.frame(f"{BASE_CTES} SELECT delivery_id, id, grade FROM deliveries")
    expected = expected.merge(
        _load_features(db, "deliveries", "delivered_tfidf", "delivery_id")
    )
    df = result.merge(expected, validate="one_to_one")
    assert len(df) == len(result) == len(expected)
    assert (df.groupby(df.features.map(tuple)).prediction.nunique() == 1).all()
    _assert_in_range(df.prediction, load_examples(db))


def check_restart_log(result: pd.DataFrame, db: Database) -> None:
    examples = load_examples(db)
    n_test = (examples.split == "test").sum()
    expected = [
        (1, "decision_tree", "built", n_test),
        (1, "labeled_vectors", "built", len(examples)),
        (2, "boosted_trees", "built", n_test),
        (2, "decision_tree", "reused", n_test),
        (2, "labeled_vectors", "reused", len(examples)),
        (2, "random_forest", "built", n_test),
    ]
    assert sorted(result.drop(columns="test_mse").itertuples(index=False)) == (
        [] if examples.empty else expected
    )
    assert result.test_mse[result.artifact == "decision_tree"].round(
        12
    ).nunique() == min(n_test, 1)
