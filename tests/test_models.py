"""Tests for model training on small controlled inputs and model persistence in the work directory."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pytest import approx
from shelfrank.models.training_set import TrainingSet
from shelfrank.plans import grading
from shelfrank.plans.features import graded_vectors
from shelfrank.runtime import materialize
from shelfrank.sources.tables import Tables

SAVED_SETTINGS = {
    "decision_tree": {"maxDepth": 20, "maxBins": 100, "impurity": "variance"},
    "random_forest": {
        "numTrees": 50,
        "maxDepth": 20,
        "bootstrap": True,
        "featureSubsetStrategy": "onethird",
    },
    "boosted_trees": {"maxIter": 30, "maxDepth": 8, "stepSize": 0.1, "seed": 1234},
}


def make_training_set(spark, matrix: np.ndarray, grades: np.ndarray) -> TrainingSet:
    n_cols = matrix.shape[1]
    rows = [
        (
            n,
            "test" if n % 4 == 3 else "train",
            float(grade),
            Vectors.sparse(n_cols, np.flatnonzero(row), row[row != 0]),
        )
        for n, (row, grade) in enumerate(zip(matrix, grades, strict=True))
    ]
    return TrainingSet.of(
        spark.createDataFrame(rows, ["id", "split", "grade", "features"]),
        list(range(n_cols)),
    )


@pytest.fixture(scope="module")
def learnable(spark) -> TrainingSet:
    matrix = np.random.default_rng(1).integers(2, size=(400, 3)).astype(float)
    return make_training_set(spark, matrix, matrix[:, 0] + matrix[:, 1])


def test_similarity_forest_beats_mean_baseline_on_test_split(spark, sample_folder):
    predictions = grading.forest_on_similarity(
        spark, str(sample_folder.with_name("sf0.01"))
    ).toPandas()
    train_grades, test_grades = (
        predictions.grade[predictions.split == split] for split in ("train", "test")
    )
    assert (
        predictions.test_mse[0]
        < 0.8 * ((test_grades - train_grades.mean()) ** 2).mean()
    )
