"""Fitted steps that convert hashed bags to model features, persisted so new pairs are transformed consistently."""

from typing import NamedTuple

from pyspark.ml.feature import IDFModel, VectorSlicer
from pyspark.sql import DataFrame

from shelfrank.models.training_set import slice_features
from shelfrank.operators.weighting import apply_idf


class FeatureSteps(NamedTuple):
    """The IDF model and selected hash buckets fitted on the training corpus."""

    idf: IDFModel
    buckets: list[int]

    def transform(self, bags: DataFrame) -> DataFrame:
        """Replace ``counts`` with ``features`` without refitting the IDF weights or the feature selection."""
        return slice_features(apply_idf(bags, self.idf), self.buckets)

    def save(self, path: str) -> None:
        """Save both steps under ``path`` in ``pyspark.ml`` format."""
        self.idf.save(f"{path}/idf")
        VectorSlicer(indices=self.buckets).save(f"{path}/buckets")

    @classmethod
    def load(cls, path: str) -> "FeatureSteps":
        """Load the steps written by ``save``."""
        return cls(
            IDFModel.load(f"{path}/idf"),
            VectorSlicer.load(f"{path}/buckets").getIndices(),
        )
