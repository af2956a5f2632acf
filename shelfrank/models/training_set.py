"""Build TF-IDF vectors from judgments and select the features used for model training."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import IDFModel, VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.grades import is_test, is_train
from shelfrank.operators.bags import BAG_WIDTH
from shelfrank.operators.chi_square import rank_buckets_by_chi_square, nonzero_entries
from shelfrank.operators.weighting import apply_idf, fit_idf
from shelfrank.runtime import materialize

N_FEATURES = 50

# Splits available for feature selection. Using "all" leaks test labels into the selection.
SELECT_ON = ("train", "all")


class LabeledVectors(NamedTuple):
    """Graded judgments (``id``, ``split``, ``grade`` and TF-IDF ``features``) and the fitted IDF model."""

    rows: DataFrame
    idf: IDFModel | None


def labeled_vectors(materialized_bags: DataFrame) -> LabeledVectors:
    """Apply TF-IDF to hashed bags. Ungraded judgments are used to fit the IDF but excluded from the output."""
    idf = fit_idf(materialized_bags)
    graded_df = materialized_bags.where(F.col("grade").isNotNull()).select(
        "id", "split", "grade", "counts"
    )
    return LabeledVectors(apply_idf(graded_df, idf), idf)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows produced by ``labeled_vectors`` from Parquet."""
    schema = StructType.fromDDL("id long, split string, grade double").add(
        "features", VectorUDT()
    )
    return spark.read.schema(schema).parquet(path)


def select_top_buckets(
    vectors: DataFrame, n_features: int, select_on: str
) -> list[int]:
    """Return the top ``n_features`` buckets of ``features`` by chi-squared test against the grade, best first."""
    if select_on not in SELECT_ON:
        raise ValueError(
            f"Cannot select features on {select_on!r}; choose from {', '.join(SELECT_ON)}."
        )
    selection_df = vectors.where(is_train()) if select_on == "train" else vectors
    return [
        row.bucket
        for row in rank_buckets_by_chi_square(
            nonzero_entries(selection_df), selection_df, BAG_WIDTH, n_features
        ).collect()
    ]


def slice_features(vectors: DataFrame, buckets: list[int]) -> DataFrame:
    """Slice the sparse ``features`` vectors to ``buckets``, which must be in ascending order."""
    sliced_df = VectorSlicer(
        inputCol="features", outputCol="kept", indices=buckets
    ).transform(vectors)
    return sliced_df.drop("features").withColumnRenamed("kept", "features")


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Materialized rows of ``id``, ``split``, ``grade`` and ``features``. Feature ``i`` is named ``names[i]``."""

    rows: DataFrame
    names: list
    n_train: int
    n_test: int

    @classmethod
    def of(cls, df: DataFrame, feature_names: list) -> "TrainingSet":
        """Materialize a training set from rows whose features need no further transformation."""
        materialized_df = materialize(df.select("id", "split", "grade", "features"))
        return cls(
            materialized_df,
            feature_names,
            *materialized_df.agg(F.count_if(is_train()), F.count_if(is_test())).first(),
        )

    @classmethod
    def select(
        cls, vectors: DataFrame, n_features: int = N_FEATURES, select_on: str = "train"
    ) -> "TrainingSet":
        """Build a training set from the top ``n_features`` buckets, in ascending index order."""
        buckets = sorted(select_top_buckets(vectors, n_features, select_on))
        return cls.of(slice_features(vectors, buckets), buckets)

    @property
    def train(self) -> DataFrame:
        """The rows in the training split."""
        return self.rows.where(is_train())
