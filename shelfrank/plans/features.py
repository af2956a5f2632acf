"""Feature engineering jobs: hashed term counts, TF-IDF weighting and feature selection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    explode_vector,
    vector_indices,
    total,
    vector_values,
)
from shelfrank.functions.grades import is_train
from shelfrank.functions.text import lowercase_text, tokenize
from shelfrank.models.training_set import N_FEATURES, LabeledVectors, labeled_vectors
from shelfrank.operators.bags import BAG_WIDTH, hashed_bags
from shelfrank.operators.chi_square import rank_buckets_by_chi_square, nonzero_entries
from shelfrank.operators.weighting import (
    assembled_vectors,
    product_vectors,
    search_vectors,
    tfidf,
)
from shelfrank.plans.ingest import split_vector_lines
from shelfrank.runtime import create_small_df, materialize, resolve_work_dir
from shelfrank.sources.libsvm import read_libsvm, write_libsvm
from shelfrank.sources.outputs import Output
from shelfrank.sources.tables import Tables, read_table


def graded_vectors(tables: Tables) -> LabeledVectors:
    """Build a labeled TF-IDF vector from each graded judgment's bag of words."""
    bags = hashed_bags(tables.judgments, tables.catalog)
    return labeled_vectors(materialize(bags.select("id", "split", "grade", "counts")))


def _explode_weights(vectors: DataFrame, key: str, index: str) -> DataFrame:
    return vectors.select(
        key, F.inline(F.arrays_zip("indices", "values")).alias(index, "weight")
    )


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each judgment's bag of words into 20,000 buckets and include its search tokens."""
    tables = Tables(spark, folder)
    return hashed_bags(tables.judgments, tables.catalog).select(
        "id",
        vector_indices("counts").alias("buckets"),
        vector_values("counts").cast("array<long>").alias("counts"),
        tokenize(lowercase_text("search_term")).alias("search_tokens"),
    )


def hashed_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF weights per judgment and bucket, which the grade models use as features."""
    tables = Tables(spark, folder)
    weighted = tfidf(
        hashed_bags(tables.judgments, tables.catalog).select("id", "counts")
    )
    return weighted.select("id", explode_vector("features", "bucket", "weight")).where(
        F.col("weight") != 0
    )


def search_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each judgment's search term as an L2-normalized TF-IDF vector with 144 buckets."""
    tables = Tables(spark, folder)
    return _explode_weights(
        search_vectors(tables.judgments, tables.stopwords), "id", "bucket"
    )


def description_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each product's descriptions as one L2-normalized TF-IDF vector with 1,000 buckets."""
    tables = Tables(spark, folder)
    return _explode_weights(
        product_vectors(tables.descriptions, tables.stopwords), "product_uid", "bucket"
    )


def assemble_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the description and search vectors into 1,144 features for each judgment with a description."""
    tables = Tables(spark, folder)
    return _explode_weights(
        assembled_vectors(tables.judgments, tables.descriptions, tables.stopwords),
        "id",
        "slot",
    )


def select_top_features(
    spark: SparkSession, folder: str, count: int = N_FEATURES
) -> DataFrame:
    """Rank the top TF-IDF buckets by a chi-squared test against the grade on the training split."""
    train = graded_vectors(Tables(spark, folder)).rows.where(is_train())
    top_buckets = (
        []
        if train.isEmpty()
        else rank_buckets_by_chi_square(
            nonzero_entries(train), train, BAG_WIDTH, count
        ).collect()
    )
    ranked = [
        {**row.asDict(), "rank_no": rank_no}
        for rank_no, row in enumerate(top_buckets, start=1)
    ]
    return create_small_df(
        spark,
        ranked,
        "bucket int, rank_no int, statistic double, dof long, p_value double",
    )


def export_libsvm(tables: Tables, work_dir: str) -> str:
    """Write the labeled TF-IDF vectors as a new version of the LibSVM output and return its path."""
    vectors = graded_vectors(tables).rows
    return Output(tables.spark, f"{work_dir}/libsvm").replace(
        lambda path: write_libsvm(vectors, path)
    )


def export_labeled_vectors(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Export the labeled TF-IDF vectors as LibSVM, read them back, and return per-line checksums."""
    path = export_libsvm(Tables(spark, folder), resolve_work_dir(spark, work_dir))
    n_items = F.size(vector_indices("features"))
    return read_libsvm(spark, path, BAG_WIDTH).select(
        "label",
        n_items.alias("n_items"),
        (total(vector_indices("features")) + n_items).cast("long").alias("index_sum"),
        total(vector_values("features")).alias("value_sum"),
    )


def reduce_stored_vectors(
    spark: SparkSession, folder: str, count: int = N_FEATURES
) -> DataFrame:
    """Reduce a stored LibSVM training set to its top chi-squared features, as dense arrays in bucket order."""
    vectors, _ = split_vector_lines(read_table(spark, folder, "vector_lines"))
    return reduce_vectors(vectors, count)


def reduce_vectors(vectors: DataFrame, count: int = N_FEATURES) -> DataFrame:
    """Return ``line_id``, ``label`` and the top chi-squared buckets as dense ``features`` for parsed LibSVM lines."""
    labeled = vectors.withColumnRenamed("label", "grade")
    entries = labeled.select(
        "grade", F.inline(F.arrays_zip("buckets", "weights")).alias("feature", "value")
    )
    top_buckets = rank_buckets_by_chi_square(
        entries.where(F.col("value") != 0), labeled, BAG_WIDTH, count
    ).collect()
    return vectors.select(
        "line_id",
        "label",
        _select_dense_weights(sorted(row.bucket for row in top_buckets)).alias(
            "features"
        ),
    )


def _select_dense_weights(selected_buckets: list[int]) -> Column:
    """Gather the ``weights`` of the selected ``buckets`` into a zero-filled dense array, in one pass per row."""

    @F.arrow_udf("array<double>")
    def to_dense(buckets: pa.Array, weights: pa.Array) -> pa.Array:
        col_indices = pc.index_in(
            buckets.flatten(), pa.array(selected_buckets, pa.int32())
        )
        entries = pa.table(
            [pc.list_parent_indices(buckets), col_indices, weights.flatten()],
            ["row", "place", "weight"],
        )
        row_indices, col_indices, values = (
            column.to_numpy() for column in entries.drop_null().columns
        )
        matrix = np.zeros((len(buckets), len(selected_buckets)))
        matrix[row_indices, col_indices] = values
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * len(selected_buckets), matrix.ravel()
        )

    return to_dense("buckets", "weights")
