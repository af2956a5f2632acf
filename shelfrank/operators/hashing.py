"""Feature hashing of words into a fixed number of buckets, using standard 32-bit MurmurHash3 with seed 42."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    merge_count_maps,
    vector_indices,
    sparse_vector,
    vector_values,
)


def hash_words(df: DataFrame, n_buckets: int) -> DataFrame:
    """Replace ``words`` with ``counts``, a sparse term frequency vector of size ``n_buckets``."""
    return (
        HashingTF(inputCol="words", outputCol="counts", numFeatures=n_buckets)
        .transform(df)
        .drop("words")
    )


def with_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add the ``bucket`` that ``hash_words`` assigns to each row's ``word``."""
    hashed_df = hash_words(df.withColumn("words", F.array("word")), n_buckets)
    return hashed_df.withColumn("bucket", vector_indices("counts")[0]).drop("counts")


def hash_words_and_merge_counts(df: DataFrame, n_buckets: int) -> DataFrame:
    """Like ``hash_words``, but also merge in the ``bucket_counts`` map where it is not null."""
    hashed_counts = F.map_from_arrays(
        vector_indices("counts"), vector_values("counts").cast("array<long>")
    )
    merged_counts = sparse_vector(
        n_buckets, merge_count_maps(F.col("bucket_counts"), hashed_counts)
    )
    counts = F.when(F.col("bucket_counts").isNull(), F.col("counts")).otherwise(
        merged_counts
    )
    return hash_words(df, n_buckets).withColumn("counts", counts).drop("bucket_counts")
