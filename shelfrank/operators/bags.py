"""Build bags of words that combine each pair's title and search term with its product's catalog text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import merge_count_maps, vector_indices, vector_values
from shelfrank.functions.text import pair_text
from shelfrank.operators.catalog import Catalog, bag_part
from shelfrank.operators.hashing import hash_words_and_merge_counts
from shelfrank.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    repartition_small_input,
)
from shelfrank.operators.words import explode_word_counts, with_bag
from shelfrank.runtime import materialize

BAG_WIDTH = 20_000


def _with_pair_words(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    return catalog.clean(pairs.withColumn("text", pair_text()))


def word_bags(pairs: DataFrame, catalog: Catalog, row_key: str = "id") -> DataFrame:
    """Add ``bag``, a map of word to count. Pairs without catalog text use only their title and search term."""
    pair_bags = with_bag(_with_pair_words(catalog.join_bags(pairs, row_key), catalog))
    return pair_bags.select(*pairs.columns, _merged_bag())


def word_bag_parts(
    pairs: DataFrame, catalog: Catalog, row_key: str = "id"
) -> DataFrame:
    """Like ``word_bags``, but split very large bags across multiple rows with disjoint sets of words."""
    pair_bags = with_bag(
        _with_pair_words(catalog.join_bag_parts(pairs, row_key), catalog)
    )
    filtered_bag = F.map_filter(
        "bag", lambda word, _: bag_part(word).eqNullSafe(F.col("part"))
    )
    return pair_bags.withColumn("bag", filtered_bag).select(
        *pairs.columns, _merged_bag()
    )


def _merged_bag() -> Column:
    return F.coalesce(
        merge_count_maps(F.col("product_bag"), F.col("bag")), "bag"
    ).alias("bag")


def hashed_bags(pairs: DataFrame, catalog: Catalog, row_key: str = "id") -> DataFrame:
    """Add ``counts``, the bag of words hashed into a sparse vector of ``BAG_WIDTH`` buckets.

    Also adds ``kin``, a grouping key for likely near-duplicates. Pairs share it when their dominant text
    (catalog text or title) is identical.
    """
    pair_words = _with_pair_words(
        catalog.join_words(pairs, row_key, BAG_WIDTH), catalog
    )
    near_duplicate_key = (
        F.when(F.col("bucket_counts").isNotNull(), F.col("product_uid"))
        .when(F.size("product_words") > F.size("words"), F.xxhash64("product_words"))
        .otherwise(F.xxhash64("product_title"))
    )
    combined_df = pair_words.withColumns(
        {
            "kin": near_duplicate_key,
            "words": F.concat("words", F.coalesce("product_words", F.array())),
        }
    )
    return hash_words_and_merge_counts(combined_df, BAG_WIDTH).select(
        *pairs.columns, "counts", "kin"
    )


def hashed_deliveries(deliveries: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute ``hashed_bags`` for a feed batch, which usually references only a small subset of the catalog."""
    return hashed_bags(deliveries, catalog.narrowed_to(deliveries), "delivery_id")


def hashed_with_products(
    pairs: DataFrame, products: DataFrame, catalog: Catalog, row_key: str
) -> DataFrame:
    """Compute the same ``counts`` as ``hashed_bags`` from stored product ``count_vectors`` instead of catalog text."""
    product_ids = materialize(pairs.select("product_uid").distinct())
    bucket_counts = F.map_from_arrays(
        vector_indices("counts"), vector_values("counts").cast("array<long>")
    ).alias("bucket_counts")
    product_counts = broadcast_or_salted_join(
        products, product_ids, ["product_uid"], "product_uid", "left_semi"
    ).select("product_uid", bucket_counts)
    pair_words = _with_pair_words(
        salted_join(pairs, product_counts, ["product_uid"], row_key, "left"), catalog
    )
    return hash_words_and_merge_counts(pair_words, BAG_WIDTH).select(
        *pairs.columns, "counts"
    )


def bag_vocabulary(judgments: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each ``word``'s document frequency (``df``), ``n_occurrences`` and ``grade_sum`` over bags containing it.

    The merged bags are never built. Each product's words are counted once and multiplied by its judgment count,
    so heavily judged products cost no more to process than others.
    """
    pair_bags = with_bag(
        _with_pair_words(repartition_small_input(judgments, "id"), catalog)
    ).select("product_uid", "grade", "bag")
    product_stats = judgments.groupBy("product_uid").agg(
        F.count("*").alias("n_judgments"), F.sum("grade").alias("grades")
    )
    # Catalog words appear in every bag for their product; other words count only for the judgments containing them.
    aggregations = {
        "df": F.coalesce(F.max("n_judgments"), F.count("own_n")),
        "n_occurrences": F.sum(F.coalesce(F.col("n") * F.col("n_judgments"), "own_n")),
        "grade_sum": F.coalesce(F.max("grades"), F.sum("grade")),
    }
    return (
        explode_word_counts(pair_bags, "own_n")
        .unionByName(catalog.word_counts(product_stats), allowMissingColumns=True)
        .groupBy("product_uid", "word")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
