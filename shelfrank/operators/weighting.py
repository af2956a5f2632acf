"""TF-IDF weighting of hashed term counts, and L2-normalized vectors for searches and descriptions."""

from functools import partial

from pyspark.ml.feature import IDF, IDFModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import vector_indices, vector_values
from shelfrank.functions.scores import idf
from shelfrank.functions.text import lowercase_text
from shelfrank.operators.catalog import Catalog, description_texts
from shelfrank.operators.hashing import hash_words
from shelfrank.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    repartition_small_input,
)
from shelfrank.operators.words import StopWords, explode_words
from shelfrank.runtime import run_concurrently, materialize

SEARCH_WIDTH = 144
DESCRIPTION_WIDTH = 1_000
ASSEMBLED_WIDTH = DESCRIPTION_WIDTH + SEARCH_WIDTH


def fit_idf(staged: DataFrame) -> IDFModel | None:
    """Fit an IDF model from ``counts`` to ``features``, one document per row. Return None for empty input."""
    return (
        None
        if staged.isEmpty()
        else IDF(inputCol="counts", outputCol="features").fit(staged)
    )


def apply_idf(df: DataFrame, model: IDFModel | None) -> DataFrame:
    """Replace ``counts`` with the TF-IDF vector ``features``."""
    return (
        model.transform(df).drop("counts")
        if model
        else df.withColumnRenamed("counts", "features")
    )


def tfidf(df: DataFrame) -> DataFrame:
    """Fit IDF on ``df`` and replace ``counts`` with the TF-IDF vector ``features``."""
    staged = materialize(df)
    return apply_idf(staged, fit_idf(staged))


def _normalized_tfidf(counts: DataFrame) -> DataFrame:
    """Compute L2-normalized TF-IDF vectors. Buckets present in every document have zero weight and are dropped."""
    normalized = Normalizer(inputCol="features", outputCol="unit").transform(
        tfidf(counts)
    )
    entries = F.zip_with(
        vector_indices("unit"),
        vector_values("unit"),
        lambda i, w: F.struct(i.alias("i"), w.alias("w")),
    )
    positive = normalized.withColumn(
        "entries", F.filter(entries, lambda entry: entry["w"] > 0)
    )
    vector_cols = F.col("entries.i").alias("indices"), F.col("entries.w").alias(
        "values"
    )
    return positive.select(
        *(name for name in counts.columns if name != "counts"), *vector_cols
    )


def with_search_words(judgments: DataFrame, stopwords: StopWords) -> DataFrame:
    """Add a ``words`` column with the lowercased tokens of the raw search term, excluding stop words."""
    return stopwords.with_words(
        repartition_small_input(judgments, "id"), lowercase_text("search_term")
    )


def search_vectors(
    judgments: DataFrame, stopwords: StopWords, *extra_cols: str
) -> DataFrame:
    """Return each judgment's ``id`` and normalized TF-IDF search vector, as ``indices`` and ``values``."""
    words = with_search_words(judgments, stopwords).select("id", *extra_cols, "words")
    return _normalized_tfidf(hash_words(words, SEARCH_WIDTH))


def product_vectors(descriptions: DataFrame, stopwords: StopWords) -> DataFrame:
    """Combine the descriptions per ``product_uid`` into a normalized TF-IDF vector, as ``indices`` and ``values``."""
    raw_catalog = Catalog(
        description_texts(descriptions), stopwords, rewrite_units=False
    )
    return _normalized_tfidf(raw_catalog.count_vectors(DESCRIPTION_WIDTH))


def assembled_vectors(
    judgments: DataFrame, descriptions: DataFrame, stopwords: StopWords
) -> DataFrame:
    """Return ``id``, ``grade`` and the concatenated product and search vectors for judgments with a description."""
    searches, products = run_concurrently(
        judgments.sparkSession,
        [
            lambda: search_vectors(judgments, stopwords, "product_uid", "grade"),
            lambda: product_vectors(descriptions, stopwords),
        ],
    )
    products = products.toDF("product_uid", "product_indices", "product_values")
    search_indices = F.transform("indices", lambda bucket: bucket + DESCRIPTION_WIDTH)
    return salted_join(searches, products, ["product_uid"], "id").select(
        "id",
        "grade",
        F.concat("product_indices", search_indices).alias("indices"),
        F.concat("product_values", "values").alias("values"),
    )


def word_vectors(searches: DataFrame, catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Materialize normalized TF-IDF vectors for searches and products over the catalog vocabulary, without hashing.

    A product's L2 norm covers all its words, but its vector retains only words that occur in some search.
    """
    spark = searches.sparkSession
    term_freq = F.col("n")
    search_words = explode_words(
        catalog.clean(searches.withColumnRenamed("search_term", "text")), "id"
    )
    search_counts, product_counts, n_products = run_concurrently(
        spark,
        [
            lambda: materialize(
                search_words.groupBy("id", "word").agg(F.count("*").alias("n"))
            ),
            lambda: catalog.word_counts(staged=True),
            catalog.product_count,
        ],
    )
    vocabulary = materialize(
        product_counts.unionByName(search_counts, allowMissingColumns=True)
        .groupBy("word")
        .agg(F.count("product_uid").alias("df"), F.count("id").alias("n_searches"))
        .where(F.col("df").between(1, n_products - 1))
        .withColumn(
            "word_no", F.when(F.col("n_searches") > 0, F.monotonically_increasing_id())
        )
        .select("word", "word_no", idf(n_products, F.col("df")).alias("idf"))
    )

    def build_normalized_vectors(counts: DataFrame) -> DataFrame:
        weight = term_freq * F.col("idf")
        search_word_entry = F.when(
            F.col("word_no").isNotNull(), F.struct("word_no", weight.alias("weight"))
        )
        vectors = (
            broadcast_or_salted_join(
                counts.toDF("id", "word", "n"), vocabulary, ["word"], "id"
            )
            .groupBy("id")
            .agg(
                F.collect_list(search_word_entry).alias("kept"),
                F.sqrt(F.sum(weight * weight)).alias("length"),
            )
        )
        normalized = F.transform("kept.weight", lambda value: value / F.col("length"))
        return materialize(
            vectors.select(
                "id", F.col("kept.word_no").alias("indices"), normalized.alias("values")
            )
        )

    return tuple(
        run_concurrently(
            spark,
            [
                partial(build_normalized_vectors, counts)
                for counts in (search_counts, product_counts)
            ],
        )
    )
