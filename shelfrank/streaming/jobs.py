"""Streaming jobs that incrementally update tables from the judgment feed.

Each job processes the deliveries that have arrived since its last run with the same ``work_dir``
and returns its table. Results are independent of arrival order and micro-batch boundaries.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.files import fingerprint_input_files
from shelfrank.functions.arrays import vector_indices, vector_values
from shelfrank.functions.scores import idf, squared_error
from shelfrank.functions.text import normalize_text, pair_text
from shelfrank.models.feature_steps import FeatureSteps
from shelfrank.models.naive_bayes import NaiveBayesModel, fit_classes
from shelfrank.models.training_set import TrainingSet, labeled_vectors
from shelfrank.operators.bags import BAG_WIDTH, hashed_with_products
from shelfrank.operators.corrections import (
    VERSION_SCHEMA,
    latest_versions,
    original_versions,
)
from shelfrank.operators.words import explode_word_counts, with_bag
from shelfrank.runtime import materialize, resolve_work_dir
from shelfrank.sources.outputs import Output
from shelfrank.sources.tables import Tables
from shelfrank.streaming.batch_table import AppendTable, UpsertTable
from shelfrank.streaming.feed import process_feed

# Sentinel key for the total document count in the word counts. Tokens are never empty, so it cannot collide.
ALL_DOCUMENTS_KEY = ""


def _create_running_totals_table(
    spark: SparkSession, folder: str, key: str, schema: str
) -> UpsertTable:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in df.columns if name != key)
        )

    return UpsertTable(spark, folder, schema, key, sum_by_key)


def _build_delivery_hasher(tables: Tables, work_path: str) -> Callable[..., DataFrame]:
    """Build a feature hasher, caching the catalog's count vectors under ``work_path`` until its input files change."""
    catalog = tables.catalog
    path, _ = Output(tables.spark, f"{work_path}/product_counts").reuse_or_replace(
        lambda output_path: catalog.count_vectors(BAG_WIDTH).write.parquet(output_path),
        fingerprint_input_files(catalog.texts)
        + fingerprint_input_files(catalog.stopwords.table),
    )
    products = tables.spark.read.parquet(path)
    return partial(
        hashed_with_products, products=products, catalog=catalog, row_key="delivery_id"
    )


def _build_grade_predictor(
    tables: Tables, work_path: str
) -> Callable[[DataFrame], DataFrame] | None:
    """Build a naive Bayes predictor, fitting and saving it only once so that restarts score with the same model.

    Training and scoring share the cached product count vectors, so the catalog is cleaned only once.
    """
    model_output = Output(tables.spark, f"{work_path}/feed_model")
    hash_features = _build_delivery_hasher(tables, work_path)
    if not model_output.current():
        bags = hash_features(tables.judgments, row_key="id")
        vectors = labeled_vectors(
            materialize(bags.select("id", "split", "grade", "counts"))
        )
        training_set = TrainingSet.select(vectors.rows)
        if not training_set.n_train:
            return None

        def fit_and_save(path: str) -> None:
            FeatureSteps(vectors.idf, training_set.names).save(path)
            fit_classes(training_set.train, len(training_set.names)).write.parquet(
                f"{path}/classes"
            )

        model_output.replace(fit_and_save)
    model_path = model_output.current().path
    steps = FeatureSteps.load(model_path)
    model = NaiveBayesModel.of(tables.spark.read.parquet(f"{model_path}/classes"))
    return lambda deliveries: model.transform(
        materialize(steps.transform(hash_features(deliveries))), "delivery_id"
    )


def stream_hashed_bags(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Clean incoming pairs, enrich them with product catalog text, and store them as hashed count vectors."""
    tables = Tables(spark, folder)
    work_path = resolve_work_dir(spark, work_dir)
    schema = "delivery_id long, id long, buckets array<int>, counts array<long>"
    table = AppendTable(spark, f"{work_path}/hashed_bags", schema)
    hash_features = _build_delivery_hasher(tables, work_path)

    def vectorize(deliveries: DataFrame) -> DataFrame:
        return hash_features(deliveries).select(
            "delivery_id",
            "id",
            vector_indices("counts").alias("buckets"),
            vector_values("counts").cast("array<long>").alias("counts"),
        )

    return process_feed(folder, table, vectorize)


def stream_score_pairs(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the grade of each incoming pair with a naive Bayes model fitted once, before the stream starts."""
    work_path = resolve_work_dir(spark, work_dir)
    table = AppendTable(
        spark,
        f"{work_path}/predictions",
        "delivery_id long, id long, prediction double",
    )
    predict = _build_grade_predictor(Tables(spark, folder), work_path)
    if predict is None:
        return table.read()
    return process_feed(
        folder,
        table,
        lambda deliveries: predict(deliveries).select(
            "delivery_id", "id", "prediction"
        ),
    )


def stream_daily_error(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor the naive Bayes model's daily mean squared error. Late-arriving grades count toward their event date."""
    work_path = resolve_work_dir(spark, work_dir)
    schema = "judged_on date, n_deliveries long, n_graded long, squared_error double"
    table = _create_running_totals_table(
        spark, f"{work_path}/daily_error", "judged_on", schema
    )
    predict = _build_grade_predictor(Tables(spark, folder), work_path)

    def compute_errors(deliveries: DataFrame) -> DataFrame:
        return predict(deliveries.where(F.col("judged_at").isNotNull())).select(
            F.to_date("judged_at").alias("judged_on"),
            F.lit(1).alias("n_deliveries"),
            F.col("grade").isNotNull().cast("int").alias("n_graded"),
            squared_error().alias("squared_error"),
        )

    daily_totals = (
        table.read() if predict is None else process_feed(folder, table, compute_errors)
    )
    return daily_totals.select(
        "judged_on",
        "n_deliveries",
        "n_graded",
        F.try_divide("squared_error", "n_graded").alias("mse"),
    )


def stream_document_frequency(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain running document frequencies and IDF for the words in incoming titles and search terms."""
    stopwords = Tables(spark, folder).stopwords
    work_path = resolve_work_dir(spark, work_dir)
    table = _create_running_totals_table(
        spark,
        f"{work_path}/word_counts",
        "word",
        "word string, df long, n_occurrences long",
    )

    def count_words(deliveries: DataFrame) -> DataFrame:
        tokenized = stopwords.with_words(deliveries, normalize_text(pair_text()))
        documents = tokenized.select(
            F.lit(1).alias("df"),
            F.array_append("words", ALL_DOCUMENTS_KEY).alias("words"),
        )
        return explode_word_counts(with_bag(documents), "n_occurrences")

    counts = process_feed(folder, table, count_words)
    is_word = F.col("word") != ALL_DOCUMENTS_KEY
    n_documents = counts.where(~is_word).agg(F.zeroifnull(F.sum("df"))).first()[0]
    return counts.where(is_word).withColumn("idf", idf(n_documents, F.col("df")))


def stream_merge_judgments(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected judgments into a stored copy of the judgments, keeping the latest version per id."""
    work_path = resolve_work_dir(spark, work_dir)
    table = UpsertTable(
        spark, f"{work_path}/merged_judgments", VERSION_SCHEMA, "id", latest_versions
    )
    table.start_from(original_versions(Tables(spark, folder).judgments))
    return process_feed(folder, table, lambda deliveries: deliveries).drop("judged_at")
