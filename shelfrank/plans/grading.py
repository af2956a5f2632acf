"""Grade prediction jobs: baselines, one training job per model, and batch scoring with a saved model."""

from functools import partial, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.arrays import sparse_vector
from shelfrank.functions.grades import is_test, is_train, assign_split
from shelfrank.functions.scores import squared_error
from shelfrank.models.feature_steps import FeatureSteps
from shelfrank.models.methods import METHODS, fitted_trees, predict, with_held_out_error
from shelfrank.models.training_set import N_FEATURES, TrainingSet
from shelfrank.models.trees import load_trees, save_trees
from shelfrank.models.workspace import Workspace
from shelfrank.operators.bags import hashed_deliveries
from shelfrank.operators.search_match import OVERLAP_COLUMNS, SIMILARITY_COLUMNS
from shelfrank.plans.features import (
    export_libsvm,
    graded_vectors,
    reduce_stored_vectors,
    reduce_vectors,
)
from shelfrank.plans.ingest import load_vector_lines
from shelfrank.plans.search import graded_measures
from shelfrank.runtime import run_concurrently, create_small_df, resolve_work_dir
from shelfrank.sources import libsvm
from shelfrank.sources.outputs import Output
from shelfrank.sources.tables import Tables


def baseline_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test MSE of predicting the mean training grade globally, per search term and per product.

    All test rows of a key share one prediction, so the error follows from their mean and variance without a join.
    """
    graded = Tables(spark, folder).graded
    train_grade, test_grade = (
        F.when(split, F.col("grade")) for split in (is_train(), is_test())
    )
    global_mean = F.lit(graded.agg(F.avg(train_grade)).first()[0]).cast("double")
    keys = {
        "global_mean": F.lit(""),
        "search_mean": F.col("search_term"),
        "product_mean": F.col("product_uid"),
    }
    key_map = F.create_map(
        *(
            part
            for name, key in keys.items()
            for part in (F.lit(name), key.cast("string"))
        )
    )
    group_stats = (
        graded.select("grade", "split", F.explode(key_map).alias("baseline", "key"))
        .groupBy("baseline", "key")
        .agg(
            F.when(F.col("key").isNotNull(), F.avg(train_grade)).alias("own_mean"),
            F.count(test_grade).alias("n"),
            F.avg(test_grade).alias("grade"),
            F.var_pop(test_grade).alias("variance"),
        )
    )
    all_baselines = create_small_df(
        spark, [{"baseline": name, "n": 0} for name in keys], "baseline string, n long"
    )
    uses_fallback = F.col("own_mean").isNull() & (F.col("baseline") != "global_mean")
    group_sse = F.col("n") * (
        F.col("variance") + squared_error(F.coalesce("own_mean", global_mean))
    )
    return (
        group_stats.unionByName(all_baselines, allowMissingColumns=True)
        .groupBy("baseline")
        .agg(
            F.sum("n").alias("n_test"),
            F.sum(F.col("n") * uses_fallback.cast("int")).alias("n_fallback"),
            F.try_divide(F.sum(group_sse), F.sum("n")).alias("test_mse"),
        )
    )


def grade_noise_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the irreducible error from the grade variance of search-product pairs graded more than once."""
    regraded = (
        Tables(spark, folder)
        .graded.dropna(subset=["search_term", "product_uid"])
        .groupBy("search_term", "product_uid")
        .agg(
            F.count("*").alias("n"),
            F.var_samp("grade").alias("variance"),
            (F.min("relevant") < F.max("relevant")).alias("disputed"),
        )
        .where("n > 1")
    )
    dof = F.col("n") - 1
    return regraded.agg(
        F.count("*").alias("n_regraded"),
        F.count_if("disputed").alias("n_disputed"),
        (F.sum(dof * F.col("variance")) / F.sum(dof)).alias("noise_mse"),
    )


def _run_model_job(
    spark: SparkSession, folder: str, work_dir: str | None, method: str
) -> DataFrame:
    """Store the TF-IDF vectors, select 50 features from the stored copy, fit, and predict every graded judgment."""
    workspace = Workspace(spark, resolve_work_dir(spark, work_dir))
    stored_vectors = workspace.vectors(
        lambda: graded_vectors(Tables(spark, folder)).rows
    )
    return with_held_out_error(
        workspace.predictions(method, TrainingSet.select(stored_vectors))
    )


def decision_tree_job(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a regression tree of depth 20, and report its predictions and test error."""
    return _run_model_job(spark, folder, work_dir, "decision_tree")


def random_forest_job(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a random forest of 50 trees, and report its predictions and test error."""
    return _run_model_job(spark, folder, work_dir, "random_forest")


def boosted_trees_job(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload 30 gradient-boosted trees of depth 8, and report their predictions and test error."""
    return _run_model_job(spark, folder, work_dir, "boosted_trees")


def linear_regression_job(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a least-squares model without intercept, and report its predictions and test error."""
    return _run_model_job(spark, folder, work_dir, "linear_regression")


def naive_bayes_job(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Fit multinomial naive Bayes with the grades as classes, and report its predictions and test error."""
    return _run_model_job(spark, folder, work_dir, "naive_bayes")


def forest_on_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the grade with a random forest on the eight overlap and similarity metrics instead of word features."""
    feature_names = [*OVERLAP_COLUMNS, *SIMILARITY_COLUMNS]
    # Round so that trees cannot split on floating-point differences caused by summation order.
    features = array_to_vector(F.array(*(F.round(name, 12) for name in feature_names)))
    examples = TrainingSet.of(
        graded_measures(Tables(spark, folder)).withColumn("features", features),
        feature_names,
    )
    return with_held_out_error(predict("random_forest", examples))


def _train_and_evaluate_models(reduced_vectors: DataFrame, work_dir: str) -> DataFrame:
    """Fit all five models on the reduced LibSVM vectors and return their predictions and test errors."""
    spark = reduced_vectors.sparkSession
    weights = F.map_from_arrays(F.sequence(F.lit(0), F.lit(N_FEATURES - 1)), "features")
    labeled = reduced_vectors.select(
        F.col("line_id").alias("id"),
        assign_split(F.col("line_id")).alias("split"),
        F.col("label").alias("grade"),
        sparse_vector(
            N_FEATURES, F.map_filter(weights, lambda _, weight: weight != 0)
        ).alias("features"),
    )
    examples = TrainingSet.of(labeled, list(range(N_FEATURES)))
    workspace = Workspace(spark, work_dir)

    def evaluate_model(method: str) -> DataFrame:
        scored = with_held_out_error(workspace.predictions(method, examples))
        return scored.select(F.lit(method).alias("method"), "*").withColumnsRenamed(
            {"id": "line_id", "grade": "label"}
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(evaluate_model, method) for method in METHODS]
        ),
    )


def train_from_libsvm(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """Fit and compare all five models on the LibSVM files at ``path``. Malformed lines are quarantined."""
    return _train_and_evaluate_models(
        reduce_vectors(load_vector_lines(libsvm.read_lines(spark, path), work_dir)),
        work_dir,
    )


def retrain_from_stored_vectors(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and compare all five models on a stored LibSVM training set, skipping text preprocessing."""
    return _train_and_evaluate_models(
        reduce_stored_vectors(spark, folder), resolve_work_dir(spark, work_dir)
    )


def retrain_from_exported_vectors(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and compare all five models on the LibSVM export in ``work_dir``, creating the export if it is missing."""
    resolved_dir = resolve_work_dir(spark, work_dir)
    exported = Output(spark, f"{resolved_dir}/libsvm").current()
    return train_from_libsvm(
        spark,
        (
            exported.path
            if exported
            else export_libsvm(Tables(spark, folder), resolved_dir)
        ),
        resolved_dir,
    )


def save_forest(tables: Tables, output: Output) -> str | None:
    """Fit and save the feature steps and forest as one version. Return its path, or None with no training rows."""
    vectors = graded_vectors(tables)
    examples = TrainingSet.select(vectors.rows)

    def write(path: str) -> None:
        FeatureSteps(vectors.idf, examples.names).save(path)
        save_trees(fitted_trees("random_forest", examples), f"{path}/forest")

    return output.replace(write) if examples.n_train else None


def apply_saved_forest(bags: DataFrame, path: str) -> DataFrame:
    """Add a ``prediction`` column to hashed bags of words, using only the artifacts written by ``save_forest``."""
    return load_trees("random_forest", f"{path}/forest").transform(
        FeatureSteps.load(path).transform(bags)
    )


def score_new_pairs(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a forest on the judgments, score every delivery with the reloaded model, and store the scores."""
    tables = Tables(spark, folder)
    resolved_dir = resolve_work_dir(spark, work_dir)
    return _score_and_store_deliveries(
        tables,
        save_forest(tables, Output(spark, f"{resolved_dir}/scoring_model")),
        resolved_dir,
    )


def score_with_saved_forest(tables: Tables, work_dir: str) -> DataFrame:
    """Score every delivery with the forest saved by ``score_new_pairs`` and store the scores, without retraining."""
    saved_model = Output(tables.spark, f"{work_dir}/scoring_model").current()
    if not saved_model:
        raise FileNotFoundError(
            f"No finished model in {work_dir}/scoring_model; run score_new_pairs first."
        )
    return _score_and_store_deliveries(tables, saved_model.path, work_dir)


def _score_and_store_deliveries(
    tables: Tables, model_path: str | None, work_dir: str
) -> DataFrame:
    if model_path:
        scored = apply_saved_forest(
            hashed_deliveries(tables.deliveries, tables.catalog), model_path
        )
    else:
        scored = tables.deliveries.limit(0).withColumn("prediction", F.col("grade"))
    scores = scored.select("delivery_id", "id", "grade", "prediction")
    return Output(tables.spark, f"{work_dir}/delivery_scores").replace_table(scores)
