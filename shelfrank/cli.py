"""Command-line interface: ``python -m shelfrank experiment | ingest | train | score | run | list``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.training_set import SELECT_ON
from shelfrank.operators.thresholds import METRICS
from shelfrank.plans import (
    clusters,
    experiment,
    features,
    grading,
    ingest,
    neighbors,
    pairs,
    refresh,
    search,
    studies,
    text,
    vocabulary,
)
from shelfrank.session import build_session
from shelfrank.sources import csv_lines
from shelfrank.sources.outputs import Output
from shelfrank.sources.tables import Tables
from shelfrank.streaming import jobs as feed

_JOB_MODULES = (
    ingest,
    text,
    features,
    vocabulary,
    search,
    pairs,
    neighbors,
    clusters,
    grading,
    studies,
    experiment,
    feed,
    refresh,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _experiment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    paths = {
        "judgments": options.judgments,
        "product_attributes": options.attributes,
        "product_descriptions": options.descriptions,
    }
    if options.stopwords:
        paths["stopword_lines"] = options.stopwords
    tables = Tables(
        spark,
        paths=paths,
        file_format=options.format,
        quarantine=f"{options.output}/quarantine",
    )
    return experiment.run_experiment(
        tables, options.output, options.metric, options.select_on
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest.load_csv_lines(
        csv_lines.read_lines(spark, options.files, options.kind),
        options.kind,
        options.output,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    predictions = grading.train_from_libsvm(spark, options.vectors, options.output)
    saved_predictions = Output(spark, f"{options.output}/predictions").replace_table(
        predictions
    )
    return saved_predictions.select("method", "test_mse").distinct()


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return grading.score_with_saved_forest(
        Tables(spark, options.tables), options.output
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    result = (
        job(spark, options.tables, work_dir=options.output)
        if accepts_work_dir
        else job(spark, options.tables)
    )
    return (
        Output(spark, f"{options.output}/{options.job}").replace_table(result)
        if options.output
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Search relevance analytics for product catalogs."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    experiment_parser = subparsers.add_parser(
        "experiment", help="score five grade models and three similarity clusterings"
    )
    experiment_parser.add_argument(
        "--judgments", required=True, help="id, product, title, search and relevance"
    )
    experiment_parser.add_argument(
        "--attributes", required=True, help="product, name and value"
    )
    experiment_parser.add_argument(
        "--descriptions", required=True, help="product and description"
    )
    experiment_parser.add_argument(
        "--stopwords", help="a text file of stop words; by default Spark's English list"
    )
    experiment_parser.add_argument(
        "--format",
        choices=("csv", "parquet"),
        help="of the three sources; by default from their names",
    )
    experiment_parser.add_argument(
        "--metric",
        choices=METRICS,
        default="f1-score",
        help="how to score the clusterings",
    )
    experiment_parser.add_argument(
        "--select-on",
        choices=SELECT_ON,
        default="train",
        help="the rows that choose the features",
    )
    experiment_parser.add_argument(
        "--output",
        required=True,
        help="folder for vectors, models and scores; a rerun resumes from it",
    )
    experiment_parser.set_defaults(action=_experiment)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load header CSV files into a typed table and a quarantine"
    )
    ingest_parser.add_argument("kind", choices=csv_lines.FIELDS)
    ingest_parser.add_argument(
        "--files", required=True, help="a file, a folder or a glob"
    )
    ingest_parser.add_argument("--output", required=True)
    ingest_parser.set_defaults(action=_ingest)

    train_parser = subparsers.add_parser(
        "train", help="fit the five grade models on LibSVM files, without any text work"
    )
    train_parser.add_argument(
        "--vectors", required=True, help="a file, a folder or a glob"
    )
    train_parser.add_argument("--output", required=True)
    train_parser.set_defaults(action=_train)

    score_parser = subparsers.add_parser(
        "score", help="score the feed with a saved forest, without fitting anything"
    )
    score_parser.add_argument("--tables", required=True)
    score_parser.add_argument(
        "--output",
        required=True,
        help="the folder in which the job score_new_pairs saved its model",
    )
    score_parser.set_defaults(action=_score)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("--tables", required=True)
    run_parser.add_argument(
        "--output",
        help="folder for the result and for whatever the job keeps between runs",
    )
    run_parser.set_defaults(action=_run)

    subparsers.add_parser("list", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.action(spark, options).show(options.show, truncate=60)
