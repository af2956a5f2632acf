"""Ingestion jobs for CSV and LibSVM source files. Malformed lines are quarantined.

Each load writes ``accepted`` and ``quarantine`` as one output version, so a rerun replaces both together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.bags import BAG_WIDTH
from shelfrank.operators.skew import repartition_small_input
from shelfrank.runtime import materialize, resolve_work_dir
from shelfrank.sources import csv_lines, libsvm
from shelfrank.sources.outputs import Output
from shelfrank.sources.tables import read_table


def _store(
    accepted: DataFrame, quarantine: DataFrame, name: str, work_dir: str | None
) -> DataFrame:
    spark = accepted.sparkSession

    def write(path: str) -> None:
        accepted.write.parquet(f"{path}/accepted")
        quarantine.write.parquet(f"{path}/quarantine")

    version_path = Output(spark, f"{resolve_work_dir(spark, work_dir)}/{name}").replace(
        write
    )
    return spark.read.schema(accepted.schema).parquet(f"{version_path}/accepted")


def load_csv_lines(
    lines: DataFrame, kind: str, work_dir: str | None = None
) -> DataFrame:
    """Write the accepted and rejected lines for one file kind, and return the stored, typed accepted rows."""
    classified = materialize(
        csv_lines.classify_lines(
            repartition_small_input(lines.where(F.col("file_kind") == kind), "line_id")
        )
    )
    return _store(
        csv_lines.get_accepted_rows(classified, kind),
        csv_lines.get_rejected_rows(classified),
        kind,
        work_dir,
    )


def ingest_judgment_files(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the judgment files. Rows with a non-numeric grade are kept, with the grade set to null."""
    return load_csv_lines(read_table(spark, folder, "csv_lines"), "judgments", work_dir)


def ingest_attribute_files(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the product attribute files. Lines without a product ID are quarantined."""
    return load_csv_lines(
        read_table(spark, folder, "csv_lines"), "attributes", work_dir
    )


def ingest_description_files(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the product description files. Multiline records are not reassembled."""
    return load_csv_lines(
        read_table(spark, folder, "csv_lines"), "descriptions", work_dir
    )


def audit_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report the line count and first line number per source file and validation outcome, ahead of ingestion."""
    return (
        csv_lines.classify_lines(
            repartition_small_input(read_table(spark, folder, "csv_lines"), "line_id")
        )
        .groupBy("file_name", "file_kind", "outcome")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def split_vector_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split LibSVM lines into valid labeled sparse vectors and malformed lines with a rejection reason."""
    outcome = F.col("outcome")
    parsed = libsvm.parse_lines(repartition_small_input(lines, "line_id"), BAG_WIDTH)
    parsed = materialize(
        parsed.withColumn("raw_line", F.when(outcome != "accepted", F.col("raw_line")))
    )
    return (
        parsed.where(outcome == "accepted").select(
            "line_id", "label", "buckets", "weights"
        ),
        parsed.where(~outcome.isin("accepted", "skipped")).select(
            "line_id", "raw_line", outcome.alias("reason")
        ),
    )


def load_vector_lines(lines: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Write the valid LibSVM vectors, quarantine malformed lines, and return the stored vectors."""
    return _store(*split_vector_lines(lines), "vectors", work_dir)


def read_labeled_vectors(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Load a stored LibSVM training set as labeled sparse vectors. Malformed lines are quarantined in full."""
    return load_vector_lines(read_table(spark, folder, "vector_lines"), work_dir)
