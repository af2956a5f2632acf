"""Ingestion of Parquet or CSV (with header) under arbitrary column names. Invalid rows are rejected with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.skew import broadcast_or_salted_join
from shelfrank.runtime import materialize
from shelfrank.sources import csv_lines


def read_by_position(
    spark: SparkSession,
    path: str,
    kind: str,
    schema: str,
    file_format: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows in ``schema``, and rejected rows as ``file_name``, ``line_no``, ``raw_line`` and ``reason``.

    The format is inferred from the path unless specified. Malformed CSV lines and judgments without an id are
    rejected. Judgments are deduplicated by id, keeping the first by file name and then line number.
    """
    fields = StructType.fromDDL(schema).fields
    if (file_format or _infer_format(path)) == "csv":
        rows = csv_lines.classify_lines(csv_lines.read_lines(spark, path, kind))
        raw_columns = [F.get("fields", index) for index in range(len(fields))]
    else:
        rows, raw_columns = _read_parquet_lines(
            spark, path, [field.name for field in fields]
        ), [F.col(f.name) for f in fields]
    typed_columns = [
        column.try_cast(field.dataType).alias(field.name)
        for column, field in zip(raw_columns, fields, strict=True)
    ]
    rows = rows.select(
        *typed_columns,
        "file_name",
        F.col("line_no").cast("long"),
        "raw_line",
        "outcome"
    )
    if kind == "judgments":
        rows = _flag_duplicate_ids(materialize(rows))

    outcome = F.col("outcome")
    rejected = rows.where(~outcome.isin("accepted", *csv_lines.SKIPPED_OUTCOMES))
    return (
        rows.where(outcome == "accepted").select(*(field.name for field in fields)),
        rejected.select("file_name", "line_no", "raw_line", outcome.alias("reason")),
    )


def _infer_format(path: str) -> str:
    return "csv" if ".csv" in path.rstrip("/").rsplit("/", 1)[-1].lower() else "parquet"


def _read_parquet_lines(
    spark: SparkSession, path: str, column_names: list[str]
) -> DataFrame:
    with_metadata = spark.read.parquet(path).select(
        "*", "_metadata.file_path", F.col("_metadata.row_index") + 1
    )
    line_columns = {
        "raw_line": F.to_json(F.struct(*column_names)),
        "outcome": F.lit("accepted"),
    }
    return with_metadata.toDF(*column_names, "file_name", "line_no").withColumns(
        line_columns
    )


def _flag_duplicate_ids(rows: DataFrame) -> DataFrame:
    location = F.struct("file_name", "line_no")
    outcome = F.col("outcome")
    id_stats = (
        rows.where(outcome == "accepted")
        .groupBy("id")
        .agg(F.min(location).alias("first"), F.count("*").alias("n"))
    )
    duplicate_ids = materialize(
        id_stats.where("n > 1")
        .select("id", "first.*")
        .toDF("id", "first_file", "first_line")
    )
    is_duplicate = (F.col("file_name") != F.col("first_file")) | (
        F.col("line_no") != F.col("first_line")
    )
    reason = (
        F.when(outcome != "accepted", outcome)
        .when(F.isnull("id"), "missing_key")
        .when(is_duplicate, "repeated_id")
    )
    return broadcast_or_salted_join(
        rows, duplicate_ids, ["id"], "line_no", "left"
    ).withColumn("outcome", reason.otherwise(outcome))
