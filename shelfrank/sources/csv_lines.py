"""Strict parsing of raw CSV files, one physical line per record.

Spark's built-in CSV reader silently repairs malformed quoting. This parser rejects such lines and records the reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.grades import parse_grade
from shelfrank.runtime import materialize

# Field names for each file kind, in column order.
FIELDS = {
    "judgments": ("id", "product_uid", "product_title", "search_term", "grade"),
    "attributes": ("product_uid", "attr_name", "attr_value"),
    "descriptions": ("product_uid", "product_description"),
}
KEY_FIELDS = ("id", "product_uid")
SKIPPED_OUTCOMES = ("header", "empty")

# A quoted field with backslash escapes, or an unquoted one. Possessive quantifiers avoid stack overflow on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|(?!")[^,]*+)'
_KEY_PATTERN = r"\A[0-9]{1,18}\z"


def read_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the files at ``path`` as numbered physical lines. Large files are still read in parallel splits."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("raw_line"),
    )
    lines = materialize(lines)
    splits = lines.groupBy("file_name", "split").agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("n")
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("n")
    offsets = splits.select(
        "file_name", "split", (lines_before - F.col("first_id") + 1).alias("shift")
    )
    line_no = (F.col("line_id") + F.col("shift")).cast("int").alias("line_no")
    numbered = lines.join(offsets, ["file_name", "split"])
    return numbered.select(
        "line_id", "file_name", F.lit(kind).alias("file_kind"), line_no, "raw_line"
    )


def _parse_field(raw: Column) -> Column:
    unquoted = F.regexp_replace(
        raw.substr(F.lit(2), F.length(raw) - 2), r'\\(["\\])', "$1"
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``fields`` (null if empty) and an ``outcome``: ``accepted``, or the skip or rejection reason."""
    line = F.col("raw_line")
    kind = F.col("file_kind")
    fields = F.col("fields")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"(?s)\G({_FIELD_PATTERN}),"), 1
    )
    field_counts = F.create_map(
        *(
            F.lit(item)
            for kind_name, field_names in FIELDS.items()
            for item in (kind_name, len(field_names))
        )
    )
    outcome = (
        F.when(~kind.isin(*FIELDS), "unknown_kind")
        .when(F.col("line_no") == 1, "header")
        .when(line == "", "empty")
        .when(
            ~line.rlike(rf"(?s)\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            "bad_quoting",
        )
        .when(F.size(fields) != field_counts[kind], "bad_field_count")
        .when(F.get(fields, 0).isNull(), "missing_key")
        .when(~F.get(fields, 0).rlike(_KEY_PATTERN), "bad_key")
        .when((kind == "judgments") & ~F.get(fields, 1).rlike(_KEY_PATTERN), "bad_key")
        .otherwise("accepted")
    )
    return lines.withColumn("fields", F.transform(raw_fields, _parse_field)).withColumn(
        "outcome", outcome
    )


def _cast_field(name: str, field: Column) -> Column:
    if name in KEY_FIELDS:
        return field.try_cast("long")
    return parse_grade(field) if name == "grade" else field


def get_accepted_rows(classified: DataFrame, kind: str) -> DataFrame:
    """Return the accepted lines of the given file kind as typed columns, along with ``line_id``."""
    columns = [
        _cast_field(name, F.get("fields", index)).alias(name)
        for index, name in enumerate(FIELDS[kind])
    ]
    return classified.where(
        (F.col("file_kind") == kind) & (F.col("outcome") == "accepted")
    ).select("line_id", *columns)


def get_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location, raw text and rejection ``reason``."""
    malformed = classified.where(~F.col("outcome").isin("accepted", *SKIPPED_OUTCOMES))
    return malformed.select(
        "line_id", "file_name", "line_no", "raw_line", F.col("outcome").alias("reason")
    )
