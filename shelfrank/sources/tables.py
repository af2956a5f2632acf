"""Input table schemas, and readers for Parquet and CSV with a header row."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.grades import parse_grade, relevant_flag, assign_split
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.words import StopWords
from shelfrank.sources.delivered import read_by_position
from shelfrank.sources.outputs import Output

_PAIR_SCHEMA = "id long, product_uid long, product_title string, search_term string, relevance string"

SCHEMAS = {
    "judgments": _PAIR_SCHEMA,
    "product_attributes": "product_uid long, attr_name string, attr_value string",
    "product_descriptions": "product_uid long, product_description string",
    "stopword_lines": "raw_line string",
    "judgment_feed": f"delivery_id long, {_PAIR_SCHEMA}, judged_at timestamp_ntz",
    "csv_lines": "line_id long, file_name string, file_kind string, line_no int, raw_line string",
    "vector_lines": "line_id long, raw_line string",
}

_FILE_KINDS = {
    "judgments": "judgments",
    "product_attributes": "attributes",
    "product_descriptions": "descriptions",
}

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_stopwords(spark: SparkSession, path: str | None) -> StopWords:
    """Read stop words from a text file or a ``.parquet`` table of lines, defaulting to Spark's English list."""
    if path is None:
        return StopWords.english(spark)
    return StopWords(
        spark.read.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else spark.read.text(path)
    )


def with_grades(pairs: DataFrame) -> DataFrame:
    """Replace the ``relevance`` string with ``grade``, ``relevant`` and ``split``, all null for an ungraded pair."""
    grade = F.col("grade")
    return (
        pairs.withColumn("grade", parse_grade("relevance"))
        .withColumns(
            {
                "relevant": relevant_flag(grade),
                "split": F.when(grade.isNotNull(), assign_split(F.col("id"))),
            }
        )
        .drop("relevance")
    )


@dataclass(frozen=True)
class Tables:
    """The input tables in a folder. Each is loaded lazily, so a job needs only the tables that it reads.

    ``paths`` overrides table locations with Parquet or CSV (with header) sources, whose columns are mapped by position.
    Their rejected rows are counted in the log and written to the ``quarantine`` folder, if one is set.
    """

    spark: SparkSession
    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    file_format: str | None = None
    quarantine: str | None = None

    def _open(self, name: str) -> DataFrame:
        if name in self.paths:
            return self._open_delivered(name)
        if self.folder is None:
            raise ValueError(
                f"Give a path for {name}, or a folder that holds {name}.parquet."
            )
        return read_table(self.spark, self.folder, name)

    def _open_delivered(self, name: str) -> DataFrame:
        path = self.paths[name]
        accepted, rejected = read_by_position(
            self.spark, path, _FILE_KINDS[name], SCHEMAS[name], self.file_format
        )
        if self.quarantine:
            rejected = Output(self.spark, f"{self.quarantine}/{name}").replace_table(
                rejected
            )
        if n_rejected := rejected.count():
            log.warning("%d rows of %s set aside as unusable", n_rejected, path)
        return accepted

    @cached_property
    def judgments(self) -> DataFrame:
        """Relevance judgments for query-product pairs, with parsed grades."""
        return with_grades(self._open("judgments"))

    @cached_property
    def graded(self) -> DataFrame:
        """Judgments with a non-null grade."""
        return self.judgments.where(F.col("grade").isNotNull())

    @cached_property
    def attributes(self) -> DataFrame:
        """Product attributes as name-value pairs."""
        return self._open("product_attributes")

    @cached_property
    def descriptions(self) -> DataFrame:
        """Product descriptions."""
        return self._open("product_descriptions")

    @cached_property
    def deliveries(self) -> DataFrame:
        """The judgment feed as a deduplicated batch DataFrame, with parsed grades."""
        return with_grades(self._open("judgment_feed").distinct())

    @cached_property
    def stopwords(self) -> StopWords:
        """Stop words removed by all text cleaning steps."""
        if self.folder is None or "stopword_lines" in self.paths:
            return read_stopwords(self.spark, self.paths.get("stopword_lines"))
        return StopWords(self._open("stopword_lines"))

    @cached_property
    def catalog(self) -> Catalog:
        """Per-product text, combining attributes and descriptions."""
        return Catalog.of(self.attributes, self.descriptions, self.stopwords)
