"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the last
preserve their input columns. See each stage's operator for how it handles nulls, empty or very long texts, duplicate
rows and empty tables. Extra columns pass through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.columns import wrap_rows, unwrap_rows
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.near_dedup import drop_near_duplicates
from shelfrank.llm.packing import packing_layout
from shelfrank.llm.quality import QualityModel, score_quality
from shelfrank.llm.tables import read_corpus_table, read_trusted_documents
from shelfrank.operators.skew import repartition_small_input
from shelfrank.runtime import resolve_work_dir
from shelfrank.sources.outputs import Output


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or dissimilar to the trusted documents."""
    model = QualityModel.fit(docs, read_trusted_documents(spark, sf_dir))
    return unwrap_rows(score_quality(wrap_rows(docs, "text"), model).where("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that lose every line, and recompute ``n_chars``."""
    deduped = dedup_lines(wrap_rows(docs, "doc_id", "text"))
    all_lines_removed = (F.col("n_lines") > 0) & (
        F.col("n_removed_lines") == F.col("n_lines")
    )
    return unwrap_rows(
        deduped.where(~all_lines_removed), "text", n_chars=F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of exact or near-duplicate documents."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Copies keep the original document id."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and assign each chunk a position in a 1,024-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the work directory as Parquet and reading it back."""
    output_dir = resolve_work_dir(spark, work_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = Output(spark, f"{output_dir}/{name}").replace_table(
            stage(spark, repartition_small_input(docs), sf_dir)
        )
    return docs
