"""Readers and required columns for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.skew import broadcast_or_salted_join, repartition_small_input
from shelfrank.runtime import materialize

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality", "toxic"],
    "embeddings": ["vec_id", "embedding", "label"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet`` (file or directory) and check required columns. Extra columns are kept."""
    df = spark.read.parquet(f"{corpus_dir}/{name}.parquet")
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"The table {name} lacks the columns {missing}.")
    return df


def read_trusted_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``text`` for documents with a high-quality label and no low-quality or toxic label."""
    is_trusted = (F.min("quality") == 1) & (F.zeroifnull(F.max("toxic")) == 0)
    trust_flags = (
        read_corpus_table(spark, corpus_dir, "labels")
        .groupBy("doc_id")
        .agg(is_trusted.alias("is_trusted"))
    )
    documents = repartition_small_input(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return broadcast_or_salted_join(
        documents,
        materialize(trust_flags.where("is_trusted").select("doc_id")),
        ["doc_id"],
        spread_by="text",
    )
