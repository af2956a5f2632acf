"""Jobs that run each corpus operator on its table with default settings and return one summary row per item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.embedding_dedup import link_embeddings
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.mixing import plan_mix
from shelfrank.llm.near_dedup import find_near_duplicate_clusters
from shelfrank.llm.packing import packing_layout
from shelfrank.llm.passage_dedup import dedup_passages
from shelfrank.llm.quality import QualityModel, score_quality
from shelfrank.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from shelfrank.llm.sharding import assign_shards, write_shards
from shelfrank.llm.tables import read_corpus_table, read_trusted_documents
from shelfrank.operators.skew import repartition_small_input
from shelfrank.runtime import resolve_work_dir


def _read_documents(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text", *more)
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text after removing exact and near-duplicate lines, and the number removed."""
    deduped = dedup_lines(_read_documents(spark, folder))
    return deduped.select("doc_id", "n_lines", "n_removed_lines", "text")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's cluster of exact or near-duplicates, and whether the document is kept."""
    return find_near_duplicate_clusters(_read_documents(spark, folder))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte count removed as duplicate passages, and a hash of the remaining bytes."""
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    deduped = dedup_passages(_read_documents(spark, folder))
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's count per known secret type, a hash of those spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_documents(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    sharded = assign_shards(read_corpus_table(spark, folder, "documents"))
    written = write_shards(sharded, f"{resolve_work_dir(spark, work_dir)}/shards")
    return written.select("doc_id", "n_bytes", "shard", "depth", "shard_bytes")


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, and the target word count of its source."""
    mix_plan = plan_mix(_read_documents(spark, folder, "source"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "n_copies"
    )


def embedding_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's near-duplicate count within its label, its connected component, and whether it is kept."""
    linked = link_embeddings(read_corpus_table(spark, folder, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document chunk's position in a training sequence and a checksum of its token ids."""
    return packing_layout(_read_documents(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, its similarity to the trusted documents, and whether it is kept."""
    docs = _read_documents(spark, folder)
    return score_quality(
        docs, QualityModel.fit(docs, read_trusted_documents(spark, folder))
    ).drop("text")
