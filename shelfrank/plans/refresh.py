"""Incremental refresh of hash bucket document frequencies, avoiding a full recount of the corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.arrays import vector_indices
from shelfrank.functions.scores import idf
from shelfrank.operators.bags import hashed_bags
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.corrections import (
    VERSION_SCHEMA,
    latest_versions,
    original_versions,
    version_sort_key,
)
from shelfrank.runtime import create_small_df, materialize, resolve_work_dir
from shelfrank.sources.outputs import Output
from shelfrank.sources.tables import Tables

# Sentinel bucket that holds the total document count.
TOTAL_DOCS_BUCKET = -1

_COUNTS_SCHEMA = "bucket int, df long"


def _bucket_frequency_deltas(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Explode each pair into one row per ``bucket`` in its bag of words, keeping its ``df`` delta (1 or -1)."""
    buckets = F.array_append(vector_indices("counts"), TOTAL_DOCS_BUCKET)
    return hashed_bags(pairs, catalog).select(F.explode(buckets).alias("bucket"), "df")


@dataclass(frozen=True)
class BucketFrequencies:
    """Persisted document frequencies and the deliveries already applied to them, replaced together atomically.

    The baseline counts of the original judgments are stored separately. The judgments, catalog and stop words must
    not change after the baseline is written.
    """

    tables: Tables
    folder: str

    def original_counts(self) -> DataFrame:
        """Return the baseline ``bucket`` and ``df`` before any delivery, computing them on first use."""
        return self.tables.spark.read.schema(_COUNTS_SCHEMA).parquet(
            f"{self._original_path()}/counts"
        )

    def counts(self) -> DataFrame:
        """Return ``bucket`` and ``df`` after the deliveries applied so far."""
        return self._read("counts", _COUNTS_SCHEMA)

    def apply(self, deliveries: DataFrame) -> None:
        """Increment the counts for new or corrected judgments, and decrement them for superseded versions."""
        counts = self.counts()
        applied = self._read("applied", VERSION_SCHEMA)
        applied_keys = applied.select("id", version_sort_key().alias("known"))
        incoming = latest_versions(deliveries).join(applied_keys, "id", "left")
        upserts = materialize(
            incoming.where(
                F.col("known").isNull() | (version_sort_key() > F.col("known"))
            ).drop("known")
        )
        if upserts.isEmpty():
            return
        existing = original_versions(self.tables.judgments).union(applied)
        superseded = latest_versions(
            existing.join(upserts.select("id"), "id", "left_semi")
        )
        changes = materialize(
            upserts.withColumn("df", F.lit(1)).union(
                superseded.withColumn("df", F.lit(-1))
            )
        )
        deltas = _bucket_frequency_deltas(
            changes, self.tables.catalog.narrowed_to(changes)
        )
        self._store(
            "updated", counts.union(deltas), latest_versions(applied.union(upserts))
        )

    def _output(self, name: str) -> Output:
        return Output(self.tables.spark, f"{self.folder}/{name}")

    def _original_path(self) -> str:
        if baseline := self._output("original").current():
            return baseline.path
        baseline_deltas = _bucket_frequency_deltas(
            self.tables.judgments.withColumn("df", F.lit(1)), self.tables.catalog
        )
        return self._store(
            "original",
            baseline_deltas,
            applied=create_small_df(self.tables.spark, [], VERSION_SCHEMA),
        )

    def _store(self, name: str, bucket_rows: DataFrame, applied: DataFrame) -> str:
        def write(path: str) -> None:
            bucket_rows.groupBy("bucket").agg(F.sum("df").alias("df")).where(
                "df > 0"
            ).write.parquet(f"{path}/counts")
            applied.write.parquet(f"{path}/applied")

        return self._output(name).replace(write)

    def _read(self, subdir: str, schema: str) -> DataFrame:
        updated = self._output("updated").current()
        path = updated.path if updated else self._original_path()
        return self.tables.spark.read.schema(schema).parquet(f"{path}/{subdir}")


def refresh_bucket_idf(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Update the stored document frequencies from the feed, and report each bucket before and after."""
    tables = Tables(spark, folder)
    frequencies = BucketFrequencies(
        tables, f"{resolve_work_dir(spark, work_dir)}/bucket_frequencies"
    )
    baseline = frequencies.original_counts().withColumnRenamed("df", "df_before")
    frequencies.apply(tables.deliveries)
    joined = baseline.join(
        frequencies.counts().withColumnRenamed("df", "df_after"), "bucket", "full"
    ).fillna(0)
    is_hash_bucket = F.col("bucket") != TOTAL_DOCS_BUCKET
    n_documents = (
        frequencies.counts()
        .where(~is_hash_bucket)
        .agg(F.zeroifnull(F.sum("df")))
        .first()[0]
    )
    return joined.where(is_hash_bucket).withColumn(
        "idf_after", idf(n_documents, F.col("df_after"))
    )
