"""Streaming reader for the judgment feed, deduplicated by delivery id."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.tables import SCHEMAS, with_grades
from shelfrank.streaming.batch_table import AppendTable, UpsertTable

MAX_BYTES_PER_BATCH = 64 << 30


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/judgment_feed.parquet`` as a deduplicated stream of deliveries, with parsed grades.

    Deliveries may be resent weeks later or lack a timestamp, so there is no watermark: the state store
    retains every ``delivery_id``, but no other columns.
    """
    reader = spark.readStream.schema(SCHEMAS["judgment_feed"]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # Use a glob so the path can be either a single file or a folder.
    stream_df = reader.parquet(f"{folder}/{{judgment_feed.parquet}}")
    return with_grades(stream_df.dropDuplicates(["delivery_id"]))


def process_feed(
    folder: str,
    table: AppendTable | UpsertTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each available micro-batch, write the results to ``table``, and return its contents.

    The checkpoint is stored in the table's folder, so the next call resumes where this one stopped or failed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume the full batch once so the state store commits even when the table already has this batch.
        batch_df.persist().count()
        try:
            table.add(batch_id, transform(batch_df))
        finally:
            batch_df.unpersist()

    writer = read_feed(table.spark, folder).writeStream.option(
        "checkpointLocation", f"{table.folder}/checkpoint"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    return table.read()
