"""Spark session setup tuned for these jobs. The jobs do not depend on these settings for correctness."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # The jobs share most of their steps, so cache generated code across jobs.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Plans contain long expressions; explaining and validating them at every step costs more than running small stages.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.lightweightPlanChangeValidation": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Shuffled counts compress so well that even one megabyte is worth splitting across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Delete checkpoints from the shared directory once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streaming jobs keep every delivery id in state, so the state store must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfrank").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
