"""Scratch storage for large intermediate tables in the shared directory, deleted once they are no longer needed."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfrank.runtime import get_shared_dir

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size: with long texts, Python workers use several times that much memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to Parquet and reads it back. The tables are deleted on exit.

    Tables are stored in a new directory under ``spark.checkpoint.dir``, so they survive executor loss. A table's
    upstream shuffle files are cleaned up once it is written. Call ``materialize`` on any result needed after exit.
    """
    scratch_dir = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with _temporary_write_conf(spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def _temporary_write_conf(spark: SparkSession) -> Iterator[None]:
    previous_conf = {
        key: old_value
        for key, value in _WRITE_CONF.items()
        if (old_value := spark.conf.get(key, None)) != value
    }
    for key in previous_conf:
        spark.conf.set(key, _WRITE_CONF[key])
    try:
        yield
    finally:
        for key, old_value in previous_conf.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)
