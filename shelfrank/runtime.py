"""Spark runtime helpers: shared scratch storage, shuffle partition counts and concurrent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.arrays import nested_literal

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_checkpoint_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder; a cluster session is refused.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and _is_child(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="shelfrank-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _is_child(child: str, parent: str) -> bool:
    parent_parts = PurePosixPath(urlparse(parent).path).parts
    return (
        PurePosixPath(urlparse(child).path).parent.parts[-len(parent_parts) :]
        == parent_parts
    )


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the shared directory."""
    return work_dir or f"{get_shared_dir(spark)}/work-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it can be reused and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_small_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from literals, without needing a Python worker. Missing keys become nulls."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds CPU-heavy work and must not be coalesced by byte size.

    Uses ``spark.sql.shuffle.partitions``, with at least one per core. Its default of 200 is ignored in local mode.
    """
    n_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if _is_local(spark) else "200"
    )
    return max(spark.sparkContext.defaultParallelism, int(n_partitions))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Spark keeps the running query and job tags in thread-local properties, so each action gets its own copy.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
