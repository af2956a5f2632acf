"""Repartitioning and join helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfrank.files import file_size
from shelfrank.runtime import materialize, get_shuffle_partition_count

HOT_KEY_THRESHOLD = 500
ROWS_PER_SALT = 50
MAX_SALTS_PER_TASK = 16
MAX_HOT_KEYS = 100_000
MAX_BROADCAST_BYTES = 64 << 20

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger inputs already have enough parallelism."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files) >= cores
        or sum(file_size(spark, unquote(uri)) for uri in files)
        >= cores * _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(cores, *keys)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key ahead of CPU-heavy work. Co-partitioned DataFrames join without another shuffle."""
    return df.repartition(get_shuffle_partition_count(df.sparkSession), *keys)


class HotKeySalter:
    """Salts the frequent values of ``key`` in ``df``, including null, scaling the salt count with the row count.

    Only the ``MAX_HOT_KEYS`` most frequent values are broadcast. Any other value is left unsalted
    and accounts for at most ``1 / MAX_HOT_KEYS`` of the rows.
    """

    def __init__(self, df: DataFrame, key: str):
        counts = (
            df.groupBy(F.col(key).alias("hot_key"))
            .count()
            .where(F.col("count") > HOT_KEY_THRESHOLD)
        )
        max_salts = MAX_SALTS_PER_TASK * get_shuffle_partition_count(df.sparkSession)
        n_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(max_salts))
        hot_keys = counts.orderBy(F.desc("count"), "hot_key").limit(MAX_HOT_KEYS)
        self._hot = F.broadcast(
            materialize(hot_keys.select("hot_key", n_salts.alias("n_salts")))
        )
        self._is_hot = F.col(key).eqNullSafe(F.col("hot_key"))
        self._n_salts = F.coalesce("n_salts", F.lit(1))

    def split(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row a ``salt`` by hashing ``spread_by``, so the result is deterministic across task retries."""
        return self._with_salt(df, F.pmod(F.xxhash64(spread_by), self._n_salts))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` of its key."""
        return self._with_salt(df, F.explode(F.sequence(F.lit(0), self._n_salts - 1)))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.join(self._hot, self._is_hot, "left").select(
            *df.columns, salt.alias("salt")
        )


def salted_repartition(df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Repartition and sort within partitions by ``key``, spreading hot keys across several partitions."""
    return (
        repartition_by_keys(HotKeySalter(df, key).split(df, spread_by), key, "salt")
        .drop("salt")
        .sortWithinPartitions(key)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    salter: HotKeySalter | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot ``on[0]`` values of ``left`` by ``spread_by``.

    Only the hot-key rows of ``right`` are replicated, once per salt. Neither side has to fit in memory.
    Pass a ``salter`` when the hot keys can be computed from a cheaper source than ``left``.
    """
    salter = salter or HotKeySalter(left, on[0])
    join_keys = [*on, "salt"]
    salted_left = repartition_by_keys(salter.split(left, spread_by), *join_keys)
    return salted_left.join(salter.copy(right).hint("merge"), join_keys, how).drop(
        "salt"
    )


def fits_broadcast(staged: DataFrame) -> bool:
    """Check whether a materialized DataFrame of numeric and string columns is small enough to broadcast."""
    string_sizes = [
        F.zeroifnull(F.octet_length(field.name))
        for field in staged.schema
        if field.dataType == StringType()
    ]
    row_bytes = sum(string_sizes, F.lit(8 * (len(staged.columns) + 1)))
    return (staged.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_or_salted_join(
    left: DataFrame,
    staged: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``staged`` is small enough, and a salted join otherwise."""
    if fits_broadcast(staged):
        return left.join(F.broadcast(staged), list(on), how)
    return salted_join(left, staged, on, spread_by, how)


def top_k_per_group(
    df: DataFrame, group: str | list[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered in ``rank_no``. Spark limits each group before the shuffle."""
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    )
    return ranked.where(F.col("rank_no") <= k)
