"""Assign global row numbers without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.runtime import materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition id above them.
_ROW_OFFSET_BITS = 33


def with_row_number(staged: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a consecutive, zero-based ``row_no`` in the given order. Reads the input twice, once to sample range bounds.

    Each range partition is numbered independently; only the per-partition counts are gathered and broadcast.
    """
    sorted_df = materialize(
        staged.orderBy(*order_by).withColumn("row_no", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(
        "range_no", F.shiftright("row_no", _ROW_OFFSET_BITS)
    )
    n_preceding_rows = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    partition_offsets = (
        sorted_df.groupBy("range_no")
        .count()
        .select("range_no", n_preceding_rows.alias("range_start"))
    )
    row_no = F.col("range_start") + F.col("row_no") % (1 << _ROW_OFFSET_BITS)
    return (
        sorted_df.join(F.broadcast(partition_offsets), "range_no")
        .withColumn("row_no", row_no)
        .drop("range_no", "range_start")
    )
