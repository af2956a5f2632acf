"""Find the few duplicate keys in a large collection of hashes without shuffling one row per hash."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import find_runs
from shelfrank.operators.skew import repartition_by_keys
from shelfrank.runtime import get_shuffle_partition_count

KEYS_PER_RANGE = 1 << 20


def find_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Return ``key`` and ``count`` for each 64-bit hash that occurs more than once across the ``keys`` arrays.

    Counts are pre-aggregated per batch, so a hot key costs one entry per batch. Each batch's keys are then shuffled
    as one array per hash range, with enough ranges to bound the number of keys in each.
    """
    n_keys = staged.agg(F.sum(F.size("keys"))).first()[0] or 0
    n_ranges = max(
        get_shuffle_partition_count(staged.sparkSession),
        math.ceil(n_keys / KEYS_PER_RANGE),
    )

    def count_keys_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(
                batch["keys"].flatten().to_numpy(), return_counts=True
            )
            if len(keys):
                range_no = (keys >> 32) * n_ranges >> 32
                starts, _ = find_runs(range_no[1:] == range_no[:-1])
                list_arrays = (
                    pa.ListArray.from_arrays(np.append(starts, len(keys)), values)
                    for values in (keys, counts)
                )
                yield pa.record_batch(
                    [range_no[starts], *list_arrays], ["range_no", "keys", "counts"]
                )

    def count_duplicates(partial_counts: pa.Table) -> pa.Table:
        keys, counts = (
            partial_counts[name].combine_chunks().flatten().to_numpy()
            for name in ("keys", "counts")
        )
        unique_keys, inverse_indices = np.unique_inverse(keys)
        totals = np.bincount(inverse_indices, counts).astype(np.int64)
        return pa.table({"key": unique_keys, "count": totals}).filter(totals > 1)

    range_counts = staged.select("keys").mapInArrow(
        count_keys_by_range, "range_no long, keys array<long>, counts array<long>"
    )
    return (
        repartition_by_keys(range_counts, "range_no")
        .groupBy("range_no")
        .applyInArrow(count_duplicates, "key long, count long")
    )
