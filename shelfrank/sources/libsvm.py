"""Training sets in LibSVM text format: ``label index:value ...`` with ascending one-based indices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.skew import fits_broadcast
from shelfrank.runtime import materialize

_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_LINE_PATTERN = rf"\A *{_NUMBER_PATTERN}(?: +[0-9]+:{_NUMBER_PATTERN})* *\z"
_BLANK_OR_COMMENT_PATTERN = r"\A *(?:#|\z)"
_PARSED_SCHEMA = (
    "label double, buckets array<int>, weights array<double>, outcome string"
)
_LINES_PER_BATCH = 256


def write_libsvm(vectors: DataFrame, path: str) -> None:
    """Write the ``grade`` and sparse ``features`` of each row to a new LibSVM folder."""
    vectors.select(F.col("grade").alias("label"), "features").write.format(
        "libsvm"
    ).save(path)


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read a well-formed LibSVM folder as ``label`` and ``features``. Passing ``width`` avoids an extra scan."""
    return spark.read.format("libsvm").option("numFeatures", width).load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LibSVM files as ``raw_line``, with a content-based ``line_id`` that is independent of file layout.

    Giving duplicate lines distinct ids requires a shuffle, so only lines with a duplicate hash are grouped by text.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("raw_line"), F.xxhash64("value").alias("hash")
    )
    duplicate_hashes = materialize(
        lines.groupBy("hash").count().where(F.col("count") > 1)
    )
    if fits_broadcast(duplicate_hashes):
        unique_lines, lines = (
            lines.join(F.broadcast(duplicate_hashes), "hash", how)
            for how in ("left_anti", "left_semi")
        )
    else:
        unique_lines = lines.limit(0)
    copies = (
        lines.groupBy("raw_line")
        .count()
        .select("raw_line", F.explode(F.sequence(F.lit(1), "count")))
    )
    numbered = copies.union(
        unique_lines.select("raw_line", F.lit(1).cast("long"))
    ).toDF("raw_line", "copy_no")
    return numbered.select(
        F.xxhash64("raw_line", "copy_no").alias("line_id"), "raw_line"
    )


def parse_lines(lines: DataFrame, width: int) -> DataFrame:
    """Parse untrusted ``raw_line`` values into ``label``, zero-based ``buckets`` and ``weights``.

    ``outcome`` is ``accepted``, ``skipped`` for a blank or comment line, or the reason for rejecting the line.
    """

    @F.arrow_udf(_PARSED_SCHEMA)
    def parse(raw_lines: pa.Array) -> pa.Array:
        starts = range(0, len(raw_lines), _LINES_PER_BATCH)
        return pa.concat_arrays(
            [
                _parse_batch(raw_lines.slice(start, _LINES_PER_BATCH), width)
                for start in starts
            ]
        )

    return lines.withColumn("parsed", parse(F.col("raw_line").cast("binary"))).select(
        *lines.columns, "parsed.*"
    )


def _parse_batch(raw_lines: pa.Array, width: int) -> pa.StructArray:
    """Parse a batch of binary lines, which may be invalid UTF-8. All numbers are converted in one vectorized cast."""
    is_valid = pc.match_substring_regex(raw_lines, _LINE_PATTERN)
    valid_lines = raw_lines.take(pc.if_else(is_valid, np.arange(len(raw_lines)), None))
    space_delimited = pc.replace_substring(valid_lines.cast(pa.string()), ":", " ")
    numbers = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(space_delimited)).cast(
        pa.list_(pa.float64())
    )
    features = pc.list_slice(numbers, 1)
    indices, weights = features.flatten().to_numpy().reshape(-1, 2).T
    line_indices = pc.list_parent_indices(features).to_numpy()[::2]
    labels = pc.list_element(numbers, 0)

    def any_per_line(is_invalid: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices[is_invalid], minlength=len(raw_lines)) > 0

    checks = {
        "skipped": pc.match_substring_regex(raw_lines, _BLANK_OR_COMMENT_PATTERN),
        "bad_syntax": pc.invert(is_valid),
        "index_out_of_range": any_per_line((indices < 1) | (indices > width)),
        "indices_not_ascending": any_per_line(
            (indices <= np.roll(indices, 1)) & (np.diff(line_indices, prepend=-1) == 0)
        ),
        "not_finite": pc.or_(pc.is_inf(labels), any_per_line(np.isinf(weights))),
    }
    outcomes = pc.case_when(
        pa.StructArray.from_arrays(list(checks.values()), list(checks)),
        *checks,
        "accepted",
    )
    offsets = np.searchsorted(line_indices, np.arange(len(raw_lines) + 1)).astype(
        np.int32
    )
    buckets = indices.clip(0, width + 1).astype(np.int32) - 1
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values, mask=numbers.is_null())
        for values in (buckets, weights)
    )
    return pa.StructArray.from_arrays(
        [labels, *list_arrays, outcomes], ["label", "buckets", "weights", "outcome"]
    )
