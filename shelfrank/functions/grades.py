"""Relevance grade parsing, binarization and train/test splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RELEVANCE_THRESHOLD = 2.5

# 60% of all four-digit hex prefixes fall below this threshold.
TRAIN_HASH_THRESHOLD = "999a"


def parse_grade(relevance: Column | str) -> Column:
    """Parse a plain, optionally space-padded decimal as a double. Anything else (``NaN``, ``2,33``) becomes null."""
    return F.regexp_extract(relevance, r"\A *([0-9]+(?:\.[0-9]+)?) *\z", 1).try_cast(
        "double"
    )


def relevant_flag(grade: Column) -> Column:
    """Return 1 if the grade is at least 2.5, 0 if it is lower, and null if it is null."""
    return (grade >= RELEVANCE_THRESHOLD).cast("int")


def assign_split(row_id: Column) -> Column:
    """Assign ``train`` or ``test`` by hashing the id, so the split is independent of partitioning and other rows."""
    return F.when(
        F.substring(F.md5(row_id.cast("string")), 1, 4) < TRAIN_HASH_THRESHOLD, "train"
    ).otherwise("test")


def is_train() -> Column:
    """Return whether the ``split`` column is ``train``."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return whether the ``split`` column is ``test``."""
    return F.col("split") == "test"
