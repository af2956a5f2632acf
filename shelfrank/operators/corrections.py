"""Deduplicate judgments delivered more than once by keeping the latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_SCHEMA = (
    "id long, product_uid long, product_title string, search_term string, grade double, "
    "delivery_id long, judged_at timestamp_ntz"
)

_CONTENT_COLUMNS = (
    "product_uid",
    "product_title",
    "search_term",
    "grade",
    "delivery_id",
    "judged_at",
)


def version_sort_key() -> Column:
    """Return the key that orders versions by ``judged_at``, then ``delivery_id``, with nulls first in both."""
    return F.struct("judged_at", "delivery_id")


def original_versions(judgments: DataFrame) -> DataFrame:
    """Convert stored judgments to versions with a null timestamp and delivery id, so any delivery supersedes them."""
    null_version_cols = {
        "delivery_id": F.lit(None).cast("long"),
        "judged_at": F.lit(None).cast("timestamp_ntz"),
    }
    return judgments.withColumns(null_version_cols).select("id", *_CONTENT_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest full row for each ``id``, regardless of arrival order."""
    return (
        versions.groupBy("id")
        .agg(F.max_by(F.struct(*_CONTENT_COLUMNS), version_sort_key()).alias("row"))
        .select("id", "row.*")
    )
