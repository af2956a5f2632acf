"""Column helpers shared by the operators: word matching, document keys and pass-through of input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regex, whitespace is only the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"
DOCUMENT_KEY = ["doc_order", "doc_hash"]

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column, treating null as an empty string."""
    return F.coalesce("text", F.lit(""))


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) != ""


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, which identify documents and sort them by ``doc_id``, nulls last.

    Different texts with the same id get distinct keys, ordered by hash. Rows with the same id and text share a key.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [sort_key.alias("doc_order"), F.xxhash64("doc_id", "text").alias("doc_hash")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, *result_names: str, **computed: Column) -> DataFrame:
    """Restore the input columns from ``row`` and append the results, replacing any input column of the same name."""
    results = {name: F.col(name) for name in result_names} | computed
    columns = {}
    for name in df.schema["row"].dataType.names:
        columns[name.lower() if name.lower() in results else name] = F.col("row")[name]
    return df.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )
