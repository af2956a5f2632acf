"""Tokenization, stop word removal and word counts."""

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import tokenize
from shelfrank.operators.skew import salted_join

MAX_INLINE_STOP_WORDS = 20_000


class StopWords:
    """A stop word list parsed from file lines, given as a DataFrame with one string column."""

    def __init__(self, lines: DataFrame):
        tokens = lines.select(
            F.explode(F.regexp_extract_all(lines[0], F.lit(r"\w+"), 0)).alias("word")
        )
        self._listed = tokens.select(F.lower("word").alias("word"))

    @classmethod
    def english(cls, spark: SparkSession) -> "StopWords":
        """Load Spark's default English stop words."""
        return cls(
            spark.createDataFrame(
                StopWordsRemover.loadDefaultStopWords("english"), "string"
            )
        )

    @property
    def table(self) -> DataFrame:
        """One row per distinct ``word``. Contractions are split: ``can't`` becomes ``can`` and ``t``."""
        return self._listed.distinct()

    @cached_property
    def inline(self) -> list[str] | None:
        """The stop words as a list, or None if there are too many to inline in an expression."""
        rows = self._listed.coalesce(1).take(MAX_INLINE_STOP_WORDS + 1)
        return (
            sorted({row.word for row in rows})
            if len(rows) <= MAX_INLINE_STOP_WORDS
            else None
        )

    def with_words(
        self, rows: DataFrame, lower_case_text: Column, name: str = "words"
    ) -> DataFrame:
        """Tokenize the text into an array column and remove stop words, preserving order and duplicates.

        Typical stop word lists are inlined as a set lookup. Larger ones are applied with a join.
        """
        rows = rows.withColumn(name, tokenize(lower_case_text))
        if self.inline is None:
            return self._remove_by_join(rows, name)
        if not self.inline:
            return rows
        sql_literals = ", ".join(f"'{word}'" for word in self.inline)
        return rows.withColumn(
            name, F.expr(f"filter({name}, token -> token NOT IN ({sql_literals}))")
        )

    def _remove_by_join(self, rows: DataFrame, name: str) -> DataFrame:
        keyed = rows.withColumns(
            {
                "_text": F.sha2(F.array_join(name, " "), 256),
                "_row": F.to_json(F.struct("*")),
            }
        )
        tokens = (
            keyed.select("_text", name)
            .distinct()
            .select("_text", F.posexplode(name).alias("place", "word"))
        )
        flagged = salted_join(
            tokens,
            self.table.withColumn("stop", F.lit(True)),
            ["word"],
            "_text",
            "left",
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
        filtered = (
            flagged.where(F.col("stop").isNull())
            .groupBy("_text")
            .agg(ordered_words.alias(name))
        )
        rejoined = salted_join(keyed.drop(name), filtered, ["_text"], "_row", "left")
        return rejoined.withColumn(name, F.coalesce(name, F.array())).select(
            *rows.columns
        )


def explode_words(
    rows: DataFrame, *kept: Column | str, words: Column | str = "words"
) -> DataFrame:
    """Explode a word array into one row per ``word``, retaining the ``kept`` columns.

    A plain ``explode`` makes the optimizer add a non-empty filter, which evaluates the text cleaning a second time.
    """
    return rows.select(*kept, F.explode_outer(words).alias("word")).where(
        F.col("word").isNotNull()
    )


def with_bag(rows: DataFrame) -> DataFrame:
    """Replace ``words`` with ``bag``, a word-to-count map built by run-length encoding the sorted array."""
    run_ends = "filter(transform(words, (word, place) -> place), place -> NOT words[place] <=> get(words, place + 1))"
    run_words = "transform(ends, place -> words[place])"
    run_lengths = "transform(ends, (place, run) -> bigint(place - coalesce(get(ends, run - 1), -1)))"
    return (
        rows.withColumn("words", F.sort_array("words"))
        .withColumn("ends", F.expr(run_ends))
        .withColumn("bag", F.expr(f"map_from_arrays({run_words}, {run_lengths})"))
        .drop("words", "ends")
    )


def explode_word_counts(bags: DataFrame, name: str = "n") -> DataFrame:
    """Explode ``bag`` into ``word`` and count rows. See ``explode_words`` for why this uses ``explode_outer``."""
    counts = bags.select(
        *(c for c in bags.columns if c != "bag"),
        F.explode_outer("bag").alias("word", name),
    )
    return counts.where(F.col("word").isNotNull())
