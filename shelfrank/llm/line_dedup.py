"""Removing lines that repeat, exactly or nearly, anywhere in a corpus. By default, built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import (
    DOCUMENT_KEY,
    wrap_rows,
    document_key,
    has_word,
    unwrap_rows,
)
from shelfrank.llm.line_signatures import LineMatcher
from shelfrank.llm.linking import find_similarity_components
from shelfrank.llm.scratch import scratch_tables
from shelfrank.operators.skew import broadcast_or_salted_join, repartition_small_input
from shelfrank.runtime import materialize


def dedup_lines(docs: DataFrame, matching: LineMatcher = LineMatcher()) -> DataFrame:
    """Keep of each component of similar lines only the first, by ``doc_id`` and place in the text.

    Lines end at ``\\n``. Two are linked if the Jaccard similarity of their character shingles reaches the
    threshold; a line shorter than a shingle is its own. Every row comes back with ``text`` rewritten, ``n_lines``
    (its lines with a word) and ``n_removed_lines``, which replace input columns of those names.

    Lines without a word always stay, so null and empty texts are unchanged. Lines of any length are read whole.
    A null id counts as the last, texts that tie on an id are ordered by a hash, and rows equal in id and text are
    one document and get the same result. An empty table gives an empty one.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_distinct_lines(docs))
        forest = find_similarity_components(
            matching.bands(repartition_small_input(lines), store),
            lambda nodes: broadcast_or_salted_join(
                lines.select("node", "text"), nodes, ["node"], spread_by="node"
            ),
            matching.shingles,
            matching.threshold,
        )
        places = _first_line_per_component(
            lines.select("node", "place"), forest
        ).select("place.*")
        survivors = materialize(
            places.groupBy(*DOCUMENT_KEY).agg(
                F.collect_list("line_no").alias("survivors")
            )
        )
    return _rebuild_documents(
        wrap_rows(docs, *document_key()).join(
            survivors.hint("shuffle_hash"), DOCUMENT_KEY, "left"
        )
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Each different line as ``text``, with its first ``place`` and a ``node`` number."""
    keyed = docs.select(*document_key(), "text")
    lines = keyed.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    return (
        lines.where(has_word(F.col("text")))
        .groupBy("text")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "line_no")).alias("place"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _first_line_per_component(lines: DataFrame, forest: DataFrame) -> DataFrame:
    """The first ``place`` of each component, lone lines included."""
    linked = materialize(
        forest.unionByName(
            forest.select(F.col("root").alias("node"), "root").distinct()
        )
    )
    lines = broadcast_or_salted_join(
        lines, linked, ["node"], spread_by="node", how="left"
    )
    firsts = (
        lines.where(F.col("root").isNotNull())
        .groupBy("root")
        .agg(F.min("place").alias("place"))
    )
    return (
        lines.where(F.col("root").isNull())
        .select("place")
        .union(firsts.select("place"))
    )


def _rebuild_documents(docs: DataFrame) -> DataFrame:
    """Keep the ``survivors`` and the blank lines of each boxed document."""
    lines = F.col("lines")
    survivors = F.coalesce("survivors", F.array())
    blanks = F.array_compact(
        F.transform(lines, lambda line, line_no: F.when(~has_word(line), line_no))
    )
    docs = docs.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "blanks", blanks
    )
    kept = F.transform(
        F.sort_array(F.concat(survivors, "blanks")), lambda line_no: lines[line_no]
    )
    n_lines = F.zeroifnull(F.array_size(lines) - F.array_size("blanks")).cast("long")
    return unwrap_rows(
        docs,
        text=F.array_join(kept, "\n"),
        n_lines=n_lines,
        n_removed_lines=n_lines - F.size(survivors),
    )
