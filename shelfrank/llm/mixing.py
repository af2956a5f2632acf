"""Upsample and downsample documents so each source gets its share of a word budget. Uses only built-in functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import nested_literal
from shelfrank.llm.columns import WORD_PATTERN, wrap_rows, unwrap_rows, text_or_empty
from shelfrank.llm.numbering import with_row_number
from shelfrank.operators.skew import broadcast_or_salted_join
from shelfrank.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_SOURCE_KEY = ["source_name", "is_unnamed"]
_RANDOM_BITS = 53


def plan_mix(
    docs: DataFrame,
    weights: Weights = (5, 2, 1),
    budget: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row appears in a mix of ``budget`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the sources in code
    point order. The budget is allocated by weight, with each source capped at ``max_rate`` times its word count and
    the excess redistributed. A row appears ``floor(rate)`` times, plus once more if a hash of the seed, id and text
    is below the fractional part of the rate. Adds or overwrites ``size`` (in words), ``source_size``, the source's
    ``target``, ``taken`` (size times copies), ``rate`` and ``n_copies``.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0, and a source with no
    words has rate 0. Long texts are not truncated, and null ids are hashed like any other. Duplicate rows are
    counted separately and get the same number of copies. Empty input produces empty output.
    """
    uniform_draw = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
        )
        / 2**_RANDOM_BITS
    )
    docs_with_size = wrap_rows(
        docs,
        F.coalesce("source", F.lit("")).alias("source_name"),
        F.isnull("source").alias("is_unnamed"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        uniform_draw.alias("draw"),
    )
    sources = _with_source_weights(
        materialize(
            docs_with_size.groupBy(*_SOURCE_KEY).agg(F.sum("size").alias("source_size"))
        ),
        weights,
    )
    targets = _with_targets(materialize(sources), budget, max_rate)
    rates = targets.withColumn(
        "rate", F.zeroifnull(F.try_divide("target", "source_size"))
    )

    base_copies = F.floor("rate")
    n_copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("long")
    mix_plan = broadcast_or_salted_join(
        docs_with_size, rates, _SOURCE_KEY, spread_by="draw"
    ).withColumn("n_copies", n_copies)
    mix_plan = mix_plan.withColumn("taken", F.col("size") * F.col("n_copies"))
    return unwrap_rows(
        mix_plan, "size", "source_size", "target", "taken", "rate", "n_copies"
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Emit each row unchanged ``n_copies`` times, as computed by ``plan_mix`` with the given options."""
    mix_plan = plan_mix(wrap_rows(docs, "doc_id", "text", "source"), **options)
    return unwrap_rows(
        mix_plan.select(
            "row", F.explode(F.array_repeat(F.lit(True), F.col("n_copies").cast("int")))
        )
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        weight_map = nested_literal(
            {name: weight for name, weight in weights.items() if name is not None},
            "map<string, double>",
        )
        weight = F.when(F.col("is_unnamed"), weights.get(None)).otherwise(
            weight_map[F.col("source_name")]
        )
        return sources.withColumn("weight", F.zeroifnull(weight))
    weight = nested_literal(values, "array<double>")[
        (F.col("row_no") % len(values)).cast("int")
    ]
    return (
        with_row_number(sources, "is_unnamed", "source_name")
        .withColumn("weight", weight)
        .drop("row_no")
    )


def _with_targets(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * float(max_rate)
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_words
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                F.sum(size) * budget - F.sum(is_capped.cast("long") * size) * max_rate
            ).alias("left"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        words_per_weight = totals.left / totals.open_weight
        n_capped = totals.n_full
