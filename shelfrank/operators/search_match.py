"""Text overlap and similarity between each judgment's search term and its product.

Product words are never replicated per judgment. Product-level totals are computed once, then adjusted
for the few words in each judgment's title and search term.
"""

from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import idf, safe_divide
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.skew import (
    HotKeySalter,
    salted_join,
    broadcast_or_salted_join,
    repartition_small_input,
)
from shelfrank.runtime import materialize

OVERLAP_COLUMNS = (
    "n_search",
    "n_in_title",
    "n_in_attributes",
    "n_in_description",
    "coverage",
)
SIMILARITY_COLUMNS = ("cosine", "jaccard_distance", "euclidean_distance")

# Bloom filter over the words in a product's judgments. It drops most product words before the shuffle.
_WORD_BITS = {
    f"word_bits_{seed}": f"shiftleft(1L, pmod(hash({seed}, word), 64))"
    for seed in range(3)
}


class SearchMatch:
    """Computes overlap counts and similarity metrics, one row per judgment ``id``."""

    def __init__(self, judgments: DataFrame, catalog: Catalog):
        self._judgments = judgments
        self._catalog = catalog
        self._hot_products = HotKeySalter(judgments, "product_uid")

    def overlap(self) -> DataFrame:
        """Return the distinct search word count, the matches per field, and the fraction matched in any field."""
        return (
            self._match(self._product_words(staged=False))
            .groupBy("id")
            .agg(*_overlap_counts())
        )

    def measures(self) -> DataFrame:
        """Return the ``overlap`` metrics plus TF-IDF ``cosine``, ``jaccard_distance`` and ``euclidean_distance``."""
        product_words = self._product_words(staged=True)
        matched = materialize(self._match(product_words))
        search_tf, title_tf, catalog_tf, weight = (
            F.col(name) for name in ("in_search", "in_title", "n", "weight")
        )
        title_only = (title_tf > 0) & (catalog_tf == 0)

        doc_counts = product_words.select("word", "n_judgments").union(
            matched.select("word", title_only.cast("long"))
        )
        squared_idf = F.pow(idf(self._judgments.count(), F.sum("n_judgments")), 2)
        weights = materialize(
            doc_counts.groupBy("word").agg(squared_idf.alias("weight"))
        )

        product_totals = (
            broadcast_or_salted_join(product_words, weights, ["word"], "product_uid")
            .groupBy("product_uid")
            .agg(
                F.count("*").alias("catalog_words"),
                F.sum(F.pow(catalog_tf, 2)).alias("catalog_squares"),
                F.sum(weight * catalog_tf * catalog_tf).alias("catalog_weight"),
            )
        )
        judgment_totals = (
            broadcast_or_salted_join(matched, weights, ["word"], "id", "left")
            .groupBy("id", "product_uid")
            .agg(
                *_overlap_counts(),
                F.count_if((search_tf > 0) & (title_tf + catalog_tf > 0)).alias(
                    "shared_words"
                ),
                F.count_if((search_tf + title_tf > 0) & (catalog_tf == 0)).alias(
                    "added_words"
                ),
                F.sum(
                    (title_tf - search_tf) * (title_tf - search_tf + 2 * catalog_tf)
                ).alias("added_squares"),
                F.sum(weight * title_tf * (title_tf + 2 * catalog_tf)).alias(
                    "added_weight"
                ),
                F.sum(weight * search_tf * search_tf).alias("search_weight"),
                F.sum(weight * search_tf * (title_tf + catalog_tf)).alias(
                    "shared_weight"
                ),
            )
        )

        def adjusted_total(metric: str) -> Column:
            return F.zeroifnull(f"catalog_{metric}") + F.col(f"added_{metric}")

        return salted_join(
            judgment_totals,
            product_totals,
            ["product_uid"],
            "id",
            "left",
            self._hot_products,
        ).select(
            "id",
            *OVERLAP_COLUMNS,
            safe_divide(
                F.col("shared_weight"),
                F.sqrt(F.col("search_weight") * adjusted_total("weight")),
            ).alias("cosine"),
            (1 - safe_divide(F.col("shared_words"), adjusted_total("words"))).alias(
                "jaccard_distance"
            ),
            F.sqrt(adjusted_total("squares")).alias("euclidean_distance"),
        )

    def _product_words(self, staged: bool) -> DataFrame:
        judged_products = self._judgments.groupBy("product_uid").agg(
            F.count("*").alias("n_judgments")
        )
        bloom_masks = (
            F.bit_or(F.expr(bit)).alias(name) for name, bit in _WORD_BITS.items()
        )
        judged_products = materialize(
            judged_products.join(
                self._own_words.groupBy("product_uid").agg(*bloom_masks), "product_uid"
            )
        )
        counts = self._catalog.field_counts(judged_products, staged)
        return counts.withColumn(
            "n", F.zeroifnull("n_attribute") + F.zeroifnull("n_description")
        )

    @cached_property
    def _own_words(self) -> DataFrame:
        """Search and title term counts per judgment and word. A judgment with no words gets one null-word row."""
        fields = F.posexplode(F.array("search_term", "product_title")).alias(
            "field", "text"
        )
        texts = repartition_small_input(self._judgments, "id").select(
            "id", "product_uid", fields
        )
        cleaned = self._catalog.clean(texts)
        field_counts = [
            F.count(F.when(F.col("field") == field_index, F.col("word")))
            for field_index in (0, 1)
        ]
        return materialize(
            cleaned.select(
                "id", "product_uid", "field", F.explode_outer("words").alias("word")
            )
            .groupBy("id", "product_uid", "word")
            .agg(field_counts[0].alias("in_search"), field_counts[1].alias("in_title"))
        )

    def _match(self, product_words: DataFrame) -> DataFrame:
        """Left-join each judgment's words to their counts in the product text."""
        may_match = reduce(
            and_, (F.expr(f"({name} & {bit}) != 0") for name, bit in _WORD_BITS.items())
        )
        candidates = product_words.where(may_match).drop("n_judgments", *_WORD_BITS)
        matched = salted_join(
            self._own_words,
            candidates,
            ["product_uid", "word"],
            "id",
            "left",
            self._hot_products,
        )
        return matched.fillna({"n": 0})


def _overlap_counts() -> list[Column]:
    in_search = F.col("in_search") > 0
    in_title = F.col("in_title") > 0
    conditions = (
        F.lit(True),
        in_title,
        F.col("n_attribute") > 0,
        F.col("n_description") > 0,
    )
    counts = [F.count_if(in_search & condition).cast("int") for condition in conditions]
    coverage = safe_divide(
        F.count_if(in_search & (in_title | (F.col("n") > 0))), F.count_if(in_search)
    )
    return [
        metric.alias(name)
        for metric, name in zip([*counts, coverage], OVERLAP_COLUMNS, strict=True)
    ]
