"""Aggregate and tokenize each product's attributes and descriptions."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import explode_vector, sparse_vector
from shelfrank.functions.text import concat_text, lowercase_text, normalize_text
from shelfrank.operators.hashing import hash_words
from shelfrank.operators.skew import HotKeySalter, fits_broadcast, repartition_by_keys
from shelfrank.operators.words import (
    StopWords,
    explode_word_counts,
    explode_words,
    with_bag,
)
from shelfrank.runtime import run_concurrently, materialize

FIELDS = ("attribute", "description")
MAX_POOLED_ROWS = 1_000
MAX_POOLED_BYTES = 1 << 20
MAX_OVERSIZED_PRODUCTS = 50_000
WORDS_PER_BAG_PART = 20_000


def attribute_texts(attributes: DataFrame) -> DataFrame:
    """Return ``product_uid``, ``field`` and ``text`` (name and value concatenated) for each attribute row."""
    text = concat_text("attr_name", "attr_value")
    return attributes.select(
        "product_uid", F.lit("attribute").alias("field"), text.alias("text")
    )


def description_texts(descriptions: DataFrame) -> DataFrame:
    """Return ``product_uid``, ``field`` and ``text`` for each description row."""
    text = F.col("product_description")
    return descriptions.select(
        "product_uid", F.lit("description").alias("field"), text.alias("text")
    )


def bag_part(word: Column) -> Column:
    """Hash a word to one of the ``n_parts`` parts of a split bag."""
    return F.pmod(F.xxhash64(word), "n_parts")


@dataclass(frozen=True, eq=False)
class Catalog:
    """Product texts and the settings used to tokenize them.

    A regular product's rows are shuffled once as raw text, concatenated and tokenized in a single pass;
    normalization rules never match across the newline separator. An oversized product, one with more than
    ``MAX_POOLED_ROWS`` rows or ``MAX_POOLED_BYTES`` of text, is never concatenated: its rows are tokenized
    separately and only their counts are aggregated.

    Methods that accept ``products`` (one row per ``product_uid``) skip all other products
    and pass through that DataFrame's additional columns.
    """

    texts: DataFrame
    stopwords: StopWords
    rewrite_units: bool = True

    @classmethod
    def of(
        cls, attributes: DataFrame, descriptions: DataFrame, stopwords: StopWords
    ) -> "Catalog":
        """Build a catalog from product attributes and descriptions."""
        return cls(
            attribute_texts(attributes).union(description_texts(descriptions)),
            stopwords,
        )

    def narrowed_to(self, pairs: DataFrame) -> "Catalog":
        """Filter the catalog at scan time to the products in ``pairs``, if their ids fit in a broadcast."""
        product_ids = materialize(pairs.select("product_uid").distinct())
        if not fits_broadcast(product_ids):
            return self
        return replace(
            self,
            texts=self.texts.join(F.broadcast(product_ids), "product_uid", "left_semi"),
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``words``, using this catalog's normalization and stop words."""
        return self.stopwords.with_words(df, self._prepared_text).drop("text")

    def product_count(self) -> int:
        """Count distinct products, including those whose rows contain no words."""
        return self._rows.select("product_uid").distinct().count()

    def word_totals(self, products: DataFrame) -> DataFrame:
        """Return ``n_words`` per ``product_uid`` and ``field``, including groups with no words."""
        regular_df = self._ordinary(products, "field").withColumn("copies", F.lit(1))
        tokenized_df = regular_df.unionByName(self._oversized, allowMissingColumns=True)
        return tokenized_df.groupBy("product_uid", "field").agg(
            F.sum(F.size("words") * F.col("copies")).alias("n_words")
        )

    def word_counts(
        self, products: DataFrame | None = None, staged: bool = False
    ) -> DataFrame:
        """Return the count ``n`` per ``product_uid`` and ``word``. Set ``staged`` to materialize the bags for reuse."""
        bags = with_bag(self._ordinary(products)).unionByName(
            self._one_word_bags(F.sum("copies"), products)
        )
        return explode_word_counts(materialize(bags) if staged else bags)

    def field_counts(self, products: DataFrame, staged: bool = False) -> DataFrame:
        """Like ``word_counts``, but with per-field counts ``n_attribute`` and ``n_description`` (null if absent)."""
        field_filters = [F.col("field") == field for field in FIELDS]
        field_bags = (
            F.coalesce(F.first(F.when(in_field, F.col("bag")), True), F.create_map())
            for in_field in field_filters
        )
        zipped_bags = F.map_zip_with(
            *field_bags,
            lambda _, n_attribute, n_description: F.array(n_attribute, n_description),
        )
        regular_df = (
            with_bag(self._ordinary(products, "field"))
            .groupBy(*products.columns)
            .agg(zipped_bags.alias("bag"))
        )
        field_sums = F.array(
            *(F.sum(F.when(in_field, F.col("copies"))) for in_field in field_filters)
        )
        bags = regular_df.unionByName(self._one_word_bags(field_sums, products))
        counts = explode_word_counts(materialize(bags) if staged else bags)
        return counts.withColumns(
            {f"n_{field}": F.col("n")[i] for i, field in enumerate(FIELDS)}
        ).drop("n")

    def count_vectors(self, n_buckets: int) -> DataFrame:
        """Return ``product_uid`` and ``counts``, its hashed word counts as a sparse vector of size ``n_buckets``."""
        oversized_df = self._bucket_counts(n_buckets).select(
            "product_uid", sparse_vector(n_buckets, F.col("bucket_counts"))
        )
        return hash_words(self._ordinary(), n_buckets).union(oversized_df)

    def join_words(self, pairs: DataFrame, row_key: str, n_buckets: int) -> DataFrame:
        """Join each pair to ``product_words`` for regular products or ``bucket_counts`` for oversized ones."""
        joined_df = self._join(
            pairs, row_key, lambda df: df, self._bucket_counts(n_buckets)
        )
        return joined_df.withColumnRenamed("words", "product_words")

    def join_bags(self, pairs: DataFrame, row_key: str) -> DataFrame:
        """Join each pair to ``product_bag``, a map of its product's word counts (null if unmatched)."""
        return self._join_bags(pairs, row_key, self._one_word_bags(F.sum("copies")))

    def join_bag_parts(self, pairs: DataFrame, row_key: str) -> DataFrame:
        """Like ``join_bags``, but pairs with an oversized product get ``n_parts`` rows, one per ``part``."""
        words = materialize(self._one_word_bags(F.sum("copies")))
        part_counts = materialize(
            words.groupBy("product_uid").agg(
                F.ceil(F.count("*") / WORDS_PER_BAG_PART).alias("n_parts")
            )
        )
        words_with_part = words.join(part_counts, "product_uid").withColumn(
            "part", bag_part(F.map_keys("bag")[0])
        )
        all_parts = part_counts.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        return self._join_bags(
            pairs,
            row_key,
            words_with_part.unionByName(all_parts, allowMissingColumns=True),
        )

    def _join_bags(
        self, pairs: DataFrame, row_key: str, one_word_bags: DataFrame
    ) -> DataFrame:
        merged_bag = F.map_from_entries(
            F.flatten(F.collect_list(F.map_entries("bag")))
        ).alias("product_bag")
        oversized_df = one_word_bags.groupBy(*one_word_bags.drop("bag").columns).agg(
            merged_bag
        )
        joined_df = self._join(pairs, row_key, with_bag, oversized_df)
        return joined_df.withColumn(
            "product_bag", F.coalesce("bag", "product_bag")
        ).drop("bag")

    def _join(
        self,
        pairs: DataFrame,
        row_key: str,
        transform_regular: Callable[[DataFrame], DataFrame],
        oversized_df: DataFrame,
    ) -> DataFrame:
        """Join pairs to products, co-partitioning the raw text with the pairs to avoid shuffling tokenized words."""
        salter = HotKeySalter(pairs, "product_uid")
        join_keys = ["product_uid", "salt"]
        salted_pairs = salter.split(pairs, row_key)
        regular_df = self._pool(
            salter.copy(self._ordinary_rows),
            join_keys,
            salted_pairs.select(*join_keys).distinct(),
        )
        return (
            repartition_by_keys(salted_pairs, *join_keys)
            .join(transform_regular(regular_df).hint("merge"), join_keys, "left")
            .join(salter.copy(oversized_df).hint("merge"), join_keys, "left")
            .drop("salt")
        )

    def _ordinary(
        self, products: DataFrame | None = None, *extra_group_cols: str
    ) -> DataFrame:
        return self._pool(
            self._ordinary_rows, ["product_uid"], products, *extra_group_cols
        )

    def _pool(
        self,
        df: DataFrame,
        keys: list[str],
        filter_df: DataFrame | None,
        *extra_group_cols: str,
    ) -> DataFrame:
        concatenated_text = F.concat_ws("\n", F.collect_list("text")).alias("text")
        grouped_df = (
            repartition_by_keys(df, *keys)
            .groupBy(*keys, *extra_group_cols)
            .agg(concatenated_text)
        )
        return self.clean(
            grouped_df
            if filter_df is None
            else grouped_df.join(filter_df.hint("shuffle_hash"), keys)
        )

    def _one_word_bags(
        self, count_expr: Column, products: DataFrame | None = None
    ) -> DataFrame:
        """Return a single-entry ``bag`` for each distinct word of each oversized product."""
        words = explode_words(self._oversized, "product_uid", "field", "copies")
        bags = (
            words.groupBy("product_uid", "word")
            .agg(F.create_map("word", count_expr).alias("bag"))
            .drop("word")
        )
        return bags if products is None else bags.join(products, "product_uid")

    def _bucket_counts(self, n_buckets: int) -> DataFrame:
        """Return a count map per oversized product, with at most ``n_buckets`` entries regardless of text length."""
        hashed_df = hash_words(self._oversized, n_buckets).select(
            "product_uid", "copies", explode_vector("counts", "bucket", "n")
        )
        occurrences = F.sum(F.col("n").cast("long") * F.col("copies"))
        return (
            hashed_df.groupBy("product_uid", "bucket")
            .agg(occurrences.alias("n"))
            .groupBy("product_uid")
            .agg(
                F.map_from_entries(
                    F.sort_array(F.collect_list(F.struct("bucket", "n")))
                ).alias("bucket_counts")
            )
        )

    @cached_property
    def _prepared_text(self) -> Column:
        return normalize_text("text") if self.rewrite_units else lowercase_text("text")

    @cached_property
    def _rows(self) -> DataFrame:
        return self.texts.where(F.col("product_uid").isNotNull())

    @cached_property
    def _is_oversized(self) -> Column:
        """Predicate for oversized products. Matches every product if there are too many for an ``IN`` list."""
        too_large = (F.count("*") > MAX_POOLED_ROWS) | (
            F.sum(F.octet_length("text")) > MAX_POOLED_BYTES
        )
        oversized_df = (
            self._rows.groupBy("product_uid")
            .agg(too_large.alias("too_large"))
            .where("too_large")
        )
        # Prefetch the stop words concurrently, since they are always needed next.
        oversized_rows, _ = run_concurrently(
            oversized_df.sparkSession,
            [
                lambda: oversized_df.orderBy("product_uid").take(
                    MAX_OVERSIZED_PRODUCTS + 1
                ),
                lambda: self.stopwords.inline,
            ],
        )
        if not oversized_rows or len(oversized_rows) > MAX_OVERSIZED_PRODUCTS:
            return F.lit(bool(oversized_rows))
        id_literals = ", ".join(f"{row.product_uid:d}L" for row in oversized_rows)
        return F.expr(f"product_uid IN ({id_literals})")

    @cached_property
    def _ordinary_rows(self) -> DataFrame:
        return self._rows.where(~self._is_oversized)

    @cached_property
    def _oversized(self) -> DataFrame:
        """Deduplicated texts of oversized products, tokenized into ``words``, with their row counts in ``copies``."""
        grouped_texts = self._rows.where(self._is_oversized).groupBy(
            "product_uid", "field", "text"
        )
        return self.clean(
            repartition_by_keys(grouped_texts.agg(F.count("*").alias("copies")), "text")
        )
