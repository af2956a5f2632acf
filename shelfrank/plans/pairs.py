"""Similarity self-joins on judgments, with LSH signatures and reports on recall and grade agreement."""

import math

from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.arrays import nested_literal, vector_values
from shelfrank.functions.grades import relevant_flag
from shelfrank.functions.scores import pair_count
from shelfrank.operators.bags import BAG_WIDTH, hashed_bags
from shelfrank.operators.hashing import hash_words
from shelfrank.operators.weighting import (
    ASSEMBLED_WIDTH,
    DESCRIPTION_WIDTH,
    assembled_vectors,
)
from shelfrank.runtime import create_small_df, materialize
from shelfrank.similarity import cosine, euclidean, minhash
from shelfrank.similarity.copies import merge_copies, with_copy_key
from shelfrank.similarity.inputs import as_counts, as_sets, stage_non_empty
from shelfrank.similarity.jaccard import MINHASH_RECALL, JaccardJoin
from shelfrank.similarity.keys import SEED
from shelfrank.similarity.tiles import order_pairs_by_id
from shelfrank.sources.tables import Tables

MIN_COSINE = 0.8
JACCARD_DISTANCE_THRESHOLD = 0.5
EUCLIDEAN_DISTANCE_THRESHOLD = 2.5


def judgment_unit_vectors(tables: Tables) -> DataFrame:
    """Return ``id``, ``grade`` and the L2-normalized vector of assembled description and search features."""
    return cosine.unit_vectors(
        assembled_vectors(tables.judgments, tables.descriptions, tables.stopwords)
    )


def _judgment_bags(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return hashed_bags(tables.judgments, tables.catalog)


def _format_graded_pairs(
    pairs: DataFrame, metric_col: str, self_rows: DataFrame | None = None
) -> DataFrame:
    """Return each pair once with both grades, lower id first.

    If ``self_rows`` is given, return both orders of each pair, plus a self-pair at distance 0 for each of those rows.
    """
    if self_rows is None:
        output_pairs = order_pairs_by_id(pairs)
    else:
        a = F.struct("a.id", "a.grade")
        b = F.struct("b.id", "b.grade")
        row = F.struct("id", "grade")
        output_pairs = pairs.select(
            F.stack(F.lit(2), a, b, b, a).alias("a", "b"), metric_col
        )
        output_pairs = output_pairs.union(self_rows.select(row, row, F.lit(0.0)))
    return output_pairs.select(
        F.col("a.id").alias("id_a"),
        F.col("b.id").alias("id_b"),
        metric_col,
        F.col("a.grade").alias("grade_a"),
        F.col("b.grade").alias("grade_b"),
        relevant_flag(F.col("a.grade")).alias("relevant"),
    )


def cosine_pairs(
    spark: SparkSession, folder: str, at_least: float = MIN_COSINE
) -> DataFrame:
    """Return all judgment pairs whose description and search vectors meet a cosine threshold, with both grades."""
    vectors = judgment_unit_vectors(Tables(spark, folder))
    return _format_graded_pairs(
        cosine.exact_pairs(vectors, ASSEMBLED_WIDTH, at_least, split=DESCRIPTION_WIDTH),
        "similarity",
    )


def cosine_pairs_approx(
    spark: SparkSession,
    folder: str,
    at_least: float = MIN_COSINE,
    recall: float = cosine.MINHASH_RECALL,
) -> DataFrame:
    """Approximate the cosine similarity join with weighted MinHash. Pairs may be missed, but similarities are exact."""
    vectors = judgment_unit_vectors(Tables(spark, folder))
    return _format_graded_pairs(
        cosine.likely_pairs(vectors, ASSEMBLED_WIDTH, at_least, recall), "similarity"
    )


def jaccard_pairs(
    spark: SparkSession,
    folder: str,
    below: float = JACCARD_DISTANCE_THRESHOLD,
    symmetric: bool = False,
) -> DataFrame:
    """Return all judgment pairs whose hashed word sets are within a Jaccard distance threshold, with both grades.

    If ``symmetric`` is true, return both orders of each pair and include self-pairs.
    """
    sets, _ = stage_non_empty(as_sets(_judgment_bags(spark, folder), "grade"))
    similar_pairs = JaccardJoin.exact(sets, BAG_WIDTH, below).within(sets)
    return _format_graded_pairs(similar_pairs, "distance", sets if symmetric else None)


def jaccard_pairs_approx(
    spark: SparkSession,
    folder: str,
    below: float = JACCARD_DISTANCE_THRESHOLD,
    recall: float = MINHASH_RECALL,
) -> DataFrame:
    """Approximate the Jaccard join with MinHash banding. Pairs may be missed, but identical sets are always found."""
    sets, n_sets = stage_non_empty(as_sets(_judgment_bags(spark, folder), "grade"))
    return _format_graded_pairs(
        JaccardJoin.by_minhash(n_sets, BAG_WIDTH, below, recall).within(sets),
        "distance",
    )


def euclidean_pairs(
    spark: SparkSession,
    folder: str,
    below: float = EUCLIDEAN_DISTANCE_THRESHOLD,
    symmetric: bool = False,
) -> DataFrame:
    """Return all judgment pairs whose hashed word counts are within a Euclidean distance threshold, with both grades.

    There is no approximate variant because the exact join compares fewer pairs than random projection LSH would.
    If ``symmetric`` is true, return both orders of each pair and include self-pairs.
    """
    vectors = materialize(as_counts(_judgment_bags(spark, folder), "grade"))
    similar_pairs = euclidean.pairs_within(vectors, BAG_WIDTH, below)
    return _format_graded_pairs(
        similar_pairs, "distance", vectors if symmetric else None
    )


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three MinHash values per non-empty hashed word set, using MD5 so other systems can reproduce them."""
    sets = as_sets(_judgment_bags(spark, folder))
    min_buckets, _ = stage_non_empty(
        sets.select("id", minhash.least_buckets(BAG_WIDTH).alias("indices"))
    )
    table_no = F.col("place") + 1
    return min_buckets.select(
        "id", F.posexplode("indices").alias("place", "bucket")
    ).select(
        "id",
        table_no.alias("table_no"),
        minhash.digest(table_no, F.col("bucket")).alias("signature"),
    )


def projection_signatures(
    spark: SparkSession, folder: str, bucket_length: float = 2.0, n_tables: int = 3
) -> DataFrame:
    """Assign each judgment's count vector to one LSH bucket per table, using seeded Gaussian random projections.

    Identical vectors share all their buckets, and closer vectors are more likely to collide.
    """
    bags = _judgment_bags(spark, folder).select("id", "counts")
    # Spark normalizes its projection vectors, so an unscaled length would put nearly every row in one of two buckets.
    scaled_length = bucket_length / math.sqrt(BAG_WIDTH)
    lsh = BucketedRandomProjectionLSH(
        inputCol="counts",
        outputCol="hashes",
        bucketLength=scaled_length,
        numHashTables=n_tables,
        seed=SEED,
    )
    # Fitting only samples the projection vectors, so one empty vector of the right dimension is enough.
    model = lsh.fit(
        hash_words(
            create_small_df(spark, [{"words": []}], "words array<string>"), BAG_WIDTH
        )
    )
    hashed = model.transform(bags).select(
        "id", F.posexplode_outer("hashes").alias("place", "hash")
    )
    bucket = vector_values("hash")[0].cast("long")
    return hashed.select(
        "id", (F.col("place") + 1).alias("table_no"), bucket.alias("bucket")
    )


def _find_similar_group_pairs(groups: DataFrame) -> DataFrame:
    """Return the pairs of staged duplicate groups that are within the Jaccard distance threshold."""
    return JaccardJoin.exact(groups, BAG_WIDTH, JACCARD_DISTANCE_THRESHOLD).within(
        groups.drop("copy_key")
    )


def minhash_recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the candidate pair count and the recall of similar pairs for one, two and three MinHash tables."""
    sets = as_sets(_judgment_bags(spark, folder)).withColumn(
        "least", minhash.least_buckets(BAG_WIDTH)
    )
    minhashed_sets, _ = stage_non_empty(sets)
    groups = merge_copies(
        with_copy_key(minhashed_sets), F.first("least").alias("least")
    )
    between_groups = _find_similar_group_pairs(groups).select(
        minhash.first_agreeing_table(F.col("a.least"), F.col("b.least")).alias(
            "table_no"
        ),
        (F.col("a.n") * F.col("b.n")).alias("n"),
    )
    similar_counts = between_groups.union(
        groups.select(F.lit(1), pair_count(F.col("n")).cast("long"))
    )
    found_counts = [
        F.zeroifnull(F.sum(F.when(F.col("table_no") <= n_tables, F.col("n"))))
        for n_tables in range(1, minhash.N_TABLES + 1)
    ]
    totals = similar_counts.agg(
        F.zeroifnull(F.sum("n")).alias("n_close"), F.array(*found_counts).alias("found")
    )
    return totals.select(
        "n_close", F.posexplode("found").alias("place", "n_found")
    ).select(
        (F.col("place") + 1).alias("n_tables"),
        nested_literal(minhash.collision_counts(minhashed_sets), "array<long>")[
            F.col("place")
        ].alias("n_candidates"),
        "n_close",
        "n_found",
        F.try_divide("n_found", "n_close").alias("recall_score"),
    )


def pair_grade_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report grade agreement between judgments with similar word sets, in Jaccard distance bins of width 0.1.

    Identical sets are deduplicated per product; each group's grade mean and variance give exact squared differences.
    """
    tables = Tables(spark, folder)
    bags = hashed_bags(tables.graded, tables.catalog)
    grade_aggs = (
        F.sum("relevant").alias("n_relevant"),
        F.avg("grade").alias("mean"),
        F.var_pop("grade").alias("variance"),
    )
    sets, _ = stage_non_empty(as_sets(bags, "product_uid", "grade", "relevant"))
    groups = merge_copies(with_copy_key(sets), *grade_aggs, also_by=["product_uid"])

    a, b, n, n_relevant = (F.col(name) for name in ("a", "b", "n", "n_relevant"))
    between_groups = _find_similar_group_pairs(groups).select(
        F.expr("10 * (n_union - n_shared) div n_union").cast("int").alias("band"),
        F.coalesce(a.product_uid == b.product_uid, F.lit(False)).alias("same_product"),
        (a.n * b.n).alias("n_pairs"),
        (
            a.n_relevant * (b.n - b.n_relevant) + b.n_relevant * (a.n - a.n_relevant)
        ).alias("n_differ"),
        (a.n * b.n * (a.variance + b.variance + F.pow(a.mean - b.mean, 2))).alias(
            "gaps"
        ),
    )
    within_groups = groups.where(n > 1).select(
        F.lit(0),
        F.col("product_uid").isNotNull(),
        pair_count(n).cast("long"),
        n_relevant * (n - n_relevant),
        F.col("variance") * n * n,
    )
    return (
        between_groups.union(within_groups)
        .groupBy("band", "same_product")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            (F.sum("n_pairs") - F.sum("n_differ")).alias("n_agree"),
            (F.sum("gaps") / F.sum("n_pairs")).alias("mean_squared_gap"),
        )
    )
