"""Feature selection using Pearson's chi-squared test of sparse features against the grade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import explode_vector
from shelfrank.functions.scores import chi_square_p_value, safe_divide
from shelfrank.operators.skew import broadcast_or_salted_join
from shelfrank.runtime import materialize


def chi_square_statistics(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``feature``, ``df``, ``statistic`` and ``dof`` for each observed feature.

    ``entries`` has the ``feature``, non-zero ``value`` and ``grade`` of each sparse entry; ``labels`` has the
    ``grade`` of every row. Each distinct value is a category, including the implicit zero. Empty cells and zero
    entries are derived by subtraction from the class sizes, so the full contingency table is never materialized.
    """
    class_sizes = materialize(
        labels.groupBy("grade").agg(F.count("*").alias("class_size"))
    )
    n_classes, n_rows = class_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("class_size")).cast("double")
    ).first()
    cell_counts = entries.groupBy("feature", "value", "grade").agg(
        F.count("*").cast("double").alias("n")
    )
    cell_counts = broadcast_or_salted_join(
        cell_counts, class_sizes, ["grade"], "feature"
    )

    # An extra category with a null value counts all rows in which the feature is non-zero.
    n = F.col("n")
    categories = (
        cell_counts.withColumn("value", F.explode(F.array("value", F.lit(None))))
        .groupBy("feature", "value", "grade", "class_size")
        .agg(F.sum(n).alias("n"))
        .groupBy("feature", "value")
        .agg(
            F.sum(n).alias("n"),
            (n_rows * F.sum(n * n / F.col("class_size")) / F.sum(n) - F.sum(n)).alias(
                "term"
            ),
        )
    )
    is_subtotal = F.col("value").isNull()
    n_nonzero = F.sum(F.when(is_subtotal, n))
    # Zero and non-zero counts have residuals of equal magnitude; only their expected counts differ.
    zero_term = F.sum(F.when(is_subtotal, F.col("term"))) * safe_divide(
        n_nonzero, n_rows - n_nonzero
    )
    statistic = F.sum(F.when(~is_subtotal, F.col("term"))) + zero_term
    dof = (F.count("value") + (n_nonzero < n_rows).cast("int") - 1) * (n_classes - 1)
    return categories.groupBy("feature").agg(
        n_nonzero.cast("long").alias("df"),
        F.when(dof > 0, F.greatest(statistic, F.lit(0.0)))
        .otherwise(0.0)
        .alias("statistic"),
        dof.alias("dof"),
    )


def nonzero_entries(vectors: DataFrame) -> DataFrame:
    """Explode the sparse ``features`` vectors into one ``grade``, ``feature``, ``value`` row per non-zero entry."""
    return vectors.select(
        "grade", explode_vector("features", "feature", "value")
    ).where(F.col("value") != 0)


def rank_buckets_by_chi_square(
    entries: DataFrame, labels: DataFrame, n_buckets: int, top_k: int
) -> DataFrame:
    """Return the ``top_k`` buckets by association with the grade, with ``statistic``, ``dof`` and ``p_value``.

    Buckets are ordered best first. Sort keys are rounded so floating-point summation order cannot affect the selection.
    """
    stats_df = chi_square_statistics(entries, labels).select(
        F.col("feature").alias("bucket"), "statistic", "dof"
    )
    buckets = labels.sparkSession.range(n_buckets).select(
        F.col("id").cast("int").alias("bucket")
    )
    filled_df = buckets.join(stats_df, "bucket", "left").fillna(0)
    scored_df = filled_df.withColumn(
        "p_value", chi_square_p_value(F.col("statistic"), F.col("dof"))
    )
    return scored_df.orderBy(
        F.round("p_value", 12), F.round("statistic", 6).desc(), "bucket"
    ).limit(top_k)
