"""Scoring and statistics expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 9


def idf(n_documents: int, doc_freq: Column) -> Column:
    """Compute smoothed inverse document frequency, using the same formula as ``pyspark.ml.feature.IDF``."""
    return F.log((n_documents + 1) / (doc_freq + 1))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_score(score: Column | str) -> Column:
    """Round a score to ``DECIMALS`` places so that floating-point summation order cannot affect rankings or ties."""
    return (
        F.rint((F.col(score) if isinstance(score, str) else score) * 10**DECIMALS)
        / 10**DECIMALS
    )


def squared_error(prediction: Column | str = "prediction") -> Column:
    """Return the squared difference between a prediction and the ``grade`` column."""
    residual = F.col("grade") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )
    return residual * residual


def pair_count(n: Column) -> Column:
    """Return the number of unordered pairs among ``n`` rows, as an exact decimal to avoid overflow."""
    n = n.cast("decimal(18,0)")
    return (n * (n - 1) / 2).cast("decimal(28,0)")


def retrieval_scores(
    n_true_positives: Column, n_predicted: Column, n_relevant: Column
) -> list[Column]:
    """Compute precision, recall and F1 from the true positive, predicted and relevant row counts."""
    return [
        safe_divide(n_true_positives, n_predicted).alias("precision_score"),
        safe_divide(n_true_positives, n_relevant).alias("recall_score"),
        safe_divide(2 * n_true_positives, n_predicted + n_relevant).alias("f1_score"),
    ]


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the chi-squared upper-tail probability using the Commons Math library bundled with Spark."""
    upper_gamma = F.lit("org.apache.commons.math3.special.Gamma"), F.lit(
        "regularizedGammaQ"
    )
    p_value = F.reflect(*upper_gamma, dof / 2, statistic / 2)
    return F.when(dof > 0, p_value.cast("double")).otherwise(1.0)
