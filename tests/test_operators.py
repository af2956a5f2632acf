"""Test skew handling, pooling, running totals, feature statistics and clustering against reference computations."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F
from pytest import approx

from shelfrank.operators import catalog, skew
from shelfrank.operators.chi_square import rank_buckets_by_chi_square, nonzero_entries
from shelfrank.plans import features
from shelfrank.runtime import materialize


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share a hot key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(60_000).withColumn("key", key)


def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(spark, facts):
    dim_df = spark.range(0, 60_000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("detail")
    )
    salted_df = materialize(
        skew.salted_join(facts, dim_df, ["key"], "id", "left").withColumn(
            "task", F.spark_partition_id()
        )
    )
    expected_df = facts.join(dim_df, "key", "left")
    assert (
        salted_df.drop("task").orderBy("id").collect()
        == expected_df.orderBy("id").collect()
    )
    assert salted_df.groupBy("task").count().agg(F.max("count")).first()[0] < 15_000


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "SortMergeJoin"), (10_000, "BroadcastHashJoin")]
)
def test_broadcasts_only_within_size_threshold(
    spark, facts, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    joined_df = skew.broadcast_or_salted_join(
        facts, materialize(spark.range(5).toDF("key")), ["key"], "id"
    )
    joined_df.explain()
    assert f"{join} [key" in capsys.readouterr().out
    assert joined_df.count() == 20_002


def test_chi_square_matches_spark_dense_implementation(spark):
    rng = np.random.default_rng(5)
    grades = rng.integers(3, size=200)
    matrix = np.c_[
        rng.poisson(0.3, (200, 4)),
        grades * rng.integers(2, size=200),
        np.ones(200),
        grades + 1,
    ]
    matrix = np.c_[matrix, np.zeros(200)]
    vectors = [
        Vectors.sparse(8, {index: row[index] for index in np.flatnonzero(row)})
        for row in matrix
    ]
    df = materialize(
        spark.createDataFrame(
            zip(map(float, grades), vectors, strict=True), ["grade", "features"]
        )
    )
    actual = sorted(rank_buckets_by_chi_square(nonzero_entries(df), df, 8, 8).collect())
    expected = ChiSquareTest.test(df, "features", "grade").first()
    assert [row.statistic for row in actual] == approx(list(expected.statistics))
    assert [row.dof for row in actual] == expected.degreesOfFreedom
    assert [row.p_value for row in actual] == approx(list(expected.pValues), abs=1e-12)
