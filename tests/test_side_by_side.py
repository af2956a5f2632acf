"""Tests for shared state and shuffles when an experiment's models run concurrently."""

from functools import partial
from threading import Barrier
from shelfrank.runtime import run_concurrently, materialize


def test_concurrent_actions_inherit_local_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def append_to_local_property(suffix: str) -> str:
        sc.setLocalProperty("model", sc.getLocalProperty("model") + suffix)
        barrier.wait()
        return sc.getLocalProperty("model")

    sc.setLocalProperty("model", "fit ")
    try:
        assert run_concurrently(
            spark, [partial(append_to_local_property, name) for name in "ab"]
        ) == ["fit a", "fit b"]
    finally:
        sc.setLocalProperty("model", None)
