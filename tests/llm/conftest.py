"""Use fewer shuffle partitions to speed up the corpus operators, which run many small stages."""

import pytest


@pytest.fixture(scope="package")
def spark(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
