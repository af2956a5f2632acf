"""Tests for union-find, row numbering, scratch tables, and connected components from LSH buckets."""

import random
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from shelfrank.llm import linking
from shelfrank.llm.components import union_find
from shelfrank.llm.key_counts import find_duplicate_keys
from shelfrank.llm.numbering import with_row_number
from shelfrank.llm.scratch import scratch_tables
from tests.llm.support import brute_force_components


def test_union_find_handles_chains_stars_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
        (7, 8),
        (7, 8),
    ]
    actual = dict(union_find(spark.createDataFrame(edges, "a long, b long")).collect())
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 201), 100
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(60_000, numPartitions=4).withColumn(
        "filler", F.md5(F.col("id").cast("string"))
    )
    assert (
        with_row_number(df, F.desc("id"))
        .where(F.col("row_no") == 59_999 - F.col("id"))
        .count()
        == 60_000
    )


def test_scratch_tables_clean_up_files_and_restore_config(spark):
    original_conf = spark.conf.getAll
    with scratch_tables(spark) as materialize:
        df = materialize(spark.range(5))
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert spark.conf.getAll == original_conf


def test_duplicate_keys_are_counted_across_batches_and_ranges(spark):
    keys_df = spark.range(30_000, numPartitions=2).selectExpr(
        "array(xxhash64(id % 29000), xxhash64(-1)) as keys"
    )
    expected_df = (
        keys_df.select(F.explode("keys")).groupBy("col").count().where("count > 1")
    )
    assert dict(find_duplicate_keys(keys_df).collect()) == dict(expected_df.collect())


def _hashed_words(text):
    return F.transform(F.split(text, " "), lambda word: F.xxhash64(word))


def _compute_components(
    spark, token_sets: list[set], band_keys: list[list[int]]
) -> list[int]:
    texts_df = spark.createDataFrame(
        [(i, " ".join(map(str, s))) for i, s in enumerate(token_sets)],
        "node long, text string",
    )
    bands_df = spark.createDataFrame(
        [(i, key) for i, keys in enumerate(band_keys) for key in keys],
        "node long, key long",
    )
    components_df = linking.find_similarity_components(
        linking.Bands.of_rows(bands_df), lambda nodes: texts_df, _hashed_words, 0.8
    )
    roots = dict(components_df.select("node", "root").collect())
    return [roots.get(node, node) for node in range(len(token_sets))]


def test_components_match_brute_force_regardless_of_bucket_hub(spark):
    rng = random.Random(2)
    token_sets = [
        set(range(start, start + 20)) for start in rng.sample(range(260), 120)
    ]
    band_keys = [[rng.randrange(2), 10 + rng.randrange(20)] for _ in token_sets]

    def is_linked(a, b):
        return (
            bool(set(band_keys[a]) & set(band_keys[b]))
            and len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b])
            >= 0.8
        )

    assert _compute_components(spark, token_sets, band_keys) == brute_force_components(
        range(len(token_sets)), is_linked
    )


def _track_comparisons(monkeypatch) -> list[int]:
    pair_counts, original_fn = [], linking._measured

    def counting_wrapper(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(linking, "_measured", counting_wrapper)
    return pair_counts


def test_large_near_duplicate_cluster_needs_one_comparison_per_duplicate(
    spark, monkeypatch
):
    pair_counts = _track_comparisons(monkeypatch)
    token_sets = [{*range(40), 1000 + i} for i in range(600)]
    assert set(_compute_components(spark, token_sets, [[1, 2, 3]] * 600)) == {0}
    assert sum(pair_counts) == 599


def test_templated_texts_below_threshold_are_not_compared_pairwise(spark, monkeypatch):
    pair_counts = _track_comparisons(monkeypatch)
    token_sets = [
        {*range(40), *range(1000 + 10 * i, 1010 + 10 * i)} for i in range(600)
    ]
    assert _compute_components(spark, token_sets, [[1, 2, 3]] * 600) == list(range(600))
    assert sum(pair_counts) < 700
