"""Word-level (unhashed) reports: frequencies, TF-IDF weights, and audits of the text preprocessing steps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.grades import is_train
from shelfrank.functions.scores import round_score, idf, safe_divide
from shelfrank.functions.text import lowercase_text, normalize_text, tokenize
from shelfrank.operators.bags import BAG_WIDTH, bag_vocabulary, word_bag_parts
from shelfrank.operators.catalog import attribute_texts, description_texts
from shelfrank.operators.chi_square import chi_square_statistics
from shelfrank.operators.hashing import with_bucket
from shelfrank.operators.skew import (
    broadcast_or_salted_join,
    repartition_small_input,
    top_k_per_group,
)
from shelfrank.operators.weighting import (
    DESCRIPTION_WIDTH,
    SEARCH_WIDTH,
    with_search_words,
)
from shelfrank.operators.words import explode_word_counts, explode_words
from shelfrank.plans.features import select_top_features
from shelfrank.runtime import run_concurrently, create_small_df, materialize
from shelfrank.sources.tables import Tables

SOURCES = ("title", "search", "attribute", "description")

# A sketch of 2**14 registers estimates a distinct count with a standard error below 1%.
SKETCH_BITS = 14

# Words eligible for typo detection. Shorter words match too easily at edit distance 1, and model codes are not typos.
PLAIN_WORD_PATTERN = "^[a-z]{4,30}$"


def _union_source_texts(tables: Tables) -> DataFrame:
    """Union all text fields into ``source`` and ``text`` columns, dropping their keys."""
    judgment_texts = F.stack(
        F.lit(2), F.lit("title"), "product_title", F.lit("search"), "search_term"
    ).alias("source", "text")
    catalog_texts = attribute_texts(tables.attributes).union(
        description_texts(tables.descriptions)
    )
    return tables.judgments.select(judgment_texts).union(
        catalog_texts.select("field", "text")
    )


def _compute_word_idf(counts: DataFrame, n_documents: int) -> DataFrame:
    """Compute and materialize the ``idf`` of each ``word``, given one row per document and word."""
    return materialize(
        counts.groupBy("word").agg(idf(n_documents, F.count("*")).alias("idf"))
    )


def _with_tfidf(counts: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Add a ``tfidf`` column to rows with a document ``key``, a ``word`` and its term frequency ``tf``."""
    return broadcast_or_salted_join(counts, weights, ["word"], key).withColumn(
        "tfidf", F.col("tf") * F.col("idf")
    )


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document frequency, occurrence count and IDF of every word in the judgment bags."""
    tables = Tables(spark, folder)
    idf_col = idf(tables.judgments.count(), F.col("df")).alias("idf")
    return bag_vocabulary(tables.judgments, tables.catalog).select(
        "word", "df", "n_occurrences", idf_col
    )


def word_tfidf_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the raw and L2-normalized TF-IDF weight of each word in each judgment's bag of words."""
    tables = Tables(spark, folder)
    bags = materialize(
        word_bag_parts(tables.judgments, tables.catalog).select("id", "bag")
    )
    weights = _compute_word_idf(explode_word_counts(bags), tables.judgments.count())
    tfidf = F.col("tfidf")
    # Join the norms before exploding the bags to avoid shuffling one row per word by judgment id.
    tfidf_by_id = _with_tfidf(explode_word_counts(bags, "tf"), "id", weights).groupBy(
        "id"
    )
    bags_with_norm = bags.join(
        tfidf_by_id.agg(F.sqrt(F.sum(tfidf * tfidf)).alias("length")).hint(
            "shuffle_hash"
        ),
        "id",
    )
    weighted = _with_tfidf(explode_word_counts(bags_with_norm, "tf"), "id", weights)
    return weighted.select(
        "id",
        "word",
        "tf",
        "tfidf",
        safe_divide(tfidf, F.col("length")).alias("unit_weight"),
    )


def top_words_per_product(
    spark: SparkSession, folder: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` words per product, ranked by TF-IDF over its attributes and descriptions."""
    catalog = Tables(spark, folder).catalog
    counts, n_products = run_concurrently(
        spark, [lambda: catalog.word_counts(staged=True), catalog.product_count]
    )
    weighted = _with_tfidf(
        counts.withColumnRenamed("n", "tf"),
        "product_uid",
        _compute_word_idf(counts, n_products),
    )
    top_words = top_k_per_group(
        weighted, "product_uid", [round_score("tfidf").desc(), "word"], count
    )
    return top_words.select("product_uid", "rank_no", "word", "tf", "tfidf")


def word_grade_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the chi-square statistic between each word's count and the grade on the training set."""
    tables = Tables(spark, folder)
    train = tables.judgments.where(is_train())
    bags = materialize(word_bag_parts(train, tables.catalog).select("grade", "bag"))
    observed = bags.select("grade", F.explode("bag").alias("feature", "value"))
    return chi_square_statistics(observed, train).withColumnRenamed("feature", "word")


def selected_feature_words(spark: SparkSession, folder: str) -> DataFrame:
    """Map the selected model features back to the training set words that hash to them."""
    tables = Tables(spark, folder)
    selected, words = run_concurrently(
        spark,
        [
            lambda: select_top_features(spark, folder).select("bucket", "rank_no"),
            lambda: materialize(
                with_bucket(
                    bag_vocabulary(tables.judgments.where(is_train()), tables.catalog),
                    BAG_WIDTH,
                )
            ),
        ],
    )
    return words.join(F.broadcast(selected), "bucket").select(
        "word",
        "bucket",
        "rank_no",
        "df",
        (
            F.col("n_occurrences")
            / F.sum("n_occurrences").over(Window.partitionBy("bucket"))
        ).alias("bucket_share"),
        (F.col("grade_sum") / F.col("df")).alias("mean_grade"),
    )


def hash_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report hash collisions per bucket in the three feature spaces, to check whether they have enough buckets."""
    tables = Tables(spark, folder)
    descriptions = repartition_small_input(
        tables.descriptions.where(F.col("product_uid").isNotNull())
    )
    description_words = tables.stopwords.with_words(
        descriptions, lowercase_text("product_description")
    )
    bag_words = bag_vocabulary(tables.judgments, tables.catalog).select(
        "word", F.col("n_occurrences").alias("count")
    )
    feature_spaces = [
        (
            "search",
            SEARCH_WIDTH,
            explode_words(with_search_words(tables.judgments, tables.stopwords))
            .groupBy("word")
            .count(),
        ),
        (
            "description",
            DESCRIPTION_WIDTH,
            explode_words(description_words).groupBy("word").count(),
        ),
        ("bag", BAG_WIDTH, bag_words),
    ]
    hashed = [
        with_bucket(words, width).withColumn("feature_space", F.lit(name))
        for name, width, words in feature_spaces
    ]
    return (
        reduce(DataFrame.unionByName, hashed)
        .groupBy("feature_space", "bucket")
        .agg(
            F.count("*").alias("n_words"),
            F.sum("count").alias("n_occurrences"),
            F.min_by("word", F.struct(-F.col("count"), "word")).alias("top_word"),
            F.max("count").alias("top_occurrences"),
        )
    )


def rewrite_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return before and after counts, per source, for tokens whose count is changed by the unit and typo rules."""
    texts = repartition_small_input(_union_source_texts(Tables(spark, folder)))
    versions = texts.select(
        "source",
        F.posexplode(F.array(lowercase_text("text"), normalize_text("text"))).alias(
            "step", "text"
        ),
    )
    return (
        versions.select(
            "source", "step", F.explode(tokenize(F.col("text"))).alias("token")
        )
        .groupBy("source", "token")
        .agg(
            F.count_if(F.col("step") == 0).alias("n_before"),
            F.count_if(F.col("step") == 1).alias("n_after"),
        )
        .where(F.col("n_before") != F.col("n_after"))
    )


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct word count per source and overall, to help size the hashed vectors.

    Only fixed-size HyperLogLog sketches are shuffled, not the individual words.
    """
    tables = Tables(spark, folder)
    cleaned = tables.stopwords.with_words(
        repartition_small_input(_union_source_texts(tables)), normalize_text("text")
    )
    sketches = (
        explode_words(cleaned, "source")
        .groupBy("source")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
        )
    )
    all_sources = create_small_df(
        spark, [{"source": source} for source in SOURCES], "source string"
    )
    return (
        sketches.unionByName(all_sources, allowMissingColumns=True)
        .withColumn("source", F.explode(F.array("source", F.lit("all"))))
        .groupBy("source")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def _with_deletion_variants(words: DataFrame, word_col: str) -> DataFrame:
    """Explode each eligible word into itself and its one-letter deletions. Words one edit apart share a ``stem``."""
    variants_sql = f"transform(sequence(0, length({word_col})), cut -> concat(left({word_col}, cut), substr({word_col}, cut + 2)))"
    return words.where(F.col(word_col).rlike(PLAIN_WORD_PATTERN)).withColumn(
        "stem", F.explode(F.expr(variants_sql))
    )


def suggest_typo_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most common catalog word at edit distance 1 for each search word missing from the catalog."""
    tables = Tables(spark, folder)
    searches = tables.catalog.clean(
        repartition_small_input(tables.judgments, "id").select(
            F.col("search_term").alias("text")
        )
    )
    search_words = explode_words(
        searches, F.lit(1).alias("searched"), words=F.array_distinct("words")
    )
    vocabulary = materialize(
        search_words.unionByName(tables.catalog.word_counts(), allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.count("searched").alias("n_judgments"),
            F.count("product_uid").alias("n_products"),
        )
    )
    unknown_words = vocabulary.where("n_products = 0").select(
        F.col("word").alias("typo"), "n_judgments"
    )
    catalog_words = vocabulary.where("n_products > 0").select("word", "n_products")
    return (
        _with_deletion_variants(unknown_words, "typo")
        .join(_with_deletion_variants(catalog_words, "word").hint("merge"), "stem")
        .where(F.levenshtein("typo", "word") == 1)
        .groupBy("typo", "n_judgments")
        .agg(
            F.min_by("word", F.struct(-F.col("n_products"), "word")).alias(
                "correction"
            ),
            F.max("n_products").alias("n_products"),
        )
    )
