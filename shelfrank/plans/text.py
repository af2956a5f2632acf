"""Jobs that clean the three text sources and combine them into one bag of words per judgment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import lowercase_text, normalize_text, pair_text, tokenize
from shelfrank.operators.bags import word_bags
from shelfrank.operators.catalog import FIELDS, Catalog, attribute_texts
from shelfrank.operators.skew import salted_join, repartition_small_input
from shelfrank.sources.tables import Tables


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct lowercase words in the stop word file."""
    return Tables(spark, folder).stopwords.table


def normalize_units(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize number words, dimensions, units and known typos in each description."""
    descriptions = repartition_small_input(Tables(spark, folder).descriptions)
    return descriptions.select(
        "product_uid", normalize_text("product_description").alias("normalized")
    )


def clean_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize and tokenize each description with a non-null ``product_uid``, removing stop words."""
    tables = Tables(spark, folder)
    descriptions = repartition_small_input(
        tables.descriptions.where(F.col("product_uid").isNotNull())
    )
    return tables.stopwords.with_words(
        descriptions, normalize_text("product_description")
    ).select("product_uid", "words")


def clean_judgment_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize and tokenize each judgment's concatenated title and search term, removing stop words."""
    tables = Tables(spark, folder)
    cleaned = tables.stopwords.with_words(
        repartition_small_input(tables.judgments, "id"), normalize_text(pair_text())
    )
    return cleaned.select("id", "product_uid", "words")


def clean_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the normalized words in all attribute names and values of each product."""
    tables = Tables(spark, folder)
    return Catalog(attribute_texts(tables.attributes), tables.stopwords).word_counts()


def tokenize_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Split each search term into lowercase tokens, without applying rewrite rules or removing stop words."""
    search_tokens = tokenize(lowercase_text("search_term")).alias("tokens")
    return Tables(spark, folder).judgments.select(
        "id", "product_uid", "search_term", search_tokens
    )


def split_judgments(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and binarize the grades, and split the graded judgments deterministically into 60% train and 40% test."""
    return Tables(spark, folder).judgments.select("id", "grade", "relevant", "split")


def build_word_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Build a bag of words from each judgment's text and its product's attributes and descriptions."""
    tables = Tables(spark, folder)
    bags = word_bags(tables.judgments, tables.catalog).withColumn(
        "entries", F.sort_array(F.map_entries("bag"))
    )
    counts = F.col("entries.value")
    return bags.select(
        "id",
        "product_uid",
        F.col("entries.key").alias("words"),
        counts.alias("counts"),
        F.aggregate(counts, F.lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "n_words"
        ),
    )


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count judgments by attribute and description coverage, including how many are ungraded or have no words."""
    tables = Tables(spark, folder)
    totals = tables.catalog.word_totals(
        tables.judgments.select("product_uid").distinct()
    )
    product_totals = (
        totals.groupBy("product_uid").pivot("field", list(FIELDS)).sum("n_words")
    )
    joined = salted_join(
        tables.judgments, product_totals, ["product_uid"], "id", "left"
    )
    judgment_stats = tables.stopwords.with_words(
        joined, normalize_text(pair_text())
    ).select(
        "product_uid",
        "grade",
        F.col("attribute").isNotNull().alias("has_attributes"),
        F.col("description").isNotNull().alias("has_description"),
        (
            F.size("words") + F.zeroifnull("attribute") + F.zeroifnull("description")
        ).alias("n_words"),
    )
    return judgment_stats.groupBy("has_attributes", "has_description").agg(
        F.count("*").alias("n_judgments"),
        F.count_distinct("product_uid").alias("n_products"),
        F.count_if(F.col("grade").isNull()).alias("n_ungraded"),
        F.count_if(F.col("n_words") == 0).alias("n_empty_bags"),
        F.sum("n_words").alias("total_words"),
        F.max("n_words").alias("max_words"),
    )
