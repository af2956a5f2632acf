"""Tests for text normalization, tokenization, stop word removal and grade parsing."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.functions.grades import parse_grade, relevant_flag, assign_split
from shelfrank.functions.text import (
    NUMBER_WORDS,
    UNIT_SPELLINGS,
    lowercase_text,
    normalize_text,
)
from shelfrank.operators import words
from shelfrank.operators.hashing import with_bucket
from shelfrank.operators.words import StopWords, with_bag
from shelfrank.plans.steps_sql import REWRITE_RULES
from shelfrank.sources.tables import Tables


def evaluate(spark, expression, texts: list) -> list:
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [value for _, value in sorted(df.select("place", expression).collect())]


def test_normalizes_sizes_and_units(spark):
    cases = {
        "12 Inches x 4 ft": "12in. xby 4ft.",
        "4x4x8 in. post": "4 xby 4 xby 8in. post",
        "90° elbow two pack": "90deg.  elbow 2 pack",
        "3 cm 4mm": "3cm.  4mm. ",
        "whirpool whirlpoolstainless": "whirlpool whirlpool stainless",
        "2 by 4": "2 xby 4",
        "5 into": "5in.to",
        "10 sq. ft rug": "10 sq. ft rug",
        "stone éone one_": "stone é1 one_",
        None: "",
    }
    assert evaluate(spark, normalize_text("text"), list(cases)) == list(cases.values())


def test_merged_regex_passes_match_sequential_rules(spark):
    fragments = [
        *NUMBER_WORDS,
        *(s for spellings in UNIT_SPELLINGS.values() for s in spellings[:6]),
    ]
    fragments += [" "] * 20 + ["7", "12", "x", "."] * 8
    fragments += ["by", "°", "''", "Q", "é", "_", "\n", "whirpool", "ga", "stainless"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]

    def apply_rules_sequentially(text: str) -> str:
        for pattern, replacement in REWRITE_RULES:
            text = re.sub(pattern, replacement, text, flags=re.ASCII)
        return text

    assert evaluate(spark, normalize_text("text"), texts) == [
        apply_rules_sequentially(text.lower()) for text in texts
    ]


@pytest.mark.parametrize("inline_limit", [0, 100], ids=["join", "inline"])
def test_stop_word_removal_preserves_order_and_duplicates(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(words, "MAX_INLINE_STOP_WORDS", inline_limit)
    stopwords = StopWords(spark.createDataFrame(["Can't,", "the", "", "..."], "string"))
    texts = ["The saw can cut a saw", "the THE", None, "Café_t", "the THE"]
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    cleaned = [
        row.words
        for row in stopwords.with_words(df, lowercase_text("text"))
        .orderBy("place")
        .collect()
    ]
    assert cleaned == [["saw", "cut", "a", "saw"], [], [], ["caf"], []]


def test_default_stop_words_are_english(spark):
    df = spark.createDataFrame([("It isn't the saw",)], "text string")
    assert Tables(spark).stopwords.with_words(
        df, lowercase_text("text")
    ).first().words == ["saw"]


def test_bag_of_words_counts_term_frequencies(spark):
    docs = [
        [],
        ["a"],
        ["b", "a", "b", "b", "c", "a"],
        [f"w{n % 1_000}" for n in range(50_000)],
    ]
    bags_df = with_bag(
        spark.createDataFrame(list(enumerate(docs)), "place int, words array<string>")
    ).orderBy("place")
    assert [row.bag for row in bags_df.collect()] == [
        Counter(tokens) for tokens in docs
    ]


def test_hash_buckets_match_standard_murmur3(spark):
    hashed_df = with_bucket(
        spark.createDataFrame([("drill",), ("hinge",)], "word string"), 20_000
    )
    assert dict(hashed_df.collect()) == {"drill": 13536, "hinge": 1175}


def test_parse_grade_accepts_only_plain_decimals(spark):
    cases = {"2.5": (2.5, 1), " 2.49 ": (2.49, 0), "03": (3.0, 1)}
    cases |= dict.fromkeys(
        ["", "NaN", "2,33", "2.", ".5", "-1", "1e0", "2\n", "２", None], (None, None)
    )
    grade = parse_grade("text")
    assert evaluate(spark, F.struct(grade, relevant_flag(grade)), list(cases)) == list(
        cases.values()
    )


def test_assigns_60_percent_of_ids_to_train_split(spark):
    train_fraction = (
        spark.range(50_000)
        .agg(F.avg((assign_split(F.col("id")) == "train").cast("int")))
        .first()[0]
    )
    assert train_fraction == pytest.approx(0.6, abs=0.01)
