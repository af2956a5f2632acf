"""Tests for physical plan properties that determine performance at scale and could silently regress."""

import re

import pytest

from shelfrank.plans import features, text, vocabulary


@pytest.fixture
def plan_of(spark, mixed_folder, capsys):
    def explain(job, mode: str = "simple") -> str:
        job(spark, mixed_folder).explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<id:bigint,relevance:string>" in plan_of(
        text.split_judgments
    )


@pytest.mark.parametrize(
    ("job", "n_kinds_of_text"),
    [
        (text.clean_attributes, 2),
        (text.build_word_bags, 3),
        (features.hashed_term_counts, 3),
    ],
)
def test_each_text_field_is_normalized_once_in_jvm(plan_of, job, n_kinds_of_text):
    plan = plan_of(job, "formatted")
    assert plan.count("whirpool") == n_kinds_of_text
    assert not re.search("EvalPython|MapInArrow|Cartesian|NestedLoop", plan)


def test_normalized_catalog_tokens_join_judgments_without_shuffle(plan_of):
    plan_lines = plan_of(features.hashed_term_counts).splitlines()
    join_index = next(
        index for index, line in enumerate(plan_lines) if "ShuffledHashJoin" in line
    )
    assert "whirpool" in plan_lines[join_index - 1]
    assert "Sort" in plan_lines[join_index - 2]


def test_top_words_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", plan_of(vocabulary.top_words_per_product)
    )
