"""Linking, ordering, checking and writing tool calls. All turns, calls and results are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.json_schema import find_violations
from shelfrank.llm.tool_calls import format_conversations
from tests.llm.support import uses_python_worker, with_conflicting_columns

SCHEMA = {
    "type": "object",
    "properties": {
        "q": {"type": "string", "minLength": 1, "pattern": "^[^!]*$"},
        "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "at": {
            "properties": {"unit": {"enum": ["m", 2]}},
            "additionalProperties": {"type": "number"},
        },
        "tags": {"type": "array", "maxItems": 2, "items": {"type": "boolean"}},
    },
    "required": ["q"],
    "additionalProperties": False,
}
VALID_ARGUMENTS = '{"q":"x"}'
TURNS = [
    (1, 0, "user", 'Say "é"\n'),
    *[(1, 1, "assistant", None)] * 2,
    (1, 2, "assistant", "long " * 40_000),
    (None, None, None, ""),
    *((3, n // 4, "user", f"{n:02}") for n in range(40)),
]
CALLS = [
    (1, 1, "a", "find", VALID_ARGUMENTS, ["b", "d"]),
    (1, 1, "b", "find", VALID_ARGUMENTS, ["d"]),
    *[(1, 1, "c", "find", '{ "q": "\\u00e9", "at": {"z": 1.50, "unit": "m"} }', None)]
    * 2,
    (1, 1, "d", "find", VALID_ARGUMENTS, []),
    (1, 2, "e", "find", VALID_ARGUMENTS, ["a"]),
    (2, 1, "a", "find", VALID_ARGUMENTS, ["b"]),
    (2, 1, "b", "find", VALID_ARGUMENTS, ["a"]),
    (2, 1, "behind", "find", VALID_ARGUMENTS, ["a"]),
    (2, 1, "early", "find", "{oops", ["twice", "never"]),
    (2, 2, "twice", "find", None, None),
    (2, 3, "twice", None, VALID_ARGUMENTS, None),
    (2, 3, None, "find", VALID_ARGUMENTS, None),
    (None, 0, "a", "find", VALID_ARGUMENTS, None),
]
RESULTS = [
    *((1, name, name.upper()) for name in "abcdee"),
    (None, "a", None),
    (2, "lost", "?"),
    (2, None, "?"),
]
RESULTS += [
    (2, "a", "x"),
    (2, "a", "y"),
    *((2, name, "x") for name in ("behind", "early", "twice")),
]


def _run_formatter(spark, turns, calls, results):
    calls_schema = "conv_id long, turn int, call_id string, name string, arguments string, depends_on array<string>"
    tables = (
        spark.createDataFrame(
            turns, "conv_id long, turn long, role string, text string"
        ),
        spark.createDataFrame(calls, calls_schema),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
    )
    return format_conversations(
        *(with_conflicting_columns(t, "level", "id", "problems") for t in tables),
        {"find": SCHEMA},
        16,
    )


@pytest.fixture(scope="module")
def formatted(spark):
    result = _run_formatter(spark, TURNS, CALLS, RESULTS)
    assert not uses_python_worker(result)
    return {(row.conv_id, row.part): row for row in result.collect()}


def _parse_messages(row) -> list[dict]:
    return json.loads(row.json)["messages"]


def test_calls_are_ordered_after_dependency_results(formatted):
    row = formatted[1, 0]
    order = [
        m["content"] if m["role"] == "tool" else m.get("id", m["role"])
        for m in _parse_messages(row)
    ]
    assert order == ["user", "assistant", *"cdCDbBaA", "assistant", *"eE"]
    assert (row.n_messages, row.n_calls, row.problems) == (13, 5, [])
    assert [_parse_messages(row)[n].get("content") for n in (0, 1, 10)] == [
        TURNS[0][3],
        None,
        TURNS[3][3],
    ]


def test_output_json_is_canonical(formatted):
    for row in formatted.values():
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
    assert '"arguments":{"at":{"unit":"m","z":1.5},"q":"é"}' in formatted[1, 0].json


def test_invalid_messages_are_flagged_and_retained(formatted):
    assert [
        (m["role"], m.get("id"), m.get("problems", []))
        for m in _parse_messages(formatted[2, 0])
    ] == [
        (
            "tool_call",
            "early",
            ["forward_dependency", "malformed_arguments", "unknown_dependency"],
        ),
        ("tool", "early", []),
        ("tool_call", "a", ["cyclic_dependency"]),
        ("tool_call", "b", ["cyclic_dependency", "missing_result"]),
        ("tool_call", "behind", ["cyclic_dependency"]),
        *[("tool", "a", ["duplicate_result"])] * 2,
        ("tool", "behind", []),
        ("tool_call", "twice", ["duplicate_call", "required:$.q"]),
        ("tool", "twice", []),
        ("tool_call", None, ["missing_result"]),
        ("tool_call", "twice", ["duplicate_call", "unknown_tool"]),
        ("tool", None, ["orphan_result"]),
        ("tool", "lost", ["orphan_result"]),
    ]


def test_links_calls_and_results_with_null_conversation_id(formatted):
    assert [m.get("role") for m in _parse_messages(formatted[None, 0])] == [
        "tool_call",
        "tool",
        None,
    ]
    assert formatted[None, 0].problems == []


def test_long_conversation_is_split_into_parts(formatted):
    parts = [_parse_messages(formatted[3, part]) for part in range(3)]
    assert list(map(len, parts)) == [16, 16, 8]
    assert [m["content"] for part in parts for m in part] == [
        f"{n:02}" for n in range(40)
    ]


def test_empty_tables(spark):
    assert _run_formatter(spark, [], [], []).count() == 0


def test_arguments_are_validated_against_schema(spark):
    cases = {
        '{"q": "x", "n": 2.0, "at": {"unit": 2.0, "y": 1e3}, "tags": [true]}': [],
        '{"q": "x", "n": null, "at": 5}': [],
        "[]": ["type:$"],
        '{"Q": "x"}': ["required:$.q", "additionalProperties:$"],
        '{"q": null, "n": "3"}': ["type:$.q", "type:$.n"],
        '{"q": "", "n": 9.5}': ["minLength:$.q", "type:$.n", "maximum:$.n"],
        '{"q": "!", "at": {"unit": "2", "y": "far"}}': [
            "pattern:$.q",
            "enum:$.at.unit",
            "type:$.at.*",
        ],
        '{"q": "x", "n": 0, "tags": [true, 1, false]}': [
            "minimum:$.n",
            "maxItems:$.tags",
            "type:$.tags[]",
        ],
    }
    arguments_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            arguments_df.select(
                "text", find_violations(F.parse_json("text"), SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("text"), {"oneOf": []})
