"""Tests for detected secret spans against Python regexes and entropy recomputed for each sliding window."""

import math
import random
import re
import string
from collections import Counter
from itertools import groupby

from shelfrank.llm.secret_scan import ALLOW_LIST, ENTROPY_RULES, scan_secrets
from tests.llm.support import (
    create_documents_df,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def _random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


# All credentials below are fake test data.
HEX = _random_string(1, "0123456789abcdef", 40)
BLOB = _random_string(2, string.ascii_letters + string.digits, 60)
TEXTS = [
    None,
    "",
    generate_text(1, 300),
    f"😀é Token = \"{HEX}\" and API_KEY:'madeup-1' but passwd=short",
    "token=secret = 'swallowed_by_the_short_match' ſecret=notmatched1",
    f"AKIA{_random_string(3, string.ascii_uppercase + string.digits, 16)} AKIA12345678901 {HEX[:31]} {'a' * 32}",
    f"{'x' * 50}{BLOB}{'y' * 70}{BLOB[::-1]}",
    f"{BLOB}EXAMPLE 31415926535897932384626433 /usr/share/QuickBrownFox/jumps_over-lazy/dogs",
    " ".join(f"secret={BLOB[n % 20 :]}" for n in range(600))
    + generate_text(2, 20_000)
    + " "
    + HEX,
]


def expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    text, spans = text or "", []
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
    for rule in ENTROPY_RULES:
        flagged_positions = set()
        for run in re.finditer(f"[{re.escape(rule.alphabet)}]{{{rule.window},}}", text):
            if not any(re.search(pattern, run[0]) for pattern in ALLOW_LIST):
                for start in range(run.start(), run.end() - rule.window + 1):
                    probabilities = [
                        n / rule.window
                        for n in Counter(text[start : start + rule.window]).values()
                    ]
                    if -sum(p * math.log2(p) for p in probabilities) >= rule.min_bits:
                        flagged_positions.update(range(start, start + rule.window))
        for _, run in groupby(
            enumerate(sorted(flagged_positions)), lambda item: item[1] - item[0]
        ):
            positions = [position for _, position in run]
            spans.append((rule.kind, positions[0], positions[-1] + 1))
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference(spark):
    rows = [*enumerate(TEXTS), (None, TEXTS[3]), (None, TEXTS[3])]
    result_df = scan_secrets(
        with_conflicting_columns(create_documents_df(spark, rows), "secrets")
    )
    actual = [list(map(tuple, row.secrets)) for row in result_df.collect()]
    assert actual == [expected_spans(text) for _, text in rows]
    assert (
        not any(actual[i] for i in (0, 1, 2, 4, 7))
        and [kind for kind, *_ in actual[6]] == ["entropy_base64"] * 2
    )
    assert not uses_python_worker(result_df)


def test_false_positives_are_flagged_without_allow_list(spark):
    assert (
        len(
            scan_secrets(create_documents_df(spark, [(1, TEXTS[7])]), allow_list=())
            .first()
            .secrets
        )
        >= 3
    )


def test_handles_empty_input(spark):
    assert scan_secrets(create_documents_df(spark, [])).count() == 0
