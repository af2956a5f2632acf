"""Credential detection using regex patterns and character entropy. Uses only Spark built-ins."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import nested_literal
from shelfrank.llm.columns import (
    wrap_rows,
    let,
    extract_matches,
    unwrap_rows,
    text_or_empty,
)


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. The full match is reported if its ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    min_chars: int = 0
    group: int = 0


@dataclass(frozen=True)
class EntropyRule:
    """Flags ``window`` consecutive ``alphabet`` characters with at least ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_REGEX, min_chars=8, group=2),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 20, 3.0),
    EntropyRule("entropy_base36", string.ascii_uppercase + string.digits, 20, 3.5),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 32, 4.25
    ),
)
# High-entropy false positives: placeholders, alphabets, numbers, single-case words, and word-based paths or names.
ALLOW_LIST = (
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)abcdefgh|01234567",
    r"^[0-9]+$",
    r"^[A-Z_-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-][0-9]*+)++$",
)

_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Entropy uses fixed-point integers so that rounding errors do not accumulate as the window slides.
_FIXED_POINT_SCALE = 1 << 32


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans with zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by rule order. Spans of the same kind never overlap, but spans of different kinds
    may. Entropy rules skip any character run that contains an ``allow_list`` match; the allow list does not apply
    to ``patterns``.

    Null and empty texts have no secrets, and texts are never truncated. Only ``text`` is used, so nulls in other
    columns have no effect and duplicate rows get the same spans. An existing ``secrets`` column is overwritten.
    Empty input returns an empty DataFrame. No shuffle is required.
    """
    text = F.col("text")
    spans_by_rule = [_pattern_spans(text, rule) for rule in patterns] + [
        _entropy_spans(text, rule, allow_list) for rule in entropy_rules
    ]
    kinds = F.lit([rule.kind for rule in (*patterns, *entropy_rules)])

    def add_rank(rank: int, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: _named_struct(
                start=span.start, rank=F.lit(rank), end=span.end
            ),
        )

    sorted_spans = F.sort_array(
        F.concat(*(add_rank(rank, spans) for rank, spans in enumerate(spans_by_rule)))
    )
    secrets = F.transform(
        sorted_spans,
        lambda span: _named_struct(
            kind=kinds[span.rank], start=span.start, end=span.end
        ),
    )
    # The generator prevents Spark from inlining the scan into every downstream expression that uses its result.
    scanned = wrap_rows(docs, text_or_empty().alias("text")).select(
        "row", F.explode(F.array(secrets)).alias("secrets")
    )
    return unwrap_rows(scanned, "secrets")


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches as ``(value, start, end)``, deriving offsets from the match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = let(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            _prefix_sums,
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: _named_struct(
                value=value, start=end - F.length(value), end=end
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(extract_matches(text, pattern), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling in ``O(n log n)``; appending to an array would be ``O(n ** 2)``."""
    strides = F.transform(
        F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers)))),
        lambda k: F.pow(2, k).cast("int"),
    )

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - stride))
        )

    return F.aggregate(strides, numbers, add_shifted)


def _pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_chars
        )

    return F.filter(_find_match_spans(text, rule.pattern), meets_min_length)


def _entropy_spans(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    char_class = "".join(
        char if char.isalnum() else f"\\{char}" for char in rule.alphabet
    )
    runs = _find_match_spans(text, f"[{char_class}]{{{rule.window},}}")
    if allow_list:
        runs = F.filter(
            runs,
            lambda run: ~run.value.rlike(
                "|".join(f"(?:{pattern})" for pattern in allow_list)
            ),
        )

    def scan_run(run: Column) -> Column:
        symbols = F.transform(
            F.split(run.value, ""), lambda char: F.instr(F.lit(rule.alphabet), char) - 1
        )
        return let(
            symbols,
            lambda bound_symbols: _high_entropy_windows(bound_symbols, rule, run.start),
        )

    return F.flatten(F.transform(runs, scan_run))


def _high_entropy_windows(symbols: Column, rule: EntropyRule, offset: Column) -> Column:
    """Return the merged spans of high-entropy windows in a run of symbols starting at ``offset``.

    The aggregation state holds each symbol's count in the sliding window and ``load``, the sum of ``c * log2(c)``
    over those counts. The entropy is ``log2(window) - load / window``, and each step updates two terms of the sum.
    """
    window = rule.window
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window + 2)
    ]
    term_deltas = nested_literal(
        [after - before for before, after in pairwise(terms)], "array<long>"
    )
    max_load = round((math.log2(window) - rule.min_bits) * window * _FIXED_POINT_SCALE)

    def slide_window(state: Column, i: Column) -> Column:
        incoming = symbols[i]
        outgoing = F.get(symbols, i - window)
        load_delta = term_deltas[state.counts[incoming]] - F.zeroifnull(
            term_deltas[state.counts[outgoing] - 1]
        )
        load = state.load + F.when(incoming == outgoing, 0).otherwise(load_delta)
        decremented_counts = F.when(outgoing.isNull(), state.counts).otherwise(
            _increment_count(state.counts, outgoing, -1)
        )
        counts = F.when(incoming == outgoing, state.counts).otherwise(
            let(decremented_counts, lambda c: _increment_count(c, incoming, 1))
        )
        end = offset + i + 1
        spans = F.when(
            (i >= window - 1) & (load <= max_load),
            _append_or_merge_span(state.spans, end - window, end),
        )
        return _named_struct(
            counts=counts, load=load, spans=spans.otherwise(state.spans)
        )

    zero_counts = F.array_repeat(F.lit(0), len(rule.alphabet))
    initial_state = _named_struct(
        counts=zero_counts,
        load=F.lit(0).cast("long"),
        spans=F.array().cast(_SPANS_TYPE),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(symbols) - 1),
        initial_state,
        slide_window,
        lambda state: state.spans,
    )


def _increment_count(counts: Column, symbol: Column, delta: int) -> Column:
    before = F.slice(counts, 1, symbol)
    after = F.slice(counts, symbol + 2, F.size(counts))
    return F.concat(before, F.array(counts[symbol] + delta), after)


def _append_or_merge_span(spans: Column, start: Column, end: Column) -> Column:
    """Append a span, or merge it into the last one if they overlap or are adjacent."""
    last = F.get(spans, F.size(spans) - 1)
    merged = F.concat(
        F.slice(spans, 1, F.size(spans) - 1),
        F.array(_named_struct(start=last.start, end=end)),
    )
    return F.when(last.end >= start, merged).otherwise(
        F.concat(spans, F.array(_named_struct(start=start, end=end)))
    )
