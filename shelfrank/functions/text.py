"""Text tokenization and normalization of sizes and units."""

import re
import string
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.arrays import nested_literal

# Number words to replace with digits. Each word's index is its value.
NUMBER_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Maps each canonical unit to the spellings it replaces after a number. The first match takes precedence.
UNIT_SPELLINGS = {
    "in.": ("inches", "inch", "in", "'"),
    "ft.": ("foot", "feet", "ft"),
    "lb.": ("pounds", "pound", "lbs", "lb"),
    "sq.ft. ": tuple(
        map(
            "".join,
            product(("square", "sq"), (" ", ""), (".", ""), ("feet", "foot", "ft")),
        )
    ),
    "gal. ": ("gallons", "gallon", "gal"),
    "oz. ": ("ounces", "ounce", "oz"),
    "cm. ": ("centimeters", "cm"),
    "mm. ": ("milimeters", "mm"),
    "deg. ": ("degrees", "degree"),
    "volt. ": ("volts", "volt"),
    "watt. ": ("watts", "watt"),
    "amp. ": ("amperes", "ampere", "amps", "amp"),
}

# Known misspellings and their corrections, applied in this order.
TYPOS = {
    "whirpool": "whirlpool",
    "whirlpoolga": "whirlpool",
    "whirlpoolstainless": "whirlpool stainless",
}

# Delimits regex matches. An uppercase letter is safe because it cannot occur in lowercased text.
_MATCH_DELIMITER = "Q"

# List the characters explicitly: Java regex uses a lookup table for them, whereas it tests ranges one by one.
_TOKEN_PATTERN = f"[{string.ascii_lowercase}{string.digits}]+"


def lowercase_text(text: Column | str) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and normalize number words, dimensions, units and known typos.

    ``12 Inches x 4 ft`` becomes ``12in. xby 4ft.``, so a query and a product that describe the same size
    produce the same tokens. Number words are replaced in one pass over the text, and units in another.
    """
    word_to_digit = {word: str(value) for value, word in enumerate(NUMBER_WORDS)}
    spelling_to_unit = {
        spelling: unit
        for unit, spellings in UNIT_SPELLINGS.items()
        for spelling in spellings
    }

    text = F.replace(lowercase_text(text), F.lit("°"), F.lit("degrees"))
    text = _replace_delimited_matches(
        F.regexp_replace(
            text,
            rf"(?<!\w){_build_alternation_regex(word_to_digit)}(?!\w)",
            f"{_MATCH_DELIMITER}$1{_MATCH_DELIMITER}",
        ),
        word_to_digit,
    )
    for separator in (" x ", " by "):
        text = F.replace(text, F.lit(separator), F.lit(" xby "))
    text = F.regexp_replace(text, r"x(?:(?=\d)|(?<=\dx))", " xby ")
    text = _replace_delimited_matches(
        F.regexp_replace(
            text,
            rf"(\d) *+{_build_alternation_regex(spelling_to_unit)}\.?",
            f"$1{_MATCH_DELIMITER}$2{_MATCH_DELIMITER}",
        ),
        spelling_to_unit,
    )
    for typo, correction in TYPOS.items():
        text = F.regexp_replace(text, typo, correction)
    return text


def _build_alternation_regex(spellings: dict[str, str]) -> str:
    """Build a capture group matching any spelling. A first-character lookahead rejects most positions early."""
    first_chars = "".join(sorted({re.escape(spelling[0]) for spelling in spellings}))
    return f"(?=[{first_chars}])({'|'.join(map(re.escape, spellings))})"


def _replace_delimited_matches(
    delimited_text: Column, replacements: dict[str, str]
) -> Column:
    lookup = nested_literal(replacements, "map<string,string>")
    segments = F.transform(
        F.split(delimited_text, _MATCH_DELIMITER),
        lambda segment, index: F.when(index % 2 == 1, lookup[segment]).otherwise(
            segment
        ),
    )
    return F.array_join(segments, "")


def tokenize(lower_case_text: Column) -> Column:
    """Split lowercased text into ASCII alphanumeric tokens, in order. Any other character is a separator."""
    return F.regexp_extract_all(lower_case_text, F.lit(_TOKEN_PATTERN), 0)


def concat_text(left_col: str, right_col: str) -> Column:
    """Concatenate two text columns with a space, treating null as an empty string."""
    return F.concat(
        F.coalesce(left_col, F.lit("")), F.lit(" "), F.coalesce(right_col, F.lit(""))
    )


def pair_text() -> Column:
    """Concatenate the product title and search term of a pair from the judgments or the feed."""
    return concat_text("product_title", "search_term")
