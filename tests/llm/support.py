"""Small test corpora and pure-Python reference implementations of the operators. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text. Different seeds share almost no phrases."""
    rng = random.Random(seed)
    syllables = [first + second for first in "bdklmnrst" for second in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def create_documents_df(spark, rows: Sequence[tuple]):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = [
        (doc_id, text, None, rest[0] if rest else None, None)
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with output or intermediate columns. Each holds its own name as a literal."""
    return df.selectExpr(
        "*", *(f"'{name}' as `{name}`" for name in ("row", "doc_hash", "a.b", *names))
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def weighted_jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component, by comparing all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def uses_python_worker(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
