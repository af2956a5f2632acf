"""Document quality scoring from count heuristics and similarity to trusted text. Uses only Spark built-ins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import nested_literal
from shelfrank.llm.columns import wrap_rows, has_word, let, unwrap_rows, text_or_empty
from shelfrank.runtime import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_NGRAM_SIZE = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Log ratios are stored as integers with this many units per nat, so scores do not depend on summation order.
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class QualityModel:
    """Hashed unigram and bigram model holding each bucket's log probability ratio of trusted to raw text."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls, raw: DataFrame, trusted: DataFrame, hash_bits: int = 16, prior: float = 5.0
    ) -> "QualityModel":
        """Fit on the ``text`` n-gram counts of both DataFrames, collecting only the ``2 ** hash_bits`` ratios.

        Each bucket is smoothed with ``prior`` trusted pseudocounts and a proportional number of raw ones, which keeps
        the ratios of rare n-grams near 1. If either input has no n-grams, every ratio is 1.
        """
        raw_texts = raw.select("text", F.lit(0).alias("is_trusted"))
        texts = raw_texts.unionByName(
            trusted.select("text", F.lit(1).alias("is_trusted"))
        )
        n_buckets = 1 << hash_bits
        tokenized = texts.select(
            "is_trusted", F.explode(F.array(_tokenize(text_or_empty()))).alias("tokens")
        )
        tokens = tokenized.select("*", F.posexplode("tokens").alias("place", "token"))
        current_bucket, next_bucket = (
            _token_bucket(token, n_buckets)
            for token in (F.col("token"), F.get("tokens", F.col("place") + 1))
        )
        ngrams = tokens.select(
            "is_trusted",
            F.explode(
                F.array(current_bucket, _bigram_bucket(current_bucket, next_bucket))
            ).alias("bucket"),
        )
        counts = materialize(
            ngrams.where(F.col("bucket").isNotNull())
            .groupBy("bucket")
            .agg(
                F.sum("is_trusted").alias("n_trusted"),
                (F.count("*") - F.sum("is_trusted")).alias("n_raw"),
            )
        )
        total_trusted, total_raw = counts.agg(
            F.sum("n_trusted"), F.sum("n_raw")
        ).first()
        if not total_trusted or not total_raw:
            return cls((0,) * n_buckets)
        ratio = (F.col("n_trusted") + prior) / (
            F.col("n_raw") * (total_trusted / total_raw) + prior
        )
        log_ratio_by_bucket = dict(
            counts.select(
                "bucket", F.round(F.log(ratio) * _FIXED_POINT_SCALE).cast("long")
            ).collect()
        )
        return cls(
            tuple(log_ratio_by_bucket.get(bucket, 0) for bucket in range(n_buckets))
        )

    def score(self, tokens: Column) -> Column:
        """Return the log-likelihood ratio of a non-empty token array, in nats per n-gram."""
        log_ratios = nested_literal(self.log_ratios, "array<long>")

        def mean_log_ratio(buckets: Column) -> Column:
            n_bigrams = F.size(buckets) - 1
            left_buckets = F.slice(buckets, 1, n_bigrams)
            right_buckets = F.slice(buckets, 2, n_bigrams)
            token_scores = F.zip_with(
                left_buckets,
                right_buckets,
                lambda a, b: log_ratios[b] + log_ratios[_bigram_bucket(a, b)],
            )
            total = F.aggregate(
                token_scores, log_ratios[buckets[0]], lambda acc, x: acc + x
            )
            return total / (2 * n_bigrams + 1) / _FIXED_POINT_SCALE

        return let(
            F.transform(
                tokens, lambda token: _token_bucket(token, len(self.log_ratios))
            ),
            mean_log_ratio,
        )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = -0.25
) -> DataFrame:
    """Add text statistics, the model ``score``, and the ``base_failed`` and ``kept`` flags to every row.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than once). A text with too
    few words or too many repeated words fails the base checks; any other is kept if it scores at least ``min_score``.

    Null text is treated as empty and fails. Texts are never truncated. Only ``text`` is used, so nulls in other
    columns have no effect and duplicate rows get the same result. Output columns overwrite input columns of the same
    name. Empty input returns an empty DataFrame.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = wrap_rows(docs, text_or_empty().alias("text")).withColumns(
        {
            "words": _words(text),
            "tokens": _tokenize(text),
            "lines": F.filter(F.split(text, "\n"), has_word),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(F.col("windows")),
    }
    model_score = (
        F.when(F.size("tokens") > 0, model.score(F.col("tokens")))
        .otherwise(0.0)
        .alias("score")
    )
    metrics = F.struct(
        *(n.cast("long").alias(name) for name, n in counts.items()), model_score
    )
    # The generator prevents Spark from inlining these expressions into a downstream filter and recomputing them.
    scored = tokenized.withColumn("windows", _window_hashes(words)).select(
        "row", F.inline(F.array(metrics))
    )
    n_words, score = F.col("n_words"), F.col("score")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return unwrap_rows(
        scored,
        *counts,
        base_failed=base_failed,
        kept=~base_failed & (score >= min_score),
        score=score
    )


def _words(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on single spaces is several times faster than matching each word."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _tokenize(text: Column) -> Column:
    """Split text into words and runs of ASCII punctuation, so markup attached to a word becomes its own token."""
    return _words(F.regexp_replace(text, r"\p{Punct}+", " $0 "))


def _token_bucket(token: Column, n_buckets: int) -> Column:
    return F.crc32(token).bitwiseAND(n_buckets - 1).cast("int")


def _bigram_bucket(first: Column, second: Column) -> Column:
    return F.shiftright(first, 1).bitwiseXOR(second)


def _window_hashes(words: Column) -> Column:
    def hash_ngrams(word_hashes: Column) -> Column:
        first_hashes = F.slice(
            word_hashes,
            1,
            F.greatest(F.size(word_hashes) - REPEAT_NGRAM_SIZE + 1, F.lit(0)),
        )
        offsets = range(1, REPEAT_NGRAM_SIZE)
        return F.transform(
            first_hashes,
            lambda first, i: F.xxhash64(
                first, *(word_hashes[i + offset] for offset in offsets)
            ),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)


def _count_words_in_repeated_ngrams(ngram_hashes: Column) -> Column:
    """Sort the n-gram hashes to find duplicates, then count the distinct word positions they cover."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        ngram_hashes,
        lambda ngram_hash, start: F.struct(
            ngram_hash.alias("hash"), start.alias("start")
        ),
    )
    all_distinct = F.size(F.array_distinct(ngram_hashes)) == F.size(ngram_hashes)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
