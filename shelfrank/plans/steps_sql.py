"""Shared DuckDB common table expressions (CTEs). Each query evaluates only the CTEs it references.

These are naive reference implementations: rules are applied one at a time and comparisons are brute force.
They share no code with the jobs they validate.
"""

_NUMBER_WORDS = (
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


def _unit_rewrite_rule(unit_pattern: str, canonical_unit: str) -> tuple[str, str]:
    return rf"([0-9]+) *({unit_pattern})\.?", rf"\1{canonical_unit}"


# Text normalization rules as (pattern, replacement) pairs, applied in order.
REWRITE_RULES = (
    ("°", "degrees"),
    *((rf"\b{word}\b", str(value)) for value, word in enumerate(_NUMBER_WORDS)),
    _unit_rewrite_rule("inches|inch|in|'", "in."),
    _unit_rewrite_rule("foot|feet|ft|''", "ft."),
    _unit_rewrite_rule("pounds|pound|lbs|lb", "lb."),
    (" x ", " xby "),
    (" by ", " xby "),
    ("x([0-9])", r" xby \1"),
    ("([0-9])x", r"\1 xby "),
    _unit_rewrite_rule(r"(square|sq) ?\.?(feet|foot|ft)", "sq.ft. "),
    _unit_rewrite_rule("gallons|gallon|gal", "gal. "),
    _unit_rewrite_rule("ounces|ounce|oz", "oz. "),
    _unit_rewrite_rule("centimeters|cm", "cm. "),
    _unit_rewrite_rule("milimeters|mm", "mm. "),
    _unit_rewrite_rule("degrees|degree", "deg. "),
    _unit_rewrite_rule("volts|volt", "volt. "),
    _unit_rewrite_rule("watts|watt", "watt. "),
    _unit_rewrite_rule("amperes|ampere|amps|amp", "amp. "),
    ("whirpool", "whirlpool"),
    ("whirlpoolga", "whirlpool"),
    ("whirlpoolstainless", "whirlpool stainless"),
)

PAIR_TEXT = "concat(product_title, ' ', search_term)"
ATTRIBUTE_TEXT = "concat(attr_name, ' ', attr_value)"


def lowercase_sql(text: str) -> str:
    """Return SQL that lowercases text, treating null as an empty string.

    The dotted capital I is special-cased because Unicode lowercasing keeps its dot and DuckDB does not.
    """
    return f"lower(replace(coalesce({text}, ''), 'İ', 'i' || chr(775)))"


def normalize_sql(text: str) -> str:
    """Return SQL that lowercases text and applies all rewrite rules."""
    text = lowercase_sql(text)
    for pattern, replacement in REWRITE_RULES:
        text = f"regexp_replace({text}, $${pattern}$$, '{replacement}', 'g')"
    return text


def tokenize_sql(text: str) -> str:
    """Return SQL that splits lowercase text into a list of tokens."""
    return f"regexp_extract_all({text}, '[a-z0-9]+')"


def words(text: str) -> str:
    """Return SQL that tokenizes text and removes stop words. The query must join ``stop_list``."""
    return f"list_filter({tokenize_sql(text)}, lambda token: NOT list_contains(stop_words, token))"


def grade(relevance: str) -> str:
    """Return SQL that parses a relevance string into a numeric grade, or null if it is malformed."""
    return rf"CASE WHEN regexp_full_match({relevance}, ' *[0-9]+(\.[0-9]+)? *') THEN trim({relevance})::DOUBLE END"


def idf(corpus: str, doc_freq: str) -> str:
    """Return SQL for the inverse document frequency. ``corpus`` is a table with one row per document."""
    return f"ln((SELECT count(*) + 1 FROM {corpus}) / ({doc_freq} + 1))"


def _rotate_left_sql(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % 4294967296 | (({value}) >> {32 - bits}))"


def _murmur3_mix_sql(block: str) -> str:
    value = " + ".join(
        f"ascii(substr({block}, {offset + 1}, 1))::HUGEINT * {256**offset}"
        for offset in range(4)
    )
    return f"{_rotate_left_sql(f'({value}) * {0xCC9E2D51} % 4294967296', 15)} * {0x1B873593} % 4294967296"


def buckets(source: str, n_buckets: int) -> str:
    """Return SQL that maps each distinct ``word`` in a table to a ``bucket``, using 32-bit MurmurHash3 with seed 42."""
    next_state = (
        f"({_rotate_left_sql('xor(state, block)', 13)} * 5 + {0xE6546B64}) % 4294967296"
    )
    return f"""(
        SELECT word, ((signed % {n_buckets} + {n_buckets}) % {n_buckets})::INT AS bucket
        FROM (
            SELECT word, xor(body, xor({_murmur3_mix_sql("tail")}, len(word))) AS h0,
                   xor(h0, h0 >> 16) * {0x85EBCA6B} % 4294967296 AS h1,
                   xor(h1, h1 >> 13) * {0xC2B2AE35} % 4294967296 AS h2,
                   xor(h2, h2 >> 16) AS h3, h3 - (h3 >> 31) * 4294967296 AS signed
            FROM (
                SELECT word, right(word, len(word) % 4) AS tail,
                       list_reduce(
                           [42::HUGEINT] || [{_murmur3_mix_sql("substr(word, 4 * i + 1, 4)")} FOR i IN range(len(word) // 4)],
                           lambda state, block: {next_state}) AS body
                FROM (SELECT DISTINCT word FROM {source}))))"""


def bag_of_words_sql(pairs: str, key: str) -> str:
    """Return SQL for each pair's bag of words, as rows of ``key``, ``word`` and count ``n``."""
    return f"""(
        SELECT {key}, word, sum(n)::BIGINT AS n
        FROM (
            SELECT {key}, unnest({words(normalize_sql(PAIR_TEXT))}) AS word, 1 AS n FROM {pairs}, stop_list
            UNION ALL
            SELECT {key}, word, n FROM {pairs} JOIN product_words USING (product_uid))
        GROUP BY ALL)"""


def hashed_counts_sql(source: str, key: str, n_buckets: int) -> str:
    """Return SQL that sums the word counts ``n`` by ``key`` and hash ``bucket``."""
    return f"""(
        SELECT {key}, bucket, sum(n)::BIGINT AS n
        FROM {source} JOIN {buckets(source, n_buckets)} USING (word) GROUP BY ALL)"""


def _unit_vectors_sql(source: str, key: str, n_buckets: int, corpus: str) -> str:
    return f"""(
        SELECT {key}, bucket, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key})) AS weight
        FROM (SELECT *, n * {idf(corpus, "count(*) OVER (PARTITION BY bucket)")} AS raw
              FROM {hashed_counts_sql(source, key, n_buckets)})
        WHERE raw > 0)"""


def chi_square_sql(features: str, labels: str) -> str:
    """Return SQL for a chi-square test of each ``feature`` against the ``grade`` in ``labels``.

    ``features`` is a table with the columns ``id``, ``feature`` and ``value``.
    """
    return f"""(
        WITH classes AS (SELECT grade, count(*) AS class_size FROM {labels} GROUP BY ALL),
        seen AS (SELECT feature, value, grade, count(*) AS n FROM {features} JOIN {labels} USING (id)
                 WHERE value <> 0 GROUP BY ALL),
        present AS (SELECT feature, value, grade, class_size, coalesce(n, 0) AS n
                    FROM (SELECT DISTINCT feature, value FROM seen) CROSS JOIN classes
                    LEFT JOIN seen USING (feature, value, grade)),
        cells AS (FROM present UNION ALL
                  SELECT feature, 0, grade, class_size, class_size - sum(n) FROM present
                  GROUP BY feature, grade, class_size),
        expected AS (SELECT *, sum(n) OVER (PARTITION BY feature, value) * class_size
                               / sum(n) OVER (PARTITION BY feature) AS e FROM cells)
        SELECT feature, (sum(n) FILTER (value <> 0))::BIGINT AS df, sum((n - e) ** 2 / e) AS statistic,
               (count(DISTINCT value) - 1) * (count(DISTINCT grade) - 1) AS dof
        FROM expected WHERE e > 0 GROUP BY feature)"""


def bucket_ranking_sql(weights: str, labels: str) -> str:
    """Return SQL that ranks all 20,000 buckets of ``weights`` by a chi-square test against the grade in ``labels``.

    The p-value uses the finite upper-tail series for even degrees of freedom, else one minus the lower-tail series.
    """
    chi_square_stats = chi_square_sql(
        f"(SELECT id, bucket AS feature, weight AS value FROM {weights})", labels
    )
    return f"""(
        SELECT bucket,
               row_number() OVER (ORDER BY round(p_value, 12), round(statistic, 6) DESC, bucket)::INT AS rank_no,
               statistic, dof, p_value
        FROM (
            SELECT bucket, statistic, dof, statistic / 2 AS x, dof / 2 AS a,
                   CASE WHEN dof = 0 OR x = 0 THEN 1
                        WHEN dof % 2 = 0 THEN list_sum([exp(k * ln(x) - x - lgamma(k + 1)) FOR k IN range(dof // 2)])
                        WHEN x > 4 * a + 100 THEN 0
                        ELSE 1 - list_sum([exp((a + k) * ln(x) - x - lgamma(a + k + 1))
                                           FOR k IN range(2 * x::BIGINT + 200)]) END AS p_value
            FROM (SELECT range::INT AS bucket, coalesce(statistic, 0) AS statistic, coalesce(dof, 0) AS dof
                  FROM range(20000) LEFT JOIN {chi_square_stats} ON feature = range))
        WHERE EXISTS (FROM {labels}))"""


def naive_bayes_sql(selected_buckets: str) -> str:
    """Return SQL for the naive Bayes parameters per ``grade`` and selected ``bucket``."""
    return f"""(
        SELECT grade, bucket, n_rows, log_prior,
               ln((coalesce(s, 0) + 0.1) / sum(coalesce(s, 0) + 0.1) OVER (PARTITION BY grade)) AS log_likelihood
        FROM (SELECT grade, count(*) AS n_rows, ln((n_rows + 0.1) / sum(n_rows + 0.1) OVER ()) AS log_prior
              FROM train GROUP BY grade)
        CROSS JOIN {selected_buckets}
        LEFT JOIN (SELECT grade, bucket, sum(weight) AS s FROM tfidf JOIN train USING (id) GROUP BY ALL)
        USING (grade, bucket))"""


def naive_bayes_predictions_sql(model: str, source: str, weights: str, key: str) -> str:
    """Return SQL for the ``key`` and naive Bayes ``prediction`` of each row in ``source``."""
    return f"""(
        SELECT {key}, min(grade) AS prediction
        FROM (
            SELECT {key}, grade, log_prior + coalesce(evidence, 0) AS score
            FROM (SELECT {key} FROM {source}) CROSS JOIN (SELECT DISTINCT grade, log_prior FROM {model})
            LEFT JOIN (SELECT {key}, grade, sum(weight * log_likelihood) AS evidence
                       FROM {weights} JOIN {model} USING (bucket) GROUP BY ALL) USING ({key}, grade)
            QUALIFY score >= max(score) OVER (PARTITION BY {key}) - 1e-9)
        GROUP BY ALL)"""


BASE_CTES = f"""
WITH stop_table AS (
    SELECT DISTINCT lower(unnest(regexp_extract_all(raw_line, '[A-Za-z0-9_]+'))) AS word FROM stopword_lines),
stop_list AS (SELECT coalesce(list(word), []) AS stop_words FROM stop_table),
graded AS (
    SELECT *, {grade("relevance")} AS grade, (grade >= 2.5)::INT AS relevant,
           CASE WHEN grade IS NULL THEN NULL WHEN md5(id::VARCHAR)[:4] < '999a' THEN 'train' ELSE 'test' END AS split
    FROM judgments),
train AS (FROM graded WHERE split = 'train'),
test AS (FROM graded WHERE split = 'test'),
deliveries AS (SELECT DISTINCT *, {grade("relevance")} AS grade FROM judgment_feed),
catalog_texts AS (
    SELECT product_uid, 'attribute' AS source, {ATTRIBUTE_TEXT} AS text FROM product_attributes
    UNION ALL
    SELECT product_uid, 'description', product_description FROM product_descriptions),
products AS (SELECT DISTINCT product_uid FROM catalog_texts WHERE product_uid IS NOT NULL),
catalog_words AS (
    SELECT product_uid, source, unnest({words(normalize_sql("text"))}) AS word
    FROM catalog_texts, stop_list WHERE product_uid IS NOT NULL),
product_words AS (SELECT product_uid, word, count(*) AS n FROM catalog_words GROUP BY ALL),
product_idf AS (SELECT word, {idf("products", "count(*)")} AS idf FROM product_words GROUP BY word),
bags AS {bag_of_words_sql("judgments", "id")},
counts AS {hashed_counts_sql("bags", "id", 20_000)},
bucket_df AS (SELECT bucket, count(*) AS df FROM counts GROUP BY ALL),
tfidf AS (
    SELECT id, bucket, n * {idf("judgments", "df")} AS weight FROM counts JOIN bucket_df USING (bucket)
    WHERE df < (SELECT count(*) FROM judgments)),
ranking AS {bucket_ranking_sql("tfidf", "train")},
selected AS (FROM ranking WHERE rank_no <= 50),
bayes AS {naive_bayes_sql("selected")},
search_words AS (SELECT id, unnest({words(lowercase_sql("search_term"))}) AS word, 1 AS n FROM judgments, stop_list),
described AS (SELECT DISTINCT product_uid FROM product_descriptions WHERE product_uid IS NOT NULL),
description_words AS (
    SELECT product_uid, unnest({words(lowercase_sql("product_description"))}) AS word, 1 AS n
    FROM product_descriptions, stop_list WHERE product_uid IS NOT NULL),
search_vectors AS {_unit_vectors_sql("search_words", "id", 144, "judgments")},
product_vectors AS {_unit_vectors_sql("description_words", "product_uid", 1_000, "described")},
assembled AS (
    SELECT id, bucket AS slot, weight FROM judgments JOIN product_vectors USING (product_uid)
    UNION ALL
    SELECT id, bucket + 1000, weight FROM judgments JOIN described USING (product_uid) JOIN search_vectors USING (id))
"""
