"""Licence detection using the Dice coefficient of word bigrams. No Python code runs on the executors.

A notice is only a small part of a document, so templates are matched against spans rather than the full
text. Every sentence is scanned, and those consisting mostly of template bigrams become candidates. Each
is compared on its own and in every span of neighbouring candidates, which detects multi-line licences.

A notice can also be embedded in other text, so word spans are compared with the templates that end in
the same bigram. A notice ends with the licence name; its opening phrase alone would match any licence.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skyvigil.llm.jobs import row_key, select_texts
from skyvigil.llm.licence_templates import standard_templates
from skyvigil.sources.scratch import materialize

# Templates are broadcast, so their total size is limited.
MAX_TEMPLATE_CHARS = 8 << 20

_SENTENCE_BREAK = r"\n|[.!?] "

# A passage may skip this many consecutive non-candidate sentences, such as a clause naming the copyright holder.
_MAX_SENTENCE_GAP = 2

# Sizes are joined on logarithmic buckets, each wider than the previous one by this factor.
_SIZE_BUCKET_RATIO = 1.25

# Columns of a (text span, template) candidate pair.
_COMPARISON_COLUMNS = ("row_key", "start", "stop", "bigrams", "licence", "expected")


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, the main `licence`, its `dice` score and all detected `licences` for each row of `docs`.

    `templates` are (licence, text) pairs and default to `standard_templates`. A text span matches the
    licence of its most similar template if the score meets `threshold`. Among overlapping spans, the one
    with the highest product of shared bigrams and `dice` is kept. The main licence is the match with
    the most shared bigrams. Ties are broken by highest `dice`, then by licence name in ascending order.

    Case, punctuation, comment markers and line wrapping are ignored. A text without a notice, including
    a null or empty one, gets a null `licence` and empty `licences`. Long texts are not truncated. Null
    ids and duplicate rows are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = (2 - threshold) / threshold * (1 + 1e-9)
    lookup = _build_template_table(
        docs.sparkSession,
        standard_templates() if templates is None else templates,
        ratio,
    )
    window_sizes = dict(lookup.groupBy("ending").agg(F.max("reach")).collect())
    sentences = F.filter(
        transform(split("text", _SENTENCE_BREAK), _words),
        lambda words: F.size(words) > 0,
    )

    def extract_excerpts(sentences: Column) -> Column:
        ending_windows = _let(
            flatten(sentences), lambda words: _find_ending_windows(words, window_sizes)
        )
        return struct(
            _find_candidate_sentences(sentences, lookup).alias("sentences"),
            ending_windows.alias("tails"),
        )

    excerpts_col = _let(sentences, extract_excerpts).alias("read")
    rows = materialize(
        select_texts(docs).select("doc_id", row_key().alias("row_key"), excerpts_col)
    )
    excerpts = (
        rows.select("row_key", "read.*")
        .filter("size(sentences) + size(tails) > 0")
        .dropDuplicates(["row_key"])
    )
    spans = _build_sentence_spans(excerpts, max(window_sizes.values(), default=0))
    pairs = _join_templates_by_size(spans, lookup, ratio).unionByName(
        _build_word_spans(excerpts, lookup, ratio)
    )
    detected_licences = (
        _select_non_overlapping(_find_closest_templates(pairs, threshold))
        .groupBy("row_key")
        .agg(
            expr("min(struct(-shared, -dice, licence, dice)) AS main"),
            expr("array_sort(collect_set(licence)) AS licences"),
        )
    )
    return rows.join(detected_licences, "row_key", "left").selectExpr(
        "doc_id", "main.licence", "main.dice", "ifnull(licences, array()) AS licences"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once."""
    return transform(array(value), body)[0]


def _words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    """Return the distinct word bigrams. `words` is evaluated repeatedly, so it should be precomputed."""
    pairs = transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))
    return array_distinct(array_compact(pairs))


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], ratio: float
) -> DataFrame:
    """Return each template's `licence`, `expected` bigrams, last bigram (`ending`) and max span in words (`reach`)."""
    templates_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in templates]
    )
    if len(templates_json) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    table = spark.range(0, 1, 1, 1).select(
        inline(
            from_json(
                lit(templates_json), "array<struct<licence: string, text: string>>"
            )
        )
    )
    tokenized = table.select("licence", _words(col("text")).alias("words"))
    return materialize(
        tokenized.filter("size(words) > 1").select(
            "licence",
            _bigrams(col("words")).alias("expected"),
            expr("array_join(slice(words, -2, 2), ' ') AS ending"),
            expr(f"int(least((size(words) - 1) * {ratio}D, 1e9)) + 1 AS reach"),
        )
    )


def _find_ending_windows(words: Column, window_sizes: dict[str, int]) -> Column:
    """Return the `words` and end offset (`stop`) of each window that ends in a template's last bigram."""
    last_words = sorted({ending.split(" ")[1] for ending in window_sizes})
    window_size_map = from_json(lit(json.dumps(window_sizes)), "map<string, int>")

    def extract_window(word: Column, i: Column) -> Column:
        ending = concat(get(words, i - 1), lit(" "), word)
        size = least(window_size_map[ending], i + 1)
        window = struct(
            (i + 1).alias("stop"), F.slice(words, i + 2 - size, size).alias("words")
        )
        return when(word.isin(last_words) & ending.isin(list(window_sizes)), window)

    return array_compact(transform(words, extract_window))


def _find_candidate_sentences(sentences: Column, templates: DataFrame) -> Column:
    """Return the `no`, `start` and `words` of each sentence with at least half of its bigrams in the templates."""
    bigrams = sorted(
        row[0] for row in templates.select(explode("expected")).distinct().collect()
    )
    vocabulary = sorted({word for bigram in bigrams for word in bigram.split(" ")})

    def count_matches(values: Column, known_values: list[str]) -> Column:
        return F.size(F.filter(values, lambda value: value.isin(known_values)))

    def is_candidate(sentence: Column) -> Column:
        # Count known words first: it is much cheaper and filters out nearly every sentence.
        words = sentence.words
        return (
            (F.size(words) > 1)
            & (2 * count_matches(words, vocabulary) > F.size(words))
            & (2 * count_matches(_bigrams(words), bigrams) >= F.size(words) - 1)
        )

    def add_start_offset(sentence: Column) -> Column:
        preceding = F.slice(sentences, 1, sentence.no)
        return sentence.withField(
            "start",
            aggregate(preceding, lit(0), lambda acc, words: acc + F.size(words)),
        )

    indexed = transform(
        sentences, lambda words, i: struct(i.alias("no"), words.alias("words"))
    )
    return transform(F.filter(indexed, is_candidate), add_start_offset)


def _build_sentence_spans(excerpts: DataFrame, max_words: int) -> DataFrame:
    """Return `start`, `stop` and `bigrams` for each candidate sentence and each passage span of up to `max_words`."""
    doc_window = Window.partitionBy("row_key").orderBy("no")
    starts_passage = col("no") - lag("no").over(doc_window) > _MAX_SENTENCE_GAP + 1
    lookahead_window = (
        Window.partitionBy("row_key", "passage")
        .orderBy("words_so_far")
        .rangeBetween(0, max_words)
    )
    return (
        excerpts.select("row_key", inline("sentences"))
        .withColumn("passage", count_if(starts_passage).over(doc_window))
        .withColumn("words_so_far", F.sum(F.size("words")).over(doc_window))
        .withColumn(
            "ahead",
            expr("collect_list(struct(start + size(words) AS stop, words))").over(
                lookahead_window
            ),
        )
        .selectExpr(
            "row_key", "start", "ahead", "posexplode(ahead.stop) AS (further, stop)"
        )
        .withColumn("words", expr("flatten(slice(ahead.words, 1, further + 1))"))
        .filter(f"further = 0 OR size(words) <= {max_words}")
        .select(
            "row_key", "start", "stop", _let(col("words"), _bigrams).alias("bigrams")
        )
    )


def _build_word_spans(
    excerpts: DataFrame, templates: DataFrame, ratio: float
) -> DataFrame:
    """Join word spans to templates on their last bigram, skipping windows with too few of the template's bigrams."""
    return (
        excerpts.select("row_key", inline("tails"))
        .withColumn("ending", expr("array_join(slice(words, -2, 2), ' ')"))
        .join(broadcast(templates), "ending")
        .filter(
            F.size(array_intersect(_bigrams(col("words")), "expected")) * ratio
            >= F.size("expected")
        )
        .withColumn("size", expr("explode(sequence(2, least(reach, size(words))))"))
        .withColumns(
            {
                "start": expr("stop - size"),
                "bigrams": _let(expr("slice(words, -size, size)"), _bigrams),
            }
        )
        .select(*_COMPARISON_COLUMNS)
    )


def _join_templates_by_size(
    spans: DataFrame, templates: DataFrame, ratio: float
) -> DataFrame:
    """Join each span to the templates whose bigram count is within a factor of `ratio` of its own.

    An intersection is no larger than the smaller set, so set sizes must be within a factor of
    (2 - t) / t to reach a Dice coefficient of t.
    """

    def size_bucket(size_sql: str) -> str:
        return f"floor(log({_SIZE_BUCKET_RATIO}, greatest({size_sql}, 1)))"

    buckets_sql = f"sequence({size_bucket(f'size(expected) / {ratio}D')}, {size_bucket(f'size(expected) * {ratio}D')})"
    return (
        spans.withColumn("size_class", expr(size_bucket("size(bigrams)")))
        .join(
            broadcast(
                templates.withColumn("size_class", expr(f"explode({buckets_sql})"))
            ),
            "size_class",
        )
        .filter(
            f"size(bigrams) BETWEEN size(expected) / {ratio}D AND size(expected) * {ratio}D"
        )
        .select(*_COMPARISON_COLUMNS)
    )


def _find_closest_templates(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the `licence`, `shared` bigram count and `dice` of each span's best match, if it meets `threshold`."""
    return (
        pairs.withColumn("shared", F.size(array_intersect("bigrams", "expected")))
        .withColumn("dice", expr("2 * shared / (size(bigrams) + size(expected))"))
        .groupBy("row_key", "start", "stop")
        .agg(expr("min(struct(-dice, licence, dice, shared)) AS closest"))
        .select(
            "row_key",
            "start",
            "stop",
            "closest.licence",
            "closest.dice",
            "closest.shared",
        )
        .filter(col("dice") >= threshold)
    )


def _select_non_overlapping(matches: DataFrame) -> DataFrame:
    """Greedily select each document's matches, best first, skipping any that overlap one already selected."""
    match = expr(
        "struct(-shared * dice AS rank, stop - start AS size, start, licence, dice, shared)"
    )
    ranked = matches.groupBy("row_key").agg(
        sort_array(collect_list(match)).alias("ranked")
    )
    overlaps = "exists(taken, other -> other.start < one.start + one.size AND one.start < other.start + other.size)"
    selected = f"aggregate(ranked, slice(ranked, 1, 0), (taken, one) -> if({overlaps}, taken, concat(taken, array(one))))"
    return ranked.selectExpr("row_key", f"inline({selected})")
