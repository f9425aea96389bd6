"""Detect credentials in text, using a random forest to filter false positives. No Python runs on executors.

A permissive regex extracts candidates. The forest scores each on its length, character transitions,
dictionary coverage, document path and surrounding words. Extraction and scoring form a single
per-row expression, so scanning and redaction never shuffle the text.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    split,
    struct,
    when,
    xxhash64,
)

from skyvigil.llm.forest import Forest
from skyvigil.llm.jobs import row_key, sanitize_text, workspace
from skyvigil.sources.scratch import materialize

MASK = "[SECRET]"

# Dictionary words consist of 4 to 8 lower-case ASCII letters.
_SHORTEST_WORD, _LONGEST_WORD = 4, 8
_DICTIONARY_WORD_PATTERN = f"[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}"

# Words common in source code and placeholders. Always included in the dictionary.
COMMON_WORDS = """
    access account admin auth buffer build change client config connect create data default delete dummy
    enter environ error example factory fake file handler here holder index input insert list load local
    manager message name number object output password path place private provider public read redacted
    replace request response sample secret server service session string test token update user value
    word write your
""".split()

# Keywords that indicate a credential, keywords that indicate a benign identifier, and known
# provider key prefixes.
_CREDENTIAL_PATTERN = "pass|pwd|secret|token|key|auth|bearer|credential"
_IDENTIFIER_PATTERN = r"commit|sha\d*\b|md5|hash|digest|checksum|integrity|etag|uuid|(?<![a-z])id\b|revision|version"
_PROVIDER_PREFIX_PATTERN = "^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|sk-|hf_|npm_|eyJ)"

# Path patterns for example files and configuration files.
_EXAMPLE_PATH_PATTERN = r"(?i)test|example|sample|fixture|mock|docs?/|\.lock$|\.md$"
_CONFIG_PATH_PATTERN = (
    r"(?i)\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.ini$"
)

# A candidate is a password in a URL, a value assigned to a credential keyword, or a long token
# that is not a plain word.
_URL_USER_PATTERN = r"://[\w.-]{0,24}:"
_URL_PASSWORD_PATTERN = rf"""(?<=:)(?<={_URL_USER_PATTERN})[^\s"'`/@]{{4,}}+(?=@)"""
_KEY_CHARACTER = r"[\w+/-]"
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:"']|[=:] )(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?)"""
    r"""[^\s"'`,;=]{6,}+=*+"""
)
_PLAIN_WORD_PATTERN = f"[A-Z]?[a-z]++(?!{_KEY_CHARACTER})"
_LONG_TOKEN_PATTERN = rf"""(?=\w{_KEY_CHARACTER}{{15}})(?!{_PLAIN_WORD_PATTERN}){_KEY_CHARACTER}++(?:==|=(?!["']?\w))?"""
_CANDIDATE_PATTERN = rf"(?<!\w)(?:{_URL_PASSWORD_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"

_CONTEXT_CHARS = 32


def build_corpus_dictionary(docs: DataFrame, size: int = 10_000) -> list[str]:
    """Return the `size` most frequent valid dictionary words in the corpus, breaking ties alphabetically."""
    words = docs.select(explode(split(sanitize_text(), " ")).alias("word"))
    counts = (
        words.filter(octet_length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
        .groupBy("word")
        .count()
    )
    # Put the regex in the sort key so it runs once per distinct word rather than once per occurrence.
    frequency = when(
        counts.word.rlike(rf"^{_DICTIONARY_WORD_PATTERN}\z"), col("count")
    ).alias("uses")
    top_words = (
        counts.select("word", frequency).orderBy(desc("uses"), "word").limit(size)
    )
    return [word for word, count in top_words.collect() if count]


@dataclass(frozen=True)
class SecretScanner:
    """A trained scanner that flags a candidate as a secret if its share of tree votes is at least `threshold`.

    Documents may have an optional path or source column. Null paths are treated as empty. Null and empty
    texts yield no candidates, and long texts are not truncated. Rows with a null id are also scanned.
    """

    forest: Forest
    dictionary: tuple[str, ...]
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str] = (),
        *,
        max_findings: int = 100_000,
        trees: int = 21,
        depth: int = 9,
    ) -> "SecretScanner":
        """Train on labelled findings: `value`, its `before` and `after` context, `path` and `is_secret`.

        Samples at most `max_findings` rows by hash. Rows without a value or a label are ignored.
        """
        words = tuple(
            sorted(
                {
                    *COMMON_WORDS,
                    *(
                        w
                        for w in dictionary
                        if re.fullmatch(_DICTIONARY_WORD_PATTERN, w)
                    ),
                }
            )
        )
        candidate_cols = [
            sanitize_text(name).alias(name)
            for name in ("value", "before", "after", "path")
        ]
        features = _features_sql(words)
        with workspace(findings.sparkSession):
            training_df = materialize(
                findings.select(
                    struct(*candidate_cols).alias("c"),
                    col("is_secret").cast("int").alias("label"),
                )
                .filter("c.value != '' AND label IS NOT NULL")
                .orderBy(xxhash64("c", "label"))
                .limit(max_findings)
                .selectExpr(
                    "label", *(f"{sql} AS {name}" for name, sql in features.items())
                )
            )
            if training_df.select("label").distinct().count() < 2:
                raise ValueError("the findings must hold both secrets and false alarms")
            return cls(Forest.fit(training_df, list(features), trees, depth), words)

    def findings(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return one row per candidate: `doc_id`, `start` and `length` in characters, `score` and `is_secret`.

        The value is exposed only as its hash, `value_sha256`. Duplicate input rows are reported once.
        """
        inputs = docs.select("doc_id", *_input_columns(path))
        candidates = (
            inputs.select(
                "doc_id",
                "path",
                row_key().alias("row_key"),
                expr(f"posexplode({self._judged()})"),
            )
            .selectExpr(
                "doc_id",
                "path",
                "row_key",
                "pos",
                "length(col.gap) AS gap",
                "bigint(length(col.value)) AS length",
                "sha2(col.value, 256) AS value_sha256",
                "col.score",
            )
            .distinct()
        )
        end_offset = F.sum(col("gap") + col("length")).over(
            Window.partitionBy("row_key", "path").orderBy("pos")
        )
        return candidates.select(
            "doc_id",
            (end_offset - col("length")).alias("start"),
            "length",
            "value_sha256",
            "score",
            (col("score") >= self.threshold).alias("is_secret"),
        )

    def redact(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Replace each secret with `MASK`, preserving all rows and columns of `docs`. Null texts stay null."""
        segment_sql = (
            f"concat(c.gap, if(c.score >= {self.threshold}D, '{MASK}', c.value))"
        )
        tail_offset_sql = (
            "aggregate(found, 0, (sum, c) -> sum + length(c.gap) + length(c.value))"
        )
        redacted_sql = f"concat(array_join(transform(found, c -> {segment_sql}), ''), substring(text, {tail_offset_sql} + 1))"
        text = expr(
            f"if(doc.text IS NULL, NULL, {_let('found', self._judged(), redacted_sql)})"
        )
        inputs = docs.select(struct("*").alias("doc"), *_input_columns(path))
        return inputs.select(col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )

    def _judged(self) -> str:
        """Build SQL returning each candidate in `text` with its `value`, `score` and preceding text (`gap`)."""
        feature_fields = ", ".join(
            f"'{name}', {sql}" for name, sql in _features_sql(self.dictionary).items()
        )
        context_sql = f"""named_struct('value', value, 'path', path,
            'before', right(gaps[i], {_CONTEXT_CHARS}), 'after', left(gaps[i + 1], {_CONTEXT_CHARS}))"""
        score_sql = _let(
            "c",
            context_sql,
            _let(
                "f", f"named_struct({feature_fields})", self.forest.share_of_votes("f")
            ),
        )
        candidates_sql = f"""transform(regexp_extract_all(text, {_sql_literal(_CANDIDATE_PATTERN)}, 0),
            (value, i) -> named_struct('gap', gaps[i], 'value', value, 'score', {score_sql}))"""
        return _let(
            "gaps",
            f"split(text, {_sql_literal(_CANDIDATE_PATTERN)})",
            f"if(size(gaps) > 1, {candidates_sql}, array())",
        )


def _input_columns(path: str | None) -> list[Column]:
    return [
        sanitize_text().alias("text"),
        (sanitize_text(path) if path else lit("")).alias("path"),
    ]


def _features_sql(dictionary: Iterable[str]) -> dict[str, str]:
    """Build SQL for each feature of a candidate struct `c` with fields `value`, `before`, `after` and `path`."""

    def match_rate_sql(pattern: str) -> str:
        return f"regexp_count(c.value, {_sql_literal(pattern)}) / length(c.value)"

    def has_match_sql(field: str, pattern: str) -> str:
        return f"int(c.{field} RLIKE {_sql_literal(pattern)})"

    return {
        "length": "length(c.value)",
        "class_changes": match_rate_sql("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "consonant_runs": match_rate_sql("(?i)(?=[b-df-hj-np-tv-z]{3})."),
        "doubled": match_rate_sql(r"(.)(?=\1)"),
        "digits": match_rate_sql("[0-9]"),
        "capitals": match_rate_sql("[A-Z]"),
        "hex_digits": match_rate_sql("[0-9a-fA-F]"),
        "separators": match_rate_sql(r"[-_/.$<>{}\[\]()]"),
        "issuer_prefix": has_match_sql("value", _PROVIDER_PREFIX_PATTERN),
        "dictionary_coverage": _dictionary_coverage_sql(dictionary),
        "example_path": has_match_sql("path", _EXAMPLE_PATH_PATTERN),
        "settings_path": has_match_sql("path", _CONFIG_PATH_PATTERN),
        "credential_before": has_match_sql(
            "before", rf"(?i)(?:{_CREDENTIAL_PATTERN})\w*(?:\W+is)?\W*$"
        ),
        "identifier_before": has_match_sql(
            "before", rf"(?i)(?:{_IDENTIFIER_PATTERN})\W*$"
        ),
        "user_before": has_match_sql("before", f"{_URL_USER_PATTERN}$"),
        "assigned": has_match_sql("before", r"""[=:]\s*["']?$"""),
        "called_or_assigned_after": has_match_sql("after", r"^\s?[(=]"),
    }


def _dictionary_coverage_sql(dictionary: Iterable[str]) -> str:
    """Build SQL for the fraction of a candidate's characters covered by dictionary words."""
    lookahead_sql = f"regexp_extract_all(lower(c.value), '(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).', 1)"
    longest_match_sql = f"""array_max(filter(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
        n -> n <= length(letters) AND left(letters, n) IN ({", ".join(map(_sql_literal, dictionary))})))"""
    step_sql = "named_struct('pending', greatest(reach - 1, 0), 'covered', so_far.covered + int(reach > 0))"
    return f"""aggregate({lookahead_sql}, named_struct('pending', 0, 'covered', 0),
        (so_far, letters) -> {_let("reach", f"greatest(so_far.pending, {longest_match_sql})", step_sql)},
        so_far -> so_far.covered / length(c.value))"""


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
