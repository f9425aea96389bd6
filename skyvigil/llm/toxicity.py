"""Toxicity scoring by fuzzy lexicon matching, with each match weighted by its context.

A match contributes evidence according to its term's strength. The surrounding words and punctuation
determine whether it is directed at someone, or only quoted or mentioned. Logistic regression maps a
text's total and per-word evidence to its score. Terms, strengths and regression weights are learnt
from labelled documents.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit, xxhash64

from skyvigil.llm.batches import (
    Batches,
    parent_indices,
    slice_batches,
    sorted_distinct,
    chunk_by_bytes,
)
from skyvigil.llm.fuzzy_lexicon import FuzzyLexicon
from skyvigil.llm.jobs import per_worker, select_texts, sanitize_text, workspace
from skyvigil.llm.words import TokenizedTexts, code_points
from skyvigil.operators.joins import skew_join
from skyvigil.sources.scratch import materialize, materialize_with_count

# Common English insults. They form the default lexicon, which labelled data can extend or override.
SEED_TERMS = """
    asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot imbecile jackass loser moron
    scum scumbag shithead
""".split()

# Preceding words that report, name or negate a term, and surrounding words that direct it at the reader.
MENTION_CUES = "said says wrote writes quoted quote called calling word term insult slur not never".split()
SECOND_PERSON_CUES = "you your yourself youre u ur du tu toi vous eres".split()
QUOTATION_MARKS = '"“”„«»'

CONTEXT_WORDS = 3

# Multipliers for a term's strength inside quotation marks or after a mention cue, and for its
# evidence when it is directed at the reader.
_QUOTED, _MENTIONED, _ADDRESSED = 0.05, 0.15, 1.5

# Priors: a seed term's pseudo-count of toxic documents, and the default confidence in a misspelling.
_SEED_PSEUDO_COUNT = 20
_MISSPELLING_WEIGHT = 0.8

# Limits on the candidate terms and fuzzy matches collected to the driver.
_MAX_CANDIDATES = 20_000
_MAX_FUZZY_MATCHES = 20_000


@dataclass(frozen=True)
class Term:
    """The probability that a text is toxic given an exact match of this word, and given a misspelling."""

    exact: float
    misspelt: float = 0.0


def tolerance(term: str) -> int:
    """Return the maximum edit distance for a misspelling of `term`. Short words have too many neighbours."""
    return (len(term) >= 5) + (len(term) >= 9)


def _seed_lexicon() -> dict[str, Term]:
    strength = _SEED_PSEUDO_COUNT / (_SEED_PSEUDO_COUNT + 1)
    return dict.fromkeys(SEED_TERMS, Term(strength, strength * _MISSPELLING_WEIGHT))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression `weights`: the intercept and the evidence and density coefficients.

    The default model needs no labels. A term of strength 0 is a harmless word, allowlisted so that it
    is not matched as a misspelling.

    A score depends only on the text. Null and empty texts get the minimum score, as do texts without
    a match, and long texts are not truncated. Null ids and duplicate rows are scored like any others.
    """

    lexicon: Mapping[str, Term] = field(default_factory=_seed_lexicon)
    weights: tuple[float, float, float] = (-4.0, 2.0, 1.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_terms: int = 1_000,
    ) -> "ToxicityModel":
        """Fit a model to the documents that `labels` marks by `doc_id` as `toxic` (1) or not (0).

        At most `max_examples` documents are sampled by a hash of their id, then deduplicated by text.
        Null labels are ignored, and conflicting labels resolve to toxic. Returns the default model
        unless both classes are present.
        """
        doc_labels = labels.select(
            "doc_id", col("toxic").cast("boolean").alias("toxic")
        ).dropna()
        doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        with workspace(docs.sparkSession):
            sample, sample_count = materialize_with_count(
                doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
            )
            examples = materialize(
                skew_join(
                    select_texts(docs), sample, ["doc_id"], right_rows=sample_count
                )
                .groupBy("text")
                .agg(F.max("toxic").alias("toxic"))
            )
            class_counts = dict(examples.groupBy("toxic").count().collect())
            if len(class_counts) < 2:
                return cls()
            base_rate = class_counts[True] / sum(class_counts.values())
            model = cls(_learn_lexicon(examples, base_rate, max_terms))
            model = replace(model, lexicon=model._with_lookalikes(examples, base_rate))
            return replace(model, weights=model._fitted_weights(examples))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each row of `docs`."""
        return docs.select("doc_id", self._score(docs.sparkSession).alias("score"))

    def without_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter `docs` to the rows that score below `threshold`, keeping all columns. Requires no shuffle."""
        return docs.where(self._score(docs.sparkSession) < threshold)

    def _score(self, spark: SparkSession) -> Column:
        get_extractor = self._reader(spark)
        weights = np.array(self.weights)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = np.concatenate(
                [
                    get_extractor().features(texts[rows])
                    for rows in chunk_by_bytes(texts)
                ]
            )
            return pa.array(_sigmoid((features * weights).sum(axis=1)))

        return toxicity(sanitize_text())

    def _reader(self, spark: SparkSession) -> Callable[[], "_Reader"]:
        return per_worker(
            spark,
            _Reader,
            [(word, t.exact, t.misspelt) for word, t in self.lexicon.items()],
        )

    def _with_lookalikes(
        self, examples: DataFrame, base_rate: float
    ) -> dict[str, Term]:
        """Return the lexicon with harmless fuzzy matches allowlisted and misspelling strengths calibrated."""
        get_extractor = self._reader(examples.sparkSession)
        terms = list(self.lexicon)

        def count_fuzzy_matches(batches: Batches) -> Batches:
            for occurrences in _iter_word_occurrences(batches):
                term_ids, edits = get_extractor().lexicon.match(
                    occurrences.words, occurrences.firsts
                )
                yield occurrences.counts(np.flatnonzero(edits)).append_column(
                    "term", pa.array(term_ids[edits > 0])
                )

        fuzzy_matches = (
            examples.mapInArrow(
                count_fuzzy_matches, f"{_WordOccurrences.COUNTS}, term bigint"
            )
            .groupBy("word", "term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .withColumn("harmless", expr("clean > greatest(toxic, 1)"))
        )
        fuzzy_matches = materialize(fuzzy_matches)
        # Rare fuzzy matches serve as a proxy for those not seen in the training data.
        rare_counts = (
            fuzzy_matches.where("NOT harmless")
            .groupBy("term")
            .agg(F.sum("toxic"), F.sum("clean"))
            .collect()
        )
        lexicon = dict(self.lexicon)
        for term_id, toxic, clean in rare_counts:
            confidence = max(
                toxic - clean * base_rate / (1 - base_rate) + _MISSPELLING_WEIGHT, 0
            ) / (toxic + clean + 1)
            lexicon[terms[term_id]] = replace(
                term := lexicon[terms[term_id]], misspelt=term.exact * confidence
            )
        harmless = (
            fuzzy_matches.where("harmless")
            .orderBy(desc("clean"), "word")
            .limit(_MAX_FUZZY_MATCHES)
        )
        return lexicon | {row.word: Term(0.0) for row in harmless.collect()}

    def _fitted_weights(self, examples: DataFrame) -> tuple[float, ...]:
        """Fit a logistic regression by Newton's method, L2-regularised towards the current weights."""
        get_extractor = self._reader(examples.sparkSession)

        def extract_features(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                _, evidence, density = (
                    get_extractor().features(batch["text"]).round(2).T
                )
                yield pa.record_batch(
                    {"evidence": evidence, "density": density, "toxic": batch["toxic"]}
                )

        feature_rows = examples.mapInArrow(
            extract_features, "evidence double, density double, toxic boolean"
        )
        table = np.array(
            sorted(
                feature_rows.groupBy(lit(1.0), *feature_rows.columns).count().collect()
            ),
            float,
        )
        features = table[:, :3]
        toxic = table[:, 3]
        count = table[:, 4]
        weights = prior = np.array(self.weights)
        for _ in range(100):
            predicted = _sigmoid(features @ weights)
            gradient = features.T @ (count * (toxic - predicted)) + prior - weights
            hessian = features.T * (
                count * predicted * (1 - predicted)
            ) @ features + np.eye(3)
            step = np.linalg.solve(hessian, gradient)
            # Keep the coefficients non-negative so that more evidence never lowers a score.
            weights = np.maximum(
                weights + step / max(np.abs(step).max(), 1), (-np.inf, 0, 0)
            )
        return tuple(weights.tolist())


class _Reader:
    """Executor-side feature extractor that finds and weights the lexicon matches in texts."""

    def __init__(self, terms: list[tuple[str, float, float]]):
        tolerances = [tolerance(word) if misspelt else 0 for word, _, misspelt in terms]
        self.lexicon = FuzzyLexicon([word for word, _, _ in terms], tolerances)
        # The last row is a sentinel for unmatched words, whose term index is -1.
        self._strengths = np.array(
            [(exact, misspelt) for _, exact, misspelt in terms] + [(0, 0)]
        )
        self._mention_cues = TokenizedTexts(MENTION_CUES).hashes()
        self._address_cues = TokenizedTexts(SECOND_PERSON_CUES).hashes()

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features: a constant 1, then its evidence and evidence per 100 words, both log-scaled."""
        words = TokenizedTexts(texts.to_pylist())
        hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        codes, representatives = _factorize(hashes)
        term_ids, edits = self.lexicon.match(words, representatives)
        strengths = self._strengths[term_ids, np.minimum(edits, 1)][codes]
        matches = np.flatnonzero(strengths)
        rows = np.searchsorted(words.offsets, matches, "right") - 1

        context = matches[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
        context = hashes[
            np.clip(
                context, words.offsets[rows, None], words.offsets[rows + 1, None] - 1
            )
        ]
        addressed = np.isin(context, self._address_cues).any(axis=1)
        mentioned = np.isin(context[:, :CONTEXT_WORDS], self._mention_cues).any(axis=1)
        adjusted = (
            strengths[matches]
            * np.where(mentioned, _MENTIONED, 1)
            * np.where(_is_quoted(words, matches), _QUOTED, 1)
        )
        evidence = np.bincount(
            rows,
            -np.log1p(-adjusted) * np.where(addressed, _ADDRESSED, 1),
            len(word_counts),
        )
        return np.column_stack(
            (
                np.ones(len(word_counts)),
                np.log1p(evidence),
                np.log1p(100 * evidence / (word_counts + 20)),
            )
        )


class _WordOccurrences:
    """The distinct (example, word) pairs of a batch, stored as the parallel arrays `rows` and `kinds`."""

    COUNTS = "word string, toxic bigint, clean bigint"

    def __init__(self, batch: pa.RecordBatch):
        self.words = TokenizedTexts(batch["text"].to_pylist())
        self.toxic = batch["toxic"].to_numpy(False)
        codes, self.firsts = _factorize(self.words.hashes())
        pairs = sorted_distinct(
            parent_indices(np.diff(self.words.offsets)) << 32 | codes
        )
        self.rows = pairs >> 32
        self.kinds = pairs & 0xFFFFFFFF

    def counts(self, codes: np.ndarray) -> pa.RecordBatch:
        """Return the words for `codes`, with the number of toxic and clean examples containing each."""
        clean, toxic = (
            np.bincount(
                2 * self.kinds + self.toxic[self.rows], None, 2 * len(self.firsts)
            )
            .reshape(-1, 2)
            .T
        )
        word_strings = pa.array(self.words.spelled(self.firsts[codes]), pa.string())
        return pa.record_batch(
            {"word": word_strings, "toxic": toxic[codes], "clean": clean[codes]}
        )


def _iter_word_occurrences(batches: Batches) -> Iterator[_WordOccurrences]:
    return map(_WordOccurrences, slice_batches(batches, "text"))


def _learn_lexicon(
    examples: DataFrame, base_rate: float, max_terms: int
) -> dict[str, Term]:
    """Build a lexicon from the seed terms and the words significantly associated with toxic examples.

    Each toxic example splits one unit of credit among the candidates it contains. The many rare words of
    a text with many near-duplicates thus score low, while a word that explains many different texts scores high.
    """
    counts, vocab_size = materialize_with_count(
        examples.mapInArrow(
            lambda batches: (
                occ.counts(np.arange(len(occ.firsts)))
                for occ in _iter_word_occurrences(batches)
            ),
            _WordOccurrences.COUNTS,
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    # Log-likelihood ratio against the base rate. The threshold grows with the vocabulary size to correct
    # for multiple comparisons.
    llr = f"""toxic * ln(toxic / (toxic + clean) / {base_rate}D)
        + ifnull(clean * ln(clean / (toxic + clean) / {1 - base_rate}D), 0)"""
    significant = counts.where(
        f"toxic > clean AND {llr} > {math.log(max(vocab_size, 1) / 10 + 1)}D"
    )
    top_rows = (
        significant.orderBy(expr(llr).desc(), "word").limit(_MAX_CANDIDATES).collect()
    )
    counts_by_word = {
        word: (toxic, clean)
        for word, toxic, clean in top_rows
        + counts.where(counts.word.isin(SEED_TERMS)).collect()
    }

    def estimate_strength(word: str) -> float:
        toxic, clean = counts_by_word.get(word, (0, 0))
        toxic += _SEED_PSEUDO_COUNT * (word in SEED_TERMS)
        return toxic / (toxic + clean + 1)

    candidates = [row.word for row in top_rows]
    candidate_hashes = TokenizedTexts(candidates).hashes()

    def assign_credit(batches: Batches) -> Batches:
        for occurrences in _iter_word_occurrences(batches):
            indices = pd.Index(candidate_hashes).get_indexer(
                occurrences.words.hashes()[occurrences.firsts]
            )[occurrences.kinds]
            rows = occurrences.rows[indices >= 0]
            indices = indices[indices >= 0]
            yield pa.record_batch(
                {"number": indices, "millionths": 10**6 // np.bincount(rows)[rows]}
            )

    term_credits = (
        examples.where("toxic")
        .mapInArrow(assign_credit, "number bigint, millionths bigint")
        .groupBy("number")
        .agg(expr("sum(millionths) / 1e6 AS credit"))
        .where("credit >= 0.5")
    )
    top_terms = [
        candidates[row.number]
        for row in term_credits.orderBy(desc("credit"), "number")
        .limit(max_terms)
        .collect()
    ]
    return {
        word: Term(
            estimate_strength(word), estimate_strength(word) * _MISSPELLING_WEIGHT
        )
        for word in top_terms + SEED_TERMS
    }


def _factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each word, and the index of one representative word per code."""
    codes, distinct = pd.factorize(hashes)
    representatives = np.empty(len(distinct), np.int64)
    representatives[codes] = np.arange(len(codes))
    return codes, representatives


def _is_quoted(words: TokenizedTexts, matches: np.ndarray) -> np.ndarray:
    """Return whether each match is enclosed in quotation marks on the same line."""
    quotes = np.flatnonzero(
        np.isin(words.points, code_points(QUOTATION_MARKS), kind="sort")
    )
    line_breaks = np.concatenate(([0], np.flatnonzero(words.points == ord("\n"))))
    line = np.searchsorted(line_breaks, words.starts[matches], "right")
    start_idx, match_idx, end_idx = np.searchsorted(
        quotes, (line_breaks[line - 1], words.starts[matches], line_breaks[line])
    )
    return ((match_idx - start_idx) % 2 == 1) & (end_idx > match_idx)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
