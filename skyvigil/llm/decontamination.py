"""Detect training documents that are contaminated with benchmark test items.

The items are loaded into a BM25 index, which is queried with every passage of every document to retrieve
all items above a threshold. An excerpt or answer may be too small a fraction of its item to be retrieved,
so these are also looked up by exact n-gram match. Each candidate item is then verified by measuring the
n-gram overlap of its question and answer with the matching passages.

If the items fit in a single index, it is broadcast and the documents are never shuffled.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    length,
    lit,
    pmod,
    regexp_extract,
    sha2,
    substr,
    when,
    xxhash64,
)

from skyvigil.llm.batches import (
    Batches,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
    sorted_distinct,
    chunk_by_bytes,
)
from skyvigil.llm.bm25 import Bm25Index, CollectionStats
from skyvigil.llm.jobs import per_worker, sanitize_text, workspace
from skyvigil.llm.words import TokenizedTexts, ngram_hashes
from skyvigil.operators.joins import skew_join
from skyvigil.sources.scratch import materialize, materialize_with_count

# Passages are sliding windows of 2 * STRIDE words that start STRIDE words apart. Items are indexed in
# entries of at most STRIDE words, so any copy of an entry is fully contained in some passage.
STRIDE = 64

# Approximate size of the text chunks cogrouped with an index when it is not broadcast.
_CHUNK_BYTES = 32 << 20

_LEAK_FIELDS = ("item_id", "bm25", "overlap", "question_overlap", "answer_overlap")
_LEAKS = pa.list_(
    pa.struct(
        [
            (name, pa.int64() if name == "item_id" else pa.float64())
            for name in _LEAK_FIELDS
        ]
    )
)
_LEAKS_DDL = f"array<struct<item_id: bigint, {', '.join(f'{name}: double' for name in _LEAK_FIELDS[1:])}>>"


@dataclass(frozen=True)
class ContaminationSearch:
    """A configurable search for leaked benchmark items, each with an `item_id`, a `question` and an `answer`.

    An item is retrieved when its normalized BM25 score reaches `min_bm25`. An item's word is covered if it
    is in an n-gram of `run_words` words that also occurs in a retrieved passage. The item is leaked if its
    coverage reaches `min_overlap`. It is also leaked if a question of at least `telling_question` words
    reaches `min_question_overlap`, if an answer of at least `telling_answer` words reaches
    `min_answer_overlap`, or if any `telling_run` consecutive words match, regardless of item length.

    Up to `index_bytes` of items are broadcast. Larger sets are sharded into indexes of about that size, and
    each is joined to the texts in turn. The results, including scores, do not depend on the sharding.

    Matching ignores case and punctuation. Null questions and answers are treated as empty. Items shorter
    than `min_item_words` are skipped because they could match by chance. Items are deduplicated. Null and
    empty texts never match, long texts are searched in full, and null IDs and duplicate rows are processed
    like any others.
    """

    min_bm25: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    telling_question: int = 12
    min_question_overlap: float = 0.8
    min_item_words: int = 8
    index_bytes: int = 4 << 20
    telling_answer: int = 8
    min_answer_overlap: float = 0.8
    telling_run: int = 13

    def __post_init__(self):
        if (
            not 1 <= self.run_words <= self.telling_run <= STRIDE
            or self.telling_answer < 1
        ):
            raise ValueError(
                f"telling_run must be from run_words to {STRIDE}, and all counts of words positive"
            )

    def leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per leaked item for each row of `docs`.

        The columns are `doc_id`, `item_id`, the best passage's `bm25` score, and the covered fraction of the
        item (`overlap`) and of its parts (`question_overlap`, `answer_overlap`: null for an empty part).
        """
        searched_docs, leaks_col = self._searched(docs, items)
        return searched_docs.select("doc_id", inline(leaks_col))

    def without_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of `docs`, preserving all columns."""
        searched_docs, leaks_col = self._searched(docs, items)
        return searched_docs.where(F.size(leaks_col) == 0).drop("_digest", "_leaks")

    def _searched(self, docs: DataFrame, items: DataFrame) -> tuple[DataFrame, Column]:
        """Return the rows of `docs` and a column expression that lists each row's leaks."""
        text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
        items = items.select(
            col("item_id").cast("bigint").alias("item_id"), *text_cols
        ).distinct()
        num_bytes = items.selectExpr(
            "ifnull(sum(octet_length(question) + octet_length(answer) + 32), 0)"
        ).first()[0]
        num_indexes = num_bytes // self.index_bytes + 1
        if num_indexes == 1:
            return docs, self._searcher(items)
        hashed_docs = docs.withColumn("_digest", sha2(sanitize_text(), 256))
        with workspace(docs.sparkSession) as scope:
            items = materialize(
                items.withColumn(
                    "index_no", pmod(xxhash64(*items.columns), lit(num_indexes))
                )
            )
            texts = materialize(
                hashed_docs.select("_digest", sanitize_text().alias("text")).distinct()
            )
            leaks_df = scope.keep(self._joined(texts, items, num_indexes))
        searched_docs = skew_join(hashed_docs, leaks_df, ["_digest"], "left")
        return searched_docs, coalesce("_leaks", array().cast(_LEAKS_DDL))

    def _joined(
        self, texts: DataFrame, items: DataFrame, num_indexes: int
    ) -> DataFrame:
        """Return `_digest` and `_leaks` for each contaminated text. Only one index's shuffle is on disk at a time."""
        vocabulary, num_entries, mean_length = self._statistics(items)
        num_chunks = (
            texts.selectExpr("ifnull(sum(octet_length(text) + 64), 0)").first()[0]
            // _CHUNK_BYTES
            + 1
        )
        text_chunks = texts.withColumn(
            "chunk", expr(f"int(pmod(xxhash64(_digest), {num_chunks}))")
        ).groupBy("chunk")

        def search_chunk(chunk: pa.Table, index: pa.Table) -> pa.Table:
            rows = index.filter(index["word"].is_null()).select(
                ["item_id", "question", "answer"]
            )
            words, doc_freqs = (
                index[name].drop_null().to_numpy() for name in ("word", "holders")
            )
            stats = CollectionStats(
                num_entries, mean_length, pd.Series(doc_freqs, words.view(np.uint64))
            )
            detector = _ContaminationDetector(
                _sort_by_length(zip(*rows.to_pydict().values())), asdict(self), stats
            )
            results = (
                detector.leaks(batch["text"].to_pylist())
                for batch in slice_batches(chunk.to_batches(), "text")
            )
            leaks = pa.array(
                [text_leaks for batch_leaks in results for text_leaks in batch_leaks],
                _LEAKS,
            )
            return pa.table({"_digest": chunk["_digest"], "_leaks": leaks})

        def search_index(number: int) -> DataFrame:
            index = items.unionByName(vocabulary, allowMissingColumns=True).where(
                f"index_no = {number}"
            )
            replicas = index.withColumn(
                "chunk", expr(f"explode(sequence(0, {num_chunks - 1}))")
            ).groupBy("chunk")
            leaks_df = text_chunks.cogroup(replicas).applyInArrow(
                search_chunk, f"_digest string, _leaks {_LEAKS_DDL}"
            )
            return materialize(leaks_df.where("size(_leaks) > 0"))

        leaks_df = reduce(DataFrame.union, map(search_index, range(num_indexes)))
        return leaks_df.groupBy("_digest").agg(
            flatten(collect_list("_leaks")).alias("_leaks")
        )

    def _statistics(self, items: DataFrame) -> tuple[DataFrame, int, float]:
        """Return each index's words with their global document frequency, the entry count and the mean entry length."""

        def compute_entry_stats(batches: Batches) -> Batches:
            for item in (item for batch in batches for item in batch.to_pylist()):
                tokens = TokenizedTexts([item["question"], item["answer"]])
                if entries := _entries(self, tokens.hashes(), tokens.offsets[1]):
                    yield pa.record_batch(
                        {
                            "index_no": [item["index_no"]] * len(entries),
                            "length": [len(entry) for entry in entries],
                            "words": [
                                np.unique(entry).view(np.int64) for entry in entries
                            ],
                        }
                    )

        schema = "index_no bigint, length bigint, words array<bigint>"
        entries, num_entries = materialize_with_count(
            items.mapInArrow(compute_entry_stats, schema)
        )
        counts = (
            entries.selectExpr("index_no", "explode(words) AS word")
            .groupBy("index_no", "word")
            .count()
        )
        vocabulary = counts.selectExpr(
            "index_no", "word", "sum(count) OVER (PARTITION BY word) AS holders"
        )
        return (
            materialize(vocabulary),
            num_entries,
            entries.agg(avg("length")).first()[0],
        )

    def _searcher(self, items: DataFrame) -> Column:
        get_detector = per_worker(
            items.sparkSession,
            _ContaminationDetector,
            _sort_by_length(map(tuple, items.collect())),
            asdict(self),
        )

        @arrow_udf(_LEAKS_DDL)
        def find_leaks(texts: pa.Array) -> pa.Array:
            results = (
                get_detector().leaks(texts[row_slice].to_pylist())
                for row_slice in chunk_by_bytes(texts)
            )
            return pa.array(
                [text_leaks for batch_leaks in results for text_leaks in batch_leaks],
                _LEAKS,
            )

        return find_leaks(sanitize_text())


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer`, using the last sentence as the answer if there are several."""
    question = regexp_extract(sanitize_text(), r"(?s)^(.*[.?!:]\s)\s*\S", 1)
    question = when(question == "", sanitize_text()).otherwise(question)
    answer = substr(sanitize_text(), length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def _sort_by_length(items: Iterable[tuple]) -> list[tuple]:
    """Sort items by length. Items of similar length have similar weights, which keeps block maxima low."""
    return sorted(items, key=lambda item: (len(item[1]) + len(item[2]), str(item)))


def _entries(
    config: ContaminationSearch, item: np.ndarray, question_len: int
) -> list[np.ndarray]:
    """Split an item evenly into entries. Also index the question alone if it is too short to retrieve the item."""
    if len(item) < max(config.min_item_words, config.run_words):
        return []
    spans = (
        [item, item[:question_len]]
        if config.telling_question <= question_len < 2 * len(item) / 3
        else [item]
    )
    return [
        entry
        for span in spans
        for entry in np.array_split(span, -(-len(span) // STRIDE))
    ]


class _NgramIndex:
    """An inverted index from n-grams of `size` words to the IDs of the texts that contain them."""

    def __init__(self, texts: dict[int, np.ndarray], size: int):
        ngrams = [np.unique(ngram_hashes(words, size)) for words in texts.values()]
        codes, unique_ngrams = pd.factorize(
            np.concatenate([np.empty(0, np.uint64), *ngrams])
        )
        self._size = size
        self._runs = pd.Index(unique_ngrams)
        self._offsets = sizes_to_offsets(np.bincount(codes))
        self._holders = np.repeat(
            np.array(list(texts), int), np.array(list(map(len, ngrams)), int)
        )[codes.argsort()]

    def find(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the query text index, start position and indexed text ID of each n-gram match."""
        codes = self._runs.get_indexer(ngram_hashes(hashes, self._size))
        positions = np.flatnonzero(codes >= 0)
        rows = np.searchsorted(offsets, positions, "right") - 1
        posting_starts = self._offsets[codes[positions]]
        counts = (self._offsets[codes[positions] + 1] - posting_starts) * (
            positions + self._size <= offsets[rows + 1]
        )
        return (
            rows.repeat(counts),
            positions.repeat(counts),
            self._holders[concat_ranges(posting_starts, counts)],
        )


class _ContaminationDetector:
    """Executor-side contamination detector for a single index of benchmark items."""

    def __init__(
        self,
        items: list[tuple],
        config: dict,
        collection: CollectionStats | None = None,
    ):
        self._rules = ContaminationSearch(**config)
        tokens = TokenizedTexts(
            [part for _, question, answer in items for part in (question, answer)]
        )
        hashes = tokens.hashes()
        self._question_words = np.diff(tokens.offsets)[::2]
        self._ids = [item_id for item_id, _, _ in items]
        self._items = [
            hashes[start:end] for start, end in pairwise(tokens.offsets[::2])
        ]
        numbered_items = enumerate(zip(self._items, self._question_words))
        entries = [
            (idx, entry)
            for idx, (item, question_len) in numbered_items
            for entry in _entries(self._rules, item, question_len)
        ]
        self._entry_items = [idx for idx, _ in entries]
        self._index = (
            Bm25Index([entry for _, entry in entries], collection=collection)
            if entries
            else None
        )
        indexed_items = {idx: self._items[idx] for idx in self._entry_items}
        answers = {
            idx: item[self._question_words[idx] :]
            for idx, item in indexed_items.items()
        }
        answers = {
            idx: answer
            for idx, answer in answers.items()
            if len(answer) >= self._rules.telling_answer
        }
        self._excerpts = [
            _NgramIndex(indexed_items, self._rules.telling_run),
            _NgramIndex(answers, self._rules.run_words),
        ]

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return the leaked items for each text."""
        leaks_by_text = [[] for _ in texts]
        if self._index is None:
            return leaks_by_text
        tokens = TokenizedTexts(texts)
        hashes = tokens.hashes()
        candidates = defaultdict(dict)
        for row, start, entry, score in zip(*self._retrieve(hashes, tokens.offsets)):
            passages = candidates[row, self._entry_items[entry]]
            passages[start] = max(score, passages.get(start, 0))
        for row, start, item in self._excerpted(hashes, tokens.offsets):
            candidates[row, item].setdefault(start, 0)
        for (row, item), scores in sorted(candidates.items()):
            passages = [
                hashes[start : min(start + 2 * STRIDE, tokens.offsets[row + 1])]
                for start in scores
            ]
            if overlaps := self._verify(item, passages):
                entries = np.arange(
                    bisect_left(self._entry_items, item),
                    bisect_right(self._entry_items, item),
                )
                score = max(scores.values()) or max(
                    self._index.best_score(passage, entries) for passage in passages
                )
                leaks_by_text[row].append((self._ids[item], score, *overlaps))
        return leaks_by_text

    def _retrieve(self, hashes: np.ndarray, offsets: np.ndarray) -> list[list]:
        """Return the text index, passage start position, entry ID and score of each BM25 hit."""
        text_lengths = np.diff(offsets)
        passage_counts = np.maximum(-(-text_lengths // STRIDE) - 1, 1)
        rows = parent_indices(passage_counts)
        starts = offsets[rows] + STRIDE * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        terms = self._index.terms(hashes)
        in_vocab = np.flatnonzero(terms >= 0)
        low, high = np.searchsorted(
            in_vocab, (starts, np.minimum(starts + 2 * STRIDE, offsets[rows + 1]))
        )
        pairs = sorted_distinct(
            parent_indices(high - low) << 32
            | terms[in_vocab][concat_ranges(low, high - low)]
        )
        passages, entries, scores = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._rules.min_bm25
        )
        return [
            column.tolist()
            for column in (rows[passages], starts[passages], entries, scores)
        ]

    def _excerpted(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple]:
        """Return the text index, enclosing passage's start position and item index of each exact n-gram match."""
        rows, positions, items = map(
            np.concatenate,
            zip(*(index.find(hashes, offsets) for index in self._excerpts)),
        )
        last_passage = np.maximum(-(-np.diff(offsets) // STRIDE) - 2, 0)
        starts = offsets[rows] + STRIDE * np.minimum(
            (positions - offsets[rows]) // STRIDE, last_passage[rows]
        )
        return set(zip(rows.tolist(), starts.tolist(), items.tolist()))

    def _verify(self, number: int, passages: list[np.ndarray]) -> tuple | None:
        """Return the item, question and answer overlap ratios if the item is leaked, otherwise None."""
        config = self._rules
        question_len = self._question_words[number]

        def match_ngrams(size: int) -> list[bool]:
            passage_ngrams = {
                ngram
                for passage in passages
                for ngram in ngram_hashes(passage, size).tolist()
            }
            return [
                ngram in passage_ngrams
                for ngram in ngram_hashes(self._items[number], size).tolist()
            ]

        matches = match_ngrams(config.run_words)
        if not any(matches):
            return None
        covered = np.convolve(matches, np.ones(config.run_words)) > 0
        overlap, question_overlap, answer_overlap = (
            p.mean() if len(p) else None
            for p in (covered, covered[:question_len], covered[question_len:])
        )
        question_leaked = (
            question_len >= config.telling_question
            and question_overlap >= config.min_question_overlap
        )
        item_leaked = (
            covered.sum() >= config.min_item_words and overlap >= config.min_overlap
        )
        answer_leaked = (
            len(covered) - question_len >= config.telling_answer
            and answer_overlap >= config.min_answer_overlap
        )
        excerpt_leaked = covered.sum() >= config.telling_run and any(
            match_ngrams(config.telling_run)
        )
        return (
            (overlap, question_overlap, answer_overlap)
            if item_leaked or question_leaked or answer_leaked or excerpt_leaked
            else None
        )
