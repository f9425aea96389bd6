"""An inverted index for batch retrieval of all entries that meet a BM25 score threshold.

The search uses block-max WAND (Ding and Suel, 2011), with blocks that cover the same entries in every
posting list (Dimopoulos, Nepomnyachiy and Suel, 2013). Blocks whose score upper bound is below the
threshold are skipped without reading any postings. In the rest, cursors advance from pivot to pivot.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from skyvigil.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)

K1, B = 1.2, 0.75

# Scores are fixed-point integers, so rounding cannot put an upper bound below a score. This represents 1.0.
_SCORE_SCALE = 1 << 24

# Limits the number of block maxima summed per batch.
_BOUNDS_BATCH_SIZE = 1 << 18

_NO_PIVOT = np.iinfo(np.int32).max


class CollectionStats(NamedTuple):
    """Entry count, mean entry length, and document frequency by word hash (`holders`)."""

    size: int
    mean_length: float
    holders: pd.Series


class Bm25Index:
    """A BM25 index of entries, each a non-empty array of word hashes.

    A score is the entry's BM25 for the query's distinct words, normalized by its BM25 for its own words.
    One threshold therefore suits any entry length, and a query that contains an entire entry scores 1.
    Given the statistics of a larger `collection`, entries score as they would in an index of all of it.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        block_size: int = 8,
        collection: CollectionStats | None = None,
    ):
        self._size = len(entries)
        self._block_count = -(-len(entries) // block_size)
        lengths = np.array([len(entry) for entry in entries])
        terms, vocabulary = pd.factorize(np.concatenate(entries))
        self._vocabulary = pd.Index(vocabulary)
        self._postings, term_freqs = np.unique(
            terms * self._size + parent_indices(lengths), return_counts=True
        )
        terms, self._entries = np.divmod(self._postings, self._size)

        entry_count, mean_length, doc_freqs = collection or (
            self._size,
            lengths.mean(),
            None,
        )
        doc_freqs = (
            np.bincount(terms)
            if doc_freqs is None
            else doc_freqs.loc[vocabulary].to_numpy()
        )[terms]
        idf = np.log(1 + (entry_count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths[self._entries] / mean_length)
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        normalized_weights = (
            weights / np.bincount(self._entries, weights)[self._entries]
        )
        self._impacts = np.ceil(normalized_weights * _SCORE_SCALE).astype(np.int64)

        self._block_offsets = run_offsets(terms, self._entries // block_size)
        block_starts = self._block_offsets[:-1]
        self._block_numbers = self._entries[block_starts] // block_size
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts).astype(
            float
        )
        self._term_blocks = sizes_to_offsets(np.bincount(terms[block_starts]))

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(hashes)

    def best_score(self, hashes: np.ndarray, entries: np.ndarray) -> float:
        """Return the highest score among `entries` for a single query, without applying a threshold."""
        keys = np.unique(self.terms(hashes)) * self._size + entries[:, None]
        indices = np.minimum(
            np.searchsorted(self._postings, keys), len(self._postings) - 1
        )
        return min(
            (self._impacts[indices] * (self._postings[indices] == keys))
            .sum(axis=1)
            .max()
            / _SCORE_SCALE,
            1.0,
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query IDs, entry IDs and scores of all matches that score at least `threshold`.

        `queries` and `terms` are parallel arrays of distinct (query ID, term ID) pairs, sorted by query.
        """
        min_score = max(int(threshold * _SCORE_SCALE), 1)
        query_offsets = run_offsets(queries)
        block_counts = np.diff(self._term_blocks)[terms]
        costs = (
            np.diff(sizes_to_offsets(block_counts)[query_offsets]) + self._block_count
        )
        hits = [np.empty((3, 0), np.int64)]
        for chunk in chunk_by_size(costs, _BOUNDS_BATCH_SIZE):
            rows = slice(query_offsets[chunk.start], query_offsets[chunk.stop])
            # A lane is one (query, entry block) pair.
            blocks = concat_ranges(self._term_blocks[terms[rows]], block_counts[rows])
            lanes = np.repeat(
                np.arange(chunk.stop - chunk.start) * self._block_count,
                costs[chunk] - self._block_count,
            )
            lanes += self._block_numbers.take(blocks)
            is_active = (
                np.bincount(lanes, self._block_maxima.take(blocks)) >= min_score
            ).take(lanes)
            hits.append(
                self._pivot(
                    lanes[is_active] + chunk.start * self._block_count,
                    blocks[is_active],
                    min_score,
                )
            )
        lanes, entries, scores = np.concatenate(hits, axis=1)
        return (
            queries[query_offsets[lanes // self._block_count]],
            entries,
            np.minimum(scores / _SCORE_SCALE, 1),
        )

    def _pivot(
        self, lanes: np.ndarray, blocks: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Run WAND vectorized across all lanes, with one cursor per posting list block.

        With a lane's cursors sorted, the pivot is the first entry at which their cumulative maxima reach
        the threshold, so no earlier entry can qualify. The pivot is scored if all those cursors point to it.
        """
        cursors = self._block_offsets[blocks]
        hits = [np.empty((3, 0), np.int64)]
        while len(cursors):
            order = (lanes * self._size + self._entries[cursors]).argsort(kind="stable")
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            lane_offsets = run_offsets(lanes)
            lane_starts = lane_offsets[:-1]
            lane_sizes = np.diff(lane_offsets)
            prefix_sums = sizes_to_offsets(self._block_maxima[blocks].astype(np.int64))
            meets_threshold = (
                prefix_sums[1:] - np.repeat(prefix_sums[lane_starts], lane_sizes)
                >= min_score
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, _NO_PIVOT), lane_starts
            )

            is_aligned = entries[lane_starts] == pivots
            scores = np.add.reduceat(
                self._impacts[cursors] * (entries == np.repeat(pivots, lane_sizes)),
                lane_starts,
            )
            hits.append(
                np.stack((lanes[lane_starts], pivots, scores))[
                    :, is_aligned & (scores >= min_score)
                ]
            )

            skips = np.repeat(pivots + is_aligned, lane_sizes) - entries
            cursors[skips > 0] = np.searchsorted(
                self._postings, (self._postings[cursors] + skips)[skips > 0]
            )
            is_active = cursors < self._block_offsets[blocks + 1]
            lanes = lanes[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
        return np.concatenate(hits, axis=1)
