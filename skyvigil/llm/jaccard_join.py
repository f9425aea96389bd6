"""Near-duplicate detection by Jaccard similarity of word n-grams, using a chosen-path join.

Implements Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).
Each run buckets the sets on a few sampled tokens, so that two sets collide with probability
proportional to their similarity, and recursively splits large buckets. Small buckets are compared by
brute force on their sketches. A large bucket whose sets are too similar to split is compared in full.
Runs are repeated until a pair at the threshold is found with the target recall. All candidate pairs
are then verified exactly, so there are no false positives.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, xxhash64

from skyvigil.llm.batches import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    run_offsets,
    mix_hashes,
    slice_batches,
    sorted_distinct,
    slice_batches_by_group,
)
from skyvigil.llm.jobs import row_key, select_texts, workspace
from skyvigil.llm.tiles import (
    BLOCK_BYTES,
    Candidates,
    TileComparator,
    Tile,
    deduplicate_nodes,
    intersection_sizes,
)
from skyvigil.llm.words import TokenizedTexts, ngram_hashes
from skyvigil.operators.components import local_connected_components
from skyvigil.operators.joins import skew_join
from skyvigil.sources.scratch import materialize, materialize_with_count

# Number of MinHash values in a sketch, each stored as one byte.
SKETCH_BYTES = 128

# Approximate number of sets sampled to estimate a large bucket's mean similarity.
_PROBED_SETS = 100

# A bucket that is still large after this many splits is compared in full.
_MAX_DEPTH = 24

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ChosenPathJoin:
    """A self-join that links texts whose `n`-word shingle sets have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Buckets of up to `leaf_size` sets are compared by brute force. `block_bytes`
    limits how much data one task verifies exactly.

    Texts are tokenized by `TokenizedTexts`. A text with fewer than `n` words is a single shingle. A text
    with no words, such as a null or empty one, is linked only to identical texts. Long texts are not
    truncated. Every row is a document, so repeated rows count as duplicates. A null `doc_id` sorts last.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 512
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.n >= 1):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), and n at least 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates, returning `doc_id`, `class_id` and `n_links` for each row of `docs`.

        `class_id` is the lowest id in the document's connected component. `n_links` counts the other
        documents whose similarity to this one meets the threshold, including exact duplicates.
        """
        return self._classes(docs, core_from=(1 + self.threshold) / 2).select(
            "doc_id", "class_id", "n_links"
        )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return each linked pair of distinct sets as `doc_a`, `doc_b` (each set's lowest id) and `jaccard`."""
        with workspace(docs.sparkSession) as scope:
            return scope.keep(
                self._candidates(docs).links(self._reaching(self.threshold), "jaccard")
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the first row of each cluster, with all columns of `docs`."""
        first_keys = (
            self._classes(docs, core_from=self.threshold)
            .filter("is_first")
            .select("row_key")
        )
        keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("doc"))
        return (
            keyed_docs.join(first_keys, "row_key", "left_semi")
            .dropDuplicates(["row_key"])
            .select("doc.*")
        )

    @property
    def fan_out(self) -> int:
        """Number of tokens sampled per split, so that a pair at the threshold shares at least 1.5 on average."""
        return math.ceil(1.5 / self.threshold)

    @property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall at any split depth."""
        miss_probs = [
            _miss_probability(matches / SKETCH_BYTES, self.fan_out)
            for matches in range(SKETCH_BYTES + 1)
        ]
        outcomes = list(zip(self._agreement_odds(), miss_probs))[
            self._least_agreement() :
        ]
        miss_budget = (1 - self.recall) / 2
        return next(
            runs
            for runs in count(1)
            if sum(prob * miss**runs for prob, miss in outcomes) <= miss_budget
        )

    def _agreement_odds(self) -> list[float]:
        """Return the binomial distribution of the number of matching sketch bytes for a pair at the threshold."""
        size, p = SKETCH_BYTES, self.threshold
        return [
            math.comb(size, k) * p**k * (1 - p) ** (size - k) for k in range(size + 1)
        ]

    def _least_agreement(self) -> int:
        """Return the minimum number of matching sketch bytes. This cutoff uses half the false-negative budget."""
        return max(
            sum(
                cdf <= (1 - self.recall) / 2
                for cdf in accumulate(self._agreement_odds())
            ),
            1,
        )

    def _classes(self, docs: DataFrame, core_from: float) -> DataFrame:
        with workspace(docs.sparkSession) as scope:
            return scope.keep(
                self._candidates(docs).classes(
                    self._reaching(self.threshold), self._reaching(core_from)
                )
            )

    def _reaching(self, threshold: float) -> TileComparator:
        return partial(_verify_pairs, n=self.n, threshold=threshold)

    def _candidates(self, docs: DataFrame) -> Candidates:
        texts = select_texts(docs)
        rows = materialize(
            texts.withColumn("row_key", row_key()).mapInArrow(
                partial(
                    _compute_sketches, n=self.n, first_splits=self.runs * self.fan_out
                ),
                "doc_id bigint, row_key string, n_bytes bigint, node binary, sketch binary, paths array<bigint>",
            )
        )
        nodes = materialize(deduplicate_nodes(rows, "sketch", "paths"))
        cliques = self._cliques(
            nodes.selectExpr("node", "sketch", "explode(paths) AS path")
        )
        return Candidates(
            texts,
            rows,
            nodes.drop("sketch", "paths"),
            materialize(cliques.distinct()),
            self.block_bytes,
        )

    def _cliques(self, members: DataFrame) -> DataFrame:
        """Build candidate groups for all runs at once, splitting buckets until each is small or unsplittable."""
        leaves, cliques = [], []
        for depth in count(1):
            bucket_sizes = members.groupBy("path").agg(F.count("*").alias("size"))
            large_buckets, large_count = materialize_with_count(
                bucket_sizes.filter(f"size > {self.leaf_size}")
            )
            if not large_count:
                leaves.append(members)
                break
            oversized = skew_join(
                members, large_buckets, ["path"], right_rows=large_count
            )
            # Splitting is only worthwhile if it reduces the number of candidate pairs.
            cutoff = 0.9 / self.fan_out if depth < _MAX_DEPTH else 0
            buckets = materialize(
                _mean_similarities(oversized).selectExpr(
                    "*", f"similarity >= {cutoff} AS whole"
                )
            )
            joined = skew_join(
                members, buckets, ["path"], "left", right_rows=large_count
            )
            leaves.append(joined.filter("whole IS NULL").select(*members.columns))
            cliques.append(joined.filter("whole").select("node", "leader"))
            members = materialize(self._split(joined.filter("NOT whole")))
        leaf_members = (
            reduce(DataFrame.unionByName, leaves)
            .repartition("path")
            .sortWithinPartitions("path", "node")
        )
        brute_force = partial(_brute_force_buckets, least=self._least_agreement())
        return reduce(
            DataFrame.union,
            cliques,
            leaf_members.mapInArrow(brute_force, "node binary, leader binary"),
        )

    def _split(self, members: DataFrame) -> DataFrame:
        """Split each path into `fan_out` child paths, keyed on the sketch bytes at positions sampled per path."""
        token_sql = (
            f"substring(sketch, pmod(xxhash64(path, branch), {SKETCH_BYTES}) + 1, 1)"
        )
        branches = members.withColumn(
            "branch", expr(f"explode(sequence(1, {self.fan_out}))")
        )
        return branches.selectExpr(
            "node", "sketch", f"xxhash64(path, branch, {token_sql}) AS path"
        )


def _shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    words = TokenizedTexts(texts.to_pylist())
    hashes, sets = words.hashes(), []
    shingles = ngram_hashes(hashes, n)
    for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        if end - start >= n:
            sets.append(sorted_distinct(shingles[start : end - n + 1]))
        elif end > start:
            sets.append(ngram_hashes(hashes[start:end], end - start))
        else:
            sets.append(
                np.frombuffer(
                    hashlib.sha256(texts[row].as_py().encode()).digest(), np.uint64, 1
                )
            )
    return sets


def _compute_sketches(batches: Batches, n: int, first_splits: int) -> Batches:
    """Compute the digest, MinHash sketch and initial bucket keys (`paths`) of each text's shingle set."""
    multipliers = (
        mix_hashes(np.arange(1, SKETCH_BYTES + first_splits + 1, dtype=np.uint64)) | 1
    )
    sketch_mults = multipliers[:SKETCH_BYTES, None].astype(np.uint32)
    path_mults = multipliers[SKETCH_BYTES:, None]
    for batch in slice_batches(batches, "text"):
        sets = _shingle_sets(batch["text"], n)
        minima = np.stack(
            [_min_hashes(shingles.astype(np.uint32), sketch_mults) for shingles in sets]
        )
        paths = np.stack([_min_hashes(shingles, path_mults) for shingles in sets]).view(
            np.int64
        )
        indices = np.arange(len(sets) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_bytes": np.diff(get_bytes_and_offsets(batch["text"])[1]),
                "node": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                "sketch": to_binary_array(
                    mix_hashes(minima.astype(np.uint64)).astype(np.uint8),
                    indices * SKETCH_BYTES,
                ),
                "paths": pa.ListArray.from_arrays(
                    indices * len(path_mults), paths.ravel()
                ),
            }
        )


def _brute_force_buckets(batches: Batches, least: int) -> Batches:
    """Compare all sketches within each bucket. Those with `least` or more matching bytes get the same `leader`."""
    for batch in slice_batches_by_group(batches, "path", "sketch"):
        sketches = get_bytes_and_offsets(batch["sketch"])[0].reshape(-1, SKETCH_BYTES)
        bucket_offsets = run_offsets(batch["path"].to_numpy())
        rows = np.arange(len(batch))
        bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
        pairs = []
        for gap in range(1, np.diff(bucket_offsets).max() + 1):
            rows = rows[rows + gap < bucket_ends[rows]]
            match_counts = np.bitwise_count(
                (sketches[rows] == sketches[rows + gap]).view(np.uint64)
            ).sum(axis=1)
            matched_rows = rows[match_counts >= least]
            pairs.append((matched_rows, matched_rows + gap))
        leaders = local_connected_components(len(batch), np.concatenate(pairs, axis=1))
        cliques = pa.record_batch(
            {"node": batch["node"], "leader": batch["node"].take(leaders)}
        )
        yield cliques.filter(np.bincount(leaders)[leaders] > 1)


def _verify_pairs(
    batch: pa.RecordBatch, tiles: list[Tile], n: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the pairs in each tile whose exact Jaccard similarity meets the threshold."""
    sets = _shingle_sets(batch["text"], n)
    matches = []
    sizes = np.array([len(shingles) for shingles in sets])
    for left, right in tiles:
        intersection = intersection_sizes(sets, (left, right))
        similarity = intersection / (sizes[left, None] + sizes[right] - intersection)
        a, b = np.nonzero(similarity >= threshold)
        matches.append((a + left.start, b + right.start, similarity[a, b]))
    return tuple(map(np.concatenate, zip(*matches)))


def _miss_probability(similarity: float, fan_out: int) -> float:
    """Return the probability that a pair shares no bucket at the maximum depth of a single run."""
    miss_prob = 0.0
    for _ in range(_MAX_DEPTH):
        miss_prob = (1 - similarity * (1 - miss_prob)) ** fan_out
    return miss_prob


def _min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
    return reduce(
        np.minimum,
        (
            (multipliers * shingles[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
            for i in starts
        ),
    )


def _mean_similarities(members: DataFrame) -> DataFrame:
    """Return each bucket's `leader` and the mean `similarity` of consecutive sketches in a random sample."""
    match_count_sql = f"""size(filter(sequence(1, {SKETCH_BYTES}),
        at -> substring(chain[i - 1].sketch, at, 1) = substring(chain[i].sketch, at, 1)))"""
    total_sql = f"aggregate(sequence(1, size(chain) - 1), 0, (total, i) -> total + {match_count_sql})"
    sample_sql = f"if(pmod(lot, size) < {_PROBED_SETS}, struct(lot, sketch), NULL)"
    mean_sql = (
        f"if(size(chain) < 2, 0, {total_sql} / {SKETCH_BYTES} / (size(chain) - 1))"
    )
    return (
        members.withColumn("lot", xxhash64("node", "path"))
        .groupBy("path")
        .agg(
            F.min("node").alias("leader"),
            expr(f"array_sort(collect_list({sample_sql})) AS chain"),
        )
        .selectExpr("path", "leader", f"{mean_sql} AS similarity")
    )
