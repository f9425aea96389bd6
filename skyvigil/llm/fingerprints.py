"""Fingerprints whose Hamming distance follows the edit distance of their texts, and a search with them.

The embedding is that of Chakraborty, Goldenberg and Koucký (2016). A walk writes down the character
that it stands on, and then a coin, shared by all texts and chosen by the step and the character, tells
it to stay or move on. Walks over two texts that an edit has put out of step drift until they fall into
step again. A fingerprint is evenly spaced samples of a few such walks over the whole text. As in Zhang
and Zhang's "EmbedJoin" (2017), bands of samples propose pairs, and the edit distance verifies them.

Many edits keep a walk over a whole text out of step for good. So the search also bands short walks that
start afresh at anchors, places chosen by the characters there. These depend on how dense the edits are,
and not on how many, so they serve texts of any length alike.
"""

import base64
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
)

from skyvigil.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    chained,
    sizes_to_offsets,
    parent_indices,
    gather_windows,
    mix_hashes,
    sorted_distinct,
    chunk_by_bytes,
)
from skyvigil.llm.edit_distance import (
    TOO_FAR,
    edit_bounds,
    edit_distances,
    char_ngram_hashes,
)
from skyvigil.llm.jobs import row_key, select_texts, workspace
from skyvigil.llm.tiles import (
    BLOCK_BYTES,
    Candidates,
    Tile,
    deduplicate_nodes,
    intersection_sizes,
)
from skyvigil.llm.words import code_points
from skyvigil.operators.joins import broadcast_row_limit, skew_join
from skyvigil.sources.scratch import materialize, materialize_with_count

WALKS, SAMPLES = 4, 64

# What a walk writes down once it has passed the end of its text.
_PAST_THE_END = 0

_STEPS_AT_ONCE = 128
_FEW_WALKERS = 32
_SHORTEST_LEAP, _LONGEST_LEAP = 32, 64
_WALKERS_AT_ONCE = 8192

# Texts are banded by length, in classes that are this many to a doubling.
_CLASSES_PER_OCTAVE = 4

# A segment is an anchor of so many characters, one 64-bit number, and a walk of so many steps after it.
_ANCHOR, _SEGMENT_STEPS = 8, 8
_NO_ANCHOR = np.iinfo(np.uint64).max

# An edit destroys at most this many substrings of this length, which gives a cheap bound on the distance.
_GRAM = 4

# A row for each band of each text outweighs the texts, so such rows are shuffled in this many turns.
_BAND_WAVES = 6

# Pairs that are verified together share the fixed cost of each step, so a batch has this many bytes of text.
_VERIFIED_AT_ONCE = 8 << 20


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: its length in characters, a colon, and its samples in Base64.

    Equal texts have equal fingerprints on every machine. A null text has that of the empty one.
    """

    @arrow_udf("string")
    def edit_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts), pa.string())

    return edit_fingerprint(make_valid_utf8(coalesce(text, lit(""))))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The share of samples in which two fingerprints agree, over the walks of the longer text.

    It is 1 for equal texts, empty ones too, and null if a fingerprint is. Unrelated texts of one length
    and language get about 0.07, which is how often two characters are equal by chance.
    """

    @arrow_udf("double")
    def fingerprint_likeness(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        known = np.array(
            [bool(a and b) for a, b in zip(firsts.to_pylist(), seconds.to_pylist())],
            bool,
        )
        shares = np.zeros(len(known))
        shares[known] = compute_similarities(
            firsts.filter(known).to_pylist(), seconds.filter(known).to_pylist()
        )
        return pa.array(shares, mask=~known)

    return fingerprint_likeness(first, second)


@dataclass(frozen=True)
class EditDistanceJoin:
    """A self-join that links texts whose edit distance is at most `max_share` of the longer one's length.

    Each walk gives `bands` bands of `band_samples` samples, and the anchored walks give `segment_bands`
    more, of `band_segments` segments. Texts that agree in a whole band are verified, so no link is false.
    Replaced words and passages are found almost surely at any length. Single characters changed every
    few words leave few segments whole, and such a pair can be missed.

    Null texts are empty, and copies of each other. Long texts count whole. Every row is a document, so a
    repeated row is a copy, and a null `doc_id` comes after all others.
    """

    max_share: float = 0.1
    bands: int = 6
    band_samples: int = 10
    # Verifying a pair costs far more than moving its texts, so a crowd is cut into small tiles.
    block_bytes: int = BLOCK_BYTES // 4
    segment_bands: int = 48
    band_segments: int = 3

    def __post_init__(self):
        if (
            not 0 <= self.max_share <= 0.15
            or not 1 <= self.band_samples <= SAMPLES // 2
        ):
            raise ValueError(
                f"max_share must be from 0 to 0.15, and band_samples from 1 to {SAMPLES // 2}"
            )
        if self.segment_bands < 1 or self.band_segments < 1:
            raise ValueError("segment_bands and band_segments must be positive")

    def classes(self, docs: DataFrame) -> DataFrame:
        """One row per row of `docs`: `doc_id`, `class_id` (the lowest id that links lead to) and `n_links`."""
        return self.keyed_classes(docs).drop("row_key")

    def keyed_classes(self, docs: DataFrame) -> DataFrame:
        """`classes`, and each row's `row_key`, which tells apart different texts under one id."""
        linked = replace(self._banding, counts_edits=False)
        # Just under half the share, because the text that a core is close to may be the longest of it.
        close = replace(linked, max_share=self.max_share * (1 - self.max_share) / 2)
        with workspace(docs.sparkSession) as scope:
            classes = self._candidates(docs).classes(linked.compare, close.compare)
            return scope.keep(
                classes.select("doc_id", "class_id", "n_links", "row_key")
            )

    def links(self, docs: DataFrame) -> DataFrame:
        """Each pair of different linked texts: `doc_a` and `doc_b`, their lowest ids, and `edits`."""
        with workspace(docs.sparkSession) as scope:
            links = self._candidates(docs).links(self._banding.compare, "edits")
            return scope.keep(links.withColumn("edits", expr("bigint(edits)")))

    @property
    def _banding(self) -> "_Banding":
        return _Banding(
            self.max_share,
            self.bands,
            self.band_samples,
            self.segment_bands,
            self.band_segments,
        )

    def _candidates(self, docs: DataFrame) -> Candidates:
        texts = select_texts(docs)
        schema = "doc_id bigint, row_key string, n_bytes bigint, node binary, bands array<bigint>, lengths array<int>"
        with workspace(docs.sparkSession) as scope:
            with workspace(docs.sparkSession) as banding:
                banded = materialize(
                    texts.withColumn("row_key", row_key()).mapInArrow(
                        self._banding.banded, schema
                    )
                )
                nodes = banding.keep(deduplicate_nodes(banded, "bands", "lengths"))
                rows = scope.keep(banded.drop("bands", "lengths"))
            sharing = _find_shared_bands(nodes)
            buckets = sharing.groupBy("band").agg(
                F.min("node").alias("leader"), F.count("*").alias("size")
            )
            leaders, count = materialize_with_count(
                buckets.filter("size > 1").drop("size")
            )
            met = materialize(skew_join(sharing, leaders, ["band"], right_rows=count))
            bands = met.groupBy("node").agg(collect_list("band").alias("bands"))
            return Candidates(
                texts,
                rows,
                scope.keep(nodes.drop("bands", "lengths").join(bands, "node", "left")),
                scope.keep(met.select("node", "leader").distinct()),
                self.block_bytes,
                _VERIFIED_AT_ONCE,
            )


def _find_shared_bands(nodes: DataFrame) -> DataFrame:
    """Each `node` with each `band` that another has too, once for each of its length classes."""
    members = nodes.selectExpr("node", "lengths", "explode(bands) AS band")
    # Nearly all bands belong to one text, so they are counted first, without their nodes.
    shared, count = materialize_with_count(
        members.groupBy("band").count().filter("count > 1").select("band")
    )
    waves = 1 if count <= max(broadcast_row_limit(shared), 0) else _BAND_WAVES
    # Texts without a length class in common are too far apart, whatever band they share.
    by_length = "explode(transform(array_distinct(lengths), class -> xxhash64(band, class))) AS band"

    def in_wave(wave: int) -> DataFrame:
        due = f"pmod(band, {waves}) = {wave}"
        found = skew_join(
            members.filter(due),
            shared.filter(due),
            ["band"],
            "left_semi",
            right_rows=count // waves,
        )
        return materialize(found.selectExpr("node", by_length))

    return reduce(DataFrame.union, map(in_wave, range(waves)))


@dataclass(frozen=True)
class _Banding:
    """What the tasks of an `EditJoin` do."""

    max_share: float
    bands: int
    band_samples: int
    segment_bands: int
    band_segments: int
    # Without it the links are the same, but their edits are only an upper bound.
    counts_edits: bool = True

    def banded(self, batches: Batches) -> Batches:
        """Each text as a digest, its band keys and its length classes."""
        for batch in batches:
            sizes, samples = embed(batch["text"])
            # A text also takes the bands of the longest text that it could be linked with.
            lengths = np.ceil(
                _CLASSES_PER_OCTAVE
                * np.log2(np.stack((sizes, sizes / (1 - self.max_share))) + 1)
            )
            own, longest = (self._bands(sizes, samples, classes) for classes in lengths)
            local = np.empty((len(sizes), self.segment_bands), np.int64)
            for rows in chunk_by_bytes(batch["text"]):
                local[rows] = self._segment_bands(batch["text"][rows])
            data, offsets = get_bytes_and_offsets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_bytes": np.diff(offsets),
                    "node": [
                        hashlib.sha256(data[low:high]).digest()[:16]
                        for low, high in pairwise(offsets.tolist())
                    ],
                    "bands": _distinct_lists(np.hstack((own, longest, local))),
                    "lengths": pa.array(
                        lengths.T.astype(int).tolist(), pa.list_(pa.int32())
                    ),
                }
            )

    def _bands(
        self, sizes: np.ndarray, samples: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Each text's band keys in the given length class. All texts of a class sample the same steps."""
        keys = np.empty((len(sizes), WALKS * self.bands), np.uint64)
        walks = np.arange(WALKS * self.bands) // self.bands
        for length_class in np.unique(classes):
            members = np.flatnonzero(classes == length_class)
            longest = 2 ** (length_class / _CLASSES_PER_OCTAVE)
            stride = _sampling_strides(longest)
            slots = min(int(2 * longest) // stride, SAMPLES)
            lots = mix_hashes(
                np.arange(1, len(walks) * slots + 1, dtype=np.uint64)
            ).reshape(-1, slots)
            key = mix_hashes(
                np.arange(len(walks), dtype=np.uint64)
                + np.uint64(int(length_class) << 32)
            )
            key = np.tile(key, (len(members), 1))
            for slot in lots.argsort(axis=1)[:, : self.band_samples].T:
                at = np.minimum(
                    slot * (stride // _sampling_strides(sizes[members, None])),
                    SAMPLES - 1,
                )
                key = chained(key, samples[members[:, None], walks, at])
            keys[members] = key
        return keys.view(np.int64)

    def _segment_bands(self, texts: pa.Array) -> np.ndarray:
        """Each text's band keys from segments. A band's segments lie apart, so a common line seldom fills one."""
        segments = _hash_segments(texts, self.segment_bands * self.band_segments)
        keys = mix_hashes(~np.arange(self.segment_bands, dtype=np.uint64))
        return reduce(
            chained,
            np.hsplit(segments, self.band_segments),
            np.tile(keys, (len(texts), 1)),
        ).view(np.int64)

    def compare(
        self, batch: pa.RecordBatch, tiles: list[Tile]
    ) -> tuple[np.ndarray, ...]:
        """Verify the pairs of each tile that share a band, unless lengths or substrings rule them out."""
        texts = batch["text"].to_pylist()
        bands = [keys.values.to_numpy() for keys in batch["bands"]]
        grams = [
            sorted_distinct(char_ngram_hashes(code_points(text), _GRAM))
            for text in texts
        ]
        sizes, gram_counts = (
            np.array([len(item) for item in items]) for items in (texts, grams)
        )
        proposed = []
        for left, right in tiles:
            limits = (
                np.maximum(sizes[left, None], sizes[right]) * self.max_share
            ).astype(np.int64)
            lost = np.maximum(
                gram_counts[left, None], gram_counts[right]
            ) - intersection_sizes(grams, (left, right))
            possible = (np.abs(sizes[left, None] - sizes[right]) <= limits) & (
                lost <= _GRAM * limits
            )
            a, b = np.nonzero(possible & (intersection_sizes(bands, (left, right)) > 0))
            proposed.append((a + left.start, b + right.start, limits[a, b]))
        a, b, limits = map(np.concatenate, zip(*proposed))
        edits = (edit_distances if self.counts_edits else edit_bounds)(
            texts, a, b, limits
        )
        return a[edits != TOO_FAR], b[edits != TOO_FAR], edits[edits != TOO_FAR]


def _distinct_lists(keys: np.ndarray) -> pa.Array:
    """For each row of `keys`, a list of its values, each once and ascending."""
    keys, new = np.sort(keys), np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(new.sum(axis=1)).astype(np.int32), keys[new]
    )


def compute_fingerprints(texts: pa.Array) -> list[str]:
    """`fingerprint` for texts inside a task."""
    return [
        f"{size}:{base64.b64encode(samples).decode()}"
        for size, samples in zip(*embed(texts))
    ]


def compute_similarity(first: str, second: str) -> float:
    """`likeness` for two fingerprints inside a task."""
    return compute_similarities([first], [second]).item()


def compute_similarities(firsts: Sequence[str], seconds: Sequence[str]) -> np.ndarray:
    """`likeness_of` for many pairs at once."""
    parts = [text.split(":") for text in (*firsts, *seconds)]
    strides = _sampling_strides(np.array([int(size) for size, _ in parts])).reshape(
        2, -1
    )
    samples = np.frombuffer(
        b"".join(base64.b64decode(text) for _, text in parts), np.uint8
    )
    samples = samples.reshape(2, len(firsts), WALKS, SAMPLES)
    finer = strides.argmin(axis=0)
    ratios = strides.max(axis=0) // strides.min(axis=0)
    shares = np.ones(len(firsts))
    for ratio in np.unique(ratios):
        pairs = np.flatnonzero(ratios == ratio)
        fine = samples[finer[pairs], pairs, :, ::ratio]
        coarse = samples[1 - finer[pairs], pairs]
        beside, beyond = np.split(coarse, [fine.shape[2]], axis=2)
        written = np.count_nonzero(fine | beside, axis=(1, 2)) + np.count_nonzero(
            beyond, axis=(1, 2)
        )
        agreed = np.count_nonzero(
            (fine == beside) & (fine != _PAST_THE_END), axis=(1, 2)
        )
        shares[pairs[written > 0]] = agreed[written > 0] / written[written > 0]
    return shares


def embed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The length of each text, and its `WALKS` by `SAMPLES` samples. All texts walk side by side."""
    symbols, sizes = _encode_symbols(texts)
    symbols = np.pad(symbols, (0, _LONGEST_LEAP))
    samples = np.full((len(sizes) * WALKS, SAMPLES), _PAST_THE_END, np.uint8)
    walkers = np.arange(len(samples))
    places = np.repeat(sizes_to_offsets(sizes + 1)[:-1], WALKS)
    strides = np.repeat(_sampling_strides(sizes), WALKS)
    start = 0
    while len(walkers):
        coins = _random_step_bits(start)
        leg = min(int(strides.min()), _STEPS_AT_ONCE)
        walks = walkers % WALKS
        for step in range(start, start + _STEPS_AT_ONCE, leg):
            due = np.flatnonzero(
                (step & (strides - 1) == 0) & (strides > step // SAMPLES)
            )
            samples[walkers[due], step // strides[due]] = symbols[places[due]]
            _advance(places, walks, symbols, coins[step - start :][:leg])
        start += _STEPS_AT_ONCE
        going = (symbols[places] != _PAST_THE_END) & (start < strides * SAMPLES)
        walkers = walkers[going]
        places = places[going]
        strides = strides[going]
    return sizes, samples.reshape(-1, WALKS, SAMPLES)


def _hash_segments(texts: pa.Array, count: int) -> np.ndarray:
    """A hash of each of `count` segments of each text: its anchor, and samples of the walk from there."""
    symbols, sizes = _encode_symbols(texts)
    ends = np.cumsum(sizes + 1) - 1
    grams = np.ndarray(
        len(symbols), "<u8", np.pad(symbols, (0, _ANCHOR)), strides=1
    ).copy()
    # Near its end, a text must not see the next one.
    for left in range(_ANCHOR):
        grams[ends[sizes >= left] - left] &= np.uint64((1 << 8 * left) - 1)
    lots = mix_hashes(~grams)
    anchors = _select_anchors(lots, sizes + 1, count)
    hashes = lots[anchors]
    places = np.minimum(anchors + _ANCHOR, ends[:, None])
    for step, coins in enumerate(_random_step_bits(0)[:_SEGMENT_STEPS]):
        places += coins.take(symbols.take(places)) & 1
        if step % 2:
            hashes = chained(hashes, symbols.take(places))
    return hashes


def _select_anchors(lots: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """Deal each text's places into `count` bins by their `lots`, and give the place of each bin's lowest.

    An empty bin borrows from the others, in an order of its own that is the same for all texts.
    """
    bins = ((lots & 0xFFFFFFFF) * count >> 32).view(np.int64) + parent_indices(
        sizes
    ) * count
    lowest = np.full((len(sizes), count), _NO_ANCHOR, np.uint64)
    np.minimum.at(
        lowest.reshape(-1),
        bins,
        lots >> 32 << 32 | np.arange(len(lots), dtype=np.uint64),
    )
    anchors, (rows, empty) = lowest.copy(), np.nonzero(lowest == _NO_ANCHOR)
    for lenders in (
        mix_hashes(np.arange(1, count * count + 1, dtype=np.uint64))
        .reshape(count, count)
        .argsort(axis=0)
    ):
        anchors[rows, empty] = lent = lowest[rows, lenders[empty]]
        rows = rows[lent == _NO_ANCHOR]
        empty = empty[lent == _NO_ANCHOR]
        if not len(rows):
            break
    return (anchors & 0xFFFFFFFF).view(np.int64)


def _advance(
    places: np.ndarray, walks: np.ndarray, symbols: np.ndarray, coins: np.ndarray
) -> None:
    """Take one step per row of `coins`. The last few walkers, on very long texts, go faster one by one."""
    if len(places) <= _FEW_WALKERS:
        text = symbols.data
        moves = [
            (coins >> walk & 1).view("V256").ravel().tolist() for walk in range(WALKS)
        ]
        for walker, (place, walk) in enumerate(zip(places.tolist(), walks.tolist())):
            ahead = bytes(text[place : place + len(coins)])
            at = 0
            for row in moves[walk]:
                at += row[ahead[at]]
            places[walker] = place + at
    elif len(coins) < _SHORTEST_LEAP:
        bits = walks.astype(np.uint8)
        for row in coins:
            places += row.take(symbols.take(places)) >> bits & 1
    else:
        for step in range(0, len(coins), _LONGEST_LEAP):
            _advance_bit_parallel(places, walks, symbols, coins[step:][:_LONGEST_LEAP])


def _advance_bit_parallel(
    places: np.ndarray, walks: np.ndarray, symbols: np.ndarray, coins: np.ndarray
) -> None:
    """`_advance` by as many steps as an integer has bits, a character at a time.

    Each symbol has a bit for each step at which a walk moves on from it. A character is passed at the
    first such step that is still `left`, and the steps after that one are left for the next.
    """
    tosses = (
        np.ascontiguousarray(coins.T)
        & 1 << np.arange(WALKS, dtype=np.uint8)[:, None, None]
    )
    moves = np.packbits(tosses, bitorder="little").view(f"<u{len(coins) // 8}")
    # Few walkers move on at more than five steps in eight. They look again, at the rest.
    looks = len(coins) * 5 // 8, len(coins) * 3 // 8
    for start in range(0, len(places), _WALKERS_AT_ONCE):
        going = np.arange(start, min(start + _WALKERS_AT_ONCE, len(places)))
        left = ~np.zeros(len(going), moves.dtype)
        for look in looks:
            entries = np.add(
                gather_windows(symbols, places[going], look).T,
                256 * walks[going],
                order="C",
            )
            passed = moves.take(entries, mode="clip")
            for steps in passed:
                steps &= left
                np.negative(steps, left)
                left ^= steps
            places[going] += (
                passed.astype(bool).view(np.uint8).sum(axis=0, dtype=np.uint8)
            )
            going, left = going[left != 0], left[left != 0]
            if not len(going):
                break


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each character of each text and one for its end, and the texts' lengths."""
    symbols, sizes = bytearray(), []
    for text in (
        text for rows in chunk_by_bytes(texts) for text in texts[rows].to_pylist()
    ):
        if text.isascii():
            symbols += text.encode()
        else:
            points = code_points(text)
            symbols += (points - points // 255 * 255).astype(np.uint8).data
        symbols.append(0)
        sizes.append(len(text))
    symbols = np.frombuffer(symbols, np.uint8)
    sizes = np.array(sizes, np.int64)
    symbols += 1
    symbols[np.cumsum(sizes + 1) - 1] = _PAST_THE_END
    return symbols, sizes


def _sampling_strides(sizes: np.ndarray) -> np.ndarray:
    """The steps between samples: a power of two, so that texts of different lengths have steps in common.

    A walk takes two steps per character on average. The samples also cover an unusually slow one.
    """
    steps = 2 * sizes + 6 * np.sqrt(sizes)
    return 1 << np.ceil(np.log2(np.maximum(steps / SAMPLES, 1))).astype(np.int64)


def _random_step_bits(start: int) -> np.ndarray:
    """For the steps from `start` on and each symbol, a random byte whose bits tell the walks to move on."""
    counters = np.arange(
        32 * start + 1, 32 * (start + _STEPS_AT_ONCE) + 1, dtype=np.uint64
    )
    coins = (
        mix_hashes(counters).astype("<u8").view(np.uint8).reshape(_STEPS_AT_ONCE, 256)
    )
    coins[:, _PAST_THE_END] = 0
    return coins
