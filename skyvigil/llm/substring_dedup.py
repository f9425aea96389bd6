"""Deduplicate substrings across documents by merging Burrows-Wheeler transforms (BWTs).

A window is `min_bytes` consecutive bytes of one text. Merging the BWTs of a whole corpus would take
one shuffle per byte of a window. Instead, the corpus is partitioned so that identical windows are
co-located, and each partition is merged within a single task.

1. Compute each window's anchor (minimizer): the minimum hash of its shorter substrings. Identical
   windows have the same anchor, and adjacent windows usually do too, so few anchors are shuffled.
   Each repeated anchor gets a partition key, `home`, derived from the address of its first occurrence.
   A window whose anchor has no `home` cannot be a duplicate.
2. In each block, group the spans of windows that share a `home` into a shard and compute its BWT.
3. Shuffle the shards by `home` and merge them without re-sorting suffixes. BWT rows that share a full
   window form an interval, in which all rows except those with the lowest `doc_id` are duplicates.
4. Salt any `home` too large for one task and merge its parts separately. Their unresolved windows go
   through all steps again with full windows as anchors, shrinking the data at least fivefold per round.

Hashes only determine partitioning. Byte equality is established by the merge alone.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, expr, lit

from skyvigil.llm import bwt
from skyvigil.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    chained,
    sizes_to_offsets,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    run_offsets,
    mix_hashes,
    slice_batches,
    slice_batches_by_group,
)
from skyvigil.llm.jobs import (
    WIDE_ROW_OPTIONS,
    estimate_task_count,
    select_texts,
    workspace,
)
from skyvigil.operators.joins import skew_join
from skyvigil.sources.scratch import materialize, materialize_with_count

# Location of a piece or span: its text and byte range. `text_key` distinguishes rows that share an id.
_PLACE = "doc_id bigint, text_key int, start bigint, size bigint"
_PLACES = "array<struct<doc_id: bigint, text_key: int, start: bigint, size: bigint>>"

# An anchor is packed into one integer: its hash in the high bits, its offset in the block in the low bits.
_OFFSET_BITS = 22
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1

# A block id is the partition id followed by a per-partition block counter of this many bits.
_BLOCK_BITS = 18

_NO_HOME = -1


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 50, task_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs in a document with a lower `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` with `start` and `end`
    as UTF-8 byte offsets, and the remaining bytes in `kept`. A span may split a multi-byte character.
    Matches are computed on the original input and never cross document boundaries. Repeats within the
    first document containing a substring are retained. `task_bytes` sets roughly how much data a task
    processes at a time and does not affect the result.

    Nothing is removed from null, empty or short texts. Long texts are processed in overlapping pieces.
    Rows with the same id are not deduplicated against each other. Rows with a null id are returned
    but excluded from matching.
    """
    if not 1 <= min_bytes <= task_bytes // 32 or task_bytes > 1 << (_OFFSET_BITS - 1):
        raise ValueError(
            "task_bytes must be at most 2 MiB, and at least 32 times a positive min_bytes"
        )
    texts = select_texts(docs).selectExpr(
        "doc_id", "hash(text) AS text_key", "binary(text) AS data"
    )
    search = _Search(
        min_bytes, anchor_bytes=-(-2 * min_bytes // 3), task_bytes=task_bytes
    )
    pieces = texts.filter("doc_id IS NOT NULL").withColumn(
        "start", lit(0).cast("bigint")
    )

    with workspace(docs.sparkSession) as scope:
        duplicate_dfs = []
        while True:
            classified_spans, was_split = _judge(pieces, search)
            duplicate_dfs.append(classified_spans.filter("repeated"))
            if not was_split:
                break
            pieces, search = classified_spans.filter("NOT repeated"), replace(
                search, anchor_bytes=min_bytes
            )
        duplicate_spans = scope.keep(
            reduce(DataFrame.union, duplicate_dfs)
            .groupBy("doc_id", "text_key")
            .agg(expr("array_sort(collect_set(struct(start, size))) AS covered"))
        )
    return (
        texts.join(duplicate_spans, ["doc_id", "text_key"], "left")
        .selectExpr("doc_id", "data", "ifnull(covered, array()) AS covered")
        .mapInArrow(
            _remove_covered_spans,
            "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
        )
    )


def _judge(pieces: DataFrame, search: "_Search") -> tuple[DataFrame, bool]:
    """Return the duplicate (`repeated`) and unresolved spans of `pieces`, and whether another round is needed."""
    blocks = pieces.select("doc_id", "text_key", "start", "data").mapInArrow(
        search.blocks, f"block bigint, pieces {_PLACES}, packed binary"
    )
    blocks = materialize(blocks, {**WIDE_ROW_OPTIONS, "compression": "none"})
    num_tasks = estimate_task_count(blocks, 16 * search.task_bytes)
    homes = (
        blocks.mapInArrow(
            lambda batches: search.anchors(batches, 4 * num_tasks),
            "bucket bigint, block bigint, anchors binary",
        )
        .repartition(num_tasks, "bucket")
        .sortWithinPartitions("bucket", "block")
        .mapInArrow(search.homes, "block bigint, homes binary")
        .groupBy("block")
        .agg(collect_list("homes").alias("homes"))
    )
    shards = materialize(
        blocks.join(homes, "block", "left").mapInArrow(
            search.shards,
            f"home bigint, size bigint, stretches {_PLACES}, transform binary",
        )
    )
    part_counts = shards.groupBy("home").agg(
        ceil(F.sum("size") / search.task_bytes).alias("parts")
    )
    skewed_keys, num_skewed_keys = materialize_with_count(
        part_counts.filter("parts > 1")
    )
    classified_spans = (
        skew_join(shards, skewed_keys, ["home"], "left", right_rows=num_skewed_keys)
        .selectExpr(
            "xxhash64(home, pmod(xxhash64(stretches), parts)) AS part",
            "parts IS NOT NULL AS split",
            "stretches",
            "transform",
        )
        .repartition(estimate_task_count(shards, 4 * search.task_bytes), "part")
        .sortWithinPartitions("part")
        .mapInArrow(search.verdicts, f"{_PLACE}, repeated boolean, data binary")
    )
    # Deduplicate, or identical input rows would hash to the same partition in every round.
    return materialize(classified_spans).distinct(), num_skewed_keys > 0


@dataclass(frozen=True)
class _Search:
    """The `mapInArrow` stages for one round of the duplicate window search."""

    min_bytes: int
    anchor_bytes: int
    task_bytes: int

    def blocks(self, batches: Batches) -> Batches:
        """Split long texts so each window is in exactly one piece, and pack the pieces into compressed blocks."""
        windows_per_piece = self.task_bytes // 32
        block_id = TaskContext.get().partitionId() << _BLOCK_BITS
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["data"])
            window_counts = np.maximum(np.diff(offsets) - self.min_bytes + 1, 0)
            piece_counts = -(-window_counts // windows_per_piece)
            rows = parent_indices(piece_counts)
            piece_offsets = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts)
                * windows_per_piece
            )
            sizes = (
                np.minimum(window_counts[rows] - piece_offsets, windows_per_piece)
                + self.min_bytes
                - 1
            )
            locations = _offset_locations(
                batch.select(["doc_id", "text_key", "start"]),
                rows,
                piece_offsets,
                sizes,
            )
            for chunk in chunk_by_size(sizes, self.task_bytes):
                starts = offsets[rows[chunk]] + piece_offsets[chunk]
                block_data = b"".join(
                    data[start : start + size]
                    for start, size in zip(starts, sizes[chunk])
                )
                pieces = to_list_array(
                    [0, len(starts)],
                    **{name: column[chunk] for name, column in locations.items()},
                )
                compressed = pa.compress(block_data, "zstd", asbytes=True)
                yield pa.record_batch(
                    {"block": [block_id], "pieces": pieces, "packed": [compressed]}
                )
                block_id += 1

    def anchors(self, batches: Batches, num_buckets: int) -> Batches:
        """Yield the first occurrence of each anchor in each block, bucketed by hash."""
        for row in _iter_single_rows(batches):
            runs = _AnchorRuns(row, self)
            first_runs = runs.by_anchor[runs.anchor_offsets[:-1]]
            bucket_ids = (runs.hashes[first_runs] % np.uint64(num_buckets)).astype(
                np.min_scalar_type(num_buckets)
            )
            order = bucket_ids.argsort(kind="stable")
            offsets = run_offsets(bucket_ids[order])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
                    "block": np.full(len(offsets) - 1, runs.block),
                    "anchors": to_binary_array(
                        runs.anchors[first_runs[order]], offsets
                    ),
                }
            )

    def homes(self, batches: Batches) -> Batches:
        """Yield (offset, first-occurrence address) pairs for anchors that appear in multiple blocks.

        Only first occurrences are retained between slices, so memory does not grow with anchor frequency.
        """
        current_bucket = None
        hashes = None
        addresses = None
        for batch in slice_batches(batches, "anchors", 8 * self.task_bytes):
            bucket_ids = batch["bucket"].to_numpy()
            bounds = run_offsets(bucket_ids)
            for start, end in zip(bounds[:-1], bounds[1:]):
                if bucket_ids[start] != current_bucket:
                    current_bucket = bucket_ids[start]
                    hashes = np.empty(0, np.int64)
                    addresses = np.empty(0, np.int64)
                data, offsets = get_bytes_and_offsets(batch["anchors"][start:end])
                anchors = data.view(np.int64)
                block_ids = np.repeat(
                    batch["block"].to_numpy()[start:end], np.diff(offsets) // 8
                )
                hashes = np.concatenate((hashes, anchors >> _OFFSET_BITS))
                addresses = np.concatenate(
                    (addresses, block_ids << _OFFSET_BITS | anchors & _OFFSET_MASK)
                )
                order = hashes.argsort()
                hashes = hashes[order]
                addresses = addresses[order]
                hash_offsets = run_offsets(hashes)
                counts = np.diff(hash_offsets)
                first_addresses = np.minimum.reduceat(addresses, hash_offsets[:-1])
                is_shared = counts > 1
                if is_shared.any():
                    occurrences = addresses[
                        concat_ranges(hash_offsets[:-1][is_shared], counts[is_shared])
                    ]
                    yield _group_by_block(
                        occurrences,
                        np.repeat(first_addresses[is_shared], counts[is_shared]),
                    )
                hashes = hashes[hash_offsets[:-1]]
                addresses = first_addresses

    def shards(self, batches: Batches) -> Batches:
        """Group each block's spans into one shard per `home` key and compute each shard's BWT."""
        # Limit the windows per key so that one copy of each, with its terminator, fills a tenth of a task.
        addresses_per_home = max(self.task_bytes // (10 * (self.min_bytes + 1)), 1)
        for row in _iter_single_rows(batches):
            runs = _AnchorRuns(row, self)
            homes = (
                runs.first_occurrences(b"".join(row["homes"][0].as_py() or []))
                // addresses_per_home
            )
            span_bounds = run_offsets(homes, runs.pieces)
            first_runs = span_bounds[:-1]
            last_runs = span_bounds[1:] - 1
            candidates = np.flatnonzero(homes[first_runs] != _NO_HOME)
            candidates = candidates[
                homes[first_runs[candidates]].argsort(kind="stable")
            ]
            first_runs = first_runs[candidates]
            last_runs = last_runs[candidates]
            sizes = runs.ends[last_runs] - runs.starts[first_runs] + self.min_bytes - 1
            for chunk in chunk_by_size(sizes + 1, self.task_bytes // 16):
                yield runs.transformed(
                    first_runs[chunk], sizes[chunk], homes[first_runs[chunk]]
                )

    def verdicts(self, batches: Batches) -> Batches:
        """Merge each part's shards and yield the duplicate and unresolved spans.

        Small parts are merged together, which is safe because every match is an exact byte match.
        """
        for batch in slice_batches_by_group(
            batches, "part", "transform", self.task_bytes // 32
        ):
            transforms, offsets = get_bytes_and_offsets(batch["transform"])
            spans = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
            sizes = spans["size"].to_numpy()
            span_indices = parent_indices(sizes + 1)
            span_offsets = sizes_to_offsets(sizes + 1)

            lf_map = bwt.lf_mapping(transforms, offsets)
            interleave, lcp = bwt.merge(transforms, lf_map, self.min_bytes)
            suffix_array = bwt.recover_suffix_array(transforms, lf_map, offsets)
            doc_ids = spans["doc_id"].to_numpy()[span_indices[suffix_array[interleave]]]
            interval_starts = np.flatnonzero(lcp < self.min_bytes)
            min_doc_ids = np.repeat(
                np.minimum.reduceat(doc_ids, interval_starts),
                np.diff(interval_starts, append=len(lcp)),
            )
            duplicate_mask = np.zeros(len(transforms), bool)
            duplicate_mask[suffix_array[interleave[doc_ids > min_doc_ids]]] = True

            is_split = (
                batch["split"]
                .take(batch["stretches"].value_parent_indices())
                .to_numpy(False)
            )
            unresolved_mask = np.zeros(len(transforms), bool)
            unresolved_mask[
                concat_ranges(
                    span_offsets[:-1][is_split], sizes[is_split] - self.min_bytes + 1
                )
            ] = True
            data = np.empty_like(transforms)
            data[suffix_array[lf_map]] = transforms - np.uint8(bwt.FIRST_BYTE)

            for window_mask, is_duplicate in (
                (duplicate_mask, True),
                (unresolved_mask & ~duplicate_mask, False),
            ):
                starts, ends = (
                    np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
                )
                rows = span_indices[starts]
                output_sizes = ends - starts + self.min_bytes - 1
                payload_sizes = (
                    np.zeros_like(output_sizes) if is_duplicate else output_sizes
                )
                yield pa.record_batch(
                    {
                        **_offset_locations(
                            spans, rows, starts - span_offsets[rows], output_sizes
                        ),
                        "repeated": np.full(len(rows), is_duplicate),
                        "data": to_binary_array(
                            data[concat_ranges(starts, payload_sizes)],
                            sizes_to_offsets(payload_sizes),
                        ),
                    }
                )


class _AnchorRuns:
    """Runs of consecutive windows sharing an anchor in a block, with their `starts`, `ends` and `pieces`."""

    def __init__(self, row: pa.RecordBatch, search: _Search):
        self.block = row["block"][0].as_py()
        self._places = pa.RecordBatch.from_struct_array(row["pieces"].flatten())
        self._offsets = sizes_to_offsets(self._places["size"].to_numpy())
        compressed = row["packed"][0].as_buffer()
        self._data = np.frombuffer(
            pa.decompress(compressed, self._offsets[-1], "zstd"), np.uint8
        )

        substring_hashes = _substring_hashes(self._data, search.anchor_bytes)
        hashes_per_window = search.min_bytes - search.anchor_bytes + 1
        minimizers = _widen_windows(
            substring_hashes.view(np.int64), 1, hashes_per_window, np.minimum
        )
        window_ends = self._offsets[1:] - search.min_bytes + 1
        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[self._offsets[:-1]] = is_boundary[window_ends] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = np.searchsorted(self._offsets, bounds[:-1], "right") - 1
        within_piece = bounds[:-1] < window_ends[pieces]
        self.starts = bounds[:-1][within_piece]
        self.ends = bounds[1:][within_piece]
        self.pieces = pieces[within_piece]

        self.hashes = mix_hashes(minimizers[self.starts].view(np.uint64))
        self.anchors = self.hashes.view(np.int64) & ~_OFFSET_MASK | self.starts
        self.by_anchor = self.hashes.argsort(kind="stable")
        self.anchor_offsets = run_offsets(self.hashes[self.by_anchor])

    def first_occurrences(self, packed_pairs: bytes) -> np.ndarray:
        """Return the first-occurrence address of each run's anchor, or `_NO_HOME` if no other piece has it."""
        first_runs = self.by_anchor[self.anchor_offsets[:-1]]
        last_runs = self.by_anchor[self.anchor_offsets[1:] - 1]
        address_by_offset = np.full(len(self._data), _NO_HOME)
        local_offsets = self.starts[
            first_runs[self.pieces[first_runs] != self.pieces[last_runs]]
        ]
        address_by_offset[local_offsets] = self.block << _OFFSET_BITS | local_offsets
        offsets, addresses = np.frombuffer(packed_pairs, np.int64).reshape(-1, 2).T
        address_by_offset[offsets] = addresses
        address_by_run = np.empty(len(self.starts), np.int64)
        address_by_run[self.by_anchor] = np.repeat(
            address_by_offset[self.starts[first_runs]], np.diff(self.anchor_offsets)
        )
        return address_by_run

    def transformed(
        self, first_runs: np.ndarray, sizes: np.ndarray, homes: np.ndarray
    ) -> pa.RecordBatch:
        """Build BWT shards from the spans starting at `first_runs`, which must be sorted by `home` key."""
        starts = self.starts[first_runs]
        pieces = self.pieces[first_runs]
        shard_bounds = run_offsets(homes)
        offsets = sizes_to_offsets(sizes + 1)
        symbols = self._data.take(
            concat_ranges(starts, sizes + 1), mode="clip"
        ) + np.uint8(bwt.FIRST_BYTE)
        symbols[offsets[1:] - 1] = bwt.SEPARATOR
        symbols[offsets[shard_bounds[1:]] - 1] = bwt.END
        return pa.record_batch(
            {
                "home": homes[shard_bounds[:-1]],
                "size": np.diff(offsets[shard_bounds]),
                "stretches": to_list_array(
                    shard_bounds,
                    **_offset_locations(
                        self._places, pieces, starts - self._offsets[pieces], sizes
                    ),
                ),
                "transform": to_binary_array(
                    bwt.transform(symbols, offsets[shard_bounds]), offsets[shard_bounds]
                ),
            }
        )


def _iter_single_rows(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _offset_locations(
    locations: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> dict:
    """Return location columns for ranges starting `offsets` bytes into the given `rows` of `locations`."""
    doc_id, text_key, start = (
        locations[name].to_numpy()[rows] for name in ("doc_id", "text_key", "start")
    )
    return {
        "doc_id": doc_id,
        "text_key": text_key,
        "start": start + offsets,
        "size": sizes,
    }


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size`-byte substring starting at each position."""
    word_bytes = min(size, 8)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray(len(data) - word_bytes + 1, "<u8", padded, strides=(1,))
    return _widen_windows(
        words & np.uint64((1 << 8 * word_bytes) - 1), word_bytes, size, chained
    ) * np.uint64(0xD6E8FEB86659FD93)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values


def _group_by_block(addresses: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
    order = addresses.argsort()
    block_ids = addresses[order] >> _OFFSET_BITS
    offsets = run_offsets(block_ids)
    pairs = np.column_stack((addresses[order] & _OFFSET_MASK, firsts[order]))
    return pa.record_batch(
        {
            "block": block_ids[offsets[:-1]],
            "homes": to_binary_array(pairs.ravel(), 2 * offsets),
        }
    )


def _remove_covered_spans(batches: Batches) -> Batches:
    """Merge each text's overlapping `covered` ranges into maximal spans and remove them from the text."""
    for batch in slice_batches(batches, "data"):
        data, offsets = get_bytes_and_offsets(batch["data"])
        covered = batch["covered"].flatten()
        rows = parent_indices(batch["covered"].value_lengths().to_numpy())
        # Leave a one-byte gap between texts so that spans never merge across rows.
        base_offsets = offsets[rows] + rows
        starts = base_offsets + covered.field("start").to_numpy()
        max_ends = np.maximum.accumulate(starts + covered.field("size").to_numpy())
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = starts[1:] > max_ends[:-1]
        first = np.flatnonzero(is_boundary[:-1])
        last = np.flatnonzero(is_boundary[1:])
        rows = rows[first]
        starts = starts[first] - base_offsets[first]
        ends = max_ends[last] - base_offsets[first]

        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(offsets[rows] + starts, ends - starts)] = False
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(span_offsets, start=starts, end=ends),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
