"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

A shard is a sequence of strings, each terminated by `SEPARATOR` except the last, which ends with `END`.
Its rows are its suffixes in sorted order, and its BWT is the symbol preceding each row. Every
function here operates on concatenated shards, with `offsets` marking where each shard starts.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Longest common
prefixes (LCP) follow Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017).
"""

import numpy as np

from skyvigil.llm.batches import parent_indices, run_offsets

END, SEPARATOR = 0, 1

# Offset added to a byte to get its symbol. UTF-8 never uses the highest values, so the result fits in a byte.
FIRST_BYTE = 2

_INITIAL_SORT_DEPTH = 5


def transform(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of each shard by sorting its suffixes with prefix doubling."""
    count = len(symbols)
    padded = np.concatenate((symbols, np.zeros(_INITIAL_SORT_DEPTH, np.uint8)))
    keys = parent_indices(np.diff(offsets))
    for shift in range(_INITIAL_SORT_DEPTH):
        keys = keys << 8 | padded[shift : shift + count]

    suffixes = np.arange(count)
    ranks = np.empty(count, np.int64)
    tied_rows = np.arange(count)
    depth = _INITIAL_SORT_DEPTH
    while len(tied_rows):
        order = keys.argsort()
        suffixes[tied_rows] = sorted_suffixes = suffixes[tied_rows[order]]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[sorted_suffixes] = np.repeat(tied_rows[group_offsets[:-1]], group_sizes)
        tied_rows = tied_rows[np.repeat(group_sizes > 1, group_sizes)]
        # Each shard has exactly one END, so suffixes that are still tied have more than `depth` symbols.
        keys = ranks[suffixes[tied_rows]] << 32 | ranks[suffixes[tied_rows] + depth]
        depth *= 2
    # A shard's first symbol is preceded by the previous shard's END, which is equivalent to its own.
    return symbols[suffixes - 1]


def lf_mapping(bwts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each row to the row in the same shard whose suffix starts one symbol earlier."""
    symbol_order = bwts.argsort(kind="stable")
    shard_ids = parent_indices(np.diff(offsets)).astype(
        np.min_scalar_type(len(offsets))
    )
    lf_map = np.empty(len(bwts), np.int64)
    lf_map[symbol_order[shard_ids[symbol_order].argsort(kind="stable")]] = np.arange(
        len(bwts)
    )
    return lf_map


def merge(
    bwts: np.ndarray, lf_map: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of all shards by their first `depth` symbols, without reading the original text.

    Returns the rows in merged order, and the LCP length in bytes of each row with its predecessor,
    capped at `depth`. Each pass stable-sorts the current interleave by each row's preceding symbol,
    extending the sorted prefix by one symbol. Rows that are still tied form a block, and the pass that
    splits two adjacent rows determines their LCP.
    """
    count = len(bwts)
    packed_lf_symbols = lf_map << 8 | bwts
    interleave = np.arange(count)
    block_ids = np.zeros(count, np.int32)
    lcp = np.zeros(count, np.min_scalar_type(depth))
    # The first pass splits rows by their first symbol. Terminators never match, even each other.
    first_symbols = np.sort(bwts, kind="stable")
    is_boundary = first_symbols < FIRST_BYTE
    is_boundary[run_offsets(first_symbols)[:-1]] = True
    for _ in range(depth):
        entries = packed_lf_symbols.take(interleave, mode="wrap")
        order = entries.astype(np.uint8).argsort(kind="stable")
        interleave = entries.take(order, mode="wrap")
        interleave >>= 8
        source_blocks = block_ids.take(order, mode="wrap")
        is_boundary[1:] |= source_blocks[1:] != source_blocks[:-1]
        if is_boundary.all():
            break
        lcp += ~is_boundary
        np.cumsum(is_boundary, out=block_ids)
    return interleave, lcp


def recover_suffix_array(
    bwts: np.ndarray, lf_map: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start position of each row's suffix within the concatenated shards."""
    is_shard_start = bwts == END
    pointers = np.where(is_shard_start, np.arange(len(lf_map)), lf_map)
    distance = (~is_shard_start).astype(np.int32)
    shard_sizes = np.diff(offsets)
    for _ in range(int(shard_sizes.max()).bit_length()):
        distance += distance.take(pointers)
        pointers = pointers.take(pointers)
    return np.repeat(offsets[:-1], shard_sizes) + distance
