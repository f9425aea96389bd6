"""Vectorized exact edit distances for batches of text pairs, bounded by a per-pair limit.

Uses the diagonal transition algorithm of Ukkonen (1985), which tracks the furthest reachable position on
each diagonal of the distance matrix for each edit count. Its cost is quadratic in the distance rather than
proportional to the product of the lengths. For larger distances, the bit-parallel algorithm of Myers (1999)
computes the band of the matrix allowed by the limit, 64 cells at a time. The band narrows as edits
accumulate, and a pair is pruned as soon as it exceeds its limit.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from math import ceil

import numpy as np

from skyvigil.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    gather_windows,
)
from skyvigil.llm.words import code_points

TOO_FAR = -1

_DIAGONALS_AT_ONCE = 1 << 17
_LONGEST_LOOK = 256

_WORDS_AT_ONCE = 1 << 13
_MASKS_AT_ONCE = 1 << 22
# Number of columns the bit vectors advance before their bands are recomputed.
_LEG = 32
# Initial stripe state: positive and negative deltas for its column, its top edge and its bottom edge.
_UNTOUCHED = np.array([2**64 - 1, 0, 0, 0, 0, 0], np.uint64)[:, None]

# Number of matching characters needed to resynchronize two texts after a mismatch. The resync point is
# searched for with each of the window sizes below, in order.
_IN_STEP = 7
_SEARCHES = (12, 32, 128, 512)
_SHORT_GAP = 32
_CELLS_AT_ONCE = 1 << 21


def edit_distances(
    texts: Sequence[str], a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the character-level Levenshtein distance of `texts[a]` and `texts[b]`, or `TOO_FAR` if over the limit."""
    texts, a, b = _select_paired_texts(texts, a, b)
    lengths = np.array([len(text) for text in texts], np.int64)
    distances = np.full(len(a), TOO_FAR)
    length_diffs = np.abs(lengths[a] - lengths[b])
    # Resolve close pairs by diagonal transition, but only while it is much cheaper than a full pass over the text.
    diagonal_limits = np.minimum(limits, np.sqrt(lengths[a]).astype(np.int64) // 4)
    pairs = np.flatnonzero(length_diffs <= diagonal_limits)
    distances[pairs] = _diagonal_transition_distances(
        texts, a[pairs], b[pairs], diagonal_limits[pairs]
    )
    pairs = np.flatnonzero(
        (distances == TOO_FAR) & (diagonal_limits < limits) & (length_diffs <= limits)
    )
    for chunk in (
        pairs[chunk] for chunk in chunk_by_size(limits[pairs] // 64 + 2, _WORDS_AT_ONCE)
    ):
        distances[chunk] = _bit_parallel_distances(
            texts, a[chunk], b[chunk], limits[chunk]
        )
    return distances


def edit_bounds(
    texts: Sequence[str], a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return an upper bound between each pair's distance and its limit, or `TOO_FAR` where `edit_distances` would.

    Any alignment within the limit proves a match, and a greedy alignment takes one iteration per edited span.
    The exact distance is computed only for pairs whose greedy bound exceeds the limit.
    """
    texts, a, b = _select_paired_texts(texts, a, b)
    bounds = _greedy_upper_bounds(texts, a, b, limits)
    unresolved = bounds > limits
    bounds[unresolved] = edit_distances(
        texts, a[unresolved], b[unresolved], limits[unresolved]
    )
    return bounds


def char_ngram_hashes(points: np.ndarray, n: int) -> np.ndarray:
    """Return a 32-bit hash of each character n-gram."""
    hashes = points[: max(len(points) - n + 1, 0)].copy()
    for shift in range(1, n):
        hashes *= np.uint32(0x9E3779B1)
        hashes += points[shift : shift + len(hashes)]
    return hashes


def _select_paired_texts(
    texts: Sequence[str], a: np.ndarray, b: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return only the texts referenced by a pair, with the pair indices remapped to that subset."""
    used_indices, (remapped_a, remapped_b) = np.unique(
        np.stack((a, b)), return_inverse=True
    )
    return [texts[index] for index in used_indices], remapped_a, remapped_b


def _greedy_upper_bounds(
    texts: Sequence[str], a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Run `_greedy_alignment_costs` in chunks over any number of text pairs."""
    bounds = np.empty(len(a), np.int64)
    points = code_points("".join(texts) + " " * (_SEARCHES[-1] + _LONGEST_LOOK))
    ngrams = char_ngram_hashes(points, _IN_STEP)
    offsets = sizes_to_offsets([len(text) for text in texts])
    for chunk in chunk_by_size(limits + 1, _CELLS_AT_ONCE):
        pairs = np.stack((a[chunk], b[chunk]))
        bounds[chunk] = _greedy_alignment_costs(
            points, ngrams, offsets[pairs], offsets[pairs + 1], limits[chunk]
        )
    return bounds


def _greedy_alignment_costs(
    points: np.ndarray,
    ngrams: np.ndarray,
    positions: np.ndarray,
    ends: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return a greedy alignment cost, or a value over the limit, for each pair (column) in `positions` and `ends`."""
    costs = np.zeros(len(limits), np.int64)
    pairs = np.arange(len(limits))
    gaps = []
    # Each gap is initially scored as a full replacement. Aligning it exactly rarely saves a third of that cost.
    cutoffs = limits + limits // 2
    while len(pairs):
        positions = positions + _common_prefixes(
            points, *positions, (ends[:, pairs] - positions).min(axis=0)
        )
        remaining = ends[:, pairs] - positions
        skips, todo = remaining.copy(), np.flatnonzero(remaining.min(axis=0) > 0)
        for width in _SEARCHES:
            for chunk in (
                todo[chunk]
                for chunk in chunk_by_size(
                    np.full(len(todo), 4 * width), _DIAGONALS_AT_ONCE
                )
            ):
                skips[:, chunk] = np.minimum(
                    _resync_offsets(ngrams, positions[:, chunk], width),
                    remaining[:, chunk],
                )
            todo = todo[
                (skips[:, todo].max(axis=0) == width)
                & ((cutoffs - costs)[pairs[todo]] >= width)
            ]
            if not len(todo):
                break
        costs[pairs] += skips.max(axis=0)
        gaps.append(np.vstack((pairs, positions, skips)))
        active = (skips < remaining).any(axis=0) & (costs[pairs] <= cutoffs[pairs])
        pairs = pairs[active]
        positions = (positions + skips)[:, active]

    gaps = np.hstack(gaps)
    gaps = gaps[
        :,
        ((limits < costs) & (costs <= cutoffs))[gaps[0]]
        & (gaps[3:].max(axis=0) <= _SHORT_GAP),
    ]
    # Sort by size, because every gap in a chunk takes as long to align as the largest one.
    gaps = gaps[:, gaps[3:].max(axis=0).argsort()]
    for chunk in chunk_by_size(np.full(gaps.shape[1], _SHORT_GAP), _DIAGONALS_AT_ONCE):
        np.subtract.at(
            costs,
            gaps[0, chunk],
            gaps[3:, chunk].max(axis=0) - _short_distances(points, *gaps[1:, chunk]),
        )
    return costs


def _resync_offsets(
    ngrams: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return the offsets from each pair of positions to their next shared n-gram, or `width` if none is found."""
    windows_a, windows_b = gather_windows(ngrams, positions, width)
    # With the first window reversed, an n-gram's nearest occurrence in it sorts just before its nearest in the second.
    keys = np.hstack((windows_a[:, ::-1], windows_b), dtype=np.int64) << 16 | np.arange(
        2 * width
    )
    keys.sort()
    keys = keys.ravel()
    signed_offsets = keys.astype(np.int16) - width
    is_shared = (
        (signed_offsets[:-1] < 0)
        & (signed_offsets[1:] >= 0)
        & (keys[:-1] ^ keys[1:] < 1 << 16)
    )
    is_shared[2 * width - 1 :: 2 * width] = False
    match_indices = np.flatnonzero(is_shared)
    offsets_a = ~signed_offsets[match_indices].astype(np.int64)
    offsets_b = signed_offsets[match_indices + 1]
    ranks = (
        (offsets_a + offsets_b + np.maximum(offsets_a, offsets_b)) * width + offsets_a
    ) * width + offsets_b
    best_ranks = np.full(len(windows_a), 3 * width**3)
    np.minimum.at(best_ranks, match_indices[ranks > 0] // (2 * width), ranks[ranks > 0])
    return np.where(
        best_ranks < 3 * width**3, np.divmod(best_ranks % width**2, width), width
    )


def _short_distances(
    points: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    lengths_a: np.ndarray,
    lengths_b: np.ndarray,
) -> np.ndarray:
    """Compute edit distances of short spans, given by start and length, one DP row at a time across all pairs."""
    columns = np.arange(lengths_b.max() + 1, dtype=np.int16)[:, None]
    chars_b = points[second + columns[:-1]]
    row = np.tile(columns, len(first))
    distances = lengths_b.copy()
    for row_index in range(1, lengths_a.max() + 1):
        row[1:] = np.minimum(
            row[1:] + 1, row[:-1] + (chars_b != points[first + row_index - 1])
        )
        row[0] = row_index
        row = np.minimum.accumulate(row - columns) + columns
        done = np.flatnonzero(lengths_a == row_index)
        distances[done] = row[lengths_b[done], done]
    return distances


def _bit_parallel_distances(
    texts: Sequence[str], a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compute `edit_distances` as a wavefront of 64-row stripes, each one column behind the stripe above.

    After `step` steps, stripe `s` covers the 65 diagonals (row minus column) starting at `65 * s - step`.
    Each pair stores only the stripes in its band: the diagonals from which the target diagonal (that of the
    last cell) is reachable within the limit. Distances never decrease along a diagonal, so bands never widen.
    """
    texts, a, b = _select_paired_texts(texts, a, b)
    lengths = np.array([len(text) for text in texts], np.int64)
    match_masks = _MatchMasks(texts)
    if match_masks.mask_count > _MASKS_AT_ONCE and len(a) > 1:
        del match_masks
        halves = zip(*(np.array_split(column, 2) for column in (a, b, limits)))
        return np.concatenate(
            [_bit_parallel_distances(texts, *half) for half in halves]
        )

    distances = np.full(len(a), TOO_FAR)
    targets = lengths[a] - lengths[b]
    band_min = (targets - limits + 1) // 2
    band_max = (targets + limits) // 2
    pairs, step = np.flatnonzero(np.abs(targets) <= limits), 0
    # Per stripe: its bit vectors and its score, the distance in its last row.
    vectors = np.tile(_UNTOUCHED, len(pairs))
    scores = np.full(len(pairs), 64)
    vectors[2] = 1
    # Per pair: its last stripe, and the index its stripe 0 would have in `vectors`.
    last_stripes, base_offsets = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
    while len(pairs):
        first_stripes = np.maximum(step + band_min[pairs], 0) // 65
        counts = np.maximum(step + _LEG + band_max[pairs], 0) // 65 + 1 - first_stripes
        stripes = concat_ranges(first_stripes, counts)
        parents = parent_indices(counts)
        tops = sizes_to_offsets(counts)[:-1]
        overshoot = np.maximum(stripes - last_stripes[parents], 0)
        vectors, scores = _carry_over_stripes(
            vectors, scores, base_offsets[parents] + stripes - overshoot, overshoot
        )
        last_stripes, base_offsets, pair_ids = (
            first_stripes + counts - 1,
            tops - first_stripes,
            pairs[parents],
        )
        scores += _advance(
            vectors,
            match_masks.masks(a[pair_ids], stripes, b[pair_ids], step - stripes),
            tops,
        )
        step += _LEG

        target_offsets = 65 * stripes + 64 - step - targets[pair_ids]
        # Moving one diagonal closer to the target saves at most two edits.
        excess = (scores + np.abs(target_offsets) - limits[pair_ids] + 1) // 2
        over_limit = (excess > 0) & (stripes <= step)
        below = over_limit & (target_offsets > 0)
        above = over_limit & (target_offsets < 0)
        np.minimum.at(
            band_max,
            pair_ids[below],
            (targets[pair_ids] + target_offsets - excess)[below],
        )
        np.maximum.at(
            band_min,
            pair_ids[above],
            (targets[pair_ids] + target_offsets + excess)[above],
        )

        stripe, row = np.divmod(np.maximum(targets[pairs] + step, 0), 65)
        increments, decrements = np.bitwise_count(
            vectors[:2, base_offsets + stripe] >> row.astype(np.uint64)
        )
        started = (targets[pairs] + step >= 0) & (stripe <= step)
        edits = np.where(
            started, scores[base_offsets + stripe] - increments + decrements, 0
        )
        feasible = (
            (edits <= limits[pairs])
            & (band_min[pairs] <= targets[pairs])
            & (targets[pairs] <= band_max[pairs])
        )
        done = feasible & started & (step - stripe >= lengths[b[pairs]])
        distances[pairs[done]] = edits[done]
        pairs, last_stripes, base_offsets = (
            column[feasible & ~done] for column in (pairs, last_stripes, base_offsets)
        )
    return distances


class _MatchMasks:
    """Bitmasks of the rows in one text's stripe that match each character of another text.

    All texts are right-padded with the same symbol, which does not change their distances.
    Characters are looked up digit by digit to keep the tables small for any alphabet size.
    """

    def __init__(self, texts: Sequence[str]):
        points = code_points("".join(texts))
        self._sizes = np.array([len(text) for text in texts], np.int64)
        # Symbol 0 is padding. Each text is preceded by a sentinel stripe of 1s, which match nothing.
        symbol_ids = np.zeros(points.max(initial=0) + 1, np.uint32)
        symbol_ids[points] = 1
        symbol_ids = symbol_ids.cumsum(dtype=np.uint32) + 1
        offsets = 64 * sizes_to_offsets(self._sizes // 64 + 3)
        symbols = np.zeros(offsets[-1], np.uint32)
        self._starts = offsets[:-1] + 64
        for start, text in zip(
            self._starts.tolist(), np.split(points, self._sizes.cumsum()[:-1])
        ):
            symbols[start - 64 : start], symbols[start : start + len(text)] = (
                1,
                symbol_ids.take(text),
            )
        bits = int(symbol_ids[-1]).bit_length()
        digit_bits = ceil(bits / ceil(bits / 7))
        self._base = 1 << digit_bits
        self._digits = [
            (symbols >> shift).astype(np.uint8) & self._base - 1
            for shift in range(0, bits, digit_bits)
        ]
        self.mask_count = len(self._digits) * len(symbols) // 64 * self._base

    @cached_property
    def _tables(self) -> np.ndarray:
        """Lookup tables of row bitmasks, indexed by digit position, stripe and digit value."""
        tables = np.zeros(self.mask_count, np.uint64).reshape(len(self._digits), -1)
        stripe_offsets = np.arange(0, tables.shape[1], self._base)
        for table, digits in zip(tables, self._digits):
            for row in range(64):
                table[stripe_offsets + digits[row::64]] |= np.uint64(1 << row)
        return tables

    def masks(
        self, a: np.ndarray, stripes: np.ndarray, b: np.ndarray, columns: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield masks of the matching rows in each stripe of `a` for `_LEG` characters of `b` starting at `columns`."""
        stripe_offsets = (
            self._starts[a] // 64 + np.minimum(stripes, self._sizes[a] // 64 + 1)
        ) * self._base
        positions = self._starts[b] + np.clip(columns, -_LEG, self._sizes[b])
        (table, *others), digits = self._tables, [
            gather_windows(digits, positions, _LEG).T for digits in self._digits
        ]
        chunk_size = _WORDS_AT_ONCE // len(stripe_offsets) + 1
        for start in range(0, _LEG, chunk_size):
            first, *rest = (
                np.add(digit[start : start + chunk_size], stripe_offsets, order="C")
                for digit in digits
            )
            match_masks = table.take(first, mode="clip")
            for other_table, indices in zip(others, rest):
                match_masks &= other_table.take(indices, mode="clip")
            yield from match_masks


def _carry_over_stripes(
    vectors: np.ndarray, scores: np.ndarray, sources: np.ndarray, overshoot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Copy the stripes at `sources`, or initialize new ones `overshoot` stripes below at one deletion per row."""
    vectors = vectors.take(sources, axis=1)
    scores = scores[sources]
    new_stripes = np.flatnonzero(overshoot)
    carries = vectors[4:, new_stripes]
    scores[new_stripes] += 64 * overshoot[new_stripes] - (carries[0] - carries[1]).view(
        np.int64
    )
    vectors[:, new_stripes] = _UNTOUCHED
    vectors[2:4, new_stripes] = carries * (overshoot[new_stripes] == 1)
    return vectors, scores


def _advance(
    vectors: np.ndarray, masks: Iterator[np.ndarray], tops: np.ndarray
) -> np.ndarray:
    """Advance the stripes one column per mask and return the change in each stripe's last-row distance.

    Names follow the usual notation for Myers' algorithm. Each stripe carries into the next; `tops` always get +1.
    """
    (pv, mv, ph_in, mh_in), carry_in, carry_out = vectors[:4], vectors[2:4], vectors[4:]
    horizontal_deltas = np.empty_like(carry_in)
    carry_totals = np.zeros_like(carry_in)
    d0 = np.empty_like(pv)
    (ph, mh), one, msb_shift = (
        horizontal_deltas,
        np.array(1, np.uint64),
        np.array(63, np.uint64),
    )
    carry_src = carry_out[:, :-1]
    carry_dst = carry_in[:, 1:]
    for eq in masks:
        eq |= mh_in
        eq |= mv
        np.bitwise_and(eq, pv, d0)
        d0 += pv
        d0 ^= pv
        d0 |= eq
        np.bitwise_and(d0, pv, mh)
        np.invert(np.bitwise_or(d0, pv, ph), ph)
        ph |= mv
        carry_totals += np.right_shift(horizontal_deltas, msb_shift, carry_out)
        horizontal_deltas <<= one
        horizontal_deltas |= carry_in
        np.bitwise_and(d0, ph, mv)
        np.invert(np.bitwise_or(d0, ph, pv), pv)
        pv |= mh
        carry_dst[...] = carry_src
        ph_in[tops], mh_in[tops] = 1, 0
    return (carry_totals[0] - carry_totals[1]).view(np.int64)


def _diagonal_transition_distances(
    texts: Sequence[str], a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compute `edit_distances` with the diagonal transition algorithm."""
    points = code_points("".join(texts) + " " * _LONGEST_LOOK)
    offsets = sizes_to_offsets([len(text) for text in texts])
    distances = np.full(len(a), TOO_FAR)
    for chunk in chunk_by_size(2 * limits + 1, _DIAGONALS_AT_ONCE):
        pairs = np.arange(len(a))[chunk]
        # Number of characters consumed from the first text, per pair and diagonal.
        frontier = np.zeros((len(pairs), 1), np.int64)
        edits = 0
        while len(pairs):
            start_a = offsets[a[pairs], None]
            start_b = offsets[b[pairs], None]
            length_a = offsets[a[pairs] + 1, None] - start_a
            length_b = offsets[b[pairs] + 1, None] - start_b
            diagonals = np.arange(-edits, edits + 1)
            end = np.minimum(length_a, length_b - diagonals)
            frontier = np.minimum(frontier, end)
            frontier += _common_prefixes(
                points,
                start_a + frontier,
                start_b + frontier + diagonals,
                end - frontier,
            )

            targets = (length_b - length_a)[:, 0]
            target_frontier = frontier[
                np.arange(len(pairs)), np.clip(targets + edits, 0, 2 * edits)
            ]
            done = (np.abs(targets) <= edits) & (target_frontier == length_a[:, 0])
            distances[pairs[done]] = edits
            active = ~done & (limits[pairs] > edits)
            pairs, edits = pairs[active], edits + 1
            padded = np.full((len(pairs), 2 * edits + 3), -1)
            padded[:, 2:-2] = frontier[active]
            frontier = np.maximum(
                np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
            )
    return distances


def _common_prefixes(
    points: np.ndarray, first: np.ndarray, second: np.ndarray, room: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at `room`, using growing windows."""
    has_prefix = (room > 0) & (
        points.take(first, mode="clip") == points.take(second, mode="clip")
    )
    lengths = has_prefix.astype(np.int64).ravel()
    active = np.flatnonzero(has_prefix)
    width = 4
    first, second = first.ravel(), second.ravel()
    while len(active):
        diff = np.not_equal(
            *gather_windows(
                points,
                np.stack((first[active], second[active])) + lengths[active],
                width,
            )
        )
        has_mismatch = diff.any(axis=1)
        lengths[active] += np.where(has_mismatch, diff.argmax(axis=1), width)
        active = active[~has_mismatch & (lengths[active] < room.ravel()[active])]
        width = min(
            8 * width,
            _LONGEST_LOOK,
            max(_DIAGONALS_AT_ONCE * 16 // max(len(active), 1), 4),
        )
    return np.minimum(lengths.reshape(room.shape), room)
