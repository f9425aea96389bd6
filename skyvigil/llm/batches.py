"""Small tools for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tasks work on about this much text at a time, which keeps their arrays in the processor's caches.
SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array end to end, and the offsets of its values in them."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    width = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, width, values.offset + len(values) + 1)[
        values.offset :
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], (
        bounds - bounds[0]
    ).astype(np.int64)


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array of the raw bytes of `items` between each offset and the next."""
    bounds = (np.asarray(offsets) * items.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """An array of lists of structs, cut from the `fields` at the offsets."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), structs)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For items of these sizes laid end to end, the item that each place belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The `width` values of a contiguous array from each start on, along a new last axis. Each is copied whole."""
    runs = np.ndarray(
        len(values) - width + 1,
        f"V{width * values.itemsize}",
        values,
        strides=values.strides,
    )
    return runs[starts.ravel()].view(values.dtype).reshape(*starts.shape, width)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal `keys` starts, and where the last one ends."""
    changed = np.ones(len(keys[0]) + 1, bool)
    changed[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Each of the values once, ascending."""
    ordered = np.sort(values)
    return ordered[run_offsets(ordered)[:-1]]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes, without the run's last item, add up to less than `limit`."""
    return (
        slice(*ends)
        for ends in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def chunk_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """`portions` of a string or binary array, by its bytes."""
    return chunk_by_size(np.diff(get_bytes_and_offsets(values)[1]) + 1, limit)


def slice_batches(batches: Batches, column: str, limit: int = SLICE_BYTES) -> Batches:
    """The same rows, in batches with about `limit` bytes in `column`."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_by_bytes(batch[column], limit)
    )


def slice_batches_by_group(
    batches: Batches, key: str, column: str, limit: int = SLICE_BYTES
) -> Batches:
    """`sliced`, except that a run of rows with one value in the bigint `key` is never cut.

    The caller must have bounded the size of such runs.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, column, limit):
        keys = batch[key].to_numpy()
        last_run = run_offsets(keys)[-2]
        if last_run or (waiting and waiting[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*waiting, batch[:last_run]])
            waiting = []
        waiting.append(batch[last_run:])
    if waiting:
        yield pa.concat_batches(waiting)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values, each mapped one to one so that all of its bits affect all others."""
    mixed = hashes ^ (hashes >> 32)
    for _ in range(2):
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> 32
    return mixed


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 29
    mixed += second
    return mixed
