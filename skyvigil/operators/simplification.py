"""Trajectory simplification: keep the points needed to interpolate a drone's position at any reported time.

A *shortcut* connects two points of a flight if constant-speed interpolation between them is within the
error tolerance of every intermediate point at that point's timestamp. Relative to the shortcut's start,
each intermediate point defines a disc of feasible velocities, and the shortcut's velocity must lie in
all of them. A breadth-first beam search finds a path with few shortcuts, whose points are kept.
"""

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyvigil import rules
from skyvigil.functions.geo import EARTH_RADIUS_M
from skyvigil.functions.times import shift_timestamp
from skyvigil.operators.sequences import (
    with_adjacent_rows,
    with_row_number,
    with_running_max,
)
from skyvigil.schemas import POSITION_KEY
from skyvigil.sources.scratch import materialize

ALLOWED_ERROR_M = 25

# Longer flights are simplified in sections of this many legs. Section endpoints are always kept.
SECTION_LEGS = 2_048

# At each search depth, expand only this many newly reached points per section, those furthest along.
_BEAM_WIDTH = 24

_MAX_CELLS_PER_CHUNK = 1 << 20

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify_tracks(
    positions: DataFrame,
    error_m: float = ALLOWED_ERROR_M,
    max_gap: timedelta = rules.SILENCE_TIMEOUT,
    section_legs: int = SECTION_LEGS,
) -> DataFrame:
    """Add the flight's `started_at` time and a `kept` flag to each position.

    A flight is a run of positions with no gap longer than `max_gap`. Its endpoints are kept, and each
    dropped point is within `error_m` of the great-circle interpolation between kept points at its time.
    """
    with_previous = with_adjacent_rows(positions, previous=["event_timestamp"])
    is_same_flight = col("event_timestamp") <= shift_timestamp(
        "previous.event_timestamp", max_gap
    )
    flight_start = (
        when(is_same_flight, None).otherwise(col("event_timestamp")).alias("started_at")
    )
    sessionized = materialize(
        with_running_max(
            materialize(with_previous.select(*positions.columns, flight_start)),
            "started_at",
        )
    )
    # A boundary point belongs to both adjacent sections.
    section_ids = f"array_distinct(array((no - 1) div {section_legs}, greatest(no - 2, 0) div {section_legs}))"
    section_key = ["drone_id", "flight", "section"]
    kept_points = (
        with_row_number(sessionized, "no", key=["drone_id", "started_at"])
        .selectExpr(
            "drone_id",
            "unix_micros(started_at) AS flight",
            f"explode({section_ids}) AS section",
            "unix_micros(event_timestamp) AS time",
            "drone_location.*",
        )
        .repartition(*section_key)
        .sortWithinPartitions(*section_key, "time")
        .mapInPandas(
            partial(_simplify_batches, key=section_key, error_m=error_m),
            "drone_id bigint, time bigint",
        )
        .selectExpr(
            "drone_id", "timestamp_micros(time) AS event_timestamp", "true AS kept"
        )
    )
    return sessionized.join(kept_points, POSITION_KEY, "left").fillna({"kept": False})


def _simplify_batches(
    batches: Iterator[pd.DataFrame], key: list[str], error_m: float
) -> Iterator[pd.DataFrame]:
    """Yield the kept points, buffering each batch's last section since it may continue in the next batch."""
    buffer = None
    for batch in batches:
        points = pd.concat([buffer, batch])
        in_last_section = (points[key] == points[key].iloc[-1]).all(axis=1)
        buffer = points[in_last_section]
        if not in_last_section.all():
            yield _simplify_sections(points[~in_last_section], key, error_m)
    if buffer is not None:
        yield _simplify_sections(buffer, key, error_m)


def _simplify_sections(
    points: pd.DataFrame, key: list[str], error_m: float
) -> pd.DataFrame:
    """Simplify all sections in one vectorized search. Only the earlier section emits a shared boundary point."""
    lon, lat = np.radians(points[["lon", "lat"]].to_numpy()).T
    unit_vectors = np.column_stack(
        (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
    )
    first_indices = np.flatnonzero(~points.duplicated(key))
    last_indices = np.append(first_indices[1:], len(points)) - 1
    ends = np.repeat(last_indices, last_indices - first_indices + 1)

    predecessors = np.full(len(points), -1)
    frontier = first_indices
    predecessors[first_indices] = first_indices
    while len(frontier := frontier[predecessors[ends[frontier]] < 0]):
        origins, targets = _find_shortcuts(
            unit_vectors, points["time"].to_numpy(), frontier, ends, error_m
        )
        unvisited = predecessors[targets] < 0
        np.maximum.at(predecessors, targets[unvisited], origins[unvisited])
        reached = np.unique(targets[unvisited])
        frontier = reached[
            np.searchsorted(reached, ends[reached], "right") - np.arange(len(reached))
            <= _BEAM_WIDTH
        ]

    keep_mask = np.zeros(len(points), bool)
    current = last_indices
    while len(current := current[~keep_mask[current]]):
        keep_mask[current], current = True, predecessors[current]
    keep_mask[first_indices] = points["section"].to_numpy()[first_indices] == 0
    return points.loc[keep_mask, ["drone_id", "time"]]


def _find_shortcuts(
    unit_vectors: np.ndarray,
    times: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    error_m: float,
):
    """Return the endpoint indices of every shortcut from `starts`, doubling the lookahead while all discs overlap."""
    shortcuts, lookahead = [], 8
    while len(starts):
        next_starts = []
        for chunk in np.array_split(
            starts,
            min(len(starts), len(starts) * lookahead**2 // _MAX_CELLS_PER_CHUNK + 1),
        ):
            targets = np.minimum(
                chunk[:, None] + np.arange(1, lookahead + 1), ends[chunk, None]
            )
            elapsed = times[targets] - times[chunk, None]
            velocity, radius = (
                _compute_displacements(unit_vectors[chunk, None], unit_vectors[targets])
                / elapsed[..., None],
                error_m / elapsed,
            )
            pairwise_dist = np.sqrt(
                sum(
                    (axis[:, :, None] - axis[:, None]) ** 2
                    for axis in np.moveaxis(velocity, 2, 0)
                )
            )
            row, column = np.nonzero(
                ~np.tril(~(pairwise_dist <= radius[:, None]), -1).any(axis=2)
            )
            shortcuts.append((chunk[row], targets[row, column]))
            overlapping = (pairwise_dist <= radius[:, None] + radius[:, :, None]).all(
                axis=(1, 2)
            )
            next_starts.append(chunk[overlapping & (targets[:, -1] < ends[chunk])])
        starts = np.concatenate(next_starts)
        lookahead = 2 * lookahead
    return np.concatenate(shortcuts, axis=1)


def _compute_displacements(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return tangent vectors from each origin toward its targets, scaled to great-circle distance in metres.

    The direction is undefined for antipodal points, so antipodal and nearly antipodal pairs give NaN.
    """
    radial = ((targets - origins) * origins).sum(axis=2, keepdims=True)
    tangent = targets - origins - radial * origins
    angle = np.arctan2(np.linalg.norm(tangent, axis=2, keepdims=True), 1 + radial)
    return (
        tangent * EARTH_RADIUS_M / np.sinc(np.where(angle < 3.1, angle, np.nan) / np.pi)
    )
