from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from skyvigil.operators.simplification import simplify_tracks
from skyvigil.plans.history import track_simplification
from skyvigil.plans.history_sql import POINTS_BY_FLIGHT
from skyvigil.schemas import HISTORY
from tests.support import (
    EARTH_RADIUS_M,
    assert_same_table,
    query_duckdb,
    create_df,
    collect_rows,
    moved,
    position,
)


def check_and_count_kept_points(rows: list[tuple]) -> tuple[int, int]:
    """Check (drone, flight, time, lon, lat, kept) rows are within tolerance; return kept and minimum point counts."""
    min_count = 0
    for _, flight in groupby(sorted(rows), lambda row: row[:2]):
        _, _, times, lon, lat, keep_mask = zip(*flight)
        seconds, (lon, lat) = np.array(
            [(time - times[0]).total_seconds() for time in times]
        ), np.radians([lon, lat])
        vectors = np.column_stack(
            (np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat))
        )

        def max_error(a: int, b: int) -> float:
            frac = ((seconds[a:b] - seconds[a]) / (seconds[b] - seconds[a]))[:, None]
            arc = (
                2
                * np.arcsin(min(np.linalg.norm(vectors[b] - vectors[a]) / 2, 1))
                / np.pi
            )
            interpolated = (1 - frac) * np.sinc((1 - frac) * arc) * vectors[
                a
            ] + frac * np.sinc(frac * arc) * vectors[b]
            return (
                EARTH_RADIUS_M
                * np.linalg.norm(
                    interpolated / np.sinc(arc) - vectors[a:b], axis=1
                ).max()
            )

        assert keep_mask[0] and keep_mask[-1]
        assert all(
            max_error(a, b) <= 25.01 for a, b in pairwise(np.flatnonzero(keep_mask))
        )
        costs = [1]
        for b in range(1, len(times)):
            costs.append(
                1
                + next(
                    costs[a]
                    for a in sorted(range(b), key=costs.__getitem__)
                    if max_error(a, b) <= 25
                )
            )
        min_count += costs[-1]
    return sum(row[-1] for row in rows), min_count


@pytest.mark.parametrize(("section_legs", "allowed"), [(2048, 1.02), (40, 1.4)])
def test_simplifies_noisy_turning_hovering_and_polar_tracks(
    spark, section_legs, allowed
):
    rng, session = Random(1), spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    paths = [
        [moved((179.99, 0.0), 30 * n, 90) for n in range(120)],
        [moved((0.0, 89.99), 30 * n) for n in range(120)],
        [moved((9.0, 9.0), 400, 4 * n) for n in range(120)],
        [(5.0, 5.0)] * 120,
        [(1.0, 1.0)],
    ]
    noisy_paths = [
        [moved(point, rng.uniform(0, 14), rng.uniform(0, 360)) for point in path]
        for path in paths
    ]
    noisy_paths.append([(0.0, 0.0), (180.0, 0.0), (0.0, 0.0)])
    rows = [
        position(drone, 3 * n, point)
        for drone, path in enumerate(noisy_paths)
        for n, point in enumerate(path)
    ]
    simplified_df = simplify_tracks(
        create_df(session, HISTORY, rows), section_legs=section_legs
    )
    actual = collect_rows(
        simplified_df,
        "drone_id",
        "started_at",
        "event_timestamp",
        "drone_location.*",
        "kept",
    )
    kept_count, min_count = check_and_count_kept_points(actual)
    assert len(actual) == len(rows)
    assert kept_count <= allowed * min_count


def test_stored_tracks_are_simplified_to_near_minimum_point_count(
    spark, data_dir, tmp_path
):
    result = track_simplification(spark, data_dir, str(tmp_path))
    assert_same_table(
        result.drop("kept").toArrow(), query_duckdb(data_dir, POINTS_BY_FLIGHT)
    )
    kept_count, min_count = check_and_count_kept_points(
        collect_rows(
            result, "drone_id", "started_at", "event_timestamp", "lon", "lat", "kept"
        )
    )
    assert (
        spark.read.parquet(f"{tmp_path}/tracks").count()
        == kept_count
        <= 1.02 * min_count
    )
