from collections import Counter
from itertools import combinations
from random import Random

import pytest

from skyvigil.operators import proximity
from skyvigil.schemas import HISTORY
from tests.awkward import PLACES
from tests.support import (
    at,
    find_connected_components,
    create_df,
    haversine,
    collect_rows,
    moved,
    position,
)


def test_compares_only_latest_positions_within_each_time_slot(spark):
    antimeridian = (180.0, 0.0)
    track = [
        position(1, 0, antimeridian),
        position(2, 9.999999, moved(antimeridian, 49.9, 90)),
        position(3, 10, antimeridian),
        position(4, 1, antimeridian),
        position(4, 2, moved(antimeridian, 50.1, 270)),
    ]
    assert collect_rows(
        proximity.find_close_approaches(create_df(spark, HISTORY, track))
    ) == [(1, 2, 1, at(0), 49)]


@pytest.mark.parametrize(
    "crowd", [1000, 1, 0], ids=["no crowds", "some crowds", "only crowds"]
)
def test_swarms_match_brute_force(spark, crowd):
    rng = Random(6)
    origins = [
        moved(PLACES[n % 4], rng.uniform(0, 150), rng.uniform(0, 360))
        for n in range(160)
    ]
    points_by_slot = {
        slot: {
            drone: (
                (30.0, 30.0)
                if rng.random() < 0.15
                else moved(origin, 12, rng.uniform(0, 360))
            )
            for drone, origin in enumerate(origins)
            if rng.random() < 0.8
        }
        for slot in range(12)
    }
    close_pair_counts = Counter(
        (a, b)
        for points in points_by_slot.values()
        for a, b in combinations(points, 2)
        if haversine(points[a], points[b]) < 50
    )
    edges = [pair for pair, slot_count in close_pair_counts.items() if slot_count >= 6]
    expected = find_connected_components(
        {drone for pair in edges for drone in pair}, edges
    )
    track = [
        position(drone, 10 * slot, point)
        for slot in points_by_slot
        for drone, point in points_by_slot[slot].items()
    ]
    assert len({min(component) for component in expected.values()}) > 10
    assert sorted(
        collect_rows(
            proximity.detect_swarms(create_df(spark, HISTORY, track), crowd=crowd)
        )
    ) == sorted(
        (drone, min(component), len(component)) for drone, component in expected.items()
    )


def test_distinguishes_large_swarm_from_transient_cluster_without_enumerating_pairs(
    spark,
):
    # Drones with even IDs fly together. Those with odd IDs are far apart, but all report (0, 0) in two slots.
    longitude = """CASE WHEN drone_id % 2 = 0 THEN 1 + drone_id / 1e8 + slot / 1e3
                        WHEN slot < 2 THEN 0 ELSE 2 + drone_id / 1e3 END"""
    positions = (
        spark.range(40_000)
        .selectExpr("id AS drone_id", "explode(sequence(0, 6)) AS slot")
        .selectExpr(
            "drone_id",
            "timestamp_seconds(10 * slot) AS event_timestamp",
            f"named_struct('lon', {longitude}, 'lat', 0D) AS drone_location",
        )
    )
    swarms = (
        proximity.detect_swarms(positions).groupBy("swarm_id", "swarm_size").count()
    )
    assert collect_rows(swarms) == [(0, 20_000, 20_000)]
