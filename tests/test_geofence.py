import math
from collections import Counter
from random import Random

import pytest

from skyvigil.operators import geofence, incidents
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.reports import get_accepted_positions
from skyvigil.operators.spatial import CircleIndex
from skyvigil.operators.zones import CENTRE, RADIUS, build_change_log, zone_versions
from skyvigil.schemas import HISTORY, REPORTS, ZONE_UPDATES, ZONES
from tests.awkward import PLACES
from tests.support import (
    at,
    collect_row_counts,
    create_df,
    haversine,
    collect_rows,
    moved,
    get_physical_plan,
    position,
    report,
)

ORIGIN = (0.0, 0.0)


def test_zone_boundary_is_exclusive_and_distance_is_floored(spark):
    radii = {"km": 1000, "m": 1, "none": 0, "less": -1}
    zones = create_df(
        spark, ZONES, [(name, ORIGIN, radius) for name, radius in radii.items()]
    )
    track = [
        position(n, 0, moved(ORIGIN, distance_m))
        for n, distance_m in enumerate([0, 999.9, 1000.1])
    ]
    hits = Geofence(zones).hits(create_df(spark, HISTORY, track))
    assert sorted(
        collect_rows(hits, "drone_id", "location_name", "distance_from_metres")
    ) == [
        (0, "km", 0),
        (0, "m", 0),
        (1, "km", 999),
    ]


def test_alert_location_is_zone_centre_unless_drone_location_requested(spark):
    fence = Geofence(create_df(spark, ZONES, [("zone", ORIGIN, 500)]))
    positions = create_df(spark, HISTORY, [position(1, 0, (0.001, 0.002))])
    assert collect_rows(fence.alerts(positions), "drone_location") == [(ORIGIN,)]
    assert collect_rows(
        fence.alerts(positions, location="drone"), "drone_location"
    ) == [((0.001, 0.002),)]


@pytest.mark.parametrize(
    ("broadcast_rows", "broadcasts", "shuffles"),
    [(10**6, True, False), (150, True, True), (0, False, True)],
)
def test_circle_index_matches_brute_force(
    shuffling_spark, broadcast_rows, broadcasts, shuffles
):
    rng = Random(1)
    centres = [*PLACES, (180.0, 0.0), (0.0, 90.0), (90.0, 0.0)]
    radii = [1, 40, 1024, 1025, 4096, 70_000, 3_000_000, 15_000_000, 2**31 - 1]
    zones = [(f"z{n}", rng.choice(centres), radii[n % len(radii)]) for n in range(45)]
    points = [
        moved(centre, min(radius, 2e7) * radius_factor, rng.uniform(0, 360))
        for _, centre, radius in zones
        for radius_factor in (0.3333333, 0.9999993, 0.9999997, 1.0000003)
    ]
    index = CircleIndex(
        create_df(shuffling_spark, ZONES, zones), CENTRE, RADIUS, broadcast_rows
    )
    positions = create_df(
        shuffling_spark,
        HISTORY,
        [position(n, 0, point) for n, point in enumerate(points)],
    )
    assert (bool(index.broadcast_levels), bool(index.shuffled_levels)) == (
        broadcasts,
        shuffles,
    )
    assert collect_row_counts(
        index.match(positions, "drone_location"), "drone_id", "location_name"
    ) == Counter(
        (n, name)
        for n, point in enumerate(points)
        for name, centre, radius in zones
        if haversine(point, centre) < radius
    )


def test_small_zone_table_is_broadcast_without_shuffle(spark):
    fence = Geofence(create_df(spark, ZONES, [("zone", ORIGIN, 500)]))
    plan = get_physical_plan(fence.hits(create_df(spark, HISTORY, [position(1, 0)])))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_report_matches_zone_version_as_of_arrival_time(spark):
    updates = [
        (2, at(10), "zone", "POINT(0 0)", 200),
        (1, at(10), "zone", "POINT(0 0)", 999),
        (3, at(10.000001), "zone", "POINT(0 0)", 300),
        (4, at(20), "zone", "POINT(0 0", 400),
        (5, at(5000), "zone", "POINT(0 0)", 0),
    ]
    stored_zones = create_df(spark, ZONES, [("zone", ORIGIN, 100)])
    versions = zone_versions(
        build_change_log(stored_zones, create_df(spark, ZONE_UPDATES, updates))
    )
    arrival_times = [0, 9.999999, 10, 10.000001, 4999, 5000]
    reports = create_df(
        spark,
        REPORTS,
        [report(n, 0, received=seconds) for n, seconds in enumerate(arrival_times)],
    )
    hits = geofence.find_hits_as_of_arrival(
        get_accepted_positions(reports), versions, at(0), at(5000)
    )
    assert sorted(collect_rows(hits, "drone_id", RADIUS)) == [
        (0, 100),
        (1, 100),
        (2, 200),
        (3, 300),
        (4, 300),
    ]


def test_finds_crossings_at_equator_antimeridian_and_pole(spark):
    centres = [ORIGIN, (180.0, -20.0), (0.0, 90.0)]
    segments = {
        "through the centre": ((150, 0), (150, 180), 10, True),
        "long": ((5999, 90), (5999, 270), 120, True),
        "grazing": ((200, 0), (200, 2 * math.degrees(math.acos(99.9 / 200))), 10, True),
        "just past": (
            (200, 0),
            (200, 2 * math.degrees(math.acos(100.1 / 200))),
            10,
            False,
        ),
        "stopping short": ((900, 0), (101, 0), 10, False),
        "ending inside": ((900, 0), (50, 180), 10, False),
        "too long": ((6001, 90), (6001, 270), 120, False),
        "too slow": ((150, 0), (150, 180), 120.000001, False),
        "standing": ((101, 0), (101, 0), 10, False),
    }
    cases = [(centre, segment) for centre in centres for segment in segments.values()]
    track = [
        position(n, seconds, moved(centre, *offset))
        for n, (centre, (start, end, duration, _)) in enumerate(cases)
        for seconds, offset in [(0, start), (duration, end)]
    ]
    zones = create_df(spark, ZONES, [(str(centre), centre, 100) for centre in centres])
    crossings = collect_rows(
        geofence.find_crossings(create_df(spark, HISTORY, track), zones),
        "drone_id",
        "location_name",
    )
    assert sorted(crossings) == [
        (n, str(centre)) for n, (centre, segment) in enumerate(cases) if segment[-1]
    ]


def test_visit_ends_on_exit_or_timeout_but_new_entry_requires_exit(spark):
    samples = [
        (0, 50.5),
        (120, 20.5),
        (130, 500),
        (140, 30.5),
        (260.000001, 10.5),
        (261, 40.5),
    ]
    positions = create_df(
        spark,
        HISTORY,
        [
            position(1, seconds, moved(ORIGIN, distance_m))
            for seconds, distance_m in samples
        ],
    )
    fence = Geofence(create_df(spark, ZONES, [("zone", ORIGIN, 100)]))
    assert sorted(collect_rows(incidents.sessionize_visits(positions, fence))) == [
        (1, "zone", at(0), at(120), 2, 20),
        (1, "zone", at(140), at(140), 1, 30),
        (1, "zone", at(260.000001), at(261), 2, 10),
    ]
    assert collect_rows(incidents.rank_repeat_offenders(positions, fence)) == [
        ("zone", 1, 1, 2, 5)
    ]
