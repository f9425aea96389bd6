import math
from itertools import combinations
from random import Random

import pytest

from skyvigil.operators import overlaps, zones
from skyvigil.operators.nearest import find_nearest_zones
from skyvigil.schemas import HISTORY, ZONE_UPDATES, ZONES
from tests.awkward import PLACES
from tests.support import (
    at,
    find_connected_components,
    executed_plans,
    create_df,
    haversine,
    append_parquet_file,
    collect_rows,
    moved,
    position,
)

ORIGIN = (0.0, 0.0)


def test_upsert_applies_latest_valid_update_and_is_idempotent(spark):
    existing_df = create_df(spark, ZONES, [("kept", ORIGIN, 1), ("moved", ORIGIN, 2)])
    updates_df = create_df(
        spark,
        ZONE_UPDATES,
        [
            (9, at(0), "moved", "POINT(1 1)", 10),
            (2, at(5), "moved", "POINT(3 3)", -30),
            (1, at(5), "moved", "POINT(2 2)", 20),
            (3, at(9), "moved", "POINT(4 91)", 40),
            (4, at(9), "Moved", "POINT(5 5)", 50),
            (5, at(9), "🛩" * 20, "POINT(6 6)", 60),
            (6, at(9), "x" * 20 + " ", "nowhere", 70),
            (7, at(9), "x" * 21, None, 80),
        ],
    )
    upserted_df = zones.upsert_zones(existing_df, updates_df)
    expected = [
        ("Moved", (5, 5), 50),
        ("kept", ORIGIN, 1),
        ("moved", (3, 3), -30),
        ("🛩" * 20, (6, 6), 60),
    ]
    assert (
        sorted(collect_rows(upserted_df))
        == sorted(collect_rows(zones.upsert_zones(upserted_df, updates_df)))
        == expected
    )
    rejected_rows = collect_rows(
        zones.get_rejected_updates(updates_df), "update_id", "reason"
    )
    assert rejected_rows == [(3, "bad_point"), (6, "name_too_long"), (7, "null_field")]


def test_overlaps_and_nesting(spark):
    antimeridian_point = (180.0, 10.0)
    zone_rows = [
        ("a", antimeridian_point, 100),
        ("b", antimeridian_point, 100),
        ("c", moved(antimeridian_point, 59.5, 90), 40),
        ("d", moved(antimeridian_point, 149.5, 270), 50),
        ("apart", moved(antimeridian_point, 150.5, 0), 50),
        ("empty", antimeridian_point, 0),
    ]
    assert sorted(
        collect_rows(overlaps.find_overlaps(create_df(spark, ZONES, zone_rows)))
    ) == [
        ("a", "b", 0, True),
        ("a", "c", 59, True),
        ("a", "d", 149, False),
        ("b", "c", 59, True),
        ("b", "d", 149, False),
    ]


def test_max_int_radii_do_not_overflow(spark):
    zones_df = create_df(
        spark, ZONES, [("a", ORIGIN, 2**31 - 1), ("b", (179.0, 0.0), 2**31 - 1)]
    )
    assert collect_rows(
        overlaps.find_overlaps(zones_df), "name_a", "name_b", "nested"
    ) == [("a", "b", False)]


@pytest.mark.parametrize("crowd", [1000, 2], ids=["no crowds", "many crowds"])
def test_groups_match_brute_force(spark, crowd):
    rng = Random(2)
    cluster_centres = [
        moved(place, rng.uniform(0, 1100), rng.uniform(0, 360)) for place in PLACES * 10
    ]
    zone_rows = [
        (
            f"z{n}",
            moved(
                rng.choice(cluster_centres),
                rng.choice([0, 30, 60]),
                rng.uniform(0, 360),
            ),
            radius,
        )
        for n, radius in enumerate(rng.choices([3, 70, 80, 90, 100, 140], k=600))
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(zone_rows, 2)
        if haversine(a[1], b[1]) < a[2] + b[2]
    ]
    expected = find_connected_components([name for name, _, _ in zone_rows], edges)
    assert sorted(
        collect_rows(overlaps.groups(create_df(spark, ZONES, zone_rows), crowd))
    ) == sorted((name, min(group), len(group)) for name, group in expected.items())


def test_dense_zone_cluster_is_grouped_without_enumerating_pairs(spark):
    dense_zones_df = spark.range(60_000).selectExpr(
        "string(id) AS location_name",
        "named_struct('lon', id % 250 / 1e5, 'lat', id div 250 / 1e5) AS location_latlong",
        "int(100 + id % 20) AS location_exclusion_zone_radius_m",
    )
    assert collect_rows(
        overlaps.groups(dense_zones_df).select("group_name", "group_size").distinct()
    ) == [("0", 60_000)]


@pytest.mark.parametrize(
    ("session", "fan_out"),
    [("spark", 1000), ("spark", 2), ("shuffling_spark", 8)],
    ids=["no descent", "full descent", "descent without broadcasts"],
)
def test_nearest_zones_match_brute_force(request, tmp_path, session, fan_out):
    spark = request.getfixturevalue(session)
    rng = Random(4)

    def generate_point() -> tuple[float, float]:
        return moved(rng.choice(PLACES), 10 ** rng.uniform(0, 7.3), rng.uniform(0, 360))

    zone_rows = [
        (f"z{n}", generate_point(), rng.choice([0, 1, 90, 300, 2000]))
        for n in range(200)
    ]
    zone_rows += [
        ("wide", (120.0, 30.0), 900_000),
        ("🛩", (-100.0, 10.0), 50),
        ("ｚ", (-100.0, 10.0), 50),
    ]
    points = [generate_point() for _ in range(200)] + [(-100.0, 10.0), (180.0, 0.0)]
    append_parquet_file(
        tmp_path, HISTORY, [position(n, 0, point) for n, point in enumerate(points)]
    )
    with executed_plans(spark) as plans:
        nearest_df = find_nearest_zones(
            spark.read.parquet(str(tmp_path)),
            create_df(spark, ZONES, zone_rows),
            fan_out,
        )
        actual = collect_rows(
            nearest_df, "drone_id", "location_name", "clearance_metres"
        )
    assert "".join(plans).count(f"{tmp_path}]") == 1
    expected = [
        min((haversine(point, c) - r, name) for name, c, r in zone_rows if r > 0)
        for point in points
    ]
    assert sorted(actual) == [
        (n, name, math.floor(clearance)) for n, (clearance, name) in enumerate(expected)
    ]


def test_nearest_zone_is_null_when_no_zone_has_positive_radius(spark):
    nearest_df = find_nearest_zones(
        create_df(spark, HISTORY, [position(1, 0)]),
        create_df(spark, ZONES, [("z", ORIGIN, 0)]),
    )
    assert collect_rows(nearest_df) == [(1, at(0), None, None)]
