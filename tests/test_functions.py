import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyvigil.functions import geo, times, wkt
from skyvigil.schemas import POINT
from tests.support import create_df, haversine, collect_rows, moved

points = st.tuples(st.floats(-180, 180), st.floats(-90, 90))


@settings(max_examples=10, deadline=None)
@given(pairs=st.lists(st.tuples(points, points), min_size=30, max_size=30))
def test_distance_matches_haversine(spark, pairs):
    df = create_df(spark, {"a": POINT, "b": POINT}, pairs)
    distances = collect_rows(
        df.select(geo.distance_m("a", "b"), geo.latitude_distance_m("a", "b"))
    )
    for (a, b), (distance, lower_bound) in zip(pairs, distances):
        # The haversine formula is only accurate to decimetres for antipodal points.
        assert distance == pytest.approx(haversine(a, b), rel=1e-7, abs=1e-6)
        assert lower_bound < distance + 1


def test_distance_to_null_point_is_null(spark):
    df = create_df(
        spark, {"a": POINT, "b": POINT}, [((1.0, 2.0), None), (None, (1.0, 2.0))]
    )
    assert collect_rows(df.select(geo.distance_m("a", "b"))) == [(None,), (None,)]


def test_bearing_and_destination_round_trip(spark):
    origins = [(0.0, 0.0), (179.9999, -30.0), (45.0, 89.9999), (-10.0, -89.0)]
    pairs = [
        (origin, moved(origin, 800, bearing))
        for origin in origins
        for bearing in (0, 77, 180, 290)
    ]
    df = create_df(spark, {"a": POINT, "b": POINT}, pairs).withColumns(
        {"heading": geo.bearing("a", "b"), "metres": geo.distance_m("a", "b")}
    )
    for expected, actual in collect_rows(
        df.select("b", geo.destination("a", "heading", "metres"))
    ):
        assert haversine(expected, actual) < 1e-3
        assert abs(actual[0]) <= 180 and abs(actual[1]) <= 90


def test_cross_track_distance_is_perpendicular_distance_to_arc(spark):
    side_lengths = [
        (800.0, 500.0, 500.0),
        (800.0, 400.0, 400.0),
        (100.0, 500.0, 590.0),
        (100.0, 590.0, 500.0),
    ]
    df = create_df(spark, dict.fromkeys("cab", "double"), side_lengths)
    distances = [
        distance
        for (distance,) in collect_rows(
            df.select(geo.cross_track_distance_m("c", "a", "b"))
        )
    ]
    assert distances == [
        pytest.approx(300, abs=1e-3),
        pytest.approx(0, abs=1e-3),
        None,
        None,
    ]


def test_point_from_wkt_parses_strictly(spark):
    expected = {
        "POINT(1 2)": (1.0, 2.0),
        "POINT( -0.1436013 51.5013606)": (-0.1436013, 51.5013606),
        "  pOiNt  (  -180   90.0  )  ": (-180.0, 90.0),
        "POINT(0." + "0" * 50_000 + "1 007)": (0.0, 7.0),
    }
    # The malformed WKT strings are synthetic test data.
    malformed = [
        *(
            "POINT(180.0000001 0)",
            "POINT(0 -90.1)",
            "POINT(1e1 2)",
            "POINT(+1 2)",
            "POINT(.5 2)",
        ),
        *(
            "POINT(1. 2)",
            "POINT(1,2)",
            "POINT(1 2 3)",
            "POINT(1\t2)",
            "POINT(1 2)\n",
            "POINT(NaN NaN)",
        ),
        *(
            "MULTIPOINT(1 2)",
            "POINT EMPTY",
            "POINT(1 2",
            "POINT(١ 2)",
            "",
            None,
            "POINT(" + "1" * 50_000,
        ),
    ]
    expected |= dict.fromkeys(malformed)
    df = create_df(spark, {"text": "string"}, [(text,) for text in expected])
    assert dict(collect_rows(df.select("text", wkt.point_from_wkt("text")))) == expected


def test_point_to_wkt_avoids_scientific_notation(spark):
    expected = {
        (-0.0001, 51.5): "POINT (-0.0001 51.5)",
        (180.0, 0.0): "POINT (180.0 0.0)",
        (1e-12, 1e-13): "POINT (0.000000000001 0.0)",
        (math.pi, 89.9999999999996): "POINT (3.14159265359 90.0)",
    }
    df = create_df(spark, {"p": POINT}, [(p,) for p in expected])
    assert dict(collect_rows(df.select("p", wkt.point_to_wkt("p")))) == expected


def test_periods_use_utc_and_round_down_before_epoch(spark):
    timestamps = [
        datetime(2024, 5, 17, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 0, 0, 1, UTC),
    ]
    df = create_df(
        spark, {"t": "timestamp"}, [(timestamp,) for timestamp in timestamps]
    )
    assert collect_rows(
        df.select(times.period_start("t", times.HOUR), times.utc_date("t"))
    ) == [
        (datetime(2024, 5, 17, 23, tzinfo=UTC), date(2024, 5, 17)),
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31)),
    ]


def test_naive_datetime_is_treated_as_utc(spark):
    literal = times.timestamp_literal(datetime(2024, 1, 2, 3, 4, 5, 6))
    assert collect_rows(spark.range(1).select(literal)) == [
        (datetime(2024, 1, 2, 3, 4, 5, 6, UTC),)
    ]
