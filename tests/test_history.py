from collections import Counter

from skyvigil.operators import history, registry, tracks, views
from skyvigil.schemas import DRONES, HISTORY, TRACK_REQUESTS
from tests.support import (
    at,
    collect_row_counts,
    create_df,
    collect_rows,
    moved,
    position,
)


def test_history_splits_into_retained_and_excess_positions(spark):
    rows = [
        position(track_length, seconds)
        for track_length in (9, 10, 11, 25)
        for seconds in range(track_length)
    ]
    positions = create_df(spark, HISTORY, rows)
    retained = collect_row_counts(
        history.get_retained_positions(positions), *HISTORY.columns
    )
    excess = collect_row_counts(history.get_excess_positions(positions))
    assert retained + excess == Counter(rows)
    assert excess == Counter(
        [position(11, 0), *(position(25, seconds) for seconds in range(15))]
    )
    assert sorted(collect_rows(history.get_retention_cutoffs(positions))) == [
        (11, at(0)),
        (25, at(14)),
    ]


def test_recent_history_takes_precedence_over_archive(spark):
    recent = create_df(spark, HISTORY, [position(1, 5, speed=1)])
    archive = create_df(
        spark, HISTORY, [position(1, 5, speed=2), *[position(1, 4, speed=3)] * 2]
    )
    full_history = history.whole_history(recent, archive)
    assert sorted(collect_rows(full_history, "drone_speed_mps", "tier")) == [
        (1, "hot"),
        (3, "archive"),
    ]


def test_upsert_resets_deadline_only_for_newer_position(spark):
    drones = create_df(
        spark, DRONES, [(1, None), (2, None), (3, None), (4, at(7)), (5, at(900))]
    )
    stored_positions = create_df(
        spark, HISTORY, [position(drone_id, 100) for drone_id in (1, 2, 3, 6)]
    )
    event_times = {1: 99, 2: 100, 3: 101, 5: 0, 6: 0}
    new_positions = create_df(
        spark,
        HISTORY,
        [position(drone_id, seconds) for drone_id, seconds in event_times.items()],
    )
    assert sorted(
        collect_rows(registry.upsert_drones(drones, stored_positions, new_positions))
    ) == [
        (1, None, "unchanged"),
        (2, None, "unchanged"),
        (3, at(221), "rearmed"),
        (4, at(7), "unchanged"),
        (5, at(120), "rearmed"),
        (6, at(120), "inserted"),
    ]


def test_activity_counts_positions_not_drones(spark):
    positions = create_df(
        spark, HISTORY, [position(1, 0), position(1, 59.999999), position(1, 180)]
    )
    assert sorted(collect_rows(views.drone_activity(positions))) == [
        (at(0), 2),
        (at(180), 1),
    ]


def test_views_when_no_drone_or_every_drone_is_missing(spark):
    active_drones, missing_drones = (
        create_df(spark, DRONES, [(1, deadline), (2, deadline)])
        for deadline in (at(61), None)
    )
    assert collect_rows(views.count_missing_drones(active_drones)) == []
    assert collect_rows(views.missing_drone_stats(active_drones)) == [(at(60), 2)]
    assert collect_rows(views.missing_drone_maxdate(active_drones)) == [(at(61),)]
    assert collect_rows(views.count_missing_drones(missing_drones)) == [(2,)]
    assert collect_rows(views.missing_drone_stats(missing_drones)) == [(None, 2)]
    assert collect_rows(views.missing_drone_maxdate(missing_drones)) == [(None,)]


def test_as_of_lookup_returns_last_known_position_regardless_of_age(spark):
    recent, archive = (
        create_df(spark, HISTORY, [position(1, seconds)]) for seconds in (0, -90_000)
    )
    lookups = [
        (1, -90_001),
        (1, -1e-6),
        (1, 0),
        (1, 120),
        (1, 121),
        (1, None),
        (None, 0),
    ]
    requests = create_df(
        spark,
        TRACK_REQUESTS,
        [(n, drone_id, at(seconds)) for n, (drone_id, seconds) in enumerate(lookups)],
    )
    result = tracks.get_positions_as_of(requests, recent, archive).orderBy("request_id")
    assert collect_rows(result, "event_timestamp", "was_silent") == [
        (None, None),
        (at(-90_000), True),
        (at(0), False),
        (at(0), False),
        (at(0), True),
        (at(0), None),
        (None, None),
    ]


def test_flight_spans_gaps_up_to_timeout(spark):
    samples = [(0, 0), (1, 10.4), (121, 20.8), (122, 31.2), (242.000001, 5000)]
    track = [
        position(1, seconds, moved((0.0, 0.0), distance_m), speed=n)
        for n, (seconds, distance_m) in enumerate(samples)
    ]
    assert sorted(
        collect_rows(tracks.summarize_flights(create_df(spark, HISTORY, track)))
    ) == [
        (1, at(0), at(122), 4, 31, 3),
        (1, at(242.000001), at(242.000001), 1, 0, 4),
    ]


def test_implausible_jump_must_exceed_distance_and_speed_thresholds(spark):
    samples = [(0, 0), (0.1, 99.5), (2.1, 299), (4.1, 499.5)]
    track = create_df(
        spark,
        HISTORY,
        [
            position(1, seconds, moved((0.0, 0.0), distance_m))
            for seconds, distance_m in samples
        ],
    )
    assert collect_rows(tracks.find_implausible_jumps(track)) == [
        (1, at(4.1), at(2.1), 200)
    ]
