from skyvigil.functions.times import HOUR
from skyvigil.operators import silences
from skyvigil.operators.reports import get_valid_positions
from skyvigil.schemas import HISTORY, REPORTS
from tests.support import at, create_df, collect_rows, position, report


def create_history_df(spark, times: dict[int, list[float]]):
    return create_df(
        spark,
        HISTORY,
        [position(drone, time) for drone in times for time in times[drone]],
    )


def test_silence_must_exceed_timeout_and_is_reported_once(spark):
    times = {
        1: [760, 880],
        2: [759.999999, 880],
        3: [0, 500, 879.999999],
        4: [870, 1000],
        5: [0, 1001],
    }
    result = silences.detect_silences(create_history_df(spark, times), until=at(1000))
    assert sorted(
        collect_rows(result, "drone_id", "event_timestamp", "resumed_at")
    ) == [
        (2, at(759.999999), at(880)),
        (3, at(0), at(500)),
        (3, at(500), at(879.999999)),
        (3, at(879.999999), None),
        (4, at(870), at(1000)),
        (5, at(0), None),
    ]


def test_timeout_is_configurable(spark):
    result = silences.detect_silences(
        create_history_df(spark, {1: [0, 3600, 7201]}), until=at(9000), timeout=HOUR
    )
    assert collect_rows(result, "event_timestamp") == [(at(3600),)]


def test_alert_uses_first_received_report_of_latest_position(spark):
    rows = [
        report(1, 5, speed=2, received=7),
        report(1, 5, speed=1, received=6),
        report(1, 4, received=0),
    ]
    result = silences.detect_silences(
        get_valid_positions(create_df(spark, REPORTS, rows)), until=at(1000)
    )
    assert collect_rows(result, "event_timestamp", "drone_speed_mps") == [(at(5), 1)]


def test_outages_span_from_deadline_to_next_report_or_end_time(spark):
    summary = silences.summarize_outages(
        create_history_df(spark, {1: [0, 200], 2: [2000]}), until=at(1000)
    )
    assert sorted(collect_rows(summary)) == [
        (1, 2, 1, 760_000_000, 680_000_000),
        (2, 0, 0, 0, 0),
    ]


def test_backtest_includes_timeouts_without_alerts(spark):
    result = silences.backtest_timeouts(
        create_history_df(spark, {1: [0, 90, 181]}),
        until=at(200),
        timeout_seconds=(30, 90, 600),
    )
    assert sorted(collect_rows(result)) == [
        (30, 2, 1, 1),
        (90, 1, 1, 1),
        (600, 0, 0, 0),
    ]


def test_timeline_tracks_drone_status_transitions(spark):
    timeline = silences.build_status_timeline(
        create_history_df(spark, {1: [60, 250], 2: [-9000], 3: [9000]}), at(1), at(330)
    )
    assert sorted(collect_rows(timeline)) == [
        (at(60), 1, 1, 1),
        (at(120), 0, 1, 1),
        (at(180), 0, 1, 1),
        (at(240), 0, 0, 2),
        (at(300), 1, 1, 1),
    ]


def test_hotspots_merge_diagonal_cells_and_require_distinct_drones(spark):
    drones_by_cell = {
        (-1, 0): [1, 2, 3],
        (0, -1): [1, 2, 3, 3],
        (1, -1): [4, 4, 4, 5],
        (2, -1): [1, 2, 3],
    }
    starts = [
        position(d, 0, ((x + 0.5) / 512, (y + 0.5) / 512))
        for x, y in drones_by_cell
        for d in drones_by_cell[x, y]
    ]
    assert sorted(
        collect_rows(silences.find_hotspots(create_df(spark, HISTORY, starts)))
    ) == [
        (-1, 0, 3, -1, 0, 7),
        (0, -1, 4, -1, 0, 7),
        (2, -1, 3, 2, -1, 3),
    ]
