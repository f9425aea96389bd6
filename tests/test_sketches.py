"""Check sketch estimates against exact results, using enough rows to force approximation."""

from bisect import bisect_left, bisect_right

import pytest

from skyvigil.operators import sketches
from skyvigil.plans import feed, feed_sql
from tests.support import query_duckdb, collect_rows


@pytest.fixture(scope="module")
def large_feed(spark):
    """Generate 400,000 rows in one hour. Drone -n sends one in every 100 * n rows; the rest send up to two each."""
    return (
        spark.range(400_000, numPartitions=4)
        .selectExpr(
            "id", "id % 100 + 1 AS n", "timestamp_millis(id * 9) AS event_timestamp"
        )
        .selectExpr(
            "if(n <= 20 AND (id div 100) % n = 0, -n, id % 200000) AS drone_id",
            "event_timestamp",
            "event_timestamp AS received_at",
        )
    )


def test_active_drone_estimates_are_within_five_percent(spark, data_dir):
    exact = query_duckdb(data_dir, feed_sql.EXACT_ACTIVE_DRONES)
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(feed.approx_active_drones(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in collect_rows(exact)}, rel=0.05, abs=2
    )


def test_high_cardinality_sketches_merge_without_double_counting(large_feed):
    minute_sketches = sketches.drone_sketches(large_feed)
    rollups = sketches.active_drones(minute_sketches.union(minute_sketches)).filter(
        "grain != 'minute'"
    )
    exact = large_feed.select("drone_id").distinct().count()
    assert [
        count for (count,) in collect_rows(rollups, "active_drones")
    ] == pytest.approx([exact] * 2, rel=0.05)


def test_gap_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = query_duckdb(data_dir, feed_sql.SORTED_GAPS_PER_HOUR)
    gaps = dict(collect_rows(exact))
    result = collect_rows(feed.approx_gap_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        hour: len(values) for hour, values in gaps.items()
    }
    for hour, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(gaps[hour], estimate) + 1,
                bisect_right(gaps[hour], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 1 + 0.002 * count for rank in ranks
            )


def assert_heavy_reporters_within_bounds(
    estimates: list[tuple], exact: list[tuple]
) -> None:
    counts = {(hour, drone): row_count for hour, drone, row_count in exact}
    totals = {
        hour: sum(row[2] for row in exact if row[0] == hour)
        for hour in {row[0] for row in exact}
    }
    assert {row[:2] for row in estimates} >= {
        key for key in counts if counts[key] >= 0.002 * totals[key[0]]
    }
    for hour, drone, estimate, total in estimates:
        assert total == totals[hour]
        assert (
            counts[hour, drone] >= 0.001 * total >= abs(estimate - counts[hour, drone])
        )


def test_heavy_reporters_per_hour(spark, data_dir):
    exact = query_duckdb(data_dir, feed_sql.ROWS_PER_HOUR_AND_DRONE)
    assert_heavy_reporters_within_bounds(
        collect_rows(feed.approx_heavy_reporters(spark, data_dir)), collect_rows(exact)
    )


def test_heavy_reporters_with_more_drones_than_counters(large_feed):
    exact = (
        large_feed.groupBy("drone_id").count().selectExpr("timestamp_seconds(0)", "*")
    )
    assert_heavy_reporters_within_bounds(
        collect_rows(sketches.find_heavy_hitters(large_feed)), collect_rows(exact)
    )
