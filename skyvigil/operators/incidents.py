"""Aggregate per-position zone alerts into visits, repeat offender rankings and hourly summaries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from skyvigil import rules
from skyvigil.functions.geo import is_within_radius
from skyvigil.functions.times import HOUR, period_start, shift_timestamp
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.sequences import (
    top_per_key,
    with_adjacent_rows,
    with_running_max,
)
from skyvigil.operators.zones import CENTRE, RADIUS
from skyvigil.sources.scratch import materialize


def sessionize_visits(
    positions: DataFrame, fence: Geofence, max_gap: timedelta = rules.SILENCE_TIMEOUT
) -> DataFrame:
    """Return one row per drone visit to a zone. A position outside it or a gap over `max_gap` ends a visit."""
    group_cols = ["drone_id", "location_name"]
    within_max_gap = col("event_timestamp") <= shift_timestamp(
        "previous.event_timestamp", max_gap
    )
    entered_at = when(~(col("was_inside") & within_max_gap), col("event_timestamp"))
    hits = materialize(
        _hits_with_previous_position(positions, fence).select(
            *group_cols,
            "event_timestamp",
            "distance_from_metres",
            entered_at.alias("entered_at")
        )
    )
    return (
        with_running_max(hits, "entered_at", key=group_cols)
        .groupBy(*group_cols, "entered_at")
        .agg(
            expr("max(event_timestamp) AS last_seen_at"),
            expr("count(*) AS reports"),
            expr("min(distance_from_metres) AS closest_metres"),
        )
    )


def rank_repeat_offenders(
    positions: DataFrame, fence: Geofence, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` drones per zone by entry count, breaking ties by the number of reports inside."""
    entry_counts = (
        _hits_with_previous_position(positions, fence)
        .groupBy("location_name", "drone_id")
        .agg(
            expr("count_if(NOT was_inside) AS entries"),
            expr("count(*) AS reports_inside"),
        )
    )
    order_by = ["entries DESC", "reports_inside DESC", "drone_id"]
    ranked = top_per_key(entry_counts, ["location_name"], order_by, top_n, rank="place")
    return ranked.select(
        "location_name", "place", "drone_id", "entries", "reports_inside"
    )


def summarize_hourly(positions: DataFrame, fence: Geofence) -> DataFrame:
    """Aggregate incursions by zone and hour. Every zone also has a total row with a null `hour_start`."""
    min_distance = expr("min(closest_metres) AS closest_metres")
    max_speed = expr("max(top_speed_mps) AS top_speed_mps")
    drone_stats = (
        fence.hits(positions)
        .withColumnsRenamed(
            {
                "distance_from_metres": "closest_metres",
                "drone_speed_mps": "top_speed_mps",
            }
        )
        .withColumn(
            "hour_start",
            explode(array(period_start("event_timestamp", HOUR), lit(None))),
        )
        .groupBy("location_name", "hour_start", "drone_id")
        .agg(expr("count(*) AS incursions"), min_distance, max_speed)
    )
    zero_counts = fence.zones.selectExpr("location_name", "0 AS incursions")
    return (
        drone_stats.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("location_name", "hour_start")
        .agg(
            expr("sum(incursions) AS incursions"),
            expr("count(drone_id) AS intruders"),
            min_distance,
            max_speed,
        )
    )


def _hits_with_previous_position(positions: DataFrame, fence: Geofence) -> DataFrame:
    """Return zone hits with the drone's `previous` position and whether it `was_inside` the same zone."""
    hits = fence.hits(
        with_adjacent_rows(positions, previous=["event_timestamp", "drone_location"])
    )
    was_inside = is_within_radius("previous.drone_location", CENTRE, RADIUS)
    return hits.withColumn("was_inside", coalesce(was_inside, lit(False)))
