"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, explode, expr, hll_sketch_agg, lit

from skyvigil.functions.times import DAY, HOUR, MINUTE, micros_between, period_start
from skyvigil.operators.sequences import with_adjacent_rows
from skyvigil.schemas import Table

DRONE_SKETCHES = Table("drone_sketches", {"minute": "timestamp", "sketch": "binary"})

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# This many counters keep the error in a drone's count below 0.03 percent of all rows.
_HEAVY_COUNTERS = 10_000


def drone_sketches(positions: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of drone ids per minute. Duplicate positions have no effect."""
    minute = period_start("event_timestamp", MINUTE).alias("minute")
    return positions.groupBy(minute).agg(
        hll_sketch_agg("drone_id", _SKETCH_BITS).alias("sketch")
    )


def active_drones(sketches: DataFrame) -> DataFrame:
    """Estimate distinct drones per minute, hour and day. A minute may have multiple sketches."""
    periods = create_map(
        *(
            part
            for grain, duration in GRAINS.items()
            for part in (lit(grain), period_start("minute", duration))
        )
    )
    return (
        sketches.select("sketch", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS active_drones"))
    )


def compute_gap_quantiles(positions: DataFrame) -> DataFrame:
    """Estimate the hourly p50, p90 and p99 of the time between a drone's consecutive positions."""
    return (
        with_adjacent_rows(positions, previous=["event_timestamp"])
        .filter("previous IS NOT NULL")
        .withColumn(
            "gap", micros_between("previous.event_timestamp", "event_timestamp")
        )
        .groupBy(period_start("event_timestamp", HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS gaps"),
            expr(
                f"percentile_approx(gap, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
            ),
        )
        .selectExpr(
            "hour_start",
            "gaps",
            "q[0] AS p50_micros",
            "q[1] AS p90_micros",
            "q[2] AS p99_micros",
        )
    )


def find_heavy_hitters(reports: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find drones estimated to have sent at least `min_share` of an arrival hour's rows, valid or not."""
    top_k = int(2 / min_share)
    num_counters = max(_HEAVY_COUNTERS, 5 * top_k)
    return (
        reports.filter("drone_id IS NOT NULL")
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS hour_rows"),
            expr(f"approx_top_k(drone_id, {top_k}, {num_counters}) AS heaviest"),
        )
        .selectExpr(
            "hour_start", "inline(heaviest) AS (drone_id, estimated_rows)", "hour_rows"
        )
        .filter(f"estimated_rows >= {min_share} * hour_rows")
    )
