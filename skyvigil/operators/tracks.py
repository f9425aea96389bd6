"""Drone track queries: lookups, flight summaries, implausible jumps and traffic heatmaps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from skyvigil import rules
from skyvigil.functions.geo import distance_m, map_cell
from skyvigil.functions.times import (
    END_OF_TIME,
    MINUTE,
    timestamp_literal,
    period_start,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from skyvigil.operators.history import of_drones, whole_history
from skyvigil.operators.joins import skew_join
from skyvigil.operators.sequences import (
    with_adjacent_rows,
    with_row_number,
    with_running_max,
)
from skyvigil.schemas import POSITION_KEY
from skyvigil.sources.scratch import materialize

# Maximum plausible drone speed.
TOP_SPEED_MPS = 100

# Position differences up to this distance can be explained by measurement error alone.
POSITION_NOISE_M = 100


def lookup_track_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history rows matching each request, with `row_no` 1 for the newest.

    A request with an `at_timestamp` matches the row at exactly that time. A request without one
    matches all rows for its drone.
    """
    point_requests = requests.filter("at_timestamp IS NOT NULL").withColumnRenamed(
        "at_timestamp", "event_timestamp"
    )
    point_matches = skew_join(point_requests, history, POSITION_KEY).withColumn(
        "row_no", expr("1L")
    )
    track_requests = requests.filter("at_timestamp IS NULL").drop("at_timestamp")
    tracks = with_row_number(
        materialize(of_drones(history, track_requests)), "row_no", newest_first=True
    )
    return skew_join(
        track_requests, tracks, ["drone_id"], both_skewed=True
    ).unionByName(point_matches)


def get_full_tracks(
    requests: DataFrame, history: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return all stored positions of the requested drones, with `tier`, and `point_no` 1 for the oldest."""
    return with_row_number(
        materialize(whole_history(history, archive, requests)), "point_no"
    )


def get_positions_as_of(
    requests: DataFrame,
    history: DataFrame,
    archive: DataFrame,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
) -> DataFrame:
    """Return the last position at or before each request's `at_timestamp`, or the latest if it is null.

    This as-of join unions the distinct lookup keys with the positions and forward-fills in time order.
    Joining on the drone alone would produce the cross product of a busy drone's requests and positions.
    """
    keyed_requests = requests.withColumn(
        "time", coalesce("at_timestamp", timestamp_literal(END_OF_TIME))
    )
    lookup_keys = keyed_requests.selectExpr(
        "drone_id", "time", "true AS is_question"
    ).distinct()
    positions = whole_history(history, archive, requests).selectExpr(
        "drone_id",
        "event_timestamp AS time",
        "struct(event_timestamp, drone_location, drone_speed_mps) AS answer",
    )
    timeline = materialize(lookup_keys.unionByName(positions, allowMissingColumns=True))
    matches = with_running_max(timeline, "answer", time="time").filter("is_question")
    was_silent = shift_timestamp("answer.event_timestamp", timeout) < col(
        "at_timestamp"
    )
    return skew_join(keyed_requests, matches, ["drone_id", "time"], "left").select(
        "request_id", "drone_id", "answer.*", was_silent.alias("was_silent")
    )


def summarize_flights(
    positions: DataFrame, max_gap: timedelta = rules.SILENCE_TIMEOUT
) -> DataFrame:
    """Sessionize positions into flights and return one row per flight, with its length and top speed.

    A gap longer than `max_gap` starts a new flight. Tracks are pre-aggregated into time buckets too
    short to contain such a gap, so only the buckets need to be sorted per drone and merged.
    """
    bucket_window = "OVER (PARTITION BY drone_id, piece ORDER BY event_timestamp)"
    buckets = (
        positions.withColumn(
            "piece", period_start("event_timestamp", min(max_gap, MINUTE))
        )
        .withColumn("origin", expr(f"lag(drone_location) {bucket_window}"))
        .groupBy("drone_id", "piece")
        .agg(
            expr(
                "min(struct(event_timestamp AS time, drone_location AS point)) AS head"
            ),
            expr(
                "max(struct(event_timestamp AS time, drone_location AS point)) AS tail"
            ),
            expr("count(*) AS reports"),
            expr("max(drone_speed_mps) AS top_speed_mps"),
            F.sum(distance_m("origin", "drone_location")).alias("inner_m"),
        )
    )
    drone_window = "OVER (PARTITION BY drone_id ORDER BY piece)"
    is_same_flight = col("head.time") <= shift_timestamp("before.time", max_gap)
    return (
        buckets.withColumn("before", expr(f"lag(tail) {drone_window}"))
        .withColumn(
            "link_m", when(is_same_flight, distance_m("before.point", "head.point"))
        )
        .withColumn("flight", expr(f"count_if(link_m IS NULL) {drone_window}"))
        .groupBy("drone_id", "flight")
        .agg(
            expr("min(head.time) AS started_at"),
            expr("max(tail.time) AS ended_at"),
            expr("sum(reports) AS reports"),
            expr("floor(sum(ifnull(link_m, 0) + ifnull(inner_m, 0))) AS path_metres"),
            expr("max(top_speed_mps) AS top_speed_mps"),
        )
        .drop("flight")
    )


def find_implausible_jumps(
    positions: DataFrame,
    top_speed_mps: float = TOP_SPEED_MPS,
    noise_m: float = POSITION_NOISE_M,
) -> DataFrame:
    """Return positions that are further from the drone's previous position than it could have flown."""
    max_distance_m = top_speed_mps * seconds_between(
        "previous.event_timestamp", "event_timestamp"
    )
    return (
        with_adjacent_rows(positions, previous=["event_timestamp", "drone_location"])
        .withColumn("jump_m", distance_m("previous.drone_location", "drone_location"))
        .filter(col("jump_m") > greatest(max_distance_m, lit(noise_m)))
        .selectExpr(
            *POSITION_KEY,
            "previous.event_timestamp AS previous_timestamp",
            "floor(jump_m) AS jump_metres",
        )
    )


def build_heatmap(positions: DataFrame) -> DataFrame:
    """Aggregate position count, distinct drones and mean speed per UTC date and map cell."""
    event_date = utc_date("event_timestamp").alias("event_date")
    return positions.groupBy(event_date, *map_cell("drone_location")).agg(
        expr("count(*) AS reports"),
        expr("count(DISTINCT drone_id) AS distinct_drones"),
        expr("avg(drone_speed_mps) AS mean_speed_mps"),
    )
