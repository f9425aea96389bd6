"""Match drone positions against exclusion zones."""

from datetime import datetime, timedelta
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from skyvigil import rules
from skyvigil.functions.evaluation import evaluate_once
from skyvigil.functions.geo import distance_m, cross_track_distance_m, is_within_radius
from skyvigil.functions.times import EPOCH, as_utc, to_micros, shift_timestamp
from skyvigil.operators.sequences import with_adjacent_rows
from skyvigil.operators.spatial import CircleIndex
from skyvigil.operators.zones import CENTRE, RADIUS

# Upper bound on the distance a drone can fly within the silence timeout.
MAX_LEG_M = 12_000

# The arrival time range is split into slots at each of these resolutions. A zone version is indexed
# under the slots its validity overlaps, at the finest resolution that needs only a few slots.
_SLOT_COUNTS = (16_384, 128, 1)
_FEW_SLOTS = 8


class Geofence:
    """Matches batch or streaming positions against zones. The spatial index is built on first use."""

    def __init__(self, zones: DataFrame, broadcast_rows: int | None = None):
        self.zones = zones
        self._broadcast_rows = broadcast_rows

    @cached_property
    def _index(self) -> CircleIndex:
        return CircleIndex(self.zones, CENTRE, RADIUS, self._broadcast_rows)

    def hits(self, positions: DataFrame) -> DataFrame:
        """Return one row per position and containing zone, with `distance_from_metres` rounded down."""
        matches = self._index.match(positions, "drone_location")
        return matches.withColumn("distance_from_metres", floor("distance_m")).drop(
            "distance_m"
        )

    def alerts(
        self, positions: DataFrame, location: Literal["zone", "drone"] = "zone"
    ) -> DataFrame:
        """Format `hits` as incursion alerts. Every position inside a zone raises an alert.

        By default, an alert's `drone_location` is the zone centre, which is what consumers
        of the export expect. Pass `location="drone"` to use the drone's position instead.
        """
        location_col = {"zone": CENTRE, "drone": "drone_location"}[location]
        return (
            self.hits(positions)
            .withColumn("drone_location", col(location_col))
            .drop(CENTRE, RADIUS)
        )


def find_hits_as_of_arrival(
    positions: DataFrame,
    versions: DataFrame,
    first_arrival: datetime,
    last_arrival: datetime,
) -> DataFrame:
    """Compute `Geofence.hits` against the zone version valid at each position's `received_at`.

    The time slot is part of the join key, so positions in a frequently updated zone are not
    joined to every version of that zone.
    """
    start_micros = to_micros(as_utc(first_arrival) - EPOCH)
    span_micros = to_micros(last_arrival - first_arrival)
    slot_sizes = [
        f"{size}L"
        for size in sorted({span_micros // count + 1 for count in _SLOT_COUNTS})
    ]
    size_cases = " ".join(
        f"WHEN _last - _first <= {_FEW_SLOTS} * {size} THEN {size}"
        for size in slot_sizes
    )
    version_slots = (
        versions.selectExpr(
            "*",
            f"greatest(unix_micros(valid_from) - {start_micros}, 0) AS _first",
            f"least(unix_micros(valid_to) - {start_micros}, {span_micros}) AS _last",
        )
        .filter("_first <= _last")
        .withColumn("_size", expr(f"CASE {size_cases} END"))
        .withColumn(
            "_slot", expr("explode(sequence(_first div _size, _last div _size))")
        )
    )
    position_slots = positions.withColumn(
        "_size", expr(f"explode(array({', '.join(slot_sizes)}))")
    ).withColumn(
        "_slot", expr(f"(unix_micros(received_at) - {start_micros}) div _size")
    )
    return (
        CircleIndex(version_slots, CENTRE, RADIUS)
        .match(position_slots, "drone_location", on=["_size", "_slot"])
        .filter(
            "ifnull(valid_from <= received_at, true) AND ifnull(received_at < valid_to, true)"
        )
        .selectExpr(
            *positions.columns,
            *versions.columns,
            "floor(distance_m) AS distance_from_metres",
        )
    )


def compute_change_impact(
    positions: DataFrame, stored_zones: DataFrame, changed_zones: DataFrame
) -> DataFrame:
    """Count the alerts before and after each zone change, and the alerts gained and lost.

    Both versions share one index, and each row includes the old circle. Positions are therefore
    scanned once, and a hit on the new version can be checked directly against the old one.
    """
    circle_sql = f"struct({CENTRE} AS centre, {RADIUS} AS radius)"
    versions = (
        changed_zones.selectExpr("location_name", f"{circle_sql} AS new")
        .join(
            stored_zones.selectExpr("location_name", f"{circle_sql} AS old"),
            "location_name",
            "left",
        )
        .selectExpr("*", "explode(array(true, false)) AS is_new")
        .selectExpr("location_name", "is_new", "if(is_new, new, old) AS circle", "old")
    )
    alert_counts = (
        CircleIndex(versions, "circle.centre", "circle.radius")
        .match(positions, "drone_location")
        .withColumn(
            "in_old", is_within_radius("drone_location", "old.centre", "old.radius")
        )
        .groupBy("location_name")
        .agg(
            expr("count_if(NOT is_new) AS alerts_before"),
            expr("count_if(is_new) AS alerts_after"),
            expr("count_if(is_new AND in_old) AS unchanged"),
        )
    )
    return (
        changed_zones.join(alert_counts, "location_name", "left")
        .fillna(0)
        .selectExpr(
            "location_name",
            "alerts_before",
            "alerts_after",
            "alerts_after - unchanged AS gained",
            "alerts_before - unchanged AS lost",
        )
    )


def find_crossings(
    positions: DataFrame,
    zones: DataFrame,
    max_gap: timedelta = rules.SILENCE_TIMEOUT,
    max_leg_m: float = MAX_LEG_M,
) -> DataFrame:
    """Find legs between consecutive positions that cross a zone with both endpoints outside it.

    A leg can only intersect zones within its own length of its endpoint. Legs are bucketed by
    length, so the typical short leg is only compared with nearby zones.
    """
    buffers = [f"{max_leg_m / 8**level + 1}D" for level in (2, 1, 0)]
    buffer_cases = " ".join(
        f"WHEN length_m + 1 <= {buffer} THEN {buffer}" for buffer in buffers
    )
    legs = (
        with_adjacent_rows(positions, previous=["event_timestamp", "drone_location"])
        .filter(
            col("event_timestamp")
            <= shift_timestamp("previous.event_timestamp", max_gap)
        )
        .withColumn(
            "length_m",
            evaluate_once(distance_m("previous.drone_location", "drone_location")),
        )
        .filter(f"length_m > 0 AND length_m <= {max_leg_m}")
        .withColumn("reach_m", expr(f"CASE {buffer_cases} END"))
    )
    buffered_zones = zones.filter(f"{RADIUS} > 0").withColumn(
        "reach_m", expr(f"explode(array({', '.join(buffers)}))")
    )
    return (
        CircleIndex(buffered_zones, CENTRE, f"({RADIUS} + reach_m)")
        .match(legs, "drone_location", on=["reach_m"])
        .withColumn("end_m", evaluate_once(col("distance_m")))
        .filter(f"end_m >= {RADIUS} AND end_m < {RADIUS} + length_m + 1")
        .withColumn(
            "start_m", evaluate_once(distance_m("previous.drone_location", CENTRE))
        )
        .filter(f"start_m >= {RADIUS}")
        .filter(cross_track_distance_m("length_m", "start_m", "end_m") < col(RADIUS))
        .selectExpr(
            "drone_id",
            "previous.event_timestamp AS from_timestamp",
            "event_timestamp AS to_timestamp",
            "location_name",
        )
    )
