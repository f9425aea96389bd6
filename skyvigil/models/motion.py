"""Motion features for each drone position, derived from its earlier positions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyvigil import rules
from skyvigil.functions.geo import bearing, distance_m
from skyvigil.functions.times import seconds_between
from skyvigil.operators.sequences import with_adjacent_rows
from skyvigil.operators.tracks import TOP_SPEED_MPS
from skyvigil.schemas import POSITION_KEY

TIMEOUT_S = rules.SILENCE_TIMEOUT.total_seconds()


def with_motion(positions: DataFrame) -> DataFrame:
    """Return each position with its `previous` and `following` positions and its motion features.

    `gap_s` is the time since the previous position. `heading` and `ground_mps` describe that leg,
    and are null after a silence timeout or an impossible jump. `reported_mps` is the self-reported
    speed, or null if out of range. To avoid leakage, use `following` only for labels, never features.
    """
    track_cols = ["event_timestamp", "drone_location"]
    with_neighbours = with_adjacent_rows(
        positions.select(*POSITION_KEY, "drone_location", "drone_speed_mps"),
        previous=track_cols,
        following=track_cols,
    )
    gap = seconds_between("previous.event_timestamp", "event_timestamp")
    speed = distance_m("previous.drone_location", "drone_location") / gap
    is_valid_leg = (gap <= TIMEOUT_S) & (speed <= TOP_SPEED_MPS)
    reported_speed = col("drone_speed_mps")
    return with_neighbours.withColumns(
        {
            "gap_s": gap,
            "ground_mps": when(is_valid_leg, speed),
            "heading": when(
                is_valid_leg,
                bearing("drone_location", "previous.drone_location") + math.pi,
            ),
            "reported_mps": when(
                reported_speed.between(0, TOP_SPEED_MPS), reported_speed
            ),
        }
    )
