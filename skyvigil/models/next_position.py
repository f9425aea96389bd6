"""Predict a drone's position at a given future time.

The model predicts along-track and cross-track velocity relative to the current heading. This makes
it independent of location, with no special handling for the antimeridian or the poles.
"""

from datetime import datetime

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, sin

from skyvigil.functions.geo import bearing, destination, distance_m
from skyvigil.functions.times import timestamp_literal, seconds_between
from skyvigil.models.motion import TIMEOUT_S, with_motion
from skyvigil.models.training import fit_regressions
from skyvigil.operators.tracks import TOP_SPEED_MPS
from skyvigil.sources.scratch import materialize

# Drones turn more over longer time spans, which reduces their average along-track velocity.
_SPAN_SQL = f"(gap_s + ahead_s) / {TIMEOUT_S}"

FEATURES = {
    "ground_speed": "ifnull(ground_mps, 0)",
    "speed_change": "ifnull(reported_mps - ground_mps, 0)",
    "braking": "least(ifnull(reported_mps - ground_mps + 2, 0), 0)",
    "drift": f"ifnull(ground_mps * {_SPAN_SQL}, 0)",
    "long_drift": f"ifnull(ground_mps * pow({_SPAN_SQL}, 2), 0)",
}


def examples(positions: DataFrame) -> DataFrame:
    """Return mid-flight positions with their `next_timestamp`, labelled with the next leg's velocity."""
    speed = distance_m("drone_location", "following.drone_location") / col("ahead_s")
    turn_angle = bearing("drone_location", "following.drone_location") - col("heading")
    return materialize(
        with_motion(positions)
        .withColumn("next_timestamp", col("following.event_timestamp"))
        .withColumn("ahead_s", seconds_between("event_timestamp", "next_timestamp"))
        .filter(f"gap_s <= {TIMEOUT_S} AND ahead_s <= {TIMEOUT_S}")
        .withColumns(
            {
                "along_mps": speed * cos(turn_angle),
                "across_mps": speed * sin(turn_angle),
            }
        )
        .drop("previous", "following")
    )


def fit(labelled: DataFrame, cutoff: datetime) -> SQLTransformer:
    """Fit the velocity model on legs that ended before `cutoff`, excluding impossible speeds."""
    completed_legs = labelled.filter(col("next_timestamp") < timestamp_literal(cutoff))
    training_data = completed_legs.filter(
        f"hypot(along_mps, across_mps) <= {TOP_SPEED_MPS}"
    )
    prediction_cols = {
        label_col: f"predicted_{label_col}" for label_col in ("along_mps", "across_mps")
    }
    return fit_regressions(training_data, FEATURES, prediction_cols)


def predict(model: SQLTransformer, df: DataFrame) -> DataFrame:
    """Add the `predicted_location` at `next_timestamp` to rows from `examples` or `with_motion`.

    A drone with an unknown heading is predicted to remain stationary.
    """
    with_horizon = df.withColumn(
        "ahead_s", seconds_between("event_timestamp", "next_timestamp")
    )
    return (
        model.transform(with_horizon)
        .selectExpr(
            *df.columns,
            "ifnull(heading + atan2(predicted_across_mps, predicted_along_mps), 0) AS _course",
            "nvl2(heading, hypot(predicted_across_mps, predicted_along_mps) * ahead_s, 0) AS _metres",
        )
        .withColumn(
            "predicted_location", destination("drone_location", "_course", "_metres")
        )
        .drop("_course", "_metres")
    )
