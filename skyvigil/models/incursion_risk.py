"""Predict the risk that a drone outside all zones reports from inside one within the next minute."""

from datetime import datetime

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from skyvigil.functions.geo import bearing
from skyvigil.functions.times import (
    MINUTE,
    timestamp_literal,
    period_start,
    shift_timestamp,
)
from skyvigil.models.motion import with_motion
from skyvigil.models.training import fit_classifier
from skyvigil.operators.spatial import CircleIndex
from skyvigil.operators.tracks import TOP_SPEED_MPS
from skyvigil.operators.zones import CENTRE, RADIUS
from skyvigil.schemas import POSITION_KEY
from skyvigil.sources.scratch import materialize

HORIZON = MINUTE

# Maximum distance a drone can travel within the prediction horizon. Zones beyond it are unreachable.
REACH_M = TOP_SPEED_MPS * HORIZON.total_seconds()

FEATURES = {
    "distance": "log1p(clearance_m)",
    "linear_distance": "clearance_m",
    "miss_soon": "asinh(miss_soon_m / 20)",
    "miss_at_all": "asinh(miss_m / 20)",
    "on_course": "miss_m < 0",
    "within_range": f"clearance_m < {HORIZON.total_seconds()} * coalesce(reported_mps, ground_mps, 0)",
    "speed": "log1p(coalesce(reported_mps, ground_mps, 0))",
    "course_unknown": "ground_mps IS NULL",
    "reports_rarely": f"ground_mps IS NOT NULL AND gap_s > {HORIZON.total_seconds()}",
}


def build_examples(
    positions: DataFrame, zones: DataFrame, reach_m: float = REACH_M
) -> DataFrame:
    """Return positions outside all zones, with zone approach features and the `entered` label.

    Clearances default to `reach_m` when no zone boundary is within that distance.
    """
    motion = materialize(with_motion(positions).drop("previous", "following"))
    features = materialize(
        motion.join(
            _compute_approach_features(motion, zones, reach_m), POSITION_KEY, "left"
        )
        .fillna(reach_m, ["clearance_m", "miss_soon_m", "miss_m"])
        .withColumn("slot", period_start("event_timestamp", HORIZON))
    )
    # The horizon ends within the next slot, so two timestamps per drone and slot determine every label.
    inside = features.filter("clearance_m < 0")
    incursion_times = (
        inside.selectExpr("drone_id", "slot", "event_timestamp AS own", "NULL AS next")
        .union(
            inside.select(
                "drone_id",
                shift_timestamp("slot", -HORIZON),
                lit(None),
                "event_timestamp",
            )
        )
        .groupBy("drone_id", "slot")
        .agg(F.max("own").alias("last_inside"), F.min("next").alias("next_inside"))
    )
    entered = (col("last_inside") > col("event_timestamp")) | (
        col("next_inside") <= shift_timestamp("event_timestamp", HORIZON)
    )
    return materialize(
        features.filter("clearance_m >= 0")
        .join(incursion_times, ["drone_id", "slot"], "left")
        .withColumn("entered", coalesce(entered, lit(False)))
        .drop("slot", "last_inside", "next_inside")
    )


def fit(labelled: DataFrame, cutoff: datetime) -> SQLTransformer:
    """Fit a model that adds a `risk` probability, using examples whose horizon ends before `cutoff`."""
    training_data = labelled.filter(
        col("event_timestamp") < timestamp_literal(cutoff - HORIZON)
    )
    return fit_classifier(training_data, FEATURES, "entered", "risk")


def _compute_approach_features(
    motion: DataFrame, zones: DataFrame, reach_m: float
) -> DataFrame:
    """Compute each position's minimum clearance to nearby zones, current and projected at constant velocity."""

    def min_clearance_sql(seconds: float) -> str:
        travelled_sql = (
            f"least(greatest(ahead_m, 0), {seconds} * ifnull(ground_mps, 0))"
        )
        return f"min(hypot(ahead_m - {travelled_sql}, aside_m) - {RADIUS})"

    zone_index = CircleIndex(
        zones.filter(f"{RADIUS} > 0"), CENTRE, f"({RADIUS} + {reach_m}D)"
    )
    relative_bearing = bearing("drone_location", CENTRE) - coalesce("heading", lit(0))
    return (
        zone_index.match(motion, "drone_location")
        .withColumn("angle", relative_bearing)
        .selectExpr(
            "*",
            "distance_m * cos(angle) AS ahead_m",
            "distance_m * sin(angle) AS aside_m",
        )
        .groupBy(*POSITION_KEY)
        .agg(
            expr(f"min(distance_m - {RADIUS}) AS clearance_m"),
            expr(f"{min_clearance_sql(HORIZON.total_seconds() / 3)} AS miss_soon_m"),
            expr(f"{min_clearance_sql(HORIZON.total_seconds())} AS miss_m"),
        )
    )
