"""Detect drones whose speeds, reporting gaps or zone approaches are anomalous for their fleet.

The model is the upper tail of each feature's distribution over the fleet, following Li et al.,
"ECOD: unsupervised outlier detection using empirical cumulative distribution functions" (2022).
A feature scores n bits if only one drone in 2^n is as extreme, and a drone's score is the sum over
its features. The method is unsupervised and non-parametric, and every score is explainable.
"""

import json
import math
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from skyvigil import rules
from skyvigil.functions.times import timestamp_literal, shift_timestamp
from skyvigil.models.motion import TIMEOUT_S, with_motion
from skyvigil.operators.spatial import CircleIndex
from skyvigil.operators.zones import CENTRE, RADIUS
from skyvigil.schemas import POSITION_KEY
from skyvigil.session import run_concurrently
from skyvigil.sources import files
from skyvigil.sources.scratch import materialize

FEATURES = (
    "top_speed_mps",
    "impossible_share",
    "silent_share",
    "near_miss_share",
    "closeness",
    "zones_entered",
    "deepest_entry",
)

# A report from outside a zone counts as a near miss within this distance of the boundary.
NEAR_MISS_M = 200

# Tail quantiles are computed at half-bit steps, up to the fleet's most extreme drone. Each pass over a
# feature computes one batch of quantiles, and the next uses only the drones above the last threshold.
_BITS_PER_STEP = 0.5
_STEPS_PER_PASS = 20
_QUANTILE_RELATIVE_ERROR = 1e-4

# Pseudocount added to each share's denominator, to limit the effect of one bad report in a short track.
_SMOOTHING_COUNT = 10


@dataclass(frozen=True)
class FleetNorms:
    """Upper-tail quantile thresholds for each feature, in ascending order."""

    thresholds: dict[str, list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the thresholds to a new JSON file."""
        files.create_text_file(spark, path, json.dumps(self.thresholds))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FleetNorms":
        """Load thresholds from a JSON file."""
        return cls(json.loads(files.read_text(spark, path)))


def examples(positions: DataFrame, zones: DataFrame, until: datetime) -> DataFrame:
    """Return one row per drone, with its `reports` count and the columns in `FEATURES`.

    The share features are fractions of a drone's reports: those with an impossible jump or speed,
    those followed by a mid-flight silence timeout, and near misses. `closeness` scales the minimum
    clearance, from 0 at `NEAR_MISS_M` or more to 1 at a zone boundary.
    `deepest_entry` ranges from 0 at a zone's boundary to 1 at its centre.
    """
    gap_end = least("following.event_timestamp", timestamp_literal(until))
    motion = materialize(
        with_motion(positions)
        .withColumn(
            "falls_silent",
            shift_timestamp("event_timestamp", rules.SILENCE_TIMEOUT) < gap_end,
        )
        .select(
            *POSITION_KEY,
            "drone_location",
            "gap_s",
            "ground_mps",
            "reported_mps",
            "falls_silent",
        )
    )
    is_impossible = (
        f"reported_mps IS NULL OR (gap_s <= {TIMEOUT_S} AND ground_mps IS NULL)"
    )
    flight_stats = motion.groupBy("drone_id").agg(
        F.expr("count(*) AS reports"),
        F.expr("double(max(least(reported_mps, ground_mps))) AS top_speed_mps"),
        F.expr(
            f"count_if({is_impossible}) / (count(*) + {_SMOOTHING_COUNT}) AS impossible_share"
        ),
        F.expr(
            f"count_if(falls_silent AND reported_mps >= 2) / (count(*) + {_SMOOTHING_COUNT}) AS silent_share"
        ),
    )
    zone_index = CircleIndex(
        zones.filter(f"{RADIUS} > 0"), CENTRE, f"({RADIUS} + {NEAR_MISS_M}D)"
    )
    approach_stats = (
        zone_index.match(motion, "drone_location")
        .withColumn("clearance", F.expr(f"distance_m - {RADIUS}"))
        .groupBy("drone_id")
        .agg(
            F.expr(
                "count(DISTINCT if(clearance >= 0, event_timestamp, NULL)) AS near_misses"
            ),
            F.expr(f"1 - greatest(min(clearance), 0) / {NEAR_MISS_M} AS closeness"),
            F.expr(
                "count(DISTINCT if(clearance < 0, location_name, NULL)) AS zones_entered"
            ),
            F.expr(f"greatest(max(-clearance / {RADIUS}), 0) AS deepest_entry"),
        )
    )
    drones = flight_stats.join(approach_stats, "drone_id", "left").fillna(0)
    features = drones.withColumn(
        "near_miss_share", F.expr(f"near_misses / (reports + {_SMOOTHING_COUNT})")
    )
    return materialize(features.select("drone_id", "reports", *FEATURES))


def fit(drones: DataFrame) -> FleetNorms:
    """Fit the upper-tail thresholds of each feature across the given drones."""
    fleet_size = drones.count()
    thresholds = run_concurrently(
        drones.sparkSession,
        *(
            partial(_compute_tail_thresholds, drones, feature, fleet_size)
            for feature in FEATURES
        ),
    )
    return FleetNorms(dict(zip(FEATURES, thresholds)))


def score(norms: FleetNorms, drones: DataFrame) -> DataFrame:
    """Add the anomaly `score` in bits and `main_trait`, the top-scoring feature (null if the score is 0)."""
    step_exprs = {
        feature: f"size(filter(array({', '.join(f'{value!r}D' for value in thresholds)}), t -> {feature} > t))"
        for feature, thresholds in norms.thresholds.items()
    }
    feature_structs = ", ".join(
        f"named_struct('steps', _{feature}, 'trait', '{feature}')"
        for feature in step_exprs
    )
    return (
        drones.withColumns(
            {f"_{feature}": F.expr(expr) for feature, expr in step_exprs.items()}
        )
        .withColumn(
            "score", _BITS_PER_STEP * sum(col(f"_{feature}") for feature in step_exprs)
        )
        .selectExpr(
            *drones.columns,
            "score",
            f"if(score > 0, greatest({feature_structs}).trait, NULL) AS main_trait",
        )
    )


def _compute_tail_thresholds(drones: DataFrame, trait: str, fleet: int) -> list[float]:
    """Return a feature's upper-tail quantiles in ascending order, ending with the fleet maximum."""
    steps = range(1, int(math.log2(max(fleet, 1)) / _BITS_PER_STEP) + 2)
    thresholds, tail_size = [], fleet
    for exceedance_counts in batched(
        (fleet * 2 ** (-step * _BITS_PER_STEP) for step in steps), _STEPS_PER_PASS
    ):
        if thresholds:
            drones = drones.filter(col(trait) > thresholds[-1])
            tail_size = drones.count()
        quantiles = [
            1 - count / tail_size for count in exceedance_counts if count < tail_size
        ]
        # Ties can leave too few drones in the tail for the next steps, so repeat the last threshold.
        thresholds += thresholds[-1:] * (len(exceedance_counts) - len(quantiles))
        thresholds += (
            drones.approxQuantile(trait, quantiles, _QUANTILE_RELATIVE_ERROR)
            if quantiles
            else []
        )
    return thresholds
