"""Predict the probability that a drone which has stopped reporting resumes soon.

A drone that has slowed to a stop has most likely landed. One that stops reporting mid-flight is
more often passing through a gap in radio coverage.
"""

from datetime import datetime

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit

from skyvigil import rules
from skyvigil.functions.times import MINUTE, timestamp_literal, shift_timestamp
from skyvigil.models.motion import TIMEOUT_S, with_motion
from skyvigil.models.training import fit_classifier
from skyvigil.sources.scratch import materialize

HORIZON = 10 * MINUTE

_SPEED_SQL = "coalesce(reported_mps, ground_mps, 0)"

FEATURES = {
    "in_flight": f"{_SPEED_SQL} >= 2",
    "speed": f"log1p({_SPEED_SQL})",
    "ground_speed": f"log1p(ifnull(ground_mps, {_SPEED_SQL}))",
    "slowing": f"ifnull({_SPEED_SQL} < ground_mps / 2, false)",
    "usual_gap": f"if(gap_s <= {TIMEOUT_S}, gap_s, 0)",
    "just_returned": f"ifnull(gap_s > {TIMEOUT_S} AND gap_s <= {HORIZON.total_seconds()}, false)",
    "first_heard": f"ifnull(gap_s > {HORIZON.total_seconds()}, true)",
}


def examples(positions: DataFrame, until: datetime) -> DataFrame:
    """Return positions followed by a timeout before `until`, labelled `returned` if reports resume in time."""
    next_timestamp = col("following.event_timestamp")
    returned = next_timestamp <= shift_timestamp("event_timestamp", HORIZON)
    return materialize(
        with_motion(positions)
        .filter(
            shift_timestamp("event_timestamp", rules.SILENCE_TIMEOUT)
            < least(next_timestamp, timestamp_literal(until))
        )
        .withColumn("returned", coalesce(returned, lit(False)))
        .drop("previous", "following")
    )


def fit(labelled: DataFrame, cutoff: datetime) -> SQLTransformer:
    """Fit a model that adds `return_chance`, using examples whose horizon ends before `cutoff`."""
    training_data = labelled.filter(
        col("event_timestamp") < timestamp_literal(cutoff - HORIZON)
    )
    return fit_classifier(training_data, FEATURES, "returned", "return_chance")
