"""Queries that train and save a model on the first part of the monitoring period, then score the rest.

The model is saved as `model` in the work directory and can be loaded with `SQLTransformer.load`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyvigil.functions.times import timestamp_literal
from skyvigil.models import incursion_risk, missing_return, next_position, rogue_drones
from skyvigil.operators.reports import get_accepted_positions
from skyvigil.plans.common import WATCH_END, WATCH_START, resolve_work_dir
from skyvigil.schemas import POSITION_KEY, REPORTS, ZONES
from skyvigil.sources.tables import DataFolder

MID_WATCH = WATCH_START + (WATCH_END - WATCH_START) / 2


def incursion_risk_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = MID_WATCH,
) -> DataFrame:
    """Return the predicted incursion risk and actual outcome for each holdout report outside all zones."""
    data = DataFolder(spark, data_dir)
    examples = incursion_risk.build_examples(
        get_accepted_positions(data.read(REPORTS)), data.read(ZONES)
    )
    model = incursion_risk.fit(examples, cutoff)
    model.save(f"{resolve_work_dir(spark, work_dir, 'incursion-risk')}/model")
    holdout = examples.filter(col("event_timestamp") >= timestamp_literal(cutoff))
    return model.transform(holdout).select(*POSITION_KEY, "entered", "risk")


def missing_return_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = MID_WATCH,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Return the quick-recovery probability and label for each holdout silence with a known outcome."""
    positions = get_accepted_positions(DataFolder(spark, data_dir).read(REPORTS))
    examples = missing_return.examples(positions, until)
    model = missing_return.fit(examples, cutoff)
    model.save(f"{resolve_work_dir(spark, work_dir, 'missing-return')}/model")
    holdout = examples.filter(
        col("event_timestamp").between(
            timestamp_literal(cutoff), timestamp_literal(until - missing_return.HORIZON)
        )
    )
    return model.transform(holdout).select(*POSITION_KEY, "returned", "return_chance")


def next_position_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = MID_WATCH,
) -> DataFrame:
    """Predict the drone's next reported position for each mid-flight holdout report."""
    examples = next_position.examples(
        get_accepted_positions(DataFolder(spark, data_dir).read(REPORTS))
    )
    model = next_position.fit(examples, cutoff)
    model.save(f"{resolve_work_dir(spark, work_dir, 'next-position')}/model")
    holdout = examples.filter(col("event_timestamp") >= timestamp_literal(cutoff))
    return next_position.predict(model, holdout).selectExpr(
        *POSITION_KEY,
        "next_timestamp",
        "predicted_location.lon AS predicted_lon",
        "predicted_location.lat AS predicted_lat",
    )


def rogue_drone_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Fit and save a fleet-wide baseline, then return each drone's features and anomaly score."""
    data = DataFolder(spark, data_dir)
    features = rogue_drones.examples(
        get_accepted_positions(data.read(REPORTS)), data.read(ZONES), until
    )
    baseline = rogue_drones.fit(features)
    baseline.save(
        spark, f"{resolve_work_dir(spark, work_dir, 'rogue-drones')}/norms.json"
    )
    return rogue_drones.score(baseline, features)
