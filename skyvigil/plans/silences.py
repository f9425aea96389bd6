"""Queries for drone silences (reporting gaps), detected from the report log alone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyvigil.functions.times import MINUTE
from skyvigil.operators import silences
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.reports import get_valid_positions
from skyvigil.plans.common import FLAT_POSITION, WATCH_END, WATCH_START
from skyvigil.schemas import POSITION_KEY, REPORTS, ZONES
from skyvigil.sources.tables import DataFolder


def missing_alerts(
    spark: SparkSession, data_dir: str, until: datetime = WATCH_END
) -> DataFrame:
    """Return one row per silence, with the last position reported before it."""
    silence_starts = silences.detect_silences(
        _read_valid_positions(spark, data_dir), until
    )
    return silence_starts.select(*FLAT_POSITION, "location_is_stale")


def missing_inside_zones(
    spark: SparkSession, data_dir: str, until: datetime = WATCH_END
) -> DataFrame:
    """Return the silences that began inside a stored zone, with the time reporting resumed."""
    geofence = Geofence(DataFolder(spark, data_dir).read(ZONES))
    hits = geofence.hits(
        silences.detect_silences(_read_valid_positions(spark, data_dir), until)
    )
    return hits.select(
        *POSITION_KEY, "location_name", "distance_from_metres", "resumed_at"
    )


def drone_outage_summary(
    spark: SparkSession, data_dir: str, until: datetime = WATCH_END
) -> DataFrame:
    """Return each drone's outage count, recovery count, and total and longest outage duration."""
    return silences.summarize_outages(_read_valid_positions(spark, data_dir), until)


def timeout_backtest(
    spark: SparkSession, data_dir: str, until: datetime = WATCH_END
) -> DataFrame:
    """Count the alerts and quick recoveries for each candidate timeout."""
    return silences.backtest_timeouts(_read_valid_positions(spark, data_dir), until)


def status_timeline(
    spark: SparkSession,
    data_dir: str,
    since: datetime = WATCH_START,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Count reporting, armed (deadline pending) and missing drones at the end of each monitored minute."""
    return silences.build_status_timeline(
        _read_valid_positions(spark, data_dir), since + MINUTE, until
    )


def silence_hotspots(
    spark: SparkSession, data_dir: str, until: datetime = WATCH_END
) -> DataFrame:
    """Find connected areas where several drones stopped reporting, such as radio dead zones and landing sites."""
    return silences.find_hotspots(
        silences.detect_silences(_read_valid_positions(spark, data_dir), until)
    )


def _read_valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_positions(DataFolder(spark, data_dir).read(REPORTS))
