"""Queries for drone movement and proximity."""

from pyspark.sql import DataFrame, SparkSession

from skyvigil.operators import proximity, tracks
from skyvigil.operators.reports import get_accepted_positions, get_valid_positions
from skyvigil.schemas import REPORTS
from skyvigil.sources.tables import DataFolder


def flight_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each drone's reports into flights at reporting gaps and summarize each flight."""
    return tracks.summarize_flights(
        get_accepted_positions(DataFolder(spark, data_dir).read(REPORTS))
    )


def implausible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically implausible position jumps, which suggest glitches, spoofing or a shared ID."""
    return tracks.find_implausible_jumps(
        get_accepted_positions(DataFolder(spark, data_dir).read(REPORTS))
    )


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of drones within 50 metres of each other in the same time bucket."""
    return proximity.find_close_approaches(
        get_valid_positions(DataFolder(spark, data_dir).read(REPORTS))
    )


def drone_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of drones flying together, so their alerts can be treated as one incident."""
    return proximity.detect_swarms(
        get_valid_positions(DataFolder(spark, data_dir).read(REPORTS))
    )
