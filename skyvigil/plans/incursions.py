"""Queries for drone incursions into exclusion zones."""

from pyspark.sql import DataFrame, SparkSession

from skyvigil.operators import geofence, incidents
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.reports import get_accepted_positions
from skyvigil.operators.zones import get_latest_updates, upsert_zones
from skyvigil.schemas import POSITION_KEY, REPORTS, ZONE_UPDATES, ZONES
from skyvigil.sources.scratch import materialize
from skyvigil.sources.tables import DataFolder


def incursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted report inside a stored zone, with the zone's centre and the distance to it."""
    data = DataFolder(spark, data_dir)
    hits_df = Geofence(data.read(ZONES)).hits(
        get_accepted_positions(data.read(REPORTS))
    )
    return hits_df.selectExpr(
        *POSITION_KEY,
        "location_latlong.*",
        "drone_speed_mps",
        "location_name",
        "distance_from_metres",
        "drone_location.lon AS drone_lon",
        "drone_location.lat AS drone_lat",
    )


def incursions_many_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all zone updates and return each accepted report inside a zone. Supports any number of zones."""
    data = DataFolder(spark, data_dir)
    zones_df = materialize(upsert_zones(data.read(ZONES), data.read(ZONE_UPDATES)))
    hits_df = Geofence(zones_df).hits(get_accepted_positions(data.read(REPORTS)))
    return hits_df.select(
        *POSITION_KEY, "drone_speed_mps", "location_name", "distance_from_metres"
    )


def incursion_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incursions into one incident per drone visit to a stored zone."""
    data = DataFolder(spark, data_dir)
    return incidents.sessionize_visits(
        get_accepted_positions(data.read(REPORTS)), Geofence(data.read(ZONES))
    )


def zone_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incursions by stored zone and hour, with a total row for every zone."""
    data = DataFolder(spark, data_dir)
    return incidents.summarize_hourly(
        get_accepted_positions(data.read(REPORTS)), Geofence(data.read(ZONES))
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drones by entry count for each stored zone."""
    data = DataFolder(spark, data_dir)
    return incidents.rank_repeat_offenders(
        get_accepted_positions(data.read(REPORTS)), Geofence(data.read(ZONES))
    )


def zone_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each zone's latest update adds or removes across the report log."""
    data = DataFolder(spark, data_dir)
    updates_df = materialize(get_latest_updates(data.read(ZONE_UPDATES)))
    return geofence.compute_change_impact(
        get_accepted_positions(data.read(REPORTS)), data.read(ZONES), updates_df
    )


def zone_crossings_between_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track segments that cross a stored zone with neither endpoint inside it."""
    data = DataFolder(spark, data_dir)
    return geofence.find_crossings(
        get_accepted_positions(data.read(REPORTS)), data.read(ZONES)
    )
