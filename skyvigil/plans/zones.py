"""Queries on the exclusion zones."""

from pyspark.sql import DataFrame, SparkSession

from skyvigil.jobs.setup import attach
from skyvigil.jobs.zones import ZONE_VERSIONS, apply_zone_updates
from skyvigil.operators import overlaps, zones
from skyvigil.operators.history import get_latest_positions
from skyvigil.operators.nearest import find_nearest_zones
from skyvigil.plans.common import resolve_work_dir
from skyvigil.schemas import HISTORY, REJECTED_UPDATES, ZONE_UPDATES, ZONES
from skyvigil.sources.scratch import materialize
from skyvigil.sources.tables import DataFolder
from skyvigil.sources.targets import Target


def zone_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the zone updates into a store and return the resulting zones."""
    data = DataFolder(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir, "zone-upsert")
    store = attach(data, f"{base_dir}/store", [ZONES])
    apply_zone_updates(store, data.read(ZONE_UPDATES), Target(f"{base_dir}/rejects"))
    zones_df = store.snapshot().read(ZONES)
    return zones_df.selectExpr(
        "location_name", f"{zones.CENTRE}.*", f"{zones.RADIUS} AS radius_m"
    )


def zone_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge updates into a store's zone history (SCD Type 2) and return each version with its validity period."""
    data = DataFolder(spark, data_dir)
    base_dir = resolve_work_dir(spark, work_dir, "zone-history")
    store = attach(data, f"{base_dir}/store", [ZONES])
    apply_zone_updates(
        store,
        data.read(ZONE_UPDATES),
        Target(f"{base_dir}/rejects"),
        keep_versions=True,
    )
    geometry_exprs = [f"{zones.CENTRE}.*", f"{zones.RADIUS} AS radius_m"]
    versions_df = store.snapshot().read(ZONE_VERSIONS)
    return versions_df.selectExpr(
        "location_name",
        "version_no",
        *geometry_exprs,
        "update_id",
        "valid_from",
        "valid_to",
    )


def zone_update_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write invalid zone updates to a rejects table and return them with their rejection reason."""
    rejects = Target(
        f"{resolve_work_dir(spark, work_dir, 'zone-update-check')}/rejects"
    )
    rejects.append(
        zones.get_rejected_updates(DataFolder(spark, data_dir).read(ZONE_UPDATES)),
        REJECTED_UPDATES,
    )
    return rejects.read(spark, REJECTED_UPDATES).select(
        "update_id", "location_name", "reason"
    )


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of current zones that overlap and can therefore raise two alerts for one report."""
    return overlaps.find_overlaps(
        materialize(_load_current_zones(DataFolder(spark, data_dir)))
    )


def zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current zone with its no-fly area (connected component of overlapping zones)."""
    return overlaps.groups(
        materialize(_load_current_zones(DataFolder(spark, data_dir)))
    )


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current zone whose boundary is nearest to each drone's last known position."""
    data = DataFolder(spark, data_dir)
    return find_nearest_zones(
        get_latest_positions(data.read(HISTORY)), _load_current_zones(data)
    )


def _load_current_zones(data: DataFolder) -> DataFrame:
    return zones.upsert_zones(data.read(ZONES), data.read(ZONE_UPDATES))
