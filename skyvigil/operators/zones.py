"""Exclusion zones: update validation, upserts by name and version history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from skyvigil import rules
from skyvigil.functions.evaluation import evaluate_once
from skyvigil.functions.times import timestamp_literal
from skyvigil.functions.wkt import point_from_wkt
from skyvigil.operators.sequences import (
    first_per_key,
    with_adjacent_rows,
    with_row_number,
)
from skyvigil.schemas import ZONE_UPDATES, ZONES
from skyvigil.sources.scratch import materialize

CENTRE = "location_latlong"
RADIUS = "location_exclusion_zone_radius_m"


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return invalid updates with a `reason`: `null_field`, `name_too_long` or `bad_point`."""
    return _validate_updates(updates).filter("reason IS NOT NULL").drop(CENTRE)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each zone name, in the `ZONES` schema."""
    latest = first_per_key(
        _filter_valid_updates(updates),
        ["location_name"],
        ["updated_at DESC", "update_id DESC"],
    )
    return latest.select(*ZONES.columns)


def upsert_zones(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `zones`, matching on exact name. Invalid updates are ignored."""
    versions = _filter_valid_updates(updates).unionByName(
        zones, allowMissingColumns=True
    )
    order_by = ["updated_at DESC NULLS LAST", "update_id DESC"]
    return first_per_key(versions, ["location_name"], order_by).select(*ZONES.columns)


def build_change_log(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored zones and updates. Stored zones have a null `update_id`; invalid updates have a null name."""
    parsed = _validate_updates(updates).withColumn(
        "location_name", expr("if(reason IS NULL, location_name, NULL)")
    )
    entries = parsed.withColumnRenamed("radius_m", RADIUS).select(
        *ZONES.columns, "updated_at", "update_id"
    )
    return entries.unionByName(zones, allowMissingColumns=True)


def zone_versions(change_log: DataFrame) -> DataFrame:
    """Build SCD Type 2 zone history from `build_change_log` output, with [`valid_from`, `valid_to`) intervals.

    `valid_from` is null for a stored zone, and `valid_to` is null for a zone's current version. Among
    updates with the same timestamp, the highest id wins. No-op updates do not create a version.
    """
    window_args = {"key": ["location_name"], "time": "since"}
    effective_from = coalesce("updated_at", timestamp_literal(datetime.min))
    valid_entries = change_log.filter("location_name IS NOT NULL")
    deduplicated = first_per_key(
        valid_entries, ["location_name", "updated_at"], ["update_id DESC"]
    )
    is_unchanged = " AND ".join(
        f"previous.{field} = {field}"
        for field in (f"{CENTRE}.lon", f"{CENTRE}.lat", RADIUS)
    )
    with_previous = with_adjacent_rows(
        deduplicated.withColumn("since", effective_from),
        previous=[CENTRE, RADIUS],
        **window_args,
    )
    changes = materialize(
        with_previous.filter(f"({is_unchanged}) IS NOT TRUE").select(
            *change_log.columns
        )
    )
    versions = with_row_number(
        changes.withColumn("since", effective_from), "version_no", **window_args
    )
    return with_adjacent_rows(
        versions, following=["updated_at"], **window_args
    ).selectExpr(
        *ZONES.columns,
        "version_no",
        "update_id",
        "updated_at AS valid_from",
        "following.updated_at AS valid_to",
    )


def _validate_updates(updates: DataFrame) -> DataFrame:
    reason = f"""CASE
        WHEN {ZONE_UPDATES.lacks_value} THEN 'null_field'
        WHEN length(location_name) > {rules.MAX_ZONE_NAME_LENGTH} THEN 'name_too_long'
        WHEN {CENTRE} IS NULL THEN 'bad_point'
    END"""
    parsed = updates.withColumn(CENTRE, evaluate_once(point_from_wkt("location_wkt")))
    return parsed.withColumn("reason", expr(reason))


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    valid = _validate_updates(updates).filter("reason IS NULL")
    return valid.withColumnRenamed("radius_m", RADIUS).select(
        *ZONES.columns, "updated_at", "update_id"
    )
