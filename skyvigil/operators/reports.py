"""Validate and deduplicate reports, and assign rejection reasons.

A report is *valid* if it has all its fields and its coordinates are in range. Of the valid reports
for one drone and timestamp, the first to arrive is *accepted*. Rows with the same `report_id` are
duplicates of one report.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when, xxhash64

from skyvigil import rules
from skyvigil.functions.geo import is_valid_coordinate, point
from skyvigil.functions.times import MINUTE, to_micros, micros_between, period_start
from skyvigil.operators.joins import is_broadcastable, skew_join
from skyvigil.operators.sequences import first_per_key
from skyvigil.operators.sieve import BloomFilter
from skyvigil.schemas import ARRIVAL_ORDER, POSITION_KEY, REPORTS
from skyvigil.sources.report_files import CORRUPT_RECORD_COLUMN
from skyvigil.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_compact,
)


def with_invalid_reason(
    reports: DataFrame, tolerance: timedelta | None = None
) -> DataFrame:
    """Add a `reason` column naming the first failed validation rule, or null for a valid report.

    The rules apply in the order `unreadable`, `null_field`, `bad_coordinate`. If `tolerance` is set,
    a report whose event time and arrival time differ by more than that is `untimely`.
    """
    failures = (
        when(~condition, reason)
        for reason, condition in _build_validation_rules(reports, tolerance).items()
    )
    return reports.withColumn("reason", coalesce(*failures))


def filter_valid_reports(
    reports: DataFrame, tolerance: timedelta | None = None
) -> DataFrame:
    """Return the valid reports. The rules are applied as plain filters to allow predicate pushdown."""
    for condition in _build_validation_rules(reports, tolerance).values():
        reports = reports.filter(condition)
    return reports


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return the first valid report to arrive for each drone and timestamp, in the input schema."""
    # Feeds are nearly in time order and timestamps rarely tie, so sorting by time first is fastest.
    return first_per_key(
        filter_valid_reports(reports), ["event_timestamp", "drone_id"], ARRIVAL_ORDER
    )


def split_suspect_reports(
    reports: DataFrame, stored: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split reports into suspect rows that need further checks and clean rows that can be accepted.

    Clean rows are valid and share their position key with no other report or `stored` row. In a large
    feed nearly all rows are clean, and only key hashes are shuffled. A small feed is all treated as suspect.
    """
    if is_broadcastable(reports):
        return reports, reports.filter("false")
    valid = filter_valid_reports(reports)
    key_hash = xxhash64(col("drone_id").cast("bigint"), "event_timestamp")
    hashes = valid.select(key_hash.alias("position"), lit(True).alias("reported"))
    if stored is not None:
        hashes = hashes.union(stored.select(key_hash, lit(False)))
    duplicate_flags = hashes.groupBy("position").agg(
        expr("count(*) > 1 AND any(reported) AS contested")
    )
    duplicate_hashes, count = materialize_with_count(
        duplicate_flags.filter("contested").select("position")
    )
    possible_duplicates, clean = BloomFilter(
        duplicate_hashes, col("position"), count
    ).split(valid, key_hash)
    invalid = (
        with_invalid_reason(reports)
        .filter("reason IS NOT NULL")
        .select(*reports.columns)
    )
    return materialize_compact(possible_duplicates.union(invalid)), clean


def to_positions(reports: DataFrame) -> DataFrame:
    """Convert reports to the history schema, retaining `received_at` and `report_id`."""
    return reports.select(
        *POSITION_KEY,
        point(lon="longitude", lat="latitude").alias("drone_location"),
        expr("speed_mps AS drone_speed_mps"),
        expr("int(NULL) AS location_is_stale"),
        *ARRIVAL_ORDER,
    )


def get_valid_positions(reports: DataFrame) -> DataFrame:
    """Return the valid reports as positions, including duplicates.

    This saves a shuffle for operators that deduplicate in their own aggregation.
    """
    return to_positions(filter_valid_reports(reports))


def get_accepted_positions(reports: DataFrame) -> DataFrame:
    """Return the accepted reports as positions, at most one per drone and timestamp."""
    return to_positions(deduplicate_reports(reports))


def with_stored_flag(first_arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an `already_stored` flag that is true if the report's drone and timestamp exist in `stored`."""
    stored_keys = (
        stored.select(*POSITION_KEY).distinct().withColumn("already_stored", lit(True))
    )
    return first_arrivals.join(stored_keys, POSITION_KEY, "left").fillna(
        {"already_stored": False}
    )


def get_rejected_reports(
    reports: DataFrame, first_arrivals: DataFrame, tolerance: timedelta | None = None
) -> DataFrame:
    """Return each rejected report once, with all its columns and a `reason`.

    If `first_arrivals` has been passed through `with_stored_flag`, every valid report for a stored
    position is rejected as `already_stored`. Any other valid report that is not a first arrival is
    rejected as `duplicate_key`.
    """
    invalid = (
        with_invalid_reason(reports, tolerance).filter("reason IS NOT NULL").distinct()
    )
    valid = filter_valid_reports(reports, tolerance).select(*REPORTS.columns)
    if "already_stored" in first_arrivals.columns:
        rejected = materialize(
            _exclude_reports(valid, first_arrivals.filter("NOT already_stored"))
        )
        replayed = first_arrivals.filter("already_stored").selectExpr(
            *POSITION_KEY, "'already_stored' AS reason"
        )
        duplicates = skew_join(rejected, replayed, POSITION_KEY, "left").fillna(
            {"reason": "duplicate_key"}
        )
    else:
        duplicates = _exclude_reports(valid, first_arrivals).withColumn(
            "reason", lit("duplicate_key")
        )
    aligned_duplicates = duplicates.withColumn(
        CORRUPT_RECORD_COLUMN, expr("string(NULL)")
    )
    return invalid.unionByName(aligned_duplicates, allowMissingColumns=True)


def compute_feed_health(
    reports: DataFrame, late_after: timedelta = rules.CLOCK_TOLERANCE
) -> DataFrame:
    """Compute row counts by outcome and delay metrics for each arrival minute."""
    minute = period_start("received_at", MINUTE).alias("arrival_minute")
    arrivals = (
        with_invalid_reason(reports)
        .groupBy(minute)
        .agg(expr("count(*) AS received"), expr("count(reason) AS invalid"))
    )
    delays = (
        deduplicate_reports(reports)
        .withColumn("delay", micros_between("event_timestamp", "received_at"))
        .groupBy(minute)
        .agg(
            expr("count(*) AS accepted"),
            expr(f"count_if(delay > {to_micros(late_after)}) AS late"),
            expr("count_if(delay < 0) AS ahead"),
            expr("max(delay) AS max_delay_micros"),
        )
    )
    return (
        arrivals.join(delays, "arrival_minute", "left")
        .fillna(0, ["accepted", "late", "ahead"])
        .selectExpr(
            "arrival_minute",
            "received",
            "invalid",
            "accepted",
            "received - invalid - accepted AS repeated",
            "late",
            "ahead",
            "max_delay_micros",
        )
    )


def _exclude_reports(reports: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the distinct reports not in `accepted`. For a large feed, only IDs are shuffled to find them."""
    if is_broadcastable(reports):
        return reports.dropDuplicates(["report_id"]).join(
            accepted, "report_id", "left_anti"
        )
    # Duplicates are combined before each shuffle, so every ID that reaches a join is unique.
    flagged_ids = reports.selectExpr("report_id", "false AS won").union(
        accepted.selectExpr("report_id", "true")
    )
    outcomes = flagged_ids.groupBy("report_id").agg(expr("any(won) AS won"))
    rejected_ids, count = materialize_with_count(
        outcomes.filter("NOT won").select("report_id")
    )
    key = col("report_id").cast("bigint")
    candidates, _ = BloomFilter(rejected_ids, key, count).split(reports, key)
    return candidates.dropDuplicates(["report_id"]).join(rejected_ids, "report_id")


def _build_validation_rules(
    reports: DataFrame, tolerance: timedelta | None
) -> dict[str, Column]:
    """Return the conditions a valid report must meet, in order, keyed by rejection reason."""
    checks = (
        {"unreadable": isnull(CORRUPT_RECORD_COLUMN)}
        if CORRUPT_RECORD_COLUMN in reports.columns
        else {}
    )
    checks["null_field"] = expr(f"NOT ({REPORTS.lacks_value})")
    checks["bad_coordinate"] = is_valid_coordinate(lon="longitude", lat="latitude")
    if tolerance is not None:
        delay = micros_between("event_timestamp", "received_at")
        checks["untimely"] = F.abs(delay) <= to_micros(tolerance)
    return checks
