"""Data quality checks that detect faulty senders: conflicting positions and clock offsets."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

from skyvigil import rules
from skyvigil.functions.geo import distance_m, point
from skyvigil.functions.times import to_micros, micros_between
from skyvigil.operators.joins import skew_join
from skyvigil.operators.reports import deduplicate_reports, filter_valid_reports
from skyvigil.schemas import POSITION_KEY, REPORTS
from skyvigil.sources.scratch import materialize, materialize_with_count

# Number of low-order bits ignored in each pass of the radix selection that finds the median.
_RADIX_SHIFTS = (34, 17, 0)


def find_conflicts(reports: DataFrame) -> DataFrame:
    """Return one row per drone and timestamp whose valid reports have conflicting positions.

    Each row has the counts of distinct `reports` and `positions`, the accepted report's ID and position,
    and `farthest_metres`, the maximum distance from the accepted position to a conflicting one.
    """
    valid_reports = filter_valid_reports(reports).select(*REPORTS.columns)
    has_conflict = "min(latitude) < max(latitude) OR min(longitude) < max(longitude)"
    conflict_keys, key_count = materialize_with_count(
        valid_reports.groupBy(*POSITION_KEY)
        .agg(expr(f"{has_conflict} AS differ"))
        .filter("differ")
        .drop("differ")
    )
    conflicts = materialize(
        skew_join(
            valid_reports,
            conflict_keys,
            POSITION_KEY,
            "left_semi",
            right_rows=key_count,
        ).distinct()
    )
    position = point(lon="longitude", lat="latitude")
    accepted = deduplicate_reports(conflicts).select(
        *POSITION_KEY, "report_id", position.alias("accepted")
    )
    position_counts = (
        conflicts.groupBy(*POSITION_KEY, "latitude", "longitude")
        .count()
        .withColumn("claimed", position)
    )
    return (
        skew_join(position_counts, accepted, POSITION_KEY, right_rows=key_count)
        .groupBy(*POSITION_KEY)
        .agg(
            expr("sum(count) AS reports"),
            expr("count(*) AS positions"),
            expr("any_value(report_id) AS accepted_report_id"),
            expr("any_value(accepted.lon) AS lon"),
            expr("any_value(accepted.lat) AS lat"),
            floor(F.max(distance_m("accepted", "claimed"))).alias("farthest_metres"),
        )
    )


def estimate_clock_offsets(
    reports: DataFrame, tolerance: timedelta = rules.CLOCK_TOLERANCE
) -> DataFrame:
    """Estimate each drone's clock offset (event time minus arrival time) from its accepted reports.

    `clock_offset_micros` is the exact lower median. `explained_by_clock` counts the reports
    outside `tolerance` that would be within it after correcting for that offset.
    """
    offset = micros_between("received_at", "event_timestamp").alias("ahead")
    offsets = materialize(deduplicate_reports(reports).select("drone_id", offset))
    tolerance_micros = to_micros(tolerance)
    medians, drone_count = _lower_medians(offsets)
    return (
        skew_join(offsets, medians, ["drone_id"], right_rows=drone_count)
        .groupBy("drone_id")
        .agg(
            expr("count(*) AS reports"),
            expr("any_value(median) AS clock_offset_micros"),
            expr("min(ahead) AS min_offset_micros"),
            expr("max(ahead) AS max_offset_micros"),
            expr(f"count_if(ahead > {tolerance_micros}) AS untimely_ahead"),
            expr(f"count_if(ahead < -{tolerance_micros}) AS untimely_late"),
            expr(
                f"count_if(abs(ahead) > {tolerance_micros} AND abs(ahead - median) <= {tolerance_micros}) AS explained_by_clock"
            ),
        )
    )


def _lower_medians(offsets: DataFrame) -> tuple[DataFrame, int]:
    """Return each drone's lower `median` of `ahead` and the drone count, without moving its values to one task.

    Uses radix selection: each pass buckets values by their high bits and keeps the bucket with the median.
    """
    candidates = offsets.withColumn("wanted", expr("bigint(NULL)"))
    for shift in _RADIX_SHIFTS:
        median_buckets, drone_count = materialize_with_count(
            candidates.groupBy(
                "drone_id", "wanted", expr(f"shiftright(ahead, {shift}) AS median")
            )
            .count()
            .selectExpr(
                "drone_id",
                "median",
                "count",
                """ifnull(wanted, (sum(count) OVER (PARTITION BY drone_id) + 1) div 2)
                   - sum(count) OVER (PARTITION BY drone_id ORDER BY median) + count AS wanted""",
            )
            .filter("wanted BETWEEN 1 AND count")
            .drop("count")
        )
        joined = skew_join(
            offsets, median_buckets, ["drone_id"], right_rows=drone_count
        )
        candidates = joined.filter(f"shiftright(ahead, {shift}) = median").drop(
            "median"
        )
    return median_buckets.drop("wanted"), drone_count
