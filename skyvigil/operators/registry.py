"""Maintain the registry, which stores each drone's deadline: the time after which it counts as missing.

A report sets (arms) the drone's deadline. Declaring the drone missing sets the deadline to null,
so each timeout raises only one alert.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from skyvigil import rules
from skyvigil.functions.times import timestamp_literal, shift_timestamp
from skyvigil.operators.views import latest_drone_activity


def upsert_drones(
    drones: DataFrame,
    history: DataFrame,
    positions: DataFrame,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
) -> DataFrame:
    """Upsert drones from new positions, adding an `outcome` of `inserted`, `rearmed` or `unchanged`.

    Only a position newer than the drone's stored history resets its deadline. Otherwise a late report
    would reactivate a missing drone and raise a duplicate alert for the same timeout.
    """
    latest_incoming = latest_drone_activity(positions).toDF("drone_id", "newest")
    latest_stored = latest_drone_activity(history).toDF("drone_id", "newest_stored")
    outcome = """CASE WHEN registered IS NULL THEN 'inserted'
                      WHEN newest IS NULL OR newest <= newest_stored THEN 'unchanged'
                      ELSE 'rearmed' END"""
    deadline = when(
        col("outcome") == "unchanged", col("declare_missing_date")
    ).otherwise(shift_timestamp("newest", timeout))
    return (
        drones.withColumn("registered", lit(True))
        .join(
            latest_incoming.join(latest_stored, "drone_id", "left"), "drone_id", "full"
        )
        .withColumn("outcome", expr(outcome))
        .select("drone_id", deadline.alias("declare_missing_date"), "outcome")
    )


def to_missing_registry_rows(alerts: DataFrame) -> DataFrame:
    """Return registry rows that mark the drones in `alerts` as missing."""
    return alerts.selectExpr("drone_id", "timestamp(NULL) AS declare_missing_date")


def build_registry_as_of(
    history: DataFrame, as_of: datetime, timeout: timedelta = rules.SILENCE_TIMEOUT
) -> DataFrame:
    """Build the registry from `history`, setting deadlines that expired before `as_of` to null."""
    deadline = shift_timestamp("event_timestamp", timeout)
    active_deadline = when(deadline >= timestamp_literal(as_of), deadline)
    return latest_drone_activity(history).select(
        "drone_id", active_deadline.alias("declare_missing_date")
    )


def audit_consistency(
    drones: DataFrame,
    history: DataFrame,
    archive: DataFrame,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
    keep: int = rules.RETAINED_REPORTS,
) -> DataFrame:
    """Cross-check the registry, recent history and archive, returning one row per drone and `problem`."""
    history_stats = history.groupBy("drone_id").agg(
        expr("count(*) AS held"),
        expr("min(event_timestamp) AS oldest"),
        shift_timestamp("max(event_timestamp)", timeout).alias("due"),
    )
    archive_stats = (
        archive.groupBy("drone_id", "event_timestamp")
        .agg(expr("count(*) AS copies"))
        .groupBy("drone_id")
        .agg(
            expr("max(event_timestamp) AS last_archived"),
            expr("max(copies) AS most_copies"),
        )
    )
    checks = {
        "no_history": "registered AND held IS NULL",
        "unregistered": "registered IS NULL",
        "wrong_deadline": "declare_missing_date != due",
        "too_many_rows": f"held > {keep}",
        "archive_overlap": "last_archived >= oldest",
        "archived_twice": "most_copies > 1",
    }
    problems_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in checks.items()
    )
    return (
        drones.withColumn("registered", lit(True))
        .join(history_stats, "drone_id", "full")
        .join(archive_stats, "drone_id", "full")
        .selectExpr("drone_id", f"explode(array({problems_sql})) AS problem")
        .filter("problem IS NOT NULL")
    )
