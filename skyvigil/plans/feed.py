"""Data quality and volume queries for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from skyvigil.jobs.loads import load_messages
from skyvigil.operators import diagnostics, reports, sketches
from skyvigil.plans.common import resolve_work_dir
from skyvigil.schemas import (
    ARCHIVE,
    HISTORY,
    MESSAGES,
    POSITION_KEY,
    REJECTED_REPORTS,
    REPORTS,
)
from skyvigil.sources.scratch import Scratch
from skyvigil.sources.tables import DataFolder
from skyvigil.sources.targets import Target


def report_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the reports that the store would reject to a rejects table and return them."""
    data = DataFolder(spark, data_dir)
    target = Target(f"{resolve_work_dir(spark, work_dir, 'report-check')}/rejects")
    reports_df = data.read(REPORTS)
    stored_df = data.read(HISTORY).unionByName(data.read(ARCHIVE))
    deduplicated_df = reports.deduplicate_reports(reports_df).select(
        "report_id", *POSITION_KEY
    )
    with Scratch(spark) as scratch:
        flagged_df = scratch.table(reports.with_stored_flag(deduplicated_df, stored_df))
        target.append(
            reports.get_rejected_reports(reports_df, flagged_df), REJECTED_REPORTS
        )
    return target.read(spark, REJECTED_REPORTS).select(
        "report_id", *POSITION_KEY, "reason"
    )


def queue_report_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load queue messages and return each message's status and decoded values."""
    output_dir = resolve_work_dir(spark, work_dir, "queue-load")
    messages_df = DataFolder(spark, data_dir).read(MESSAGES)
    loaded_df = load_messages(
        messages_df,
        Target(f"{output_dir}/reports"),
        Target(f"{output_dir}/dead_letters"),
    )
    source_columns = {
        "drone_id": "drone_id",
        "event_timestamp": "event_timestamp",
        "lon": "longitude",
        "lat": "latitude",
        "drone_speed_mps": "speed_mps",
    }
    value_exprs = (
        f"if(status = 'invalid', NULL, {column}) AS {alias}"
        for alias, column in source_columns.items()
    )
    return loaded_df.selectExpr("message_id", "status", *value_exprs)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid, duplicate, late and future-dated reports per arrival minute."""
    return reports.compute_feed_health(DataFolder(spark, data_dir).read(REPORTS))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting positions for the same drone and timestamp, which suggest spoofing or a shared ID."""
    return diagnostics.find_conflicts(DataFolder(spark, data_dir).read(REPORTS))


def drone_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each drone's clock offset from arrival delays and count the untimely reports it explains."""
    return diagnostics.estimate_clock_offsets(DataFolder(spark, data_dir).read(REPORTS))


def approx_active_drones(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write per-minute sketches and use them to estimate distinct drones per minute, hour and day."""
    target = Target(f"{resolve_work_dir(spark, work_dir, 'active-drones')}/sketches")
    positions_df = reports.get_valid_positions(
        DataFolder(spark, data_dir).read(REPORTS)
    )
    target.append(sketches.drone_sketches(positions_df), sketches.DRONE_SKETCHES)
    return sketches.active_drones(target.read(spark, sketches.DRONE_SKETCHES))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the gaps between a drone's reports, to help tune the timeout."""
    return sketches.compute_gap_quantiles(
        reports.get_accepted_positions(DataFolder(spark, data_dir).read(REPORTS))
    )


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drones that send a disproportionate share of each hour's reports (heavy hitters)."""
    return sketches.find_heavy_hitters(DataFolder(spark, data_dir).read(REPORTS))
