"""Queries that bootstrap a store, ingest reports into it and read from it."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyvigil import rules
from skyvigil.jobs import lookups
from skyvigil.jobs.ingest import IngestJob, ingest_files
from skyvigil.jobs.setup import attach, bootstrap
from skyvigil.operators.history import whole_history
from skyvigil.plans.common import WATCH_START, resolve_work_dir
from skyvigil.schemas import (
    ARCHIVE,
    DRONES,
    HISTORY,
    INCURSIONS,
    POSITION_KEY,
    REPORTS,
    ZONES,
)
from skyvigil.sources.scratch import scratch_scope
from skyvigil.sources.tables import DataFolder
from skyvigil.sources.targets import Outputs

QUIET_SINCE = WATCH_START - rules.SILENCE_TIMEOUT

# Broadcast the two per-minute views, whose size is bounded by the time range. A shuffle join would be
# skewed because all missing drones share the null join key.
FLEET_OVERVIEW = """
SELECT /*+ BROADCAST(activity, peers) */ drone_id,
       latest.event_timestamp AS latest_report,
       latest.event_timestamp < ? AS quiet,
       activity.how_many AS minute_reports,
       peers.how_many AS deadline_peers,
       (SELECT declare_missing_date FROM missing_drone_maxdate) AS max_deadline
FROM drones
JOIN latest_drone_activity latest USING (drone_id)
JOIN drone_activity activity
  ON activity.activity_minute = date_trunc('minute', latest.event_timestamp)
JOIN missing_drone_stats peers
  ON peers.declare_missing_date <=> date_trunc('minute', drones.declare_missing_date)
"""


def store_bootstrap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap a store twice to simulate a restart, and return the row counts of its tables and views."""
    store_path = f"{resolve_work_dir(spark, work_dir, 'bootstrap')}/store"
    bootstrap(spark, data_dir, store_path)
    reopened_store = bootstrap(spark, data_dir, store_path)
    counts = (
        df.selectExpr(f"'{name}' AS object_name", "count(*) AS row_count")
        for name, df in lookups.get_tables_and_views(reopened_store.snapshot()).items()
    )
    return reduce(DataFrame.union, counts)


def report_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the full feed into a store as one batch, and return a per-drone summary of the changes."""
    data = DataFolder(spark, data_dir)
    job_dir = resolve_work_dir(spark, work_dir, "ingest")
    store = attach(data, f"{job_dir}/store")
    return ingest_files(
        spark, data.location(REPORTS), store.path, f"{job_dir}/outputs"
    ).summary()


def report_ingest_resumable(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the feed in hourly batches with a simulated failure, and return all stored positions.

    The job is interrupted after its second batch is written but before that batch is committed. It
    then resumes on the full feed, including the batch it has already committed.
    """
    data = DataFolder(spark, data_dir)
    job_dir = resolve_work_dir(spark, work_dir, "hourly-ingest")
    job = IngestJob(
        attach(data, f"{job_dir}/store"), Outputs.under(f"{job_dir}/outputs")
    )
    reports = data.read(REPORTS)
    with scratch_scope(spark):
        for batch, should_commit in zip(job.pending(reports), (True, False)):
            transaction = job.store.begin()
            job.stage_pending(transaction, batch)
            if should_commit:
                transaction.commit()
    job.catch_up(reports)

    snapshot = job.store.snapshot()
    alert_counts = (
        job.outputs.incursions.read(spark, INCURSIONS).groupBy(*POSITION_KEY).count()
    )
    return (
        whole_history(snapshot.read(HISTORY), snapshot.read(ARCHIVE))
        .join(alert_counts, POSITION_KEY, "left")
        .selectExpr(*POSITION_KEY, "tier", "ifnull(count, 0) AS incursions")
    )


def get_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the fleet status as one table: per-minute `activity` rows, then the `missing` count."""
    store_path = f"{resolve_work_dir(spark, work_dir, 'status')}/store"
    status = lookups.get_status(
        attach(DataFolder(spark, data_dir), store_path, [DRONES, HISTORY])
    )
    # The unpartitioned window is safe: with one row per minute, its size is bounded by the time range.
    activity = status.activity.selectExpr(
        "'activity' AS section",
        "bigint(row_number() OVER (ORDER BY last_active)) AS row_no",
        "*",
    )
    return activity.union(
        status.missing.selectExpr("'missing'", "1", "NULL", "how_many")
    )


def sql_views(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: datetime = QUIET_SINCE,
) -> DataFrame:
    """Run `FLEET_OVERVIEW` on a store's views, returning each drone's peer counts and inactivity flag."""
    store_path = f"{resolve_work_dir(spark, work_dir, 'sql')}/store"
    store = attach(DataFolder(spark, data_dir), store_path, [ZONES, DRONES, HISTORY])
    return lookups.run_sql(store, FLEET_OVERVIEW, [since])
