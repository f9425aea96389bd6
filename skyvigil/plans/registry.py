"""Queries for registry deadlines and the sweeps that alert on overdue drones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyvigil.functions.times import MINUTE
from skyvigil.jobs.setup import attach
from skyvigil.jobs.sweeps import sweep_once, sweep_overdue, sweep_until_drained
from skyvigil.operators import registry, sweeps, views
from skyvigil.operators.reports import get_valid_positions
from skyvigil.plans.common import FLAT_POSITION, WATCH_START, resolve_work_dir
from skyvigil.schemas import ARCHIVE, DRONES, HISTORY, REPORTS
from skyvigil.sources.scratch import materialize
from skyvigil.sources.store import Store
from skyvigil.sources.tables import DataFolder
from skyvigil.sources.targets import Target

# Default sweep times: the midpoint and the end of the stored deadline range.
EARLY_SWEEP = WATCH_START + MINUTE
LATE_SWEEP = WATCH_START + 2 * MINUTE


def drone_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert reports into a store's registry and return the registry with each drone's upsert outcome."""
    store, _ = _create_store_and_alert_target(
        spark, data_dir, resolve_work_dir(spark, work_dir, "drone-upsert")
    )
    positions = get_valid_positions(DataFolder(spark, data_dir).read(REPORTS))
    with store.begin() as transaction:
        drones = transaction.read(DRONES)
        history = transaction.read(HISTORY)
        merged = materialize(registry.upsert_drones(drones, history, positions))
        transaction.replace(DRONES, merged)
    return merged


def missing_drone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drones per deadline minute. Drones already declared missing are grouped under null."""
    stats = views.missing_drone_stats(DataFolder(spark, data_dir).read(DRONES))
    return stats.toDF("deadline_minute", "how_many")


def missing_drone_maxdate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest deadline, after which every drone is missing unless it reports again."""
    return views.missing_drone_maxdate(DataFolder(spark, data_dir).read(DRONES))


def overdue_positions(
    spark: SparkSession, data_dir: str, as_of: datetime = EARLY_SWEEP
) -> DataFrame:
    """Return overdue drones with their last known positions. Read-only."""
    data = DataFolder(spark, data_dir)
    overdue = sweeps.overdue(data.read(DRONES), data.read(HISTORY), as_of)
    return overdue.select(*FLAT_POSITION, "declare_missing_date")


def overdue_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = LATE_SWEEP
) -> DataFrame:
    """Return the overdue drone count and whether the bounded sweep can run, per shard and overall."""
    return sweeps.compute_shard_status(DataFolder(spark, data_dir).read(DRONES), as_of)


def deadline_band(
    spark: SparkSession, data_dir: str, as_of: datetime = LATE_SWEEP
) -> DataFrame:
    """Return the candidate drones for the next bounded sweep, before its limit is applied. Read-only."""
    candidates = sweeps.select_deadline_band(
        DataFolder(spark, data_dir).read(DRONES), as_of
    )
    return candidates.select(
        "drone_id", "shard", "declare_missing_date", "max_deadline"
    )


def stale_sweep(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = LATE_SWEEP,
) -> DataFrame:
    """Run one pass of the bounded sweep on a store, and return its alerts."""
    store, sink = _create_store_and_alert_target(
        spark, data_dir, resolve_work_dir(spark, work_dir, "sweep")
    )
    return sweep_once(store, sink, as_of).select(
        "drone_id", "shard", *FLAT_POSITION[1:]
    )


def stale_sweep_drain(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = LATE_SWEEP,
) -> DataFrame:
    """Drain a store's backlog with repeated bounded sweeps, and return each alert with its pass number."""
    store, sink = _create_store_and_alert_target(
        spark, data_dir, resolve_work_dir(spark, work_dir, "drain")
    )
    alerts = sweep_until_drained(store, sink, as_of)
    return alerts.select("drone_id", "shard", "pass_no", *FLAT_POSITION[1:])


def overdue_sweep(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = EARLY_SWEEP,
) -> DataFrame:
    """Alert on every overdue drone in a store, and return the updated registry left-joined to the alerts."""
    store, sink = _create_store_and_alert_target(
        spark, data_dir, resolve_work_dir(spark, work_dir, "overdue-sweep")
    )
    alerts = sweep_overdue(store, sink, as_of).drop("declare_missing_date")
    drones_with_alerts = store.snapshot().read(DRONES).join(alerts, "drone_id", "left")
    alerted_expr = "event_timestamp IS NOT NULL AS alerted"
    return drones_with_alerts.selectExpr(
        "drone_id", alerted_expr, "declare_missing_date", *FLAT_POSITION[1:]
    )


def state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inconsistencies between the registry, recent history and archive, one row per drone and problem."""
    data = DataFolder(spark, data_dir)
    return registry.audit_consistency(
        data.read(DRONES), data.read(HISTORY), data.read(ARCHIVE)
    )


def _create_store_and_alert_target(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[Store, Target]:
    store = attach(DataFolder(spark, data_dir), f"{folder}/store", [DRONES, HISTORY])
    return store, Target(f"{folder}/missing")
