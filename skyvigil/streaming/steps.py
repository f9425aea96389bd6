"""Micro-batch steps for streaming jobs. Each step writes its own tables and outputs.

Per-drone tables are sorted by drone, read only for the drones in the batch, and updated with upserts.
Rows with a deadline store it in the numeric `due` column, so scans can use file statistics to skip files
with nothing due. A step's cost therefore scales with its reports and expiring deadlines, not fleet size.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, unix_micros

from skyvigil.functions.times import (
    EPOCH,
    timestamp_literal,
    to_micros,
    period_start,
    shift_timestamp,
)
from skyvigil.jobs.zones import ZONE_VERSIONS, stage_zone_updates
from skyvigil.operators import views
from skyvigil.operators.geofence import Geofence, find_hits_as_of_arrival
from skyvigil.operators.history import (
    get_evicted_positions,
    get_latest_positions,
    picker,
    get_retained_positions,
)
from skyvigil.operators.joins import skew_join
from skyvigil.operators.registry import to_missing_registry_rows, build_registry_as_of
from skyvigil.operators.reports import get_rejected_reports, with_stored_flag
from skyvigil.operators.silences import latest_position_agg
from skyvigil.schemas import (
    ARCHIVE,
    DRONES,
    HISTORY,
    INCURSIONS,
    MESSAGES,
    MISSING,
    POSITION_KEY,
    REJECTED_MESSAGES,
    REJECTED_REPORTS,
    ZONES,
    Table,
)
from skyvigil.session import run_concurrently
from skyvigil.sources.scratch import materialize
from skyvigil.sources.store import Transaction
from skyvigil.sources.targets import Target
from skyvigil.streaming.batches import BEHIND_WATERMARK, Batch

# Recent history, plus each position's source report and whether an incomplete archival run had
# already written it to the archive.
TRACED_HISTORY = HISTORY.with_extras(report_id="bigint", already_stored="boolean")

TRACED_ARCHIVE = ARCHIVE.with_extras(report_id="bigint")

DRONES_WITH_DUE_TIME = DRONES.with_extras(due="bigint")

# Silence alerts also record whether the position was in the store before the job first started.
SILENCE_ALERTS = MISSING.with_extras(from_store="boolean")

# Alerts for versioned zones also record the zone's radius at the time.
VERSIONED_INCURSIONS = INCURSIONS.with_extras(radius_m="int")

# First event time and latest position per drone and time slot that was open when the drone last reported.
DEADLINE_WATCH = Table(
    "deadline_watch",
    {
        **SILENCE_ALERTS.types,
        "report_id": "bigint",
        "first_heard": "timestamp",
        "due": "bigint",
    },
    key=tuple(POSITION_KEY),
)

# One row per drone and zone containing its latest position, plus one row per drone with a null zone.
OCCUPANTS = Table(
    "zone_occupants",
    {
        "drone_id": "bigint",
        "location_name": "string",
        "event_timestamp": "timestamp",
        "due": "bigint",
    },
    key=("drone_id", "location_name"),
)
OCCUPANCY = Table(
    "zone_occupancy",
    {"location_name": "string", "missing_inside": "bigint", "live_inside": "bigint"},
)

_IS_NEWER = "known_until IS NULL OR event_timestamp > known_until"


class ZoneAlerts:
    """Step that publishes one alert for each position and stored zone that contains it.

    The zone index is rebuilt only after a job has changed the zones.
    """

    def __init__(self, target: Target):
        self._target = target
        self._files = None
        self._fence = None

    def __call__(self, batch: Batch) -> None:
        zones = batch.transaction.base.read(ZONES)
        if (files := sorted(zones.inputFiles())) != self._files:
            self._files, self._fence = files, Geofence(zones)
        batch.transaction.publish(
            self._target, self._fence.alerts(batch.positions), INCURSIONS
        )


def raise_changing_zone_alerts(
    batch: Batch, read_updates: Callable[[], DataFrame], target: Target
) -> None:
    """Merge new updates into the zone versions and publish alerts as of each position's arrival time."""
    stage_zone_updates(batch.transaction, read_updates())
    versions = batch.transaction.read(ZONE_VERSIONS)
    alerts = (
        find_hits_as_of_arrival(
            batch.positions, versions, batch.first_arrival, batch.last_arrival
        )
        .withColumn("drone_location", col("location_latlong"))
        .withColumnRenamed("location_exclusion_zone_radius_m", "radius_m")
    )
    batch.transaction.publish(target, alerts, VERSIONED_INCURSIONS)


def set_aside_rejects(batch: Batch, target: Target, tolerance: timedelta) -> None:
    """Publish each rejected delivery with its rejection reason. Queue messages retain their payload."""
    if not target.enabled:
        return
    is_late = col("reason").eqNullSafe(BEHIND_WATERMARK)
    table = REJECTED_REPORTS
    rejected = get_rejected_reports(
        batch.deliveries.filter(~is_late), batch.firsts, tolerance
    ).unionByName(batch.deliveries.filter(is_late).distinct(), allowMissingColumns=True)
    if "payload" in batch.deliveries.columns:
        reasons = rejected.selectExpr("report_id AS message_id", "reason")
        rejected = batch.deliveries.select(*MESSAGES.columns).join(
            reasons, "message_id"
        )
        table = REJECTED_MESSAGES
    batch.transaction.publish(target, rejected, table)


def set_aside_dead_letters(batch: Batch, target: Target) -> None:
    """Publish messages that are unparseable, invalid, outside the time tolerance or behind the watermark."""
    batch.transaction.publish(
        target, batch.deliveries.filter("reason IS NOT NULL"), REJECTED_MESSAGES
    )


def take_over_deadlines(transaction: Transaction) -> None:
    """Initialize the deadline watch table with each stored drone's latest position and deadline."""
    snapshot = transaction.base
    stored_positions = get_latest_positions(snapshot.read(HISTORY)).join(
        snapshot.read(DRONES), "drone_id", "left"
    )
    _overwrite_range_partitioned(
        transaction,
        DEADLINE_WATCH,
        _to_deadline_watch_rows(stored_positions, col("declare_missing_date"), True),
    )


def watch_deadlines(batch: Batch, target: Target, timeout: timedelta) -> None:
    """Publish one alert per silence, in the first micro-batch where no late report can still fill the gap.

    Deadlines initialized from the store still apply, and reports at or before the stored position are
    ignored. Only drones in the batch are upserted. Other drones' rows expire once, without a rewrite.
    """
    transaction = batch.transaction
    cutoff_micros = _get_settled_cutoff_micros(batch)
    new_positions = batch.positions
    stored_rows = transaction.base.read(DEADLINE_WATCH, only=batch.of_heard)
    if batch.overlaps_inherited:
        stored_times = stored_rows.filter("from_store").selectExpr(
            "drone_id", "event_timestamp AS known_until"
        )
        in_overlap = unix_micros("event_timestamp") <= batch.inherited_until
        newer_than_stored = skew_join(
            new_positions.filter(in_overlap), stored_times, ["drone_id"], "left"
        ).filter(_IS_NEWER)
        new_positions = new_positions.filter(~in_overlap).unionByName(
            newer_than_stored.drop("known_until")
        )
    pending_rows = stored_rows.withColumn(
        "due", expr(f"if(due < {batch.judged_before}, NULL, due)")
    )
    new_rows = _to_deadline_watch_rows(
        new_positions, shift_timestamp("event_timestamp", timeout), False
    )
    merged_rows, due_rows = run_concurrently(
        transaction.spark,
        lambda: materialize(_merge_slots(pending_rows.union(new_rows), timeout)),
        lambda: _read_due_rows(batch, DEADLINE_WATCH),
    )
    alerts = due_rows.join(merged_rows, "drone_id", "left_anti").unionByName(
        merged_rows.filter(f"due < {cutoff_micros}").drop("is_last")
    )
    open_rows = merged_rows.filter(
        f"is_last OR from_store OR greatest(due, unix_micros(event_timestamp)) >= {cutoff_micros}"
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.publish(target, alerts, SILENCE_ALERTS),
        lambda: transaction.upsert(DEADLINE_WATCH, open_rows),
    )


def take_over_history(transaction: Transaction) -> None:
    """Range-partition the stored history, flag already archived rows and initialize the activity view."""
    history = transaction.base.read(HISTORY)
    archive = transaction.base.read(ARCHIVE)
    traced_history = with_stored_flag(history, archive).withColumn(
        "report_id", expr("bigint(NULL)")
    )
    transaction.replace(
        views.ACTIVITY,
        views.drone_activity(
            _overwrite_range_partitioned(transaction, TRACED_HISTORY, traced_history)
        ),
    )


def keep_history(batch: Batch, archive: Target, keep: int) -> None:
    """Retain each reporting drone's latest positions and move the rest to the store's archive and `archive`."""
    transaction = batch.transaction
    new_positions = batch.positions.withColumn("already_stored", lit(False)).select(
        *TRACED_HISTORY.columns
    )
    # If all of a drone's reports were replays, its history is not trimmed, even if it exceeds the limit.
    drone_filter = picker(new_positions) if batch.overlaps_inherited else batch.of_heard
    existing = materialize(transaction.read(TRACED_HISTORY, only=drone_filter))
    retained = transaction.upsert(
        TRACED_HISTORY, get_retained_positions(existing.union(new_positions), keep)
    )

    def archive_evicted() -> None:
        evicted = get_evicted_positions(
            existing.union(new_positions), retained, keep
        ).filter("already_stored IS NOT TRUE")
        transaction.publish(
            archive, transaction.append(TRACED_ARCHIVE, evicted), ARCHIVE
        )

    run_concurrently(
        transaction.spark,
        archive_evicted,
        lambda: _update_count_view(
            transaction, views.ACTIVITY, removed=existing, added=retained
        ),
    )


def take_over_registry(transaction: Transaction) -> None:
    """Range-partition the stored registry and initialize its views."""
    snapshot = transaction.base
    drones = _overwrite_range_partitioned(
        transaction, DRONES_WITH_DUE_TIME, _with_due_time(snapshot.read(DRONES))
    )
    transaction.replace(views.DEADLINE_STATS, views.missing_drone_stats(drones))
    transaction.replace(views.LATEST_DEADLINE, views.missing_drone_maxdate(drones))
    _overwrite_range_partitioned(
        transaction,
        views.LATEST_ACTIVITY,
        views.latest_drone_activity(snapshot.read(HISTORY)),
    )


def keep_registry(batch: Batch, timeout: timedelta) -> None:
    """Renew deadlines for drones with a newer position, clear expired ones and update the registry views."""
    transaction = batch.transaction
    snapshot = batch.transaction.base
    stored_activity = snapshot.read(views.LATEST_ACTIVITY, only=batch.of_heard)
    new_activity, due_rows = run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(
            views.LATEST_ACTIVITY,
            _filter_newer_rows(
                views.latest_drone_activity(batch.positions), stored_activity
            ),
        ),
        lambda: _read_due_rows(batch, DRONES_WITH_DUE_TIME),
    )
    superseded = snapshot.read(DRONES_WITH_DUE_TIME, only=batch.of_heard).join(
        new_activity, "drone_id", "left_semi"
    )
    expired = due_rows.join(new_activity, "drone_id", "left_anti")
    replaced = materialize(
        superseded.selectExpr("*", "false AS passed").union(
            expired.selectExpr("*", "true")
        )
    )
    renewed = build_registry_as_of(new_activity, batch.settled_before, timeout)
    upserted = transaction.upsert(
        DRONES_WITH_DUE_TIME,
        _with_due_time(
            renewed.union(to_missing_registry_rows(replaced.filter("passed")))
        ),
    )
    run_concurrently(
        transaction.spark,
        lambda: _update_count_view(
            transaction, views.DEADLINE_STATS, removed=replaced, added=upserted
        ),
        lambda: _update_latest_deadline(batch, removed=replaced, added=upserted),
    )


def keep_occupancy(batch: Batch, fence: Geofence, timeout: timedelta) -> None:
    """Upsert zone occupants from the batch's latest positions and incrementally update per-zone counts."""
    transaction = batch.transaction
    snapshot = batch.transaction.base
    existing = materialize(snapshot.read(OCCUPANTS, only=batch.of_heard))
    new_positions = materialize(
        _filter_newer_rows(
            get_latest_positions(batch.positions), views.latest_drone_activity(existing)
        )
    )
    new_occupants = fence.hits(new_positions).unionByName(
        new_positions, allowMissingColumns=True
    )
    upserted = transaction.upsert(
        OCCUPANTS,
        new_occupants.withColumn(
            "due", unix_micros(shift_timestamp("event_timestamp", timeout))
        ),
    )
    superseded = existing.join(new_positions, "drone_id", "left_semi")
    expired = _read_due_rows(batch, OCCUPANTS).join(
        new_positions, "drone_id", "left_anti"
    )

    def to_count_deltas(
        occupants: DataFrame, cutoff_micros: int, sign: int
    ) -> DataFrame:
        in_zone = occupants.filter("location_name IS NOT NULL")
        return in_zone.selectExpr(
            "location_name",
            f"{sign} * int(due < {cutoff_micros})",
            f"{sign} * int(due >= {cutoff_micros})",
        )

    counts = (
        snapshot.read(OCCUPANCY)
        .union(fence.zones.selectExpr("location_name", "0", "0"))
        .union(to_count_deltas(superseded.union(expired), batch.judged_before, -1))
        .union(
            to_count_deltas(
                upserted.union(expired), _get_settled_cutoff_micros(batch), 1
            )
        )
    )
    transaction.replace(
        OCCUPANCY, counts.groupBy("location_name").sum().toDF(*OCCUPANCY.columns)
    )


def _get_settled_cutoff_micros(batch: Batch) -> int:
    return to_micros(batch.settled_before - EPOCH)


def _read_due_rows(batch: Batch, table: Table) -> DataFrame:
    """Read the stored rows whose `due` time falls between the previous cutoff and this micro-batch's cutoff."""
    return batch.transaction.base.read_where(
        table,
        f"due >= {batch.judged_before} AND due < {_get_settled_cutoff_micros(batch)}",
        picker,
    )


def _overwrite_range_partitioned(
    transaction: Transaction, table: Table, df: DataFrame
) -> DataFrame:
    """Overwrite a table with files range-partitioned by its key."""
    return transaction.replace(table, df.repartitionByRange(*table.key))


def _with_due_time(drones: DataFrame) -> DataFrame:
    return drones.withColumn("due", unix_micros("declare_missing_date"))


def _filter_newer_rows(df: DataFrame, latest_activity: DataFrame) -> DataFrame:
    return df.join(
        latest_activity.toDF("drone_id", "known_until"), "drone_id", "left"
    ).filter(_IS_NEWER)


def _to_deadline_watch_rows(
    positions: DataFrame, deadline: Column, from_store: bool
) -> DataFrame:
    extra_columns = {
        "due": unix_micros(deadline),
        "from_store": lit(from_store),
        "first_heard": col("event_timestamp"),
    }
    if from_store:
        extra_columns["report_id"] = expr("bigint(NULL)")
    return positions.withColumns(extra_columns).select(*DEADLINE_WATCH.columns)


def _merge_slots(watch_rows: DataFrame, timeout: timedelta) -> DataFrame:
    """Aggregate to one row per drone and time slot, nulling `due` if the drone reported again by then."""
    next_report_time = (
        "lead(first_heard) OVER (PARTITION BY drone_id ORDER BY event_timestamp)"
    )
    return (
        watch_rows.groupBy(
            "drone_id", "from_store", period_start("event_timestamp", timeout)
        )
        .agg(
            expr("min(first_heard) AS first_heard"),
            expr("max(event_timestamp) AS event_timestamp"),
            latest_position_agg(watch_rows.drop("first_heard")).alias("newest"),
        )
        .select(*POSITION_KEY, "first_heard", "newest.*")
        .withColumn("next_heard", expr(f"unix_micros({next_report_time})"))
        .withColumns(
            {
                "due": expr("if(next_heard <= due, NULL, due)"),
                "is_last": isnull("next_heard"),
            }
        )
        .drop("next_heard")
    )


def _update_count_view(
    transaction: Transaction, view: Table, removed: DataFrame, added: DataFrame
) -> None:
    """Incrementally update a count view from its table's removed and added rows, dropping empty groups."""
    group_key, (_, aggregate) = view.columns[0], views.VIEWS[view]
    deltas = aggregate(added).union(
        aggregate(removed).selectExpr(group_key, "-how_many")
    )
    totals = (
        transaction.base.read(view).union(deltas).groupBy(group_key).sum("how_many")
    )
    transaction.replace(view, totals.toDF(*view.columns).filter("how_many > 0"))


def _update_latest_deadline(batch: Batch, removed: DataFrame, added: DataFrame) -> None:
    """Update the latest open deadline, scanning the registry only if an earlier deadline replaced it."""
    transaction = batch.transaction
    deadline = col("declare_missing_date")
    previous_max = transaction.base.read(views.LATEST_DEADLINE)
    tagged_dfs = [
        df.select(deadline, lit(kind).alias("kind"))
        for kind, df in enumerate((previous_max, removed, added))
    ]
    candidates = reduce(DataFrame.union, tagged_dfs).filter(
        deadline >= timestamp_literal(batch.settled_before)
    )
    if candidates.agg(F.max(struct(deadline, "kind")).kind).first()[0] == 1:
        candidates = transaction.read(DRONES)
    transaction.replace(views.LATEST_DEADLINE, views.missing_drone_maxdate(candidates))
