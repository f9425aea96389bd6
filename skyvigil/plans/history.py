"""Queries over the recent history and the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyvigil.functions.times import MINUTE
from skyvigil.jobs.archive import compact_archive, archive_excess_history, restore
from skyvigil.jobs.setup import attach
from skyvigil.operators import history, tracks, views
from skyvigil.operators.reports import get_accepted_positions
from skyvigil.operators.simplification import simplify_tracks
from skyvigil.plans.common import FLAT_POSITION, WATCH_START, resolve_work_dir
from skyvigil.schemas import ARCHIVE, DRONES, HISTORY, REPORTS, TRACK_REQUESTS
from skyvigil.sources.scratch import materialize
from skyvigil.sources.store import Store
from skyvigil.sources.tables import DataFolder
from skyvigil.sources.targets import Target

RESTORE_POINT = WATCH_START - 5 * MINUTE


def history_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten accepted reports for each drone."""
    positions_df = get_accepted_positions(DataFolder(spark, data_dir).read(REPORTS))
    return history.get_retained_positions(positions_df).select(*FLAT_POSITION, "row_no")


def history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted reports that exceed the retention limit and should be archived."""
    positions_df = materialize(
        get_accepted_positions(DataFolder(spark, data_dir).read(REPORTS))
    )
    return history.get_excess_positions(positions_df).select(*FLAT_POSITION)


def location_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent history with accepted reports appended, before any rows are archived."""
    data = DataFolder(spark, data_dir)
    combined_df = history.append_positions(
        data.read(HISTORY), get_accepted_positions(data.read(REPORTS))
    )
    return combined_df.select(*FLAT_POSITION, "location_is_stale")


def retention_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inclusive retention cutoff for each drone that still has rows to archive."""
    return history.get_retention_cutoffs(DataFolder(spark, data_dir).read(HISTORY))


def last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drone's last known position."""
    return history.get_latest_positions(
        DataFolder(spark, data_dir).read(HISTORY)
    ).select(*FLAT_POSITION)


def drone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained reports per minute."""
    return views.drone_activity(DataFolder(spark, data_dir).read(HISTORY))


def latest_drone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drone's latest report timestamp."""
    return views.latest_drone_activity(DataFolder(spark, data_dir).read(HISTORY))


def archive_move(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive a store's excess history and return the outcome for each row."""
    output_dir = resolve_work_dir(spark, work_dir, "archive-move")
    store = attach(
        DataFolder(spark, data_dir), f"{output_dir}/store", [HISTORY, ARCHIVE]
    )
    return archive_excess_history(store).select(*FLAT_POSITION, "cutoff", "outcome")


def archive_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact a store's archive by day, and return row counts before and after."""
    output_dir = resolve_work_dir(spark, work_dir, "archive-compaction")
    return compact_archive(
        attach(DataFolder(spark, data_dir), f"{output_dir}/store", [ARCHIVE])
    )


def state_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = RESTORE_POINT,
) -> DataFrame:
    """Restore the state at `as_of` into a new store and return its history with each drone's deadline."""
    data = DataFolder(spark, data_dir)
    store = Store(spark, f"{resolve_work_dir(spark, work_dir, 'restore')}/store")
    restore(data.read(HISTORY), data.read(ARCHIVE), as_of, store)
    snapshot = store.snapshot()
    with_deadlines_df = snapshot.read(HISTORY).join(snapshot.read(DRONES), "drone_id")
    return with_deadlines_df.select(*FLAT_POSITION, "declare_missing_date")


def get_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the positions for each track request in the recent history."""
    data = DataFolder(spark, data_dir)
    positions_df = tracks.lookup_track_requests(
        data.read(TRACK_REQUESTS), data.read(HISTORY)
    )
    return positions_df.select(
        "request_id", "row_no", *FLAT_POSITION, "location_is_stale"
    )


def full_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested drone's full track across the archive and recent history."""
    data = DataFolder(spark, data_dir)
    points_df = tracks.get_full_tracks(
        data.read(TRACK_REQUESTS), data.read(HISTORY), data.read(ARCHIVE)
    )
    return points_df.select(*FLAT_POSITION, "tier", "point_no")


def position_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track request, return the drone's last known position as of the requested timestamp."""
    data = DataFolder(spark, data_dir)
    positions_df = tracks.get_positions_as_of(
        data.read(TRACK_REQUESTS), data.read(HISTORY), data.read(ARCHIVE)
    )
    return positions_df.select("request_id", *FLAT_POSITION, "was_silent")


def track_simplification(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simplify the stored tracks, write them to the `tracks` table and return every point with a `kept` flag."""
    data = DataFolder(spark, data_dir)
    target = Target(f"{resolve_work_dir(spark, work_dir, 'simplification')}/tracks")
    points_df = materialize(
        simplify_tracks(history.whole_history(data.read(HISTORY), data.read(ARCHIVE)))
    )
    target.append(points_df.filter("kept"), HISTORY)
    return points_df.select(*FLAT_POSITION[:4], "started_at", "kept")


def traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drone traffic by day and grid cell across the archive and recent history."""
    data = DataFolder(spark, data_dir)
    return tracks.build_heatmap(
        history.whole_history(data.read(HISTORY), data.read(ARCHIVE))
    )
