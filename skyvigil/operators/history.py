"""Retention, archival and lookups for the bounded history of recent positions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from skyvigil import rules
from skyvigil.functions.geo import point
from skyvigil.operators.joins import (
    broadcast_row_limit,
    is_broadcastable,
    salted_join,
    skew_join,
)
from skyvigil.operators.sequences import first_per_key, top_per_key
from skyvigil.operators.sieve import BloomFilter
from skyvigil.schemas import HISTORY, POSITION_KEY
from skyvigil.sources.scratch import materialize_with_count

MAX_PUSHDOWN_DRONES = 500

_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"


def append_positions(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Append the positions that are not already in the history."""
    return history.unionByName(
        exclude_positions(positions, history).select(*history.columns)
    )


def exclude_positions(positions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the positions with no matching drone and timestamp in `excluded`."""
    return positions.join(excluded, POSITION_KEY, "left_anti")


def get_retained_positions(
    positions: DataFrame, keep: int = rules.RETAINED_REPORTS
) -> DataFrame:
    """Return the latest `keep` positions per drone, with `row_no` 1 for the most recent."""
    return top_per_key(
        positions, ["drone_id"], ["event_timestamp DESC"], keep, rank="row_no"
    )


def get_excess_positions(
    positions: DataFrame, keep: int = rules.RETAINED_REPORTS
) -> DataFrame:
    """Return the positions beyond each drone's retention limit.

    An anti join on drone and timestamp distributes a high-volume drone across all tasks, whereas
    ranking all its rows would move them to a single task.
    """
    return exclude_positions(positions, get_retained_positions(positions, keep))


def get_evicted_positions(
    positions: DataFrame, retained: DataFrame, keep: int
) -> DataFrame:
    """Return the excess positions, given the `retained` positions that have already been written.

    If `retained` is too large to broadcast, broadcast one cutoff per drone with a full history, so positions
    are not shuffled even for much larger fleets. Beyond that, shuffle only those that match a `BloomFilter`.
    """
    if is_broadcastable(retained):
        return exclude_positions(positions, retained)
    retention_stats = retained.groupBy("drone_id").agg(
        expr("min(event_timestamp) AS _oldest"), expr("count(*) AS held")
    )
    cutoffs, cutoff_count = materialize_with_count(
        retention_stats.filter(f"held = {keep}").drop("held")
    )
    if cutoff_count > broadcast_row_limit(cutoffs):
        key = xxhash64(col("drone_id").cast("bigint"), "event_timestamp")
        possibly_retained, evicted = BloomFilter(retained, key, retained.count()).split(
            positions, key
        )
        return evicted.unionByName(exclude_positions(possibly_retained, retained))
    is_evicted = f"event_timestamp < _oldest OR event_timestamp IS NULL OR drone_id IS NULL OR {keep} < 1"
    return (
        positions.join(broadcast(cutoffs), "drone_id", "left")
        .filter(is_evicted)
        .drop("_oldest")
    )


def get_retention_cutoffs(
    history: DataFrame, keep: int = rules.RETAINED_REPORTS
) -> DataFrame:
    """Return the inclusive eviction `cutoff` timestamp for each drone over the retention limit."""
    latest_excess = get_retained_positions(history, keep + 1).filter(
        f"row_no = {keep + 1}"
    )
    return latest_excess.selectExpr("drone_id", "event_timestamp AS cutoff")


def plan_archival(
    history: DataFrame, archive: DataFrame, keep: int = rules.RETAINED_REPORTS
) -> DataFrame:
    """Add the drone's retention `cutoff` and the archival `outcome` to each history row.

    The outcome is `kept`, `archived`, or `already_archived` if an earlier run archived the row.
    """
    archived_keys = (
        archive.select(*POSITION_KEY).distinct().withColumn("in_archive", lit(True))
    )
    return (
        skew_join(history, get_retention_cutoffs(history, keep), ["drone_id"], "left")
        .join(archived_keys, POSITION_KEY, "left")
        .selectExpr(
            *history.columns,
            "cutoff",
            """CASE WHEN cutoff IS NULL OR event_timestamp > cutoff THEN 'kept'
                    WHEN in_archive THEN 'already_archived'
                    ELSE 'archived' END AS outcome""",
        )
    )


def get_latest_positions(history: DataFrame) -> DataFrame:
    """Return the latest position for each drone."""
    # Aggregating scalar columns rather than a struct lets Spark use hash aggregation instead of sorting.
    source_cols = {
        "lon": "drone_location.lon",
        "lat": "drone_location.lat",
        "drone_speed_mps": "drone_speed_mps",
        "location_is_stale": "location_is_stale",
    }
    latest_exprs = (
        expr(f"max_by({column}, event_timestamp) AS {alias}")
        for alias, column in source_cols.items()
    )
    return (
        history.groupBy("drone_id")
        .agg(expr("max(event_timestamp) AS event_timestamp"), *latest_exprs)
        .withColumn("drone_location", point(lon="lon", lat="lat"))
        .select(*HISTORY.columns)
    )


def of_drones(positions: DataFrame, drones: DataFrame) -> DataFrame:
    """Filter positions to the drone IDs in `drones`, which may contain duplicates."""
    return skew_join(
        positions, drones.select("drone_id").distinct(), ["drone_id"], "left_semi"
    )


def picker(drones: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable `of_drones` filter for repeated lookups of the same drones in stored tables.

    A short ID list is pushed down to the scan, which reads one page per drone from files sorted by
    drone, regardless of fleet size. A longer list would touch most pages anyway, so it uses a join.
    """
    id_rows = drones.select("drone_id").distinct().take(MAX_PUSHDOWN_DRONES + 1)
    if len(id_rows) > MAX_PUSHDOWN_DRONES:
        return (
            partial(of_drones, drones=drones)
            if is_broadcastable(drones)
            else _build_fleet_filter(drones)
        )
    # Above this threshold, Parquet skips pages using only the minimum and maximum ID in the IN list.
    conf = drones.sparkSession.conf
    conf.set(
        _IN_FILTER_THRESHOLD_CONF,
        max(int(conf.get(_IN_FILTER_THRESHOLD_CONF)), MAX_PUSHDOWN_DRONES),
    )
    condition = (
        f"drone_id IN ({', '.join(f'{drone_id}L' for (drone_id,) in id_rows)})"
        if id_rows
        else "false"
    )
    return lambda df: df.filter(condition)


def whole_history(
    history: DataFrame, archive: DataFrame, drones: DataFrame | None = None
) -> DataFrame:
    """Union and deduplicate the recent history and the archive, optionally filtered to `drones`.

    Recent history takes precedence. A position's `tier` is `hot` if it is in the recent history,
    and `archive` otherwise.
    """
    combined = history.withColumn("tier", lit("hot")).unionByName(
        archive.withColumn("tier", lit("archive"))
    )
    return first_per_key(
        combined if drones is None else of_drones(combined, drones),
        POSITION_KEY,
        ["tier DESC"],
    )


def _build_fleet_filter(drones: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for a large drone table. IDs are materialized once and prune other rows in the scan stage."""
    drone_ids, drone_count = materialize_with_count(
        drones.select("drone_id").distinct()
    )
    if drone_count <= broadcast_row_limit(drone_ids):
        return lambda df: df.join(broadcast(drone_ids), "drone_id", "left_semi")
    key = col("drone_id").cast("bigint")
    bloom_filter = BloomFilter(drone_ids, key, drone_count)
    return lambda df: salted_join(
        bloom_filter.split(df, key)[0], drone_ids, ["drone_id"], "left_semi"
    )
