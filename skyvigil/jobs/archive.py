"""Jobs for archiving positions, compacting the archive, and point-in-time restores."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, unix_date, xxhash64

from skyvigil import rules
from skyvigil.functions.times import timestamp_literal, utc_date
from skyvigil.operators.history import (
    plan_archival,
    get_retained_positions,
    whole_history,
)
from skyvigil.operators.joins import broadcast_row_limit, is_broadcastable
from skyvigil.operators.registry import build_registry_as_of
from skyvigil.operators.sieve import BloomFilter
from skyvigil.schemas import ARCHIVE, DRONES, HISTORY, POSITION_KEY, Table
from skyvigil.session import run_concurrently
from skyvigil.sources.scratch import materialize
from skyvigil.sources.store import Snapshot, Store

# If the positions cover more distinct days than this, skip pruning and scan the whole archive.
_MAX_PUSHDOWN_DAYS = 1_000


def read_pruned_positions(
    snapshot: Snapshot, positions: DataFrame, tables: Sequence[Table] = (ARCHIVE,)
) -> DataFrame:
    """Read a subset of `tables` that includes every stored row matching `positions`.

    The archive is pruned to the days in `positions`. Large tables are also filtered during the scan, by a
    broadcast semi-join or, for many positions, a `BloomFilter`, so that a batch does not shuffle the store.
    """
    daily_counts_df = positions.groupBy(unix_date(utc_date("event_timestamp"))).count()
    counts_by_day = dict(daily_counts_df.take(_MAX_PUSHDOWN_DAYS + 1))
    days = list(counts_by_day) if len(counts_by_day) <= _MAX_PUSHDOWN_DAYS else None
    stored = reduce(
        DataFrame.union, (snapshot.read(t, days if t.by_day else None) for t in tables)
    )
    if days is None or is_broadcastable(stored):
        return stored
    keys = positions.select(*POSITION_KEY)
    key_count = sum(counts_by_day.values())
    if key_count <= broadcast_row_limit(keys):
        return stored.join(broadcast(keys), POSITION_KEY, "left_semi")
    key_hash = xxhash64(col("drone_id").cast("bigint"), "event_timestamp")
    return BloomFilter(keys, key_hash, key_count).split(stored, key_hash)[0]


def archive_excess_history(
    store: Store, keep: int = rules.RETAINED_REPORTS
) -> DataFrame:
    """Move all but each drone's latest `keep` positions to the archive, without creating duplicates.

    Returns every original history row with its `cutoff` and `outcome`.
    """
    with store.begin() as transaction:
        history = transaction.read(HISTORY)
        archival_plan = materialize(
            plan_archival(history, read_pruned_positions(transaction, history), keep)
        )
        run_concurrently(
            store.spark,
            lambda: transaction.append(
                ARCHIVE, archival_plan.filter("outcome = 'archived'")
            ),
            lambda: transaction.replace(
                HISTORY, archival_plan.filter("outcome = 'kept'")
            ),
        )
    return archival_plan


def compact_archive(store: Store) -> DataFrame:
    """Deduplicate the archive and rewrite it as one sorted run of files per day.

    Returns the row counts before and after compaction, and the timestamp range, per day and drone.
    """
    with store.begin() as transaction:
        original = transaction.read(ARCHIVE)
        event_date = utc_date("event_timestamp")
        # Range partitioning handles skew by splitting a high-volume day, or even drone, across files.
        compacted = transaction.replace(
            ARCHIVE, original.distinct().repartitionByRange(event_date, *POSITION_KEY)
        )
    group_cols = [event_date.alias("event_date"), "drone_id"]
    stats_before = original.groupBy(*group_cols).agg(expr("count(*) AS rows_before"))
    stats_after = compacted.groupBy(*group_cols).agg(
        expr("count(*) AS rows_after"),
        expr("min(event_timestamp) AS first_timestamp"),
        expr("max(event_timestamp) AS last_timestamp"),
    )
    return stats_before.join(stats_after, ["event_date", "drone_id"], "left")


def restore(
    history: DataFrame,
    archive: DataFrame,
    as_of: datetime,
    target_store: Store,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
    keep: int = rules.RETAINED_REPORTS,
) -> None:
    """Rebuild the registry and recent history at time `as_of` and write them to `target_store`."""
    positions = whole_history(history, archive).filter(
        col("event_timestamp") <= timestamp_literal(as_of)
    )
    with target_store.begin() as transaction:
        restored = transaction.replace(HISTORY, get_retained_positions(positions, keep))
        transaction.replace(DRONES, build_registry_as_of(restored, as_of, timeout))
