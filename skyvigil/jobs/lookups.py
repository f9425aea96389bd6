"""Queries against the store. Each reads a single snapshot, isolated from concurrent writes."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from skyvigil.functions.times import as_utc, timestamp_literal
from skyvigil.operators.views import VIEWS, drone_activity, count_missing_drones
from skyvigil.schemas import DRONES, HISTORY, STORE_TABLES
from skyvigil.sources.store import Snapshot, Store


class FleetStatus(NamedTuple):
    """Retained position counts per minute, oldest first, and the number of missing drones, if any."""

    activity: DataFrame
    missing: DataFrame


def get_drone(
    store: Store, drone_id: int, timestamp: datetime | None = None
) -> DataFrame:
    """Return a drone's retained positions, newest first, optionally filtered to an exact `timestamp`."""
    positions = store.snapshot().read(HISTORY).filter(col("drone_id") == drone_id)
    if timestamp is not None:
        positions = positions.filter(
            col("event_timestamp") == timestamp_literal(timestamp)
        )
    return positions.orderBy(desc("event_timestamp"))


def get_status(store: Store) -> FleetStatus:
    """Return the fleet's per-minute activity and missing drone count."""
    snapshot = store.snapshot()
    activity = drone_activity(snapshot.read(HISTORY)).toDF("last_active", "how_many")
    return FleetStatus(
        activity.orderBy("last_active"), count_missing_drones(snapshot.read(DRONES))
    )


def get_tables_and_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the store's four tables and four summary views, keyed by name."""
    tables = {table.name: snapshot.read(table) for table in STORE_TABLES}
    views = {
        view.name: build_view(tables[source.name])
        for view, (source, build_view) in VIEWS.items()
    }
    return tables | views


def register_views(store: Store) -> None:
    """Register the latest snapshot's tables and views as temp views in this session."""
    for name, df in get_tables_and_views(store.snapshot()).items():
        df.createOrReplaceTempView(name)


def run_sql(store: Store, query: str, parameters: Sequence[Any] = ()) -> DataFrame:
    """Run a SQL query over the tables and views, binding `parameters` to `?` placeholders in order."""
    register_views(store)
    bind_values = [
        as_utc(value) if isinstance(value, datetime) else value for value in parameters
    ]
    return store.spark.sql(query, args=bind_values)
