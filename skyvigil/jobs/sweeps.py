"""Mark drones that have stopped reporting as missing. See `operators.sweeps` for the selection logic.

Each job publishes its alerts to `missing` and clears the alerted drones' deadlines in one transaction,
so no alert is lost or duplicated. Each job returns its alerts.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from skyvigil import rules
from skyvigil.operators import sweeps
from skyvigil.operators.registry import to_missing_registry_rows
from skyvigil.schemas import DRONES, HISTORY, MISSING
from skyvigil.session import run_concurrently
from skyvigil.sources.scratch import scratch_scope
from skyvigil.sources.store import Store
from skyvigil.sources.targets import Target


def sweep_overdue(store: Store, missing: Target, as_of: datetime) -> DataFrame:
    """Publish an alert for every drone whose deadline is before `as_of`."""
    return _mark_missing(store, missing, partial(sweeps.overdue, as_of=as_of))


def sweep_once(
    store: Store,
    missing: Target,
    as_of: datetime,
    band: timedelta = rules.SWEEP_BAND,
    cap: int = rules.SWEEP_CAP,
    shards: int = rules.SWEEP_SHARDS,
) -> DataFrame:
    """Run one pass of the bounded sweep."""
    select_alerts = partial(
        sweeps.bounded_pass, as_of=as_of, band=band, cap=cap, shards=shards
    )
    return _mark_missing(store, missing, select_alerts)


def sweep_until_drained(
    store: Store,
    missing: Target,
    as_of: datetime,
    band: timedelta = rules.SWEEP_BAND,
    cap: int = rules.SWEEP_CAP,
    shards: int = rules.SWEEP_SHARDS,
) -> DataFrame:
    """Repeat the bounded sweep until a pass produces no alerts."""
    select_alerts = partial(
        sweeps.drain, as_of=as_of, band=band, cap=cap, shards=shards
    )
    return _mark_missing(store, missing, select_alerts)


def _mark_missing(
    store: Store,
    missing: Target,
    select_alerts: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    with scratch_scope(store.spark) as scope, store.begin() as transaction:
        alerts = scope.keep(
            select_alerts(transaction.read(DRONES), transaction.read(HISTORY))
        )
        run_concurrently(
            store.spark,
            lambda: transaction.publish(missing, alerts, MISSING),
            lambda: transaction.upsert(DRONES, to_missing_registry_rows(alerts)),
        )
    return alerts
