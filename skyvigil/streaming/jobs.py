"""Streaming jobs that commit to a store: the full monitor, and its components as standalone jobs.

Each takes a `Feed`, a dedicated `Store` and a `Run`, and returns the running query. The store holds
the job's tables, zones and late reports, and tracks the committed micro-batches and their input row
counts (`batches.Progress`).
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyvigil import rules
from skyvigil.operators.geofence import Geofence
from skyvigil.sources.store import Store
from skyvigil.sources.targets import Outputs, Target
from skyvigil.streaming import steps
from skyvigil.streaming.batches import StoreJob
from skyvigil.streaming.feed import Feed
from skyvigil.streaming.run import Run

# The job name under which the full monitor records its progress in the store.
MONITOR = "monitor"

# Reads all zone updates so far. When provided, it is called for each micro-batch, so the job
# picks up zone changes without a restart. An update applies to reports that arrive at or after its
# `updated_at`, and must be readable by the time those reports are processed.
ReadUpdates = Callable[[], DataFrame]


def start_monitor(
    feed: Feed,
    outputs: Outputs,
    store: Store,
    run: Run,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
    keep: int = rules.RETAINED_REPORTS,
) -> StreamingQuery:
    """Write zone alerts, silence alerts, archive and rejects from one feed, which may be a `decoded` queue.

    The store's registry, recent history, archive and four summary views stay up to date and consistent
    with the published outputs. Zone changes committed by another job take effect from the next
    micro-batch. If the store already has drones, the first run bootstraps its state from them. While the
    monitor is in use, no other job may modify its registry or history.
    """
    return StoreJob(
        MONITOR,
        feed,
        store,
        on_reports=[
            steps.ZoneAlerts(outputs.incursions),
            partial(steps.keep_history, archive=outputs.archive, keep=keep),
            partial(
                steps.set_aside_rejects,
                target=outputs.rejects,
                tolerance=feed.tolerance,
            ),
        ],
        on_clock=[
            partial(steps.watch_deadlines, target=outputs.missing, timeout=timeout),
            partial(steps.keep_registry, timeout=timeout),
        ],
        take_over=[
            steps.take_over_history,
            steps.take_over_deadlines,
            steps.take_over_registry,
        ],
    ).start(run)


def start_zone_alerts(
    feed: Feed,
    alerts: Target,
    store: Store,
    run: Run,
    read_updates: ReadUpdates | None = None,
) -> StreamingQuery:
    """Emit an alert for each report inside a stored zone, in the micro-batch in which it arrives."""
    step = steps.ZoneAlerts(alerts)
    if read_updates:
        step = partial(
            steps.raise_changing_zone_alerts, read_updates=read_updates, target=alerts
        )
    return StoreJob("zone_alerts", feed, store, on_reports=[step]).start(run)


def start_queue_alerts(
    feed: Feed, alerts: Target, dead_letters: Target, store: Store, run: Run
) -> StreamingQuery:
    """Emit zone alerts for a `decoded` feed, routing unprocessable messages to `dead_letters`."""
    job_steps = [
        steps.ZoneAlerts(alerts),
        partial(steps.set_aside_dead_letters, target=dead_letters),
    ]
    return StoreJob("queue_alerts", feed, store, on_reports=job_steps).start(run)


def start_silence_alerts(
    feed: Feed,
    alerts: Target,
    store: Store,
    run: Run,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
) -> StreamingQuery:
    """Emit one alert per silence, with the last known position, once no late report can fill the gap.

    If the store has a registry and a history, the first run bootstraps from them: pending deadlines
    still apply, and a drone that is already missing does not trigger another alert.
    """
    job_steps = [partial(steps.watch_deadlines, target=alerts, timeout=timeout)]
    return StoreJob(
        "silence_alerts",
        feed,
        store,
        on_clock=job_steps,
        take_over=[steps.take_over_deadlines],
    ).start(run)


def start_retention(
    feed: Feed,
    archive: Target,
    store: Store,
    run: Run,
    keep: int = rules.RETAINED_REPORTS,
) -> StreamingQuery:
    """Maintain the recent history and its activity view, and archive evicted positions."""
    job_steps = [partial(steps.keep_history, archive=archive, keep=keep)]
    return StoreJob(
        "retention",
        feed,
        store,
        on_reports=job_steps,
        take_over=[steps.take_over_history],
    ).start(run)


def start_registry(
    feed: Feed, store: Store, run: Run, timeout: timedelta = rules.SILENCE_TIMEOUT
) -> StreamingQuery:
    """Maintain the registry, its two deadline views and each drone's latest report time."""
    job_steps = [partial(steps.keep_registry, timeout=timeout)]
    return StoreJob(
        "registry",
        feed,
        store,
        on_clock=job_steps,
        take_over=[steps.take_over_registry],
    ).start(run)


def start_occupancy(
    feed: Feed,
    zones_df: DataFrame,
    store: Store,
    run: Run,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
) -> StreamingQuery:
    """Maintain the `steps.OCCUPANCY` table of live and missing drones per zone."""
    job_steps = [
        partial(steps.keep_occupancy, fence=Geofence(zones_df), timeout=timeout)
    ]
    return StoreJob("occupancy", feed, store, on_clock=job_steps).start(run)
