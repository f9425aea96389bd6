"""Queries that replay a recorded feed through a streaming job and return the job's output.

The feed is delivered in chunks, and the job is stopped and restarted between chunks.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from itertools import pairwise
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from skyvigil import rules
from skyvigil.jobs.setup import attach
from skyvigil.operators.views import ACTIVITY, LATEST_ACTIVITY
from skyvigil.plans.common import FLAT_POSITION, WATCH_END, resolve_work_dir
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
    REPORTS,
    STORE_TABLES,
    ZONE_UPDATES,
    ZONES,
    Table,
)
from skyvigil.sources import files
from skyvigil.sources.messages import KEYED_MESSAGES, from_messages
from skyvigil.sources.scratch import Scratch
from skyvigil.sources.tables import DataFolder
from skyvigil.sources.targets import Outputs, Target
from skyvigil.streaming import jobs, steps, windows
from skyvigil.streaming.batches import Progress
from skyvigil.streaming.feed import Feed
from skyvigil.streaming.replay import NUM_REPLAY_CHUNKS, ChunkedFeed, replay
from skyvigil.streaming.run import Run

log = logging.getLogger(__name__)

_SENT = ["kind", *POSITION_KEY, "location_name", "distance_from_metres"]
_FLAT_INCURSION = [*FLAT_POSITION, "location_name", "distance_from_metres"]


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Return all output of the full monitor job, labelled by `kind`: incursion, missing or archived."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "monitor")
    workspace.replay(
        lambda feed: jobs.start_monitor(
            feed, workspace.outputs, workspace.store, workspace.run
        ),
        until,
    )
    return _read_monitor_outputs(spark, workspace.outputs).select(*_SENT)


def stream_monitor_from_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Run `stream_monitor` with the stored tables as initial state, adding rejected reports as `refused`."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "monitor", STORE_TABLES)
    workspace.replay(
        lambda feed: jobs.start_monitor(
            feed, workspace.outputs, workspace.store, workspace.run
        ),
        until,
    )
    rejects = workspace.outputs.rejects.read(spark, REJECTED_REPORTS)
    labelled = rejects.selectExpr("'refused' AS kind", *POSITION_KEY, "report_id")
    return (
        _read_monitor_outputs(spark, workspace.outputs)
        .select(*_SENT)
        .unionByName(labelled, allowMissingColumns=True)
    )


def queue_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Run `stream_monitor` on queue messages, adding dead-lettered messages as `refused`."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "queue-monitor")

    def start_query(feed: Feed) -> StreamingQuery:
        return jobs.start_monitor(
            feed.decoded(), workspace.outputs, workspace.store, workspace.run
        )

    replay(workspace.data.read(MESSAGES), start_query, until)
    rejects = workspace.outputs.rejects.read(spark, REJECTED_MESSAGES).selectExpr(
        "'refused' AS kind", "message_id"
    )
    emitted = _read_monitor_outputs(spark, workspace.outputs).selectExpr(
        "kind", "report_id AS message_id", *_SENT[1:]
    )
    return emitted.unionByName(rejects, allowMissingColumns=True)


def stream_monitor_arrival_clock(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Run `stream_monitor` using arrival time as event time, for drones with unreliable clocks."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "monitor")

    def start_query(feed: Feed) -> StreamingQuery:
        return jobs.start_monitor(
            feed.on_arrival_clock(), workspace.outputs, workspace.store, workspace.run
        )

    workspace.replay(start_query, until)
    return _read_monitor_outputs(spark, workspace.outputs).selectExpr(
        "kind",
        "report_id",
        "drone_id",
        "event_timestamp AS received_at",
        "location_name",
    )


def stream_incursions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the incursions emitted by the streaming zone alert job."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "zone-alerts")
    sink = workspace.outputs.incursions
    workspace.replay(
        lambda feed: jobs.start_zone_alerts(feed, sink, workspace.store, workspace.run)
    )
    return sink.read(spark, INCURSIONS).select(*_FLAT_INCURSION)


def stream_incursions_changing_zones(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return streaming zone alerts, using the zone versions in effect when each report arrived."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "zone-alerts")
    sink = workspace.outputs.incursions
    read_updates = partial(workspace.data.read, ZONE_UPDATES)
    workspace.replay(
        lambda feed: jobs.start_zone_alerts(
            feed, sink, workspace.store, workspace.run, read_updates
        )
    )
    alerts = sink.read(spark, steps.VERSIONED_INCURSIONS)
    return alerts.select(
        *POSITION_KEY, "location_name", "radius_m", "distance_from_metres"
    )


def queue_incursion_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Generate zone alerts from queue messages and read them back from the output queue."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "queue-alerts")
    queue = Target(f"{workspace.folder}/alerts", "messages")
    dead_letters = Target(f"{workspace.folder}/dead_letters")

    def start_query(feed: Feed) -> StreamingQuery:
        return jobs.start_queue_alerts(
            feed.decoded(), queue, dead_letters, workspace.store, workspace.run
        )

    replay(workspace.data.read(MESSAGES), start_query)
    # Queue delivery is at-least-once, so consumers must deduplicate.
    published = Target(queue.path).read(spark, KEYED_MESSAGES).distinct()
    return from_messages(published, INCURSIONS).select("message_key", *_FLAT_INCURSION)


def stream_missing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Return streaming silence alerts. Dropped row counts by reason are logged and saved to `intake.json`."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "silence-alerts", [])
    workspace.replay(
        lambda feed: jobs.start_silence_alerts(
            feed, workspace.outputs.missing, workspace.store, workspace.run
        ),
        until,
    )
    workspace.report(
        "intake", Progress.of("silence_alerts", workspace.store.snapshot()).intake
    )
    return workspace.outputs.missing.read(spark, MISSING).select(*FLAT_POSITION)


def stream_missing_from_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Return streaming silence alerts, using the stored registry's pending deadlines as initial state."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "takeover", [DRONES, HISTORY])
    sink = workspace.outputs.missing
    workspace.replay(
        lambda feed: jobs.start_silence_alerts(
            feed, sink, workspace.store, workspace.run
        ),
        until,
    )
    return sink.read(spark, steps.SILENCE_ALERTS).select(*FLAT_POSITION, "from_store")


def stream_missing_wall_clock(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
) -> DataFrame:
    """Return the wall-clock timeout alerts for a feed that is delivered in chunks and then stops.

    Each chunk resets the deadlines of its drones. The query then waits for the timeout in real time, so it
    takes over two minutes by default. Each alert contains the drone's last position, its deadline and the
    alert time. The median and maximum micro-batch intervals are logged and saved to `cadence.json`.
    """
    workspace = _JobWorkspace(spark, data_dir, work_dir, "wall-clock", [])
    sink, batch_times = workspace.outputs.missing, {}
    with Scratch(spark) as scratch:
        feed = ChunkedFeed(workspace.data.read(REPORTS), NUM_REPLAY_CHUNKS, scratch)
        query = windows.start_wall_clock_alerts(
            feed.stream, sink, workspace.run.progress_folder, timeout
        )
        try:
            while feed.waiting:
                feed.deliver_next()
                batch_times.update(_iter_batches_until(query, datetime.now(UTC)))
            batch_times.update(_iter_batches_until(query, datetime.now(UTC) + timeout))
        finally:
            query.stop()
    intervals = [
        (batch_times[b] - batch_times[a]).total_seconds() / (b - a)
        for a, b in pairwise(sorted(batch_times))
    ]
    workspace.report(
        "cadence",
        {"median_seconds": median(intervals), "longest_seconds": max(intervals)},
    )
    return sink.read(spark, windows.WALL_CLOCK_ALERTS).select(
        *FLAT_POSITION, "deadline", "alerted_at"
    )


def stream_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the reports archived by the streaming retention job, which keeps the latest ten per drone."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "retention", [])
    workspace.replay(
        lambda feed: jobs.start_retention(
            feed, workspace.outputs.archive, workspace.store, workspace.run
        )
    )
    return workspace.outputs.archive.read(spark, ARCHIVE).select(*FLAT_POSITION)


def stream_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the streaming job's view of retained report counts per minute."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "activity", [])
    disabled_archive = replace(workspace.outputs.archive, enabled=False)
    workspace.replay(
        lambda feed: jobs.start_retention(
            feed, disabled_archive, workspace.store, workspace.run
        )
    )
    return workspace.store.snapshot().read(ACTIVITY)


def stream_registry(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Return each drone's latest report time and deadline (null once expired) from the streaming registry."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "registry", [])
    workspace.replay(
        lambda feed: jobs.start_registry(feed, workspace.store, workspace.run), until
    )
    snapshot = workspace.store.snapshot()
    latest = snapshot.read(LATEST_ACTIVITY).toDF("drone_id", "latest_report")
    return latest.join(snapshot.read(DRONES), "drone_id")


def stream_zone_occupancy(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Return the streaming job's counts of missing and live drones last seen in each zone."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "occupancy")
    workspace.replay(
        lambda feed: jobs.start_occupancy(
            feed, workspace.zones, workspace.store, workspace.run
        ),
        until,
    )
    return workspace.store.snapshot().read(steps.OCCUPANCY)


def stream_zone_alert_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count alerts and distinct intruders per zone over five-minute windows that slide every minute."""
    workspace = _JobWorkspace(spark, data_dir, work_dir, "alert-rates")
    sink = Target(f"{workspace.folder}/rates")
    workspace.replay(
        lambda feed: windows.start_alert_rates(
            feed, workspace.zones, sink, workspace.store, workspace.run
        )
    )
    return sink.read(spark, windows.ALERT_RATES)


class _JobWorkspace:
    """A streaming job's recorded input, plus a work directory for its outputs, store and progress."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        purpose: str,
        stored: Sequence[Table] = (ZONES,),
    ):
        self.data = DataFolder(spark, data_dir)
        self.folder = resolve_work_dir(spark, work_dir, purpose)
        self.outputs = Outputs.under(self.folder)
        self.store = attach(self.data, f"{self.folder}/store", stored)
        self.run = Run(f"{self.folder}/progress")

    @property
    def zones(self) -> DataFrame:
        return self.data.read(ZONES)

    def replay(
        self, start: Callable[[Feed], StreamingQuery], until: datetime | None = None
    ) -> None:
        replay(self.data.read(REPORTS), start, until)

    def report(self, name: str, metrics: dict) -> None:
        log.warning("%s: %s", name, metrics)
        files.create_text_file(
            self.data.spark, f"{self.folder}/{name}.json", json.dumps(metrics)
        )


def _read_monitor_outputs(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Union the monitor's three outputs, including each row's `kind` and `report_id`."""
    outputs_by_kind = {
        "incursion": (outputs.incursions, INCURSIONS),
        "missing": (outputs.missing, MISSING),
        "archived": (outputs.archive, ARCHIVE),
    }
    output_dfs = (
        target.read(spark, table.with_extras(report_id="bigint")).withColumn(
            "kind", lit(kind)
        )
        for kind, (target, table) in outputs_by_kind.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs)


def _iter_batches_until(
    query: StreamingQuery, target_time: datetime
) -> Iterator[tuple[int, datetime]]:
    """Poll for the latest micro-batch and yield its ID and start time until the watermark passes `target_time`."""
    while not query.awaitTermination(0.1):
        if progress := query.lastProgress:
            yield progress.batchId, datetime.fromisoformat(progress.timestamp)
            if datetime.fromisoformat(progress.eventTime["watermark"]) > target_time:
                return
