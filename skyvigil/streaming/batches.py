"""Commit each micro-batch of a streaming job to the store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from skyvigil.functions.times import EPOCH, from_epoch_micros, to_micros
from skyvigil.operators.history import picker
from skyvigil.operators.joins import broadcast_row_limit
from skyvigil.operators.reports import (
    to_positions,
    with_invalid_reason,
    with_stored_flag,
)
from skyvigil.schemas import ARCHIVE, DRONES, HISTORY, POSITION_KEY, REPORTS, Table
from skyvigil.session import run_concurrently
from skyvigil.sources.scratch import (
    materialize_with_count,
    materialize_compact,
    scratch_scope,
)
from skyvigil.sources.store import Snapshot, Store, Transaction, retry_on_conflict
from skyvigil.streaming.feed import Feed
from skyvigil.streaming.run import Run

# Reason code for a valid and timely report that was delivered too far out of order to be processed.
BEHIND_WATERMARK = "behind_watermark"

# Every streaming job saves those reports to this table in its store. Batch ingest can still apply them.
LATE_REPORTS = replace(REPORTS, name="late_reports")

# Keys of the positions stored before a job's first report, limited to those a report could duplicate.
INHERITED_POSITION_KEYS = Table(
    "inherited_positions",
    {"drone_id": "bigint", "event_timestamp": "timestamp"},
    key=tuple(POSITION_KEY),
)

_MIN_TIME_SENTINEL = -(2**62)


@dataclass(frozen=True)
class Batch:
    """The data and context of one micro-batch, passed to each step."""

    # The first arrival per key, as positions. Has an `already_stored` flag if `overlaps_inherited`.
    firsts: DataFrame
    # Filters a DataFrame to the drones in `firsts`.
    of_heard: Callable[[DataFrame], DataFrame]
    # The raw rows, with a `reason` on those that are invalid, untimely or behind the watermark.
    deliveries: DataFrame
    # The rows emitted by closed windows, if the job is windowed.
    closed_windows: DataFrame
    first_arrival: datetime
    last_arrival: datetime
    # No more reports can arrive with an event time before this.
    settled_before: datetime
    # The previous micro-batch's `settled_before`, in microseconds since the epoch.
    judged_before: int
    # Whether a report could be as old as a position stored before the job first started.
    overlaps_inherited: bool
    # The event time of the latest such position, in microseconds since the epoch.
    inherited_until: int
    transaction: Transaction

    @property
    def positions(self) -> DataFrame:
        """The accepted positions, excluding any that are already stored."""
        if self.overlaps_inherited:
            return self.firsts.filter("NOT already_stored").drop("already_stored")
        return self.firsts


@dataclass(frozen=True)
class Progress:
    """Job metadata saved to the store with each commit. Times are microseconds since the epoch."""

    batch_no: int = -1
    clock: int = 0
    settled: int = _MIN_TIME_SENTINEL
    # The maximum event time seen by the watermark before and after the last micro-batch.
    newest_before: int = _MIN_TIME_SENTINEL
    newest: int = _MIN_TIME_SENTINEL
    # The store version when the job first started, and the event time of its latest position.
    inherited_version: int = 0
    inherited_until: int = _MIN_TIME_SENTINEL
    # Row counts over the job's lifetime: `received`, `invalid`, `untimely` and `behind_watermark`.
    intake: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, job_name: str, snapshot: Snapshot) -> "Progress":
        """Load the named job's progress from `snapshot`."""
        return cls(**snapshot.progress.get(job_name, {}))


Step = Callable[[Batch], None]


@dataclass(frozen=True)
class StoreJob:
    """A streaming job that runs its steps concurrently on each micro-batch and commits them atomically.

    The commit records the batch ID under `name`, so a micro-batch that Spark replays after a
    failure is detected and skipped. If another job commits first, the steps are retried.
    """

    name: str
    feed: Feed
    store: Store
    # `on_reports` steps run only when reports arrive; `on_clock` steps run on every micro-batch.
    on_reports: Sequence[Step] = ()
    on_clock: Sequence[Step] = ()
    # Hooks that bootstrap step state from an existing store's drones, once, before the first micro-batch.
    take_over: Sequence[Callable[[Transaction], None]] = ()
    # Windows over `Feed.accepted_when_settled`. Without them, the steps get `Feed.accepted_at_once`.
    windows: DataFrame | None = None

    def start(self, run_config: Run) -> StreamingQuery:
        """Start or resume the job."""
        retry_on_conflict(self._take_over)
        is_windowed = self.windows is not None
        stateful_streams = (
            {"window": self.windows}
            if is_windowed
            else {"first": self.feed.accepted_at_once()}
        )
        rows = with_invalid_reason(self.feed.reports, self.feed.tolerance).withColumn(
            "role", lit("delivery")
        )
        for role, stream_df in {**stateful_streams, "tick": self.feed.ticks}.items():
            if stream_df is not None:
                rows = rows.unionByName(
                    stream_df.withColumn("role", lit(role)), allowMissingColumns=True
                )
        writer = rows.writeStream.outputMode(
            "append" if is_windowed else "update"
        ).foreachBatch(self._receive)
        # No-data micro-batches close windows. Without windows, they would only evict state slightly sooner.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(is_windowed)}
        return run_config.start(rows.sparkSession, writer, settings)

    def _take_over(self) -> None:
        transaction = self.store.begin()
        snapshot = transaction.base
        spark = self.store.spark
        if self.name in snapshot.progress or not any(
            map(snapshot.has, (DRONES, HISTORY, ARCHIVE))
        ):
            return
        max_time_df = _read_stored_positions(snapshot).selectExpr(
            f"ifnull(max(unix_micros(event_timestamp)), {_MIN_TIME_SENTINEL})"
        )
        with scratch_scope(spark):
            (max_time,), *_ = run_concurrently(
                spark,
                max_time_df.first,
                *(partial(hook, transaction) for hook in self.take_over),
            )
        transaction.progress[self.name] = asdict(
            Progress(inherited_version=snapshot.version, inherited_until=max_time)
        )
        transaction.commit()

    def _receive(self, rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            # Materialize even a replayed micro-batch, since computing it restores Spark's own state.
            retry_on_conflict(
                partial(self._commit, materialize_compact(rows), batch_id)
            )

    def _commit(self, rows: DataFrame, batch_id: int) -> None:
        transaction = self.store.begin()
        prev_progress = Progress.of(self.name, transaction)
        if batch_id < prev_progress.batch_no:
            raise RuntimeError(
                f"{self.store.path} is ahead of this job: is its progress folder right?"
            )
        if batch_id == prev_progress.batch_no:
            return

        rows = self._with_late_reports_marked(rows, prev_progress)
        positions_df = to_positions(rows.filter("role = 'first'"))
        (time_bounds, row_counts), filter_to_batch_drones = run_concurrently(
            self.store.spark,
            partial(_summarize_batch, rows, prev_progress.clock),
            partial(picker, positions_df),
        )
        clock = max(prev_progress.clock, time_bounds["last_arrival"])
        max_event_time = max(prev_progress.newest, time_bounds["newest"])
        if self.windows is not None:
            max_event_time = max(
                max_event_time,
                time_bounds["last_tick"] + to_micros(self.feed.tolerance),
            )
        overlaps_inherited = time_bounds["oldest"] <= prev_progress.inherited_until
        if overlaps_inherited:
            inherited_keys_df = self._inherited_keys(
                transaction, prev_progress, time_bounds["oldest"]
            )
            positions_df = _flag_replays(
                positions_df, filter_to_batch_drones(inherited_keys_df)
            )
        batch = Batch(
            firsts=positions_df,
            of_heard=filter_to_batch_drones,
            deliveries=rows.filter("role = 'delivery'").drop("role"),
            closed_windows=rows.filter("role = 'window'"),
            first_arrival=from_epoch_micros(time_bounds["first_arrival"]),
            last_arrival=from_epoch_micros(time_bounds["last_arrival"]),
            settled_before=self.feed.settled_before(from_epoch_micros(clock)),
            judged_before=prev_progress.settled,
            overlaps_inherited=overlaps_inherited,
            inherited_until=prev_progress.inherited_until,
            transaction=transaction,
        )
        steps = (
            [*self.on_reports, *self.on_clock]
            if row_counts["received"]
            else [*self.on_clock]
        )
        if row_counts[BEHIND_WATERMARK]:
            steps.append(_append_late_reports)
        run_concurrently(self.store.spark, *(partial(step, batch) for step in steps))
        progress = replace(
            prev_progress,
            batch_no=batch_id,
            clock=clock,
            settled=to_micros(batch.settled_before - EPOCH),
            newest_before=prev_progress.newest,
            newest=max_event_time,
            intake={
                metric: prev_progress.intake.get(metric, 0) + count
                for metric, count in row_counts.items()
            },
        )
        transaction.progress[self.name] = asdict(progress)
        transaction.commit()

    def _with_late_reports_marked(
        self, rows: DataFrame, prev_progress: Progress
    ) -> DataFrame:
        """Set `reason` on the late deliveries that Spark silently drops.

        Spark determines lateness from the previous micro-batch's watermark, at millisecond precision.
        """
        watermark = (
            prev_progress.newest_before // 1000
            - to_micros(self.feed.watermark_delay) // 1000
        ) * 1000
        is_late = f"role = 'delivery' AND unix_micros(event_timestamp) <= {watermark}"
        return rows.withColumn(
            "reason", expr(f"ifnull(reason, if({is_late}, '{BEHIND_WATERMARK}', NULL))")
        )

    def _inherited_keys(
        self, transaction: Transaction, prev_progress: Progress, min_event_time: int
    ) -> DataFrame:
        """Return the inherited position keys from `min_event_time` on, cached with a margin for late data."""
        if min_event_time < transaction.progress.get(
            INHERITED_POSITION_KEYS.name, -_MIN_TIME_SENTINEL
        ):
            cutoff = transaction.progress[INHERITED_POSITION_KEYS.name] = (
                min_event_time - to_micros(self.feed.watermark_delay)
            )
            stored_df = _read_stored_positions(
                self.store.snapshot(prev_progress.inherited_version)
            )
            recent_df = stored_df.filter(
                f"event_timestamp >= timestamp_micros({cutoff})"
            )
            transaction.replace(
                INHERITED_POSITION_KEYS, recent_df.repartitionByRange(*POSITION_KEY)
            )
        return transaction.read(INHERITED_POSITION_KEYS)


def _summarize_batch(
    rows: DataFrame, clock: int
) -> tuple[dict[str, int], dict[str, int]]:
    """Return a micro-batch's time bounds and its row counts for `Progress.intake`."""
    arrival_time = "unix_micros(received_at)"
    event_time = "unix_micros(event_timestamp)"
    time_exprs = {
        "first_arrival": f"ifnull(min({arrival_time}), {clock})",
        "last_arrival": f"ifnull(max({arrival_time}), {clock})",
        "last_tick": f"ifnull(max({arrival_time}) FILTER (WHERE role = 'tick'), {_MIN_TIME_SENTINEL})",
        "oldest": f"ifnull(min({event_time}) FILTER (WHERE role = 'first'), {-_MIN_TIME_SENTINEL})",
        "newest": f"ifnull(max({event_time}) FILTER (WHERE reason IS NULL), {_MIN_TIME_SENTINEL})",
    }
    count_exprs = {
        "received": "count_if(role = 'delivery')",
        "invalid": f"count_if(reason NOT IN ('untimely', '{BEHIND_WATERMARK}'))",
        "untimely": "count_if(reason = 'untimely')",
        BEHIND_WATERMARK: f"count_if(reason = '{BEHIND_WATERMARK}')",
    }
    summary = rows.selectExpr(
        *(f"{sql} AS {name}" for name, sql in (time_exprs | count_exprs).items())
    ).first()
    return {name: summary[name] for name in time_exprs}, {
        name: summary[name] for name in count_exprs
    }


def _flag_replays(positions_df: DataFrame, inherited_keys_df: DataFrame) -> DataFrame:
    """Flag already stored positions by key. If few keys match, broadcast them to avoid shuffling reports."""
    replayed_keys_df, count = materialize_with_count(
        inherited_keys_df.join(positions_df, POSITION_KEY, "left_semi")
    )
    if count <= broadcast_row_limit(replayed_keys_df):
        return with_stored_flag(positions_df, broadcast(replayed_keys_df))
    return materialize_compact(with_stored_flag(positions_df, replayed_keys_df))


def _append_late_reports(batch: Batch) -> None:
    batch.transaction.append(
        LATE_REPORTS, batch.deliveries.filter(col("reason") == BEHIND_WATERMARK)
    )


def _read_stored_positions(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(HISTORY).unionByName(snapshot.read(ARCHIVE))
