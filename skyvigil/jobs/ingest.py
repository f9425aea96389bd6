"""Batch ingestion of reports into the store.

An accepted report sets its drone's deadline, is added to the recent history, raises an alert for
each zone containing it, and may evict an older position to the archive. Reports whose positions are
already stored are rejected, so replaying a batch does not raise duplicate alerts.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, expr, xxhash64

from skyvigil import rules
from skyvigil.functions.times import HOUR, to_micros
from skyvigil.jobs.archive import read_pruned_positions
from skyvigil.jobs.sweeps import sweep_overdue
from skyvigil.operators import reports as checks
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.history import (
    get_evicted_positions,
    picker,
    get_retained_positions,
    exclude_positions,
)
from skyvigil.operators.registry import upsert_drones
from skyvigil.schemas import (
    ARCHIVE,
    DRONES,
    HISTORY,
    INCURSIONS,
    REJECTED_REPORTS,
    ZONES,
    Table,
)
from skyvigil.session import run_concurrently
from skyvigil.sources.report_files import read_reports
from skyvigil.sources.scratch import materialize, materialize_compact, scratch_scope
from skyvigil.sources.store import Store, Transaction
from skyvigil.sources.targets import Outputs, Target

# Hash of each row ingested from an incremental feed, by arrival hour (hours since the epoch).
INGESTED_ROWS = Table("ingested_rows", {"hour": "bigint", "digest": "bigint"})


@dataclass(frozen=True)
class PendingBatch:
    """Feed rows not yet ingested. `marks` maps each arrival hour to its row count and checksum."""

    reports: DataFrame
    marks: dict[str, list[int]]


@dataclass(frozen=True)
class IngestResult:
    """Result of ingesting one batch. Each table covers only drones with an accepted report."""

    # Per-drone count of `accepted` reports and their latest `event_timestamp`.
    heard: DataFrame
    history_before: DataFrame
    history_after: DataFrame
    registry: DataFrame
    alerts: Target

    def summary(self) -> DataFrame:
        """Return one row per drone: reports accepted, positions evicted, new deadline and alerts sent."""
        metric_dfs = [
            self.heard.selectExpr("drone_id", "accepted", "accepted AS moved"),
            self.history_before.selectExpr("drone_id", "1 AS moved"),
            self.history_after.selectExpr(
                "drone_id", "-1 AS moved", "event_timestamp AS kept"
            ),
            self.registry,
            self.alerts.read(self.heard.sparkSession, INCURSIONS).selectExpr(
                "drone_id", "1 AS alert"
            ),
        ]
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
            .groupBy("drone_id")
            .agg(
                expr("sum(accepted) AS accepted"),
                expr("min(kept) AS oldest_kept"),
                expr("sum(moved) AS moved"),
                expr("max(declare_missing_date) AS declare_missing_date"),
                expr("count(alert) AS incursions"),
            )
        )


@dataclass(frozen=True)
class IngestJob:
    """Ingest job for one store. Writes to the `incursions`, `archive` and `rejects` targets of `outputs`."""

    store: Store
    outputs: Outputs
    timeout: timedelta = rules.SILENCE_TIMEOUT
    keep: int = rules.RETAINED_REPORTS

    def apply(self, reports: DataFrame) -> IngestResult:
        """Ingest one batch. The result's tables are valid until the enclosing `scratch_scope` exits."""
        with self.store.begin() as transaction:
            return self.stage(transaction, reports)

    def apply_once(self, batch_id: int, reports: DataFrame) -> bool:
        """Ingest a batch unless it or a later one is already committed. Batch ids must be increasing.

        Returns whether it was ingested. A replayed batch is skipped and adds no rejects.
        """
        transaction = self.store.begin()
        last_batch_id = transaction.progress.get("ingest")
        if last_batch_id is not None and batch_id <= last_batch_id:
            return False
        with scratch_scope(self.store.spark), transaction:
            self.stage(transaction, reports)
            transaction.progress["ingest"] = batch_id
        return True

    def catch_up(self, feed: DataFrame, hourly: bool = True) -> list[int]:
        """Incrementally ingest new rows from `feed` and return the new or changed arrival hours.

        Each of those hours is a separate batch unless `hourly` is false. Unchanged hours are skipped.
        """
        with scratch_scope(self.store.spark):
            batches = self.pending(feed, hourly)
            for batch in batches:
                with scratch_scope(self.store.spark), self.store.begin() as transaction:
                    self.stage_pending(transaction, batch)
        return [int(hour) for batch in batches for hour in batch.marks]

    def pending(self, feed: DataFrame, hourly: bool = True) -> list[PendingBatch]:
        """Return the batches that `catch_up` would ingest, in order. Scans the feed twice in total."""
        snapshot = self.store.begin().base
        ingested_stats = snapshot.progress.get(INGESTED_ROWS.name, {})
        # Malformed records with no arrival time get the sentinel hour -1 and are rejected on ingest.
        arrival_hour = expr(
            f"ifnull(unix_micros(received_at) div {to_micros(HOUR)}, -1)"
        )
        digest = xxhash64(*feed.columns)
        keyed_feed = feed.withColumns({"hour": arrival_hour, "digest": digest})
        hourly_stats = sorted(
            keyed_feed.groupBy("hour").agg(count("*"), bit_xor("digest")).collect()
        )
        changed_hours = {
            str(hour): stats
            for hour, *stats in hourly_stats
            if ingested_stats.get(str(hour)) != stats
        }
        if not changed_hours:
            return []
        new_rows = keyed_feed.filter(f"hour IN ({', '.join(changed_hours)})")
        if updated_hours := changed_hours.keys() & ingested_stats.keys():
            ingested_rows = snapshot.read(INGESTED_ROWS).filter(
                f"hour IN ({', '.join(updated_hours)})"
            )
            new_rows = new_rows.distinct().join(
                ingested_rows, INGESTED_ROWS.columns, "left_anti"
            )
        reports = materialize_compact(
            new_rows.drop("digest"), partition_by=["hour"]
        ).withColumn("digest", digest)
        if not hourly:
            return [PendingBatch(reports, changed_hours)]
        return [
            PendingBatch(reports.filter(f"hour = {hour}"), {hour: stats})
            for hour, stats in changed_hours.items()
        ]

    def stage_pending(self, transaction: Transaction, batch: PendingBatch) -> None:
        """Stage a pending batch and record its rows as ingested in the same transaction."""
        run_concurrently(
            self.store.spark,
            lambda: self.stage(transaction, batch.reports.drop(*INGESTED_ROWS.columns)),
            lambda: transaction.append(INGESTED_ROWS, batch.reports),
        )
        transaction.progress.setdefault(INGESTED_ROWS.name, {}).update(batch.marks)

    def stage(self, transaction: Transaction, reports: DataFrame) -> IngestResult:
        """Stage all of a batch's writes in `transaction`. The caller is responsible for committing."""
        snapshot = transaction.base
        stored = read_pruned_positions(
            snapshot, checks.filter_valid_reports(reports), [HISTORY, ARCHIVE]
        )
        suspect_reports, clean_reports = checks.split_suspect_reports(reports, stored)
        if suspect_reports is not reports:
            stored = read_pruned_positions(
                snapshot,
                checks.filter_valid_reports(suspect_reports),
                [HISTORY, ARCHIVE],
            )
        deduplicated = materialize_compact(
            checks.with_stored_flag(checks.deduplicate_reports(suspect_reports), stored)
        )
        accepted = checks.to_positions(deduplicated.filter("NOT already_stored")).union(
            checks.to_positions(clean_reports)
        )

        def publish_alerts() -> Target:
            alerts = Geofence(snapshot.read(ZONES)).alerts(accepted)
            return transaction.publish(self.outputs.incursions, alerts, INCURSIONS)

        def publish_rejects() -> None:
            rejected = checks.get_rejected_reports(suspect_reports, deduplicated)
            transaction.publish(self.outputs.rejects, rejected, REJECTED_REPORTS)

        update_drones = partial(
            self._update_drones, transaction, accepted.select(*HISTORY.columns)
        )
        changes, alerts, _ = run_concurrently(
            self.store.spark, update_drones, publish_alerts, publish_rejects
        )
        return IngestResult(*changes, alerts)

    def _update_drones(
        self, transaction: Transaction, new_positions: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Update the registry, history and archive for only the drones in `new_positions`."""
        snapshot = transaction.base
        drone_stats = materialize(
            new_positions.groupBy("drone_id").agg(
                expr("count(*) AS accepted"),
                expr("max(event_timestamp) AS event_timestamp"),
            )
        )
        drone_filter = picker(drone_stats)
        history = materialize(snapshot.read(HISTORY, only=drone_filter))
        existing_drones = snapshot.read(DRONES, only=drone_filter)
        retained, registry, archive = run_concurrently(
            self.store.spark,
            lambda: transaction.upsert(
                HISTORY,
                get_retained_positions(history.unionByName(new_positions), self.keep),
            ),
            lambda: transaction.upsert(
                DRONES,
                upsert_drones(existing_drones, history, drone_stats, self.timeout),
            ),
            lambda: read_pruned_positions(snapshot, history),
        )
        evicted = transaction.append(
            ARCHIVE,
            get_evicted_positions(
                exclude_positions(history, archive).unionByName(new_positions),
                retained,
                self.keep,
            ),
        )
        transaction.publish(self.outputs.archive, evicted, ARCHIVE)
        return drone_stats, history, retained, registry


def ingest_files(
    spark: SparkSession,
    report_dir: str,
    store_dir: str,
    output_dir: str,
    file_format: str = "parquet",
) -> IngestResult:
    """Ingest a directory of reports into a store as one batch."""
    job = IngestJob(Store(spark, store_dir), Outputs.under(output_dir))
    return job.apply(read_reports(spark, report_dir, file_format))


def run_cycle(
    store: Store, reports: DataFrame, as_of: datetime, outputs: Outputs
) -> None:
    """Ingest new reports as one batch, then raise alerts for drones overdue at `as_of`.

    Idempotent: rerunning, even after a failure at any point, neither loses nor duplicates output.
    """
    with scratch_scope(store.spark):
        IngestJob(store, outputs).catch_up(reports, hourly=False)
        sweep_overdue(store, outputs.missing, as_of)
