import json
import time
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from skyvigil import cli
from skyvigil.functions.times import timestamp_literal
from skyvigil.jobs.ingest import IngestJob
from skyvigil.jobs.lookups import get_tables_and_views
from skyvigil.jobs.zones import apply_zone_updates
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.reports import get_rejected_reports, get_valid_positions
from skyvigil.operators.views import ACTIVITY, LATEST_ACTIVITY, VIEWS
from skyvigil.plans.live import stream_missing_wall_clock, stream_monitor
from skyvigil.plans.live_sql import LATEST_ACCEPTED, STREAM_MONITOR, STREAM_REGISTRY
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
    ZONE_UPDATES,
    ZONES,
    Table,
)
from skyvigil.sources.store import Store, Transaction
from skyvigil.sources.targets import Outputs, Target
from skyvigil.streaming import batches, jobs, steps, windows
from skyvigil.streaming.batches import BEHIND_WATERMARK, LATE_REPORTS, Progress
from skyvigil.streaming.feed import Feed
from skyvigil.streaming.recovery import recover_late_reports
from skyvigil.streaming.replay import replay
from skyvigil.streaming.run import Run
from tests.support import (
    assert_same_table,
    at,
    collect_row_counts,
    query_duckdb,
    create_df,
    append_parquet_file,
    collect_rows,
    generate_large_feed,
    position,
    report,
    rows_moved,
    inject_failure,
    create_store,
)

TICKS = Table("ticks", {"received_at": "timestamp"})
OUTSIDE = (5.0, 5.0)


@dataclass
class StreamingJobHarness:
    """Input streams, outputs, store and checkpoints for one streaming job, with a zone at (0, 0)."""

    spark: SparkSession
    folder: Path

    def __post_init__(self) -> None:
        self.outputs = Outputs.under(str(self.folder))
        self.store = Store(self.spark, str(self.folder / "store"))
        self.once = Run(str(self.folder / "progress"))
        self.running = Run(str(self.folder / "progress"), timedelta(milliseconds=50))
        self.zones = create_df(self.spark, ZONES, [("zone", (0.0, 0.0), 100)])
        self.feed = Feed(self.stream(REPORTS), self.stream(TICKS))

    def stream(self, table: Table):
        (self.folder / table.name).mkdir()
        return self.spark.readStream.schema(table.ddl).parquet(
            str(self.folder / table.name)
        )

    def deliver(self, *rows: tuple, table: Table = REPORTS) -> None:
        append_parquet_file(self.folder / table.name, table, rows)

    def tick(self, seconds: float) -> None:
        self.deliver((at(seconds),), table=TICKS)

    def monitor(self, run_config: Run | None = None, **kwargs):
        return jobs.start_monitor(
            self.feed,
            self.outputs,
            self.zoned_store(),
            run_config or self.once,
            **kwargs,
        )

    def zoned_store(self) -> Store:
        if self.store.snapshot().read(ZONES).isEmpty():
            with self.store.begin() as transaction:
                transaction.replace(ZONES, self.zones)
        return self.store

    def sent(self, output_name: str, table: Table = MISSING) -> list[tuple[int, float]]:
        """Return the sorted (drone ID, event time offset in seconds) pairs written to an output."""
        rows = collect_rows(
            getattr(self.outputs, output_name).read(self.spark, table), *POSITION_KEY
        )
        return sorted(
            (drone_id, (event_time - at(0)).total_seconds())
            for drone_id, event_time in rows
        )

    def assert_views_are_current(self) -> None:
        snapshot = self.store.snapshot()
        expected_views = get_tables_and_views(snapshot)
        for view in VIEWS:
            assert collect_row_counts(snapshot.read(view)) == collect_row_counts(
                expected_views[view.name]
            ), view.name


@pytest.fixture
def site(spark, tmp_path):
    yield StreamingJobHarness(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()


def test_running_monitor_updates_outputs_and_tables(spark, site):
    query = site.monitor(site.running, keep=2)
    site.deliver(
        report(1, 0), report(1, 200, OUTSIDE), report(2, 0, OUTSIDE), report(None, 1)
    )
    query.processAllAvailable()
    assert (site.sent("incursions"), site.sent("missing")) == ([(1, 0)], [])
    assert sorted(collect_rows(site.store.snapshot().read(ACTIVITY))) == [
        (at(0), 2),
        (at(180), 1),
    ]

    # A late report fills drone 1's gap; a conflicting duplicate and an untimely report are rejected.
    site.deliver(
        report(1, 100, OUTSIDE, received=400),
        report(1, 200, received=410),
        report(2, 9, received=421),
    )
    query.processAllAvailable()
    assert site.sent("incursions") == site.sent("archive") == [(1, 0)]
    assert site.sent("missing") == [(2, 0)]
    reason_counts = collect_row_counts(
        site.outputs.rejects.read(spark, REJECTED_REPORTS), "reason"
    )
    assert reason_counts == Counter(
        [("null_field",), ("duplicate_key",), ("untimely",)]
    )

    snapshot = site.store.snapshot()
    assert dict(collect_rows(snapshot.read(DRONES))) == {1: at(320), 2: None}
    assert sorted(collect_rows(snapshot.read(steps.DEADLINE_WATCH), *POSITION_KEY)) == [
        (1, at(200)),
        (2, at(0)),
    ]
    site.assert_views_are_current()

    # A clock tick alone expires a deadline and writes nothing to the report-driven outputs.
    site.tick(621)
    query.processAllAvailable()
    assert site.sent("missing") == [(1, 200), (2, 0)]
    assert len(list(Path(site.outputs.incursions.path).iterdir())) == 2


def test_monitor_recovers_from_failures_before_and_after_commit(site):
    site.outputs = Outputs.under(str(site.folder), "csv", off=("archive", "rejects"))
    site.deliver(report(1, 0), report(1, 10))
    site.zoned_store()
    for step in ("commit", "_deliver"):
        with inject_failure(Transaction, step), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            site.monitor(keep=1).awaitTermination()
        assert site.sent("incursions", INCURSIONS) == []
    site.deliver(report(1, 10, received=20), report(1, 20))
    site.tick(1000)
    site.monitor(keep=1).awaitTermination()
    assert site.sent("incursions", INCURSIONS) == [(1, 0), (1, 10), (1, 20)]
    assert site.sent("missing") == [(1, 20)]
    assert not Path(site.outputs.archive.path).exists()

    with pytest.raises(StreamingQueryException, match="progress folder"):
        site.monitor(Run(str(site.folder / "elsewhere"))).awaitTermination()


def test_monitor_bootstraps_from_existing_store(spark, site):
    deadlines = {1: at(120), 2: None, 3: at(120), 4: at(900), 5: at(-500)}
    history = [position(drone_id, 0) for drone_id in (*deadlines, 6)]
    create_store(
        spark,
        site.folder,
        {DRONES: deadlines.items(), HISTORY: history, ARCHIVE: [position(1, -5)]},
    )
    site.deliver(report(1, 0, received=1), report(2, -1, OUTSIDE, received=1))
    site.monitor().awaitTermination()
    site.deliver(
        report(1, -5, received=2),
        *(report(drone_id, 120, OUTSIDE) for drone_id in (3, 4, 5)),
    )
    site.tick(2000)
    site.monitor().awaitTermination()
    assert site.sent("missing") == [(1, 0), (3, 120), (4, 120), (5, 0), (5, 120)]
    assert site.sent("incursions") == []
    assert (
        collect_rows(site.outputs.rejects.read(spark, REJECTED_REPORTS), "reason")
        == [("already_stored",)] * 2
    )
    assert dict(collect_rows(site.store.snapshot().read(DRONES))) == dict.fromkeys(
        deadlines
    )
    assert (
        sum(count for _, count in collect_rows(site.store.snapshot().read(ACTIVITY)))
        == 10
    )
    site.assert_views_are_current()


def test_flagging_replays_of_inherited_positions_shuffles_only_keys(
    sieving_spark, tmp_path
):
    reports_df = generate_large_feed(sieving_spark, tmp_path / "feed")
    inherited_keys_df = create_df(
        sieving_spark,
        batches.INHERITED_POSITION_KEYS,
        [(0, at(5)), (0, at(5)), (1, at(5))],
    )
    with rows_moved(sieving_spark) as metrics:
        flagged_rows = collect_rows(
            batches._flag_replays(get_valid_positions(reports_df), inherited_keys_df)
        )
    assert (len(flagged_rows), [row[:2] for row in flagged_rows if row[-1]]) == (
        reports_df.count(),
        [(0, at(5))],
    )
    assert metrics["shuffled_bytes"] < 20 * reports_df.count()


def test_batch_boundaries_and_upsert_compaction_do_not_affect_results(
    spark, site, awkward_dir, monkeypatch
):
    monkeypatch.setattr("skyvigil.sources.store.MAX_UPSERTS", 2)
    monkeypatch.setattr("skyvigil.plans.live.replay", partial(replay, instalments=6))
    output_df = stream_monitor(spark, awkward_dir, str(site.folder))
    assert_same_table(output_df.toArrow(), query_duckdb(awkward_dir, STREAM_MONITOR))
    expected_registry = query_duckdb(awkward_dir, STREAM_REGISTRY).select(
        DRONES.columns
    )
    assert_same_table(site.store.snapshot().read(DRONES).toArrow(), expected_registry)
    site.assert_views_are_current()


def test_retention_trims_inherited_history_when_drone_reports_new_position(spark, site):
    positions = [
        position(drone_id, seconds) for drone_id in (1, 2) for seconds in range(3)
    ]
    create_store(spark, site.folder, {HISTORY: positions, ARCHIVE: positions[:1]})
    site.deliver(report(1, 3), report(1, -1, received=3), report(2, 2, received=3))
    jobs.start_retention(
        site.feed, site.outputs.archive, site.store, site.once, keep=2
    ).awaitTermination()
    assert site.sent("archive") == [(1, -1), (1, 1)]
    snapshot = site.store.snapshot()
    assert sorted(collect_rows(snapshot.read(HISTORY))) == [
        position(1, 2),
        position(1, 3),
        *positions[3:],
    ]
    assert sorted(collect_rows(snapshot.read(ARCHIVE))) == [
        position(1, seconds) for seconds in (-1, 0, 1)
    ]
    assert collect_rows(snapshot.read(ACTIVITY)) == [(at(0), 5)]


def test_evicted_positions_are_written_to_both_archives_without_shuffle(
    sieving_spark, tmp_path
):
    positions_df = get_valid_positions(
        generate_large_feed(sieving_spark, tmp_path / "feed")
    ).filter("drone_id < 49")
    store = Store(sieving_spark, str(tmp_path / "store"))
    archive = Target(str(tmp_path / "archive"))
    with rows_moved(sieving_spark) as metrics, store.begin() as transaction:
        batch = mock.Mock(
            positions=positions_df, transaction=transaction, overlaps_inherited=False
        )
        batch.of_heard = lambda df: df
        steps.keep_history(batch, archive, keep=2)
    expected = collect_row_counts(
        positions_df.filter("report_id < 19900"), *steps.TRACED_ARCHIVE.columns
    )
    assert (
        collect_row_counts(archive.read(sieving_spark, steps.TRACED_ARCHIVE))
        == expected
    )
    assert collect_row_counts(store.snapshot().read(ARCHIVE)) == Counter(
        row[:-1] for row in expected
    )
    assert metrics["shuffled_bytes"] < 10 * len(expected)


def test_batch_ingest_after_monitor_does_not_duplicate_alerts(spark, site):
    reports = [report(1, seconds) for seconds in range(12)]
    site.deliver(*reports)
    site.monitor().awaitTermination()
    IngestJob(site.store, site.outputs).apply(create_df(spark, REPORTS, reports))
    assert site.sent("incursions") == [(1, seconds) for seconds in range(12)]
    assert site.sent("archive") == [(1, 0), (1, 1)]


def test_monitor_uses_zone_updates_committed_mid_batch(spark, site):
    update_df = create_df(spark, ZONE_UPDATES, [(1, at(0), "zone", "POINT(5 5)", 50)])
    pending_updates = [
        partial(
            apply_zone_updates, site.store, update_df, Target("unused", enabled=False)
        )
    ]
    original_commit = Transaction.commit

    def commit_after_concurrent_update(transaction: Transaction) -> None:
        while pending_updates:
            pending_updates.pop()()
        original_commit(transaction)

    query = site.monitor(site.running)
    site.deliver(report(1, 0), report(2, 0, OUTSIDE))
    query.processAllAvailable()
    with mock.patch.object(Transaction, "commit", commit_after_concurrent_update):
        site.deliver(report(1, 1), report(2, 1, OUTSIDE))
        query.processAllAvailable()
    assert site.sent("incursions") == [(1, 0), (2, 1)]


@pytest.mark.parametrize("job", ["monitor", "zone_alerts", "alert_rates"])
def test_every_report_in_late_file_is_processed_or_quarantined(spark, site, job):
    alerts = site.outputs.incursions
    store = site.zoned_store()
    start_job = {
        "monitor": site.monitor,
        "zone_alerts": partial(jobs.start_zone_alerts, site.feed, alerts, store),
        "alert_rates": partial(
            windows.start_alert_rates, site.feed, site.zones, alerts, store
        ),
    }[job]
    for event_times in ([1000], [0, 1000], [100, 399, 399.000001]):
        site.deliver(*(report(len(event_times), seconds) for seconds in event_times))
        start_job(site.once).awaitTermination()
    late_rows = collect_rows(store.snapshot().read(LATE_REPORTS), "event_timestamp")
    assert (
        {(at(100),), (at(399),)} <= set(late_rows) <= {(at(0),), (at(100),), (at(399),)}
    )
    assert Progress.of(job, store.snapshot()).intake[BEHIND_WATERMARK] == len(late_rows)
    if job == "alert_rates":
        site.tick(9000)
        start_job(site.once).awaitTermination()
        assert sum(
            n
            for (n,) in collect_rows(alerts.read(spark, windows.ALERT_RATES), "alerts")
        ) == 5 * (6 - len(late_rows))
    else:
        assert len(site.sent("incursions")) == 6 - len(late_rows)
    if job == "monitor":
        assert collect_rows(
            site.outputs.rejects.read(spark, REJECTED_REPORTS), "reason"
        ) == [(BEHIND_WATERMARK,)] * len(late_rows)
    else:
        with pytest.raises(ValueError, match="not a monitor's store"):
            recover_late_reports(store, site.outputs)


def test_recovery_alerts_on_and_archives_late_reports_exactly_once(spark, site, capsys):
    store = site.zoned_store()
    for event_times in ([0, 1000], [1001], [0, 100, 100]):
        site.deliver(*(report(1, seconds) for seconds in event_times))
        site.monitor().awaitTermination()
    with mock.patch.object(Transaction, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        recover_late_reports(store, site.outputs)
    assert [recover_late_reports(store, site.outputs) for _ in range(2)] == [1, 0]

    site.deliver(report(1, 100), report(1, 200))
    site.monitor().awaitTermination()
    cli.main(["recover", store.path, str(site.folder)])
    assert "1 late reports were new" in capsys.readouterr().out
    alerts_df = site.outputs.incursions.read(spark, INCURSIONS)
    assert collect_row_counts(alerts_df, "event_timestamp") == Counter(
        (at(seconds),) for seconds in (0, 100, 200, 1000, 1001)
    )
    for archive_df in (
        store.snapshot().read(ARCHIVE),
        site.outputs.archive.read(spark, ARCHIVE),
    ):
        assert collect_row_counts(archive_df, "event_timestamp") == Counter(
            [(at(100),), (at(200),)]
        )


def test_micro_batch_io_does_not_scale_with_fleet_size(spark, tmp_path):
    fleet_metrics = []
    for fleet_size in (20_000, 200_000):
        (tmp_path / str(fleet_size)).mkdir()
        harness = StreamingJobHarness(spark, tmp_path / str(fleet_size))
        drones_df = spark.range(fleet_size).toDF("drone_id")
        with harness.store.begin() as transaction:
            transaction.replace(
                DRONES,
                drones_df.withColumn(
                    "declare_missing_date", timestamp_literal(at(5000))
                ),
            )
            transaction.replace(
                HISTORY,
                drones_df.join(
                    create_df(spark, HISTORY, [position(0, -900)]).drop("drone_id")
                ),
            )
        for seconds in (0, 10):
            harness.deliver(
                *(
                    report(drone_id, seconds)
                    for drone_id in range(0, fleet_size, fleet_size // 10)
                )
            )
            with rows_moved(spark) as metrics:
                harness.monitor().awaitTermination()
        fleet_metrics.append(metrics)
    assert fleet_metrics[1]["written"] == fleet_metrics[0]["written"]
    assert fleet_metrics[1]["read"] < 1.2 * fleet_metrics[0]["read"]


def test_finding_rejects_in_large_micro_batch_shuffles_only_ids(
    sieving_spark, tmp_path
):
    reports_df = generate_large_feed(sieving_spark, tmp_path / "feed")
    with rows_moved(sieving_spark) as metrics:
        rejected_rows = collect_rows(
            get_rejected_reports(reports_df, reports_df.filter("report_id % 100 < 99"))
        )
    assert sorted(row[:7] for row in rejected_rows) == sorted(
        collect_rows(reports_df.filter("report_id % 100 = 99"))
    )
    assert metrics["shuffled_bytes"] < 25 * reports_df.count()


def test_stale_report_does_not_reactivate_inherited_missing_drone(spark, site):
    create_store(spark, site.folder, {DRONES: [(1, None)], HISTORY: [position(1, 0)]})
    query = jobs.start_registry(site.feed, site.store, site.running)
    for row in (report(2, 0), report(1, -1, received=1)):
        site.deliver(row)
        query.processAllAvailable()
    snapshot = site.store.snapshot()
    assert dict(collect_rows(snapshot.read(DRONES))) == {1: None, 2: at(120)}
    assert dict(collect_rows(snapshot.read(LATEST_ACTIVITY))) == {1: at(0), 2: at(0)}


def test_streaming_geofence_handles_zone_count_above_broadcast_threshold(site):
    alerts_df = Geofence(site.zones, broadcast_rows=0).alerts(
        get_valid_positions(site.feed.reports)
    )
    site.deliver(
        *(report(drone_id, 0) for drone_id in range(40)), report(99, 0, OUTSIDE)
    )
    site.once.start(
        site.spark, site.outputs.incursions.stream_writer(alerts_df, INCURSIONS)
    ).awaitTermination()
    assert site.sent("incursions") == [(drone_id, 0) for drone_id in range(40)]


def test_zone_updates_apply_without_restart(spark, site):
    site.deliver(table=ZONE_UPDATES)

    def read_updates():
        return spark.read.schema(ZONE_UPDATES.ddl).parquet(
            str(site.folder / ZONE_UPDATES.name)
        )

    alerts = site.outputs.incursions
    query = jobs.start_zone_alerts(
        site.feed, alerts, site.zoned_store(), site.running, read_updates
    )
    site.deliver(report(1, 0), report(2, 0, OUTSIDE))
    query.processAllAvailable()
    site.deliver((1, at(10), "zone", "POINT(5 5)", 50), table=ZONE_UPDATES)
    site.deliver(report(1, 9), report(1, 10), report(2, 5, OUTSIDE, received=10))
    query.processAllAvailable()
    assert site.sent("incursions") == [(1, 0), (1, 9), (2, 5)]


def test_occupancy_excludes_drone_after_it_leaves_zone(site):
    query = jobs.start_occupancy(site.feed, site.zones, site.store, site.running)
    occupancy_rows = []
    for rows in (
        [report(1, 0), report(2, 0)],
        [report(1, 400, OUTSIDE), report(1, 390, received=421)],
    ):
        site.deliver(*rows)
        query.processAllAvailable()
        occupancy_rows += collect_rows(site.store.snapshot().read(steps.OCCUPANCY))
    assert occupancy_rows == [("zone", 0, 2), ("zone", 1, 0)]


def test_invalid_and_untimely_messages_become_dead_letters(spark, site):
    # Both messages are synthetic test data.
    late_payload = '{"drone_id":1,"event_timestamp":"2024-05-17T22:00:00Z","latitude":0,"longitude":0,"speed_mps":1}'
    feed = Feed(site.stream(MESSAGES)).decoded()
    site.deliver(
        (1, at(301), "1", late_payload), (2, at(301), None, "PING"), table=MESSAGES
    )
    alerts = site.outputs.incursions
    dead_letters = site.outputs.rejects
    jobs.start_queue_alerts(
        feed, alerts, dead_letters, site.zoned_store(), site.once
    ).awaitTermination()
    reason_by_payload = dict(
        collect_rows(dead_letters.read(spark, REJECTED_MESSAGES), "payload", "reason")
    )
    assert reason_by_payload == {late_payload: "untimely", "PING": "unreadable"}
    assert site.sent("incursions") == []


def test_silence_alerts_wait_for_grace_period_and_untimely_counts_survive_restarts(
    site,
):
    def run_and_get_alerts(*reports: tuple) -> list[tuple[int, float]]:
        site.deliver(*reports)
        jobs.start_silence_alerts(
            site.feed, site.outputs.missing, site.store, site.once
        ).awaitTermination()
        return site.sent("missing")

    # Drone 3 has the maximum allowed forward clock skew, which must not trigger early alerts for other drones.
    assert (
        run_and_get_alerts(
            report(1, 0),
            report(2, 0),
            report(3, 720, received=420),
            report(4, 0, received=400),
        )
        == []
    )
    assert (
        run_and_get_alerts(report(1, 120, received=420), report(2, 100, received=420))
        == []
    )
    assert run_and_get_alerts(report(5, 420.001)) == [(2, 0)]
    input_counts = Progress.of("silence_alerts", site.store.snapshot()).intake
    assert input_counts == {
        "received": 7,
        "invalid": 0,
        "untimely": 2,
        BEHIND_WATERMARK: 0,
    }


def test_wall_clock_alerts_fire_once_per_timeout_on_idle_feed(site):
    alerts = site.outputs.missing
    timeout = timedelta(seconds=1)
    windows.start_wall_clock_alerts(
        site.feed.reports, alerts, site.once.progress_folder, timeout
    )
    for expected in ([(1, 0)], [(1, 0), (1, 5)]):
        site.deliver(report(*expected[-1]))
        poll_deadline = time.monotonic() + 120
        while site.sent("missing") != expected and time.monotonic() < poll_deadline:
            time.sleep(0.5)
        assert site.sent("missing") == expected


def test_wall_clock_alerts_cap_state_partitions_at_core_count(wide_spark, tmp_path):
    harness = StreamingJobHarness(wide_spark, tmp_path)
    query = windows.start_wall_clock_alerts(
        harness.feed.reports, harness.outputs.missing, harness.once.progress_folder
    )
    try:
        assert wide_spark.conf.get("spark.sql.shuffle.partitions") == "16"
        poll_deadline = time.monotonic() + 120
        while not query.lastProgress and time.monotonic() < poll_deadline:
            query.awaitTermination(0.1)
        assert (
            query.lastProgress.stateOperators[0].numShufflePartitions
            == wide_spark.sparkContext.defaultParallelism
        )
    finally:
        query.stop()


def test_feed_outage_alerts_on_every_drone_with_latest_position(
    spark, awkward_dir, tmp_path
):
    alerts_df = stream_missing_wall_clock(
        spark, awkward_dir, str(tmp_path), timedelta(seconds=20)
    )
    assert (
        0.2 < json.loads((tmp_path / "cadence.json").read_text())["median_seconds"] < 5
    )
    latest_positions = query_duckdb(awkward_dir, LATEST_ACCEPTED)
    assert_same_table(
        alerts_df.select(*latest_positions.column_names).toArrow(), latest_positions
    )
    assert alerts_df.filter("alerted_at < deadline").isEmpty()
