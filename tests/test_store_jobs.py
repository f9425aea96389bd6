from pathlib import Path

import pytest

from skyvigil.jobs import archive, lookups, setup, zones
from skyvigil.jobs.ingest import IngestJob, run_cycle
from skyvigil.schemas import (
    ARCHIVE,
    DRONES,
    HISTORY,
    INCURSIONS,
    MISSING,
    POSITION_KEY,
    REJECTED_REPORTS,
    REJECTED_UPDATES,
    REPORTS,
    ZONE_UPDATES,
    ZONES,
)
from skyvigil.settings import BROADCAST_ROWS
from skyvigil.sources.store import Store, Transaction
from skyvigil.sources.targets import Outputs, Target
from tests.support import (
    Stopped,
    at,
    collect_row_counts,
    write_data_folder,
    create_df,
    collect_rows,
    generate_large_feed,
    get_physical_plan,
    position,
    report,
    rows_moved,
    inject_failure,
    create_store,
)

ZONE = ("zone", (0.0, 0.0), 100)
OUTSIDE = (5.0, 5.0)


def read_store_tables(store: Store, *tables) -> list[list[tuple]]:
    return [sorted(collect_rows(store.snapshot().read(table))) for table in tables]


def test_bootstrap_does_not_modify_existing_store(spark, tmp_path):
    source_dir = write_data_folder(
        tmp_path / "first", {ZONES: [ZONE], ARCHIVE: [position(1, 0)] * 3}
    )
    setup.bootstrap(spark, source_dir, str(tmp_path / "store"))
    store = setup.bootstrap(
        spark, write_data_folder(tmp_path / "second", {}), str(tmp_path / "store")
    )
    assert store.snapshot().version == 1
    assert read_store_tables(store, ZONES, ARCHIVE) == [[ZONE], [position(1, 0)]]


def test_bootstrap_aborts_on_constraint_violations(spark, tmp_path):
    source_dir = write_data_folder(tmp_path, {ZONES: [ZONE, ZONE, ("x" * 21, None, 1)]})
    violations = "1 rows with a null and 1 overlong names and 1 repeated keys"
    with pytest.raises(
        setup.ConstraintError, match=f"important_locations has {violations}"
    ):
        setup.bootstrap(spark, source_dir, str(tmp_path / "store"))
    assert Store(spark, str(tmp_path / "store")).snapshot().version == 0


def test_stores_valid_zone_updates_and_quarantines_invalid_rows(spark, tmp_path):
    store = create_store(spark, tmp_path, {ZONES: [ZONE]})
    rejects = Target(str(tmp_path / "rejects"))
    valid_update = (1, at(0), "new", "POINT(5 5)", 7)
    invalid_update = (2, at(0), "zone", "POINT(5)", 7)
    zones.apply_zone_updates(
        store, create_df(spark, ZONE_UPDATES, [valid_update, invalid_update]), rejects
    )
    assert read_store_tables(store, ZONES) == [[("new", OUTSIDE, 7), ZONE]]
    assert collect_rows(rejects.read(spark, REJECTED_UPDATES)) == [
        (*invalid_update, "bad_point")
    ]


def test_batch_is_applied_atomically_and_exactly_once(spark, tmp_path):
    tables = {
        DRONES: [(1, None), (2, None), (3, at(7))],
        HISTORY: [position(drone, time) for drone in (1, 3) for time in range(11)]
        + [position(2, 50)],
        ARCHIVE: [position(1, -90_000), position(1, 0)],
    }
    job = IngestJob(
        create_store(spark, tmp_path, {ZONES: [ZONE], **tables}),
        Outputs.under(str(tmp_path)),
    )
    reports = [
        report(1, 20),
        report(1, -90_000),
        report(2, 40, OUTSIDE),
        report(4, 0, OUTSIDE),
    ]
    batch = create_df(spark, REPORTS, reports)

    with inject_failure(Transaction, "commit"), pytest.raises(Stopped):
        job.apply_once(5, batch)
    assert read_store_tables(job.store, *tables) == [
        sorted(rows) for rows in tables.values()
    ]
    assert collect_rows(job.outputs.incursions.read(spark, INCURSIONS)) == []

    assert [job.apply_once(batch_id, batch) for batch_id in (5, 5, 4)] == [
        True,
        False,
        False,
    ]
    assert collect_rows(
        job.outputs.rejects.read(spark, REJECTED_REPORTS), "reason"
    ) == [("already_stored",)]
    assert collect_rows(job.apply(batch).summary()) == []
    drones, history, archived = read_store_tables(job.store, *tables)
    assert drones == [(1, at(140)), (2, None), (3, at(7)), (4, at(120))]
    assert [row[1] for row in history if row[0] == 1] == [
        at(time) for time in [*range(2, 11), 20]
    ]
    assert [row[0] for row in history if row[0] != 1] == [2] * 2 + [3] * 11 + [4]
    assert archived == [position(1, -90_000), position(1, 0), position(1, 1)]
    assert collect_rows(job.outputs.incursions.read(spark, INCURSIONS)) == [
        (1, at(20), (0, 0), 5, "zone", 0)
    ]


def test_catch_up_ingests_late_rows_and_skips_unchanged_hours(spark, tmp_path):
    job = IngestJob(
        create_store(spark, tmp_path, {ZONES: [ZONE]}), Outputs.under(str(tmp_path))
    )
    feed = [report(1, 0), report(None, 1), report(1, 3600)]
    first_hour, _ = job.catch_up(create_df(spark, REPORTS, feed))
    feed += [report(2, 5), report(1, 0, received=6)]
    assert job.catch_up(create_df(spark, REPORTS, feed)) == [first_hour]
    version = job.store.snapshot().version
    assert (
        job.catch_up(create_df(spark, REPORTS, feed)),
        job.store.snapshot().version,
    ) == ([], version)
    alerts = collect_rows(
        job.outputs.incursions.read(spark, INCURSIONS), "drone_id", "event_timestamp"
    )
    assert sorted(alerts) == [(1, at(0)), (1, at(3600)), (2, at(5))]
    reasons = collect_rows(job.outputs.rejects.read(spark, REJECTED_REPORTS), "reason")
    assert sorted(reasons) == [("already_stored",), ("null_field",)]


@pytest.mark.parametrize("broadcast_rows", [49, 1000])
def test_large_batch_is_ingested_without_shuffling_most_reports(
    sieving_spark, tmp_path, broadcast_rows
):
    sieving_spark.conf.set(BROADCAST_ROWS.key, broadcast_rows)
    feed = generate_large_feed(sieving_spark, tmp_path / "feed")
    job = IngestJob(
        create_store(sieving_spark, tmp_path, {ARCHIVE: [position(0, 0)]}),
        Outputs.under(str(tmp_path)),
    )
    with rows_moved(sieving_spark) as metrics:
        job.catch_up(feed)
    keys = sorted(collect_row_counts(feed, *POSITION_KEY))
    snapshot = job.store.snapshot()
    excess_keys = [
        key for key, later_key in zip(keys, keys[10:]) if key[0] == later_key[0]
    ]
    assert sorted(collect_rows(snapshot.read(ARCHIVE), *POSITION_KEY)) == excess_keys
    assert (
        sorted(excess_keys + collect_rows(snapshot.read(HISTORY), *POSITION_KEY))
        == keys
    )
    reasons = collect_row_counts(
        job.outputs.rejects.read(sieving_spark, REJECTED_REPORTS), "reason"
    )
    assert reasons == {("already_stored",): 1, ("duplicate_key",): feed.count() // 100}
    assert metrics["shuffled_bytes"] < 60 * feed.count()


def test_retried_cycle_publishes_each_record_exactly_once(spark, tmp_path):
    store = create_store(spark, tmp_path, {ZONES: [ZONE]})
    outputs = Outputs.under(str(tmp_path), "csv")
    reports = create_df(
        spark, REPORTS, [report(None, 0), *(report(1, time) for time in range(12))]
    )
    with inject_failure(Transaction, "_deliver"), pytest.raises(Stopped):
        run_cycle(store, reports, at(500), outputs)
    for _ in range(2):
        run_cycle(store, reports, at(500), outputs)
    assert [
        sorted(collect_rows(outputs.archive.read(spark, ARCHIVE)))
    ] == read_store_tables(store, ARCHIVE)
    assert read_store_tables(store, ARCHIVE, DRONES) == [
        [position(1, 0), position(1, 1)],
        [(1, None)],
    ]
    assert collect_rows(outputs.missing.read(spark, MISSING)) == [position(1, 11)]
    assert outputs.incursions.read(spark, INCURSIONS).count() == 12
    assert outputs.rejects.read(spark, REJECTED_REPORTS).count() == 1


def test_late_and_duplicate_zone_updates_produce_same_versions_as_in_order_updates(
    spark, tmp_path
):
    store = create_store(spark, tmp_path, {ZONES: [ZONE]})
    rejects = Target(str(tmp_path / "rejects"))
    unchanged = (1, at(9), "zone", "POINT(0 0)", 100)
    resized = (2, at(5), "zone", "POINT(0 0)", 200)
    point_wkt = "POINT(5 5)"
    for batch in (
        [unchanged, (3, at(0), "new", point_wkt, 7), (4, at(0), None, point_wkt, 7)],
        [resized, unchanged],
        [resized],
    ):
        zones.apply_zone_updates(
            store, create_df(spark, ZONE_UPDATES, batch), rejects, keep_versions=True
        )
    assert sorted(collect_rows(store.snapshot().read(zones.ZONE_VERSIONS))) == [
        ("new", OUTSIDE, 7, 1, 3, at(0), None),
        (*ZONE, 1, None, None, at(5)),
        (*ZONE, 3, 1, at(9), None),
        ("zone", (0, 0), 200, 2, 2, at(5), at(9)),
    ]
    assert read_store_tables(store, ZONES) == [[("new", OUTSIDE, 7), ZONE]]
    assert collect_rows(rejects.read(spark, REJECTED_UPDATES), "update_id") == [(4,)]


def test_archiving_is_atomic_and_idempotent(spark, tmp_path):
    track = [position(1, time) for time in range(13)]
    store = create_store(spark, tmp_path, {HISTORY: track, ARCHIVE: track[:1]})
    with inject_failure(Transaction, "replace"), pytest.raises(Stopped):
        archive.archive_excess_history(store)
    assert read_store_tables(store, HISTORY, ARCHIVE) == [track, track[:1]]
    first_run, second_run = (
        sorted(collect_rows(archive.archive_excess_history(store), "outcome"))
        for _ in range(2)
    )
    assert first_run == [("already_archived",)] + [("archived",)] * 2 + second_run
    assert read_store_tables(store, HISTORY, ARCHIVE) == [track[3:], track[:3]]


def test_failed_compaction_leaves_archive_intact(spark, tmp_path):
    rows = [position(1, 0), position(1, 0), position(1, 9000)]
    store = create_store(spark, tmp_path, {ARCHIVE: rows})
    with inject_failure(Transaction, "commit"), pytest.raises(Stopped):
        archive.compact_archive(store)
    assert read_store_tables(store, ARCHIVE) == [rows]
    for _ in range(2):
        archive.compact_archive(store)
        assert read_store_tables(store, ARCHIVE) == [rows[1:]]
    assert Path(tmp_path, "tables", f"{ARCHIVE.name}.parquet").exists()


@pytest.fixture
def small_store(spark, tmp_path) -> Store:
    history = [position(1, 70), position(1, 200), position(1, 0), position(2, 1)]
    return create_store(
        spark,
        tmp_path,
        {HISTORY: history, DRONES: [(1, at(320)), (2, None)], ZONES: [ZONE]},
    )


def test_get_drone_returns_newest_first_and_pushes_down_filter(small_store):
    track = lookups.get_drone(small_store, 1)
    assert collect_rows(track) == [position(1, 200), position(1, 70), position(1, 0)]
    assert "EqualTo(drone_id,1)" in get_physical_plan(track)
    assert collect_rows(lookups.get_drone(small_store, 1, at(70))) == [position(1, 70)]


def test_get_status_reads_both_results_from_one_snapshot(spark, small_store):
    status = lookups.get_status(small_store)
    with small_store.begin() as transaction:
        transaction.replace(DRONES, create_df(spark, DRONES, []))
    assert collect_rows(status.activity) == [(at(0), 2), (at(60), 1), (at(180), 1)]
    assert collect_rows(status.missing) == [(1,)]
    assert collect_rows(lookups.get_status(small_store).missing) == []


def test_sql_parameters_are_bound_not_interpolated(small_store):
    since_sql = "SELECT drone_id FROM latest_drone_activity WHERE event_timestamp > ?"
    assert collect_rows(
        lookups.run_sql(small_store, since_sql, [at(1).replace(tzinfo=None)])
    ) == [(1,)]
    by_name_sql = "SELECT count(*) FROM important_locations WHERE location_name = ?"
    assert collect_rows(lookups.run_sql(small_store, by_name_sql, ["zone"])) == [(1,)]
    # Synthetic SQL injection payload, used only for this test.
    assert collect_rows(lookups.run_sql(small_store, by_name_sql, ["' OR '' = '"])) == [
        (0,)
    ]
