from datetime import timedelta
from itertools import count
from random import Random

import pytest

from skyvigil.jobs.sweeps import sweep_once, sweep_overdue, sweep_until_drained
from skyvigil.operators import sweeps
from skyvigil.schemas import DRONES, HISTORY, MISSING
from skyvigil.sources.store import Transaction
from skyvigil.sources.targets import Target
from tests.support import (
    Stopped,
    at,
    create_df,
    collect_rows,
    position,
    rows_moved,
    inject_failure,
    create_store,
)

NOW = at(1000)


@pytest.fixture
def missing(tmp_path) -> Target:
    return Target(str(tmp_path / "missing"))


def create_fleet_store(
    spark, tmp_path, deadlines: dict[int, float | None], without_history=()
):
    drones = [(drone_id, at(deadline)) for drone_id, deadline in deadlines.items()]
    ids_with_history = [
        drone_id for drone_id in deadlines if drone_id not in without_history
    ]
    positions = [
        position(drone_id, seconds, speed=seconds)
        for drone_id in ids_with_history
        for seconds in (1, 2)
    ]
    return create_store(spark, tmp_path, {DRONES: drones, HISTORY: positions})


def ids(alerts_df) -> list[int]:
    return sorted(drone_id for (drone_id,) in collect_rows(alerts_df, "drone_id"))


def test_active_drone_blocks_its_shard_only_in_bounded_sweep(spark, tmp_path, missing):
    store = create_fleet_store(
        spark, tmp_path, {-7: 10, 1: 1000, 2: 999.999999, 3: None}
    )
    assert ids(sweep_once(store, missing, NOW)) == [2]
    assert ids(sweep_overdue(store, missing, NOW)) == [-7]
    assert ids(sweep_overdue(store, missing, NOW)) == []
    assert sorted(collect_rows(missing.read(spark, MISSING))) == [
        position(-7, 2, speed=2),
        position(2, 2, speed=2),
    ]
    assert dict(collect_rows(store.snapshot().read(DRONES))) == {
        -7: None,
        1: at(1000),
        2: None,
        3: None,
    }


def test_sweep_selects_drones_within_time_window_before_latest_deadline(
    spark, tmp_path, missing
):
    store = create_fleet_store(spark, tmp_path, {0: 100, 8: 99.5, 16: 99.499})
    assert [ids(sweep_once(store, missing, NOW)) for _ in range(2)] == [[0, 8], [16]]


def test_sweep_selects_lowest_ids_up_to_limit(spark, tmp_path, missing):
    store = create_fleet_store(
        spark, tmp_path, {8 * n: 100 for n in range(302)}, without_history=[0]
    )
    ids_per_pass = [ids(sweep_once(store, missing, NOW)) for _ in range(3)]
    assert ids_per_pass == [[8 * n for n in range(1, 301)], [8 * 301], []]


def test_sweep_writes_only_selected_drones_and_skips_history_scan_when_blocked(
    spark, tmp_path, missing
):
    store = create_fleet_store(spark, tmp_path, {8 * n: n for n in range(1000)})
    with rows_moved(spark) as metrics:
        assert ids(sweep_once(store, missing, NOW)) == [8 * 999]
    assert metrics["written"] < 10
    # Deliberately corrupt the history file so that any attempt to read it fails.
    (tmp_path / "tables" / f"{HISTORY.name}.parquet").write_bytes(b"spoilt")
    assert ids(sweep_once(store, missing, at(500))) == []


def test_drain_is_not_blocked_by_drone_without_history(spark, tmp_path, missing):
    store = create_fleet_store(
        spark, tmp_path, {0: 5000, 8: 100, 16: 50}, without_history=[0]
    )
    alerts_df = sweep_until_drained(store, missing, NOW)
    assert sorted(collect_rows(alerts_df, "drone_id", "pass_no")) == [(8, 1), (16, 2)]
    assert ids(missing.read(spark, MISSING)) == [8, 16]
    assert dict(collect_rows(store.snapshot().read(DRONES))) == {
        0: at(5000),
        8: None,
        16: None,
    }


@pytest.mark.parametrize(("band_ms", "cap"), [(500, 4), (0, 2), (2000, 25)])
def test_drain_pass_numbers_match_sequential_sweeps(spark, band_ms, cap):
    rng, spark = Random(band_ms), spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    deadlines = {
        drone_id: rng.choice([0, 3000, 60_000])
        + 250 * rng.randrange(12)
        + rng.choice([0, 0, 1])
        for drone_id in rng.sample(range(-2000, 2000), 500)
    }
    expected = []
    for shard in range(3):
        pending = {
            drone_id: deadline_ms
            for drone_id, deadline_ms in deadlines.items()
            if drone_id % 3 == shard
        }
        pass_counter = count(1)
        while pending:
            pass_no, latest_ms = next(pass_counter), max(pending.values())
            for drone_id in sorted(
                d
                for d, deadline_ms in pending.items()
                if deadline_ms >= latest_ms - band_ms
            )[:cap]:
                expected.append((drone_id, shard, pass_no))
                del pending[drone_id]
    drained_df = sweeps.drain(
        create_df(
            spark,
            DRONES,
            [
                (drone_id, at(deadline_ms / 1000))
                for drone_id, deadline_ms in deadlines.items()
            ],
        ),
        create_df(spark, HISTORY, [position(drone_id, 0) for drone_id in deadlines]),
        NOW,
        timedelta(milliseconds=band_ms),
        cap,
        shards=3,
    )
    assert sorted(collect_rows(drained_df, "drone_id", "shard", "pass_no")) == sorted(
        expected
    )


@pytest.mark.parametrize("step", ["commit", "_deliver"])
def test_retrying_failed_sweep_emits_alerts_exactly_once(
    spark, tmp_path, missing, step
):
    store = create_fleet_store(spark, tmp_path, {1: 10, 2: 20})
    with inject_failure(Transaction, step), pytest.raises(Stopped):
        sweep_overdue(store, missing, NOW)
    assert ids(missing.read(spark, MISSING)) == []
    sweep_overdue(store, missing, NOW)
    assert ids(missing.read(spark, MISSING)) == [1, 2]
