from datetime import date
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from skyvigil.operators.history import of_drones
from skyvigil.schemas import ARCHIVE, DRONES, HISTORY, MISSING
from skyvigil.session import run_concurrently
from skyvigil.sources import store as store_module
from skyvigil.sources.scratch import (
    Scratch,
    materialize,
    materialize_with_count,
    scratch_scope,
    get_checkpoint_dir,
)
from skyvigil.sources.store import ConcurrentWriteError, Store
from skyvigil.sources.targets import Outputs, Target
from tests.support import (
    Stopped,
    at,
    create_df,
    collect_rows,
    get_physical_plan,
    position,
    create_store,
)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def test_changes_become_visible_atomically_on_commit(spark, store, tmp_path):
    alerts = Target(str(tmp_path / "alerts"))
    positions_df = create_df(spark, HISTORY, [position(1, 0)])
    initial_snapshot = store.snapshot()
    with store.begin() as transaction:
        transaction.append(HISTORY, positions_df)
        transaction.publish(alerts, positions_df, MISSING)
        assert collect_rows(transaction.read(HISTORY)) == [position(1, 0)]
        assert (
            collect_rows(store.snapshot().read(HISTORY))
            == collect_rows(alerts.read(spark, MISSING))
            == []
        )
    assert (
        collect_rows(store.snapshot().read(HISTORY))
        == collect_rows(alerts.read(spark, MISSING))
        == [position(1, 0)]
    )
    assert collect_rows(initial_snapshot.read(HISTORY)) == []
    assert spark.read.parquet(alerts.path).count() == 1


def test_failed_transaction_is_rolled_back(spark, store):
    with pytest.raises(Stopped), store.begin() as transaction:
        transaction.replace(DRONES, create_df(spark, DRONES, [(1, None)]))
        transaction.progress["job"] = 1
        raise Stopped
    snapshot = store.snapshot()
    assert (snapshot.version, snapshot.progress, snapshot.has(DRONES)) == (0, {}, False)


def test_second_concurrent_commit_fails(store):
    first, second = store.begin(), store.begin()
    first.progress["winner"], second.progress["winner"] = "first", "second"
    first.commit()
    with pytest.raises(ConcurrentWriteError):
        second.commit()
    assert store.snapshot().progress == {"winner": "first"}


def test_snapshot_returns_latest_version(store):
    for version in range(20):
        assert store.snapshot().version == version
        store.begin().commit()


def test_upserts_replace_all_rows_per_drone_and_are_compacted_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    expected = {drone: [position(drone, 0), position(drone, 1)] for drone in range(3)}
    store = create_store(spark, tmp_path, {HISTORY: sum(expected.values(), [])})
    for step, drone in enumerate([1, 1, 7, 1]):
        expected[drone] = [position(drone, 10 + step)]
        with store.begin() as transaction:
            transaction.upsert(HISTORY, create_df(spark, HISTORY, expected[drone]))
        assert sorted(collect_rows(store.snapshot().read(HISTORY))) == sum(
            expected.values(), []
        )
    assert len(store.snapshot().folders()) == 3
    assert len(store.superseded_folders()) == 2
    assert store.superseded_folders(keep_versions=3) == []


def test_drone_filter_is_applied_before_merging_upserts(spark, tmp_path):
    store = create_store(
        spark, tmp_path, {DRONES: [(drone, None) for drone in range(4)]}
    )
    with store.begin() as transaction:
        transaction.upsert(DRONES, create_df(spark, DRONES, [(1, at(1)), (2, at(2))]))
    drone_ids_df = create_df(spark, {"drone_id": "bigint"}, [(0,), (1,), (1,), (9,)])
    filtered_df = store.snapshot().read(
        DRONES, only=partial(of_drones, drones=drone_ids_df)
    )
    plan = get_physical_plan(filtered_df)
    assert plan.index("LeftAnti") < plan.index("LeftSemi")
    assert sorted(collect_rows(filtered_df)) == [(0, None), (1, at(1))]


def test_archive_is_partitioned_and_pruned_by_utc_date(spark, store):
    with store.begin() as transaction:
        transaction.append(
            ARCHIVE, create_df(spark, ARCHIVE, [position(1, 7199), position(1, 7200)])
        )
    partitions = sorted(path.name for path in Path(store.path).glob("*/*/event_date=*"))
    assert partitions == ["event_date=2024-05-17", "event_date=2024-05-18"]
    second_day_df = store.snapshot().read(
        ARCHIVE, [(date(2024, 5, 18) - date(1970, 1, 1)).days]
    )
    assert collect_rows(second_day_df) == [position(1, 7200)]
    assert "PartitionFilters: []" not in get_physical_plan(second_day_df)


def test_rejects_unknown_formats_and_outputs():
    with pytest.raises(ValueError, match="xml"):
        Target("anywhere", "xml")
    with pytest.raises(ValueError, match="incursion'"):
        Outputs.under("anywhere", off=("incursion",))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        assert collect_rows(scratch.table(create_df(spark, DRONES, [(1, at(0))]))) == [
            (1, at(0))
        ]
        assert scratch.path.startswith(get_checkpoint_dir(spark))
    assert not Path(scratch.path.removeprefix("file:")).exists()


def test_scratch_scope_deletes_tables_unless_retained(spark):
    with scratch_scope(spark) as scope:
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        retained_df = scope.keep(scoped_df)
    assert not Path(scoped_df.inputFiles()[0].removeprefix("file://")).exists()
    assert retained_df.count() == 3


def test_aborted_transaction_folders_are_superseded_after_next_commit(spark, store):
    store.begin().append(DRONES, create_df(spark, DRONES, [(1, None)]))
    assert store.superseded_folders() == []
    store.begin().commit()
    assert len(store.superseded_folders()) == 1


def test_checkpoint_dir_is_required_on_a_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


@pytest.mark.parametrize(
    ("condition", "rows"), [("true", 5), ("id < 0", 0), ("false", 0)]
)
def test_materialize_with_count_returns_written_row_count(spark, condition, rows):
    materialized_df, row_count = materialize_with_count(
        spark.range(5).filter(condition).distinct()
    )
    assert materialized_df.count() == row_count == rows
