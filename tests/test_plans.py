"""Check every catalog query against its reference SQL on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from importlib import import_module, util

import pyarrow as pa
import pytest

from skyvigil.plans.catalog import Query, get_all_queries
from skyvigil.sources.scratch import scratch_scope
from tests.support import (
    assert_same_table,
    write_data_folder,
    query_duckdb,
    executed_plans,
)

QUERIES = get_all_queries()

# Approximate, model, track simplification and wall-clock queries have no exact result. They are tested separately.
INEXACT_QUERIES = {
    "approx_active_drones",
    "approx_gap_quantiles",
    "approx_heavy_reporters",
    "incursion_risk_model",
    "missing_return_model",
    "next_position_model",
    "rogue_drone_scores",
    "stream_missing_wall_clock",
    "track_simplification",
}

QUERY_ARGUMENTS = {"stream_missing_wall_clock": {"timeout": timedelta(seconds=1)}}

CASES = [
    (data, name)
    for data in ("sample", "awkward", "empty")
    for name in QUERIES
    if name not in INEXACT_QUERIES or data == "empty"
]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(
    request, spark, shuffling_spark, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case would leave most cores idle."""

    def run_query(data: str, name: str) -> tuple[str, pa.Table]:
        session = shuffling_spark if data == "awkward" else spark
        with executed_plans(session) as plans, scratch_scope(session):
            result = QUERIES[name](
                session, folders[data], **QUERY_ARGUMENTS.get(name, {})
            ).toArrow()
        return "".join(plans), result

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def get_reference_sql(query: Query) -> str | None:
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if util.find_spec(module)
        else None
    )


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(runs, folders, data, name):
    plan, actual = runs[data, name].result()
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
    if name in INEXACT_QUERIES:
        assert actual.num_rows == 0
    else:
        assert_same_table(
            actual, query_duckdb(folders[data], get_reference_sql(QUERIES[name]))
        )
        assert actual.num_rows > 0 or data == "empty"


def test_every_exact_query_has_reference_sql():
    assert {
        name for name, query in QUERIES.items() if get_reference_sql(query) is None
    } == INEXACT_QUERIES
