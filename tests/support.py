"""Helpers for building test tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count, takewhile
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyvigil import schemas
from skyvigil.jobs.setup import attach
from skyvigil.schemas import POINT, Table
from skyvigil.sources.store import Store
from skyvigil.sources.tables import DataFolder

START = datetime(2024, 5, 17, 22, 0, tzinfo=UTC)
EARTH_RADIUS_M = 6_371_008.8

INPUT_TABLES = (
    *schemas.STORE_TABLES,
    schemas.REPORTS,
    schemas.MESSAGES,
    schemas.ZONE_UPDATES,
    schemas.EXPORT_LINES,
    schemas.TRACK_REQUESTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    POINT: pa.struct([("lon", pa.float64()), ("lat", pa.float64())]),
}

_report_ids = count(1)

Point = tuple[float, float]


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after `START`."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def moved(origin: Point, distance_m: float, bearing_deg: float = 0) -> Point:
    """Return the destination point at the given distance and bearing from `origin`."""
    lon, lat = map(math.radians, origin)
    arc = distance_m / EARTH_RADIUS_M
    bearing = math.radians(bearing_deg)
    x = math.cos(lat) * math.cos(arc) - math.sin(lat) * math.sin(arc) * math.cos(
        bearing
    )
    y = math.sin(arc) * math.sin(bearing)
    z = math.sin(lat) * math.cos(arc) + math.cos(lat) * math.sin(arc) * math.cos(
        bearing
    )
    dest_lon = math.degrees(lon + math.atan2(y, x))
    return (dest_lon + 180) % 360 - 180, math.degrees(math.atan2(z, math.hypot(x, y)))


def haversine(a: Point, b: Point) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def report(
    drone_id, seconds, location=(0.0, 0.0), *, speed=5, received=None, report_id=None
) -> tuple:
    """Build a position report row. By default, it gets a new ID and its arrival time equals its event time."""
    received_at = at(received if received is not None else seconds or 0)
    return (
        report_id or next(_report_ids),
        drone_id,
        at(seconds),
        location[1],
        location[0],
        speed,
        received_at,
    )


def generate_large_feed(
    spark: SparkSession, output_dir: Path, num_rows: int = 20_000
) -> DataFrame:
    """Generate synthetic reports for 50 drones worldwide, ten per second. One in 100 has a duplicate key."""
    timestamp_template = (
        f"timestamp_millis({int(START.timestamp()) * 1000} + 100 * {{}})"
    )
    spark.range(num_rows).selectExpr(
        "id AS report_id",
        "id % 50 AS drone_id",
        f"{timestamp_template.format('if(id % 100 = 99, id - 50, id)')} AS event_timestamp",
        "rand(1) * 180 - 90 AS latitude",
        "rand(5000) * 360 - 180 AS longitude",
        "5 AS speed_mps",
        f"{timestamp_template.format('id')} AS received_at",
    ).write.parquet(str(output_dir))
    return spark.read.parquet(str(output_dir))


def position(drone_id, seconds, location=(0.0, 0.0), speed=5) -> tuple:
    """Build a position history row."""
    return drone_id, at(seconds), location, speed, None


def arrow(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, schema: Table | dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a `Table` or a mapping of column names to types."""
    return spark.createDataFrame(
        arrow(schema if isinstance(schema, Table) else Table("rows", schema), rows)
    )


def append_parquet_file(output_dir: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Add a Parquet file to `output_dir` atomically, so a running stream never reads a partial file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid4().hex}.parquet"
    pq.write_table(arrow(table, rows), output_dir / f"_{file_name}")
    (output_dir / f"_{file_name}").rename(output_dir / file_name)


def write_data_folder(data_dir: Path, rows_by_table: dict[Table, list[tuple]]) -> str:
    """Write every input table to `data_dir`. Tables missing from `rows_by_table` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def create_store(
    spark: SparkSession, base_dir: Path, rows_by_table: dict[Table, list[tuple]]
) -> Store:
    """Create a store under `base_dir`, seeded with the given rows."""
    return attach(
        DataFolder(spark, write_data_folder(base_dir / "tables", rows_by_table)),
        str(base_dir / "store"),
    )


class Stopped(Exception):
    """Raised to simulate a job's process being killed."""


def inject_failure(target_class: type, method_name: str) -> AbstractContextManager:
    """Patch a method to raise `Stopped`, simulating a crash just before it runs."""
    return mock.patch.object(target_class, method_name, side_effect=Stopped)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in order, with structs as tuples and timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return [_structs_to_tuples(row) for row in result.to_pylist()]


def collect_row_counts(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each row, for comparisons that ignore order but not duplicates."""
    return Counter(collect_rows(result, *columns))


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    extra_rows = collect_row_counts(actual) - collect_row_counts(expected)
    missing_rows = collect_row_counts(expected) - collect_row_counts(actual)
    assert (list(extra_rows)[:5], list(missing_rows)[:5]) == ([], [])


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list filled on exit with every physical plan the block ran, including intermediate writes."""
    plans, job_description = [], uuid4().hex

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return _iterate_java(
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    new_executions = takewhile(
        lambda execution: execution.executionId() > baseline_id,
        iter_executions_newest_first(),
    )
    plans += [
        execution.physicalPlanDescription()
        for execution in new_executions
        if execution.description() == job_description
    ]
    assert plans


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter filled on exit with I/O metrics for the stages the block ran.

    The keys are `read` (input rows), `written` (output rows) and `shuffled_bytes`.
    """
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return _iterate_java(
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    baseline_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    metrics = Counter()
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_id, iter_stages_newest_first()
    ):
        metrics.update(
            read=stage.inputRecords(),
            written=stage.outputRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )


def _iterate_java(java_iterator) -> Iterator:
    while java_iterator.hasNext():
        yield java_iterator.next()


def _structs_to_tuples(value):
    return (
        tuple(map(_structs_to_tuples, value.values()))
        if isinstance(value, dict)
        else value
    )
