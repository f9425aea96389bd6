"""Time-bucketed window operators must match a standard window partitioned by drone."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from skyvigil.operators.sequences import (
    top_per_key,
    with_adjacent_rows,
    with_row_number,
    with_running_max,
)
from tests.support import at, collect_row_counts, create_df, get_physical_plan

DRONE_WINDOW = "OVER (PARTITION BY drone_id ORDER BY event_timestamp)"


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(3)
    times = {
        1: [n / 4 for n in range(-60, 200)],
        2: [0, 9.999999, 10, 20, 1000, 1000.5, 90_000],
        3: [5],
        4: {round(rng.uniform(0, 300), 3) for _ in range(70)},
    }
    records = [
        (drone, at(t), rng.choice([None, None, t]))
        for drone in times
        for t in times[drone]
    ]
    return create_df(
        spark,
        {"drone_id": "bigint", "event_timestamp": "timestamp", "value": "double"},
        records,
    )


def test_adjacent_rows_match_lag_and_lead(rows):
    expected = rows.selectExpr(
        "*",
        f"lag(struct(value)) {DRONE_WINDOW}",
        f"lead(struct(event_timestamp, value)) {DRONE_WINDOW}",
    )
    actual = with_adjacent_rows(
        rows, previous=["value"], following=["event_timestamp", "value"]
    )
    assert collect_row_counts(actual) == collect_row_counts(expected)


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_row_numbers_match_window_function(rows, direction):
    expected = rows.selectExpr("*", f"row_number() {DRONE_WINDOW[:-1]} {direction})")
    assert collect_row_counts(
        with_row_number(rows, "n", newest_first=direction == "DESC")
    ) == collect_row_counts(expected)


def test_running_max_includes_rows_with_tied_timestamps(rows):
    tied_df = rows.union(rows.withColumn("value", lit(None)))
    expected = tied_df.withColumn("value", expr(f"max(value) {DRONE_WINDOW}"))
    assert collect_row_counts(with_running_max(tied_df, "value")) == collect_row_counts(
        expected
    )


def test_top_per_key_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(
        top_per_key(rows, ["drone_id"], ["event_timestamp DESC"], 10, rank="n")
    )
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_adjacent_rows(df, previous=["event_timestamp"]).select(
            "previous"
        ),
        lambda df: with_row_number(df, "n").select("n"),
        lambda df: with_running_max(df, "id").select("id"),
    ],
)
def test_skewed_key_is_distributed_across_partitions(wide_spark, operator):
    skewed_df = wide_spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id % 1000) AS drone_id",
        "timestamp_millis(id * 50) AS event_timestamp",
    )
    by_partition = operator(skewed_df).toDF("result").groupBy(spark_partition_id())
    partition_sizes = [
        size for _, size, _ in by_partition.agg(count("*"), F.max("result")).collect()
    ]
    assert max(partition_sizes) < 4000
