import pytest
from pyspark.sql.functions import spark_partition_id

from skyvigil.operators import joins
from skyvigil.operators.joins import skew_join
from skyvigil.settings import BROADCAST_BYTES, BROADCAST_ROWS
from tests.support import collect_row_counts, create_df, get_physical_plan

LEFT = [
    (key, n) for n, key in enumerate([1] * 60 + [2] * 25 + [3, 4, 5, None, None])
] + [(1, 0)]
RIGHT = [(key, n) for n, key in enumerate([1, 1, 2] + [3] * 40 + [6, None])]


@pytest.fixture
def sides(shuffling_spark):
    return (
        create_df(shuffling_spark, {"key": "int", "left_no": "int"}, LEFT),
        create_df(shuffling_spark, {"key": "int", "right_no": "int"}, RIGHT),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(sides, how):
    left, right = sides
    assert collect_row_counts(
        skew_join(left, right, ["key"], how, rows_per_share=7)
    ) == collect_row_counts(left.join(right, "key", how))


def test_skew_join_handles_skew_on_both_sides(sides):
    left, right = sides
    joined = skew_join(left, right, ["key"], both_skewed=True, rows_per_share=1)
    assert collect_row_counts(joined) == collect_row_counts(left.join(right, "key"))


def test_hot_keys_beyond_split_limit_are_still_joined(sides, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SPLIT_KEYS", 1)
    left, right = sides
    assert collect_row_counts(
        skew_join(left, right, ["key"], rows_per_share=7)
    ) == collect_row_counts(left.join(right, "key"))


def test_hot_key_is_distributed_across_partitions(wide_spark):
    left = wide_spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined = skew_join(
        left, wide_spark.range(9000).toDF("key"), ["key"], rows_per_share=30
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 1200


@pytest.mark.parametrize(
    ("key", "value", "broadcast"),
    [
        (BROADCAST_ROWS.key, 45, True),
        (BROADCAST_ROWS.key, 44, False),
        (BROADCAST_BYTES.key, 45 * 8, True),
        (BROADCAST_BYTES.key, 45 * 8 - 1, False),
        ("spark.sql.autoBroadcastJoinThreshold", -1, False),
    ],
)
def test_right_side_is_broadcast_only_within_thresholds(spark, key, value, broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set(key, value)
    joined = skew_join(session.range(100), session.range(45), ["id"], right_rows=45)
    assert ("SortMergeJoin" not in get_physical_plan(joined)) == broadcast


def test_rejects_join_types_that_would_duplicate_rows(sides):
    with pytest.raises(ValueError, match="full join"):
        skew_join(*sides, ["key"], "full")
    with pytest.raises(ValueError, match="left join"):
        skew_join(*sides, ["key"], "left", both_skewed=True)
