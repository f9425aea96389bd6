"""Skew-aware equi-joins that use broadcasting or key salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod

from skyvigil.settings import BROADCAST_BYTES, BROADCAST_ROWS

# Target number of rows per salt bucket.
ROWS_PER_SHARE = 50_000

# Only the N most frequent keys are salted. Any other key holds less than 1/N of the rows
# and is joined without salting.
MAX_SPLIT_KEYS = 20_000

# A stream cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SHARES = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a scan, this is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark puts the size of `rows` within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df)


def broadcast_row_limit(df: DataFrame) -> int:
    """Return the maximum number of rows to broadcast for this schema, or -1 if broadcasts are disabled."""
    if _get_broadcast_threshold(df) < 0:
        return -1
    row_bytes = max(df._jdf.schema().defaultSize(), 1)
    return min(
        BROADCAST_ROWS.of(df.sparkSession),
        BROADCAST_BYTES.of(df.sparkSession) // row_bytes,
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    right_rows: int | None = None,
    both_skewed: bool = False,
    rows_per_share: int = ROWS_PER_SHARE,
) -> DataFrame:
    """Run a broadcast join if `right` is small enough, and a `salted_join` otherwise.

    The size check uses the row count `right_rows` if provided, and falls back to `is_broadcastable`.
    """
    can_broadcast = (
        is_broadcastable(right)
        if right_rows is None
        else right_rows <= broadcast_row_limit(right)
    )
    if can_broadcast:
        return left.join(broadcast(right), on, how)
    return salted_join(
        left, right, on, how, both_skewed=both_skewed, rows_per_share=rows_per_share
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    both_skewed: bool = False,
    rows_per_share: int = ROWS_PER_SHARE,
) -> DataFrame:
    """Run a shuffle join that spreads each hot key of `left` across salt buckets.

    Only rows matching a hot key are replicated, once per bucket. `left` is read twice, first for its
    join keys alone. Set `both_skewed` for an inner join with hot keys on both sides.
    """
    supported_types = (
        ("inner",) if both_skewed else ("inner", "left", "left_semi", "left_anti")
    )
    if how not in supported_types:
        raise ValueError(
            f"a {how} join would repeat rows when keys are split; use {supported_types}"
        )

    def add_salt(
        source: DataFrame, skewed: DataFrame, replicated: DataFrame, salt_col: str
    ) -> list[DataFrame]:
        if source.isStreaming:
            sides = [
                df.withColumn("_shares", lit(STREAM_SHARES))
                for df in (skewed, replicated)
            ]
        else:
            hot_keys = broadcast(_find_hot_keys(source, on, rows_per_share))
            sides = [df.join(hot_keys, on, "left") for df in (skewed, replicated)]
        # Salt by hash rather than at random so that task retries are deterministic.
        hash_salt = pmod(F.hash(*source.columns), expr("ifnull(_shares, 1)"))
        all_salts = expr("explode(sequence(0, ifnull(_shares, 1) - 1))")
        return [
            df.withColumn(salt_col, salt).drop("_shares")
            for df, salt in zip(sides, (hash_salt, all_salts))
        ]

    salt_cols = ["_left_share"]
    salted_left, salted_right = add_salt(left, left, right, "_left_share")
    if both_skewed:
        salt_cols.append("_right_share")
        salted_right, salted_left = add_salt(
            right, salted_right, salted_left, "_right_share"
        )
    return salted_left.join(salted_right, [*on, *salt_cols], how).drop(*salt_cols)


def _find_hot_keys(df: DataFrame, on: list[str], rows_per_share: int) -> DataFrame:
    """Return up to `MAX_SPLIT_KEYS` hot keys, each with its salt bucket count in `_shares`."""
    bucket_counts = df.groupBy(*on).agg(
        expr(f"int(ceil(count(*) / {rows_per_share})) AS _shares")
    )
    return (
        bucket_counts.filter("_shares > 1")
        .orderBy(desc("_shares"), *on)
        .limit(MAX_SPLIT_KEYS)
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
