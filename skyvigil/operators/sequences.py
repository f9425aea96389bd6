"""Skew-resistant window operations that avoid sending all rows of a key to one task.

A window partitioned by drone would sort the busiest drone's whole track in a single task. These
functions partition each track into time slices, compute within each slice, and then combine only one
or two rows per slice. Timestamps have microsecond precision and are unique per key, so both stages
are bounded regardless of data volume: a slice has at most ten million rows, and a day 8,640 slices.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyvigil.functions.times import period_start

SLICE = timedelta(seconds=10)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. `order_by` holds SQL sort expressions, such as `"updated_at DESC"`."""
    return top_per_key(df, key, order_by, 1, rank="_rank").drop("_rank")


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], limit: int, *, rank: str
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in the column `rank`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows. This
    holds for limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    ranked = df.withColumn(
        rank, F.expr(f"row_number() {_build_over_clause(key, order_by)}")
    )
    return ranked.filter(f"{rank} <= {limit}")


def with_adjacent_rows(
    df: DataFrame,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    key: Sequence[str] = ("drone_id",),
    time: str = "event_timestamp",
) -> DataFrame:
    """Add `previous` (lag) and `following` (lead) structs with the given columns of the adjacent rows.

    They are null on a key's first and last row respectively. Timestamps must be unique per key.
    """
    offset_specs = [("previous", "lag", previous), ("following", "lead", following)]
    offset_exprs = {
        name: f"{func}(struct({', '.join(columns)}))"
        for name, func, columns in offset_specs
        if columns
    }
    slice_window = _build_over_clause([*key, "_slice"], [time])
    is_interior = f"lag({time}) {slice_window} IS NOT NULL AND lead({time}) {slice_window} IS NOT NULL"
    sliced = df.withColumn("_slice", period_start(time, SLICE)).selectExpr(
        *df.columns,
        *(f"{expr} {slice_window} AS {name}" for name, expr in offset_exprs.items()),
        f"CASE WHEN {is_interior} THEN _slice END AS _lane",
    )
    # Interior rows are already resolved and stay partitioned by slice. Boundary rows share the null
    # `_lane` partition, where each sorts next to the boundary row of the adjacent slice.
    boundary_window = _build_over_clause([*key, "_lane"], [time])
    return sliced.selectExpr(
        *df.columns,
        *(
            f"coalesce({name}, {expr} {boundary_window}) AS {name}"
            for name, expr in offset_exprs.items()
        ),
    )


def with_row_number(
    df: DataFrame,
    name: str,
    *,
    key: Sequence[str] = ("drone_id",),
    time: str = "event_timestamp",
    newest_first: bool = False,
) -> DataFrame:
    """Add a 1-based row number per key as the column `name`.

    Timestamps must be unique per key. `df` is read twice, so materialize it if it is expensive to compute.
    """
    direction = "DESC" if newest_first else "ASC"
    sliced = _with_preceding_slice_aggregate(
        df.withColumn(name, lit(1)), "sum", name, key, time, direction
    )
    slice_window = _build_over_clause([*key, "_slice"], [f"{time} {direction}"])
    return sliced.selectExpr(
        *df.columns, f"ifnull(_earlier, 0) + row_number() {slice_window} AS {name}"
    )


def with_running_max(
    df: DataFrame,
    value_col: str,
    *,
    key: Sequence[str] = ("drone_id",),
    time: str = "event_timestamp",
) -> DataFrame:
    """Replace `value_col` with its running maximum per key, up to and including each row's timestamp.

    If the values increase over time, this forward-fills nulls.
    `df` is read twice, so materialize it if it is expensive to compute.
    """
    sliced = _with_preceding_slice_aggregate(df, "max", value_col, key, time, "ASC")
    running_max = F.expr(
        f"greatest(_earlier, max({value_col}) {_build_over_clause([*key, '_slice'], [time])})"
    )
    return sliced.withColumn(value_col, running_max).select(*df.columns)


def _with_preceding_slice_aggregate(
    df: DataFrame,
    agg_func: str,
    value_col: str,
    key: Sequence[str],
    time: str,
    direction: str,
) -> DataFrame:
    """Add each row's `_slice` and, as `_earlier`, the aggregate over the key's preceding slices."""
    sliced = df.withColumn("_slice", period_start(time, SLICE))
    preceding_window = _build_over_clause(
        key, [f"_slice {direction}"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    preceding_aggs = (
        sliced.groupBy(*key, "_slice")
        .agg(F.expr(f"{agg_func}({value_col}) AS _own"))
        .selectExpr(*key, "_slice", f"{agg_func}(_own) {preceding_window} AS _earlier")
    )
    return sliced.join(preceding_aggs, [*key, "_slice"])


def _build_over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"
