"""Silence (reporting gap) detection over a position log.

A position *starts a silence* if its deadline (event time plus the timeout) is strictly before both
the drone's next position and the end of the log. A silence counts once regardless of its duration.

These operators take valid positions and resolve duplicates by earliest arrival. They avoid sorting
full tracks: within a time bucket no longer than the timeout, only a drone's last position can start
a silence, so each bucket is pre-aggregated to one row before the shuffle.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, when

from skyvigil import rules
from skyvigil.functions.geo import map_cell
from skyvigil.functions.times import (
    EPOCH,
    MINUTE,
    SECOND,
    as_utc,
    timestamp_literal,
    to_micros,
    micros_between,
    period_start,
    shift_timestamp,
)
from skyvigil.operators.components import connected_components
from skyvigil.schemas import ARRIVAL_ORDER, POSITION_KEY
from skyvigil.sources.scratch import materialize


def latest_position_agg(positions: DataFrame) -> Column:
    """Aggregate to a struct of the latest position's non-key columns, breaking ties by earliest arrival."""
    value_cols = [name for name in positions.columns if name not in POSITION_KEY]
    order_by = [
        "-unix_micros(event_timestamp)",
        *(name for name in ARRIVAL_ORDER if name in value_cols),
    ]
    return expr(
        f"min_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"
    )


def detect_silences(
    positions: DataFrame, until: datetime, timeout: timedelta = rules.SILENCE_TIMEOUT
) -> DataFrame:
    """Return positions that start a silence, with `resumed_at` if the drone reported again by `until`."""
    return (
        _judged(positions, until, timeout)
        .filter("silent")
        .select(*positions.columns, "resumed_at")
    )


def summarize_outages(
    positions: DataFrame, until: datetime, timeout: timedelta = rules.SILENCE_TIMEOUT
) -> DataFrame:
    """Return each drone's silence and recovery counts, and its total and longest outage duration."""
    outage_micros = when(
        col("silent"), micros_between("deadline", "quiet_until")
    ).otherwise(0)
    return (
        _judged(positions, until, timeout)
        .withColumn("missing", outage_micros)
        .groupBy("drone_id")
        .agg(
            expr("count_if(silent) AS silences"),
            expr("count_if(silent AND resumed_at IS NOT NULL) AS recoveries"),
            expr("sum(missing) AS missing_micros"),
            expr("max(missing) AS longest_micros"),
        )
    )


def backtest_timeouts(
    positions: DataFrame,
    until: datetime,
    timeout_seconds: tuple[int, ...] = (30, 60, 120, 300, 600),
    recovery_window: timedelta = MINUTE,
) -> DataFrame:
    """Count the alerts each timeout would raise, and how many of them resolve within `recovery_window`."""
    timeouts_expr = f"explode(array({', '.join(map(str, sorted(set(timeout_seconds))))})) AS timeout_seconds"
    per_drone = (
        _judged(positions, until, min(timeout_seconds) * SECOND)
        .filter("silent")
        .selectExpr("*", timeouts_expr)
        .withColumn(
            "overrun",
            micros_between("event_timestamp", "quiet_until")
            - expr("timeout_seconds * 1000000L"),
        )
        .filter("overrun > 0")
        .groupBy("drone_id", "timeout_seconds")
        .agg(
            expr("count(*) AS alerts"),
            expr(
                f"count_if(resumed_at IS NOT NULL AND overrun <= {to_micros(recovery_window)}) AS quick"
            ),
        )
    )
    zero_counts = positions.sparkSession.sql(
        f"SELECT {timeouts_expr}, 0 AS alerts, 0 AS quick"
    )
    return (
        per_drone.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("timeout_seconds")
        .agg(
            expr("sum(alerts) AS alerts"),
            expr("count(drone_id) AS drones_alerted"),
            expr("sum(quick) AS quick_returns"),
        )
    )


def build_status_timeline(
    positions: DataFrame,
    start: datetime,
    end: datetime,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
) -> DataFrame:
    """Count reporting, armed and missing drones at each whole minute from `start` to `end`.

    To avoid cross joining drones with minutes, each drone emits deltas only for the minutes in which
    its state changes. A running sum over one row per minute then gives the counts.
    """
    first_minute = -((EPOCH - as_utc(start)) // MINUTE)
    last_minute = (as_utc(end) - EPOCH) // MINUTE
    micros_per_minute = f"{to_micros(MINUTE)}BD"
    drone_window = "OVER (PARTITION BY drone_id ORDER BY minute)"
    active_minutes = (
        positions.filter(col("event_timestamp") <= timestamp_literal(end))
        .selectExpr("drone_id", "unix_micros(event_timestamp) AS time")
        .groupBy(
            "drone_id", expr(f"bigint(ceil(time / {micros_per_minute})) AS minute")
        )
        .agg(
            expr(
                f"bigint(floor((max(time) + {to_micros(timeout)}) / {micros_per_minute})) + 1 AS lost"
            )
        )
        .selectExpr(
            "*",
            f"lead(minute) {drone_window} AS back",
            f"row_number() {drone_window} = 1 AS is_new",
        )
        .selectExpr("*", "int(ifnull(lost < back, true)) AS outages")
    )
    deltas = active_minutes.selectExpr(f"""stack(3,
            minute, int(is_new), int(minute >= {first_minute}), 0,
            lost, 0, 0, outages,
            back, 0, 0, -outages) AS (minute, known, reporting, missing)""")
    minute_spine = positions.sparkSession.range(
        first_minute, last_minute + 1, numPartitions=1
    )
    return (
        deltas.filter(f"minute <= {last_minute}")
        .union(minute_spine.selectExpr("id", "0", "0", "0"))
        .groupBy(expr(f"greatest(minute, {first_minute}) AS minute"))
        .agg(*(F.sum(name).alias(name) for name in ("known", "reporting", "missing")))
        .selectExpr(
            "timestamp_seconds(minute * 60) AS status_time",
            "reporting",
            "sum(known - missing) OVER (ORDER BY minute) AS armed",
            "sum(missing) OVER (ORDER BY minute) AS missing",
        )
    )


def find_hotspots(silence_starts: DataFrame, min_drones: int = 3) -> DataFrame:
    """Find map cells where at least `min_drones` drones went silent and cluster them into hotspots.

    Cells that share an edge or corner belong to one hotspot, which is identified by its lowest cell.
    """
    # Cell ids are column-major, so they sort by x and then y.
    stride = 2**32
    dense_cells = materialize(
        silence_starts.groupBy("drone_id", *map_cell("drone_location"))
        .agg(expr("count(*) AS weight"))
        .groupBy("cell_x", "cell_y")
        .agg(expr("sum(weight) AS weight"), expr("count(*) AS drones"))
        .filter(f"drones >= {min_drones}")
        .withColumn("node", expr(f"cell_x * {stride}L + cell_y + {stride // 2}"))
    )
    forward_neighbours = ", ".join(
        f"node + {offset}" for offset in (1, stride - 1, stride, stride + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS origin", f"explode(array({forward_neighbours})) AS node"
    ).join(dense_cells, "node", "left_semi")
    return connected_components(dense_cells, edges).selectExpr(
        "cell_x",
        "cell_y",
        "weight AS silences",
        f"int((component - pmod(component, {stride})) div {stride}) AS hotspot_x",
        f"int(pmod(component, {stride}) - {stride // 2}) AS hotspot_y",
        "total_weight AS hotspot_silences",
    )


def _judged(positions: DataFrame, until: datetime, timeout: timedelta) -> DataFrame:
    """Return each drone's last position per time bucket, with the end of the next gap and a `silent` flag."""
    return (
        positions.groupBy(
            "drone_id", period_start("event_timestamp", timeout).alias("slot")
        )
        .agg(
            expr("min(event_timestamp) AS first_heard"),
            expr("max(event_timestamp) AS event_timestamp"),
            latest_position_agg(positions).alias("newest"),
        )
        .selectExpr(
            *POSITION_KEY,
            "newest.*",
            "lead(first_heard) OVER (PARTITION BY drone_id ORDER BY slot) AS next_heard",
        )
        .withColumns(
            {
                "deadline": shift_timestamp("event_timestamp", timeout),
                "quiet_until": least("next_heard", timestamp_literal(until)),
                "resumed_at": when(
                    col("next_heard") <= timestamp_literal(until), col("next_heard")
                ),
            }
        )
        .withColumn("silent", expr("deadline < quiet_until"))
    )
