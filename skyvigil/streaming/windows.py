"""Single-output streaming jobs whose only state is Spark's built-in window aggregation state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, session_window
from pyspark.sql.streaming import StreamingQuery

from skyvigil import rules
from skyvigil.functions.times import MINUTE, as_interval, to_micros
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.reports import to_positions, get_valid_positions
from skyvigil.operators.silences import latest_position_agg
from skyvigil.schemas import MISSING, POSITION_KEY, Table
from skyvigil.sources.store import Store
from skyvigil.sources.targets import Target
from skyvigil.streaming.batches import Batch, StoreJob
from skyvigil.streaming.feed import Feed, wall_clock
from skyvigil.streaming.run import Run

WALL_CLOCK_ALERTS = MISSING.with_extras(deadline="timestamp", alerted_at="timestamp")

ALERT_RATES = Table(
    "zone_alert_rates",
    {
        "location_name": "string",
        "window_start": "timestamp",
        "alerts": "bigint",
        "intruders": "bigint",
        "closest_metres": "bigint",
    },
)


def start_wall_clock_alerts(
    reports: DataFrame,
    target: Target,
    checkpoint_dir: str,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
    trigger_interval: timedelta = rules.SWEEP_INTERVAL,
    max_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that alerts when a drone has not reported for `timeout` in processing time.

    The check runs every `trigger_interval`, or as soon as the previous one finishes, so alerts are
    emitted even if the whole feed stops. Event time is only used to select the latest position.
    No reports are processed while the job is down, so a long outage triggers one alert per drone.

    Each check runs one task per state partition, even without new reports. State partitions are
    therefore capped at `max_partitions`, which defaults to the cluster's core count at first start.
    """
    ticks = wall_clock(reports.sparkSession)
    events = (
        get_valid_positions(reports)
        .unionByName(ticks, allowMissingColumns=True)
        .withColumn("heard_at", current_timestamp())
        .withWatermark("heard_at", "0 seconds")
    )
    alerts = _get_closed_sessions(events, "heard_at", timeout).withColumn(
        "alerted_at", current_timestamp()
    )
    run = Run(
        checkpoint_dir,
        trigger_interval,
        max_partitions or alerts.sparkSession.sparkContext.defaultParallelism,
    )
    return run.start(
        alerts.sparkSession, target.stream_writer(alerts, WALL_CLOCK_ALERTS)
    )


def start_alert_rates(
    feed: Feed,
    zones: DataFrame,
    rates: Target,
    store: Store,
    run: Run,
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> StreamingQuery:
    """Start a query that publishes alert and intruder counts per zone as each sliding window closes.

    Aggregating by drone first gives an exact distinct count of intruders without storing a busy zone's
    full set of drones in one state row. The store only records progress and late reports.
    """
    min_distance = expr("min(closest_metres) AS closest_metres")
    window = F.window("event_timestamp", as_interval(length), as_interval(slide))
    window_counts = (
        Geofence(zones)
        .hits(to_positions(feed.accepted_when_settled()))
        .withColumnRenamed("distance_from_metres", "closest_metres")
        .groupBy("location_name", "drone_id", window)
        .agg(expr("count(*) AS alerts"), min_distance)
        .groupBy("location_name", "window")
        .agg(expr("sum(alerts) AS alerts"), expr("count(*) AS intruders"), min_distance)
        .withColumn("window_start", col("window.start"))
    )

    def publish(batch: Batch) -> None:
        batch.transaction.publish(
            rates, batch.closed_windows.select(*ALERT_RATES.columns), ALERT_RATES
        )

    return StoreJob(
        "alert_rates", feed, store, on_clock=[publish], windows=window_counts
    ).start(run)


def _get_closed_sessions(
    positions: DataFrame, time_col: str, timeout: timedelta
) -> DataFrame:
    """Return the latest position per drone and session window once the watermark reaches its `deadline`."""
    return (
        positions.groupBy("drone_id", session_window(time_col, as_interval(timeout)))
        .agg(
            expr("max(event_timestamp) AS event_timestamp"),
            latest_position_agg(positions).alias("newest"),
            expr(
                f"timestamp_micros(max(unix_micros({time_col})) + {to_micros(timeout)}) AS deadline"
            ),
        )
        .select(*POSITION_KEY, "newest.*", "deadline")
        # Filter out ticks using an aggregated column. Spark would push a predicate on the grouping key
        # below the watermark operator, so the ticks would never advance the watermark.
        .filter("report_id IS NOT NULL")
    )
