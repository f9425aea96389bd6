"""A streaming feed of reports, with its clock, validation and stateful deduplication."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr

from skyvigil import rules
from skyvigil.functions.times import (
    END_OF_TIME,
    SECOND,
    as_interval,
    as_utc,
    shift_timestamp,
)
from skyvigil.operators.reports import filter_valid_reports
from skyvigil.schemas import POSITION_KEY, REPORTS
from skyvigil.sources.messages import decode_reports

_FIRST_ARRIVAL_EXPR = (
    "min(struct(received_at, report_id, latitude, longitude, speed_mps)) AS first"
)


@dataclass(frozen=True)
class Feed:
    """A stream of `reports` delivered in `received_at` order.

    A report is accepted only if its event time is within `tolerance` of its arrival time. The feed's
    clock advances with each such arrival, and event times more than `tolerance` behind it are *settled*:
    no more reports can arrive for them. This bounds the state of every streaming job.

    `ticks` is an optional heartbeat stream with only a `received_at` column. It advances the clock
    while no reports arrive. Deadlines at or after `until` never expire.

    Out-of-order delivery is tolerated, but once the feed is `watermark_delay` past a report's event
    time, a job may no longer be able to deduplicate it, and quarantines it as `behind_watermark`.
    """

    reports: DataFrame
    ticks: DataFrame | None = None
    tolerance: timedelta = rules.CLOCK_TOLERANCE
    until: datetime = END_OF_TIME

    def decoded(self) -> "Feed":
        """Decode a feed of queue messages into a feed of reports."""
        return replace(self, reports=decode_reports(self.reports))

    def on_arrival_clock(self) -> "Feed":
        """Return a copy of the feed that uses arrival time as event time, so no report is ever late."""
        reports_df = self.reports.withColumn("event_timestamp", col("received_at"))
        return replace(self, reports=reports_df, tolerance=timedelta(0))

    def settled_before(self, clock: datetime) -> datetime:
        """Return the cutoff before which deadlines can be evaluated, given the feed's current `clock`."""
        return min(clock - self.tolerance, as_utc(self.until))

    @property
    def watermark_delay(self) -> timedelta:
        """Twice the tolerance, plus a margin because Spark also drops rows exactly at the watermark."""
        return 2 * self.tolerance + SECOND

    def watermarked(self) -> DataFrame:
        """Return the valid and timely reports, with a watermark that never passes an unsettled time.

        Each tick becomes a row with a null `drone_id` and the latest event time its arrival time allows.
        """
        events_df = filter_valid_reports(self.reports, self.tolerance).select(
            *REPORTS.columns
        )
        if self.ticks is not None:
            ticks_df = self.ticks.withColumn(
                "event_timestamp", shift_timestamp("received_at", self.tolerance)
            )
            events_df = events_df.unionByName(ticks_df, allowMissingColumns=True)
        return events_df.withWatermark(
            "event_timestamp", as_interval(self.watermark_delay)
        )

    def accepted_at_once(self) -> DataFrame:
        """Deduplicate reports in update mode, emitting each in the micro-batch in which it first arrives.

        `dropDuplicates` would keep an arbitrary one of two conflicting reports in a micro-batch,
        and shuffle every duplicate. An aggregation picks the first arrival and combines duplicates
        before the shuffle. It also re-emits a position when a duplicate arrives later; those rows
        are filtered out by comparing the position's minimum and maximum batch timestamps.
        """
        return (
            replace(self, ticks=None)
            .watermarked()
            .withColumn("batch_time", current_timestamp())
            .groupBy(*POSITION_KEY)
            .agg(
                expr(_FIRST_ARRIVAL_EXPR),
                expr("min(batch_time) = max(batch_time) AS is_new"),
            )
            .filter("is_new")
            .select(*POSITION_KEY, "first.*")
        )

    def accepted_when_settled(self) -> DataFrame:
        """Deduplicate reports in append mode, emitting each once settled. Window aggregations can follow."""
        first_arrivals_df = (
            self.watermarked().groupBy(*POSITION_KEY).agg(expr(_FIRST_ARRIVAL_EXPR))
        )
        return first_arrivals_df.select(*POSITION_KEY, "first.*").filter(
            "report_id IS NOT NULL"
        )


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a stream of one wall-clock tick per trigger, so micro-batches run even without reports.

    A tick signals that all earlier arrivals have been delivered, so pass this stream to a `Feed`
    only if each micro-batch consumes all available input.
    """
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return rate_reader.load().select(current_timestamp().alias("received_at"))
