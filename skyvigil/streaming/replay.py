"""Replay a recorded feed through a streaming job to backfill its outputs or test a change."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from skyvigil.functions.times import DAY, END_OF_TIME, as_utc, from_epoch_micros
from skyvigil.sources import files
from skyvigil.sources.scratch import COMPACT_WRITE_OPTIONS, Scratch
from skyvigil.streaming.feed import Feed

NUM_REPLAY_CHUNKS = 3


class ChunkedFeed:
    """A recorded feed, partitioned into equal `received_at` ranges and staged for delivery to an inbox folder."""

    def __init__(self, recorded: DataFrame, num_chunks: int, scratch: Scratch):
        self._spark = recorded.sparkSession
        self._inbox = f"{scratch.path}/inbox"
        arrival_time = "unix_micros(received_at)"
        staging_path = f"{scratch.path}/waiting"
        min_arrival, max_arrival = recorded.selectExpr(
            f"ifnull(min({arrival_time}), 0)", f"ifnull(max({arrival_time}), 0)"
        ).first()
        chunk_id = expr(
            f"ifnull(({arrival_time} - {min_arrival}) div {(max_arrival - min_arrival) // num_chunks + 1}, 0)"
        )
        recorded.withColumn("instalment", chunk_id).write.options(
            **COMPACT_WRITE_OPTIONS
        ).partitionBy("instalment").parquet(staging_path)
        self.waiting = [f"{staging_path}/instalment={i}" for i in range(num_chunks)]
        for folder in (self._inbox, *self.waiting):
            files.make_folder(self._spark, folder)
        self.ended_at = from_epoch_micros(max_arrival)
        self.stream = self._spark.readStream.schema(recorded.schema).parquet(
            self._inbox, recursiveFileLookup=True
        )

    def deliver_next(self) -> None:
        """Move the next chunk into the inbox, so all its rows appear in `stream` at once."""
        files.rename(
            self._spark, self.waiting.pop(0), f"{self._inbox}/{len(self.waiting)}"
        )


def replay(
    recorded: DataFrame,
    start: Callable[[Feed], StreamingQuery],
    until: datetime | None = None,
    instalments: int = NUM_REPLAY_CHUNKS,
) -> None:
    """Deliver the `recorded` rows to a streaming job as a `ChunkedFeed`, and wait until all are processed.

    The job is restarted for each chunk, with a `Run` that has no interval, and resumes
    from its checkpoint. Every replay therefore also exercises the job's recovery, and a
    micro-batch never reads a partial chunk, which would break arrival order. With the
    last chunk, the clock advances past the end of the recording, which finalizes all pending state.
    """
    spark = recorded.sparkSession
    with Scratch(spark) as scratch:
        chunks = ChunkedFeed(recorded, instalments, scratch)
        ticks_path = f"{scratch.path}/clock"
        files.make_folder(spark, ticks_path)
        ticks_df = spark.readStream.schema("received_at timestamp").csv(ticks_path)
        feed = Feed(chunks.stream, ticks_df, until=until or END_OF_TIME)
        final_tick_time = max(chunks.ended_at, as_utc(until or chunks.ended_at)) + DAY
        while chunks.waiting:
            chunks.deliver_next()
            if not chunks.waiting:
                files.create_text_file(
                    spark, f"{ticks_path}/closing.csv", final_tick_time.isoformat()
                )
            start(feed).awaitTermination()
