"""Start and resume streaming jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyvigil.functions.times import as_interval

# Defaults for streaming jobs. Values set on the session take precedence.
STREAM_SETTINGS = {
    # Keep state off-heap. Tracking its row count would cost a lookup for every write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each task merges a drone's reports into sessions before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_settings_lock = Lock()


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a streaming job.

    Without an `interval`, the job processes all available input and then stops. The number of state partitions
    is fixed on the first run to the session's shuffle partition count, capped at `max_partitions`.
    """

    progress_folder: str
    interval: timedelta | None = None
    max_partitions: int | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start `writer`, or resume it from the progress folder."""
        query_settings = {**STREAM_SETTINGS, **(settings or {})}
        if spark.sparkContext.master.startswith("local"):
            # Each partition has a state store that commits per micro-batch, so the default of 200 is costly.
            query_settings[_SHUFFLE_PARTITIONS_KEY] = str(
                spark.sparkContext.defaultParallelism
            )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=as_interval(self.interval))
            # Changelog checkpointing speeds up micro-batches at the cost of slower restarts.
            query_settings[
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
            ] = "true"
        # A query copies the session's settings when it starts, so they can be restored afterwards.
        with _apply_default_settings(spark, query_settings), _cap_shuffle_partitions(
            spark, self.max_partitions
        ):
            return writer.start(checkpointLocation=self.progress_folder)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def _cap_shuffle_partitions(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Temporarily cap the session's shuffle partition count at `most`."""
    current_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if most is None or current_partitions <= most:
        yield
        return
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, most)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)
