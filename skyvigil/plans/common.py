"""Shared helpers for the predefined queries: default time range, work directories and output columns."""

import logging
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skyvigil.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Default monitoring window for queries. The store's tables are a snapshot as of its
# start, and the feeds cover the whole window.
WATCH_START = datetime(2024, 5, 17, 22, 0, tzinfo=UTC)
WATCH_END = datetime(2024, 5, 18, 2, 0, tzinfo=UTC)

# Output columns for a position, with the location flattened into `lon` and `lat`.
FLAT_POSITION = [
    "drone_id",
    "event_timestamp",
    "drone_location.lon",
    "drone_location.lat",
    "drone_speed_mps",
]


def resolve_work_dir(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    """Return `work_dir` if set, otherwise a new directory that is retained so its outputs can be read."""
    resolved_dir = work_dir or create_scratch_folder(spark, purpose)
    log.info("%s writes to %s", purpose, resolved_dir)
    return resolved_dir
