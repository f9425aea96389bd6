"""Session settings that select between equivalent query plans."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in `spark.conf`."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# A table with a known row count is broadcast only if it is within both thresholds.
BROADCAST_ROWS = Setting("spark.skyvigil.broadcastRows", 1_000_000)
BROADCAST_BYTES = Setting("spark.skyvigil.broadcastBytes", 64 << 20)

# At or below this edge count, finding connected components in one task is faster than another iteration.
FINAL_STEP_LINKS = Setting("spark.skyvigil.finalStepLinks", 100_000)
