"""The four summary views over the registry and recent history, plus the missing-drone count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyvigil.functions.times import MINUTE, period_start
from skyvigil.schemas import DRONES, HISTORY, Table

ACTIVITY = Table(
    "drone_activity", {"activity_minute": "timestamp", "how_many": "bigint"}
)
DEADLINE_STATS = Table(
    "missing_drone_stats",
    {"declare_missing_date": "timestamp", "how_many": "bigint"},
    optional=("declare_missing_date",),
)
LATEST_DEADLINE = Table(
    "missing_drone_maxdate",
    {"declare_missing_date": "timestamp"},
    optional=("declare_missing_date",),
)
LATEST_ACTIVITY = Table(
    "latest_drone_activity",
    {"drone_id": "bigint", "event_timestamp": "timestamp"},
    key=("drone_id",),
)


def drone_activity(history: DataFrame) -> DataFrame:
    """Count retained positions (not drones) per minute. Counts decrease as positions age out of history."""
    minute = period_start("event_timestamp", MINUTE).alias("activity_minute")
    return history.groupBy(minute).agg(expr("count(*) AS how_many"))


def missing_drone_stats(drones: DataFrame) -> DataFrame:
    """Count drones per deadline minute. Drones already declared missing are grouped under null."""
    minute = period_start("declare_missing_date", MINUTE).alias("declare_missing_date")
    return drones.groupBy(minute).agg(expr("count(*) AS how_many"))


def missing_drone_maxdate(drones: DataFrame) -> DataFrame:
    """Return one row with the latest deadline, which is null if no drone is armed."""
    return drones.agg(expr("max(declare_missing_date) AS declare_missing_date"))


def latest_drone_activity(history: DataFrame) -> DataFrame:
    """Return the timestamp of each drone's latest position."""
    return history.groupBy("drone_id").agg(
        expr("max(event_timestamp) AS event_timestamp")
    )


# Maps each view to its source table and the function that computes it.
VIEWS = {
    ACTIVITY: (HISTORY, drone_activity),
    DEADLINE_STATS: (DRONES, missing_drone_stats),
    LATEST_DEADLINE: (DRONES, missing_drone_maxdate),
    LATEST_ACTIVITY: (HISTORY, latest_drone_activity),
}


def count_missing_drones(drones: DataFrame) -> DataFrame:
    """Return the number of drones declared missing as `how_many`, or no rows if there are none."""
    missing = drones.filter("declare_missing_date IS NULL")
    return missing.agg(expr("count(*) AS how_many")).filter("how_many > 0")
