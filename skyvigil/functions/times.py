"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
END_OF_TIME = datetime.max.replace(tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def as_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return expr(f"timestamp_micros({to_micros(as_utc(dt) - EPOCH)}L)")


def shift_timestamp(timestamp: str, offset: timedelta) -> Column:
    """Add `offset`, which may be negative, to `timestamp`."""
    return expr(f"timestamp_micros(unix_micros({timestamp}) + {to_micros(offset)}L)")


def period_start(timestamp: str, period: timedelta) -> Column:
    """Truncate `timestamp` to a multiple of `period`, such as its UTC minute, hour or day."""
    micros = f"unix_micros({timestamp})"
    return expr(f"timestamp_micros({micros} - pmod({micros}, {to_micros(period)}L))")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of `timestamp`."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = f"{to_micros(DAY)}L"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")
