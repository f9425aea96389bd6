"""Explicit schemas for the feeds, store tables and outputs. Schemas are never inferred.

Two row types are used throughout. A *report* is a row of the raw feed (`REPORTS`). A *position* is
a row with the history schema (`HISTORY`), which most operators take and return.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

POINT = "struct<lon: double, lat: double>"

# Unique key of a position: a drone has only one location per timestamp.
POSITION_KEY = ["drone_id", "event_timestamp"]

# Sort order for deduplicating reports of the same position. The first is kept.
ARRIVAL_ORDER = ["received_at", "report_id"]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and constraints.

    Only `optional` columns are nullable, and `key` must be unique.
    A `by_day` table is partitioned by the UTC date of `event_timestamp`.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    by_day: bool = False
    extras: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    @property
    def lacks_value(self) -> str:
        """SQL predicate matching rows with a null in any required column."""
        return " OR ".join(
            f"{name} IS NULL" for name in self.types if name not in self.optional
        )

    def with_extras(self, **types: str) -> "Table":
        """Return a copy with extra nullable columns, which are read as null from files that lack them."""
        optional = (*self.optional, *types)
        extras = (*self.extras, *types)
        return replace(
            self, types={**self.types, **types}, optional=optional, extras=extras
        )

    def without_extras(self) -> "Table":
        """Return a copy without the columns added by `with_extras`."""
        types = {
            name: dtype for name, dtype in self.types.items() if name not in self.extras
        }
        return replace(self, types=types, extras=())


# Input feeds.

REPORTS = Table(
    "position_reports",
    {
        "report_id": "bigint",
        "drone_id": "bigint",
        "event_timestamp": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "speed_mps": "int",
        "received_at": "timestamp",
    },
)

MESSAGES = Table(
    "report_messages",
    {
        "message_id": "bigint",
        "received_at": "timestamp",
        "message_key": "string",
        "payload": "string",
    },
    key=("message_id",),
    optional=("message_key", "payload"),
)

ZONE_UPDATES = Table(
    "zone_updates",
    {
        "update_id": "bigint",
        "updated_at": "timestamp",
        "location_name": "string",
        "location_wkt": "string",
        "radius_m": "int",
    },
    key=("update_id",),
)

EXPORT_LINES = Table(
    "export_lines",
    {"line_id": "bigint", "export_target": "string", "csv_line": "string"},
    key=("line_id",),
)

TRACK_REQUESTS = Table(
    "track_requests",
    {"request_id": "bigint", "drone_id": "bigint", "at_timestamp": "timestamp"},
    key=("request_id",),
    optional=("drone_id", "at_timestamp"),
)

# Store tables.

ZONES = Table(
    "important_locations",
    {
        "location_name": "string",
        "location_latlong": POINT,
        "location_exclusion_zone_radius_m": "int",
    },
    key=("location_name",),
)

# `declare_missing_date` is the drone's reporting deadline. Null means it has already been declared missing.
DRONES = Table(
    "drones",
    {"drone_id": "bigint", "declare_missing_date": "timestamp"},
    key=("drone_id",),
    optional=("declare_missing_date",),
)

HISTORY = Table(
    "drone_locations",
    {
        "drone_id": "bigint",
        "event_timestamp": "timestamp",
        "drone_location": POINT,
        "drone_speed_mps": "int",
        "location_is_stale": "int",
    },
    key=tuple(POSITION_KEY),
    optional=("location_is_stale",),
)

ARCHIVE = replace(HISTORY, name="old_drone_locations", by_day=True)

STORE_TABLES = (ZONES, DRONES, HISTORY, ARCHIVE)

# Alerts.

MISSING = replace(HISTORY, name="missing_drones", key=())

INCURSIONS = Table(
    "location_incursions",
    {
        "drone_id": "bigint",
        "event_timestamp": "timestamp",
        "drone_location": POINT,
        "drone_speed_mps": "int",
        "location_name": "string",
        "distance_from_metres": "bigint",
    },
)

# Rejected records, with all input fields and the rejection reason.

REJECTED_REPORTS = REPORTS.with_extras(unreadable_record="string", reason="string")
REJECTED_MESSAGES = MESSAGES.with_extras(reason="string")
REJECTED_UPDATES = ZONE_UPDATES.with_extras(reason="string")
REJECTED_LINES = EXPORT_LINES.with_extras(copies="bigint", reason="string")
