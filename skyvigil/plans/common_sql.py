"""Shared DuckDB SQL fragments for the `_sql` modules. The connection time zone must be UTC."""

WATCH_END = "TIMESTAMPTZ '2024-05-18 02:00:00+00'"

DEADLINE = "event_timestamp + INTERVAL 2 MINUTE"


def distance(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between two rows or structs with `lon` and `lat`."""
    return f"""(2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))))"""


def coordinate_sql(wkt_expr: str, group_index: int) -> str:
    """Return SQL that extracts the longitude (1) or latitude (2) of a WKT point, or null if it is malformed."""
    pattern = (
        r"(?i)^ *POINT *\( *(-?[0-9]+(?:\.[0-9]+)?) +(-?[0-9]+(?:\.[0-9]+)?) *\) *$"
    )
    return f"try_cast(regexp_extract({wkt_expr}, '{pattern}', {group_index}) AS DOUBLE)"


IS_VALID = """coalesce(drone_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND speed_mps IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180, false)"""

IS_TIMELY = "abs(epoch_us(event_timestamp) - epoch_us(received_at)) <= 300000000"


def accepted_reports_cte(reports_table: str, condition: str = "true") -> str:
    """Build the `accepted` CTE: the first valid report matching `condition` per drone and timestamp."""
    return f"""accepted AS (
    SELECT report_id, received_at, drone_id, event_timestamp,
           longitude AS lon, latitude AS lat, speed_mps AS drone_speed_mps
    FROM {reports_table}
    WHERE {IS_VALID} AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY drone_id, event_timestamp ORDER BY received_at, report_id) = 1)"""


def zone_hits_cte(zones_table: str) -> str:
    """Build the `hits` CTE: each `accepted` row joined to every zone in `zones_table` that contains it."""
    return f"""hits AS (
    SELECT a.*, z.location_name, z.lon AS zone_lon, z.lat AS zone_lat,
           floor({distance("a", "z")})::BIGINT AS distance_from_metres
    FROM accepted a JOIN {zones_table} z ON {distance("a", "z")} < z.radius_m)"""


ACCEPTED = accepted_reports_cte("position_reports")

ACCEPTED_LIVE = accepted_reports_cte("position_reports", IS_TIMELY)

STORED_ZONES = """stored_zones AS (
    SELECT location_name, location_latlong.lon AS lon, location_latlong.lat AS lat,
           location_exclusion_zone_radius_m AS radius_m
    FROM important_locations)"""

HITS = f"{STORED_ZONES}, {zone_hits_cte('stored_zones')}"

CURRENT_ZONES = f"""{STORED_ZONES},
valid_updates AS (
    SELECT location_name, {coordinate_sql("location_wkt", 1)} AS lon,
           {coordinate_sql("location_wkt", 2)} AS lat, radius_m, updated_at, update_id
    FROM zone_updates
    WHERE length(location_name) <= 20 AND radius_m IS NOT NULL
      AND abs(lon) <= 180 AND abs(lat) <= 90),
changed_zones AS (
    SELECT location_name, lon, lat, radius_m FROM valid_updates
    QUALIFY row_number() OVER (
        PARTITION BY location_name ORDER BY updated_at DESC, update_id DESC) = 1),
current_zones AS (
    FROM changed_zones
    UNION ALL
    FROM stored_zones ANTI JOIN changed_zones USING (location_name))"""

# Adds the drone's next report timestamp and a recency rank (1 = latest) to each `accepted` row.
TRACKS = """tracks AS (
    SELECT *,
           lead(event_timestamp) OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS next_time,
           row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp DESC) AS age
    FROM accepted)"""

SILENCES = f"{TRACKS}, silences AS (FROM tracks WHERE {DEADLINE} < least(next_time, {WATCH_END}))"

FLAT_POSITION = "drone_id, event_timestamp, lon, lat, drone_speed_mps"

RECENT = """recent AS (
    SELECT *, drone_location.lon AS lon, drone_location.lat AS lat,
           row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp DESC) AS age
    FROM drone_locations),
last_seen AS (FROM recent WHERE age = 1)"""

FULL_HISTORY = """whole_history AS (
    SELECT *, drone_location.lon AS lon, drone_location.lat AS lat FROM (
        SELECT *, 'hot' AS tier FROM drone_locations
        UNION ALL
        SELECT DISTINCT *, 'archive' FROM old_drone_locations
        ANTI JOIN drone_locations USING (drone_id, event_timestamp)))"""
