"""DuckDB reference queries for `plans.exports`."""

from skyvigil.plans.common_sql import (
    ACCEPTED,
    FLAT_POSITION,
    HITS,
    RECENT,
    SILENCES,
    TRACKS,
    WATCH_END,
    coordinate_sql,
)
from skyvigil.plans.store_sql import INGESTED


def _csv_line_sql(lon: str, lat: str, *trailing_fields: str) -> str:
    lon, lat = (
        rf"regexp_replace(printf('%.12f', {c}), '(\.\d+?)0*$', '\1')"
        for c in (lon, lat)
    )
    fields = [
        "drone_id",
        "strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%g')",
        f"'POINT (' || {lon} || ' ' || {lat} || ')'",
        "drone_speed_mps",
        *trailing_fields,
    ]
    return f"""'"' || concat_ws('","', {", ".join(fields)}) || '"' AS csv_line"""


_QUOTED_NAME = """replace(location_name, '"', '""')"""

EXPORT_INCURSIONS = f"""
WITH {ACCEPTED}, {HITS}
SELECT {_csv_line_sql("zone_lon", "zone_lat", _QUOTED_NAME, "distance_from_metres")} FROM hits
"""

EXPORT_MISSING = f"""WITH {ACCEPTED}, {SILENCES} SELECT {_csv_line_sql("lon", "lat", "''")} FROM silences"""

EXPORT_ARCHIVE = f"""
WITH {ACCEPTED}, {TRACKS} SELECT {_csv_line_sql("lon", "lat", "''")} FROM tracks WHERE age > 10
"""

_LINE_PATTERN = (
    r'^"(-?\d+)","(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3})","([^"]*)","(-?\d+)",'
    r'(?:"(-?\d+|)"|"((?:[^"]|"")+)","(-?\d+)")$'
)

EXPORT_LOAD = f"""
WITH split AS (
    SELECT min(line_id) AS first_line_id, count(*) AS copies, export_target,
           regexp_extract(csv_line, '{_LINE_PATTERN}',
                          ['id', 'time', 'point', 'speed', 'stale', 'name', 'metres']) AS f
    FROM export_lines GROUP BY export_target, csv_line)
SELECT first_line_id, copies, export_target, try_cast(f.id AS BIGINT) AS drone_id,
       try_cast(f.time AS TIMESTAMPTZ) AS event_timestamp, {coordinate_sql("f.point", 1)} AS lon,
       {coordinate_sql("f.point", 2)} AS lat, try_cast(f.speed AS INT) AS drone_speed_mps,
       try_cast(f.stale AS INT) AS location_is_stale,
       nullif(replace(f.name, '""', '"'), '') AS location_name,
       try_cast(f.metres AS BIGINT) AS distance_from_metres
FROM split
WHERE drone_id IS NOT NULL AND event_timestamp IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90
  AND drone_speed_mps IS NOT NULL
  AND CASE WHEN export_target = 'incursions' THEN distance_from_metres IS NOT NULL
           WHEN export_target IN ('missing', 'archive')
           THEN location_name IS NULL AND (f.stale = '' OR location_is_stale IS NOT NULL) END
"""

INGEST_SWEEP_EXPORT = f"""
WITH {INGESTED}, {RECENT},
newest AS (
    FROM merged WHERE age = 1
    UNION ALL BY NAME
    SELECT {FLAT_POSITION} FROM last_seen ANTI JOIN accepted USING (drone_id)),
heard AS (SELECT drone_id, max(event_timestamp) + INTERVAL 2 MINUTE AS armed FROM accepted GROUP BY ALL),
records AS (
    SELECT 'incursions' AS export_target, * REPLACE (zone_lon AS lon, zone_lat AS lat) FROM hits
    UNION ALL BY NAME SELECT 'archive' AS export_target, {FLAT_POSITION} FROM moved
    UNION ALL BY NAME
    SELECT 'missing' AS export_target, {FLAT_POSITION}
    FROM newest LEFT JOIN heard USING (drone_id) LEFT JOIN drones d USING (drone_id)
    WHERE if(is_new OR d.drone_id IS NULL, armed, declare_missing_date) < {WATCH_END})
SELECT export_target, drone_id, date_trunc('millisecond', event_timestamp) AS event_timestamp,
       printf('%.12f', lon)::DOUBLE AS lon, printf('%.12f', lat)::DOUBLE AS lat, drone_speed_mps,
       location_name, distance_from_metres
FROM records
"""
