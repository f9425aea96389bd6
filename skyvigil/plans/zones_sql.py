"""DuckDB SQL equivalents of the queries in `plans.zones`."""

from skyvigil.plans.common_sql import CURRENT_ZONES, RECENT, distance

ZONE_UPSERT = f"WITH {CURRENT_ZONES} FROM current_zones"

ZONE_UPDATE_REJECTS = f"""
WITH {CURRENT_ZONES}
SELECT update_id, location_name,
       CASE WHEN location_name IS NULL OR location_wkt IS NULL OR radius_m IS NULL THEN 'null_field'
            WHEN length(location_name) > 20 THEN 'name_too_long'
            ELSE 'bad_point' END AS reason
FROM zone_updates ANTI JOIN valid_updates USING (update_id)
"""

_OVERLAPPING = f"""{CURRENT_ZONES},
circles AS (FROM current_zones WHERE radius_m > 0),
overlapping AS (
    SELECT a.location_name AS name_a, b.location_name AS name_b, {distance("a", "b")} AS apart,
           least(a.radius_m, b.radius_m) AS smaller, greatest(a.radius_m, b.radius_m) AS larger
    FROM circles a JOIN circles b ON {distance("a", "b")} < a.radius_m::BIGINT + b.radius_m)"""

ZONE_OVERLAPS = f"""
WITH {_OVERLAPPING}
SELECT name_a, name_b, floor(apart)::BIGINT AS distance_metres, apart + smaller <= larger AS nested
FROM overlapping WHERE name_a < name_b
"""

ZONE_GROUPS = f"""
WITH RECURSIVE {_OVERLAPPING},
reach(location_name, other) AS (
    SELECT name_a, name_b FROM overlapping
    UNION
    SELECT location_name, name_b FROM reach JOIN overlapping ON other = name_a)
SELECT location_name, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
"""

NEAREST_ZONE = f"""
WITH {CURRENT_ZONES}, {RECENT}
SELECT drone_id, event_timestamp, location_name,
       floor({distance("p", "z")} - radius_m)::BIGINT AS clearance_metres
FROM last_seen p LEFT JOIN current_zones z ON radius_m > 0
QUALIFY row_number() OVER (
    PARTITION BY drone_id ORDER BY {distance("p", "z")} - radius_m, location_name) = 1
"""

ZONE_HISTORY = f"""
WITH {CURRENT_ZONES},
effective AS (
    FROM stored_zones
    UNION ALL BY NAME
    FROM valid_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY location_name, updated_at)),
changes AS (
    FROM effective
    QUALIFY (lon, lat, radius_m) IS DISTINCT FROM
        lag((lon, lat, radius_m)) OVER (PARTITION BY location_name ORDER BY updated_at NULLS FIRST))
SELECT location_name, row_number() OVER in_order AS version_no, lon, lat, radius_m, update_id,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY location_name ORDER BY updated_at NULLS FIRST)
"""
