"""DuckDB SQL reference queries for the final results of `plans.live`."""

from skyvigil.plans.common_sql import (
    ACCEPTED,
    ACCEPTED_LIVE,
    CURRENT_ZONES,
    DEADLINE,
    FLAT_POSITION,
    HITS,
    IS_TIMELY,
    RECENT,
    SILENCES,
    TRACKS,
    WATCH_END,
    FULL_HISTORY,
    distance,
    accepted_reports_cte,
)
from skyvigil.plans.feed_sql import DECODED_MESSAGES
from skyvigil.plans.store_sql import MERGED, UNSTORED

_MONITOR_OUTPUTS = f"""{HITS}, {SILENCES},
sent AS (
    SELECT 'incursion' AS kind, * FROM hits
    UNION ALL BY NAME SELECT 'missing' AS kind, * FROM silences
    UNION ALL BY NAME SELECT 'archived' AS kind, * FROM tracks WHERE age > 10)"""

STREAM_MONITOR = f"""
WITH {ACCEPTED_LIVE}, {_MONITOR_OUTPUTS}
SELECT kind, drone_id, event_timestamp, location_name, distance_from_metres FROM sent
"""

_ARRIVAL_TIME_REPORTS = (
    "(SELECT * REPLACE (received_at AS event_timestamp) FROM position_reports)"
)

STREAM_MONITOR_ARRIVAL_CLOCK = f"""
WITH {accepted_reports_cte(_ARRIVAL_TIME_REPORTS)}, {_MONITOR_OUTPUTS}
SELECT kind, report_id, drone_id, received_at, location_name FROM sent
"""

_ALERT_COLUMNS = """drone_id, event_timestamp, zone_lon AS lon, zone_lat AS lat, drone_speed_mps,
    location_name, distance_from_metres"""

STREAM_INCURSIONS = f"WITH {ACCEPTED_LIVE}, {HITS} SELECT {_ALERT_COLUMNS} FROM hits"

STREAM_INCURSIONS_CHANGING_ZONES = f"""
WITH {ACCEPTED_LIVE}, {CURRENT_ZONES},
versions AS (
    SELECT *, lead(updated_at, 1, 'infinity')
              OVER (PARTITION BY location_name ORDER BY updated_at, update_id) AS replaced_at
    FROM (FROM valid_updates UNION ALL SELECT *, TIMESTAMPTZ '-infinity', 0 FROM stored_zones))
SELECT drone_id, event_timestamp, location_name, radius_m,
       floor({distance("a", "z")})::BIGINT AS distance_from_metres
FROM accepted a JOIN versions z ON updated_at <= received_at AND received_at < replaced_at
WHERE {distance("a", "z")} < radius_m
"""

QUEUE_INCURSION_ALERTS = f"""
WITH {DECODED_MESSAGES}, {accepted_reports_cte("decoded", IS_TIMELY)}, {HITS}
SELECT drone_id::VARCHAR AS message_key, {_ALERT_COLUMNS} FROM hits
"""

STREAM_MISSING = (
    f"WITH {ACCEPTED_LIVE}, {SILENCES} SELECT {FLAT_POSITION} FROM silences"
)

_SILENCES_AFTER_STORE = f"""{RECENT},
armed AS (
    SELECT {FLAT_POSITION}, true AS from_store, declare_missing_date AS deadline
    FROM last_seen LEFT JOIN drones USING (drone_id)
    UNION ALL
    SELECT {FLAT_POSITION}, false, {DEADLINE}
    FROM accepted a ANTI JOIN last_seen s
      ON a.drone_id = s.drone_id AND a.event_timestamp <= s.event_timestamp),
silences AS (
    SELECT * EXCLUDE (deadline) FROM armed
    QUALIFY deadline < least(
        lead(event_timestamp) OVER (PARTITION BY drone_id ORDER BY event_timestamp), {WATCH_END}))"""

STREAM_MISSING_FROM_STORE = (
    f"WITH {ACCEPTED_LIVE}, {_SILENCES_AFTER_STORE} FROM silences"
)

STREAM_MONITOR_FROM_STORE = f"""
WITH {FULL_HISTORY}, {accepted_reports_cte(UNSTORED, IS_TIMELY)}, {HITS}, {MERGED}, {_SILENCES_AFTER_STORE}
SELECT 'incursion' AS kind, drone_id, event_timestamp, location_name, distance_from_metres FROM hits
UNION ALL BY NAME SELECT 'missing' AS kind, drone_id, event_timestamp FROM silences
UNION ALL BY NAME SELECT 'archived' AS kind, drone_id, event_timestamp FROM moved
UNION ALL BY NAME
SELECT DISTINCT 'refused' AS kind, drone_id, event_timestamp, report_id
FROM position_reports ANTI JOIN accepted USING (report_id)
"""

QUEUE_MONITOR = f"""
WITH {DECODED_MESSAGES}, {accepted_reports_cte("decoded", IS_TIMELY)}, {_MONITOR_OUTPUTS}
SELECT kind, report_id AS message_id, drone_id, event_timestamp, location_name, distance_from_metres FROM sent
UNION ALL BY NAME
SELECT 'refused' AS kind, report_id AS message_id FROM decoded ANTI JOIN accepted USING (report_id)
"""

STREAM_ARCHIVE = (
    f"WITH {ACCEPTED_LIVE}, {TRACKS} SELECT {FLAT_POSITION} FROM tracks WHERE age > 10"
)

STREAM_ACTIVITY = f"""
WITH {ACCEPTED_LIVE}, {TRACKS}
SELECT date_trunc('minute', event_timestamp) AS activity_minute, count(*) AS how_many
FROM tracks WHERE age <= 10 GROUP BY ALL
"""

STREAM_REGISTRY = f"""
WITH {ACCEPTED_LIVE}, {TRACKS}
SELECT drone_id, event_timestamp AS latest_report,
       CASE WHEN {DEADLINE} >= {WATCH_END} THEN {DEADLINE} END AS declare_missing_date
FROM tracks WHERE age = 1
"""

STREAM_ZONE_OCCUPANCY = f"""
WITH {ACCEPTED_LIVE}, {TRACKS}, {HITS},
standing AS (FROM hits SEMI JOIN (FROM tracks WHERE age = 1) USING (drone_id, event_timestamp))
SELECT location_name, count(*) FILTER ({DEADLINE} < {WATCH_END}) AS missing_inside,
       count(*) FILTER ({DEADLINE} >= {WATCH_END}) AS live_inside
FROM stored_zones LEFT JOIN standing USING (location_name) GROUP BY ALL
"""

STREAM_ZONE_ALERT_RATES = f"""
WITH {ACCEPTED_LIVE}, {HITS}
SELECT location_name, date_trunc('minute', event_timestamp) - to_minutes(back) AS window_start,
       count(*) AS alerts, count(DISTINCT drone_id) AS intruders,
       min(distance_from_metres) AS closest_metres
FROM (SELECT *, unnest(range(5)) AS back FROM hits) GROUP BY ALL
"""

# Expected wall-clock alerts once the full feed has been delivered, excluding deadline and alert times.
LATEST_ACCEPTED = (
    f"WITH {ACCEPTED}, {TRACKS} SELECT {FLAT_POSITION} FROM tracks WHERE age = 1"
)
