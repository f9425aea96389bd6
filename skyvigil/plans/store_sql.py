"""DuckDB SQL reference queries for `plans.store`."""

from skyvigil.plans.common_sql import (
    FLAT_POSITION,
    HITS,
    RECENT,
    FULL_HISTORY,
    accepted_reports_cte,
)

STORE_BOOTSTRAP = """
SELECT 'important_locations' AS object_name, count(*) AS row_count FROM important_locations
UNION ALL SELECT 'drones', count(*) FROM drones
UNION ALL SELECT 'drone_locations', count(*) FROM drone_locations
UNION ALL SELECT 'old_drone_locations', count(*) FROM (SELECT DISTINCT * FROM old_drone_locations)
UNION ALL SELECT 'drone_activity', count(DISTINCT date_trunc('minute', event_timestamp))
          FROM drone_locations
UNION ALL SELECT 'missing_drone_stats', count(*)
          FROM (SELECT DISTINCT date_trunc('minute', declare_missing_date) FROM drones)
UNION ALL SELECT 'missing_drone_maxdate', 1
UNION ALL SELECT 'latest_drone_activity', count(DISTINCT drone_id) FROM drone_locations
"""

UNSTORED = "position_reports ANTI JOIN whole_history USING (drone_id, event_timestamp)"

# `merged` unions the new positions and recent history of each drone with an accepted report.
MERGED = f"""merged AS (
    SELECT *, row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp DESC) AS age
    FROM (SELECT {FLAT_POSITION}, true AS is_new FROM accepted
          UNION ALL
          SELECT drone_id, event_timestamp, drone_location.lon, drone_location.lat, drone_speed_mps, false
          FROM drone_locations SEMI JOIN accepted USING (drone_id))),
moved AS (FROM merged ANTI JOIN old_drone_locations USING (drone_id, event_timestamp) WHERE age > 10)"""

INGESTED = f"{FULL_HISTORY}, {accepted_reports_cte(UNSTORED)}, {HITS}, {MERGED}"

REPORT_INGEST = f"""
WITH {INGESTED},
per_drone AS (
    SELECT drone_id, count(*) FILTER (is_new) AS accepted,
           min(event_timestamp) FILTER (age <= 10) AS oldest_kept,
           count(*) FILTER (age > 10) AS moved, bool_or(age = 1 AND NOT is_new) AS only_older,
           max(event_timestamp) FILTER (is_new) AS newest
    FROM merged GROUP BY drone_id)
SELECT drone_id, accepted, oldest_kept, moved,
       if(only_older AND d.drone_id IS NOT NULL, declare_missing_date, newest + INTERVAL 2 MINUTE)
           AS declare_missing_date,
       (SELECT count(*) FROM hits WHERE hits.drone_id = p.drone_id) AS incursions
FROM per_drone p LEFT JOIN drones d USING (drone_id)
"""

REPORT_INGEST_RESUMABLE = f"""
WITH {INGESTED},
final AS (
    SELECT drone_id, event_timestamp, if(age <= 10, 'hot', 'archive') AS tier FROM merged
    UNION ALL
    SELECT drone_id, event_timestamp, tier
    FROM whole_history ANTI JOIN merged USING (drone_id, event_timestamp))
SELECT drone_id, event_timestamp, tier, count(location_name) AS incursions
FROM final LEFT JOIN hits USING (drone_id, event_timestamp) GROUP BY ALL
"""

GET_STATUS = """
SELECT 'activity' AS section, row_number() OVER (ORDER BY last_active) AS row_no, *
FROM (SELECT date_trunc('minute', event_timestamp) AS last_active, count(*) AS how_many
      FROM drone_locations GROUP BY ALL)
UNION ALL
SELECT 'missing', 1, NULL, count(*) FROM drones
WHERE declare_missing_date IS NULL HAVING count(*) > 0
"""

SQL_VIEWS = f"""
WITH {RECENT},
positions AS (
    SELECT *, count(*) OVER (PARTITION BY date_trunc('minute', event_timestamp)) AS minute_reports
    FROM recent),
registry AS (
    SELECT *, max(declare_missing_date) OVER () AS max_deadline,
           count(*) OVER (PARTITION BY date_trunc('minute', declare_missing_date)) AS deadline_peers
    FROM drones)
SELECT drone_id, event_timestamp AS latest_report,
       event_timestamp < TIMESTAMPTZ '2024-05-17 21:58:00+00' AS quiet,
       minute_reports, deadline_peers, max_deadline
FROM registry JOIN positions USING (drone_id) WHERE age = 1
"""
