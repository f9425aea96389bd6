"""DuckDB reference queries for `plans.history`."""

from skyvigil.plans.common_sql import (
    ACCEPTED,
    DEADLINE,
    FLAT_POSITION,
    RECENT,
    TRACKS,
    FULL_HISTORY,
)

HISTORY_RETAINED = f"""
WITH {ACCEPTED}, {TRACKS}
SELECT {FLAT_POSITION}, age::INT AS row_no FROM tracks WHERE age <= 10
"""

HISTORY_ARCHIVE = (
    f"WITH {ACCEPTED}, {TRACKS} SELECT {FLAT_POSITION} FROM tracks WHERE age > 10"
)

LOCATION_APPEND = f"""
WITH {ACCEPTED}, {RECENT}
SELECT {FLAT_POSITION}, location_is_stale FROM recent
UNION ALL
SELECT {FLAT_POSITION}, NULL FROM accepted ANTI JOIN recent USING (drone_id, event_timestamp)
"""

RETENTION_CUTOFFS = f"""
WITH {RECENT} SELECT drone_id, event_timestamp AS cutoff FROM recent WHERE age = 11
"""

LAST_POSITIONS = f"WITH {RECENT} SELECT {FLAT_POSITION} FROM last_seen"

DRONE_ACTIVITY = """
SELECT date_trunc('minute', event_timestamp) AS activity_minute, count(*) AS how_many
FROM drone_locations GROUP BY ALL
"""

LATEST_DRONE_ACTIVITY = f"WITH {RECENT} SELECT drone_id, event_timestamp FROM last_seen"

ARCHIVE_MOVE = f"""
WITH {RECENT}
SELECT {FLAT_POSITION},
       max(event_timestamp) FILTER (age > 10) OVER (PARTITION BY drone_id) AS cutoff,
       CASE WHEN age <= 10 THEN 'kept'
            WHEN EXISTS (FROM old_drone_locations o WHERE o.drone_id = r.drone_id
                         AND o.event_timestamp = r.event_timestamp) THEN 'already_archived'
            ELSE 'archived' END AS outcome
FROM recent r
"""

ARCHIVE_COMPACTION = """
SELECT event_timestamp::DATE AS event_date, drone_id, count(*) AS rows_before,
       count(DISTINCT event_timestamp) AS rows_after, min(event_timestamp) AS first_timestamp,
       max(event_timestamp) AS last_timestamp
FROM old_drone_locations GROUP BY ALL
"""

STATE_AS_OF = f"""
WITH {FULL_HISTORY}
SELECT {FLAT_POSITION},
       max({DEADLINE}) FILTER ({DEADLINE} >= TIMESTAMPTZ '2024-05-17 21:55:00+00')
           OVER (PARTITION BY drone_id) AS declare_missing_date
FROM whole_history WHERE event_timestamp <= TIMESTAMPTZ '2024-05-17 21:55:00+00'
QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp DESC) <= 10
"""

GET_DRONE = f"""
WITH {RECENT}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY age) AS row_no,
       {FLAT_POSITION}, location_is_stale
FROM track_requests JOIN recent USING (drone_id)
WHERE at_timestamp IS NULL OR at_timestamp = event_timestamp
"""

FULL_TRACKS = f"""
WITH {FULL_HISTORY}
SELECT {FLAT_POSITION}, tier,
       row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS point_no
FROM whole_history SEMI JOIN track_requests USING (drone_id)
"""

POSITION_AT_TIME = f"""
WITH {FULL_HISTORY}
SELECT request_id, r.drone_id, event_timestamp, lon, lat, drone_speed_mps,
       {DEADLINE} < at_timestamp AS was_silent
FROM track_requests r LEFT JOIN whole_history h
  ON r.drone_id = h.drone_id AND event_timestamp <= coalesce(at_timestamp, 'infinity')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_timestamp DESC) = 1
"""

TRAFFIC_HEATMAP = f"""
WITH {FULL_HISTORY}
SELECT event_timestamp::DATE AS event_date, floor(lon * 512)::INT AS cell_x,
       floor(lat * 512)::INT AS cell_y, count(*) AS reports,
       count(DISTINCT drone_id) AS distinct_drones, avg(drone_speed_mps) AS mean_speed_mps
FROM whole_history GROUP BY ALL
"""

# The `track_simplification` columns that can be compared exactly: all except the `kept` flag.
POINTS_BY_FLIGHT = f"""
WITH {FULL_HISTORY},
linked AS (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS before
    FROM whole_history)
SELECT drone_id, event_timestamp, lon, lat,
       max(if(event_timestamp <= before + INTERVAL 2 MINUTE, NULL, event_timestamp))
           OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS started_at
FROM linked
"""
