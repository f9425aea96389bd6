"""DuckDB SQL reference queries for `plans.silences`."""

from skyvigil.plans.common_sql import (
    ACCEPTED,
    DEADLINE,
    FLAT_POSITION,
    HITS,
    SILENCES,
    TRACKS,
    WATCH_END,
    accepted_reports_cte,
)

MISSING_ALERTS = f"""
WITH {ACCEPTED}, {SILENCES}
SELECT {FLAT_POSITION}, NULL::INT AS location_is_stale FROM silences
"""

MISSING_INSIDE_ZONES = f"""
WITH {ACCEPTED}, {SILENCES}, {HITS}
SELECT drone_id, event_timestamp, location_name, distance_from_metres,
       CASE WHEN next_time <= {WATCH_END} THEN next_time END AS resumed_at
FROM silences JOIN hits USING (drone_id, event_timestamp)
"""

DRONE_OUTAGE_SUMMARY = f"""
WITH {ACCEPTED}, {SILENCES},
outages AS (
    SELECT *, epoch_us(least(next_time, {WATCH_END})) - epoch_us({DEADLINE}) AS missing
    FROM silences)
SELECT drone_id, count(missing) AS silences,
       count(*) FILTER (next_time <= {WATCH_END}) AS recoveries,
       coalesce(sum(missing), 0)::BIGINT AS missing_micros,
       coalesce(max(missing), 0) AS longest_micros
FROM (SELECT DISTINCT drone_id FROM accepted) LEFT JOIN outages USING (drone_id)
GROUP BY drone_id
"""

TIMEOUT_BACKTEST = f"""
WITH {accepted_reports_cte("position_reports", f"event_timestamp <= {WATCH_END}")}, {TRACKS}
SELECT timeout_seconds, count(drone_id) AS alerts, count(DISTINCT drone_id) AS drones_alerted,
       count(*) FILTER (next_time <= event_timestamp + to_seconds(timeout_seconds + 60))
           AS quick_returns
FROM (SELECT unnest([30, 60, 120, 300, 600]) AS timeout_seconds)
LEFT JOIN tracks
       ON event_timestamp + to_seconds(timeout_seconds) < coalesce(next_time, {WATCH_END})
GROUP BY timeout_seconds
"""

STATUS_TIMELINE = f"""
WITH {ACCEPTED},
minutes AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2024-05-17 22:01:00+00', {WATCH_END},
                                  INTERVAL 1 MINUTE)) AS status_time),
latest AS (
    SELECT status_time, drone_id, max(event_timestamp) AS event_timestamp
    FROM minutes LEFT JOIN accepted ON event_timestamp <= status_time GROUP BY ALL)
SELECT status_time,
       count(*) FILTER (event_timestamp > status_time - INTERVAL 1 MINUTE) AS reporting,
       count(*) FILTER ({DEADLINE} >= status_time) AS armed,
       count(*) FILTER ({DEADLINE} < status_time) AS missing
FROM latest GROUP BY status_time
"""

SILENCE_HOTSPOTS = f"""
WITH RECURSIVE {ACCEPTED}, {SILENCES},
dense AS (
    SELECT {{'x': floor(lon * 512)::INT, 'y': floor(lat * 512)::INT}} AS cell, count(*) AS n
    FROM silences GROUP BY ALL HAVING count(DISTINCT drone_id) >= 3),
reach(origin, origin_n, other, other_n) AS (
    SELECT cell, n, cell, n FROM dense
    UNION
    SELECT origin, origin_n, cell, n
    FROM reach JOIN dense ON abs(cell.x - other.x) <= 1 AND abs(cell.y - other.y) <= 1)
SELECT origin.x AS cell_x, origin.y AS cell_y, origin_n AS silences, min(other).x AS hotspot_x,
       min(other).y AS hotspot_y, sum(other_n)::BIGINT AS hotspot_silences
FROM reach GROUP BY origin, origin_n
"""
