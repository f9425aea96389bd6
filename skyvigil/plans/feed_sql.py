"""Exact DuckDB reference queries for `plans.feed`."""

from skyvigil.plans.common_sql import ACCEPTED, IS_VALID, TRACKS, FULL_HISTORY, distance

REPORT_REJECTS = f"""
WITH {FULL_HISTORY},
judged AS (
    SELECT report_id, drone_id, event_timestamp,
           CASE WHEN drone_id IS NULL OR event_timestamp IS NULL OR latitude IS NULL
                     OR longitude IS NULL OR speed_mps IS NULL THEN 'null_field'
                WHEN NOT {IS_VALID} THEN 'bad_coordinate'
                WHEN tier IS NOT NULL THEN 'already_stored'
                WHEN row_number() OVER (PARTITION BY drone_id, event_timestamp, {IS_VALID}
                                        ORDER BY received_at, report_id) > 1 THEN 'duplicate_key'
           END AS reason
    FROM (SELECT DISTINCT * FROM position_reports)
    LEFT JOIN whole_history USING (drone_id, event_timestamp))
FROM judged WHERE reason IS NOT NULL
"""


def _json_field_sql(name: str, sql_type: str, json_types: str) -> str:
    return (
        f"CASE WHEN json_type(body, '$.{name}') IN ({json_types})"
        f" THEN try_cast(body ->> '$.{name}' AS {sql_type}) END AS {name}"
    )


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z"

# Parses messages into the report schema. Fields that cannot be decoded become null.
DECODED_MESSAGES = f"""decoded AS (
    SELECT message_id AS report_id, received_at, {_json_field_sql("drone_id", "BIGINT", _JSON_INTEGER_TYPES)},
           CASE WHEN regexp_full_match(body ->> '$.event_timestamp', '{_TIME_PATTERN}')
                THEN try_cast(body ->> '$.event_timestamp' AS TIMESTAMPTZ) END AS event_timestamp,
           {_json_field_sql("latitude", "DOUBLE", f"{_JSON_INTEGER_TYPES}, 'DOUBLE'")},
           {_json_field_sql("longitude", "DOUBLE", f"{_JSON_INTEGER_TYPES}, 'DOUBLE'")},
           {_json_field_sql("speed_mps", "INT", _JSON_INTEGER_TYPES)}
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM report_messages))"""

QUEUE_REPORT_LOAD = f"""
WITH {DECODED_MESSAGES}
SELECT report_id AS message_id,
       if(row_number() OVER (PARTITION BY drone_id, event_timestamp
                             ORDER BY received_at, report_id) = 1, 'accepted', 'duplicate') AS status,
       drone_id, event_timestamp, longitude AS lon, latitude AS lat, speed_mps AS drone_speed_mps
FROM decoded WHERE {IS_VALID}
UNION ALL BY NAME
SELECT report_id AS message_id, 'invalid' AS status FROM decoded WHERE NOT {IS_VALID}
"""

FEED_HEALTH = f"""
WITH judged AS (
    SELECT received_at, epoch_us(received_at) - epoch_us(event_timestamp) AS delay,
           {IS_VALID} AS is_valid,
           is_valid AND row_number() OVER (PARTITION BY drone_id, event_timestamp, is_valid
                                           ORDER BY received_at, report_id) = 1 AS is_first
    FROM position_reports)
SELECT date_trunc('minute', received_at) AS arrival_minute, count(*) AS received,
       count(*) FILTER (NOT is_valid) AS invalid, count(*) FILTER (is_first) AS accepted,
       count(*) FILTER (is_valid AND NOT is_first) AS repeated,
       count(*) FILTER (is_first AND delay > 300000000) AS late,
       count(*) FILTER (is_first AND delay < 0) AS ahead,
       max(delay) FILTER (is_first) AS max_delay_micros
FROM judged GROUP BY ALL
"""

CONFLICTING_REPORTS = f"""
WITH {ACCEPTED},
valid AS (SELECT DISTINCT *, longitude + 0 AS lon, latitude + 0 AS lat FROM position_reports WHERE {IS_VALID})
SELECT drone_id, event_timestamp, count(*) AS reports, count(DISTINCT (v.lon, v.lat)) AS positions,
       a.report_id AS accepted_report_id, a.lon, a.lat,
       floor(max({distance("a", "v")}))::BIGINT AS farthest_metres
FROM valid v JOIN accepted a USING (drone_id, event_timestamp)
GROUP BY drone_id, event_timestamp, a.report_id, a.lon, a.lat HAVING positions > 1
"""

DRONE_CLOCK_OFFSETS = f"""
WITH {ACCEPTED},
offsets AS (SELECT drone_id, epoch_us(event_timestamp) - epoch_us(received_at) AS ahead FROM accepted),
centred AS (SELECT *, quantile_disc(ahead, 0.5) OVER (PARTITION BY drone_id) AS middle FROM offsets)
SELECT drone_id, count(*) AS reports, middle AS clock_offset_micros, min(ahead) AS min_offset_micros,
       max(ahead) AS max_offset_micros, count(*) FILTER (ahead > 300000000) AS untimely_ahead,
       count(*) FILTER (ahead < -300000000) AS untimely_late,
       count(*) FILTER (abs(ahead) > 300000000 AND abs(ahead - middle) <= 300000000) AS explained_by_clock
FROM centred GROUP BY drone_id, middle
"""

# Exact baselines used to validate the approximate queries.

EXACT_ACTIVE_DRONES = f"""
SELECT grain, date_trunc(grain, event_timestamp), count(DISTINCT drone_id)
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM position_reports)
WHERE {IS_VALID} GROUP BY ALL
"""

SORTED_GAPS_PER_HOUR = f"""
WITH {ACCEPTED}, {TRACKS}
SELECT date_trunc('hour', next_time), list_sort(list(epoch_us(next_time) - epoch_us(event_timestamp)))
FROM tracks WHERE next_time IS NOT NULL GROUP BY ALL
"""

ROWS_PER_HOUR_AND_DRONE = """
SELECT date_trunc('hour', received_at), drone_id, count(*)
FROM position_reports WHERE drone_id IS NOT NULL GROUP BY ALL
"""
