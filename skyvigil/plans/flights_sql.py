"""DuckDB reference queries for `plans.flights`."""

from skyvigil.plans.common_sql import ACCEPTED, distance

_STEPS = f"""{ACCEPTED},
linked AS (
    SELECT *, lag(a) OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS p FROM accepted a),
steps AS (
    SELECT *, CASE WHEN p IS NOT NULL THEN {distance("p", "q")} END AS metres,
           epoch_us(event_timestamp) - epoch_us(p.event_timestamp) AS gap
    FROM linked q)"""

FLIGHT_SUMMARIES = f"""
WITH {_STEPS},
flights AS (
    SELECT *, count(*) FILTER (gap > 120000000)
              OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS flight
    FROM steps)
SELECT drone_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS reports,
       floor(coalesce(sum(metres) FILTER (gap <= 120000000), 0))::BIGINT AS path_metres,
       max(drone_speed_mps) AS top_speed_mps
FROM flights GROUP BY drone_id, flight
"""

IMPLAUSIBLE_JUMPS = f"""
WITH {_STEPS}
SELECT drone_id, event_timestamp, p.event_timestamp AS previous_timestamp,
       floor(metres)::BIGINT AS jump_metres
FROM steps WHERE metres > 100 AND metres > 100 * (gap / 1e6)
"""

CLOSE_APPROACHES = f"""
WITH {ACCEPTED},
stands AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_timestamp) AS slot FROM accepted
    QUALIFY row_number() OVER (PARTITION BY drone_id, slot ORDER BY event_timestamp DESC) = 1)
SELECT a.drone_id AS drone_a, b.drone_id AS drone_b, count(*) AS slots, min(slot) AS first_slot,
       floor(min({distance("a", "b")}))::BIGINT AS closest_metres
FROM stands a JOIN stands b USING (slot)
WHERE a.drone_id < b.drone_id AND {distance("a", "b")} < 50
GROUP BY ALL
"""

DRONE_SWARMS = f"""
WITH RECURSIVE pairs AS (FROM ({CLOSE_APPROACHES}) WHERE slots >= 6),
links AS (SELECT drone_a AS a, drone_b AS b FROM pairs UNION SELECT drone_b, drone_a FROM pairs),
reach(drone_id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT drone_id, b FROM reach JOIN links ON other = a)
SELECT drone_id, min(other) AS swarm_id, count(*) AS swarm_size FROM reach GROUP BY ALL
"""
