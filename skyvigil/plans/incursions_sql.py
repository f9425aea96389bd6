"""The results of `plans.incursions` in DuckDB SQL."""

from skyvigil.plans.common_sql import (
    ACCEPTED,
    CURRENT_ZONES,
    HITS,
    STORED_ZONES,
    distance,
    zone_hits_cte,
)

INCURSIONS = f"""
WITH {ACCEPTED}, {HITS}
SELECT drone_id, event_timestamp, zone_lon AS lon, zone_lat AS lat, drone_speed_mps, location_name,
       distance_from_metres, hits.lon AS drone_lon, hits.lat AS drone_lat
FROM hits
"""

INCURSIONS_MANY_ZONES = f"""
WITH {ACCEPTED}, {CURRENT_ZONES}, {zone_hits_cte("current_zones")}
SELECT drone_id, event_timestamp, drone_speed_mps, location_name, distance_from_metres FROM hits
"""

# Each hit, with whether the drone's report before it was in the same zone, and how long before.
_ZONE_VISITS = f"""{ACCEPTED}, {HITS},
numbered AS (
    SELECT drone_id, event_timestamp,
           row_number() OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS n
    FROM accepted),
stays AS (
    SELECT *, coalesce(lag(n) OVER w = n - 1, false) AS was_inside,
           lag(event_timestamp) OVER w AS previous_time
    FROM hits JOIN numbered USING (drone_id, event_timestamp)
    WINDOW w AS (PARTITION BY drone_id, location_name ORDER BY n))"""

INCURSION_VISITS = f"""
WITH {_ZONE_VISITS},
visits AS (
    SELECT *, count_if(NOT was_inside OR previous_time + INTERVAL 2 MINUTE < event_timestamp)
              OVER (PARTITION BY drone_id, location_name ORDER BY n) AS visit
    FROM stays)
SELECT drone_id, location_name, min(event_timestamp) AS entered_at,
       max(event_timestamp) AS last_seen_at, count(*) AS reports,
       min(distance_from_metres) AS closest_metres
FROM visits GROUP BY drone_id, location_name, visit
"""

ZONE_HOURLY_SUMMARY = f"""
WITH {ACCEPTED}, {HITS},
periods AS (
    SELECT *, date_trunc('hour', event_timestamp) AS hour_start FROM hits
    UNION ALL BY NAME
    FROM (SELECT location_name FROM stored_zones) LEFT JOIN hits USING (location_name))
SELECT location_name, hour_start, count(drone_id) AS incursions,
       count(DISTINCT drone_id) AS intruders, min(distance_from_metres) AS closest_metres,
       max(drone_speed_mps) AS top_speed_mps
FROM periods GROUP BY ALL
"""

REPEAT_OFFENDERS = f"""
WITH {_ZONE_VISITS},
tally AS (
    SELECT location_name, drone_id, count(*) FILTER (NOT was_inside) AS entries,
           count(*) AS reports_inside
    FROM stays GROUP BY ALL)
SELECT location_name,
       row_number() OVER (PARTITION BY location_name
                          ORDER BY entries DESC, reports_inside DESC, drone_id)::INT AS place,
       drone_id, entries, reports_inside
FROM tally QUALIFY place <= 10
"""

ZONE_CHANGE_IMPACT = f"""
WITH {ACCEPTED}, {CURRENT_ZONES},
tests AS (
    SELECT location_name,
           coalesce(a.lon IS NOT NULL AND {distance("a", "s")} < s.radius_m, false) AS in_old,
           coalesce(a.lon IS NOT NULL AND {distance("a", "c")} < c.radius_m, false) AS in_new
    FROM changed_zones c LEFT JOIN stored_zones s USING (location_name)
    LEFT JOIN accepted a ON true)
SELECT location_name, count(*) FILTER (in_old) AS alerts_before,
       count(*) FILTER (in_new) AS alerts_after,
       count(*) FILTER (in_new AND NOT in_old) AS gained,
       count(*) FILTER (in_old AND NOT in_new) AS lost
FROM tests GROUP BY ALL
"""


def _unit_vector_sql(row: str) -> str:
    lon = f"radians({row}.lon)"
    lat = f"radians({row}.lat)"
    return f"[cos({lat}) * cos({lon}), cos({lat}) * sin({lon}), sin({lat})]::DOUBLE[3]"


# Stated with vectors, where the operator uses bearings.
ZONE_CROSSINGS_BETWEEN_REPORTS = f"""
WITH {ACCEPTED}, {STORED_ZONES},
steps AS (
    SELECT lag(a) OVER (PARTITION BY drone_id ORDER BY event_timestamp) AS p, a AS q
    FROM accepted a),
legs AS (
    SELECT *, {_unit_vector_sql("p")} AS u, {_unit_vector_sql("q")} AS v,
           array_cross_product(u, v) AS normal
    FROM steps
    WHERE q.event_timestamp <= p.event_timestamp + INTERVAL 2 MINUTE
      AND {distance("p", "q")} > 0 AND {distance("p", "q")} <= 12000),
centres AS (SELECT *, {_unit_vector_sql("z")} AS c FROM stored_zones z)
SELECT p.drone_id AS drone_id, p.event_timestamp AS from_timestamp,
       q.event_timestamp AS to_timestamp, location_name
FROM legs JOIN centres z ON {distance("p", "z")} BETWEEN radius_m AND radius_m + 12001.0
WHERE {distance("q", "z")} >= radius_m
  AND array_inner_product(c, array_cross_product(normal, u)) > 0
  AND array_inner_product(c, array_cross_product(v, normal)) > 0
  AND 6371008.8 * asin(least(1, abs(array_inner_product(c, normal) - array_inner_product(u, normal))
                       / sqrt(array_inner_product(normal, normal)))) < radius_m
"""
