"""DuckDB SQL reference queries for the holdout examples and ground-truth labels of `plans.models`."""

from skyvigil.plans.common_sql import ACCEPTED, HITS, SILENCES

_IS_HOLDOUT = "event_timestamp >= TIMESTAMPTZ '2024-05-18 00:00:00+00'"

INCURSION_EXAMPLES = f"""
WITH {ACCEPTED}, {HITS}
SELECT drone_id, event_timestamp, EXISTS (
    FROM hits h WHERE h.drone_id = a.drone_id
    AND h.event_timestamp BETWEEN a.event_timestamp AND a.event_timestamp + INTERVAL 60 SECOND) AS entered
FROM accepted a ANTI JOIN hits USING (drone_id, event_timestamp) WHERE {_IS_HOLDOUT}
"""

RETURN_EXAMPLES = f"""
WITH {ACCEPTED}, {SILENCES}
SELECT drone_id, event_timestamp,
       coalesce(next_time <= event_timestamp + INTERVAL 10 MINUTE, false) AS returned
FROM silences WHERE {_IS_HOLDOUT} AND event_timestamp <= TIMESTAMPTZ '2024-05-18 01:50:00+00'
"""

NEXT_LEGS = f"""
WITH {ACCEPTED}
SELECT drone_id, event_timestamp, lead(event_timestamp) OVER w AS next_timestamp,
       [lon, lat] AS here, lead([lon, lat]) OVER w AS there
FROM accepted WINDOW w AS (PARTITION BY drone_id ORDER BY event_timestamp)
QUALIFY {_IS_HOLDOUT} AND next_timestamp <= event_timestamp + INTERVAL 2 MINUTE
    AND lag(event_timestamp) OVER w >= event_timestamp - INTERVAL 2 MINUTE
"""
