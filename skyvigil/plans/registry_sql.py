"""DuckDB SQL reference queries for `plans.registry`."""

from skyvigil.plans.common_sql import IS_VALID, RECENT

_EARLY_SWEEP = "TIMESTAMPTZ '2024-05-17 22:01:00+00'"
_LATE_SWEEP = "TIMESTAMPTZ '2024-05-17 22:02:00+00'"

_SHARDED = "sharded AS (SELECT *, ((drone_id % 8 + 8) % 8)::INT AS shard FROM drones)"

DRONE_UPSERT = f"""
WITH heard AS (
    SELECT drone_id, max(event_timestamp) AS newest FROM position_reports
    WHERE {IS_VALID} GROUP BY ALL),
judged AS (
    SELECT drone_id, newest, declare_missing_date,
           CASE WHEN d.drone_id IS NULL THEN 'inserted'
                WHEN newest IS NOT NULL AND NOT EXISTS (
                    FROM drone_locations l
                    WHERE l.drone_id = d.drone_id AND l.event_timestamp >= newest) THEN 'rearmed'
                ELSE 'unchanged' END AS outcome
    FROM drones d FULL JOIN heard USING (drone_id))
SELECT drone_id,
       if(outcome = 'unchanged', declare_missing_date, newest + INTERVAL 2 MINUTE)
           AS declare_missing_date,
       outcome
FROM judged
"""

MISSING_DRONE_STATS = """
SELECT date_trunc('minute', declare_missing_date) AS deadline_minute, count(*) AS how_many
FROM drones GROUP BY ALL
"""

MISSING_DRONE_MAXDATE = (
    "SELECT max(declare_missing_date) AS declare_missing_date FROM drones"
)

OVERDUE_POSITIONS = f"""
WITH {RECENT}
SELECT drone_id, event_timestamp, lon, lat, drone_speed_mps, declare_missing_date
FROM drones JOIN last_seen USING (drone_id) WHERE declare_missing_date < {_EARLY_SWEEP}
"""

OVERDUE_GATE = f"""
WITH {_SHARDED}
SELECT coalesce(shard, -1) AS shard, max(declare_missing_date) AS max_deadline,
       coalesce(max(declare_missing_date) < {_LATE_SWEEP}, false) AS gate_open,
       count(*) FILTER (declare_missing_date < {_LATE_SWEEP}) AS overdue
FROM sharded GROUP BY ROLLUP (sharded.shard)
"""

DEADLINE_BAND = f"""
WITH {_SHARDED}
SELECT drone_id, shard, declare_missing_date,
       max(declare_missing_date) OVER (PARTITION BY shard) AS max_deadline
FROM sharded
QUALIFY max_deadline < {_LATE_SWEEP}
    AND declare_missing_date >= max_deadline - INTERVAL 500 MILLISECOND
"""

STALE_SWEEP = f"""
WITH {RECENT}
SELECT drone_id, shard, event_timestamp, lon, lat, drone_speed_mps
FROM ({DEADLINE_BAND}) JOIN last_seen USING (drone_id)
QUALIFY row_number() OVER (PARTITION BY shard ORDER BY drone_id) <= 300
"""

STALE_SWEEP_DRAIN = f"""
WITH RECURSIVE {_SHARDED}, {RECENT},
passes(drone_id, shard, deadline, pass_no, alerted) AS (
    (SELECT drone_id, shard, epoch_us(declare_missing_date), 0::BIGINT, false
     FROM sharded SEMI JOIN last_seen USING (drone_id)
     WHERE declare_missing_date IS NOT NULL
     QUALIFY max(declare_missing_date) OVER (PARTITION BY shard) < {_LATE_SWEEP})
    UNION ALL
    SELECT drone_id, shard, deadline, pass_no + 1,
           in_band AND row_number() OVER (PARTITION BY shard, in_band ORDER BY drone_id) <= 300
    FROM (SELECT *, deadline >= max(deadline) OVER (PARTITION BY shard) - 500000 AS in_band
          FROM passes WHERE NOT alerted))
SELECT drone_id, shard, pass_no, event_timestamp, lon, lat, drone_speed_mps
FROM passes JOIN last_seen USING (drone_id) WHERE alerted
"""

OVERDUE_SWEEP = f"""
WITH {RECENT}
SELECT d.drone_id, p.drone_id IS NOT NULL AS alerted,
       CASE WHEN p.drone_id IS NULL THEN declare_missing_date END AS declare_missing_date,
       event_timestamp, lon, lat, drone_speed_mps
FROM drones d LEFT JOIN last_seen p
  ON d.drone_id = p.drone_id AND declare_missing_date < {_EARLY_SWEEP}
"""

STATE_AUDIT = f"""
WITH {RECENT}
SELECT drone_id, 'no_history' AS problem FROM drones ANTI JOIN recent USING (drone_id)
UNION SELECT drone_id, 'unregistered' FROM recent ANTI JOIN drones USING (drone_id)
UNION SELECT drone_id, 'unregistered' FROM old_drone_locations ANTI JOIN drones USING (drone_id)
UNION SELECT drone_id, 'wrong_deadline' FROM drones JOIN last_seen USING (drone_id)
      WHERE declare_missing_date != event_timestamp + INTERVAL 2 MINUTE
UNION SELECT drone_id, 'too_many_rows' FROM recent WHERE age > 10
UNION SELECT drone_id, 'archive_overlap' FROM old_drone_locations o JOIN recent r USING (drone_id)
      WHERE o.event_timestamp >= r.event_timestamp
UNION SELECT drone_id, 'archived_twice' FROM old_drone_locations
      GROUP BY drone_id, event_timestamp HAVING count(*) > 1
"""
