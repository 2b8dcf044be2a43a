"""Reference SQL (DuckDB) for the status-topic jobs of ``status``."""

from connwatch.plans.logs_sql import EVENT_TIME_SQL

# Decoded status events: one row per message whose value is a JSON object.
STATUS_EVENTS_CTE = """st_text AS (
  SELECT "partition", "offset", "timestamp" AS arrival, decode(value) AS txt FROM status_messages
  WHERE value IS NOT NULL AND octet_length(value) > 0
), st_valid AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jv FROM st_text
), st_obj AS (
  SELECT * FROM st_valid WHERE jv IS NOT NULL AND json_type(jv) = 'OBJECT'
), st AS (
  SELECT "partition", "offset", arrival,
    CASE WHEN json_type(jv, '$.device_id') = 'VARCHAR' THEN json_extract_string(jv, '$.device_id') END AS device_id,
    CASE WHEN json_type(jv, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jv, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(jv, '$.status') = 'VARCHAR' THEN json_extract_string(jv, '$.status') END AS status,
    CASE WHEN json_type(jv, '$.original_label') = 'VARCHAR' THEN json_extract_string(jv, '$.original_label') END
      AS original_label
  FROM st_obj
)"""

READ_STATUS_EVENTS_SQL = f"""WITH {STATUS_EVENTS_CTE}
SELECT "partition", "offset", arrival, device_id, "timestamp", status, original_label FROM st
"""

LATEST_DEVICE_STATUS_SQL = f"""WITH {STATUS_EVENTS_CTE},
g AS (
  SELECT device_id,
         arg_max({{'ts': "timestamp", 'st': status, 'lb': original_label}}, (arrival, "partition", "offset")) AS l,
         min((arrival, "partition", "offset")) AS f
  FROM st WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT device_id, l.ts AS "timestamp", l.st AS status, l.lb AS original_label,
       row_number() OVER (ORDER BY f) AS first_seen
FROM g
"""


def device_status_view_sql(zone: str = "America/New_York") -> str:
    return f"""WITH {STATUS_EVENTS_CTE},
g AS (
  SELECT device_id,
         arg_max({{'ts': "timestamp", 'st': status, 'lb': original_label}}, (arrival, "partition", "offset")) AS l
  FROM st WHERE device_id IS NOT NULL GROUP BY device_id
), v AS (SELECT device_id, l.st AS status, l.lb AS original_label, l.ts AS ts FROM g),
t AS (SELECT *, CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(\\+00:00|Z)')
                     THEN TRY_CAST(ts AS TIMESTAMPTZ) END AS et FROM v)
SELECT device_id, status, lower(status) AS status_class, original_label,
       strftime(timezone('{zone}', et), '%Y-%m-%d %H:%M:%S') AS local_time
FROM t
"""


DEVICE_STATUS_VIEW_SQL = device_status_view_sql()

LATEST_STATUS_BY_EVENT_TIME_SQL = f"""WITH {STATUS_EVENTS_CTE},
e AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM st),
g AS (
  SELECT device_id, arg_max({{'st': status, 'ts': "timestamp", 'et': event_time, 'lb': original_label}},
                            (event_time, arrival, "partition", "offset")) AS b
  FROM e WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY device_id
)
SELECT device_id, b.st AS status, b.ts AS "timestamp", b.et AS event_time, b.lb AS original_label FROM g
"""

STATUS_FLIPS_SQL = f"""WITH {STATUS_EVENTS_CTE},
o AS (
  SELECT device_id, status,
         lag(status) OVER w AS prev_status, row_number() OVER w AS rn
  FROM st WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY arrival, "partition", "offset")
), f AS (
  SELECT *, rn > 1 AND status IS DISTINCT FROM prev_status AS flip FROM o
)
SELECT device_id, count(*) AS events, count(*) FILTER (WHERE flip) AS flips,
       count(*) FILTER (WHERE flip AND status IS NOT DISTINCT FROM 'ATTACK') AS to_attack,
       count(*) FILTER (WHERE flip AND status IS DISTINCT FROM 'ATTACK') AS to_normal
FROM f GROUP BY device_id
"""

ATTACK_EPISODES_SQL = f"""WITH {STATUS_EVENTS_CTE},
e AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM st),
o AS (
  SELECT device_id, status, event_time,
         lag(status) OVER w AS prev_status, lag(event_time) OVER w AS prev_time, row_number() OVER w AS rn,
         row_number() OVER w AS pos
  FROM e WHERE device_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY event_time, arrival, "partition", "offset")
), s AS (
  SELECT *, status = 'ATTACK' AND NOT coalesce(rn > 1 AND prev_status = 'ATTACK'
              AND epoch_us(event_time) - epoch_us(prev_time) <= 300000000, FALSE) AS is_start
  FROM o
), k AS (
  SELECT *, max(CASE WHEN is_start THEN pos END) OVER (PARTITION BY device_id ORDER BY pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM s
)
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events
FROM k WHERE status = 'ATTACK' GROUP BY device_id, episode
"""

DEVICE_STATE_HISTORY_SQL = f"""WITH {STATUS_EVENTS_CTE},
o AS (
  SELECT *, row_number() OVER w AS pos, lag(status) OVER w AS prev_status
  FROM st WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY arrival, "partition", "offset")
), c AS (
  SELECT *, sum(CASE WHEN pos = 1 OR status IS DISTINCT FROM prev_status THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY pos) AS change_no
  FROM o
), h AS (
  SELECT device_id, change_no, arg_min({{'st': status, 'ts': "timestamp", 'lb': original_label}}, pos) AS f,
         min(arrival) AS since, count(*) AS events
  FROM c GROUP BY device_id, change_no
), u AS (SELECT *, lead(since) OVER (PARTITION BY device_id ORDER BY change_no) AS until FROM h)
SELECT device_id, CAST(change_no AS BIGINT) AS change_no, f.st AS status, f.ts AS "timestamp", f.lb AS original_label,
       since, until, (epoch_us(until) - epoch_us(since)) / 1000000.0 AS held_seconds, events
FROM u
"""

STATUS_CONFUSION_COUNTS_SQL = f"""WITH {STATUS_EVENTS_CTE}
SELECT CASE WHEN original_label IS NULL OR original_label = 'N/A' THEN 'unlabelled'
            WHEN original_label = 'normal' THEN 'normal' ELSE 'attack' END AS truth,
       status, count(*) AS events
FROM st GROUP BY 1, 2
"""
