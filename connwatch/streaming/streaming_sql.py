"""Reference SQL (DuckDB) for the final results of the streaming jobs, read as one batch."""

from connwatch import spec
from connwatch.plans.logs_sql import EVENT_TIME_SQL
from connwatch.plans.sql_common import scored_logs_cte
from connwatch.plans.status_sql import STATUS_EVENTS_CTE

STREAMING_DETECTION_SQL = scored_logs_cte() + """
SELECT "partition", "offset", device_id, "timestamp", status, "label" AS original_label FROM scored_logs
"""

READ_LOG_STREAM_SQL = """
SELECT "partition", "offset", "timestamp" AS arrival, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value_text
FROM log_messages
"""

ARCHIVE_STATUS_EVENTS_SQL = f"""WITH {STATUS_EVENTS_CTE}
SELECT "partition", "offset", arrival, device_id, "timestamp", status, original_label,
       CAST(to_timestamp(floor(epoch(arrival) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM st
"""

ATTACK_COUNTS_PER_MINUTE_SQL = f"""WITH {STATUS_EVENTS_CTE},
e AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM st)
SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start,
       count(*) FILTER (WHERE status = 'ATTACK') AS attacks, count(*) FILTER (WHERE status = 'NORMAL') AS normals,
       count(DISTINCT device_id) AS devices
FROM e WHERE event_time IS NOT NULL GROUP BY 1
"""

DEVICE_STATUS_BOARD_SQL = f"""WITH {STATUS_EVENTS_CTE},
g AS (
  SELECT device_id,
         arg_max({{'ts': "timestamp", 'st': status, 'lb': original_label}}, (arrival, "partition", "offset")) AS l,
         min(arrival) AS first_arrival
  FROM st WHERE device_id IS NOT NULL GROUP BY device_id
), v AS (
  SELECT device_id, l.ts AS "timestamp", l.st AS status, l.lb AS original_label, first_arrival,
         CASE WHEN regexp_full_match(l.ts, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(\\+00:00|Z)')
              THEN TRY_CAST(l.ts AS TIMESTAMPTZ) END AS et
  FROM g
)
SELECT device_id, "timestamp", status, original_label, lower(status) AS status_class,
       strftime(timezone('UTC', et), '%Y-%m-%d %H:%M:%S') AS shown_time, first_arrival
FROM v
"""

UPSERT_DEVICE_STATUS_SQL = f"""WITH {STATUS_EVENTS_CTE},
g AS (
  SELECT device_id,
         arg_max({{'ts': "timestamp", 'st': status, 'lb': original_label, 'arr': arrival}},
                 (arrival, "partition", "offset")) AS l,
         count(*) AS updates
  FROM st WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT device_id, l.ts AS "timestamp", l.st AS status, l.lb AS original_label, l.arr AS last_arrival, updates FROM g
"""

STREAMING_CLASS_COUNTS_SQL = None


def _class_counts_sql() -> str:
    from connwatch.plans.sql_common import parsed_logs_cte
    return f"""WITH {parsed_logs_cte()}
SELECT count(*) AS messages, count(*) FILTER (WHERE "label" = 'normal') AS normal,
       count(*) FILTER (WHERE "label" IS NOT NULL AND "label" <> 'normal') AS attack,
       count(*) FILTER (WHERE "label" IS NULL) AS unlabelled
FROM lm
"""


STREAMING_CLASS_COUNTS_SQL = _class_counts_sql()

_RECORD = ", ".join(f'"{c}"' for c in spec.RECORD_COLUMNS)

BACKFILL_DETECTION_SQL = scored_logs_cte() + f""",
d AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM scored_logs)
SELECT "partition", "offset", "timestamp", device_id, {_RECORD}, CAST(prediction AS INTEGER) AS prediction,
       CAST(to_timestamp(floor(epoch(event_time) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM d
"""
