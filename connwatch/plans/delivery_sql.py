"""Reference SQL (DuckDB) for the jobs of ``delivery``."""

from connwatch.plans.sql_common import parsed_logs_cte, scored_logs_cte
from connwatch.plans.status_sql import STATUS_EVENTS_CTE

PUBLISHED_CTE = STATUS_EVENTS_CTE.replace("FROM status_messages", "FROM live_status_messages")

RECOVER_LOST_VERDICTS_SQL = scored_logs_cte() + f""",
{PUBLISHED_CTE},
lost AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, "timestamp" ORDER BY arrival, "partition", "offset") AS copy
  FROM scored_logs l
  WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.device_id = l.device_id
                    AND st."timestamp" IS NOT DISTINCT FROM l."timestamp")
)
SELECT "partition", "offset", device_id, "timestamp", status, "label" AS original_label FROM lost WHERE copy = 1
"""

STREAM_LATENCY_BY_MINUTE_SQL = f"""WITH {parsed_logs_cte()},
{PUBLISHED_CTE},
a AS (SELECT device_id, "timestamp", min(arrival) AS arrived FROM lm
      WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
p AS (SELECT device_id, "timestamp", min(arrival) AS sent FROM st GROUP BY ALL),
d AS (SELECT arrived, sent, (epoch_us(sent) - epoch_us(arrived)) / 1000000.0 AS delay
      FROM a LEFT JOIN p USING (device_id, "timestamp"))
SELECT to_timestamp(floor(epoch(arrived) / 60) * 60) AS minute, count(*) AS events, count(sent) AS published,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM d GROUP BY 1
"""

STATUS_AT_ARRIVAL_SQL = f"""WITH {parsed_logs_cte()},
{PUBLISHED_CTE},
board AS (
  SELECT device_id, arrival, arg_max({{'st': status, 'ts': "timestamp"}}, ("partition", "offset")) AS shown
  FROM st WHERE device_id IS NOT NULL GROUP BY ALL
)
SELECT l."partition", l."offset", l.device_id, l.arrival, b.shown.st AS status, b.shown.ts AS event_timestamp,
       b.arrival AS published
FROM (SELECT * FROM lm WHERE device_id IS NOT NULL) l
ASOF LEFT JOIN board b ON l.device_id = b.device_id AND l.arrival >= b.arrival
"""
