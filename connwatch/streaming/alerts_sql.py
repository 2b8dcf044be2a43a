"""Reference SQL (DuckDB) for the final results of ``alerts``."""

from connwatch.plans.delivery_sql import PUBLISHED_CTE
from connwatch.plans.sql_common import parsed_logs_cte, scored_logs_cte

SILENT_DEVICES_SQL = f"""WITH {parsed_logs_cte()},
seen AS (SELECT DISTINCT device_id, arrival FROM lm WHERE device_id IS NOT NULL),
next AS (SELECT *, lead(arrival) OVER (PARTITION BY device_id ORDER BY arrival) AS back FROM seen)
SELECT device_id, arrival AS last_seen, arrival + INTERVAL 24 HOURS AS silent_at FROM next
WHERE arrival + INTERVAL 24 HOURS < coalesce(back, (SELECT max("timestamp") FROM log_messages))
"""

UNANSWERED_LOG_EVENTS_SQL = scored_logs_cte() + f""",
{PUBLISHED_CTE}
SELECT l."partition", l."offset", l.device_id, l."timestamp", l.arrival FROM scored_logs l
WHERE l.arrival + INTERVAL 10 MINUTES < (SELECT max("timestamp") FROM log_messages)
  AND NOT EXISTS (SELECT 1 FROM st WHERE st.device_id = l.device_id AND st."timestamp" IS NOT DISTINCT FROM l."timestamp"
                  AND st.arrival BETWEEN l.arrival - INTERVAL 10 MINUTES AND l.arrival + INTERVAL 10 MINUTES)
"""
