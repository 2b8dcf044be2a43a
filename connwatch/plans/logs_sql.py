"""Reference SQL (DuckDB) for the log-topic jobs of ``logs``."""

from connwatch import spec
from connwatch.plans.sql_common import parsed_logs_cte, valid_inputs_sql

_FEATURES = ", ".join(f'"{c}"' for c in spec.RECORD_COLUMNS)
_MODEL_INPUTS = ", ".join(f'"{c}"' for c in spec.MODEL_INPUTS)

# Event time from ISO-8601 UTC text, null when unreadable.
EVENT_TIME_SQL = ("CASE WHEN regexp_full_match(\"timestamp\", "
                  "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(\\+00:00|Z)') "
                  "THEN TRY_CAST(\"timestamp\" AS TIMESTAMPTZ) END")


def hour_of(expr: str) -> str:
    return f"to_timestamp(floor(epoch({expr}) / 3600) * 3600)"


PARSE_LOG_EVENTS_SQL = f"""WITH {parsed_logs_cte()}
SELECT "partition", "offset", "timestamp", device_id, has_features, corrupt FROM lm
"""

FLATTEN_LOG_EVENTS_SQL = f"""WITH {parsed_logs_cte()}
SELECT "partition", "offset", "timestamp", device_id, {_FEATURES} FROM lm
"""

SELECT_MODEL_FEATURES_SQL = f"""WITH {parsed_logs_cte()}
SELECT "partition", "offset", {_MODEL_INPUTS} FROM lm WHERE {valid_inputs_sql()}
"""


def _first_bad_sql() -> str:
    whens = []
    for c in spec.MODEL_INPUTS:
        cond = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if c in spec.RATE_FEATURES else "")
        whens.append(f"WHEN {cond} THEN '{c}'")
    return "CASE " + " ".join(whens) + " END"


QUARANTINE_LOG_MESSAGES_SQL = f"""WITH {parsed_logs_cte()},
r AS (
  SELECT "partition", "offset", txt AS value_text,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN NOT coalesce(json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', FALSE)
           THEN 'unreadable'
         WHEN device_id IS NULL THEN 'no_device'
         WHEN NOT has_features THEN 'no_features'
         WHEN {_first_bad_sql()} IS NOT NULL THEN 'bad_input' END AS reason,
    {_first_bad_sql()} AS first_bad
  FROM lm
)
SELECT "partition", "offset", reason, CASE WHEN reason = 'bad_input' THEN first_bad END AS bad_column, value_text
FROM r WHERE reason IS NOT NULL
"""

HOURLY_DEVICE_TRAFFIC_SQL = f"""WITH {parsed_logs_cte()},
e AS (SELECT device_id, "label", {EVENT_TIME_SQL} AS event_time FROM lm)
SELECT device_id, {hour_of('event_time')} AS hour, count(*) AS messages,
       count(*) FILTER (WHERE "label" IS NOT NULL AND "label" <> 'normal') AS labelled_attacks
FROM e WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

DEVICES_LAST_SEEN_SQL = f"""WITH {parsed_logs_cte()}
SELECT device_id, count(*) AS messages, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
       max({EVENT_TIME_SQL}) AS last_event_time, count(DISTINCT "partition") AS partitions
FROM lm WHERE device_id IS NOT NULL GROUP BY device_id
"""

DELIVERY_DELAY_PROFILE_SQL = f"""WITH {parsed_logs_cte()},
e AS (SELECT arrival, {EVENT_TIME_SQL} AS event_time FROM lm),
d AS (SELECT arrival, (epoch_us(arrival) - epoch_us(event_time)) / 1000000.0 AS delay FROM e
      WHERE event_time IS NOT NULL)
SELECT {hour_of('arrival')} AS hour, count(*) AS messages, avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 60) AS late_messages
FROM d GROUP BY 1
"""

LATE_LOG_EVENTS_SQL = f"""WITH {parsed_logs_cte()},
e AS (SELECT "partition", "offset", device_id, {EVENT_TIME_SQL} AS event_time FROM lm),
m AS (SELECT *, max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM e WHERE event_time IS NOT NULL)
SELECT "partition", "offset", device_id, event_time, max_seen,
       (epoch_us(max_seen) - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM m WHERE (epoch_us(max_seen) - epoch_us(event_time)) / 1000000.0 > 600
"""

DEDUPE_LOG_MESSAGES_SQL = """
SELECT "partition", min("offset") AS "offset", count(*) AS copies
FROM log_messages
GROUP BY "partition", CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'o' || "offset" ELSE 'v' || hex(value) END
"""

APPROX_TOP_SERVICES_SQL = f"""WITH {parsed_logs_cte()},
c AS (SELECT service, CAST(count(*) AS DOUBLE) AS estimate FROM lm
      WHERE service IS NOT NULL AND "label" IS NOT NULL AND "label" <> 'normal' GROUP BY service)
SELECT CAST(row_number() OVER (ORDER BY estimate DESC, service) AS INTEGER) AS "rank", service, estimate
FROM c QUALIFY "rank" <= 10
"""

_CAT_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value{{extra}} FROM {{src}} WHERE \"{c}\" IS NOT NULL"
    for c in spec.CATEGORICAL)

UNSEEN_CATEGORY_VALUES_SQL = f"""WITH {parsed_logs_cte()},
dom AS ({_CAT_UNPIVOT.format(extra='', src='conn_records')}),
lv AS ({_CAT_UNPIVOT.format(extra=', device_id', src='lm')})
SELECT column_name, value, count(*) AS messages, count(DISTINCT device_id) AS devices
FROM lv WHERE NOT EXISTS (SELECT 1 FROM dom WHERE dom.column_name = lv.column_name AND dom.value = lv.value)
GROUP BY 1, 2
"""

REJECTS_BY_REASON_PER_HOUR_SQL = f"""WITH q AS ({QUARANTINE_LOG_MESSAGES_SQL.strip()}),
a AS (SELECT "partition", "offset", "timestamp" AS arrival, value FROM log_messages),
k AS (SELECT q.reason, a.arrival, CASE WHEN q.reason NOT IN ('empty', 'unreadable') THEN q.value_text END AS vt
      FROM q JOIN a USING ("partition", "offset")),
j AS (SELECT reason, arrival, CASE WHEN json_type(vt, '$.device_id') = 'VARCHAR'
                                  THEN json_extract_string(vt, '$.device_id') END AS device_id FROM k)
SELECT {hour_of('arrival')} AS hour, reason, count(*) AS messages, count(DISTINCT device_id) AS devices
FROM j GROUP BY 1, 2
"""
