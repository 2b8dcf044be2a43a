"""Reference SQL (DuckDB) for the batch detection reports of ``detection``."""

from connwatch.plans.sql_common import scored_logs_cte

CURRENT_DEVICE_STATUS_SQL = scored_logs_cte() + """
SELECT device_id, l.ts AS "timestamp", l.st AS status, l.lb AS original_label, l.arr AS arrival, scored
FROM (
  SELECT device_id,
         arg_max({'ts': "timestamp", 'st': status, 'lb': "label", 'arr': arrival},
                 (arrival, "partition", "offset")) AS l,
         count(*) AS scored
  FROM scored_logs GROUP BY device_id
)
"""

DETECTION_CONFUSION_MATRIX_SQL = scored_logs_cte() + """
SELECT CASE WHEN "label" IS NULL THEN 'unlabelled' WHEN "label" = 'normal' THEN 'normal' ELSE 'attack' END AS truth,
       status, count(*) AS messages
FROM scored_logs GROUP BY 1, 2
"""

DETECTION_QUALITY_BY_ATTACK_TYPE_SQL = scored_logs_cte() + """
SELECT "label", count(*) AS messages, count(*) FILTER (WHERE status = 'ATTACK') AS flagged,
       count(*) FILTER (WHERE status = 'ATTACK') / count(*) AS flagged_share
FROM scored_logs WHERE "label" IS NOT NULL GROUP BY 1
"""

DEVICE_ATTACK_SHARE_SQL = scored_logs_cte() + """
SELECT device_id, count(*) AS messages, count(*) FILTER (WHERE status = 'ATTACK') AS attacks,
       count(*) FILTER (WHERE status = 'ATTACK') / count(*) AS attack_share,
       max(arrival) FILTER (WHERE status = 'ATTACK') AS last_attack
FROM scored_logs GROUP BY device_id
"""

TOP_ATTACKING_DEVICES_SQL = scored_logs_cte() + """,
per_device AS (
  SELECT device_id, count(*) FILTER (WHERE status = 'ATTACK') AS attacks, count(*) AS messages
  FROM scored_logs GROUP BY device_id
),
ranked AS (
  SELECT CAST(rank() OVER (ORDER BY attacks DESC) AS INTEGER) AS "rank", device_id, attacks, messages
  FROM per_device WHERE attacks > 0
)
SELECT * FROM ranked WHERE "rank" <= 10
"""

TUNE_ATTACK_THRESHOLD_SQL = scored_logs_cte() + """,
e AS (SELECT score, "label" <> 'normal' AS is_attack FROM scored_logs WHERE "label" IS NOT NULL),
n AS (SELECT count(*) FILTER (WHERE NOT is_attack) AS normals, count(*) FILTER (WHERE is_attack) AS attacks FROM e),
t AS (
  SELECT DISTINCT score, count(*) FILTER (WHERE NOT is_attack) OVER w AS false_alarms,
         count(*) FILTER (WHERE is_attack) OVER w AS found
  FROM e WINDOW w AS (ORDER BY score DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
),
lowest AS (
  SELECT limit_percent, min({'s': score, 'f': false_alarms, 'a': found}) AS l
  FROM t, n, (VALUES (1), (5), (10), (20)) limits(limit_percent)
  WHERE normals > 0 AND false_alarms * 100 <= limit_percent * normals GROUP BY 1
)
SELECT limit_percent, l.s AS threshold, l.f / normals AS false_alarm_rate,
       CASE WHEN attacks > 0 THEN l.a / attacks END AS recall,
       CASE WHEN l.a + l.f > 0 THEN l.a / (l.a + l.f) END AS "precision"
FROM lowest, n
"""

FEATURE_DRIFT_SQL = None  # built below, one aggregate per numeric feature


def _feature_drift_sql() -> str:
    from connwatch import spec
    from connwatch.plans.sql_common import parsed_logs_cte, valid_inputs_sql
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, avg(CAST(\"{c}\" AS DOUBLE)) AS live_mean, "
        f"stddev_pop(CAST(\"{c}\" AS DOUBLE)) AS live_std FROM ok" for c in spec.NUMERIC)
    return f"""WITH {parsed_logs_cte()},
ok AS (SELECT * FROM lm WHERE device_id IS NOT NULL AND {valid_inputs_sql()}),
live AS ({unions})
SELECT s.column_name, l.live_mean, l.live_std, s.mean AS fitted_mean,
       (l.live_mean - s.mean) / CASE WHEN s.scale = 0 THEN 1.0 ELSE s.scale END AS shift,
       l.live_std / CASE WHEN s.scale = 0 THEN 1.0 ELSE s.scale END AS ratio
FROM scaler_stats s LEFT JOIN live l USING (column_name)
"""


FEATURE_DRIFT_SQL = _feature_drift_sql()


def _to_status_events_sql() -> str:
    from connwatch.plans.sql_common import linear_score_sql, parsed_logs_cte, valid_inputs_sql
    return f"""WITH {parsed_logs_cte()},
scorable AS (SELECT *, "partition" * 10000000000 + "offset" AS row_key FROM lm WHERE {valid_inputs_sql()}),
{linear_score_sql()}
SELECT lm."partition", lm."offset", lm.device_id, lm."timestamp",
       CASE WHEN sc.score > 0 THEN 'ATTACK' ELSE 'NORMAL' END AS status, lm."label" AS original_label
FROM lm LEFT JOIN scores sc ON sc.row_key = lm."partition" * 10000000000 + lm."offset"
"""


TO_STATUS_EVENTS_SQL = _to_status_events_sql()

EXPLAIN_ATTACK_VERDICTS_SQL = scored_logs_cte() + """,
added AS (
  SELECT n.row_key, n.feature,
         t.weight * ((n.x - s.mean) / CASE WHEN s.scale = 0 THEN 1.0 ELSE s.scale END) AS contribution
  FROM num_long n JOIN model_terms t ON t.term = 'numeric' AND t.feature = n.feature
  JOIN scaler_stats s ON s.column_name = n.feature
  UNION ALL
  SELECT b.row_key, b.feature, t.weight * b.x FROM bin_long b
  JOIN model_terms t ON t.term = 'binary' AND t.feature = b.feature
  UNION ALL
  SELECT c.row_key, c.feature, t.weight FROM cat_long c
  JOIN model_terms t ON t.term = 'category' AND t.feature = c.feature AND t.category_value = c.v
),
ranked AS (
  SELECT l."partition", l."offset", l.device_id, a.feature, a.contribution,
         row_number() OVER (PARTITION BY a.row_key ORDER BY a.contribution DESC, a.feature) AS rank
  FROM added a JOIN scored_logs l USING (row_key) WHERE l.status = 'ATTACK' AND a.contribution > 0
)
SELECT "partition", "offset", rank, device_id, feature, contribution FROM ranked WHERE rank <= 3
"""
