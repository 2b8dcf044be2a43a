"""Reference SQL (DuckDB) for the labelled-table jobs of ``records``."""

from connwatch import spec
from connwatch.plans.sql_common import linear_score_sql, valid_inputs_sql

_CLASS = "CASE WHEN \"label\" IS NOT DISTINCT FROM 'normal' THEN 'normal' ELSE 'attack' END"
_RECORD = ", ".join(f'"{c}"' for c in spec.RECORD_COLUMNS)

SPLIT_BY_CLASS_SQL = f'SELECT record_id, "label", {_CLASS} AS class FROM conn_records'

CLASS_COUNTS_SQL = f"""SELECT count(*) AS total, count(*) FILTER (WHERE {_CLASS} = 'normal') AS normal,
       count(*) FILTER (WHERE {_CLASS} = 'attack') AS attack FROM conn_records"""

_CAT_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, {_CLASS} AS class FROM conn_records" for c in spec.CATEGORICAL)

CATEGORY_DOMAINS_SQL = f"""WITH p AS ({_CAT_PAIRS})
SELECT column_name, list_sort(list(DISTINCT value)) AS domain, CAST(count(DISTINCT value) AS INTEGER) AS n_values
FROM p WHERE value IS NOT NULL GROUP BY column_name
"""

CATEGORY_FREQUENCIES_SQL = f"""WITH p AS ({_CAT_PAIRS}),
g AS (SELECT column_name, value, class, count(*) AS "rows" FROM p GROUP BY ALL)
SELECT column_name, value, class, "rows", "rows" / sum("rows") OVER (PARTITION BY column_name, class) AS share FROM g
"""

LABEL_VALUE_AUDIT_SQL = """WITH g AS (SELECT "label", count(*) AS "rows" FROM conn_records GROUP BY "label")
SELECT "label", "rows", lower(regexp_replace("label", '^[ \\t]+|[ \\t]+$', '', 'g')) AS clean_label,
       coalesce("label" = lower(regexp_replace("label", '^[ \\t]+|[ \\t]+$', '', 'g')), FALSE) AS is_clean
FROM g
"""

_FEATURES = ", ".join(f'"{c}"' for c in spec.FEATURES)

DEDUPE_LABELLED_RECORDS_SQL = f"""WITH r AS (
  SELECT record_id, lower(regexp_replace("label", '^[ \\t]+|[ \\t]+$', '', 'g')) AS said,
         min(record_id) OVER (PARTITION BY {_FEATURES}) AS first_id
  FROM conn_records
),
votes AS (SELECT first_id, said, count(*) AS n FROM r WHERE said IS NOT NULL GROUP BY ALL),
won AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY first_id ORDER BY n DESC, said) = 1),
sizes AS (SELECT first_id, count(*) AS copies, count(said) AS voters FROM r GROUP BY first_id)
SELECT c.record_id, {_FEATURES}, won.said AS "label", copies, coalesce(voters - won.n, 0) AS disagreeing
FROM sizes JOIN conn_records c ON c.record_id = sizes.first_id LEFT JOIN won ON won.first_id = sizes.first_id
"""

FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"count(DISTINCT \"{c}\") AS distinct_values, CAST(min(\"{c}\") AS DOUBLE) AS min_value, "
    f"CAST(max(\"{c}\") AS DOUBLE) AS max_value, avg(CAST(\"{c}\" AS DOUBLE)) AS mean FROM conn_records"
    for c in spec.NUMBER_FEATURES)

RUNNING_CLASS_COUNTS_SQL = f"""SELECT record_id,
  sum(CASE WHEN {_CLASS} = 'normal' THEN 1 ELSE 0 END) OVER w AS normal_so_far,
  sum(CASE WHEN {_CLASS} = 'attack' THEN 1 ELSE 0 END) OVER w AS attack_so_far
FROM conn_records WINDOW w AS (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STANDARDIZE_FEATURES_SQL = "WITH s AS (SELECT * FROM scaler_stats) SELECT record_id, " + ", ".join(
    f"(CAST(\"{c}\" AS DOUBLE) - (SELECT mean FROM s WHERE column_name = '{c}')) / "
    f"(SELECT CASE WHEN scale = 0 THEN 1.0 ELSE scale END FROM s WHERE column_name = '{c}') AS \"{c}\""
    for c in spec.NUMERIC) + ", " + ", ".join(f'"{c}"' for c in spec.BINARY + spec.CATEGORICAL + [spec.LABEL]) + \
    " FROM conn_records"

_SCORED_RECORDS = f"""WITH scorable AS (SELECT *, record_id AS row_key FROM conn_records WHERE {valid_inputs_sql()}),
{linear_score_sql()},
pred AS (
  SELECT r.*, sc.score, CASE WHEN sc.score IS NULL THEN NULL WHEN sc.score > 0 THEN 1 ELSE 0 END AS prediction
  FROM conn_records r LEFT JOIN scores sc ON sc.row_key = r.record_id
)"""

PREDICT_ATTACK_SQL = _SCORED_RECORDS + f"\nSELECT record_id, {_RECORD}, score, CAST(prediction AS INTEGER) AS prediction FROM pred"

FIXED_MODEL_METRICS_SQL = _SCORED_RECORDS + """,
m AS (
  SELECT count(*) AS "rows",
         count(*) FILTER (WHERE prediction = 1 AND "label" <> 'normal') AS tp,
         count(*) FILTER (WHERE prediction = 1 AND "label" = 'normal') AS fp,
         count(*) FILTER (WHERE prediction = 0 AND "label" = 'normal') AS tn,
         count(*) FILTER (WHERE prediction = 0 AND "label" <> 'normal') AS fn
  FROM pred WHERE prediction IS NOT NULL AND "label" IS NOT NULL
)
SELECT "rows", tp, fp, tn, fn,
       CASE WHEN "rows" > 0 THEN (tp + tn) / "rows" END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS "precision",
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM m
"""

FIT_SCALER_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, avg(CAST(\"{c}\" AS DOUBLE)) AS mean, "
    f"var_pop(CAST(\"{c}\" AS DOUBLE)) AS var, CASE WHEN var_pop(CAST(\"{c}\" AS DOUBLE)) = 0 THEN 1.0 "
    f"ELSE sqrt(var_pop(CAST(\"{c}\" AS DOUBLE))) END AS scale, count(\"{c}\") AS n_samples_seen FROM conn_records"
    for i, c in enumerate(spec.NUMERIC))
