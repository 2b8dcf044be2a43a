"""Reference SQL (DuckDB) for ``repair``: the fields of every rejected message as rows, read feature by feature."""

from connwatch import spec
from connwatch.plans.logs_sql import QUARANTINE_LOG_MESSAGES_SQL
from connwatch.plans.sql_common import linear_score_sql, valid_inputs_sql

_KINDS = ", ".join(f"('{name}', '{kind}')" for name, kind in spec.FEATURE_KINDS)
_READ_AS = {"int": "whole", "rate": "number", "str": "word"}
_WIDE = ",\n    ".join(f"max({_READ_AS[kind]}) FILTER (WHERE feature = '{name}') AS \"{name}\""
                       for name, kind in spec.FEATURE_KINDS)

REPAIR_REJECTED_MESSAGES_SQL = f"""WITH q AS ({QUARANTINE_LOG_MESSAGES_SQL.strip()}),
bad AS (SELECT row_number() OVER () AS row_key, "partition", "offset", value_text AS j FROM q WHERE reason = 'bad_input'),
names AS (SELECT row_key, j, unnest(json_keys(j, '$.features')) AS name FROM bad),
fields AS (SELECT row_key, name, json_extract(j, '$.features."' || name || '"') AS v FROM names),
kinds(feature, kind) AS (VALUES {_KINDS}),
matches AS (
  SELECT row_key, feature, kind, v, name = feature AS exact,
         count(*) OVER (PARTITION BY row_key, feature) AS alike,
         bool_or(name = feature) OVER (PARTITION BY row_key, feature) AS has_exact
  FROM fields JOIN kinds ON lower(name) = lower(feature)
),
chosen AS (
  SELECT row_key, feature, CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END AS word,
         CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v AS VARCHAR)
              WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$'),
                '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN json_extract_string(v, '$') END AS digits
  FROM matches WHERE exact OR (NOT has_exact AND alike = 1)
),
numbers AS (SELECT *, TRY_CAST(digits AS DOUBLE) AS number FROM chosen),
read AS (
  SELECT *, CASE WHEN regexp_full_match(digits, '-?[0-9]+') THEN TRY_CAST(digits AS BIGINT)
                 WHEN number = trunc(number) THEN TRY_CAST(number AS BIGINT) END AS whole
  FROM numbers
),
wide AS (
  SELECT row_key,
    {_WIDE}
  FROM read GROUP BY row_key
),
scorable AS (SELECT * FROM wide WHERE {valid_inputs_sql()}),
{linear_score_sql()}
SELECT "partition", "offset", json_extract_string(j, '$.device_id') AS device_id,
       CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
       CASE WHEN score > 0 THEN 'ATTACK' ELSE 'NORMAL' END AS status,
       CASE WHEN json_type(j, '$.features.label') = 'VARCHAR'
            THEN json_extract_string(j, '$.features.label') END AS original_label
FROM bad JOIN scores USING (row_key)
"""
