"""Reference SQL fragments (DuckDB dialect) restating the parsing rules in plain SQL.

They are an independent statement of what the jobs compute, used to check
them: each ``*_SQL`` constant beside a job reads the stored tables as views
named after them.  The fragments are generated from the feature spec so the
41-column layout is not written out again.
"""

from __future__ import annotations

from connwatch import spec

_INT_MAX = "9223372036854775807"


def _json_field(path: str, kind: str, guard: str = "is_obj") -> str:
    t = f"json_type(j, '{path}')"
    v = f"json_extract(j, '{path}')"
    if kind == "int":
        return (f"CASE WHEN {guard} AND {t} = 'BIGINT' THEN TRY_CAST({v} AS BIGINT) "
                f"WHEN {guard} AND {t} = 'UBIGINT' AND TRY_CAST({v} AS HUGEINT) <= {_INT_MAX} "
                f"THEN TRY_CAST({v} AS BIGINT) END")
    if kind == "rate":
        return f"CASE WHEN {guard} AND {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE) END"
    return f"CASE WHEN {guard} AND {t} = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


def _bad_field(path: str, kind: str) -> str:
    t = f"json_type(j, '{path}')"
    if kind == "int":
        return (f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({t} = 'BIGINT' OR ({t} = 'UBIGINT' AND "
                f"TRY_CAST(json_extract(j, '{path}') AS HUGEINT) <= {_INT_MAX})))")
    if kind == "rate":
        return f"({t} IS NOT NULL AND {t} NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))"
    return "FALSE"


def parsed_logs_cte(source: str = "log_messages") -> str:
    """CTEs ``lm_text`` and ``lm`` (one flat row per message, with arrival, has_features, corrupt)."""
    feats = ",\n    ".join(f'{_json_field(f"$.features.{n}", k)} AS "{n}"' for n, k in spec.FEATURE_KINDS)
    label = _json_field("$.features.label", "str")
    bad = " OR ".join(_bad_field(f"$.features.{n}", k) for n, k in spec.FEATURE_KINDS)
    return f"""lm_text AS (
  SELECT "partition", "offset", "timestamp" AS arrival, value,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt
  FROM {source}
), lm_obj AS (
  SELECT *, coalesce(octet_length(value) > 0 AND json_valid(txt), FALSE) AS is_json
  FROM lm_text
), lm_valid AS (
  SELECT *, CASE WHEN is_json THEN txt END AS jv FROM lm_obj
), lm_guard AS (
  SELECT *, coalesce(json_type(jv) = 'OBJECT', FALSE) AS is_obj FROM lm_valid
), lm_json AS (
  SELECT *, CASE WHEN is_obj THEN jv END AS j FROM lm_guard
), lm AS (
  SELECT "partition", "offset", arrival, value, txt,
    {_json_field('$.timestamp', 'str')} AS "timestamp",
    {_json_field('$.device_id', 'str')} AS device_id,
    coalesce(is_obj AND json_type(j, '$.features') = 'OBJECT', FALSE) AS has_features,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN FALSE
         WHEN NOT is_obj THEN TRUE
         WHEN json_type(j, '$.features') IS NULL OR json_type(j, '$.features') = 'NULL' THEN FALSE
         WHEN json_type(j, '$.features') <> 'OBJECT' THEN TRUE
         ELSE coalesce({bad}, FALSE) END AS corrupt,
    {feats},
    {label} AS "label"
  FROM lm_json
)"""


def valid_inputs_sql(alias: str = "") -> str:
    """SQL condition: all 41 inputs present and not NaN."""
    p = f"{alias}." if alias else ""
    parts = []
    for n, k in spec.FEATURE_KINDS:
        parts.append(f'{p}"{n}" IS NOT NULL')
        if k == "rate":
            parts.append(f'NOT isnan({p}"{n}")')
    return " AND ".join(parts)


def linear_score_sql() -> str:
    """SQL expression of the fixed linear score over views scaler_stats and model_terms.

    Needs CTE ``scorable`` with a ``row_key``; yields CTE ``scores`` (row_key, score).
    """
    numeric_unpivot = " UNION ALL ".join(
        f"SELECT row_key, '{c}' AS feature, CAST(\"{c}\" AS DOUBLE) AS x FROM scorable" for c in spec.NUMERIC)
    binary_unpivot = " UNION ALL ".join(
        f"SELECT row_key, '{c}' AS feature, CAST(\"{c}\" AS DOUBLE) AS x FROM scorable" for c in spec.BINARY)
    cat_unpivot = " UNION ALL ".join(
        f"SELECT row_key, '{c}' AS feature, \"{c}\" AS v FROM scorable" for c in spec.CATEGORICAL)
    return f"""num_long AS ({numeric_unpivot}),
bin_long AS ({binary_unpivot}),
cat_long AS ({cat_unpivot}),
parts AS (
  SELECT n.row_key, t.weight * ((n.x - s.mean) / CASE WHEN s.scale = 0 THEN 1.0 ELSE s.scale END) AS p
  FROM num_long n JOIN model_terms t ON t.term = 'numeric' AND t.feature = n.feature
  JOIN scaler_stats s ON s.column_name = n.feature
  UNION ALL
  SELECT b.row_key, t.weight * b.x FROM bin_long b JOIN model_terms t ON t.term = 'binary' AND t.feature = b.feature
  UNION ALL
  SELECT c.row_key, t.weight FROM cat_long c JOIN model_terms t
    ON t.term = 'category' AND t.feature = c.feature AND t.category_value = c.v
  UNION ALL
  SELECT row_key, (SELECT weight FROM model_terms WHERE term = 'intercept') FROM scorable
),
scores AS (SELECT row_key, sum(p) AS score FROM parts GROUP BY row_key)"""


def scored_logs_cte() -> str:
    """CTEs through ``scored_logs``: scorable messages with score, prediction and status."""
    return f"""WITH {parsed_logs_cte()},
scorable AS (
  SELECT *, "partition" * 10000000000 + "offset" AS row_key FROM lm
  WHERE device_id IS NOT NULL AND {valid_inputs_sql()}
),
{linear_score_sql()},
scored_logs AS (
  SELECT s.*, sc.score, CASE WHEN sc.score > 0 THEN 1 ELSE 0 END AS prediction,
         CASE WHEN sc.score > 0 THEN 'ATTACK' ELSE 'NORMAL' END AS status
  FROM scorable s JOIN scores sc USING (row_key)
)"""
