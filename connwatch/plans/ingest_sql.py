"""Reference SQL (DuckDB) for the CSV loading jobs of ``ingest``."""

from connwatch import spec

_PATTERN = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"

CSV_ROWS_CTE = "csv_rows AS (SELECT file_name, line_no, " + ", ".join(
    f"nullif(CASE WHEN len(f) >= {i + 1} THEN f[{i + 1}] END, '') AS \"{c}\""
    for i, c in enumerate(spec.RECORD_COLUMNS)) + """ FROM (
  SELECT file_name, line_no, string_split(t, ',') AS f FROM (
    SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM conn_csv_lines) WHERE t <> ''))"""


def _ok(c: str) -> str:
    f = f'"{c}"'
    number = f"regexp_matches({f}, {_PATTERN})"
    if c in spec.INTEGER_FEATURES:
        d = f"TRY_CAST({f} AS DECIMAL(38,10))"
        number += f" AND {d} = floor({d}) AND TRY_CAST(floor({d}) AS BIGINT) IS NOT NULL"
    return f"({f} IS NULL OR {f} = '' OR {f} = 'NA' OR coalesce({number}, FALSE))"


READ_CONNECTIONS_CSV_SQL = f"WITH {CSV_ROWS_CTE} SELECT * FROM csv_rows"

CSV_PARSE_ERRORS_SQL = f"WITH {CSV_ROWS_CTE} " + " UNION ALL ".join(
    f"SELECT file_name, line_no, '{c}' AS column_name, \"{c}\" AS value FROM csv_rows WHERE NOT {_ok(c)}"
    for c in spec.NUMBER_FEATURES)


def typed_sql(c: str) -> str:
    f = f'"{c}"'
    if c in spec.INTEGER_FEATURES:
        return f"CASE WHEN {f} IS NULL OR {f} = 'NA' THEN NULL ELSE CAST(floor(TRY_CAST({f} AS DECIMAL(38,10))) AS BIGINT) END AS {f}"
    if c in spec.RATE_FEATURES:
        return f"CASE WHEN {f} IS NULL OR {f} = 'NA' THEN NULL ELSE TRY_CAST({f} AS DOUBLE) END AS {f}"
    return f


BAD_FILES_SQL = " UNION ".join(f"SELECT file_name FROM csv_rows WHERE NOT {_ok(c)}" for c in spec.NUMBER_FEATURES)

LOAD_CONNECTION_CSV_SQL = f"""WITH {CSV_ROWS_CTE}, bad AS ({BAD_FILES_SQL})
SELECT file_name, line_no, {", ".join(typed_sql(c) for c in spec.FEATURES)},
       CASE WHEN "label" = 'NA' THEN NULL ELSE "label" END AS "label"
FROM csv_rows WHERE file_name NOT IN (SELECT file_name FROM bad)
"""
