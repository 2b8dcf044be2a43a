"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["log_messages", "status_messages", "live_status_messages", "conn_records", "conn_csv_lines",
          "scaler_stats", "model_terms"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and not (a and a[0] in ("ts", "nan", "b")):
        return all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, tables_dir: str, tol: float = 1e-9, round_digits: int = 9):
    """Assert equal multisets of rows (floats compared with a relative tolerance)."""
    con = duck(tables_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    spark_rows = spark_df.select(*cols).collect()
    got = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(a, b, tol) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(got)
