"""Small builders for hand-made test rows."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from connwatch import spec

BASE = datetime(2026, 3, 2, 0, 0, 0, tzinfo=timezone.utc)


def record(**overrides) -> dict:
    """A made-up normal connection record for tests; fields can be overridden."""
    r = {}
    for name, kind in spec.FEATURE_KINDS:
        r[name] = 0 if kind == "int" else (0.5 if kind == "rate" else None)
    r.update(protocol_type="tcp", service="http", flag="SF", src_bytes=200, dst_bytes=1000, count=3, srv_count=3,
             logged_in=1, label="normal")
    r.update(overrides)
    return r


def topic_rows(spark: SparkSession, values: list, partition: int = 0, start: datetime = BASE,
               step: timedelta = timedelta(seconds=1)) -> DataFrame:
    """Messages in the topic layout; values are bytes, str or dicts (encoded as JSON)."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        elif isinstance(v, str):
            v = v.encode()
        rows.append((None, bytearray(v) if v is not None else None, "t", partition, i, start + i * step, 0))
    return spark.createDataFrame(rows, spec.TOPIC_SCHEMA)


def log_event(device="device_001", ts="2026-03-02T00:00:00.100000+00:00", **features) -> dict:
    return {"timestamp": ts, "device_id": device, "features": record(**features)}


def status_event(device, ts, status, label) -> dict:
    return {"device_id": device, "timestamp": ts, "status": status, "original_label": label}
