"""Generated log events parse back through the log parser and keep their source rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from connwatch import spec
from connwatch.operators import parse
from connwatch.plans import generation
from connwatch.sources.tables import Tables
from connwatch.sources.topics import Topic


def test_generated_events_round_trip(spark, medium, scratch):
    conn = Tables(spark, medium).conn_records()
    when = datetime(2026, 3, 2, 12, 0, 0, 250000, tzinfo=timezone.utc)
    n = 4000
    events = generation.generate_log_events_job(conn, Topic(spec.LOG_TOPIC, path=f"{scratch}/topic"),
                                                f"{scratch}/totals", n=n, n_devices=12, event_time=when)
    assert events.count() == n
    topic = spark.read.parquet(f"{scratch}/topic")
    flat = parse.flatten_log_events(topic).withColumnRenamed("offset", "draw_id")
    assert flat.where(F.col("timestamp") != "2026-03-02T12:00:00.250000+00:00").count() == 0
    devices = {r[0] for r in flat.select("device_id").distinct().collect()}
    assert devices <= {f"device_{i:03d}" for i in range(1, 13)}
    share = events.where("synthetic").count() / n
    assert abs(share - 0.5) <= 4 / math.sqrt(n)
    plain = flat.join(events.where(~F.col("synthetic")).select("draw_id", "record_id"), "draw_id")
    src = conn.select("record_id", *spec.RECORD_COLUMNS)
    assert plain.select("record_id", *spec.RECORD_COLUMNS).subtract(src).count() == 0  # draws repeat records
    totals = spark.read.parquet(f"{scratch}/totals").orderBy(F.col("draw_id").desc()).first()
    assert totals["normal_so_far"] + totals["attack_so_far"] == n
