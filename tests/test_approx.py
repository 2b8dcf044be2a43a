"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from connwatch.functions import timefmt
from connwatch.operators import parse, records, traffic
from connwatch.sources.tables import Tables


def test_distinct_devices_per_hour_within_five_percent(spark, medium):
    msgs = Tables(spark, medium).log_messages()
    approx = traffic.approx_distinct_devices_per_hour(msgs)
    flat = parse.flatten_log_events(msgs, keep=("arrival",)).where(F.col("device_id").isNotNull())
    exact = flat.groupBy(timefmt.hour_floor("arrival").alias("hour")).agg(F.countDistinct("device_id").alias("n"))
    j = approx.join(exact, "hour", "full_outer")
    assert j.where(F.col("devices").isNull() | F.col("n").isNull()).count() == 0
    assert j.where(F.abs(F.col("devices") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_feature_quantiles_rank_error(spark, medium):
    conn = Tables(spark, medium).conn_records()
    q = {(r["column_name"], r["class"]): r for r in records.approx_feature_quantiles(conn).collect()}
    for (col, cls), r in q.items():
        vals = sorted(x[0] for x in conn.where(records.class_of() == cls).select(col).where(F.col(col).isNotNull())
                      .collect())
        n = len(vals)
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)]:
            v = r[name]
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (col, cls, name)
