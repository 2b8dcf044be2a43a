"""Backfill writes by event date and replaces only the dates a run writes."""

from __future__ import annotations

from pyspark.sql import functions as F

from connwatch.plans import backfill
from connwatch.sources.tables import Tables


def test_rerun_replaces_only_written_dates(spark, small, scratch):
    t = Tables(spark, small)
    out, rej = f"{scratch}/scored", f"{scratch}/rejects"
    once = backfill.backfill_detection_job(t.log_messages(), t.scaler(), t.linear_model(), out, rej)
    first = once.collect()
    again = backfill.backfill_detection_job(t.log_messages(), t.scaler(), t.linear_model(), out, rej)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    day = next(r["event_date"] for r in first if r["event_date"] is not None)
    # A run over one day's messages leaves the other days as they were.
    one_day = backfill.backfill_rows(t.log_messages(), t.scaler(), t.linear_model()).where(
        F.col("event_date") == F.lit(day)).select("partition", "offset")
    subset = t.log_messages().join(one_day, ["partition", "offset"], "left_semi")
    after = backfill.backfill_detection_job(subset, t.scaler(), t.linear_model(), out, rej)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, first))
    assert spark.read.parquet(out).where(F.col("event_date") == F.lit(day)).count() == one_day.count()
