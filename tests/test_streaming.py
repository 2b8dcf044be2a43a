"""Streams equal batch: several micro-batches, a stop and a restart from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.operators import parse, status
from connwatch.plans import device_state
from connwatch.sources.tables import Tables


def _write_chunks(spark, messages, folder, n, first, last):
    """Write files first..last-1 of n offset-ordered chunks of a topic dump into folder."""
    pdf = messages.toPandas().sort_values(["offset", "partition"]).reset_index(drop=True)
    size = -(-len(pdf) // n)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        part = pdf.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(part, spec.TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/_stage{i}")
        src = [f for f in os.listdir(f"{folder}/_stage{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_stage{i}/{src}", f"{folder}/chunk-{i:03d}.parquet")


def test_device_state_merge_is_idempotent(spark, small, scratch):
    t = Tables(spark, small)
    events = parse.parse_status_messages(t.status_messages())
    ordered = events.withColumn("_q", F.percent_rank().over(Window.orderBy("arrival", "partition", "offset")))
    batches = [ordered.where((F.col("_q") >= lo) & (F.col("_q") < hi)).drop("_q") for lo, hi in
               [(0, 0.3), (0.3, 0.7), (0.7, 1.01)]]
    table = device_state.DeviceStateTable(spark, f"{scratch}/state", snapshot_every=1)
    assert table.apply(batches[0], 0) and table.apply(batches[1], 1)
    touched = spark.read.parquet(f"{scratch}/state/batch_id=1").select("device_id")
    assert touched.exceptAll(batches[1].select("device_id").distinct()).count() == 0  # writes only what it changed
    assert not table.apply(batches[1], 1)
    assert table.apply(batches[2], 2)
    assert not table.apply(batches[0], 0)
    got = table.current()
    last = status.last_arrivals(events).select(
        "device_id", "last.timestamp", "last.status", "last.original_label",
        F.col("last.arrival").alias("last_arrival"), F.col("events").alias("updates"))
    assert got.exceptAll(last.select(*got.columns)).count() == 0 and got.count() == last.count()
