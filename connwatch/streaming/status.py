"""Streams over the status topic: decoding, archiving, per-minute counts, the status board."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch import session, spec
from connwatch.functions import timefmt
from connwatch.operators import parse, status
from connwatch.sources.tables import Tables
from connwatch.sources.topics import Topic, read_topic_stream
from connwatch.streaming import runner
from connwatch.streaming.runner import UpdatesTable

log = logging.getLogger(__name__)

# Micro-batches between snapshots of update-mode outputs.
COMPACT_EVERY = 50

STATUS_EVENT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()), T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("original_label", T.StringType()),
])


def _stream(spark, topic: Topic, checkpoint: str, starting_offsets: str, max_files_per_trigger=None) -> DataFrame:
    return read_topic_stream(spark, topic, checkpoint, starting_offsets, max_files_per_trigger)


def start_status_decoder(spark: SparkSession, topic: Topic, out: str, checkpoint: str,
                         starting_offsets: str = "latest", trigger: dict | None = None,
                         max_files_per_trigger: int | None = None):
    """Decode the status topic into a Parquet folder (exactly once via the file sink's log)."""
    s = parse.parse_status_messages(_stream(spark, topic, checkpoint, starting_offsets, max_files_per_trigger))
    w = s.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return runner.start(w, trigger)


def start_archive(spark: SparkSession, topic: Topic, out: str, checkpoint: str,
                  starting_offsets: str = "latest", trigger: dict | None = None,
                  max_files_per_trigger: int | None = None):
    """Archive decoded status events into a table partitioned by UTC arrival date.

    The file sink commits each micro-batch once in its log, so a restart from
    the checkpoint neither loses nor repeats rows.  Undecodable messages are
    counted per micro-batch as the observed metric ``undecodable``.
    """
    raw = _stream(spark, topic, checkpoint, starting_offsets, max_files_per_trigger)
    decoded = parse.parse_status_messages(raw, keep_unreadable=True)
    observed = decoded.observe("status_decoding", F.count_if(~F.col("readable")).alias("undecodable"),
                               F.count(F.lit(1)).alias("messages"))
    rows = observed.where("readable").drop("readable").withColumn("arrival_date", timefmt.utc_date("arrival"))
    w = (rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .partitionBy("arrival_date"))
    return runner.start(w, trigger)


def undecodable_per_batch(query) -> list[tuple[int, int]]:
    """(batch id, undecodable messages) from the progress of an archive query."""
    out = []
    for p in query.recentProgress:
        m = (p.observedMetrics or {}).get("status_decoding")
        if m is not None:
            out.append((p.batchId, int(m["undecodable"])))
    return out


def device_minutes(events: DataFrame) -> DataFrame:
    """ATTACK and NORMAL events per one-minute window of event time and device."""
    e = events.withColumn("event_time", timefmt.event_time("timestamp")).where(F.col("event_time").isNotNull())
    g = e.groupBy(F.window("event_time", "1 minute").alias("w"), "device_id").agg(
        F.count_if(F.col("status") == spec.STATUS_ATTACK).alias("attacks"),
        F.count_if(F.col("status") == spec.STATUS_NORMAL).alias("normals"))
    return g.select(F.col("w.start").alias("window_start"), "device_id", "attacks", "normals")


def minute_counts(per_device: DataFrame) -> DataFrame:
    """ATTACK and NORMAL events and distinct devices per minute, from ``device_minutes``."""
    return per_device.groupBy("window_start").agg(F.sum("attacks").alias("attacks"), F.sum("normals").alias("normals"),
                                                  F.count("device_id").alias("devices"))


DEVICE_MINUTE_KEYS = ["window_start", "device_id"]
DEVICE_MINUTE_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                                     T.StructField("device_id", T.StringType()),
                                     T.StructField("attacks", T.LongType()), T.StructField("normals", T.LongType())])


def start_minute_counts(spark: SparkSession, topic: Topic, out: str, checkpoint: str,
                        starting_offsets: str = "latest", trigger: dict | None = None,
                        max_files_per_trigger: int | None = None):
    """Verdict counts per minute and device, updated after each micro-batch; state is checkpointed.

    No watermark: every event counts however late it arrives, so the state
    keeps one small row per device and minute of event time seen.  Readers add
    the devices up with ``minute_counts``.
    """
    ev = parse.parse_status_messages(_stream(spark, topic, checkpoint, starting_offsets, max_files_per_trigger))
    table = UpdatesTable(out, DEVICE_MINUTE_KEYS, DEVICE_MINUTE_SCHEMA, compact_every=COMPACT_EVERY)
    w = (device_minutes(ev).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(table.write_batch))
    return runner.start(w, trigger)


BOARD_STATE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("timestamp", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("original_label", T.StringType()),
    T.StructField("first_arrival", T.TimestampType()),
])


def board_state(events: DataFrame) -> DataFrame:
    s = status.last_arrivals(events)
    return s.select("device_id", "last.timestamp", "last.status", "last.original_label",
                    F.col("first.arrival").alias("first_arrival"))


def board_view(states: DataFrame, zone: str = "UTC") -> DataFrame:
    """Display fields of the board: status class and the event time shown in ``zone``."""
    return states.select("device_id", "timestamp", "status", "original_label",
                         F.lower("status").alias("status_class"),
                         timefmt.local_time_text("timestamp", zone).alias("shown_time"), "first_arrival")


def start_status_board(spark: SparkSession, topic: Topic, out: str, checkpoint: str,
                       starting_offsets: str = "latest", trigger: dict | None = None,
                       max_files_per_trigger: int | None = None):
    """Per-device last-arriving event, kept in checkpointed state; changed rows emitted per batch."""
    ev = parse.parse_status_messages(_stream(spark, topic, checkpoint, starting_offsets, max_files_per_trigger))
    table = UpdatesTable(out, ["device_id"], BOARD_STATE_SCHEMA, compact_every=COMPACT_EVERY)
    w = (board_state(ev).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(table.write_batch))
    return runner.start(w, trigger)


# ---- runs over the stored status topic ----------------------------------------------------

def _run(spark, tables_dir, job, starter, **kw):
    t = Tables(spark, tables_dir)
    folder = session.run_folder(spark, job)
    q = starter(spark, t.status_topic, f"{folder}/out", f"{folder}/checkpoint", starting_offsets="earliest",
                trigger=runner.trigger_options(available_now=True), **kw)
    runner.run_until_done(q)
    return folder, q


def read_status_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, _ = _run(spark, tables_dir, "read_status_stream", start_status_decoder)
    return spark.read.schema(STATUS_EVENT_SCHEMA).parquet(f"{folder}/out")


def archive_status_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, q = _run(spark, tables_dir, "archive_status_events", start_archive)
    for batch_id, n in undecodable_per_batch(q):
        log.info("status archive batch %d: %d undecodable messages", batch_id, n)
    schema = T.StructType(list(STATUS_EVENT_SCHEMA.fields) + [T.StructField("arrival_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{folder}/out")


def attack_counts_per_minute_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder, _ = _run(spark, tables_dir, "attack_counts_per_minute", start_minute_counts)
    return minute_counts(UpdatesTable(f"{folder}/out").latest(spark, DEVICE_MINUTE_SCHEMA, DEVICE_MINUTE_KEYS))


def device_status_board_table(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    folder, _ = _run(spark, tables_dir, "device_status_board", start_status_board)
    states = UpdatesTable(f"{folder}/out").latest(spark, BOARD_STATE_SCHEMA, ["device_id"])
    return board_view(states, zone)
