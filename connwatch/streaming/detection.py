"""The detection service: score the log topic as a stream and publish verdicts.

Each micro-batch is parsed once and kept for its three outputs:

* status events, published as UTF-8 JSON (nulls kept) to the status topic,
  or written to a folder exactly once per batch id;
* rejects: every message that cannot be scored, with one reason;
* audit lines: one readable line per event with the micro-batch id.

The scaler and the model are read when the job starts and are literals of the
scoring projection, so verdicts do not depend on how the stream is batched.
A failed publish fails the micro-batch; it is replayed from the checkpoint on
restart, and folder outputs overwrite the replayed batch's folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session
from connwatch.functions import codec
from connwatch.operators import parse, scoring, traffic
from connwatch.plans import detection
from connwatch.sources.tables import Tables
from connwatch.sources.topics import Topic, read_topic_stream, write_topic
from connwatch.streaming import runner
from connwatch.streaming.runner import MICRO_BATCH


@dataclass(frozen=True)
class DetectionOutputs:
    """Where the service writes.  ``status_topic`` with servers publishes to Kafka."""

    events: str
    rejects: str
    audit: str | None = None
    status_topic: Topic | None = None


def audit_line(batch_id: int) -> F.Column:
    """'[BATCH b] Device=d | Time=t | Prediction=s | Original Label=l' (None for a null)."""
    def text(c):
        return F.coalesce(F.col(c), F.lit("None"))
    return F.format_string("[BATCH %d] Device=%s | Time=%s | Prediction=%s | Original Label=%s",
                           F.lit(int(batch_id)), text("device_id"), text("timestamp"), text("status"),
                           text("original_label"))


def process_batch(batch: DataFrame, batch_id: int, scaler: scoring.Scaler, model: scoring.LinearModel,
                  outputs: DetectionOutputs) -> None:
    parsed = parse.with_parsed_event(batch).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = detection.scored_parsed(parsed, scaler, model, keep=())
        events = scoring.to_status_events(scored)
        events = events.withColumn("value", codec.status_event_json())
        if outputs.status_topic is not None and outputs.status_topic.is_kafka:
            write_topic(events.select("value"), outputs.status_topic)
        events.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").parquet(
            f"{outputs.events}/{MICRO_BATCH}={int(batch_id)}")
        rejects = traffic.quarantine_parsed(parsed)
        rejects.write.mode("overwrite").parquet(f"{outputs.rejects}/{MICRO_BATCH}={int(batch_id)}")
        if outputs.audit:
            lines = events.select("partition", "offset", F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
                                  audit_line(batch_id).alias("line"))
            lines.write.mode("overwrite").parquet(f"{outputs.audit}/{MICRO_BATCH}={int(batch_id)}")
            lines.select("line").write.mode("overwrite").text(f"{outputs.audit}_text/{MICRO_BATCH}={int(batch_id)}")
    finally:
        parsed.unpersist()


def start_detection(spark: SparkSession, log_topic: Topic, outputs: DetectionOutputs, scaler: scoring.Scaler,
                    model: scoring.LinearModel, checkpoint: str, starting_offsets: str = "latest",
                    trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the detection stream; returns the running StreamingQuery."""
    stream = read_topic_stream(spark, log_topic, checkpoint, starting_offsets, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(df, bid, scaler, model, outputs)))
    return runner.start(writer, trigger)


EVENT_COLUMNS = ["partition", "offset", "device_id", "timestamp", "status", "original_label"]


def read_events(spark: SparkSession, outputs: DetectionOutputs) -> DataFrame:
    schema = ("partition int, offset bigint, device_id string, timestamp string, status string, "
              "original_label string, value binary, batch_id bigint, micro_batch bigint")
    if not session.list_children(spark, outputs.events):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(outputs.events)


def _run_on_stored_topic(spark: SparkSession, tables_dir: str, job: str, audit: bool = False) -> DetectionOutputs:
    t = Tables(spark, tables_dir)
    folder = session.run_folder(spark, job)
    outputs = DetectionOutputs(f"{folder}/events", f"{folder}/rejects", f"{folder}/audit" if audit else None)
    q = start_detection(spark, t.log_topic, outputs, t.scaler(), t.linear_model(), f"{folder}/checkpoint",
                        starting_offsets="earliest", trigger=runner.trigger_options(available_now=True))
    runner.run_until_done(q)
    return outputs


def streaming_detection_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status events of the detection stream run over the whole stored log topic."""
    out = _run_on_stored_topic(spark, tables_dir, "streaming_detection")
    return read_events(spark, out).select(*EVENT_COLUMNS)


def write_status_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON status documents the detection stream published, by source message."""
    out = _run_on_stored_topic(spark, tables_dir, "write_status_stream")
    return read_events(spark, out).select("partition", "offset", "value")


def prediction_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit lines the detection stream wrote, by source message."""
    out = _run_on_stored_topic(spark, tables_dir, "prediction_audit", audit=True)
    schema = "partition int, offset bigint, batch_id bigint, line string, micro_batch bigint"
    if not session.list_children(spark, out.audit):
        return spark.createDataFrame([], schema).drop("micro_batch")
    return spark.read.schema(schema).parquet(out.audit).drop("micro_batch")
