"""Streams over the log topic: raw delivery, running class totals, copies, reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch import session, spec
from connwatch.operators import parse, traffic
from connwatch.sources.tables import Tables
from connwatch.sources.topics import Topic, read_topic_stream
from connwatch.streaming import runner
from connwatch.streaming.runner import UpdatesTable

RAW_SCHEMA = "partition int, offset bigint, arrival timestamp, value_text string"


def start_log_reader(spark: SparkSession, topic: Topic, out: str, checkpoint: str,
                     starting_offsets: str = "latest", trigger: dict | None = None,
                     max_files_per_trigger: int | None = None):
    """Deliver each message as text with partition, offset and arrival, exactly once to a folder."""
    s = parse.read_log_messages_text(read_topic_stream(spark, topic, checkpoint, starting_offsets,
                                                       max_files_per_trigger))
    w = s.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return runner.start(w, trigger)


def class_totals(messages: DataFrame) -> DataFrame:
    """Messages, normal, attack and unlabelled totals (unreadable messages are unlabelled)."""
    f = parse.flatten_log_events(messages).select(spec.LABEL)
    lab = F.col(spec.LABEL)
    return f.agg(F.count(F.lit(1)).alias("messages"), F.count_if(lab == spec.NORMAL_LABEL).alias("normal"),
                 F.count_if(lab.isNotNull() & (lab != spec.NORMAL_LABEL)).alias("attack"),
                 F.count_if(lab.isNull()).alias("unlabelled"))


TOTALS_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in ("messages", "normal", "attack", "unlabelled")])


def start_class_totals(spark: SparkSession, topic: Topic, out: str, checkpoint: str,
                       starting_offsets: str = "latest", trigger: dict | None = None,
                       max_files_per_trigger: int | None = None):
    """Running totals in checkpointed state, emitted after every micro-batch."""
    s = read_topic_stream(spark, topic, checkpoint, starting_offsets, max_files_per_trigger)
    table = UpdatesTable(out)
    w = (class_totals(s).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(table.write_batch))
    return runner.start(w, trigger)


DEDUPE_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("_payload", T.StringType()),
                              T.StructField("offset", T.LongType()), T.StructField("copies", T.LongType())])


def start_dedupe(spark: SparkSession, topic: Topic, out: str, checkpoint: str, starting_offsets: str = "latest",
                 trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Copies per payload and partition, kept in state keyed by payload digest."""
    s = read_topic_stream(spark, topic, checkpoint, starting_offsets, max_files_per_trigger)
    k = s.select("partition", "offset", traffic.payload_key("value").alias("_payload"))
    g = k.groupBy("partition", "_payload").agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"))
    table = UpdatesTable(out, ["partition", "_payload"], DEDUPE_SCHEMA, compact_every=50)
    w = g.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.write_batch)
    return runner.start(w, trigger)


def first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    return UpdatesTable(out).latest(spark, DEDUPE_SCHEMA, ["partition", "_payload"]).drop("_payload")


def _run(spark, tables_dir, job, starter):
    t = Tables(spark, tables_dir)
    folder = session.run_folder(spark, job)
    q = starter(spark, t.log_topic, f"{folder}/out", f"{folder}/checkpoint", starting_offsets="earliest",
                trigger=runner.trigger_options(available_now=True))
    runner.run_until_done(q)
    return folder


def read_log_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _run(spark, tables_dir, "read_log_stream", start_log_reader)
    return spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/out")


def streaming_class_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = _run(spark, tables_dir, "streaming_class_counts", start_class_totals)
    return UpdatesTable(f"{folder}/out").latest(spark, TOTALS_SCHEMA, [])
