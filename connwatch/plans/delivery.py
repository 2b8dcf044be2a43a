"""Watching the delivery of verdicts: log messages against the status events published for them.

A status event belongs to the log messages with its ``device_id`` and
``timestamp`` text.  Both sides are reduced to one row per such pair before
they are joined, so repeated deliveries and messages without a time do not
crowd one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session
from connwatch.functions import timefmt
from connwatch.operators import parse, scoring, status
from connwatch.plans import detection
from connwatch.sources.tables import Tables

EVENT_KEY = ["device_id", "timestamp"]


def lost_verdicts(messages: DataFrame, published: DataFrame, scaler: scoring.Scaler,
                  model: scoring.LinearModel) -> DataFrame:
    """Status events of scorable messages for which none was published; copies give the first to arrive."""
    scored = detection.scored_messages(messages, scaler, model)
    first = scored.groupBy(*EVENT_KEY).agg(F.min_by(
        F.struct("partition", "offset", "status", F.col("label").alias("original_label")),
        status.arrival_order()).alias("first"))
    sent = parse.parse_status_messages(published).select(*EVENT_KEY).distinct()
    same = (first["device_id"] == sent["device_id"]) & first["timestamp"].eqNullSafe(sent["timestamp"])
    return first.join(sent, same, "left_anti").select("first.partition", "first.offset", *EVENT_KEY, "first.status",
                                                      "first.original_label")


def recover_lost_verdicts_job(messages: DataFrame, published: DataFrame, scaler: scoring.Scaler,
                              model: scoring.LinearModel, out_path: str) -> DataFrame:
    """Write the missing status events to ``out_path`` and return them.

    They stay off the live topic, where they would overwrite newer device states.
    """
    lost = lost_verdicts(messages, published, scaler, model)
    lost.write.mode("overwrite").parquet(out_path)
    return messages.sparkSession.read.schema(lost.schema).parquet(out_path)


def publishing_delay_by_minute(messages: DataFrame, published: DataFrame) -> DataFrame:
    """Per UTC minute of arrival: log events, those published, and their mean and greatest delay in seconds.

    Copies of a log event count once, at their first arrival.
    """
    def first_arrivals(events: DataFrame, name: str) -> DataFrame:
        return events.dropna(subset=EVENT_KEY).groupBy(*EVENT_KEY).agg(F.min("arrival").alias(name))

    arrived = first_arrivals(parse.flatten_log_events(messages, keep=("arrival",)), "arrived")
    sent = first_arrivals(parse.parse_status_messages(published), "sent")
    delay = (F.unix_micros("sent") - F.unix_micros("arrived")) / F.lit(1_000_000.0)
    return (arrived.join(sent, EVENT_KEY, "left").withColumn("delay", delay)
            .groupBy(timefmt.minute_floor("arrived").alias("minute"))
            .agg(F.count(F.lit(1)).alias("events"), F.count("sent").alias("published"),
                 F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay")))


def recover_lost_verdicts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdicts that never reached the live status topic, so failed sends leave no hole in the record."""
    t = Tables(spark, tables_dir)
    return recover_lost_verdicts_job(t.log_messages(), t.live_status_messages(), t.scaler(), t.linear_model(),
                                     f"{session.run_folder(spark, 'recover_lost_verdicts')}/events")


def stream_latency_by_minute_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the detection service takes from a log message's arrival to its published verdict."""
    t = Tables(spark, tables_dir)
    return publishing_delay_by_minute(t.log_messages(), t.live_status_messages())


def status_at_arrival_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the board showed when each message came in, to tell new attacks from those on devices under alarm."""
    t = Tables(spark, tables_dir)
    heard = parse.flatten_log_events(t.log_messages(), keep=("arrival",))
    return status.status_at_arrival(heard, parse.parse_status_messages(t.live_status_messages()))
