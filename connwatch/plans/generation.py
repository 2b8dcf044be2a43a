"""Log events from labelled records, generated in bulk for testing and load generation.

``build_log_events`` wraps records as events; ``generate_log_events`` draws a
balanced, partly perturbed set of them for a fleet of devices and publishes
them as UTF-8 JSON to the log topic or a folder.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session, spec
from connwatch.functions import codec, noise, timefmt
from connwatch.operators import augment, records
from connwatch.sources.tables import Tables
from connwatch.sources.topics import Topic, write_topic

log = logging.getLogger(__name__)


def utc_literal(t: datetime) -> Column:
    """A fixed instant as its UTC wall-clock time (TIMESTAMP_NTZ)."""
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return F.to_timestamp_ntz(F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")))


def build_log_events(df: DataFrame, device: Column, time_utc: Column) -> DataFrame:
    """record_id, timestamp (ISO-8601 UTC text), device_id, the 41 features and label.

    ``device`` gives the device id; ``time_utc`` the event time as a UTC
    wall-clock timestamp (TIMESTAMP_NTZ).
    """
    return df.select("record_id", timefmt.iso_utc_text(time_utc).alias("timestamp"), device.alias("device_id"),
                     *spec.RECORD_COLUMNS)


def log_event_values(events: DataFrame) -> DataFrame:
    """record_id and the UTF-8 JSON value of each event; nulls are written as null."""
    return events.select("record_id", codec.log_event_json(F.col("timestamp"), F.col("device_id")).alias("value"))


def publish_values(values: DataFrame, topic: Topic, key: str = "record_id") -> None:
    """Publish JSON values to a topic; a folder topic keeps ``key`` as the message offset."""
    if topic.is_kafka:
        write_topic(values.select("value"), topic)
        return
    write_topic(values.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic.name).alias("topic"),
                              F.spark_partition_id().alias("partition"), F.col(key).alias("offset"),
                              F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")), topic)


def generate_log_events(df: DataFrame, n: int = 100_000, n_devices: int = 10, synthetic_ratio: float = 0.5,
                        seed: int = 42, event_time: datetime | None = None,
                        domains: dict[str, list[str]] | None = None) -> DataFrame:
    """draw_id, record_id, device_id, synthetic and the JSON value of each generated event."""
    event_time = event_time or datetime.now(timezone.utc)
    domains = domains if domains is not None else records.DomainIndex(df)
    draws = augment.balanced_sample(df, n, seed)
    rows = draws.join(df.select("record_id", *spec.RECORD_COLUMNS), "record_id")
    rows = rows.select("draw_id", "record_id", "class", *spec.RECORD_COLUMNS)
    aug = augment.augment_records(rows, domains, synthetic_ratio, seed, key="draw_id")
    k = noise.uniform_int(seed, "device", 1, n_devices + 1, "draw_id")
    aug = aug.withColumn("device_id", augment.device_name(k))
    ts = timefmt.iso_utc_text(utc_literal(event_time))
    return aug.select("draw_id", "record_id", "device_id", "synthetic",
                      codec.log_event_json(ts, F.col("device_id")).alias("value"), "class")


def generate_log_events_job(df: DataFrame, topic: Topic, totals_path: str | None = None, **params) -> DataFrame:
    """Generate events, publish them to ``topic`` and record running class totals.

    The running normal and attack totals in draw order are written to
    ``totals_path``; the final totals are logged.
    Returns the published events.
    """
    events = generate_log_events(df, **params)
    events = events.checkpoint(eager=True)
    publish_values(events, topic, key="draw_id")
    if totals_path:
        totals = records.running_class_counts(
            events.select(F.col("draw_id"), F.when(F.col("class") == "normal", F.lit(spec.NORMAL_LABEL))
                          .otherwise(F.lit("attack")).alias(spec.LABEL)), key="draw_id")
        totals.write.mode("overwrite").parquet(totals_path)
    final = events.agg(F.count_if(F.col("class") == "normal").alias("n"),
                       F.count_if(F.col("class") == "attack").alias("a")).collect()[0]
    log.info("published %d events, Normal/Attack: %d/%d", final["n"] + final["a"], final["n"], final["a"])
    return events.drop("class")


def generate_log_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate 100,000 events for 10 devices from the labelled table into a fresh folder."""
    folder = session.run_folder(spark, "generate_log_events")
    topic = Topic(spec.LOG_TOPIC, path=f"{folder}/topic")
    return generate_log_events_job(Tables(spark, tables_dir).conn_records(), topic, f"{folder}/totals")
