"""Batch jobs over the log topic: parsing views, data quality and traffic reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from connwatch import session
from connwatch.operators import features, parse, sequences, traffic
from connwatch.sources.tables import Tables

log = logging.getLogger(__name__)


def parse_log_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed against the fixed schema, corrupt ones flagged."""
    return parse.parse_log_events(Tables(spark, tables_dir).log_messages())


def flatten_log_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message as a flat row of event time, device, 41 features and label."""
    return parse.flatten_log_events(Tables(spark, tables_dir).log_messages())


def select_model_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 41 model inputs of every scorable message, in model order; the others go to a reject table."""
    return select_model_features_job(Tables(spark, tables_dir).log_messages(),
                                     f"{session.run_folder(spark, 'select_model_features')}/rejects")


def select_model_features_job(messages: DataFrame, rejects_path: str) -> DataFrame:
    """Write messages with a missing input to ``rejects_path``, with its name, and return the others' inputs."""
    accepted, rejected = features.select_model_features(parse.flatten_log_events(messages))
    rejected.write.mode("overwrite").parquet(rejects_path)
    log.info("messages with a missing model input: %s", rejects_path)
    return accepted


def quarantine_log_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be scored, each with one reason, from the table they are written to."""
    return quarantine_job(Tables(spark, tables_dir).log_messages(),
                          f"{session.run_folder(spark, 'quarantine_log_messages')}/rejects")


def quarantine_job(messages: DataFrame, rejects_path: str) -> DataFrame:
    """Write every message that cannot be scored to ``rejects_path`` and return that table."""
    rejects = traffic.quarantine(messages)
    rejects.write.mode("overwrite").parquet(rejects_path)
    log.info("messages that cannot be scored: %s", rejects_path)
    return messages.sparkSession.read.schema(rejects.schema).parquet(rejects_path)


def hourly_device_traffic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_device_traffic(Tables(spark, tables_dir).log_messages())


def devices_last_seen_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.devices_last_seen(Tables(spark, tables_dir).log_messages())


def delivery_delay_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.delivery_delay_profile(Tables(spark, tables_dir).log_messages())


def late_log_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.late_log_events(Tables(spark, tables_dir).log_messages())


def dedupe_log_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.dedupe_log_messages(Tables(spark, tables_dir).log_messages())


def approx_distinct_devices_per_hour_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_distinct_devices_per_hour(Tables(spark, tables_dir).log_messages())


def approx_top_services_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_attack_services(Tables(spark, tables_dir).log_messages())


def unseen_category_values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return traffic.unseen_category_values(t.log_messages(), t.conn_records())


def rejects_by_reason_per_hour_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival, unscorable log messages by reject reason: a broken producer shows up here."""
    return traffic.rejects_by_reason_per_hour(Tables(spark, tables_dir).log_messages())


def frequent_attack_sequences_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attacks that tend to follow one another on a device, such as a probe before an intrusion."""
    return sequences.frequent_sequences(sequences.attack_steps(Tables(spark, tables_dir).log_messages()))
