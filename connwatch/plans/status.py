"""Batch jobs over the status topic: device state, history and published-verdict quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.operators import change_points, parse, status
from connwatch.sources.tables import Tables


def status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded status events of the stored status topic."""
    return parse.parse_status_messages(Tables(spark, tables_dir).status_messages())


def status_truth(label) -> F.Column:
    """normal / unlabelled (null or N/A) / attack, by the exact original label."""
    return (F.when(label.isNull() | (label == F.lit("N/A")), F.lit("unlabelled"))
            .when(label == F.lit("normal"), F.lit("normal")).otherwise(F.lit("attack")))


def status_confusion_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(status_truth(F.col("original_label")).alias("truth"), "status")
                  .agg(F.count(F.lit(1)).alias("events")))


def latest_device_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per device: the last status event to arrive; devices numbered by first arrival."""
    return status.latest_device_status(status_events(spark, tables_dir))


def device_status_view_table(spark: SparkSession, tables_dir: str, zone: str = "America/New_York") -> DataFrame:
    """The latest device states with display fields, times shown in ``zone``."""
    states = status.last_arrivals(status_events(spark, tables_dir)).select("device_id", "last.*")
    return status.device_status_view(states, zone)


def device_state_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of each device's published status and how long it held, for incident timelines."""
    return status.device_state_history(status_events(spark, tables_dir))


def latest_status_by_event_time_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.latest_status_by_event_time(status_events(spark, tables_dir))


def status_flips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.status_flips(status_events(spark, tables_dir))


def attack_episodes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.attack_episodes(status_events(spark, tables_dir), gap_seconds=300.0)


def status_confusion_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_confusion_counts(status_events(spark, tables_dir))


def read_status_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded status events, read as a bounded table."""
    return status_events(spark, tables_dir)


def attack_share_change_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each device's share of ATTACK verdicts shifted lastingly, as single verdicts are too noisy to tell."""
    return change_points.attack_share_change_points(
        parse.parse_status_messages(Tables(spark, tables_dir).live_status_messages()))
