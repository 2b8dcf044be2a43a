"""Scoring log messages that were rejected only for how their inputs are written, so detection has no blind spot there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session, spec
from connwatch.operators import features, parse, repair, scoring, traffic
from connwatch.sources.tables import Tables


def repair_rejected_messages_job(messages: DataFrame, scaler: scoring.Scaler, model: scoring.LinearModel,
                                 events_path: str, rejects_path: str) -> DataFrame:
    """Write status events of repaired messages to ``events_path``, all other rejects to ``rejects_path``; return the events.

    The events stay off the live topic, where they would overwrite newer device states.  The log topic is parsed once;
    both outputs are written from the stored rejects, so every reject is in exactly one of them.
    """
    spark = messages.sparkSession
    found = traffic.quarantine_parsed(parse.with_parsed_event(messages), extra=("device_id", "timestamp", spec.LABEL))
    staged = f"{session.run_folder(spark, 'rejected-messages')}/rejects"
    found.write.parquet(staged)
    rejects = spark.read.schema(found.schema).parquet(staged)

    is_repairable = F.col("reason") == "bad_input"
    texts = rejects.where(is_repairable).select("partition", "offset", "device_id", "timestamp", spec.LABEL, "reason",
                                                "bad_column", F.col("value_text").alias("_sent"), "value_text")
    tried = features_checked(repair.with_repaired_inputs(texts))
    good = scoring.predict_attack(tried.where("_repaired"), scaler, model)
    events = scoring.to_status_events(good)
    events.write.mode("overwrite").parquet(events_path)
    columns = ["partition", "offset", "reason", "bad_column"]
    still_bad = tried.where(~F.col("_repaired")).select(*columns, F.col("_sent").alias("value_text"))
    rejects.where(~is_repairable).select(*columns, "value_text").unionByName(still_bad).write.mode("overwrite").parquet(
        rejects_path)
    return spark.read.schema(events.schema).parquet(events_path)


def features_checked(df: DataFrame) -> DataFrame:
    """Rows plus ``_repaired``: whether all 41 inputs are now present and not NaN."""
    return df.withColumn("_repaired", F.when(F.spark_partition_id() >= 0, features.inputs_valid(df)))


def repair_rejected_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on messages that were rejected for numbers sent as text or feature names in another case."""
    t = Tables(spark, tables_dir)
    out = session.run_folder(spark, "repair_rejected_messages")
    return repair_rejected_messages_job(t.log_messages(), t.scaler(), t.linear_model(), f"{out}/events", f"{out}/rejects")
