"""Re-scoring the archived log topic in batch into a table partitioned by event date.

Writes use dynamic partition overwrite: a run replaces exactly the event
dates it writes and leaves the others, so re-running over the same archive
gives the same table as one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connwatch import session, spec
from connwatch.functions import timefmt
from connwatch.operators import parse, scoring, traffic
from connwatch.plans import detection
from connwatch.sources.tables import Tables

BACKFILL_COLUMNS = ["partition", "offset", "timestamp", "device_id", *spec.RECORD_COLUMNS, "prediction", "event_date"]


def backfill_rows(messages: DataFrame, scaler: scoring.Scaler, model: scoring.LinearModel) -> DataFrame:
    s = detection.scored_parsed(parse.with_parsed_event(messages), scaler, model, keep=())
    s = s.withColumn("event_date", timefmt.utc_date(timefmt.event_time("timestamp")))
    return s.select(*BACKFILL_COLUMNS)


def backfill_detection_job(messages: DataFrame, scaler, model, out_path: str, rejects_path: str) -> DataFrame:
    """Write scored rows by event date and rejects by arrival date.

    The archive is read once for each output: a parsed copy of it would not
    fit on the executors' disks.
    """
    rows = backfill_rows(messages, scaler, model)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
         .parquet(out_path))
    rejects = traffic.quarantine_parsed(parse.with_parsed_event(messages), extra=("arrival",)).withColumn(
        "arrival_date", timefmt.utc_date("arrival"))
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date")
            .parquet(rejects_path))
    return messages.sparkSession.read.schema(rows.schema).parquet(out_path).select(*BACKFILL_COLUMNS)


def backfill_detection_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = session.run_folder(spark, "backfill_detection")
    return backfill_detection_job(t.log_messages(), t.scaler(), t.linear_model(), f"{folder}/scored",
                                  f"{folder}/rejects")
