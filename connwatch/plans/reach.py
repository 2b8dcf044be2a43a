"""How many devices were heard from in any range of time, from small hourly summaries.

A summary is a sketch of the device ids seen in one hour of arrival.  It takes at most 32 KB however many devices there
are, and sketches of several hours merge into that of the whole range, in which a device counts once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connwatch import session
from connwatch.functions import timefmt
from connwatch.operators import parse
from connwatch.sources.tables import Tables

#: Base-2 logarithm of a sketch's cells; estimates err by 0.6% (one standard deviation).
SKETCH_BITS = 15
#: The folder of an hour's summary is named by that hour in UTC.
HOUR_FORMAT = "yyyy-MM-dd'T'HH"
SUMMARIES = "devices binary, hour string"


def write_hourly_devices(messages: DataFrame, path: str) -> None:
    """Summarize the devices of every hour in which ``messages`` arrived, replacing only the summaries of those hours."""
    heard = parse.flatten_log_events(messages, keep=("arrival",)).where(F.col("device_id").isNotNull())
    hour = F.date_format(timefmt.hour_floor("arrival"), HOUR_FORMAT)
    (heard.groupBy(hour.alias("hour")).agg(F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path))


def hourly_devices(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries."""
    return spark.read.schema(SUMMARIES).parquet(path)


def distinct_devices_between(summaries: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """One row: the estimated number of devices heard from in the UTC hours from ``start`` up to, not including, ``end``."""
    hours = summaries.where(F.col("hour").between(f"{start:%Y-%m-%dT%H}", f"{end:%Y-%m-%dT%H}")
                            & (F.col("hour") != f"{end:%Y-%m-%dT%H}"))
    return hours.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("devices")), F.lit(0)).cast("double").alias("devices"))


def distinct_devices_by_day_range(summaries: DataFrame) -> DataFrame:
    """The estimate for every range that starts and ends on a day with messages.

    A range's sketch grows from day to day.  All that is read here is one sketch per day.
    """
    days = summaries.groupBy(F.to_date(F.substring("hour", 1, 10)).alias("to_day")).agg(
        F.hll_union_agg("devices").alias("devices"))
    began = days.select(F.col("to_day").alias("from_day"))
    first = began.agg(F.min("from_day")).first()[0]
    reached = days.withColumn("from_day", F.explode(F.sequence(F.lit(first).cast("date"), "to_day")))
    grown = Window.partitionBy("from_day").orderBy("to_day")
    return reached.join(began, "from_day").select(
        "from_day", "to_day", F.hll_sketch_estimate(F.hll_union_agg("devices").over(grown)).cast("double").alias("devices"))


def distinct_devices_any_range_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices of every range of days, answered from the stored summaries alone."""
    path = f"{session.run_folder(spark, 'distinct_devices_any_range')}/hourly_devices"
    write_hourly_devices(Tables(spark, tables_dir).log_messages(), path)
    return distinct_devices_by_day_range(hourly_devices(spark, path))
