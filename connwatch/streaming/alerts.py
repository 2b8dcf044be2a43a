"""Alerts raised while the log topic streams in: devices that fell silent, messages that got no verdict.

Time is read from the topic itself: *now* is the latest arrival of any log message, unreadable ones included, less the
``disorder`` that a job allows for: the time by which messages may reach it out of order.  Spark ignores those that come
later than that, or just then, so a job that runs in several micro-batches needs at least a millisecond.  Alerts go to a
folder through the file sink, which keeps each one once across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from connwatch import session
from connwatch.operators import features, parse
from connwatch.sources.tables import Tables
from connwatch.sources.topics import Topic, read_topic_stream
from connwatch.streaming import runner

SILENCES = "device_id string, last_seen timestamp, silent_at timestamp"
UNANSWERED = "partition int, offset bigint, device_id string, timestamp string, arrival timestamp"
#: Which of several input streams sets the time of a query: by default the slowest.
CLOCK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def _write_alerts(alerts: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return runner.start(alerts.writeStream.format("parquet").option("path", out)
                        .option("checkpointLocation", checkpoint), trigger)


def _micros(times: pd.Series) -> pd.Series:
    return times.astype("datetime64[us]").astype("int64")


def silent_devices(messages: DataFrame, limit_seconds: int = 86_400, disorder: str = "1 minute") -> DataFrame:
    """One row per silence: a device sent nothing for ``limit_seconds`` after ``last_seen``.

    A timer per device raises the alert as soon as the limit passes; a device that returns starts anew.  A silence is
    never shorter than the limit, so of all arrivals in one stretch of that length only the first and the last count:
    each task reduces its messages to those before anything is shuffled, and a busy device costs no more than a quiet one.
    """
    limit = limit_seconds * 1_000_000

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heard = pa.table(batch.columns, ["device_id", "arrival"])
            stretch = pc.divide(heard["arrival"].cast("int64"), limit)
            found = heard.append_column("stretch", stretch).group_by(["device_id", "stretch"]).aggregate(
                [("arrival", "min"), ("arrival", "max")])
            yield from found.select(["device_id", "arrival_min", "arrival_max"]).rename_columns(
                ["device_id", "first", "last"]).to_batches()

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        device, now, alerts = key[0], state.getCurrentWatermarkMs(), []  # now and timers are in milliseconds
        if state.hasTimedOut:
            alerts.append(state.get[0])
            state.remove()
        elif device is not None:  # messages without a device only tell the time
            seen = pd.concat([_micros(b[c]) for b in batches for c in ("first", "last")]).tolist()
            seen = sorted({*seen, *(state.get if state.exists else ())})
            alerts = [a for a, b in zip(seen, seen[1:]) if b - a > limit]
            due = (seen[-1] + limit) // 1000 - 1  # the least disorder is no delay
            if due < now:  # it came late, and its limit has passed already
                alerts.append(seen[-1])
                if state.exists:
                    state.remove()
            else:
                state.update((seen[-1],))
                state.setTimeoutTimestamp(max(due, now + 1))
        if alerts:
            last = pd.to_datetime(pd.Series(alerts), unit="us")
            yield pd.DataFrame({"device_id": device, "last_seen": last, "silent_at": last + pd.Timedelta(limit, "us")})

    heard = parse.flatten_log_events(messages, keep=("arrival",)).select("device_id", "arrival")
    return (heard.mapInArrow(ends, "device_id string, first timestamp, last timestamp")
            .withWatermark("last", disorder).groupBy("device_id")
            .applyInPandasWithState(watch, SILENCES, "last long", "append", GroupStateTimeout.EventTimeTimeout))


def unanswered_log_events(messages: DataFrame, published: DataFrame, limit: str = "10 minutes",
                          disorder: str = "1 minute") -> DataFrame:
    """Scorable log messages without a status event of the same device and time text within ``limit`` of their arrival.

    An outer join of the two streams, bounded in time on both sides: messages and events leave its state when the limit
    has passed.  Run it with the clock of the fastest stream (``CLOCK_POLICY`` "max"), which is the log topic, since the
    other one is set back by ages here: a detector that publishes nothing must not stop the clock.
    """
    rows = features.scorable_rows(parse.flatten_log_events(messages.withWatermark("timestamp", disorder), keep=("arrival",)))
    asked = rows.select("partition", "offset", "device_id", "timestamp", "arrival",
                        F.coalesce("timestamp", F.lit("")).alias("time"), F.col("timestamp").isNull().alias("timeless"))
    sent = parse.parse_status_messages(published.withWatermark("timestamp", "36500 days")).select(
        F.col("device_id").alias("sender"), F.coalesce("timestamp", F.lit("")).alias("sent_time"),
        F.col("timestamp").isNull().alias("sent_timeless"), F.col("arrival").alias("sent"))
    same = (F.col("device_id") == F.col("sender")) & (F.col("time") == F.col("sent_time")) & (
        F.col("timeless") == F.col("sent_timeless"))
    near = F.expr(f"sent >= arrival - INTERVAL {limit} AND sent <= arrival + INTERVAL {limit}")
    return asked.join(sent, same & near, "left_outer").where(F.col("sent").isNull()).select(
        "partition", "offset", "device_id", "timestamp", "arrival")


def start_silence_alerts(spark: SparkSession, log_topic: Topic, out: str, checkpoint: str, limit_seconds: int = 86_400,
                         disorder: str = "1 minute", starting_offsets: str = "latest", trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the log topic for devices that fall silent; alerts go to ``out``."""
    messages = read_topic_stream(spark, log_topic, checkpoint, starting_offsets, max_files_per_trigger)
    return _write_alerts(silent_devices(messages, limit_seconds, disorder), out, checkpoint, trigger)


def start_unanswered_alerts(spark: SparkSession, log_topic: Topic, status_topic: Topic, out: str, checkpoint: str,
                            limit: str = "10 minutes", disorder: str = "1 minute", starting_offsets: str = "latest",
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch both topics for messages whose verdict is not published in time; alerts go to ``out``."""
    messages, published = (read_topic_stream(spark, topic, f"{checkpoint}{name}", starting_offsets, max_files_per_trigger)
                           for topic, name in ((log_topic, ""), (status_topic, ".status")))
    before = spark.conf.get(CLOCK_POLICY)
    spark.conf.set(CLOCK_POLICY, "max")  # a query keeps the settings it started with
    try:
        return _write_alerts(unanswered_log_events(messages, published, limit, disorder), out, checkpoint, trigger)
    finally:
        spark.conf.set(CLOCK_POLICY, before)


def silent_devices_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of a day or more, since a disabled sensor looks just like a quiet one."""
    folder = session.run_folder(spark, "silent_devices")
    runner.run_until_done(start_silence_alerts(
        spark, Tables(spark, tables_dir).log_topic, f"{folder}/alerts", f"{folder}/checkpoint", disorder="1 millisecond",
        starting_offsets="earliest", trigger=runner.trigger_options(available_now=True)))
    return spark.read.schema(SILENCES).parquet(f"{folder}/alerts")


def unanswered_log_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorable messages without a verdict after ten minutes, so a slow or stopped detector is noticed."""
    t, folder = Tables(spark, tables_dir), session.run_folder(spark, "unanswered_log_events")
    runner.run_until_done(start_unanswered_alerts(
        spark, t.log_topic, t.live_status_topic, f"{folder}/alerts", f"{folder}/checkpoint", disorder="0 seconds",
        starting_offsets="earliest", trigger=runner.trigger_options(available_now=True)))
    return spark.read.schema(UNANSWERED).parquet(f"{folder}/alerts")
