"""Traffic reports over parsed log messages: load, delivery delay, lateness, copies, reach.

Every report is one scan plus one aggregate with map-side partial
aggregation, so a device or partition holding a large share of the messages
is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.functions import timefmt
from connwatch.operators import features, parse, scan


def _attack_label(label: Column) -> Column:
    return label.isNotNull() & (label != F.lit(spec.NORMAL_LABEL))


def hourly_device_traffic(messages: DataFrame) -> DataFrame:
    """Messages and labelled attacks per device and UTC hour of event time."""
    f = parse.flatten_log_events(messages).select("device_id", "timestamp", spec.LABEL)
    f = f.withColumn("event_time", timefmt.event_time("timestamp"))
    f = f.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    return f.groupBy("device_id", timefmt.hour_floor("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_attack_label(F.col(spec.LABEL))).alias("labelled_attacks"))


def devices_last_seen(messages: DataFrame) -> DataFrame:
    """Per device: messages, first and last arrival, last readable event time, partitions used."""
    f = parse.flatten_log_events(messages, keep=("arrival",)).select("device_id", "timestamp", "arrival", "partition")
    f = f.where(F.col("device_id").isNotNull())
    return f.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"), F.max(timefmt.event_time("timestamp")).alias("last_event_time"),
        F.countDistinct("partition").alias("partitions"))


def delivery_delay_profile(messages: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per UTC hour of arrival: messages, mean and max delay (s), messages later than ``late_seconds``."""
    f = parse.flatten_log_events(messages, keep=("arrival",)).select("timestamp", "arrival")
    f = f.withColumn("event_time", timefmt.event_time("timestamp")).where(F.col("event_time").isNotNull())
    delay = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    f = f.withColumn("delay", delay)
    return f.groupBy(timefmt.hour_floor("arrival").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > F.lit(float(late_seconds))).alias("late_messages"))


def late_log_events(messages: DataFrame, threshold_seconds: float = 600.0, chunks: int | None = None) -> DataFrame:
    """Messages whose event time is more than the threshold behind the latest seen before them.

    ``max_seen`` is the greatest event time among lower offsets of the same
    partition: a running maximum, computed as a chunked scan so a partition is
    split into offset ranges over many tasks.
    """
    f = parse.flatten_log_events(messages).select("partition", "offset", "device_id", "timestamp")
    f = f.withColumn("event_time", timefmt.event_time("timestamp")).where(F.col("event_time").isNotNull())
    f = scan.materialize(f.drop("timestamp"))
    r = scan.running(f, ["partition"], [F.col("offset")], F.col("offset"),
                     {"max_seen": ("max", F.col("event_time"))}, inclusive=False, chunks=chunks)
    lag = (F.unix_micros("max_seen") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    r = r.withColumn("lag_seconds", lag)
    return (r.where(F.col("lag_seconds") > F.lit(float(threshold_seconds)))
             .select("partition", "offset", "device_id", "event_time", "max_seen", "lag_seconds"))


def payload_key(value: Column | str = "value") -> Column:
    """Identity of a payload for finding copies: its SHA-256 and length; null and empty never match."""
    v = F.col(value) if isinstance(value, str) else value
    empty = v.isNull() | (F.length(v) == 0)
    return F.when(empty, F.concat(F.lit("#"), F.col("offset").cast("string"))).otherwise(
        F.concat(F.sha2(v, 256), F.lit(":"), F.length(v).cast("string")))


def dedupe_log_messages(messages: DataFrame) -> DataFrame:
    """First delivery of each payload per partition, with the size of its group of copies.

    Copies are grouped by a digest of the bytes, so only 70 bytes per message
    are shuffled however large the payload; works on a stream as well.
    """
    k = messages.select("partition", "offset", payload_key("value").alias("_payload"))
    return k.groupBy("partition", "_payload").agg(F.min("offset").alias("offset"),
                                                  F.count(F.lit(1)).alias("copies")).drop("_payload")


def approx_distinct_devices_per_hour(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per UTC hour of arrival (HyperLogLog++, relative error ``rsd``)."""
    f = parse.flatten_log_events(messages, keep=("arrival",)).select("device_id", "arrival")
    f = f.where(F.col("device_id").isNotNull())
    return f.groupBy(timefmt.hour_floor("arrival").alias("hour")).agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices"))


def top_attack_services(messages: DataFrame, top: int = 10) -> DataFrame:
    """The services with the most attack-labelled messages, with their counts.

    Counts are exact: the per-service aggregate is combined map-side and
    holds one row per service, so no sketch is needed to bound its size.
    """
    f = parse.flatten_log_events(messages).select("service", spec.LABEL)
    f = f.where(F.col("service").isNotNull() & _attack_label(F.col(spec.LABEL)))
    counts = f.groupBy("service").agg(F.count(F.lit(1)).cast("double").alias("estimate"))
    top_rows = counts.orderBy(F.col("estimate").desc(), F.col("service")).limit(top)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("estimate").desc(), F.col("service"))
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "service", "estimate")


def category_values(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (column_name, value) occurrence of the three categoricals, nulls dropped."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in spec.CATEGORICAL])).alias("p")
    return df.select(pairs, *extra).select("p.column_name", "p.value", *extra).where(F.col("value").isNotNull())


def unseen_category_values(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Categorical values in the log topic that the labelled table never has, with reach."""
    domains = category_values(records).distinct()
    logs = category_values(parse.flatten_log_events(messages), extra=("device_id",))
    # Counting per device first leaves few rows of a common value for the join.
    per_device = logs.groupBy("column_name", "value", "device_id").agg(F.count(F.lit(1)).alias("n"))
    unseen = per_device.join(domains, on=["column_name", "value"], how="left_anti")
    return unseen.groupBy("column_name", "value").agg(F.sum("n").alias("messages"),
                                                      F.count("device_id").alias("devices"))


REASON_ORDER = ["empty", "unreadable", "no_device", "no_features", "bad_input"]


def quarantine(messages: DataFrame) -> DataFrame:
    """Every message that cannot be scored, with its first reason and first bad input."""
    return quarantine_parsed(parse.with_parsed_event(messages))


def quarantine_parsed(p: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """As quarantine, from messages already parsed by ``parse.with_parsed_event``.

    ``extra`` carries ``arrival`` or ``device_id`` along with each reject.
    """
    flat = p.select("partition", "offset", "arrival", "value_text", F.col(parse.PARSED).alias("_e"),
                    parse.UNREADABLE, *parse.flat_columns(parse.PARSED))
    not_object = F.col(parse.UNREADABLE)
    bad = features.first_bad_input(flat)
    reason = (F.when(F.col("value_text").isNull() | (F.length("value_text") == 0), F.lit("empty"))
              .when(not_object, F.lit("unreadable"))
              .when(F.col("device_id").isNull(), F.lit("no_device"))
              .when(F.col("_e.features").isNull(), F.lit("no_features"))
              .when(bad.isNotNull(), F.lit("bad_input")))
    out = flat.select("partition", "offset", reason.alias("reason"),
                      F.when(reason == "bad_input", bad).alias("bad_column"), "value_text", *extra)
    return out.where(F.col("reason").isNotNull())


def rejects_by_reason_per_hour(messages: DataFrame) -> DataFrame:
    """Unscorable messages per UTC hour of arrival and reject reason, with devices affected."""
    q = quarantine_parsed(parse.with_parsed_event(messages), extra=("arrival", "device_id"))
    return q.groupBy(timefmt.hour_floor("arrival").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("device_id").alias("devices"))
