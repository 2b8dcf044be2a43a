"""Parsing log messages: decode, parse once against the fixed schema, flatten.

The value bytes are decoded as UTF-8 and parsed by one ``from_json`` in
permissive mode.  Field names match exactly, case included; an integer
feature takes only a JSON integer within 64 bits; a rate takes any JSON
number, NaN included.  A mistyped field is null and flags the message as
corrupt, as does text that is not a JSON object or is cut short; a null or
empty value is all null and not corrupt.  Nothing is trimmed, scaled or
case-folded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.functions import codec

PARSED = "_event"
UNREADABLE = "_unreadable"


def with_parsed_event(messages: DataFrame) -> DataFrame:
    """Messages plus ``value_text``, the parsed event struct and an ``_unreadable`` flag.

    The value is parsed exactly once: text that is not one whole JSON object, and text fields that hold something other
    than a string, are told from the result of the same parse.
    """
    # The parse is guarded by spark_partition_id(), which is nondeterministic:
    # the optimizer then cannot push later filters below this projection,
    # which would copy the whole JSON parse into the filter once per field
    # it reads.  Each message is parsed exactly once.
    raw = messages.select(
        "partition", "offset", F.col("timestamp").alias("arrival"), "value",
        codec.utf8_text("value").alias("value_text"),
    ).select("*", F.when(F.spark_partition_id() >= 0, codec.parse_log_event(F.col("value_text"))).alias("_parsed"))
    sent = codec.only_document(F.col("_parsed"))
    flagged = raw.select("*", sent.alias("_sent"), F.coalesce(
        (F.col("value_text") != "") & sent.isNull(), F.lit(False)).alias(UNREADABLE))
    document, features = F.col("_sent"), F.col("_sent.features")
    texts = [document["timestamp"], document["device_id"], *[features[c] for c in [*spec.CATEGORICAL, spec.LABEL]]]
    corrupt = reduce(Column.__or__, map(codec.is_mistyped_text, texts),
                     F.col(UNREADABLE) | F.col(f"_parsed.{spec.CORRUPT_COLUMN}").isNotNull())
    record = F.struct(*[(codec.sent_text(features[c]) if c in [*spec.CATEGORICAL, spec.LABEL] else features[c]).alias(c)
                        for c in spec.RECORD_COLUMNS])
    event = F.struct(codec.sent_text(document["timestamp"]).alias("timestamp"),
                     codec.sent_text(document["device_id"]).alias("device_id"),
                     F.when(features.isNotNull(), record).alias("features"),
                     F.when(corrupt, F.col("value_text")).alias(spec.CORRUPT_COLUMN))
    # The same guard on the final event keeps every later filter above it,
    # where the flattened fields are plain field accesses.
    return flagged.select("partition", "offset", "arrival", "value", "value_text",
                          F.when(F.spark_partition_id() >= 0, event).alias(PARSED), UNREADABLE)


def parse_log_events(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset, timestamp, device_id, has_features, corrupt."""
    p = with_parsed_event(messages)
    return p.select(
        "partition", "offset",
        F.col(f"{PARSED}.timestamp").alias("timestamp"),
        F.col(f"{PARSED}.device_id").alias("device_id"),
        F.col(f"{PARSED}.features").isNotNull().alias("has_features"),
        F.col(f"{PARSED}.{spec.CORRUPT_COLUMN}").isNotNull().alias("corrupt"),
    )


def flat_columns(prefix: str = PARSED) -> list:
    """timestamp, device_id, the 41 features and label lifted out of the parsed struct."""
    return ([F.col(f"{prefix}.timestamp").alias("timestamp"), F.col(f"{prefix}.device_id").alias("device_id")]
            + [F.col(f"{prefix}.features.{c}").alias(c) for c in spec.RECORD_COLUMNS])


def flatten_log_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per message: partition, offset, timestamp, device_id, 41 features, label.

    ``keep`` carries extra columns of the parse (``arrival``, ``value``) for jobs that need them.
    """
    p = with_parsed_event(messages)
    return p.select("partition", "offset", *flat_columns(), *keep)


def parse_status_messages(messages: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Status messages decoded into device_id, timestamp, status and original_label.

    Only values that are a JSON object give a row unless ``keep_unreadable``;
    then a ``readable`` flag marks them.  Redelivered copies keep their own rows.
    """
    p = messages.select(
        "partition", "offset", F.col("timestamp").alias("arrival"),
        # Guarded like the log parser, so each message is parsed once.
        F.when(F.spark_partition_id() >= 0, codec.parse_status_event(codec.utf8_text("value"))).alias("_parsed"),
    ).select("*", codec.only_document(F.col("_parsed")).alias("_status"))
    readable = F.col("_status").isNotNull()
    out = p.select("partition", "offset", "arrival",
                   *[F.col(f"_status.{c}").alias(c) for c in spec.STATUS_FIELDS],
                   readable.alias("readable"))
    if keep_unreadable:
        return out
    return out.where("readable").drop("readable")


def read_log_messages_text(messages: DataFrame) -> DataFrame:
    """partition, offset, arrival and the value as UTF-8 text (null stays null)."""
    return messages.select("partition", "offset", F.col("timestamp").alias("arrival"),
                           codec.utf8_text("value").alias("value_text"))
