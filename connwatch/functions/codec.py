"""Message codecs: UTF-8 decoding and JSON documents for log and status events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch import spec

# Parse options shared by every JSON read: keep bad records, flag them.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": spec.CORRUPT_COLUMN,
    "allowNonNumericNumbers": "true",
}

# Write options: nulls are written as JSON null, never left out.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def utf8_text(value: Column | str) -> Column:
    """Message bytes as text; invalid byte sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def _one_object(text: Column, schema: T.StructType) -> Column:
    """Text parsed as the only element of an array: ``documents`` and, where something did not fit, the corrupt column.

    The parser reads one object and stops.  Inside an array it has to go on to the closing bracket, so text that is cut
    short gives no documents at all, and text with more after its first object gives none or several.
    """
    whole = T.StructType([T.StructField("documents", T.ArrayType(schema)),
                          T.StructField(spec.CORRUPT_COLUMN, T.StringType())])
    return F.from_json(F.concat(F.lit('{"documents":['), text, F.lit("]}")), whole, JSON_OPTIONS)


def parse_log_event(text: Column) -> Column:
    """A log message text parsed once; text fields come as variants, which keep the type that was sent."""
    return _one_object(text, spec.log_event_schema(text_type=T.VariantType()))


def parse_sent_features(text: Column) -> Column:
    """The features object of a log message text as a map, with every field under the name it was sent by."""
    features = T.StructField("features", T.MapType(T.StringType(), T.VariantType()))
    return only_document(_one_object(text, T.StructType([features])))["features"]


def parse_status_event(text: Column) -> Column:
    """A status message text parsed once into its four text fields."""
    return _one_object(text, spec.status_event_schema())


def only_document(parsed: Column) -> Column:
    """The object that a parsed text consists of, or null."""
    return F.when(F.size(parsed["documents"]) == 1, F.get(parsed["documents"], F.lit(0)))


def sent_text(field: Column) -> Column:
    """The value of a variant that holds a string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def is_mistyped_text(field: Column) -> Column:
    """Whether a variant holds something other than a string or null."""
    return F.coalesce(~F.schema_of_variant(field).isin("STRING", "VOID"), F.lit(False))


def log_event_json(timestamp: Column, device_id: Column) -> Column:
    """UTF-8 JSON bytes of a log event {timestamp, device_id, features{41 features, label}}."""
    features = F.struct(*[F.col(c) for c in spec.RECORD_COLUMNS])
    doc = F.struct(timestamp.alias("timestamp"), device_id.alias("device_id"), features.alias("features"))
    return F.to_json(doc, JSON_WRITE_OPTIONS).cast("binary")


def status_event_json() -> Column:
    """UTF-8 JSON bytes of a status event; a null original label is written as null."""
    doc = F.struct(*[F.col(c) for c in spec.STATUS_FIELDS])
    return F.to_json(doc, JSON_WRITE_OPTIONS).cast("binary")
