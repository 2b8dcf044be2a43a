"""Repairing model inputs that were rejected only for how a number or a feature name is written.

A feature that is absent under its exact name takes the field whose name differs from it in case alone, if there is just
one.  In a numeric or binary feature, text that holds just a JSON number counts as that number, and in an integer feature
a number with an integral value within 64 bits counts as that integer.  Nothing is guessed: missing, null, NaN and
fractional values stay bad, and categorical values stay as they were sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.functions import codec

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
NUMBER_TYPES = r"^(BIGINT|DECIMAL.*|DOUBLE)$"


def _sent_as(name: Column, fields: Column) -> Column:
    """The value of a feature among the fields of a message; a name that was sent twice has its last value."""
    exact = F.filter(fields, lambda f: f["key"] == name)
    alike = F.filter(fields, lambda f: F.lower(f["key"]) == F.lower(name))
    return (F.when(F.size(exact) > 0, F.get(exact, F.size(exact) - 1)["value"])
            .when(F.size(alike) == 1, F.get(alike, F.lit(0))["value"]))


def _number(value: Column) -> Column:
    """The number that a variant holds, or that its text spells; else null."""
    text = codec.sent_text(value)
    return (F.when(text.rlike(JSON_NUMBER), F.try_parse_json(text))
            .when(F.schema_of_variant(value).rlike(NUMBER_TYPES), value))


def _integer(number: Column) -> Column:
    """A number as a 64-bit integer, or null if it has a fraction or does not fit."""
    double = F.try_variant_get(number, "$", "double")
    # Decimals are judged by their digits: a fraction may be too small to show in a double.
    whole = F.when(F.schema_of_variant(number) == "DOUBLE",
                   (double == F.floor(double)) & (double >= F.lit(-2.0 ** 63)) & (double < F.lit(2.0 ** 63))
                   ).otherwise(F.try_variant_get(number, "$", "string").rlike(r"^-?[0-9]+(\.0+)?$"))
    return F.when(whole, F.try_variant_get(number, "$", "bigint"))


def with_repaired_inputs(rejects: DataFrame) -> DataFrame:
    """Replace ``value_text``, the text of a log message, by the 41 features as repaired; those still bad are null or NaN."""
    # Each step is computed once per message, in a guarded column that later steps only read.
    def step(df: DataFrame, name: str, value: Column) -> DataFrame:
        return df.withColumn(name, F.when(F.spark_partition_id() >= 0, value))

    names = F.array(*[F.lit(c) for c in spec.FEATURES])
    df = step(rejects, "_fields", F.map_entries(codec.parse_sent_features(F.col("value_text"))))
    df = step(df, "_values", F.transform(names, lambda name: _sent_as(name, F.col("_fields"))))
    df = step(df, "_numbers", F.transform("_values", _number))
    df = step(df, "_read", F.struct(F.transform("_numbers", _integer).alias("int"),
                                    F.transform("_numbers", lambda n: F.try_variant_get(n, "$", "double")).alias("rate"),
                                    F.transform("_values", codec.sent_text).alias("str")))
    return df.select(*[c for c in rejects.columns if c != "value_text"],
                     *[F.get(F.col("_read")[kind], F.lit(i)).alias(c) for i, (c, kind) in enumerate(spec.FEATURE_KINDS)])
