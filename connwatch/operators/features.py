"""Model inputs: checking them, projecting them in model order, splitting off bad rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch import spec


class MissingFeatureError(ValueError):
    """A model input column is absent from the input schema."""


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail at plan time, naming the first required column that the schema lacks."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise MissingFeatureError(f"missing model input column: {c}")


def _is_bad(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def first_bad_input(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Name of the first model input (model order) that is null or NaN, else null."""
    columns = columns or spec.MODEL_INPUTS
    # An array of flags and the position of the first true one keeps the
    # generated code split into small methods.
    pos = F.array_position(F.array(*[_is_bad(df, c) for c in columns]), True)
    return F.when(pos > 0, F.element_at(F.array(*[F.lit(c) for c in columns]), pos.cast("int")))


def inputs_valid(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when every model input is present and not NaN."""
    columns = columns or spec.MODEL_INPUTS
    return ~reduce(lambda a, b: a | b, [_is_bad(df, c) for c in columns])


def select_model_features(df: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected).

    accepted: keys, then the 41 inputs in model order, unchanged.
    rejected: keys and ``bad_column``, the first null or NaN input in model order.
    """
    require_columns(df, spec.MODEL_INPUTS)
    bad = first_bad_input(df)
    tagged = df.withColumn("_bad_column", bad)
    accepted = tagged.where(F.col("_bad_column").isNull()).select(*keys, *spec.MODEL_INPUTS)
    rejected = tagged.where(F.col("_bad_column").isNotNull()).select(*keys, F.col("_bad_column").alias("bad_column"))
    return accepted, rejected


def scorable(df: DataFrame) -> Column:
    """A flattened log row can be scored: device present and all 41 inputs present, not NaN."""
    return F.col("device_id").isNotNull() & inputs_valid(df)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where a wide condition holds, filtered on one computed flag.

    The condition is evaluated once into a column guarded by the
    nondeterministic spark_partition_id(), so the optimizer neither copies it
    into earlier projections nor derives a constraint per column from it;
    with the 41 input checks and the filters MLlib adds, that inference would
    otherwise grow without bound.
    """
    flagged = df.withColumn("_keep", F.when(F.spark_partition_id() >= 0, condition))
    return flagged.where(F.col("_keep")).drop("_keep")


def scorable_rows(df: DataFrame) -> DataFrame:
    """The flattened log rows that can be scored."""
    return keep_where(df, scorable(df))
