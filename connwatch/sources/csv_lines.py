"""Landed headerless CSV files of connection records, as lines.

A line holds 43 comma-separated fields by position: the 41 features, the
label and a trailing difficulty level, which is dropped.  Lines are split
with column expressions (no per-row Python): one trailing carriage return is
removed, empty lines are skipped, empty fields are null and missing trailing
fields are null.

A numeric field is acceptable when it is null, empty, ``NA`` or a decimal
number (optional sign, digits, optional fraction, optional exponent); in an
integer feature the number must be whole.  Any other text is an error: it
fails ``coerce_numeric`` and refuses its whole file in ``load_connection_csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch import spec

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: A fraction that is not zero; seen in the text, as a decimal type would round a small one away.
FRACTION_PATTERN = r"^[+-]?[0-9]*\.0*[1-9][0-9]*$"
#: A number other than zero; one that a decimal type makes zero is a fraction, such as 1e-25.
NONZERO_PATTERN = r"^[+-]?[0.]*[1-9]"
CSV_FIELDS = spec.RECORD_COLUMNS + ["level"]


# CSV reading options: split on every comma, no quoting or escaping, nothing
# trimmed; an empty field is null and missing trailing fields are null.
CSV_OPTIONS = {"sep": ",", "quote": "\u0000", "escape": "\u0000", "mode": "PERMISSIVE", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_CSV_SCHEMA = ", ".join(f"`{c}` string" for c in CSV_FIELDS)


def read_connections_csv(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the 41 features and label as text, one row per non-empty line."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    base = lines.select("file_name", "line_no", text.alias("_text")).where(F.col("_text") != "")
    # spark_partition_id() is nondeterministic: the optimizer keeps later filters above this projection instead of
    # copying the line's parse into them once per field.
    record = F.when(F.spark_partition_id() >= 0, F.from_csv(F.col("_text"), _CSV_SCHEMA, CSV_OPTIONS))
    parsed = base.select("file_name", "line_no", record.alias("_r"))
    return parsed.select("file_name", "line_no", *[F.col(f"_r.{c}").alias(c) for c in spec.RECORD_COLUMNS])


def _blank(field: Column) -> Column:
    return field.isNull() | (field == "") | (field == "NA")


def _whole_number(field: Column) -> Column:
    """The number as bigint; null where the text is none, has a fraction or is out of range."""
    d = field.try_cast("decimal(38,18)")
    whole = (d == F.floor(d)) & ~field.rlike(FRACTION_PATTERN) & ((d != 0) | ~field.rlike(NONZERO_PATTERN))
    return F.when(whole, F.floor(d).try_cast("bigint"))


def field_ok(field: Column, is_integer: Column) -> Column:
    """True when the text of a numeric feature is acceptable."""
    return _blank(field) | (field.rlike(NUMBER_PATTERN) & (~is_integer | _whole_number(field).isNotNull()))


def csv_parse_errors(rows: DataFrame) -> DataFrame:
    """Every unacceptable numeric field: file_name, line_no, column_name and its text.

    The 38 numeric fields are unpivoted to one row each and checked with a
    single small expression.
    """
    fields = rows.unpivot(["file_name", "line_no"], spec.NUMBER_FEATURES, "column_name", "value")
    is_integer = F.col("column_name").isin(spec.INTEGER_FEATURES)
    return fields.where(~field_ok(F.col("value"), is_integer))


def typed_with_check(rows: DataFrame) -> DataFrame:
    """Rows with the 38 numeric features converted, plus ``_bad_column``, the first bad one.

    One small expression converts and checks every field of a line, instead of 38 copies of it that would take longer to
    compile than to run.
    """
    rates = [i for i, c in enumerate(spec.NUMBER_FEATURES) if c in spec.RATE_FEATURES]

    def typed(field: Column, place: Column) -> Column:
        blank, is_rate = _blank(field), place.isin(rates)
        whole = F.when(~blank & ~is_rate, _whole_number(field))
        rate = F.when(~blank & is_rate, field.try_cast("double"))
        bad = ~blank & (~field.rlike(NUMBER_PATTERN) | F.when(is_rate, rate.isNull()).otherwise(whole.isNull()))
        return F.struct(whole.alias("whole"), rate.alias("rate"), bad.alias("bad"))

    # spark_partition_id() is nondeterministic, so the optimizer does not copy the conversion into every column.
    fields = F.when(F.spark_partition_id() >= 0, F.transform(F.array(*spec.NUMBER_FEATURES), typed))
    checked = rows.withColumn("_fields", fields)
    number = {c: F.col("_fields")[i]["rate" if c in spec.RATE_FEATURES else "whole"].alias(c)
              for i, c in enumerate(spec.NUMBER_FEATURES)}
    bad = F.array_position(F.col("_fields.bad"), True)
    names = F.array(*[F.lit(c) for c in spec.NUMBER_FEATURES])
    return checked.select("file_name", "line_no", *[number.get(c, F.col(c)) for c in spec.RECORD_COLUMNS],
                          F.when(bad > 0, F.element_at(names, bad.cast("int"))).alias("_bad_column"))


class CsvValueError(ValueError):
    """A numeric CSV field holds text that is not a number."""


def coerce_numeric(rows: DataFrame) -> DataFrame:
    """Convert the 38 numeric text columns to bigint / double; any bad text fails the job.

    The check is part of the same pass that converts the values: a filter on
    every row that raises, naming the column and the line, for the first bad
    field.  Being a filter, it cannot be pruned away when only some columns
    are read later, and a write that meets it fails before it commits.
    """
    t = typed_with_check(rows)
    # spark_partition_id() is nondeterministic, so the optimizer keeps the
    # check above this projection instead of copying the whole 38-column
    # parse into the filter below it.
    t = t.withColumn("_bad_column", F.when(F.spark_partition_id() >= 0, F.col("_bad_column")))
    bad = F.col("_bad_column")
    message = F.concat(F.lit("unparsable numeric value in column "), bad, F.lit(" at "),
                       F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string"))
    checked = t.where(F.when(bad.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return checked.drop("_bad_column")


def refused_files(checked: DataFrame) -> DataFrame:
    """One row per file holding an unacceptable field, with its first bad line and column."""
    bad = checked.select("file_name", "line_no", F.col("_bad_column").alias("column_name"))
    bad = bad.where(F.col("column_name").isNotNull())
    first = bad.groupBy("file_name").agg(F.min_by(F.struct("line_no", "column_name"), F.col("line_no")).alias("b"))
    return first.select("file_name", F.col("b.line_no").alias("line_no"), F.col("b.column_name").alias("column_name"))


def accepted_rows(checked: DataFrame, refused: DataFrame) -> DataFrame:
    """Typed rows of the files not refused; an NA label is null."""
    accepted = checked.join(refused.select("file_name"), "file_name", "left_anti")
    label = F.when(F.col(spec.LABEL) == "NA", F.lit(None)).otherwise(F.col(spec.LABEL))
    return accepted.select("file_name", "line_no", *spec.FEATURES, label.alias(spec.LABEL))


def load_connection_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of accepted files, refused files with one bad line and column each)."""
    checked = typed_with_check(read_connections_csv(lines))
    refused = refused_files(checked)
    return accepted_rows(checked, refused), refused
