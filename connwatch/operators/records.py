"""Operators over the labelled connection table: classes, profiles, audits, fitting.

Classes: a row is *normal* when its label is exactly 'normal'; every other
row is an *attack*, null labels and case or white-space variants included,
so the two classes always partition the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connwatch import session, spec
from connwatch.operators import scan, scoring
from connwatch.operators.traffic import category_values


def is_normal(label: Column | None = None) -> Column:
    lab = F.col(spec.LABEL) if label is None else label
    return lab.eqNullSafe(F.lit(spec.NORMAL_LABEL))


def class_of(label: Column | None = None) -> Column:
    return F.when(is_normal(label), F.lit("normal")).otherwise(F.lit("attack"))


def with_class(df: DataFrame) -> DataFrame:
    return df.withColumn("class", class_of())


def split_by_class(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(normal rows, attack rows); no row is dropped and none is in both."""
    return df.where(is_normal()), df.where(~is_normal())


def class_counts(df: DataFrame) -> DataFrame:
    """One row: total, normal, attack.  Also valid on a stream (complete or update mode)."""
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(is_normal()).alias("normal"),
                  F.count_if(~is_normal()).alias("attack"))


def category_domains(df: DataFrame) -> DataFrame:
    """Per categorical column, its sorted distinct non-null values.

    Values are made distinct before they are gathered, with map-side
    combining, so each column's list holds only its domain.
    """
    vals = category_values(df).distinct()
    return (vals.groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("domain"))
                .withColumn("n_values", F.size("domain").cast("int")))


class DomainIndex:
    """Category domains of any size: each column's sorted values with a 1-based index.

    Resampling picks a value by an equi-join on (column, index).
    """

    def __init__(self, df: DataFrame):
        vals = category_values(df).distinct()
        # The first six UTF-8 bytes, as a number, rise with the string order,
        # so they can cut a large domain into chunks numbered in parallel.
        head = F.substring(F.encode(F.col("value"), "UTF-8"), 1, 6)
        lead = F.conv(F.rpad(F.hex(head), 12, "0"), 16, 10).cast("double")
        vals = scan.materialize(vals)
        index = scan.positions(vals, ["column_name"], [F.col("value")], lead, name="_idx").select(
            "column_name", "value", "_idx")
        # Stored as a table, so that the planner knows its size and broadcasts it where it is small.
        path = session.run_folder(df.sparkSession, "category-domains")
        index.write.parquet(path)
        self.index = df.sparkSession.read.schema(index.schema).parquet(path)
        self.sizes = {r["column_name"]: int(r["n"]) for r in
                      vals.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}

    def values_of(self, column: str) -> DataFrame:
        return self.index.where(F.col("column_name") == column).select("_idx", "value")


def category_frequencies(df: DataFrame) -> DataFrame:
    """Count of each categorical value (null is a value) by class, with its share of the class."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in spec.CATEGORICAL])).alias("p")
    v = df.select(pairs, class_of().alias("class")).select("p.column_name", "p.value", "class")
    g = v.groupBy("column_name", "value", "class").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name", "class")
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def clean_label(label: Column) -> Column:
    """A label without blanks around it, in lower case."""
    return F.lower(F.regexp_replace(label, r"^[ \t]+|[ \t]+$", ""))


def distinct_records(df: DataFrame) -> DataFrame:
    """Each distinct connection record once: record_id, the 41 features, label, copies and disagreeing.

    Rows are the same record when all features are equal, nulls and NaN included.  The least ``record_id`` stays.  The
    label is the clean label that most of its rows carry, on a tie the first in code-point order; null labels have no
    vote.  ``disagreeing`` counts the rows with another label.  Repeats are combined within each task before they are
    shuffled, so a record that makes up much of the table does not crowd one task.
    """
    votes = (df.select("record_id", *spec.FEATURES, clean_label(F.col(spec.LABEL)).alias("_label"))
             .groupBy(*spec.FEATURES, "_label").agg(F.min("record_id").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    vote = F.when(F.col("_label").isNotNull(), F.struct((-F.col("_rows")).alias("less"), "_label"))
    each = votes.groupBy(*spec.FEATURES).agg(
        F.min("_first").alias("record_id"), F.sum("_rows").alias("copies"), F.min(vote).alias("_won"),
        F.sum(F.when(F.col("_label").isNotNull(), F.col("_rows"))).alias("_voters"))
    return each.select("record_id", *spec.FEATURES, F.col("_won._label").alias(spec.LABEL), "copies",
                       F.coalesce(F.col("_voters") + F.col("_won.less"), F.lit(0)).alias("disagreeing"))


def label_value_audit(df: DataFrame) -> DataFrame:
    """Every distinct label spelling, its count, its cleaned form and whether it is clean."""
    g = df.groupBy(spec.LABEL).agg(F.count(F.lit(1)).alias("rows"))
    clean = clean_label(F.col(spec.LABEL))
    return g.select(spec.LABEL, "rows", clean.alias("clean_label"),
                    F.coalesce(F.col(spec.LABEL) == clean, F.lit(False)).alias("is_clean"))


def feature_profile(df: DataFrame) -> DataFrame:
    """Nulls, exact distinct values, min, max and mean of each numeric and binary feature.

    Simple statistics come from one aggregate.  Distinct counts avoid one
    expand per column: the (column, value) pairs are combined map-side first,
    then counted per column.
    """
    cols = spec.NUMBER_FEATURES
    simple = df.agg(*[a for c in cols for a in (
        F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
        F.max(F.col(c).cast("double")).alias(f"hi_{c}"), F.avg(F.col(c).cast("double")).alias(f"m_{c}"))])
    stats = simple.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"), F.col(f"lo_{c}").alias("min_value"),
        F.col(f"hi_{c}").alias("max_value"), F.col(f"m_{c}").alias("mean")) for c in cols])).alias("s")).select("s.*")
    pairs = df.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        (F.col(c) if c in spec.INTEGER_FEATURES else F.lit(None).cast("bigint")).alias("iv"),
        (F.col(c) if c in spec.RATE_FEATURES else F.lit(None).cast("double")).alias("dv")) for c in cols])).alias("p"))
    pairs = pairs.select("p.*").where(F.col("iv").isNotNull() | F.col("dv").isNotNull())
    distinct = (pairs.groupBy("column_name", "iv", "dv").agg(F.count(F.lit(1)).alias("_n"))
                     .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    out = stats.join(distinct, "column_name", "left")
    return out.select("column_name", "nulls", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                      "min_value", "max_value", "mean")


QUANTILE_COLUMNS = ["duration", "src_bytes", "dst_bytes", "count"]


def approx_feature_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p25, p50, p75 and p99 per (column, class), rank error at most n / accuracy."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                for c in QUANTILE_COLUMNS])).alias("p")
    v = df.select(pairs, class_of().alias("class")).select("p.column_name", "class", "p.v").where(F.col("v").isNotNull())
    q = v.groupBy("column_name", "class").agg(
        F.percentile_approx("v", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"))
    return q.select("column_name", "class", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def fit_scaler(df: DataFrame) -> DataFrame:
    """Standardization statistics of the 34 numeric features, in the layout of a saved scaler.

    position, column_name, mean, var (population), scale (sqrt of var; 1.0
    when var is 0) and n_samples_seen (non-null values).  One aggregate pass.
    """
    aggs = []
    for c in spec.NUMERIC:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.var_pop(x).alias(f"v_{c}"), F.count(x).alias(f"n_{c}")]
    one = df.agg(*aggs)
    rows = one.select(F.explode(F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean"),
        F.col(f"v_{c}").alias("var"), F.col(f"n_{c}").alias("n_samples_seen")) for i, c in enumerate(spec.NUMERIC)]))
        .alias("s")).select("s.*")
    scale = F.when(F.col("var") == 0, F.lit(1.0)).otherwise(F.sqrt("var"))
    return rows.select("position", "column_name", "mean", "var", scale.alias("scale"), "n_samples_seen")


def running_class_counts(df: DataFrame, key: str = "record_id", chunks: int | None = None) -> DataFrame:
    """For rows in ``key`` order: normal and attack rows so far, this one included."""
    base = df.select(key, spec.LABEL)
    r = scan.running(base, [], [F.col(key)], F.col(key), {
        "normal_so_far": ("sum", is_normal().cast("bigint")),
        "attack_so_far": ("sum", (~is_normal()).cast("bigint"))}, chunks=chunks)
    return r.select(key, "normal_so_far", "attack_so_far")


def fixed_model_metrics(scored: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of predictions against labels."""
    s = scored.where(F.col("prediction").isNotNull() & F.col(spec.LABEL).isNotNull())
    truth = ~is_normal()
    pred = F.col("prediction") == 1
    m = s.agg(F.count(F.lit(1)).alias("rows"), F.count_if(pred & truth).alias("tp"),
              F.count_if(pred & ~truth).alias("fp"), F.count_if(~pred & ~truth).alias("tn"),
              F.count_if(~pred & truth).alias("fn"))

    def ratio(a, b):
        return F.when(b > 0, a / b)
    return m.select("rows", "tp", "fp", "tn", "fn",
                    ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def standardize_records(df: DataFrame, scaler: scoring.Scaler) -> DataFrame:
    """record_id, the standardized numeric features, then binary, categorical and label unchanged."""
    return scoring.standardize_features(df, scaler).select(
        "record_id", *spec.NUMERIC, *spec.BINARY, *spec.CATEGORICAL, spec.LABEL)
