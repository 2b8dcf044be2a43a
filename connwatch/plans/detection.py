"""Detection over the log topic in batch: score every message, then report.

All reports share one plan prefix: parse each message once, keep the
scorable ones (device present, 41 inputs present and not NaN), score them
with the fitted scaler and linear model (literals of one projection), and
map the prediction to a status.  That prefix is narrow, so a report costs
one scan plus the shuffle of its own aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.operators import features, parse, scoring, thresholds
from connwatch.sources.tables import Tables


def scored_messages(messages: DataFrame, scaler: scoring.Scaler, model: scoring.LinearModel,
                    keep: tuple[str, ...] = ("arrival",)) -> DataFrame:
    """Scorable log messages, flattened and unscaled, with score, prediction and status."""
    return scored_parsed(parse.with_parsed_event(messages), scaler, model, keep)


def scored_parsed(parsed: DataFrame, scaler: scoring.Scaler, model: scoring.LinearModel,
                  keep: tuple[str, ...] = ("arrival",)) -> DataFrame:
    """As scored_messages, from messages already parsed by ``parse.with_parsed_event``."""
    flat = parsed.select("partition", "offset", *parse.flat_columns(), *keep)
    ok = features.scorable_rows(flat)
    scored = scoring.predict_attack(ok, scaler, model)
    return scored.withColumn("status", scoring.status_of(F.col("prediction")))


def truth_of(label) -> F.Column:
    """normal / attack / unlabelled, by the exact label text."""
    return (F.when(label.isNull(), F.lit("unlabelled"))
            .when(label == F.lit(spec.NORMAL_LABEL), F.lit("normal")).otherwise(F.lit("attack")))


def current_device_status(messages: DataFrame, scaler: scoring.Scaler, model: scoring.LinearModel) -> DataFrame:
    """Each device's latest verdict: its last scorable message in arrival order, and how many it had."""
    s = scored_messages(messages, scaler, model)
    order = F.struct("arrival", "partition", "offset")
    last = F.struct("timestamp", "status", F.col(spec.LABEL).alias("original_label"), "arrival")
    g = s.groupBy("device_id").agg(F.max_by(last, order).alias("last"), F.count(F.lit(1)).alias("scored"))
    return g.select("device_id", "last.timestamp", "last.status", "last.original_label", "last.arrival", "scored")


def status_events(messages: DataFrame, scaler: scoring.Scaler, model: scoring.LinearModel) -> DataFrame:
    """Every message as a status event; a message that cannot be scored reads NORMAL."""
    flat = parse.flatten_log_events(messages)
    scored = scoring.predict_attack(flat, scaler, model)
    return scoring.to_status_events(scored)


def detection_confusion_matrix(messages: DataFrame, scaler, model) -> DataFrame:
    s = scored_messages(messages, scaler, model)
    return (s.groupBy(truth_of(F.col(spec.LABEL)).alias("truth"), "status")
             .agg(F.count(F.lit(1)).alias("messages")))


def detection_quality_by_attack_type(messages: DataFrame, scaler, model) -> DataFrame:
    s = scored_messages(messages, scaler, model).where(F.col(spec.LABEL).isNotNull())
    g = s.groupBy(spec.LABEL).agg(F.count(F.lit(1)).alias("messages"),
                                  F.count_if(F.col("status") == spec.STATUS_ATTACK).alias("flagged"))
    return g.withColumn("flagged_share", F.col("flagged") / F.col("messages"))


def device_attack_share(messages: DataFrame, scaler, model) -> DataFrame:
    s = scored_messages(messages, scaler, model)
    is_attack = F.col("status") == spec.STATUS_ATTACK
    g = s.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(is_attack).alias("attacks"),
        F.max(F.when(is_attack, F.col("arrival"))).alias("last_attack"))
    return g.select("device_id", "messages", "attacks", (F.col("attacks") / F.col("messages")).alias("attack_share"),
                    "last_attack")


def top_attacking_devices(messages: DataFrame, scaler, model, top: int = 10) -> DataFrame:
    """Devices ranked by ATTACK verdicts (rank = 1 + devices with more), ties at the cut kept.

    The rank filter over the per-device table becomes a window group limit:
    each partition keeps only its own top ``top`` (with ties) before the few
    survivors meet in one task, so no task sees every device.
    """
    per_device = device_attack_share(messages, scaler, model).where(F.col("attacks") > 0)
    w = Window.orderBy(F.col("attacks").desc())
    ranked = per_device.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= top).select(F.col("rank").cast("int").alias("rank"), "device_id",
                                                     "attacks", "messages")


def explain_attack_verdicts(messages: DataFrame, scaler, model, top: int = 3) -> DataFrame:
    """For every message called an attack, the ``top`` features that raised its score most."""
    attacks = scored_messages(messages, scaler, model).where(F.col("status") == spec.STATUS_ATTACK)
    return scoring.top_contributions(attacks, scaler, model, top)


def tune_attack_threshold(messages: DataFrame, scaler, model, limits: tuple[int, ...] = thresholds.LIMITS) -> DataFrame:
    """Per limit on false alarms in percent, the score above which to call an attack, and what that detects."""
    s = scored_messages(messages, scaler, model).where(F.col(spec.LABEL).isNotNull())
    return thresholds.alarm_thresholds(s.select("score", (F.col(spec.LABEL) != spec.NORMAL_LABEL).alias("is_attack")), limits)


def feature_drift(messages: DataFrame, stats: DataFrame) -> DataFrame:
    """Live mean and spread of each numeric feature over scorable messages, against the fitted scaler."""
    flat = parse.flatten_log_events(messages)
    ok = features.scorable_rows(flat)
    aggs = []
    for c in spec.NUMERIC:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    live = ok.agg(*aggs)
    stacked = live.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("live_mean"), F.col(f"s_{c}").alias("live_std"))
        for c in spec.NUMERIC])).alias("r")).select("r.*")
    st = stats.select("column_name", F.col("mean").alias("fitted_mean"), "scale")
    j = st.join(F.broadcast(stacked), "column_name", "left")
    scale = F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale"))
    return j.select("column_name", "live_mean", "live_std", "fitted_mean",
                    ((F.col("live_mean") - F.col("fitted_mean")) / scale).alias("shift"),
                    (F.col("live_std") / scale).alias("ratio"))


# ---- jobs over the stored tables -------------------------------------------------------------

def current_device_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: each device's latest fixed-model verdict over the whole log topic."""
    t = Tables(spark, tables_dir)
    return current_device_status(t.log_messages(), t.scaler(), t.linear_model())


def to_status_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status_events(t.log_messages(), t.scaler(), t.linear_model())


def detection_confusion_matrix_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detection_confusion_matrix(t.log_messages(), t.scaler(), t.linear_model())


def detection_quality_by_attack_type_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detection_quality_by_attack_type(t.log_messages(), t.scaler(), t.linear_model())


def device_attack_share_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return device_attack_share(t.log_messages(), t.scaler(), t.linear_model())


def top_attacking_devices_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_attacking_devices(t.log_messages(), t.scaler(), t.linear_model())


def feature_drift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feature_drift(t.log_messages(), t.table("scaler_stats"))


def explain_attack_verdicts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each flagged message was flagged, so an analyst need not guess."""
    t = Tables(spark, tables_dir)
    return explain_attack_verdicts(t.log_messages(), t.scaler(), t.linear_model())


def tune_attack_threshold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to set the fixed model's threshold so that false alarms on live traffic stay bearable."""
    t = Tables(spark, tables_dir)
    return tune_attack_threshold(t.log_messages(), t.scaler(), t.linear_model())
