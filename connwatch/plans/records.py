"""Batch jobs over the labelled connection table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session, spec
from connwatch.operators import augment, records, scoring
from connwatch.sources.tables import Tables


def split_by_class_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, label and class of every row (the two classes of ``records.split_by_class``)."""
    df = Tables(spark, tables_dir).conn_records()
    normal, attack = records.split_by_class(df.select("record_id", spec.LABEL))
    return (normal.withColumn("class", F.lit("normal"))
            .unionByName(attack.withColumn("class", F.lit("attack"))))


def class_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.class_counts(Tables(spark, tables_dir).conn_records())


def category_domains_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.category_domains(Tables(spark, tables_dir).conn_records())


def category_frequencies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.category_frequencies(Tables(spark, tables_dir).conn_records())


def label_value_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.label_value_audit(Tables(spark, tables_dir).conn_records())


def feature_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.feature_profile(Tables(spark, tables_dir).conn_records())


def approx_feature_quantiles_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.approx_feature_quantiles(Tables(spark, tables_dir).conn_records())


def running_class_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.running_class_counts(Tables(spark, tables_dir).conn_records())


def standardize_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.standardize_records(t.conn_records(), t.scaler())


def predict_attack_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    scored = scoring.predict_attack(t.conn_records(), t.scaler(), t.linear_model())
    return scored.select("record_id", *spec.RECORD_COLUMNS, "score", "prediction")


def fixed_model_metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.fixed_model_metrics(scoring.predict_attack(t.conn_records(), t.scaler(), t.linear_model()))


def fit_scaler_job(records_df: DataFrame, out_path: str) -> DataFrame:
    """Fit the scaler over a labelled table, save it as Parquet, and return the saved table."""
    records.fit_scaler(records_df).coalesce(1).write.mode("overwrite").parquet(out_path)
    return records_df.sparkSession.read.parquet(out_path)


def fit_scaler_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = session.run_folder(spark, "fit_scaler") + "/scaler_stats"
    return fit_scaler_job(Tables(spark, tables_dir).conn_records(), out)


def balanced_sample_table(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    return augment.balanced_sample(Tables(spark, tables_dir).conn_records(), n, seed)


def assign_devices_table(spark: SparkSession, tables_dir: str, n_devices: int = 10, seed: int = 42) -> DataFrame:
    df = Tables(spark, tables_dir).conn_records().select("record_id")
    return augment.assign_devices(df, n_devices, seed)


def jitter_counts_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    df = Tables(spark, tables_dir).conn_records().select("record_id", *spec.JITTERED_COUNTS)
    return augment.jitter_counts(df, seed)


def jitter_rates_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    df = Tables(spark, tables_dir).conn_records().select("record_id", *spec.RATE_FEATURES)
    return augment.jitter_rates(df, seed)


def resample_categories_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    df = Tables(spark, tables_dir).conn_records()
    domains = records.DomainIndex(df)
    return augment.resample_categories(df.select("record_id", *spec.CATEGORICAL), domains, seed)


def enforce_label_rules_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    df = Tables(spark, tables_dir).conn_records().select("record_id", spec.LABEL, "count")
    return augment.enforce_label_rules(df, seed)


def augment_records_table(spark: SparkSession, tables_dir: str, synthetic_ratio: float = 0.5,
                          seed: int = 42) -> DataFrame:
    df = Tables(spark, tables_dir).conn_records()
    domains = records.DomainIndex(df)
    out = augment.augment_records(df.select("record_id", *spec.RECORD_COLUMNS), domains, synthetic_ratio, seed)
    return out.select("record_id", "synthetic", *spec.RECORD_COLUMNS)


def augmented_balanced_table_job(records_df: DataFrame, out_path: str, n: int | None = None,
                                 synthetic_ratio: float = 0.5, seed: int = 42) -> DataFrame:
    """Write the balanced, partly perturbed training table and return it as written."""
    table = augment.augmented_balanced_table(records_df, n, synthetic_ratio, seed)
    table.write.mode("overwrite").parquet(out_path)
    return records_df.sparkSession.read.parquet(out_path)


def augmented_balanced_table_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = session.run_folder(spark, "augmented_balanced_table") + "/table"
    return augmented_balanced_table_job(Tables(spark, tables_dir).conn_records(), out)


def dedupe_labelled_records_job(records_df: DataFrame, out_path: str) -> DataFrame:
    """Write each distinct record once, with one label, and return the table as written."""
    table = records.distinct_records(records_df)
    table.write.mode("overwrite").parquet(out_path)
    return records_df.sparkSession.read.schema(table.schema).parquet(out_path)


def dedupe_labelled_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training table without repeats, which would bias training and leak into held-out rows."""
    out = session.run_folder(spark, "dedupe_labelled_records") + "/table"
    return dedupe_labelled_records_job(Tables(spark, tables_dir).conn_records(), out)
