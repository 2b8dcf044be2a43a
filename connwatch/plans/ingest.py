"""Loading landed CSV files of connection records into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connwatch import session
from connwatch.sources import csv_lines
from connwatch.sources.tables import Tables


def load_connection_csv_job(lines: DataFrame, out_path: str, refused_path: str) -> DataFrame:
    """Write the typed rows of accepted files and the refused-file report; return the typed table."""
    spark = lines.sparkSession
    checked = csv_lines.typed_with_check(csv_lines.read_connections_csv(lines))
    csv_lines.refused_files(checked).write.mode("overwrite").parquet(refused_path)
    refused = spark.read.parquet(refused_path)
    csv_lines.accepted_rows(checked, refused).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def load_connection_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = session.run_folder(spark, "load_connection_csv")
    return load_connection_csv_job(Tables(spark, tables_dir).csv_lines(), f"{folder}/connections",
                                   f"{folder}/refused_files")


def read_connections_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.read_connections_csv(Tables(spark, tables_dir).csv_lines())


def csv_parse_errors_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.csv_parse_errors(csv_lines.read_connections_csv(Tables(spark, tables_dir).csv_lines()))
