"""The stored inputs of the jobs: a folder holding one Parquet table per name.

``log_messages``, ``status_messages`` and ``live_status_messages`` (what a running
service published for the log messages) are topic dumps in the Kafka layout;
``conn_records`` is the labelled connection table; ``conn_csv_lines`` holds
landed CSV lines; ``scaler_stats`` and ``model_terms`` are fitted artifacts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from connwatch import session, spec
from connwatch.operators import scoring
from connwatch.sources.topics import Topic


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def conn_records(self) -> DataFrame:
        return self.table("conn_records")

    def csv_lines(self) -> DataFrame:
        return self.table("conn_csv_lines")

    def _topic(self, name: str, table: str) -> Topic:
        """A topic dump stored as one file, or as a folder of part files."""
        path = f"{self.root.rstrip('/')}/{table}.parquet"
        if session.is_folder(self.spark, path):
            return Topic(name, path=path)
        return Topic(name, path=self.root, files=f"{table}.parquet")

    @property
    def log_topic(self) -> Topic:
        return self._topic(spec.LOG_TOPIC, "log_messages")

    @property
    def status_topic(self) -> Topic:
        return self._topic(spec.STATUS_TOPIC, "status_messages")

    @property
    def live_status_topic(self) -> Topic:
        return self._topic(spec.STATUS_TOPIC, "live_status_messages")

    def log_messages(self) -> DataFrame:
        return self.table("log_messages")

    def status_messages(self) -> DataFrame:
        return self.table("status_messages")

    def live_status_messages(self) -> DataFrame:
        return self.table("live_status_messages")

    def scaler(self) -> scoring.Scaler:
        return scoring.load_scaler(self.table("scaler_stats"))

    def linear_model(self) -> scoring.LinearModel:
        return scoring.load_linear_model(self.table("model_terms"))
