"""Which model is in service: a folder of numbered records, of which the last one counts.

A record names the kind of model and where it is stored.  It is written under a draft name and then renamed, so a scoring
job that reads the folder finds the old model or the new one, never half a record.  Earlier records stay as the history
of what was in service when.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session
from connwatch.operators import scoring

FIXED, TRAINED = "fixed", "retrained"


class NoModelError(RuntimeError):
    """No model was put into service yet."""


@dataclass(frozen=True)
class FixedModel:
    """A linear model with its scaler, as stored in two tables."""

    scaler: scoring.Scaler
    model: scoring.LinearModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``prediction`` to rows with all model inputs."""
        return scoring.predict_attack(rows, self.scaler, self.model).drop("score")


@dataclass(frozen=True)
class TrainedModel:
    """A saved pipeline: preprocessing and classifier."""

    pipeline: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``prediction`` to rows with all model inputs."""
        scored = self.pipeline.transform(rows)
        return scored.select(*rows.columns, F.col("prediction").cast("int").alias("prediction"))


class ModelRegistry:
    """The models put into service so far, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _numbers(self) -> list[int]:
        names = session.list_children(self.spark, self.path)
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def put_into_service(self, kind: str, **places: str) -> int:
        """Record a model as the one in service and return the record's number.

        ``fixed`` takes the tables ``scaler`` and ``terms``, ``retrained`` the saved ``pipeline``.
        """
        while True:
            number = max(self._numbers(), default=0) + 1
            if session.publish_text(self.spark, f"{self.path}/{number:08d}.json", json.dumps({"kind": kind, **places})):
                return number

    def record(self) -> dict:
        """What was recorded about the model in service."""
        numbers = self._numbers()
        if not numbers:
            raise NoModelError(f"no model is in service: {self.path}")
        return json.loads(session.read_text(self.spark, f"{self.path}/{numbers[-1]:08d}.json"))

    def load(self) -> FixedModel | TrainedModel:
        """The model in service, ready to score batches and streams."""
        record = self.record()
        if record["kind"] == TRAINED:
            return TrainedModel(PipelineModel.load(record["pipeline"]))
        read = self.spark.read.parquet
        return FixedModel(scoring.load_scaler(read(record["scaler"])), scoring.load_linear_model(read(record["terms"])))
