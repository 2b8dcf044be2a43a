"""Scoring log rows with a model object of the user's own, on the executors.

``score_with_model`` calls the factory once per task and feeds the model
Arrow batches of the 41 inputs (numeric ones standardized).  The example
model below is a small hand-weighted rule set, as a user might plug in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connwatch.operators import features, parse, scoring
from connwatch.sources.tables import Tables


class WeightedRulesModel:
    """A hand-weighted detector over standardized inputs, returning ``attack_prediction``.

    score = -0.5 + z(serror_rate) + z(rerror_rate) + 0.5 z(count) - logged_in
            + 2 when the service is ecr_i or telnet; attack when score > 0.
    """

    def predict(self, frame):
        import pandas as pd
        score = (-0.5 + frame["serror_rate"] + frame["rerror_rate"] + 0.5 * frame["count"]
                 - frame["logged_in"].astype("float64") + 2.0 * frame["service"].isin(["ecr_i", "telnet"]))
        return pd.DataFrame({"attack_prediction": (score > 0).astype("int32")})


def weighted_rules_model() -> WeightedRulesModel:
    return WeightedRulesModel()


def score_with_custom_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    flat = parse.flatten_log_events(t.log_messages())
    ok = features.scorable_rows(flat)
    return scoring.score_with_model(ok, weighted_rules_model, t.scaler())
