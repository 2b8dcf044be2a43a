"""Scaling, the linear model, verdicts and model-output checks."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import record
from connwatch import spec
from connwatch.operators import features, records, scoring


def test_scaler_population_statistics(spark):
    df = spark.createDataFrame([(float(x), 5.0) for x in (1, 2, 3)], "a double, b double")
    stats = df.agg(F.avg("a").alias("ma"), F.var_pop("a").alias("va"), F.var_pop("b").alias("vb")).collect()[0]
    sc = scoring.Scaler({"a": stats["ma"], "b": 5.0}, {"a": stats["va"] ** 0.5, "b": 1.0 if stats["vb"] == 0 else 0})
    out = df.select(sc.z("a").alias("za"), sc.z("b", F.lit(7.0)).alias("zb")).collect()
    assert [round(r["za"], 4) for r in out] == [-1.2247, 0.0, 1.2247]
    assert out[0]["zb"] == 2.0


def test_fit_scaler_constant_column_has_scale_one(spark):
    rows = [record(duration=5) for _ in range(3)]
    df = spark.createDataFrame(rows, spec.record_struct())
    fitted = {r["column_name"]: r for r in records.fit_scaler(df).collect()}
    assert fitted["duration"]["scale"] == 1.0 and fitted["duration"]["var"] == 0.0
    assert fitted["duration"]["n_samples_seen"] == 3
    assert [r["position"] for r in records.fit_scaler(df).orderBy("position").collect()] == list(range(1, 35))


def _model(spark, rows):
    return scoring.load_linear_model(spark.createDataFrame(rows, "term string, feature string, category_value string, weight double"))


def test_predict_keeps_rows_unscaled_and_nulls_give_null(spark):
    stats = spark.createDataFrame([(c, 10.0, 2.0) for c in spec.NUMERIC], "column_name string, mean double, scale double")
    sc = scoring.load_scaler(stats)
    model = _model(spark, [("intercept", None, None, -1.0), ("numeric", "count", None, 1.0),
                           ("category", "service", "http", 0.5)])
    df = spark.createDataFrame([record(count=14), record(count=10), record(count=None), record(service=" http")],
                               spec.record_struct())
    out = scoring.predict_attack(df, sc, model).collect()
    assert out[0]["count"] == 14 and out[0]["score"] == pytest.approx(1.5) and out[0]["prediction"] == 1
    assert out[1]["score"] == pytest.approx(-0.5) and out[1]["prediction"] == 0
    assert out[2]["score"] is None and out[2]["prediction"] is None
    assert out[3]["score"] == pytest.approx(-4.5)  # " http" is not "http": no category weight


def test_model_without_prediction_fails(spark):
    with pytest.raises(scoring.ModelOutputError):
        _model(spark, [("numeric", "count", None, 1.0)])


def test_status_mapping(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "prediction int")
    got = [r[0] for r in df.select(scoring.status_of(F.col("prediction"))).collect()]
    assert got == ["ATTACK", "NORMAL", "NORMAL", "NORMAL"]


def test_missing_feature_column_is_named(spark):
    df = spark.createDataFrame([record()], spec.record_struct()).drop("urgent")
    with pytest.raises(features.MissingFeatureError, match="urgent"):
        features.select_model_features(df, keys=("label",))


class _NoPrediction:
    def predict(self, frame):
        return pd.DataFrame({"other": [0] * len(frame)})


class _Threshold:
    def predict(self, frame):
        return pd.DataFrame({"attack_prediction": (frame["count"] > 0).astype("int32")})


def test_custom_model_attaches_prediction_to_unscaled_rows(spark):
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers cannot import this test module
    stats = spark.createDataFrame([(c, 10.0, 2.0) for c in spec.NUMERIC], "column_name string, mean double, scale double")
    sc = scoring.load_scaler(stats)
    df = spark.createDataFrame([record(count=14), record(count=6)], spec.record_struct())
    out = scoring.score_with_model(df, _Threshold, sc).orderBy(F.col("count").desc()).collect()
    assert [(r["count"], r["prediction"]) for r in out] == [(14, 1), (6, 0)]
    with pytest.raises(Exception, match="attack_prediction"):
        scoring.score_with_model(df, _NoPrediction, sc).collect()
