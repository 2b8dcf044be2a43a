"""Trained classifiers: held-out accuracy, identical predictions after reload and in a stream."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from connwatch.plans import training
from connwatch.sources.tables import Tables


@pytest.mark.parametrize("kind", ["logistic", "network"])
def test_held_out_accuracy_and_reload(spark, medium, scratch, kind):
    conn = Tables(spark, medium).conn_records()
    out = training.train_and_evaluate(conn, f"{scratch}/model", kind)
    n = out.count()
    acc = out.where(F.col("prediction") == F.col("label_attack")).count() / n
    assert 0.85 <= acc <= 0.97, acc
    again = training.predict_with(PipelineModel.load(f"{scratch}/model"),
                                  training.with_target(training.holdout(conn)[1]))
    assert out.exceptAll(again.select("record_id", F.col("label_attack").cast("int"), "prediction")).count() == 0


def test_trained_verdicts_on_log_topic_agree_with_labels(spark, medium):
    df = training.score_logs_with_trained_model_table(spark, medium)
    labelled = df.where(F.col("original_label").isNotNull())
    truth = F.when(F.col("original_label") == "normal", "NORMAL").otherwise("ATTACK")
    assert labelled.where(F.col("status") == truth).count() / labelled.count() >= 0.85
