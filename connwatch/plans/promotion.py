"""Retraining the attack classifier and putting the better model into service.

The retrained model and the fixed one judge the same labelled live messages, in one pass over the log topic.  The more
accurate one is recorded in a model registry, from which scoring jobs load whatever is in service when they start.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session, spec
from connwatch.operators import features, parse, scoring
from connwatch.plans import training
from connwatch.sources.registry import FIXED, TRAINED, FixedModel, ModelRegistry, TrainedModel
from connwatch.sources.tables import Tables


def compare_models(messages: DataFrame, models: dict[str, FixedModel | TrainedModel]) -> DataFrame:
    """One row per model: its verdicts on scorable, labelled messages against their labels.

    Messages are parsed once and pass through every model; what is shuffled is four counts per model and task.
    """
    rows = features.scorable_rows(parse.flatten_log_events(messages)).where(F.col(spec.LABEL).isNotNull())
    for name, model in models.items():
        rows = model.predict(rows).withColumnRenamed("prediction", f"_{name}")
    truth = F.col(spec.LABEL) != spec.NORMAL_LABEL
    counts = rows.agg(*[F.count_if((F.col(f"_{name}") == said) & (truth if is_true else ~truth)).alias(f"{name}_{count}")
                        for name in models
                        for count, said, is_true in (("tp", 1, True), ("fp", 1, False), ("tn", 0, False), ("fn", 0, True))])
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), *[F.col(f"{name}_{c}").alias(c)
                                                                      for c in ("tp", "fp", "tn", "fn")])
                               for name in models])).alias("m")
    table = counts.select(each).select("m.*").withColumn("messages", F.expr("tp + fp + tn + fn"))
    return table.select("model", "messages", "tp", "fp", "tn", "fn",
                        F.expr("try_divide(tp + tn, messages)").alias("accuracy"))


def promote_retrained_model(records: DataFrame, messages: DataFrame, scaler_path: str, terms_path: str, model_path: str,
                            registry: ModelRegistry) -> DataFrame:
    """Train on all labelled ``records``, compare with the fixed model on ``messages``, and record the winner.

    The fixed model stays on a tie, and where there is nothing to compare them on.
    """
    spark = records.sparkSession
    training.train_attack_classifier(records, model_path)
    fixed = FixedModel(scoring.load_scaler(spark.read.parquet(scaler_path)),
                       scoring.load_linear_model(spark.read.parquet(terms_path)))
    compared = compare_models(messages, {FIXED: fixed, TRAINED: TrainedModel(PipelineModel.load(model_path))})
    found = compared.collect()  # one row per model
    right = {r["model"]: r["tp"] + r["tn"] for r in found}
    winner = TRAINED if right[TRAINED] > right[FIXED] else FIXED
    if winner == TRAINED:
        registry.put_into_service(TRAINED, pipeline=model_path)
    else:
        registry.put_into_service(FIXED, scaler=scaler_path, terms=terms_path)
    return (spark.createDataFrame(found, compared.schema)
            .withColumn("promoted", F.col("model") == winner))


def score_with_model_in_service(messages: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Status events of scorable messages, batch or stream, under the model in service."""
    rows = features.scorable_rows(parse.flatten_log_events(messages))
    return scoring.to_status_events(registry.load().predict(rows))


def promote_retrained_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain on the labelled table and put the better of the two models into service."""
    t = Tables(spark, tables_dir)
    folder = session.run_folder(spark, "promote_retrained_model")
    root = t.root.rstrip("/")
    return promote_retrained_model(t.conn_records(), t.log_messages(), f"{root}/scaler_stats.parquet",
                                   f"{root}/model_terms.parquet", f"{folder}/model",
                                   ModelRegistry(spark, f"{folder}/registry"))
