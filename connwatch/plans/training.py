"""Training an attack classifier with MLlib and scoring with the saved model.

The saved artifact is one ``PipelineModel``: category indexing and one-hot
encoding (unseen values get their own slot), standardization of the 34
numeric features fitted on the training rows, assembly with the 4 binary
features, and the classifier.  Loading it gives the same predictions in
batch and in a stream, and MLlib ships the fitted stages to the executors
once per task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session, spec
from connwatch.operators import features, parse, scoring
from connwatch.sources.tables import Tables
from connwatch.sources.topics import read_topic_stream
from connwatch.streaming import runner

TARGET = "label_attack"


def with_target(df: DataFrame) -> DataFrame:
    """label_attack = 1 when the label is not exactly 'normal'; rows without a label are dropped."""
    return (df.where(F.col(spec.LABEL).isNotNull())
              .withColumn(TARGET, F.when(F.col(spec.LABEL) == spec.NORMAL_LABEL, 0).otherwise(1)))


def holdout(df: DataFrame, key: str = "record_id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): a row is held out when key % folds = 0."""
    held = (F.col(key) % folds) == 0
    return df.where(~held), df.where(held)


def preprocessing_stages() -> list:
    idx = [f"_{c}_idx" for c in spec.CATEGORICAL]
    onehot = [f"_{c}_onehot" for c in spec.CATEGORICAL]
    return [
        StringIndexer(inputCols=spec.CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=spec.NUMERIC, outputCol="_numeric", handleInvalid="skip"),
        StandardScaler(inputCol="_numeric", outputCol="_numeric_z", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_numeric_z", *spec.BINARY, *onehot], outputCol="_features", handleInvalid="skip"),
    ]


def train_attack_classifier(train: DataFrame, model_path: str, kind: str = "logistic", seed: int = 42,
                            max_iter: int = 20, hidden: int = 16) -> PipelineModel:
    """Fit preprocessing and a classifier (``logistic`` or ``network``) and save them together."""
    rows = with_target(train)
    rows = features.keep_where(rows, features.inputs_valid(rows))
    prep = Pipeline(stages=preprocessing_stages()).fit(rows)
    if kind == "logistic":
        clf = LogisticRegression(featuresCol="_features", labelCol=TARGET, maxIter=max_iter)
    elif kind == "network":
        width = prep.transform(rows.limit(1)).select("_features").first()[0].size
        clf = MultilayerPerceptronClassifier(featuresCol="_features", labelCol=TARGET, layers=[width, hidden, 2],
                                             maxIter=max_iter, seed=seed)
    else:
        raise ValueError(f"unknown classifier kind {kind!r}")
    fitted = clf.fit(prep.transform(rows))
    model = PipelineModel(stages=list(prep.stages) + [fitted])
    model.write().overwrite().save(model_path)
    return model


def predict_with(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows with all 41 inputs scored by a saved pipeline: the input columns plus prediction (int)."""
    ok = features.keep_where(df, features.inputs_valid(df))
    out = model.transform(ok)
    return out.select(*df.columns, F.col("prediction").cast("int").alias("prediction"))


def train_and_evaluate(records: DataFrame, model_path: str, kind: str, seed: int = 42) -> DataFrame:
    """Train on the non-held-out rows, reload the saved model, score the held-out rows."""
    train, held = holdout(records)
    train_attack_classifier(train, model_path, kind=kind, seed=seed)
    model = PipelineModel.load(model_path)
    scored = predict_with(model, with_target(held))
    return scored.select("record_id", F.col(TARGET).cast("int").alias(TARGET), "prediction")


def train_attack_classifier_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = session.run_folder(spark, "train_attack_classifier")
    return train_and_evaluate(Tables(spark, tables_dir).conn_records(), f"{folder}/model", "logistic")


def train_network_attack_classifier_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = session.run_folder(spark, "train_network_attack_classifier")
    return train_and_evaluate(Tables(spark, tables_dir).conn_records(), f"{folder}/model", "network")


def scored_log_events(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Status events of scorable log messages under a saved pipeline (batch or stream)."""
    flat = parse.flatten_log_events(messages)
    ok = features.scorable_rows(flat)
    scored = model.transform(ok)
    return scoring.to_status_events(scored.withColumn("prediction", F.col("prediction").cast("int")))


def start_trained_detection(spark: SparkSession, topic, model_path: str, out: str, checkpoint: str,
                            starting_offsets: str = "latest", trigger: dict | None = None,
                            max_files_per_trigger: int | None = None):
    """Score the log topic as a stream with a saved pipeline into a folder of status events."""
    model = PipelineModel.load(model_path)
    s = read_topic_stream(spark, topic, checkpoint, starting_offsets, max_files_per_trigger)
    w = (scored_log_events(s, model).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint))
    return runner.start(w, trigger)


def score_logs_with_trained_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled table, then score the stored log topic as a stream with the saved model."""
    t = Tables(spark, tables_dir)
    folder = session.run_folder(spark, "score_logs_with_trained_model")
    train, _ = holdout(t.conn_records())
    train_attack_classifier(train, f"{folder}/model", kind="logistic")
    q = start_trained_detection(spark, t.log_topic, f"{folder}/model", f"{folder}/events", f"{folder}/checkpoint",
                                starting_offsets="earliest", trigger=runner.trigger_options(available_now=True))
    runner.run_until_done(q)
    schema = ("partition int, offset bigint, device_id string, timestamp string, status string, "
              "original_label string")
    return spark.read.schema(schema).parquet(f"{folder}/events")
