"""Standardization with fitted statistics, and scoring with a fitted model.

The scaler (one row per numeric feature) and the linear model (one row per
term) are small fitted artifacts with a fixed number of rows.  They are read
once when the plan is built and become literals of a single projection, so
scoring is a narrow, code-generated map over the rows: no join, no shuffle,
and a verdict that depends on no other row and not on batching.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch import spec
from connwatch.operators.features import inputs_valid, require_columns


class ModelOutputError(ValueError):
    """The model yields no attack prediction."""


@dataclass(frozen=True)
class Scaler:
    """Fitted standardization: per numeric feature, its mean and scale."""

    mean: dict
    scale: dict

    def z(self, c: str, value: Column | None = None) -> Column:
        """(x - mean) / scale for one feature; a scale of 0 counts as 1."""
        x = F.col(c) if value is None else value
        s = self.scale[c]
        s = 1.0 if not s else float(s)
        return (x.cast("double") - F.lit(float(self.mean[c]))) / F.lit(s)


def load_scaler(stats: DataFrame) -> Scaler:
    """Read fitted statistics (layout of a saved scaler: column_name, mean, scale)."""
    rows = stats.select("column_name", "mean", "scale").collect()
    mean = {r["column_name"]: r["mean"] for r in rows}
    scale = {r["column_name"]: r["scale"] for r in rows}
    missing = [c for c in spec.NUMERIC if c not in mean]
    if missing:
        raise ValueError(f"scaler has no statistics for: {', '.join(missing)}")
    return Scaler(mean, scale)


@dataclass(frozen=True)
class LinearModel:
    """A fixed linear attack classifier.

    score = intercept + sum(w * z(x)) over numeric terms + sum(w * x) over binary
    terms + sum(w where the category equals its value exactly).
    """

    intercept: float
    numeric: dict
    binary: dict
    category: dict  # feature -> {value: weight}

    def contributions(self, scaler: Scaler) -> dict[str, Column]:
        """What each feature adds to the score of a row, by feature name."""
        parts = {c: F.lit(float(w)) * scaler.z(c) for c, w in self.numeric.items()}
        parts |= {c: F.lit(float(w)) * F.col(c).cast("double") for c, w in self.binary.items()}
        for c, values in self.category.items():
            weights = F.create_map(*[F.lit(x) for v, w in values.items() for x in (v, float(w))])
            parts[c] = F.coalesce(F.try_element_at(weights, F.col(c)), F.lit(0.0))
        return parts

    def score(self, scaler: Scaler) -> Column:
        total = F.lit(float(self.intercept))
        for part in self.contributions(scaler).values():
            total = total + part
        return total


def load_linear_model(terms: DataFrame) -> LinearModel:
    """Read model terms (term, feature, category_value, weight)."""
    rows = terms.select("term", "feature", "category_value", "weight").collect()
    intercepts = [r["weight"] for r in rows if r["term"] == "intercept"]
    if len(intercepts) != 1:
        raise ModelOutputError("the model yields no attack prediction: it needs exactly one intercept term")
    numeric, binary, category = {}, {}, {}
    for r in rows:
        t, f, w = r["term"], r["feature"], r["weight"]
        if t == "numeric" and f in spec.NUMERIC:
            numeric[f] = numeric.get(f, 0.0) + w
        elif t == "binary" and f in spec.BINARY:
            binary[f] = binary.get(f, 0.0) + w
        elif t == "category" and f in spec.CATEGORICAL and r["category_value"] is not None:
            category.setdefault(f, {})
            category[f][r["category_value"]] = category[f].get(r["category_value"], 0.0) + w
        elif t != "intercept":
            raise ModelOutputError(f"unknown model term {t!r} for feature {f!r}")
    return LinearModel(float(intercepts[0]), numeric, binary, category)


def standardize_features(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the 34 numeric features by their standardized values (double)."""
    require_columns(df, spec.NUMERIC)
    numeric = set(spec.NUMERIC)
    return df.select(*[scaler.z(c).alias(c) if c in numeric else F.col(c) for c in df.columns])


def predict_attack(df: DataFrame, scaler: Scaler, model: LinearModel) -> DataFrame:
    """Append score and prediction (1 attack, 0 normal) to the unscaled rows.

    Scaled values exist only inside the score expression; the row comes back
    as it went in.  A null or NaN input gives a null score and prediction.
    """
    require_columns(df, spec.MODEL_INPUTS)
    valid = inputs_valid(df)
    score = F.when(valid, model.score(scaler))
    return (df.withColumn("score", score)
              .withColumn("prediction", F.when(F.col("score").isNotNull(),
                                               (F.col("score") > 0).cast("int"))))


def top_contributions(scored: DataFrame, scaler: Scaler, model: LinearModel, top: int = 3,
                      keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The features that raised each row's score most: keys, device_id, rank, feature and contribution.

    Only contributions above 0 count, and equal ones rank by feature name.  They are sorted within the row, so nothing
    is shuffled.
    """
    parts = F.array(*[F.struct((-c).alias("less"), F.lit(f).alias("feature"))
                      for f, c in model.contributions(scaler).items()])
    raised = F.slice(F.array_sort(F.filter(parts, lambda p: p["less"] < 0)), 1, top)
    # The sorted array is built once, in a column of its own, before its entries become rows.
    rows = scored.select(*keys, "device_id", F.when(F.spark_partition_id() >= 0, raised).alias("_raised"))
    return (rows.select(*keys, "device_id", F.posexplode("_raised").alias("_place", "_part"))
                .select(*keys, (F.col("_place") + 1).alias("rank"), "device_id", F.col("_part.feature").alias("feature"),
                        (-F.col("_part.less")).alias("contribution")))


def status_of(prediction: Column) -> Column:
    """ATTACK for prediction 1; NORMAL for anything else, a missing prediction included."""
    return F.when(prediction == 1, F.lit(spec.STATUS_ATTACK)).otherwise(F.lit(spec.STATUS_NORMAL))


def to_status_events(scored: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Scored rows as status events: keys, device_id, timestamp, status, original_label.

    Without a label column the label reads 'N/A'; a null label stays null.
    """
    label = F.col(spec.LABEL) if spec.LABEL in scored.columns else F.lit("N/A")
    return scored.select(*keys, "device_id", "timestamp", status_of(F.col("prediction")).alias("status"),
                         label.alias("original_label"))


def score_with_model(df: DataFrame, model_factory, scaler: Scaler | None = None,
                     prediction_column: str = "attack_prediction") -> DataFrame:
    """Score rows on the executors with a user-supplied model object.

    ``model_factory()`` is called once per task and must return an object whose
    ``predict(frame)`` takes a pandas frame of the 41 inputs in model order
    (numeric ones standardized when a scaler is given) and returns a frame with
    an ``attack_prediction`` column.  The prediction is attached to the
    unscaled rows as ``prediction``.
    """
    import pandas as pd  # executors need pandas and pyarrow for Arrow batches

    from connwatch import session
    session.ship_package(df.sparkSession)
    require_columns(df, spec.MODEL_INPUTS)
    means = {c: float(scaler.mean[c]) for c in spec.NUMERIC} if scaler else None
    scales = {c: (float(scaler.scale[c]) or 1.0) for c in spec.NUMERIC} if scaler else None
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField("prediction", T.IntegerType())])
    inputs = list(spec.MODEL_INPUTS)
    numeric = list(spec.NUMERIC)

    def run(batches):
        model = model_factory()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            frame = pdf[inputs].copy()
            if means is not None:
                for c in numeric:
                    frame[c] = (frame[c].astype("float64") - means[c]) / scales[c]
            result = model.predict(frame.reset_index(drop=True))
            if not isinstance(result, pd.DataFrame) or prediction_column not in result.columns:
                raise ModelOutputError(f"model output lacks an {prediction_column!r} column")
            if len(result) != len(pdf):
                raise ModelOutputError("model returned a different number of rows than it was given")
            out = pdf.copy()
            out["prediction"] = pd.array(result[prediction_column].to_numpy(), dtype="Int32")
            yield out

    return df.mapInPandas(run, out_schema)
