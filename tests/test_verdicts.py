"""Why messages are flagged, and which model flags them.  All messages are made up for the tests."""

from __future__ import annotations

import os

import oracle
import pytest
from helpers import log_event, record, topic_rows

from connwatch import spec
from connwatch.operators import scoring
from connwatch.plans import detection, detection_sql, promotion
from connwatch.sources.registry import FixedModel, ModelRegistry, NoModelError

SCALER = scoring.Scaler({c: 0.0 for c in spec.NUMERIC}, {c: 1.0 for c in spec.NUMERIC})


def test_explanations_rank_and_leave_out_what_lowers_the_score(spark):
    model = scoring.LinearModel(5.0, {"duration": 1.0, "count": 1.0, "src_bytes": -1.0, "hot": 2.0}, {"land": 1.0},
                                {"flag": {"REJ": 1.5}})
    quiet = {"duration": 0, "count": 0, "src_bytes": 0, "hot": 0, "land": 0}
    values = [log_event("a", **{**quiet, "duration": 2, "count": 2, "hot": 1}, flag="REJ"),  # three equal, then 1.5
              log_event("b", **{**quiet, "src_bytes": 1}, flag="REJ"),  # one positive term
              log_event("c", **quiet),  # flagged by the intercept alone
              log_event("d", **{**quiet, "src_bytes": 100}, flag="REJ")]  # not flagged
    found = detection.explain_attack_verdicts(topic_rows(spark, values), SCALER, model)
    rows = sorted((r["offset"], r["rank"], r["device_id"], r["feature"], r["contribution"]) for r in found.collect())
    assert rows == [(0, 1, "a", "count", 2.0), (0, 2, "a", "duration", 2.0), (0, 3, "a", "hot", 2.0),
                    (1, 1, "b", "flag", 1.5)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_explanations_match_reference_sql(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    assert oracle.compare(detection.explain_attack_verdicts_table(spark, folder),
                          detection_sql.EXPLAIN_ATTACK_VERDICTS_SQL, folder) > 100


def _tables(spark, folder, weight):
    spark.createDataFrame([(c, 0.0, 1.0) for c in spec.NUMERIC], "column_name string, mean double, scale double"
                          ).write.parquet(f"{folder}/scaler")
    spark.createDataFrame([("intercept", None, None, -10.0), ("numeric", "count", None, weight)],
                          "term string, feature string, category_value string, weight double").write.parquet(f"{folder}/terms")


@pytest.mark.parametrize("weight, winner", [(1.0, "fixed"), (0.0, "retrained")])
def test_better_model_goes_into_service(spark, scratch, weight, winner):
    # Attacks have a count of 50, normal connections one of 3: the fixed model sees it only with a weight on count.
    _tables(spark, scratch, weight)
    kinds = [{"label": "smurf", "count": 50}, {"label": "normal", "count": 3}]
    rows = [{"record_id": i, **record(**kinds[i % 2], src_bytes=i)} for i in range(60)]
    records = spark.createDataFrame(rows, "record_id long, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in spec.record_struct()))
    messages = topic_rows(spark, [log_event("d", **kinds[i % 2]) for i in range(10)] + [log_event("d", label=None), "x"])
    registry = ModelRegistry(spark, f"{scratch}/registry")
    with pytest.raises(NoModelError):
        registry.load()
    found = {r["model"]: r for r in promotion.promote_retrained_model(
        records, messages, f"{scratch}/scaler", f"{scratch}/terms", f"{scratch}/model", registry).collect()}
    assert {m: r["promoted"] for m, r in found.items()} == {m: m == winner for m in ("fixed", "retrained")}
    assert [found["retrained"][c] for c in ("messages", "tp", "fp", "tn", "fn", "accuracy")] == [10, 5, 0, 5, 0, 1.0]
    assert found["fixed"]["fn"] == (0 if weight else 5)
    scored = promotion.score_with_model_in_service(messages, registry).collect()
    assert [r["status"] for r in scored if r["original_label"] == "smurf"] == ["ATTACK"] * 5
    assert registry.record()["kind"] == winner
    # A later record takes over.
    assert registry.put_into_service("fixed", scaler=f"{scratch}/scaler", terms=f"{scratch}/terms") == 2
    assert isinstance(registry.load(), FixedModel)


def test_promotion_over_stored_tables(spark, medium):
    found = {r["model"]: r for r in promotion.promote_retrained_model_table(spark, medium).collect()}
    assert 0.85 <= found["retrained"]["accuracy"] < 0.95
    assert found["fixed"]["messages"] == found["retrained"]["messages"]
    assert sum(r["promoted"] for r in found.values()) == 1
