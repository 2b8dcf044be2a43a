"""Repaired messages, alarm thresholds and records without repeats.  All rows are made up for the tests."""

from __future__ import annotations

import math

from helpers import log_event, record, topic_rows

from connwatch import spec
from connwatch.operators import records, scoring, thresholds
from connwatch.plans import repair

SCALER = scoring.Scaler({c: 0.0 for c in spec.NUMERIC}, {c: 1.0 for c in spec.NUMERIC})
MODEL = scoring.LinearModel(-100.0, {"count": 1.0}, {}, {})


def renamed(event: dict, **names: str) -> dict:
    return {**event, "features": {names.get(k, k): v for k, v in event["features"].items()}}


def test_only_spelling_is_repaired(spark, scratch):
    good = {
        0: log_event(count="491", label="smurf"), 1: log_event(count=12.0), 2: renamed(log_event(count=500), count="Count"),
        3: log_event(count="1.5e2"), 4: log_event(serror_rate="0.25"), 5: log_event(land="0"),
        6: renamed(log_event(count="7.00"), count="COUNT", service="Service"),
    }
    bad = [
        log_event(count=12.5), log_event(count="12.5"), log_event(count=" 12"), log_event(count="12\n"), log_event(count=""),
        log_event(count=None), log_event(count=True), log_event(count="NaN"), log_event(count=2 ** 63), log_event(count=[1]),
        log_event(count="12.0000000000000000000000001"), log_event(count="1e-25"), log_event(service=5),
        log_event(serror_rate="NaN"), {**log_event(), "features": {}},
        {**renamed(log_event(), count="Count"), "features": {**renamed(log_event(), count="Count")["features"], "COUNT": 1}},
        {**log_event(), "features": {**log_event(count=None)["features"], "Count": 1}},
    ]
    others = [log_event(), None, "cut {", log_event(device=None, count="1")]
    messages = topic_rows(spark, [*good.values(), *bad, *others])
    found = repair.repair_rejected_messages_job(messages, SCALER, MODEL, f"{scratch}/events", f"{scratch}/rejects")
    assert {r["offset"]: (r["status"], r["original_label"]) for r in found.collect()} == {
        i: ("ATTACK" if i in (0, 2, 3) else "NORMAL", "smurf" if i == 0 else "normal") for i in good}
    left = {r["offset"]: r["reason"] for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    first = len(good)
    assert left == {**{first + i: "bad_input" for i in range(len(bad))}, first + len(bad) + 1: "empty",
                    first + len(bad) + 2: "unreadable", first + len(bad) + 3: "no_device"}


def lowest_threshold(rows: list[tuple[float, bool]], limit: int) -> tuple:
    normals, attacks = [s for s, a in rows if not a], [s for s, a in rows if a]
    for t in sorted({s for s, _ in rows}):
        false, found = sum(s > t for s in normals), sum(s > t for s in attacks)
        if false * 100 <= limit * len(normals):
            return (t, false / len(normals), found / len(attacks) if attacks else None,
                    found / (found + false) if found + false else None)
    raise AssertionError("the highest score raises no alarm")


def test_thresholds_equal_trying_every_score(spark):
    mixed = [(float((i * 37) % 50), i % 3 == 0) for i in range(400)]
    for rows in (mixed, [(s, False) for s, _ in mixed], [(1.0, False)] * 5 + [(1.0, True)], [(2.0, False), (5.0, True)]):
        limits = (0, 1, 20, 100)
        found = thresholds.alarm_thresholds(spark.createDataFrame(rows, "score double, is_attack boolean"), limits)
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == {n: lowest_threshold(rows, n) for n in limits}


def test_no_thresholds_without_normal_rows(spark):
    for rows in ([], [(1.0, True)]):
        assert thresholds.alarm_thresholds(spark.createDataFrame(rows, "score double, is_attack boolean")).count() == 0


def test_records_appear_once_with_the_label_of_most(spark):
    rows = [record(count=1, label=x) for x in ("smurf", " Smurf", "normal", None)]
    rows += [record(count=2, label=x) for x in ("normal", "back")]  # a tie
    rows += [record(count=3, label=None, serror_rate=math.nan, service=None)] * 2
    schema = "record_id long, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.record_struct())
    table = spark.createDataFrame([{"record_id": 10 + i, **r} for i, r in enumerate(rows)], schema)
    once = records.distinct_records(table)
    assert sorted((r["record_id"], r["label"], r["copies"], r["disagreeing"]) for r in once.collect()) == [
        (10, "smurf", 4, 1), (14, "back", 2, 1), (16, None, 2, 0)]
    again = records.distinct_records(once)
    columns = ["record_id", *spec.RECORD_COLUMNS]
    assert again.select(columns).exceptAll(once.select(columns)).count() == 0
    assert again.where("copies <> 1 OR disagreeing <> 0").count() == 0
    assert records.distinct_records(table.limit(0)).count() == 0
