"""Parsing log messages: exact names, strict integers, corrupt and empty messages, reject reasons."""

from __future__ import annotations

import json

from helpers import log_event, topic_rows
from connwatch.operators import parse, traffic


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_parse_flags_and_nulls(spark):
    # Made-up messages for this test; most are deliberately corrupted.
    good = log_event()
    dec = log_event()
    dec["features"]["duration"] = 12.0  # a decimal in an integer feature
    text = json.dumps(log_event())
    values = [good, dec, text.replace('"src_bytes": 200', '"src_bytes": "200"'),
              text.replace('"duration"', '"Duration"'), text[: len(text) // 2], "ping", b"", None,
              text.replace('"serror_rate": 0.5', '"serror_rate": NaN'),
              {"timestamp": "t", "device_id": "d"}, json.dumps({"a": 1})]
    msgs = topic_rows(spark, values)
    p = _by_offset(parse.parse_log_events(msgs))
    f = _by_offset(parse.flatten_log_events(msgs))
    assert not p[0]["corrupt"] and p[0]["has_features"]
    assert p[1]["corrupt"] and f[1]["duration"] is None and f[1]["src_bytes"] == 200
    assert p[2]["corrupt"] and f[2]["src_bytes"] is None
    assert not p[3]["corrupt"] and f[3]["duration"] is None
    # text cut short keeps none of the fields read before the cut
    assert p[4]["corrupt"] and p[4]["timestamp"] is None and p[4]["device_id"] is None and not p[4]["has_features"]
    assert p[5]["corrupt"] and p[5]["timestamp"] is None
    assert not p[6]["corrupt"] and not p[7]["corrupt"]
    assert f[8]["serror_rate"] != f[8]["serror_rate"]  # NaN stays NaN
    assert not p[9]["has_features"] and not p[9]["corrupt"]
    assert not p[10]["corrupt"] and p[10]["timestamp"] is None


def test_quarantine_reasons(spark):
    # Made-up messages for this test, each broken in one way on purpose.
    text = json.dumps(log_event())
    nan = text.replace('"rerror_rate": 0.5', '"rerror_rate": NaN')
    no_service = log_event()
    del no_service["features"]["service"]
    values = [log_event(), b"", None, "ping", text[:40], log_event(device=None),
              {"timestamp": "x", "device_id": "d"}, nan, no_service,
              {"timestamp": "x", "device_id": "d", "features": "abc"}]
    q = _by_offset(traffic.quarantine(topic_rows(spark, values)))
    assert 0 not in q
    assert q[1]["reason"] == "empty" and q[2]["reason"] == "empty" and q[2]["value_text"] is None
    assert q[3]["reason"] == "unreadable" and q[4]["reason"] == "unreadable"
    assert q[5]["reason"] == "no_device"
    assert q[6]["reason"] == "no_features" and q[9]["reason"] == "no_features"
    assert (q[7]["reason"], q[7]["bad_column"]) == ("bad_input", "rerror_rate")
    assert (q[8]["reason"], q[8]["bad_column"]) == ("bad_input", "service")


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up bytes with an invalid UTF-8 sequence.
    msgs = topic_rows(spark, [b"ab\xffcd"])
    r = parse.read_log_messages_text(msgs).collect()[0]
    assert r["value_text"] == "ab�cd"


def test_one_parse_per_message_in_plan(spark):
    from connwatch.operators import features
    msgs = topic_rows(spark, [log_event()])
    flat = parse.flatten_log_events(msgs)
    plan = features.scorable_rows(flat)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
