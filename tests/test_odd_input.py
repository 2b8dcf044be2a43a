"""Odd messages and lines with results written by hand, and topics stored as folders.  All values are made up."""

import json

import pytest
from helpers import log_event, status_event, topic_rows

from connwatch.operators import parse
from connwatch.sources import csv_lines
from connwatch.sources.tables import Tables
from connwatch.streaming import logs, status


def test_text_that_is_not_one_object_is_corrupt(spark):
    good = json.dumps(log_event())
    values = [good, good + " trailing", good + good, good + ",\n" + good, "   ", "", None, f"  {good}\n", "[1]", good[:-5]]
    rows = parse.parse_log_events(topic_rows(spark, values)).orderBy("offset").collect()
    assert [r["corrupt"] for r in rows] == [False, True, True, True, True, False, False, False, True, True]
    assert [r["device_id"] for r in rows] == ["device_001"] + [None] * 6 + ["device_001", None, None]


def test_text_fields_take_json_strings_only(spark):
    values = [log_event(device=7), log_event(device={"a": 1}), log_event(device=None), log_event(service=5),
              {**log_event(), "note": '"device_id": 7}x'}]
    rows = parse.parse_log_events(topic_rows(spark, values)).orderBy("offset").collect()
    assert [(r["device_id"], r["corrupt"]) for r in rows] == [
        (None, True), (None, True), (None, False), ("device_001", True), ("device_001", False)]
    flat = parse.flatten_log_events(topic_rows(spark, values)).orderBy("offset").collect()
    assert [r["service"] for r in flat] == ["http", "http", "http", None, "http"]


def test_nested_values_in_text_fields(spark):
    values = [log_event(device={"a": {"b": 1}}), log_event(service=[[1], [2]]), {**log_event(), "extra": {"label": 3}},
              {**log_event(), "features": [1]}, "null", "5"]
    msgs = topic_rows(spark, values)
    rows = parse.parse_log_events(msgs).orderBy("offset").collect()
    assert [(r["device_id"], r["has_features"], r["corrupt"]) for r in rows] == [
        (None, True, True), ("device_001", True, True), ("device_001", True, False), ("device_001", False, True),
        (None, False, True), (None, False, True)]
    assert [r["service"] for r in parse.flatten_log_events(msgs).orderBy("offset").collect()] == [
        "http", None, "http", None, None, None]


def test_status_text_after_the_object_is_refused(spark):
    good = json.dumps(status_event("d1", "2026-03-02T00:00:00Z", "ATTACK", None))
    rows = parse.parse_status_messages(topic_rows(spark, [good, good + " x", good + good, "", None])).collect()
    assert [(r["offset"], r["device_id"]) for r in rows] == [(0, "d1")]


@pytest.mark.parametrize("text, value", [("12.000", 12), ("12.000000000001", "bad"), ("-7", -7), ("1e2", 100), ("", None),
                                         ("0.5", "bad"), (".0", 0), ("9223372036854775807.0", 2 ** 63 - 1)])
def test_whole_numbers_in_csv_lines(spark, text, value):
    line = text + "," * 42 + "\r"
    typed = csv_lines.typed_with_check(csv_lines.read_connections_csv(
        spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string"))).first()
    assert typed["_bad_column"] == ("duration" if value == "bad" else None)
    assert typed["duration"] == (None if value == "bad" else value)


def test_one_trailing_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("f", 1, "1" + "," * 41 + "normal\r\r")], "file_name string, line_no bigint, line string")
    assert csv_lines.read_connections_csv(lines).first()["label"] == "normal\r"


def test_csv_lines_are_parsed_once(spark, small):
    rows = csv_lines.coerce_numeric(csv_lines.read_connections_csv(Tables(spark, small).csv_lines()))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_topics_stored_as_folders_stream_alike(spark, small, scratch):
    for name in ("log_messages", "status_messages"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for read in (logs.read_log_stream_table, status.read_status_stream_table):
        whole, parts = read(spark, small), read(spark, scratch)
        assert parts.count() == whole.count() > 0
        assert parts.exceptAll(whole).count() == 0
