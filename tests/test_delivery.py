"""Verdicts that were never published, and how long publishing takes."""

from __future__ import annotations

from datetime import timedelta

from helpers import BASE, log_event, status_event, topic_rows
from connwatch.plans import delivery
from connwatch.sources.tables import Tables


def test_lost_verdicts_are_recovered_once(spark, small):
    # Made-up messages: "a" was published, "b" arrived twice, "c" has no time, "d" cannot be scored.
    no_time = log_event("c")
    del no_time["timestamp"]
    logs = topic_rows(spark, [log_event("a", "t1"), log_event("b", "t1"), log_event("b", "t1"), no_time, no_time,
                              log_event("d", "t1", service=None)])
    sent = topic_rows(spark, [status_event("a", "t1", "ATTACK", None), status_event("b", "t2", "NORMAL", None), "x"])
    t = Tables(spark, small)
    lost = delivery.lost_verdicts(logs, sent, t.scaler(), t.linear_model())
    assert sorted((r["device_id"], r["offset"]) for r in lost.collect()) == [("b", 1), ("c", 3)]
    again = sent.union(topic_rows(spark, [status_event("b", "t1", "NORMAL", None), status_event("c", None, "NORMAL", None)]))
    assert delivery.lost_verdicts(logs, again, t.scaler(), t.linear_model()).count() == 0


def test_delay_counts_copies_once(spark):
    # Made-up messages, one second apart.
    logs = topic_rows(spark, [log_event("a", "t1"), log_event("a", "t1"), log_event("b", "t1"), log_event(None, "t1")])
    sent = topic_rows(spark, [status_event("a", "t1", "NORMAL", None)] * 2 + [status_event("z", "t1", "NORMAL", None)],
                      start=BASE + timedelta(seconds=2.5))
    row, = delivery.publishing_delay_by_minute(logs, sent).collect()
    assert (row["events"], row["published"], row["mean_delay"], row["max_delay"]) == (2, 1, 2.5, 2.5)
