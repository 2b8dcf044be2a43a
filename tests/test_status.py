"""Device state from status events: last arrival wins, numbering, views, flips and episodes."""

from __future__ import annotations

from datetime import timedelta

from helpers import status_event, topic_rows
from connwatch.operators import parse, status


def _events(spark, evs):
    return parse.parse_status_messages(topic_rows(spark, evs, step=timedelta(minutes=1)))


def test_last_arrival_wins_even_with_older_event_time(spark):
    # Made-up status events for this test.
    evs = [status_event("d2", "2026-03-02T10:00:00+00:00", "NORMAL", "normal"),
           status_event("d1", "2026-03-02T10:05:00+00:00", "ATTACK", "smurf"),
           status_event("d1", "2026-03-02T09:00:00Z", "NORMAL", None),
           status_event(None, "2026-03-02T10:00:00+00:00", "NORMAL", "normal")]
    out = {r["device_id"]: r for r in status.latest_device_status(_events(spark, evs)).collect()}
    assert set(out) == {"d1", "d2"}
    assert out["d1"]["status"] == "NORMAL" and out["d1"]["original_label"] is None
    assert out["d2"]["first_seen"] == 1 and out["d1"]["first_seen"] == 2
    by_time = {r["device_id"]: r for r in status.latest_status_by_event_time(_events(spark, evs)).collect()}
    assert by_time["d1"]["status"] == "ATTACK"


def test_view_renders_local_time_across_clock_change(spark):
    evs = [status_event("a", "2026-03-08T06:59:59.900000+00:00", "ATTACK", "x"),
           status_event("b", "2026-03-08T07:00:00Z", "NORMAL", "normal"),
           status_event("c", "not a time", "NORMAL", "normal")]
    v = {r["device_id"]: r for r in status.device_status_view(status.latest_device_status(_events(spark, evs)),
                                                               "America/New_York").collect()}
    assert v["a"]["local_time"] == "2026-03-08 01:59:59" and v["a"]["status_class"] == "attack"
    assert v["b"]["local_time"] == "2026-03-08 03:00:00"
    assert v["c"]["local_time"] is None


def test_flips_and_episodes(spark):
    t = "2026-03-02T10:{:02d}:00+00:00"
    seq = ["ATTACK", "ATTACK", "NORMAL", "ATTACK", "ATTACK", "ATTACK"]
    minutes = [0, 3, 4, 5, 6, 20]
    evs = [status_event("d", t.format(m), s, "x") for s, m in zip(seq, minutes)]
    f = status.status_flips(_events(spark, evs)).collect()[0]
    assert (f["events"], f["flips"], f["to_attack"], f["to_normal"]) == (6, 2, 1, 1)
    eps = sorted((r["start_time"].minute, r["end_time"].minute, r["events"])
                 for r in status.attack_episodes(_events(spark, evs), 300.0, chunks=3).collect())
    assert eps == [(0, 3, 2), (5, 6, 2), (20, 20, 1)]


def test_history_lists_changes_and_how_long_they_held(spark):
    # Made-up status events, one minute apart; a null status is a status of its own.
    seq = ["NORMAL", "NORMAL", "ATTACK", None, None, "NORMAL"]
    evs = [status_event("d", f"t{i}", s, "x") for i, s in enumerate(seq)]
    rows = sorted((r["change_no"], r["status"], r["timestamp"], r["since"].minute, r["held_seconds"], r["events"])
                  for r in status.device_state_history(_events(spark, evs), chunks=3).collect())
    assert rows == [(1, "NORMAL", "t0", 0, 120.0, 2), (2, "ATTACK", "t2", 2, 60.0, 1), (3, None, "t3", 3, 120.0, 2),
                    (4, "NORMAL", "t5", 5, None, 1)]
