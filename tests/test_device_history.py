"""Statuses at arrival, shifts in attack share, attack sequences and device counts, against plain Python versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from helpers import BASE, log_event, topic_rows

from connwatch.operators import change_points, sequences, status
from connwatch.plans import reach

EVENTS = "device_id string, arrival timestamp, partition int, offset bigint, status string, timestamp string"


def events(spark, rows):
    """Made-up status events from (device, seconds, partition, status)."""
    return spark.createDataFrame([(d, BASE + timedelta(seconds=s), p, i, st, f"t{i}") for i, (d, s, p, st) in enumerate(rows)],
                                 EVENTS)


@pytest.mark.parametrize("chunks", [1, 9])
def test_status_at_arrival_of_a_busy_device(spark, chunks):
    rng = random.Random(4)
    devices = ["busy"] * 8 + ["x", "y", None]
    sent = [(rng.choice(devices), rng.randint(5, 300), rng.randint(0, 2), rng.choice(["ATTACK", "NORMAL", None]))
            for _ in range(300)]
    asked = [(rng.choice([*devices, "z"]), rng.randint(0, 310), rng.randint(0, 2), None) for _ in range(300)]
    found = status.status_at_arrival(events(spark, asked), events(spark, sent), chunks=chunks).collect()
    assert len(found) == sum(a[0] is not None for a in asked)
    for r in found:
        device, second, _, _ = asked[r["offset"]]
        before = [(s, p, i, st) for i, (d, s, p, st) in enumerate(sent) if d == device and s <= second]
        last = max(before, key=lambda e: e[:3], default=None)
        assert (r["status"], r["event_timestamp"]) == ((last[3], f"t{last[2]}") if last else (None, None))


def shifts(verdicts):
    """(place, share before, share after) of every lasting shift in a list of 0 and 1, by trying every place."""
    cuts = []

    def cut(lo, hi):
        n, a = hi - lo, sum(verdicts[lo:hi])
        strays = {i: abs(n * sum(verdicts[lo:lo + i]) - i * a) for i in range(1, n)}
        best = max(strays, key=lambda i: (strays[i], -i), default=None)
        if best and 100 * strays[best] ** 2 > 185 * n * a * (n - a):
            cut(lo, lo + best)
            cuts.append(lo + best)
            cut(lo + best, hi)

    cut(0, len(verdicts))
    ends = [0, *cuts, len(verdicts)]
    shares = [sum(verdicts[a:b]) / (b - a) for a, b in zip(ends, ends[1:])]
    return list(zip(cuts, shares, shares[1:]))


def test_attack_share_shifts_equal_trying_every_place(spark):
    rng = random.Random(6)
    verdicts = {f"d{k}": [int(rng.random() < share) for share in rng.choices([0.05, 0.5, 0.95], k=k % 7 + 1)
                          for _ in range(rng.randint(1, 60))] for k in range(20)}
    verdicts |= {"calm": [0] * 50, "hostile": [1] * 50, "once": [1], "half": [0] * 10 + [1] * 10}
    rows = [(d, s, 0, "ATTACK" if v else "NORMAL") for d, vs in verdicts.items() for s, v in enumerate(vs)]
    rng.shuffle(rows)
    found = change_points.attack_share_change_points(events(spark, [*rows, (None, 1, 0, "ATTACK")]), chunks=5).collect()
    expected = {(d, k): (place, before, after) for d, vs in verdicts.items()
                for k, (place, before, after) in enumerate(shifts(vs), 1)}
    assert len(expected) > 20 and max(k for _, k in expected) > 3
    start = BASE.replace(tzinfo=None)
    assert {(r["device_id"], r["change_no"]): ((r["changed_at"] - start).seconds, r["share_before"], r["share_after"])
            for r in found} == expected


def test_frequent_sequences_equal_counting_every_pattern(spark):
    rng = random.Random(8)
    histories = [[rng.choice("abcde") for _ in range(rng.randint(1, 9))] for _ in range(40)] + [["rare"], ["a"] * 3]
    steps = spark.createDataFrame([(f"d{d}", 3 * i, x) for d, h in enumerate(histories) for i, x in enumerate(h)],
                                  "device_id string, step bigint, label string")

    def shown_by(pattern):
        return sum(all(x in rest for x in pattern) for rest in map(iter, histories))

    expected, grown = {}, [(x,) for x in "abcde"]
    while grown:
        kept = [p for p in grown if shown_by(p) * 100 >= 10 * len(histories)]
        expected |= {" > ".join(p): (len(p), shown_by(p), shown_by(p) / len(histories)) for p in kept}
        grown = [(*p, x) for p in kept for x in "abcde"]
    found = sequences.frequent_sequences(steps, least_percent=10, chunks=3).collect()
    assert {r["pattern"]: (r["length"], r["devices"], r["support"]) for r in found} == expected
    assert max(n for n, _, _ in expected.values()) > 2
    assert sequences.frequent_sequences(steps.limit(0)).count() == 0


def test_attack_steps_leave_out_copies_and_runs(spark):
    def at(second, label, device="a"):
        return log_event(device, f"2026-03-02T00:00:{second:02d}+00:00", label=label)

    values = [at(5, "smurf"), at(5, "smurf"), at(1, "satan"), at(2, "normal"), at(3, "satan"), at(9, None), at(7, "satan"),
              at(8, "smurf", None), log_event("a", "no time", label="smurf"), at(1, "smurf", "b")]
    found = sorted((r["device_id"], r["step"], r["label"]) for r in sequences.attack_steps(topic_rows(spark, values)).collect())
    assert [(d, x) for d, _, x in found] == [("a", "satan"), ("a", "smurf"), ("a", "satan"), ("b", "smurf")]


def test_device_counts_come_from_hourly_summaries(spark, scratch):
    def hours(*devices_by_hour):
        rows = [topic_rows(spark, [log_event(f"d{d}") for d in devices], start=BASE + timedelta(hours=h), step=timedelta(0))
                for h, devices in devices_by_hour]
        out = rows[0]
        for more in rows[1:]:
            out = out.union(more)
        return out

    reach.write_hourly_devices(hours((0, range(2000)), (1, range(1000, 3000)), (25, [1, 1])), scratch)
    kept = reach.hourly_devices(spark, scratch).where("hour like '%T00'").collect()
    reach.write_hourly_devices(hours((1, range(1000, 5000)), (50, [7])), scratch)
    summaries = reach.hourly_devices(spark, scratch)
    assert summaries.where("hour like '%T00'").collect() == kept
    assert summaries.where("length(devices) > 33000").count() == 0

    def between(a, b):
        start = datetime(2026, 3, 2)
        return reach.distinct_devices_between(summaries, start + timedelta(hours=a), start + timedelta(hours=b)).first()[0]

    assert between(0, 1) == pytest.approx(2000, rel=0.03)
    assert between(0, 2) == pytest.approx(5000, rel=0.03)
    assert between(2, 25) == 0
    days = {(r["from_day"].day, r["to_day"].day): r["devices"] for r in reach.distinct_devices_by_day_range(summaries).collect()}
    assert days.keys() == {(2, 2), (2, 3), (2, 4), (3, 3), (3, 4), (4, 4)}
    assert days[2, 4] == pytest.approx(5000, rel=0.03) and round(days[3, 4]) == 2
