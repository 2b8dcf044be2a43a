"""Device state from status events: latest status, point-in-time views, flips, episodes.

Events come from parse_status_messages (partition, offset, arrival and the
four text fields).  *Arrival order* is Kafka timestamp, then partition, then
offset: a total order, so "last to arrive" is always one whole event.
Per-device results use map-side partial aggregation (``max_by`` of the whole
event), so a device that sends a large share of the events is combined in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.functions import timefmt
from connwatch.operators import scan


def arrival_order() -> Column:
    return F.struct("arrival", "partition", "offset")


def _event_struct(extra: tuple[str, ...] = ()) -> Column:
    return F.struct(*[F.col(c) for c in ("timestamp", "status", "original_label", "arrival", *extra)])


def last_arrivals(events: DataFrame) -> DataFrame:
    """Per device: the last-arriving event (whole), the first arrival and the event count."""
    e = events.where(F.col("device_id").isNotNull())
    return e.groupBy("device_id").agg(
        F.max_by(_event_struct(), arrival_order()).alias("last"),
        F.min(arrival_order()).alias("first"),
        F.count(F.lit(1)).alias("events"),
    )


def number_by_first_arrival(states: DataFrame, name: str = "first_seen") -> DataFrame:
    """Number devices 1, 2, 3, ... without gaps by the arrival of their first event."""
    order = [F.col("first.arrival"), F.col("first.partition"), F.col("first.offset")]
    return scan.positions(states, [], order, F.unix_micros(F.col("first.arrival")), name=name)


def latest_device_status(events: DataFrame) -> DataFrame:
    """One row per device: its last-arriving event, devices numbered in first-seen order."""
    states = number_by_first_arrival(scan.materialize(last_arrivals(events)))
    return states.select("device_id", "last.timestamp", "last.status", "last.original_label", "first_seen")


def device_status_view(states: DataFrame, zone: str = "UTC") -> DataFrame:
    """Display fields: lower-case status class and the event time as wall-clock text in ``zone``."""
    return states.select("device_id", "status", F.lower("status").alias("status_class"), "original_label",
                         timefmt.local_time_text("timestamp", zone).alias("local_time"))


def device_status_as_of(events: DataFrame, as_of) -> DataFrame:
    """Each device's last-arriving event among those that arrived at or before ``as_of``."""
    bound = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    s = last_arrivals(events.where(F.col("arrival") <= bound))
    return s.select("device_id", "last.timestamp", "last.status", "last.original_label", "last.arrival")


def latest_status_by_event_time(events: DataFrame) -> DataFrame:
    """Per device, the event with the greatest readable event time; ties go to the later arrival."""
    e = (events.where(F.col("device_id").isNotNull())
         .withColumn("event_time", timefmt.event_time("timestamp"))
         .where(F.col("event_time").isNotNull()))
    order = F.struct("event_time", "arrival", "partition", "offset")
    best = e.groupBy("device_id").agg(F.max_by(F.struct("status", "timestamp", "event_time", "original_label"),
                                               order).alias("b"))
    return best.select("device_id", "b.status", "b.timestamp", "b.event_time", "b.original_label")


def status_flips(events: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per device, in arrival order: events, flips, flips to ATTACK and flips to NORMAL."""
    e = scan.materialize(events.where(F.col("device_id").isNotNull())
                         .select("device_id", "arrival", "partition", "offset", "status"))
    order = [F.col("arrival"), F.col("partition"), F.col("offset")]
    p = scan.with_previous(e, ["device_id"], order, F.unix_micros("arrival"), ["status"], chunks=chunks)
    flip = F.col("has_prev") & ~F.col("status").eqNullSafe(F.col("prev_status"))
    to_attack = flip & F.col("status").eqNullSafe(F.lit(spec.STATUS_ATTACK))
    return p.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(flip).alias("flips"),
        F.count_if(to_attack).alias("to_attack"),
        F.count_if(flip & ~to_attack).alias("to_normal"),
    )


def attack_episodes(events: DataFrame, gap_seconds: float = 300.0, chunks: int | None = None) -> DataFrame:
    """Runs of consecutive ATTACK events per device, in event-time order.

    An ATTACK event continues the episode of the previous event when that one
    is an ATTACK within ``gap_seconds`` before it; otherwise it starts one.
    """
    e = (events.where(F.col("device_id").isNotNull())
         .withColumn("event_time", timefmt.event_time("timestamp"))
         .where(F.col("event_time").isNotNull())
         .withColumn("_t", F.unix_micros("event_time"))
         .select("device_id", "event_time", "_t", "arrival", "partition", "offset", "status"))
    e = scan.with_chunk(scan.materialize(e), F.col("_t"), chunks)
    order = [F.col("event_time"), F.col("arrival"), F.col("partition"), F.col("offset")]
    p = scan.with_previous(e, ["device_id"], order, F.col("_t"), ["status", "_t"])
    is_attack = F.col("status").eqNullSafe(F.lit(spec.STATUS_ATTACK))
    continues = (F.col("has_prev") & F.col("prev_status").eqNullSafe(F.lit(spec.STATUS_ATTACK))
                 & ((F.col("_t") - F.col("prev__t")) <= F.lit(int(gap_seconds * 1_000_000))))
    marked = p.withColumn("_start", F.when(is_attack & ~continues, F.struct(*order)))
    marked = scan.materialize(marked.withColumn("_attack", is_attack))
    s = scan.running(marked, ["device_id"], order, F.col("_t"), {"_episode": ("max", F.col("_start"))})
    a = s.where("_attack")
    return a.groupBy("device_id", "_episode").agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_episode")


def device_state_history(events: DataFrame, chunks: int | None = None) -> DataFrame:
    """Every change of a device's status in arrival order, with the time the new status held.

    A device's first event is a change, and so is each event whose status differs from that of the event before it
    (null equals only null).  ``until`` is null for the status that still holds.
    """
    e = scan.materialize(events.where(F.col("device_id").isNotNull()))
    order = [F.col("arrival"), F.col("partition"), F.col("offset")]
    lead = F.unix_micros("arrival")
    p = scan.with_previous(scan.with_chunk(e, lead, chunks), ["device_id"], order, lead, ["status"])
    change = ~F.col("has_prev") | ~F.col("status").eqNullSafe(F.col("prev_status"))
    numbered = scan.running(scan.materialize(p.withColumn("_change", change.cast("bigint"))), ["device_id"], order,
                            lead, {"change_no": ("sum", F.col("_change"))})
    held = scan.materialize(numbered.groupBy("device_id", "change_no").agg(
        F.min_by(_event_struct(), arrival_order()).alias("first"), F.count(F.lit(1)).alias("events")))
    following = held.select("device_id", (F.col("change_no") - 1).alias("change_no"),
                            F.col("first.arrival").alias("until"))
    seconds = (F.unix_micros("until") - F.unix_micros("first.arrival")) / F.lit(1_000_000.0)
    return held.join(following, ["device_id", "change_no"], "left").select(
        "device_id", "change_no", "first.status", "first.timestamp", "first.original_label",
        F.col("first.arrival").alias("since"), "until", seconds.alias("held_seconds"), "events")


def status_at_arrival(messages: DataFrame, events: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each message (partition, offset, device_id, arrival) with its device's status as it stood at its arrival.

    That is the last event to arrive no later than the message; without one, the status fields are null.  Messages and
    events are put in one order per device and the last event is carried along, so no pairs are formed and a device with
    a large share of the messages is spread over many tasks.
    """
    last = F.struct("arrival", "partition", "offset", "status", "timestamp")
    place = ["device_id", "arrival", "partition", "offset"]
    both = (events.select(*place, F.lit(0).alias("_asks"), last.alias("_event"))
            .unionByName(messages.select(*place, F.lit(1).alias("_asks")), allowMissingColumns=True)
            .where(F.col("device_id").isNotNull()))
    order = [F.col(c) for c in ("arrival", "_asks", "partition", "offset")]
    carried = scan.running(scan.materialize(both), ["device_id"], order, F.unix_micros("arrival"),
                           {"_last": ("max", F.col("_event"))}, chunks=chunks)
    return carried.where("_asks = 1").select("partition", "offset", "device_id", "arrival", "_last.status",
                                             F.col("_last.timestamp").alias("event_timestamp"),
                                             F.col("_last.arrival").alias("published"))
