"""Lasting shifts in a device's share of ATTACK verdicts, told from chance.

All events of a device form one stretch at first.  A stretch is cut where its attacks so far stray furthest from an even
spread, if they stray further than chance would explain; both parts are then treated alike until none is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.operators import scan

#: Squared and scaled greatest distance from an even spread that 5% of long random stretches exceed.
CRITICAL = 1.85


def possible_cuts(events: DataFrame, chunks: int | None = None) -> DataFrame:
    """Places where a device's verdict differs from the one before, with the events and attacks up to there.

    Between them the attacks so far move away from an even spread, or back to it, in a straight line, so no other place
    can be the furthest one.
    """
    e = scan.materialize(events.where(F.col("device_id").isNotNull()).select(
        "device_id", "arrival", "partition", "offset",
        F.col("status").eqNullSafe(F.lit(spec.STATUS_ATTACK)).cast("bigint").alias("attack")))
    order, lead = [F.col(c) for c in ("arrival", "partition", "offset")], F.unix_micros("arrival")
    before = scan.materialize(scan.with_previous(scan.with_chunk(e, lead, chunks), ["device_id"], order, lead, ["attack"]))
    counted = scan.running(before, ["device_id"], order, lead,
                           {"at": ("sum", F.lit(1).cast("bigint")), "attacks": ("sum", F.col("attack"))})
    # The last event of a device closes its last stretch; it is kept beside the cuts.
    ends = events.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("end"), F.count_if(F.col("status") == spec.STATUS_ATTACK).alias("end_attacks"))
    cuts = counted.where(F.col("has_prev") & (F.col("attack") != F.col("prev_attack"))).select(
        "device_id", (F.col("at") - 1).alias("at"), (F.col("attacks") - F.col("attack")).alias("attacks"),
        F.col("arrival").alias("changed_at"))
    return cuts.join(ends, "device_id")


def attack_share_change_points(events: DataFrame, chunks: int | None = None) -> DataFrame:
    """One row per change of a device's attack share, with the shares of the stretches before and after it.

    Every pass cuts all stretches of all devices at once.  It reads only the places inside stretches that were cut in the
    pass before, and reduces each stretch to its furthest place before anything is shuffled.
    """
    start, n, a = F.col("start"), F.col("end") - F.col("start"), F.col("end_attacks") - F.col("start_attacks")
    strays = F.abs(n * (F.col("attacks") - F.col("start_attacks")) - (F.col("at") - start) * a)
    beyond_chance = F.pow("furthest.strays", F.lit(2)) > F.lit(CRITICAL) * F.col("n") * F.col("a") * (F.col("n") - F.col("a"))
    zero = F.lit(0).cast("bigint")
    first = scan.materialize(possible_cuts(events, chunks).withColumns({"start": zero, "start_attacks": zero}))
    inside, found = first, []
    while True:
        furthest = F.max(F.struct(strays.alias("strays"), (-F.col("at")).alias("early"), "attacks", "changed_at"))
        cut = scan.materialize(inside.groupBy("device_id", "start").agg(
            furthest.alias("furthest"), F.first(n.cast("double")).alias("n"), F.first(a.cast("double")).alias("a"))
            .where(beyond_chance)
            .select("device_id", "start", (-F.col("furthest.early")).alias("cut"), F.col("furthest.attacks").alias("cut_attacks"),
                    "furthest.changed_at"))
        found.append(cut)
        if cut.isEmpty():
            break
        left = F.col("at") < F.col("cut")
        inside = scan.materialize(inside.join(cut.drop("changed_at"), ["device_id", "start"]).where("at <> cut").select(
            "device_id", "at", "attacks", "changed_at",
            F.when(left, F.col("cut")).otherwise(F.col("end")).alias("end"),
            F.when(left, F.col("cut_attacks")).otherwise(F.col("end_attacks")).alias("end_attacks"),
            F.when(left, start).otherwise(F.col("cut")).alias("start"),
            F.when(left, F.col("start_attacks")).otherwise(F.col("cut_attacks")).alias("start_attacks")))
    cuts = found[0]
    for more in found[1:]:
        cuts = cuts.union(more)
    ends = first.select("device_id", "end", "end_attacks").distinct()
    in_order = Window.partitionBy("device_id").orderBy("cut")

    def share(at, attacks, until, until_attacks):
        return (until_attacks - attacks) / (until - at)

    at, attacks = F.col("cut"), F.col("cut_attacks")
    return cuts.join(ends, "device_id").select(
        "device_id", F.row_number().over(in_order).cast("bigint").alias("change_no"), "changed_at",
        share(F.lag("cut", 1, 0).over(in_order), F.lag("cut_attacks", 1, 0).over(in_order), at, attacks).alias("share_before"),
        share(at, attacks, F.coalesce(F.lead("cut").over(in_order), F.col("end")),
              F.coalesce(F.lead("cut_attacks").over(in_order), F.col("end_attacks"))).alias("share_after"))
