"""Which attacks follow one another on the same device.

Patterns grow by one label at a time.  For every device that shows a pattern, only the earliest place where it can be
complete is kept: a longer pattern is shown if its last label comes after that place.  So a pass costs one row per device
and pattern, however long a device's history is, and no history is ever gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.functions import timefmt
from connwatch.operators import parse, scan, traffic


def attack_steps(messages: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per device, its attack labels in event order, each run of equal ones once: device_id, step, label.

    Redelivered copies, normal and unlabelled messages and those without a readable time are left out.  Steps rise with
    time but have gaps.
    """
    f = parse.flatten_log_events(messages, keep=("value",)).select(
        "partition", "offset", "device_id", spec.LABEL, timefmt.event_time("timestamp").alias("event_time"),
        traffic.payload_key("value").alias("payload"))
    attacks = f.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
                      & (F.col(spec.LABEL) != spec.NORMAL_LABEL))
    once = attacks.groupBy("partition", "payload").agg(
        F.min_by(F.struct("device_id", spec.LABEL, "event_time", "offset"), "offset").alias("first"))
    order, lead = [F.col(c) for c in ("event_time", "partition", "offset")], F.unix_micros("event_time")
    rows = scan.with_chunk(scan.materialize(once.select("partition", "first.*")), lead, chunks)
    marked = scan.materialize(scan.with_previous(rows, ["device_id"], order, lead, [spec.LABEL]))
    numbered = scan.running(marked, ["device_id"], order, lead, {"step": ("sum", F.lit(1).cast("bigint"))})
    return numbered.where(~F.col("has_prev") | (F.col(spec.LABEL) != F.col(f"prev_{spec.LABEL}"))).select(
        "device_id", "step", F.col(spec.LABEL).alias("label"))


def frequent_sequences(steps: DataFrame, least_percent: int = 10, chunks: int | None = None) -> DataFrame:
    """Patterns of labels, others between them or not, that at least ``least_percent`` of the devices show.

    ``steps`` holds device_id, step and label; devices without a step do not count.
    """
    steps = scan.materialize(steps)
    total = steps.select("device_id").distinct().count()

    def frequent(shown: DataFrame) -> DataFrame:  # one row per device and pattern
        return scan.materialize(shown.groupBy("pattern").agg(F.count(F.lit(1)).alias("devices"))
                                .where(F.col("devices") * 100 >= least_percent * total))

    shown = scan.materialize(steps.groupBy("device_id", F.array("label").alias("pattern")).agg(F.min("step").alias("step")))
    found = [frequent(shown)]
    # Each device shows few labels, so few labels are frequent, whatever the number of devices.
    labels = sorted(r["pattern"][0] for r in found[0].collect())
    if labels:
        # The next step of every frequent label after each step: a running minimum from the end.
        later = scan.running(steps.where(F.col("label").isin(labels)), ["device_id"], [F.col("step").desc()], -F.col("step"),
                             {f"_{i}": ("max", F.when(F.col("label") == label, -F.col("step")))
                              for i, label in enumerate(labels)}, inclusive=False, chunks=chunks)
        following = F.array(*[F.struct(F.lit(label).alias("label"), (-F.col(f"_{i}")).alias("next"))
                              for i, label in enumerate(labels)])
        later = scan.materialize(later.select("device_id", "step", F.filter(following, lambda x: x["next"].isNotNull())
                                              .alias("following")))
    while not found[-1].isEmpty():
        grown = (shown.join(found[-1].select("pattern"), "pattern").join(later, ["device_id", "step"])
                 .select("device_id", "pattern", F.explode("following").alias("f")))
        shown = scan.materialize(grown.select("device_id", F.concat("pattern", F.array("f.label")).alias("pattern"),
                                              F.col("f.next").alias("step")))
        found.append(frequent(shown))
    return reduce(DataFrame.union, found).select(
        F.array_join("pattern", " > ").alias("pattern"), F.size("pattern").alias("length"), "devices",
        (F.col("devices") / F.lit(total)).alias("support"))
