"""Score thresholds that keep false alarms within chosen limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.operators import scan

LIMITS = (1, 5, 10, 20)


def alarm_thresholds(scored: DataFrame, limits: tuple[int, ...] = LIMITS) -> DataFrame:
    """Per limit in percent, the lowest of the scores above which at most that share of normal rows lies.

    ``scored`` holds ``score`` and ``is_attack``.  Returns limit_percent, threshold, and the false_alarm_rate, recall and
    precision of alarms at scores above it; without normal rows there are no limits to keep, and no result.  The
    thresholds are exact: rows are counted per distinct score, and the counts add up from the highest score down, in
    chunks of the score range.
    """
    counts = scan.materialize(scored.groupBy("score").agg(F.count_if(~F.col("is_attack")).alias("normals"),
                                                          F.count_if("is_attack").alias("attacks")))
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("normals", "attacks")]).first()
    above = scan.running(counts, [], [F.col("score").desc()], -F.col("score"),
                         {"false_alarms": ("sum", F.col("normals")), "found": ("sum", F.col("attacks"))}, inclusive=False)
    at = F.struct("score", "false_alarms", "found")
    lowest = above.agg(*[F.min(F.when(F.col("false_alarms") * 100 <= F.lit(limit * total["normals"]), at)).alias(f"_{limit}")
                         for limit in limits])
    rows = lowest.select(F.explode(F.array(*[F.struct(F.lit(limit).alias("limit_percent"), F.col(f"_{limit}").alias("at"))
                                             for limit in limits])).alias("r")).select("r.limit_percent", "r.at.*")
    alarms = F.col("false_alarms") + F.col("found")
    return rows.where(F.lit(total["normals"] > 0)).select(
        "limit_percent", F.col("score").alias("threshold"),
        F.try_divide("false_alarms", F.lit(total["normals"])).alias("false_alarm_rate"),
        F.try_divide("found", F.lit(total["attacks"])).alias("recall"), F.try_divide(F.col("found"), alarms).alias("precision"))
