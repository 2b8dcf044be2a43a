"""Mixing sources to target weights, by Sainte-Lague apportionment of equal blocks of words.

The mix is a number of equal blocks; they go to the sources one by one by highest quotient target / (2 x blocks held +
1), which gives each source an integer quota.  Documents are dealt to shards by a hash of their id, and a source's
documents form one line: shard after shard, in seeded order within each.  The quota takes the whole line as often as it
can; what is left is taken from the front of equal stretches of the line, about one for each shard but none shorter than
a block.  So every source meets its quota to the word however thinly it is spread.  Everything is DataFrame operations;
only per-source and per-(shard, source) tables are ordered by source, and documents within one shard and source.

A null text has size 0; a null source is a source of its own, last in order.  Rows are told apart by ``doc_id`` and
size: equal ids share a shard, and ties in the seeded order go to the larger size.  If all texts are empty, nothing is
taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connwatch.llm.stored import store

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
DOCS_PER_SHARD = 1000
LARGEST_BLOCK = 512


def with_targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size).

    Sources in code point order weigh 1, 2, 3, 1, ...; a target stops at ``most`` times its source's size, and the
    excess goes to the others by weight.  With sources ordered by size / weight, those that stop come first, so one
    pass over the order finds where stopping ends.  The table has one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    by_need = everything.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    from_here = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    weighed = sources.select("*", ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"),
                             (most * F.col("source_size")).cast("double").alias("cap"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(from_here))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return (levels.withColumn("target", F.least("cap", F.coalesce(open_level * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def sainte_lague(votes: DataFrame, group: str, seats: Column, name: str = "quota") -> DataFrame:
    """Adds each row's integer share of its group's ``seats``, by highest quotients vote / (2 x held + 1).

    With V votes, n rows and N seats, rounding every vote by the divisors V / (N - n / 2) and V / (N + n / 2) gives
    too few and too many seats; only the quotients between the two are ranked, about 2 n in a group.
    """
    every = Window.partitionBy(group)
    n, total = F.count(F.lit(1)).over(every), F.sum("vote").over(every)
    fair = F.col("vote") / total
    low = F.when((F.col("seats") > n / 2) & (total > 0), F.floor(fair * (F.col("seats") - n / 2) + 0.5)).otherwise(0)
    high = F.when(total > 0, F.floor(fair * (F.col("seats") + n / 2) + 0.5) + 1).otherwise(0)
    bounds = (votes.withColumn("seats", seats).withColumns({"low": low.cast("bigint"), "high": high.cast("bigint")})
              .withColumn("low", F.greatest(F.col("low") - 1, F.lit(0)))
              .withColumn("open", F.col("seats") - F.sum("low").over(every)))
    # One row per seat in question, and one (number null) that keeps rows without any.
    rows = bounds.withColumn("seat", F.explode(F.concat(F.array(F.lit(None).cast("bigint")),
                                                        F.when(F.col("high") > F.col("low"),
                                                               F.sequence(F.col("low"), F.col("high") - 1))
                                                        .otherwise(F.array().cast("array<bigint>")))))
    quotient = F.col("vote") / (2 * F.col("seat") + 1)
    order = every.orderBy(quotient.desc_nulls_last(), F.asc_nulls_last("source"), "seat")
    won = F.col("seat").isNotNull() & (F.row_number().over(order) <= F.col("open"))
    return (rows.withColumn("won", won.cast("bigint")).groupBy(*votes.columns)
            .agg((F.first("low") + F.sum("won")).alias(name)))


def mix_sources(docs: DataFrame, seed: int = 20, docs_per_shard: int = DOCS_PER_SHARD,
                largest_block: int = LARGEST_BLOCK) -> DataFrame:
    """Per document: its size in words, its source's size and target, and ``taken``, the words the mix takes from it.

    A block has ``largest_block`` words, or a hundredth of the smallest target where that is less, so that small
    sources meet their targets too.
    """
    sizes = store(docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
                  "document-sizes")
    n_docs = sizes.count()
    shards = max(1, -(-n_docs // docs_per_shard))
    placed = sizes.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)))
    sources = with_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    everything = Window.partitionBy(F.lit(0))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    votes = sources.withColumn("block", F.greatest(F.lit(1), F.least(
        F.lit(largest_block), F.floor(F.coalesce(smallest, F.lit(1.0)) / 100)))).withColumns(
            {"vote": F.col("target"), "mix": F.lit(0)})
    blocks = F.round(F.sum("vote").over(everything) / F.col("block")).cast("bigint")
    words = F.least(F.col("quota") * F.col("block"), MOST_REPEATS * F.col("source_size"))
    again = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    quotas = (sainte_lague(votes, "mix", blocks).withColumn("words", words).withColumn("again", again)
              .withColumn("rest", F.col("words") - F.col("again") * F.col("source_size"))
              .withColumn("stretches", F.greatest(F.lit(1), F.least(F.lit(shards), F.floor(F.col("rest") / F.col("block"))))))

    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("shard", "source").agg(F.sum("size").alias("cell_size"))
             .withColumn("cell_start", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0))))
    cells = store(cells.join(quotas, cells["source"].eqNullSafe(quotas["source"])).drop(quotas["source"]), "mixing-quotas")

    order = Window.partitionBy("shard", "source").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", F.desc("size"))
    start = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lined = placed.withColumn("start", start)
    joined = lined.join(cells, (lined["shard"] == cells["shard"]) & lined["source"].eqNullSafe(cells["source"]))

    def taken_before(place: Column) -> Column:
        """Words of the rest that lie before a place of the source's line."""
        length, front = F.col("source_size") / F.col("stretches"), F.col("rest") / F.col("stretches")
        full = F.floor(place / length)
        return F.round(full * front + F.least(place - full * length, front)).cast("bigint")

    begin = F.col("cell_start") + F.col("start")
    taken = F.when(F.col("size") > 0, F.col("again") * F.col("size") + taken_before(begin + F.col("size"))
                   - taken_before(begin)).otherwise(0)
    return joined.select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def apply_mix(docs: DataFrame, seed: int = 20) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: repeated, once, cut after some words, or not at all.

    Rows that share a ``doc_id`` share one decision, and so do rows without one.
    """
    taken = (mix_sources(docs, seed).groupBy("doc_id").agg(F.max_by(F.struct("size", "taken"), "size").alias("mix")))
    rows = docs.select(F.struct("*").alias("row"))
    taken = store(taken, "mix")
    joined = rows.join(taken, F.col("row")["doc_id"].cast("bigint").eqNullSafe(taken["doc_id"]))
    copies = F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("mix.taken") / F.col("mix.size")))
    row = joined.where("mix.taken > 0").select("row", "mix", F.explode(copies).alias("copy"))
    words = F.least(F.col("mix.size"), F.col("mix.taken") - (F.col("copy") - 1) * F.col("mix.size"))
    text = F.col("row")["text"]
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    short = F.when(words < F.col("mix.size"), F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")).otherwise(text)
    return row.select([(short if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
