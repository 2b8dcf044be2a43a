"""Ordered scans (running totals, running maxima, previous row) that scale.

A window ordered over a whole table, or over one key that holds a large
share of the rows, runs in a single task.  These scans instead cut the
ordering into contiguous *chunks* at approximate quantiles of the leading
order value, so one key is spread over many tasks:

1. within each (key, chunk), a window computes the local running value;
2. a per-(key, chunk) aggregate gives each chunk's total: a table of at most
   keys x chunks rows, whatever the row count;
3. a window over that small table gives each chunk the value carried in from
   the chunks before it, which is joined back on (key, chunk).

Equal leading order values always share a chunk, so the result is exactly
the result of one window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def materialize(df: DataFrame) -> DataFrame:
    """Write a costly input once to the session's checkpoint folder (shared storage).

    A chunked scan reads its input three times (quantiles, local scan, chunk
    totals); inputs that parse messages are materialized first so each
    message is parsed once.
    """
    from connwatch import session
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def default_chunks(df: DataFrame) -> int:
    """Chunks per scan: enough to keep every core busy on a single key."""
    par = df.sparkSession.sparkContext.defaultParallelism
    return max(8, 2 * int(par))


def chunk_bounds(df: DataFrame, value: Column, chunks: int) -> list[float]:
    """Approximate quantiles of the leading order value that cut it into chunks."""
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    vals = df.select(value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.approxQuantile("_v", probs, 1.0 / (4 * chunks))
    return sorted(set(b for b in bounds if b is not None))


def _bucket(v: Column, bounds: list[float], lo: int, hi: int) -> Column:
    # Number of bounds <= v, as a balanced tree of comparisons (log2 depth).
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v < F.lit(bounds[mid]), _bucket(v, bounds, lo, mid)).otherwise(_bucket(v, bounds, mid + 1, hi))


def with_chunk(df: DataFrame, value: Column, chunks: int | None = None) -> DataFrame:
    """Add the chunk number of each row's leading order value.

    Rows that have chunk numbers keep them, so several scans in the same order can share one set of bounds.
    """
    if CHUNK in df.columns:
        return df
    chunks = chunks or default_chunks(df)
    bounds = chunk_bounds(df, value, chunks)
    v = value.cast("double")
    return df.withColumn(CHUNK, _bucket(v, bounds, 0, len(bounds)).cast("int"))


def running(df: DataFrame, keys: list[str], order: list[Column], lead: Column,
            aggs: dict[str, tuple[str, Column]], inclusive: bool = True,
            chunks: int | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output name to ("sum" | "max", expression).  ``lead`` is
    the numeric leading order value used to cut chunks.  ``inclusive`` counts
    the current row; otherwise only rows before it.  A running sum over no
    rows is 0; a running max over no rows is null.
    """
    c = with_chunk(df, lead, chunks)
    end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    fn = {"sum": F.sum, "max": F.max}
    local = c.select("*", *[fn[k](e).over(w_in).alias(f"_local_{n}") for n, (k, e) in aggs.items()])
    totals = c.groupBy(*keys, CHUNK).agg(*[fn[k](e).alias(f"_total_{n}") for n, (k, e) in aggs.items()])
    w_prev = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, CHUNK, *[fn[k](F.col(f"_total_{n}")).over(w_prev).alias(f"_carry_{n}")
                                            for n, (k, _) in aggs.items()])
    joined = local.join(carried, on=[*keys, CHUNK], how="left")
    out = []
    for n, (k, _) in aggs.items():
        lc, cc = F.col(f"_local_{n}"), F.col(f"_carry_{n}")
        if k == "sum":
            out.append((F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0))).alias(n))
        else:
            out.append(F.greatest(lc, cc).alias(n))
    drop = [CHUNK] + [f"_local_{n}" for n in aggs] + [f"_carry_{n}" for n in aggs]
    return joined.select("*", *out).drop(*drop)


def positions(df: DataFrame, keys: list[str], order: list[Column], lead: Column,
              name: str = "position", chunks: int | None = None) -> DataFrame:
    """Add a 1-based position per key in ``order`` (a distributed row_number)."""
    return running(df, keys, order, lead, {name: ("sum", F.lit(1).cast("bigint"))}, chunks=chunks)


def with_previous(df: DataFrame, keys: list[str], order: list[Column], lead: Column,
                  columns: list[str], chunks: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` (the values of the previous row of the key) and ``has_prev``.

    Chunk numbers that the rows already have stay on them for the next scan.
    """
    c = with_chunk(df, lead, chunks)
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    payload = F.struct(*[F.col(x) for x in columns])
    local = c.select("*", F.lag(payload).over(w_in).alias("_lag"),
                     (F.row_number().over(w_in) == 1).alias("_first"))
    order_struct = F.struct(*order)
    lasts = c.groupBy(*keys, CHUNK).agg(F.max_by(payload, order_struct).alias("_last"))
    w_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    carried = lasts.select(*keys, CHUNK, F.lag("_last").over(w_chunks).alias("_carry"),
                           F.lag(F.lit(True)).over(w_chunks).alias("_carry_exists"))
    joined = local.join(carried, on=[*keys, CHUNK], how="left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))
    has_prev = F.when(F.col("_first"), F.coalesce(F.col("_carry_exists"), F.lit(False))).otherwise(F.lit(True))
    out = joined.select("*", *[prev[x].alias(f"prev_{x}") for x in columns], has_prev.alias("has_prev"))
    out = out.drop("_lag", "_first", "_carry", "_carry_exists")
    return out if CHUNK in df.columns else out.drop(CHUNK)
