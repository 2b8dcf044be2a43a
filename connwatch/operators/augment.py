"""Rebalancing and augmenting a labelled table, reproducibly.

Every random choice is a seeded hash of (seed, tag, key) (see
``functions.noise``), keyed by the record id or, after sampling, by the draw
id, so repeated draws of one record get independent noise and the output
does not depend on partitioning or retries.  All perturbations of a row are
column expressions of one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch import spec
from connwatch.functions import noise
from connwatch.operators import records, scan

SMURF = "smurf"


def device_name(k: Column) -> Column:
    """'device_' followed by k zero-padded to at least three digits."""
    return F.format_string("device_%03d", k)


def assign_devices(df: DataFrame, n_devices: int = 10, seed: int = 42, key: str = "record_id") -> DataFrame:
    """Add device_id, uniform on device_001 .. device_N, drawn per row."""
    k = noise.uniform_int(seed, "device", 1, n_devices + 1, key)
    return df.withColumn("device_id", device_name(k))


def jittered_counts(seed: int, key: str) -> dict[str, Column]:
    """duration, src_bytes, dst_bytes, count, srv_count times U(0.9, 1.1), clamped at 0, truncated."""
    out = {}
    for c in spec.JITTERED_COUNTS:
        f = noise.uniform_between(seed, f"scale:{c}", 0.9, 1.1, key)
        x = F.col(c)
        out[c] = F.when(x.isNotNull(), F.floor(F.greatest(x.cast("double") * f, F.lit(0.0))).cast("bigint"))
    return out


def jittered_rates(seed: int, key: str) -> dict[str, Column]:
    """Each rate plus U(-0.05, 0.05), clipped to [0, 1], rounded to two decimals."""
    out = {}
    for c in spec.RATE_FEATURES:
        e = noise.uniform_between(seed, f"noise:{c}", -0.05, 0.05, key)
        r = F.col(c)
        y = F.least(F.greatest(r + e, F.lit(0.0)), F.lit(1.0))
        out[c] = F.when(r.isNull() | F.isnan(r), r).otherwise(F.floor(y * 100 + 0.5) / 100)
    return out


def resampled_categories(domains: dict[str, list[str]], seed: int, key: str, p: float = 0.2) -> dict[str, Column]:
    """With probability p per column, a uniform pick from the column's domain."""
    out = {}
    for c in spec.CATEGORICAL:
        values = domains.get(c) or []
        if not values:
            out[c] = F.col(c)
            continue
        arr = F.array(*[F.lit(v) for v in values])
        idx = (F.floor(noise.uniform(seed, f"pick:{c}", key) * len(values)) + 1).cast("int")
        out[c] = F.when(noise.bernoulli(seed, f"swap:{c}", p, key), F.element_at(arr, idx)).otherwise(F.col(c))
    return out


def redrawn_count(seed: int, key: str, count: Column | None = None) -> Column:
    """A smurf row with count below 100 gets a count uniform on 100..499; others keep theirs."""
    cnt = F.col("count") if count is None else count
    low_smurf = (F.col(spec.LABEL) == F.lit(SMURF)) & (cnt < 100)
    return F.when(low_smurf, noise.uniform_int(seed, "smurf_count", 100, 500, key)).otherwise(cnt)


def _replace(df: DataFrame, new: dict[str, Column], extra: tuple = ()) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns], *extra)


def jitter_counts(df: DataFrame, seed: int = 42, key: str = "record_id") -> DataFrame:
    return _replace(df, jittered_counts(seed, key))


def jitter_rates(df: DataFrame, seed: int = 42, key: str = "record_id") -> DataFrame:
    return _replace(df, jittered_rates(seed, key))


def _resample_by_join(df: DataFrame, domains: records.DomainIndex, seed: int, key: str, p: float,
                      gate: Column | None = None) -> DataFrame:
    """Resample categoricals: draw a position, equi-join it to the value there."""
    out = df
    for c in spec.CATEGORICAL:
        k = domains.sizes.get(c, 0)
        if k == 0:
            continue
        swap = noise.bernoulli(seed, f"swap:{c}", p, key)
        if gate is not None:
            swap = swap & gate
        pos = (F.floor(noise.uniform(seed, f"pick:{c}", key) * k) + 1).cast("bigint")
        # Rows that keep their value get negative keys, which match nothing and spread over all tasks.
        spread = -F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40)) - 1
        out = out.withColumn(f"_pick_{c}", F.when(swap, pos).otherwise(spread))
        values = domains.values_of(c).withColumnRenamed("_idx", f"_pick_{c}").withColumnRenamed("value", f"_new_{c}")
        out = out.join(values, f"_pick_{c}", "left")
        out = out.withColumn(c, F.when(F.col(f"_pick_{c}") > 0, F.col(f"_new_{c}")).otherwise(F.col(c)))
        out = out.drop(f"_pick_{c}", f"_new_{c}")
    return out.select(*df.columns)


def resample_categories(df: DataFrame, domains, seed: int = 42, key: str = "record_id",
                        p: float = 0.2) -> DataFrame:
    """Resample categoricals; ``domains`` is a dict of literal lists or a ``records.DomainIndex``."""
    if isinstance(domains, records.DomainIndex):
        return _resample_by_join(df, domains, seed, key, p)
    return _replace(df, resampled_categories(domains, seed, key, p))


def enforce_label_rules(df: DataFrame, seed: int = 42, key: str = "record_id") -> DataFrame:
    return _replace(df, {"count": redrawn_count(seed, key)})


def augment_records(df: DataFrame, domains: dict[str, list[str]], synthetic_ratio: float = 0.5, seed: int = 42,
                    key: str = "record_id") -> DataFrame:
    """With probability synthetic_ratio per row: jitter counts, jitter rates, resample
    categories, then apply the label rules to the jittered count; else copy the row.

    Adds ``synthetic``.  The label never changes.
    """
    synthetic = noise.bernoulli(seed, "synthetic", synthetic_ratio, key)
    counts = jittered_counts(seed, key)
    joined = isinstance(domains, records.DomainIndex)
    cats = {} if joined else resampled_categories(domains, seed, key)
    perturbed = {**counts, **jittered_rates(seed, key), **cats}
    perturbed["count"] = redrawn_count(seed, key, counts["count"])
    marked = df.withColumn("synthetic", synthetic)
    new = {c: F.when(F.col("synthetic"), e).otherwise(F.col(c)) for c, e in perturbed.items()}
    out = _replace(marked, new)
    if joined:
        out = _resample_by_join(out, domains, seed, key, 0.2, gate=F.col("synthetic"))
    return out


class EmptyClassError(ValueError):
    """One class of the labelled table has no rows, so it cannot be sampled."""


def class_sizes(df: DataFrame) -> dict[str, int]:
    r = records.class_counts(df).collect()[0]
    return {"normal": int(r["normal"]), "attack": int(r["attack"])}


def balanced_sample(df: DataFrame, n: int = 100_000, seed: int = 42, key: str = "record_id",
                    chunks: int | None = None) -> DataFrame:
    """n draws with replacement: a class with probability one half, then a uniform row of it.

    Rows get a dense position within their class (a chunked, distributed
    row_number); each draw computes its class and position from its id and
    is equi-joined to the row there.  Only the two class sizes reach the
    driver.  One row per draw: draw_id, record_id, class.
    """
    sizes = class_sizes(df)
    empty = [c for c, s in sizes.items() if s == 0]
    if empty:
        raise EmptyClassError(f"the {empty[0]} class is empty")
    indexed = scan.positions(df.select(key, records.class_of().alias("class")), ["class"], [F.col(key)],
                             F.col(key), name="_pos", chunks=chunks)
    spark = df.sparkSession
    draws = spark.range(0, n).withColumnRenamed("id", "draw_id")
    cls = F.when(noise.uniform(seed, "class", "draw_id") < 0.5, F.lit("attack")).otherwise(F.lit("normal"))
    draws = draws.withColumn("class", cls)
    size = F.when(F.col("class") == "attack", F.lit(sizes["attack"])).otherwise(F.lit(sizes["normal"]))
    draws = draws.withColumn("_pos", (F.floor(noise.uniform(seed, "row", "draw_id") * size) + 1).cast("bigint"))
    picked = draws.join(indexed, on=["class", "_pos"], how="inner")
    return picked.select("draw_id", F.col(key).alias("record_id"), "class")


def augmented_balanced_table(df: DataFrame, n: int | None = None, synthetic_ratio: float = 0.5, seed: int = 42,
                             domains: dict[str, list[str]] | None = None) -> DataFrame:
    """A balanced table of n draws, each augmented with noise of its own.

    One row per draw: draw_id, record_id, synthetic, the 41 features and label.
    """
    if n is None:
        n = 2 * df.count()
    domains = domains if domains is not None else records.DomainIndex(df)
    draws = balanced_sample(df, n, seed)
    rows = draws.join(df.select("record_id", *spec.RECORD_COLUMNS), "record_id")
    rows = rows.select("draw_id", "record_id", *spec.RECORD_COLUMNS)
    aug = augment_records(rows, domains, synthetic_ratio, seed, key="draw_id")
    return aug.select("draw_id", "record_id", "synthetic", *spec.RECORD_COLUMNS)
