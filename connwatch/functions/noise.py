"""Seeded, partition-independent randomness.

Every random decision is a pure function of (seed, tag, key): the key is a
stable row identifier (a record id or a draw id) and the tag names the column
or decision.  The same seed therefore gives the same output however the data
is partitioned, retried or re-read, and two decisions never share a draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A double uniform on [0, 1), drawn from a 64-bit hash of seed, tag and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_between(seed: int, tag: str, low: float, high: float, *keys: Column | str) -> Column:
    """A double uniform on [low, high)."""
    return F.lit(float(low)) + uniform(seed, tag, *keys) * F.lit(float(high - low))


def uniform_int(seed: int, tag: str, low: int, high_exclusive: int, *keys: Column | str) -> Column:
    """A bigint uniform on low .. high_exclusive - 1."""
    span = F.lit(int(high_exclusive - low))
    return (F.lit(int(low)) + F.floor(uniform(seed, tag, *keys) * span)).cast("bigint")


def bernoulli(seed: int, tag: str, p: float, *keys: Column | str) -> Column:
    """True with probability p."""
    return uniform(seed, tag, *keys) < F.lit(float(p))
