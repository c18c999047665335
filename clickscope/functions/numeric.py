"""Numeric expressions: half-even rounded ratios and seeded pseudo-random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, digits: int | None = None) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null.

    With ``digits`` the ratio is rounded half to even (0.0625 gives 0.062).
    """
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if digits is None else F.bround(ratio, digits)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of ``cols`` under ``seed``; stable across runs and partitionings."""
    return F.xxhash64(F.lit(f"{seed}:"), *cols)


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A pseudo-random double in [0, 1) derived from ``cols`` and ``seed``."""
    bits = F.shiftrightunsigned(seeded_hash(seed, *cols), 11)  # 53 significant bits
    return bits.cast("double") / float(1 << 53)
