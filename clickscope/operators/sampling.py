"""Seeded, reproducible splits and samples.

Every choice comes from a seeded hash of the row key, so it is the same on
every run and under any partitioning, and it ignores labels and values.  Exact
sizes come from that hash too: a held-out ``ceil(0.1 n)`` by the hash at that rank, folds whose sizes differ by
at most one by ranking rows with the parallel ordinal.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.numeric import seeded_hash, seeded_unit
from clickscope.operators.ordinal import value_at_rank, with_ordinal


def _hash_rank(df: DataFrame, key: str, seed: int, name: str) -> DataFrame:
    h = seeded_hash(seed, key)
    return with_ordinal(df.withColumn("_h", h), [F.col("_h"), F.col(key)], F.col("_h"), name,
                        total_col="_n").drop("_h")


def holdout_split(df: DataFrame, key: str = "row_no", seed: int = 1, fraction: float = 0.1,
                  flag: str = "is_holdout") -> DataFrame:
    """Add ``flag``: true for exactly ``ceil(fraction * rows)`` pseudo-random rows.

    ``key`` is a whole number without repeats.  The rows with the smallest hashes are held out: the hash of
    the last one is looked up by counting, so rows are compared with one value and never ranked.
    """
    hashed = df.select(key, seeded_hash(seed, key).alias("_h"))
    held = math.ceil(Fraction(str(fraction)) * df.count())
    last = value_at_rank(hashed, "_h", held) if held else None
    if last is None:
        return df.withColumn(flag, F.lit(False))
    equal = hashed.where(F.col("_h") == last)
    last_key = value_at_rank(equal, key, held - hashed.where(F.col("_h") < last).count())
    own = seeded_hash(seed, key)
    return df.withColumn(flag, (own < last) | ((own == last) & (F.col(key) <= last_key)))


def assign_folds(df: DataFrame, key: str = "row_no", seed: int = 42, folds: int = 5,
                 name: str = "fold") -> DataFrame:
    """Add ``name`` in 0..folds-1; fold sizes differ by at most one."""
    ranked = _hash_rank(df, key, seed, "_frank")
    return ranked.withColumn(name, ((F.col("_frank") - 1) % folds).cast("int")).drop("_frank", "_n")


def uniform_sample(df: DataFrame, size: int, seed: int, key: str = "row_no") -> DataFrame:
    """Exactly ``min(size, rows)`` rows, uniformly without replacement.

    Each row gets a seeded uniform number; the sample is the ``size`` smallest.
    A cheap filter first keeps rows below a threshold a little above
    ``size / rows``, so only about ``size`` rows reach the ranking step; if the
    filter kept too few (a very unlikely draw) the threshold is raised.
    """
    if size <= 0:
        return df.limit(0)
    n = df.count()
    u = seeded_unit(seed, key)
    keyed = df.withColumn("_u", u)
    frac = min(1.0, (size + 6.0 * math.sqrt(size) + 20.0) / max(n, 1))
    while True:
        pool = keyed.where(F.col("_u") < frac) if frac < 1.0 else keyed
        if frac >= 1.0 or pool.count() >= min(size, n):
            break
        frac = min(1.0, frac * 2)
    ranked = with_ordinal(pool, [F.col("_u"), F.col(key)], F.col("_u"), "_srank")
    return ranked.where(F.col("_srank") <= size).select(*df.columns)
