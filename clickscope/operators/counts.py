"""Per-group click counts attached to every row.

The feature step counts, for each row, how many rows share its key (address by
day and hour, address by app) and attaches the counts to the rows with an inner
equi-join, so rows with a null key disappear.

Two physical forms are offered:

* ``"aggregate"`` (default): ``groupBy(keys).count()`` with map-side partial
  aggregation, then an inner equi-join back to the rows.  The count table is
  small next to the rows; adaptive execution broadcasts it when its measured
  size allows and otherwise splits the skewed partitions of hot addresses in the
  sort-merge join.  No task ever holds all rows of one address.
* ``"window"``: ``count(*) OVER (PARTITION BY keys)``.  One exchange and no join,
  but each key's rows are sorted inside one task, which a hot address turns into
  a straggler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.time import add_time_parts


def group_count(df: DataFrame, keys: list[str], name: str = "clicks") -> DataFrame:
    """Rows per combination of ``keys``; combinations with a null key are left out."""
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def add_group_counts(df: DataFrame, features: list[str], groups: list[str], prefix: str,
                     method: str = "aggregate") -> DataFrame:
    """For each ``f`` in ``features`` add ``<prefix>_<f>``: rows sharing ``groups + [f]``.

    Each feature gets its own column (they are not one compound key); empty
    ``groups`` counts by the feature alone.  A column that already exists is
    left as it is.  Rows with a null in any key of a count drop out, as in an
    inner merge.  The count covers the whole input, the row itself, repeated
    rows and later rows included.
    """
    if method not in ("aggregate", "window"):
        raise ValueError(f"unknown method {method!r}")
    # Counts need only the null-key filters, never the joins of earlier counts,
    # so every count table is aggregated straight from the filtered scan.
    base = df
    for feature in features:
        name = f"{prefix}_{feature}"
        if name in df.columns:
            continue
        keys = list(groups) + [feature]
        base = base.dropna(subset=keys)
        kept = df.dropna(subset=keys)
        if method == "window":
            df = kept.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        else:
            counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            df = kept.join(counts, keys, "inner")
    return df


def clicks_by_time(df: DataFrame, features: list[str] = ("ip",),
                   groups: list[str] = ("hour", "day"), method: str = "aggregate") -> DataFrame:
    """``clickt_<f>``: rows sharing the feature value in the same day and hour."""
    if "day" in groups or "hour" in groups:
        if "day" not in df.columns or "hour" not in df.columns:
            df = add_time_parts(df)
    return add_group_counts(df, list(features), list(groups), "clickt", method)


def clicks_by_feature(df: DataFrame, features: list[str] = ("ip",),
                      groups: list[str] = ("app",), method: str = "aggregate") -> DataFrame:
    """``clickf_<f>``: rows sharing the feature value and the ``groups`` values."""
    return add_group_counts(df, list(features), list(groups), "clickf", method)
