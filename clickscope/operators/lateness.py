"""Rows that arrive behind newer rows: a running maximum in arrival order.

For each row, ``newest_seen`` is the largest event time among rows that
arrived earlier (smaller position).  The running maximum is computed in
parallel: rows are cut into position ranges, each range's maximum goes into a
small table whose prefix maxima give every range its starting value, and the
running maximum inside a range only sees that range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.ordinal import add_range_bucket


def newest_seen(df: DataFrame, position: str = "row_no", ts: str = "click_time",
                prior: str | None = None, out: str = "newest_seen") -> DataFrame:
    """Add ``out``: the largest ``ts`` among rows with a smaller ``position``.

    ``prior`` (a timestamp literal text) is the largest time of earlier batches.
    Null times never move the maximum.
    """
    b = add_range_bucket(df, F.col(position), "_pb")
    per_bucket = b.groupBy("_pb").agg(F.max(ts).alias("_bmax"))
    before = Window.orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_pb", F.max("_bmax").over(before).alias("_boff"))
    # One row per range: bounded by the number of ranges.
    joined = b.join(F.broadcast(offsets), "_pb")
    inside = Window.partitionBy("_pb").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    candidates = [F.col("_boff"), F.max(ts).over(inside)]
    if prior is not None:
        candidates.append(F.lit(prior).cast("timestamp_ntz"))
    return joined.withColumn(out, F.greatest(*candidates)).drop("_pb", "_boff")


def late_rows(df: DataFrame, max_lag_seconds: int, position: str = "row_no", ts: str = "click_time",
              prior: str | None = None) -> DataFrame:
    """Rows whose time is more than ``max_lag_seconds`` behind the newest earlier time."""
    seen = newest_seen(df.select(position, ts), position, ts, prior)
    lag = F.timestamp_diff("SECOND", F.col(ts), F.col("newest_seen"))
    return (seen.where(F.col(ts).isNotNull() & F.col("newest_seen").isNotNull())
            .withColumn("lag_seconds", lag.cast("long"))
            .where(F.col("lag_seconds") > max_lag_seconds)
            .select(position, ts, "newest_seen", "lag_seconds"))
