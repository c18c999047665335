"""Time between neighbouring rows of a sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_gaps(df: DataFrame, keys: list[str], time: str, order: str) -> DataFrame:
    """Add ``seconds_since_previous`` and ``seconds_to_next`` within rows that share ``keys``.

    Rows with a null key or time drop out; equal times are ordered by ``order``; the ends of a
    sequence get null.  Rows are sorted per key and day, and a table of each day's first and last
    time links the days, so a key that is active for long is never sorted in one task as a whole.
    """
    rows = df.dropna(subset=[*keys, time]).withColumn("_day", F.to_date(time))
    days = rows.groupBy(*keys, "_day").agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    in_order = Window.partitionBy(*keys).orderBy("_day")
    days = days.select(*keys, "_day", F.lag("_last").over(in_order).alias("_before"),
                       F.lead("_first").over(in_order).alias("_after"))
    of_day = Window.partitionBy(*keys, "_day").orderBy(time, order)
    previous = F.coalesce(F.lag(time).over(of_day), "_before")
    following = F.coalesce(F.lead(time).over(of_day), "_after")
    return (rows.join(days, [*keys, "_day"])
            .withColumns({"seconds_since_previous": F.timestamp_diff("SECOND", previous, F.col(time)),
                          "seconds_to_next": F.timestamp_diff("SECOND", F.col(time), following)})
            .drop("_day", "_before", "_after"))
