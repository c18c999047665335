"""Early stopping over per-round metric curves.

Walking rounds upward, a round whose value is strictly greater than every
earlier value becomes the best; the fit stops at the first round that is
``patience`` rounds past the best so far, else at its last round.  Nulls never
improve.  Curves have one row per round, so the windows below are bounded by
the number of rounds of one fit, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def early_stopping(curves: DataFrame, keys: list[str], patience, round_col: str = "round",
                   value: str = "value") -> DataFrame:
    """Per ``keys``: ``best_round``, ``best_value`` and ``stop_round``.

    ``patience`` is an int or a column expression (such as one derived from a
    preset name) evaluated per row.
    """
    patience = F.lit(patience) if isinstance(patience, int) else patience
    ordered = Window.partitionBy(*keys).orderBy(round_col)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max(value).over(earlier)
    improves = F.col(value).isNotNull() & (prior_max.isNull() | (F.col(value) > prior_max))
    marked = curves.withColumn("_best_here", F.when(improves, F.col(round_col)))
    marked = marked.withColumn("_best_so_far", F.max("_best_here").over(
        ordered.rowsBetween(Window.unboundedPreceding, 0)))
    marked = marked.withColumn("_patience", patience)
    stops = F.when(F.col("_best_so_far").isNotNull()
                   & (F.col(round_col) - F.col("_best_so_far") >= F.col("_patience")), F.col(round_col))
    per_fit = marked.groupBy(*keys).agg(
        F.min(stops).alias("_stop"), F.max(round_col).alias("_last"))
    stop_round = F.coalesce("_stop", "_last")
    fits = per_fit.select(*keys, stop_round.alias("stop_round"))
    # The best round is the last improving round at or before the stop.
    best = (marked.join(fits, keys)
            .where(F.col(round_col) <= F.col("stop_round"))
            .groupBy(*keys, "stop_round")
            .agg(F.max("_best_here").alias("best_round")))
    values = curves.select(*keys, F.col(round_col).alias("best_round"), F.col(value).alias("best_value"))
    return (best.join(values, keys + ["best_round"], "left")
            .select(*keys, F.col("best_round").cast("int"), "best_value",
                    F.col("stop_round").cast("int")))
