"""Top-k reports.  Ties are broken by the lower key so reports are reproducible.

``row_number() <= k`` over a window is planned with a partial group limit
before the shuffle, so each task forwards at most ``k`` rows per group and no
task sorts every distinct key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.time import add_time_parts
from clickscope.operators.profile import entity_totals


def top_k(df: DataFrame, k: int, order: list, partition: list[str] | None = None,
          place: str = "place") -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``partition``), numbered from 1."""
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w)).where(F.col(place) <= k)


def top_by_clicks(df: DataFrame, k: int = 20, key: str = "ip") -> DataFrame:
    """The ``k`` addresses with most clicks, with conversions."""
    totals = entity_totals(df, key)
    top = top_k(totals, k, [F.desc("clicks"), F.asc(key)])
    return top.select(F.col("place").cast("int"), key, "clicks", "conversions")


def top_by_conversions(df: DataFrame, k: int = 10, key: str = "ip") -> DataFrame:
    """The ``k`` addresses with most conversions, with clicks."""
    totals = entity_totals(df, key)
    top = top_k(totals, k, [F.desc("conversions"), F.asc(key)])
    return top.select(F.col("place").cast("int"), key, "clicks", "conversions")


def top_by_hourly_count(df: DataFrame, features: list[str] = ("ip", "app", "device", "os", "channel"),
                        k: int = 10, ts_col: str = "click_time") -> DataFrame:
    """Per attribute, the ``k`` burstiest values: largest sum of squared hourly counts.

    ``burst`` rewards traffic packed into few hours; ``clicks`` is the plain total.
    """
    features = list(features)
    timed = add_time_parts(df.where(F.col(ts_col).isNotNull()), ts_col)
    pairs = (timed.select("day", "hour", *[F.col(c).cast("bigint") for c in features])
             .unpivot(["day", "hour"], features, "feature", "value")
             .where(F.col("value").isNotNull()))
    hourly = pairs.groupBy("feature", "value", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_value = hourly.groupBy("feature", "value").agg(
        F.sum(F.col("n") * F.col("n")).alias("burst"), F.sum("n").alias("clicks"))
    top = top_k(per_value, k, [F.desc("burst"), F.asc("value")], ["feature"])
    return top.select("feature", F.col("place").cast("int"), "value", "burst", "clicks")
