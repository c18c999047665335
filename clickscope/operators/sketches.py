"""One-pass, bounded-memory estimates: distinct counts and heavy hitters.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps
  a fixed-size register array, merged across tasks.
* Heavy hitters use the Misra-Gries summary.  Each task keeps at most ``k``
  counters while it streams its rows (exact counts of one Arrow batch are folded
  in, then every counter drops by the (k+1)-th largest value).  Summaries are
  mergeable: adding the per-task counters and trimming once more keeps the
  guarantee that an estimate undercounts by at most ``n / (k + 1)``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.numeric import rounded_ratio


def approx_cardinality(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """``(column_name, approx_distinct)``: estimated non-null distinct values per column."""
    est = df.agg(*[F.approx_count_distinct(c, rsd).cast("double").alias(c) for c in columns])
    return est.unpivot([], columns, "column_name", "approx_distinct")


def approx_clicks_per_entity(df: DataFrame, key: str = "ip", rsd: float = 0.01) -> DataFrame:
    """Exact row count, estimated distinct non-null keys and rows per key."""
    out = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct(key, rsd).cast("double").alias("approx_ips"))
    ratio = F.when(F.col("row_count") > 0, rounded_ratio(F.col("row_count"), F.col("approx_ips")))
    return out.select("row_count", F.when(F.col("row_count") > 0, F.col("approx_ips")).alias("approx_ips"),
                      ratio.alias("clicks_per_ip"))


_SUMMARY = T.StructType([T.StructField("key", T.LongType()), T.StructField("cnt", T.LongType()),
                         T.StructField("rows", T.LongType())])


def _trim(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarize(k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            keys = batch["key"].dropna().astype("int64")
            total += len(keys)
            counts = _trim(counts.add(keys.value_counts(), fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"key": counts.index.astype("int64"), "cnt": counts.values.astype("int64"),
                            "rows": 0})
        yield pd.DataFrame({"key": pd.array([None], dtype="Int64"), "cnt": [0], "rows": [total]})
    return run


def heavy_hitters(df: DataFrame, key: str = "ip", support: float = 0.01,
                  floor: float = 0.009) -> DataFrame:
    """Keys holding at least ``support`` of the non-null rows, with estimated counts.

    Every key at or above ``support`` is reported, none below ``floor``, and the
    estimate is within ``(support - floor) / 2`` of the row count from the truth.
    """
    eps = (support - floor) / 2.0
    k = int(math.ceil(1.0 / eps))
    summary = df.select(F.col(key).cast("long").alias("key")).mapInPandas(_summarize(k), _SUMMARY)
    merged = summary.groupBy("key").agg(F.sum("cnt").alias("cnt"), F.sum("rows").alias("rows"))
    merged = merged.persist()
    n = merged.where(F.col("key").isNull()).select("rows").collect()
    n = int(n[0]["rows"]) if n else 0
    counters = merged.where(F.col("key").isNotNull())
    top = counters.orderBy(F.desc("cnt")).limit(k + 1).select("cnt").collect()
    cut = int(top[k]["cnt"]) if len(top) > k else 0
    threshold = (support - eps) * n
    out = (counters.withColumn("est_clicks", F.col("cnt") - F.lit(cut))
           .where((F.col("est_clicks") > 0) & (F.col("est_clicks") >= F.lit(threshold)))
           .select(F.col("key").alias(key), "est_clicks"))
    return out
