"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are first cut into value ranges (quantile buckets of the leading sort
key), each bucket's size is counted, the sizes become running offsets in a small
table (one row per bucket, so broadcasting it is bounded by the bucket count),
and the position is the row number inside the bucket plus the bucket's offset.
The work stays spread over as many tasks as there are buckets.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one range holds at most, about; larger tables are cut into more ranges.
RANGE_ROWS = 500_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(8, -(-df.count() // RANGE_ROWS))


def _rank_error(buckets: int) -> float:
    """How far a boundary may lie from its rank: a fraction of a range."""
    return min(0.001, 0.25 / buckets)


def add_range_bucket(df: DataFrame, key: Column, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: the index of the quantile range of ``key`` holding each row.

    Ranges ascend with ``key``; null keys get the last index.  Only the range
    boundaries (one per bucket) reach the driver.
    """
    nb = _bucket_count(df, buckets)
    keyed = df.withColumn("_rb_key", key.cast("double"))
    bounds = keyed.approxQuantile("_rb_key", [i / nb for i in range(1, nb)], _rank_error(nb)) if nb > 1 else []
    inner = sorted({b for b in bounds if b is not None and b not in (float("-inf"), float("inf"))})
    if not inner:
        return keyed.withColumn(name, F.when(F.col("_rb_key").isNull(), F.lit(1.0))
                                .otherwise(F.lit(0.0))).drop("_rb_key")
    splits = [float("-inf")] + inner + [float("inf")]
    filled = keyed.withColumn("_rb_key", F.coalesce(F.col("_rb_key"), F.lit(float("nan"))))
    return Bucketizer(splits=splits, inputCol="_rb_key", outputCol=name,
                      handleInvalid="keep").transform(filled).drop("_rb_key")


def with_ordinal(df: DataFrame, order: list[Column], key: Column, name: str = "ordinal",
                 buckets: int | None = None, total_col: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total ``order``.

    ``order`` must be a total order (end it with a unique column) whose leading
    part ascends with the numeric ``key``; null keys sort last.  ``buckets``
    sets how many value ranges share the work (default: one for every ``RANGE_ROWS`` rows).  With ``total_col`` the row count
    of ``df`` is added as well.
    """
    nb = _bucket_count(df, buckets)
    tmp_key, tmp_bucket, tmp_size, tmp_off = "_ord_key", "_ord_bucket", "_ord_size", "_ord_off"
    keyed = df.withColumn(tmp_key, key.cast("double"))
    probs = [i / nb for i in range(1, nb)]
    bounds = keyed.approxQuantile(tmp_key, probs, _rank_error(nb)) if probs else []
    splits = sorted({b for b in bounds if b is not None})
    splits = [float("-inf")] + [b for b in splits if b not in (float("-inf"), float("inf"))] + [float("inf")]
    if len(splits) < 3:
        bucketed = keyed.withColumn(tmp_bucket, F.when(F.col(tmp_key).isNull(), F.lit(1.0))
                                    .otherwise(F.lit(0.0)))
    else:
        bucketed = Bucketizer(splits=splits, inputCol=tmp_key, outputCol=tmp_bucket,
                              handleInvalid="keep").transform(
            keyed.withColumn(tmp_key, F.coalesce(F.col(tmp_key), F.lit(float("nan")))))
        # NaN (from null keys) lands in the extra last bucket, so nulls sort last.
    sizes = bucketed.groupBy(tmp_bucket).agg(F.count(F.lit(1)).alias(tmp_size))
    running = Window.orderBy(tmp_bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        tmp_bucket,
        F.coalesce(F.sum(tmp_size).over(running), F.lit(0)).alias(tmp_off),
        *( [F.sum(tmp_size).over(Window.partitionBy()).alias(total_col)] if total_col else []))
    # One row per bucket: the broadcast is bounded by the bucket count, not the data.
    joined = bucketed.join(F.broadcast(offsets), tmp_bucket)
    within = Window.partitionBy(tmp_bucket).orderBy(*order)
    return (joined.withColumn(name, F.row_number().over(within) + F.col(tmp_off))
            .drop(tmp_key, tmp_bucket, tmp_off))


#: Cells counted at a time when looking for the value at a rank.
CELL_BITS = 14


def value_at_rank(df: DataFrame, column: str, rank: int) -> int | None:
    """The ``rank``-th smallest value (from 1) of a whole-number column; None if there are fewer.

    Values are counted by their leading bits, and the cell that holds the rank is counted again by
    the next bits, until one value is left.  Each pass reads this column alone and returns at
    most two to the power of ``CELL_BITS`` counts (and one), however large the table is.
    """
    values = df.select(F.col(column).cast("long").alias("v")).where("v is not null")
    low, high, rows = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if rank > rows:
        return None
    while low < high:
        bits = max(0, (high - low).bit_length() - CELL_BITS)
        cells = values.where(F.col("v").between(low, high)).groupBy(F.shiftright("v", bits).alias("c")).count()
        for cell, count in sorted(map(tuple, cells.collect())):
            if rank <= count:
                break
            rank -= count
        low, high = max(low, cell << bits), min(high, ((cell + 1) << bits) - 1)
    return low
