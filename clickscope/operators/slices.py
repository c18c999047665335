"""Positional slices and orderings of a log, computed in parallel.

A log's file position is given by an ascending column (``row_no``), possibly
with gaps.  A slice looks up the positions at its two ends and then filters the scan
by them; time order comes from :func:`clickscope.operators.ordinal.with_ordinal`.
No step gathers the log into a single task, and the result does not depend on
how the table is split into files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.time import wallclock_seconds
from clickscope.operators.ordinal import value_at_rank, with_ordinal


def row_range_slice(df: DataFrame, skip: int, take: int | None = None,
                    position: str = "row_no") -> DataFrame:
    """Rows ranked ``skip < rank <= skip + take`` by ``position`` (all after ``skip``
    when ``take`` is None), every column unchanged.

    Positions are whole numbers without repeats; rows without one are never part of a slice.
    """
    if skip < 0 or (take is not None and take < 0):
        raise ValueError("skip and take must be 0 or more")
    if take == 0:
        return df.limit(0)
    first = value_at_rank(df, position, skip + 1)
    if first is None:
        return df.limit(0)
    kept = df.where(F.col(position) >= first)
    last = None if take is None else value_at_rank(kept, position, take)
    return kept if last is None else kept.where(F.col(position) <= last)


def row_tail_slice(df: DataFrame, skip: int, position: str = "row_no") -> DataFrame:
    """Rows ranked after the first ``skip`` by ``position``."""
    return row_range_slice(df, skip, None, position)


def sort_clicks_by_time(df: DataFrame, ts_col: str = "click_time", key: str = "row_no") -> DataFrame:
    """``key``, the time and its 1-based place in time order (null times last,
    ties by ``key``)."""
    order = [F.col(ts_col).asc_nulls_last(), F.col(key).asc()]
    placed = with_ordinal(df.select(key, ts_col), order, wallclock_seconds(ts_col), "place")
    return placed.select(key, ts_col, F.col("place").cast("long"))
