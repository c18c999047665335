"""Time expressions on zone-less wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The one accepted text form of a time: ``yyyy-MM-dd HH:mm:ss``.
WALLCLOCK_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"


def parse_wallclock(text: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` for text written ``yyyy-MM-dd HH:mm:ss``, else null.

    The pattern fixes the layout; ``try_make_timestamp_ntz`` then rejects
    impossible calendar values such as 31 April or hour 24; second 60 is none of the
    pattern's.  No zone applies.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = [F.regexp_extract(text, WALLCLOCK_PATTERN, i) for i in range(1, 7)]
    well_formed = text.rlike(WALLCLOCK_PATTERN)
    made = F.try_make_timestamp_ntz(*(p.cast("int") for p in parts[:5]),
                                    parts[5].cast("decimal(16,6)"))
    return F.when(well_formed, made)


def add_time_parts(df: DataFrame, ts_col: str = "click_time", day_col: str = "day",
                   hour_col: str = "hour") -> DataFrame:
    """Add day of month (1-31) and hour of day (0-23) of a wall-clock time.

    Days of different months share values; callers with logs longer than a
    month add a date column to their grouping keys.
    """
    ts = F.col(ts_col)
    return df.withColumns({day_col: F.dayofmonth(ts), hour_col: F.hour(ts)})


def bin_start(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-long bin holding ``ts``, aligned to the clock."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, f"{minutes} minutes").start


def wallclock_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock time, with no zone involved.

    Used as a numeric sort key that is monotonic in the wall-clock reading.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return (days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.second(ts)).cast("long")


def ntz_literal(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` constant from its text form; exact and zone-free."""
    return F.lit(text).cast("timestamp_ntz")


def as_instant(ts: Column | str) -> Column:
    """The wall-clock time read as a UTC instant (``TIMESTAMP``), by arithmetic only.

    Event-time watermarks need ``TIMESTAMP``; this keeps bins and lateness in
    wall-clock terms whatever the session time zone is.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(wallclock_seconds(ts))


def wallclock_of(instant: Column | str) -> Column:
    """Inverse of :func:`as_instant`: the ``TIMESTAMP_NTZ`` wall-clock reading."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    secs = F.unix_micros(instant) / 1_000_000
    return ntz_literal("1970-01-01 00:00:00") + F.make_dt_interval(secs=secs.cast("decimal(20,6)"))
