"""Profiles of a click log: null rates, cardinalities, frequencies and traffic over time.

Each profile is one declarative aggregate.  Column-wise profiles unpivot the
columns into ``(column, value)`` pairs first, so one scan and one shuffle serve
all columns, and partial aggregation shrinks the data before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.numeric import rounded_ratio
from clickscope.functions.time import add_time_parts, bin_start, ntz_literal
from clickscope.schemas import CATEGORY_COLUMNS


def _pairs(df: DataFrame, columns: list[str], name: str = "column_name",
           value: str = "value", keep: list[str] | None = None,
           dtype: str = "bigint") -> DataFrame:
    """Unpivot ``columns`` into ``(name, value)`` rows, keeping ``keep`` beside them."""
    cast = df.select(*(keep or []), *[F.col(c).cast(dtype).alias(c) for c in columns])
    return cast.unpivot(keep or [], columns, name, value)


def null_rate_profile(df: DataFrame, columns: list[str] | None = None,
                      digits: int = 3) -> DataFrame:
    """Share of nulls per column, rounded half to even; null for an empty table."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        dtype = dict(df.dtypes)[c]
        flag = F.col(c).isNull()
        if dtype in ("double", "float"):
            flag = flag | F.isnan(c)
        aggs.append(F.sum(flag.cast("long")).alias(c))
    totals = df.agg(*aggs)
    nulls = totals.unpivot(["_rows"], columns, "column_name", "_nulls")
    return nulls.select("column_name",
                        rounded_ratio(F.col("_nulls"), F.col("_rows"), digits).alias("null_rate"))


def cardinality_profile(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Exact number of different values per column; null counts as one value."""
    pairs = _pairs(df, columns)
    distinct = pairs.select("column_name", "value").distinct()  # null is one value
    return distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def value_frequency(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Rows per non-null value of each column, as ``(feature, id, n_clicking)``."""
    pairs = _pairs(df, columns, "feature", "id", dtype="int").where(F.col("id").isNotNull())
    return pairs.groupBy("feature", "id").agg(F.count(F.lit(1)).alias("n_clicking"))


def day_hour_counts(df: DataFrame, ts_col: str = "click_time") -> DataFrame:
    """Clicks per (day of month, hour); rows without a time are left out."""
    timed = add_time_parts(df.where(F.col(ts_col).isNotNull()).select(ts_col), ts_col)
    return timed.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("clicks"))


def day_hour_pivot(df: DataFrame, ts_col: str = "click_time") -> DataFrame:
    """Hours as rows, observed days of month as ``day_<d>`` columns, empty cells 0.

    The list of observed days (at most 31) is read first so the pivot needs no
    extra pass to discover its columns.
    """
    counts = day_hour_counts(df, ts_col)
    days = sorted(r[0] for r in counts.select("day").distinct().collect())
    wide = counts.groupBy("hour").pivot("day", days).agg(F.sum("clicks"))
    return wide.select("hour", *[F.coalesce(F.col(str(d)), F.lit(0)).cast("long").alias(f"day_{d}")
                                 for d in days])


def resample_counts(df: DataFrame, minutes: int = 2, ts_col: str = "click_time") -> DataFrame:
    """Clicks per clock-aligned bin from the first occupied bin to the last, gaps as 0.

    The gap-filling spine is generated with ``spark.range`` over the number of
    bins, so it is built in parallel; only the two end points reach the driver.
    """
    binned = (df.where(F.col(ts_col).isNotNull())
              .select(bin_start(ts_col, minutes).alias("bin_start")))
    counts = binned.groupBy("bin_start").agg(F.count(F.lit(1)).alias("clicks"))
    ends = counts.agg(F.min("bin_start").cast("string").alias("lo"),
                      F.max("bin_start").cast("string").alias("hi"),
                      F.timestamp_diff("MINUTE", F.min("bin_start"), F.max("bin_start")).alias("span")
                      ).collect()[0]
    spark = df.sparkSession
    if ends["lo"] is None:
        return counts.limit(0)
    n_bins = int(ends["span"]) // minutes + 1
    spine = spark.range(n_bins).select(
        (ntz_literal(ends["lo"]) + F.make_dt_interval(mins=F.col("id") * minutes)).alias("bin_start"))
    return (spine.join(counts, "bin_start", "left")
            .select("bin_start", F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")))


def time_spine(df: DataFrame, step_hours: int = 1, ts_col: str = "click_time") -> DataFrame:
    """Instants ``first + k * step`` up to the last time, anchored on the first click."""
    ends = df.agg(F.min(ts_col).cast("string").alias("lo"),
                  F.timestamp_diff("SECOND", F.min(ts_col), F.max(ts_col)).alias("span")).collect()[0]
    spark = df.sparkSession
    if ends["lo"] is None:
        return spark.range(0).select(ntz_literal("1970-01-01 00:00:00").alias("tick"))
    n_ticks = int(ends["span"]) // (3600 * step_hours) + 1
    return spark.range(n_ticks).select(
        (ntz_literal(ends["lo"]) + F.make_dt_interval(hours=F.col("id") * step_hours)).alias("tick"))


def entity_totals(df: DataFrame, key: str = "ip", label: str = "is_attributed") -> DataFrame:
    """Clicks and conversions per non-null ``key``."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("clicks"),
                              F.sum(label).cast("long").alias("conversions")))


def expected_conversions(df: DataFrame, key: str = "ip", group: str = "app", label: str = "is_attributed") -> DataFrame:
    """Per ``key`` its clicks, conversions and the conversions to expect from the rate of each click's ``group``.

    Rows without ``key`` or ``group`` are left out.  Clicks are added up per pair before anything is joined, so
    that neither a busy address nor a popular app gathers in one task.
    """
    pairs = (df.dropna(subset=[key, group]).groupBy(key, group)
             .agg(F.count(F.lit(1)).alias("clicks"), F.sum(label).cast("long").alias("conversions")))
    rates = pairs.groupBy(group).agg((F.sum("conversions") / F.sum("clicks")).alias("_rate"))
    return (pairs.join(rates, group).groupBy(key)
            .agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
                 F.sum(F.col("clicks") * F.col("_rate")).alias("expected_conversions")))


def clicks_per_entity(df: DataFrame, key: str = "ip") -> DataFrame:
    """Rows, different ``key`` values (null counted once) and their ratio."""
    out = df.agg(F.count(F.lit(1)).alias("row_count"),
                 (F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("distinct_ips"))
    return out.select("row_count", F.coalesce("distinct_ips", F.lit(0)).cast("long").alias("distinct_ips"),
                      rounded_ratio(F.col("row_count"), F.col("distinct_ips")).alias("clicks_per_ip"))


def conversion_by_feature(df: DataFrame, features: list[str] = CATEGORY_COLUMNS + ["hour"],
                          label: str = "is_attributed", ts_col: str = "click_time") -> DataFrame:
    """Clicks, conversions and their rate per value of each attribute (hour included)."""
    if "hour" in features and "hour" not in df.columns:
        df = df.withColumn("hour", F.hour(ts_col))
    pairs = _pairs(df, features, "feature", "value", keep=[label], dtype="int")
    agg = (pairs.where(F.col("value").isNotNull())
           .groupBy("feature", "value")
           .agg(F.count(F.lit(1)).alias("clicks"), F.sum(label).cast("long").alias("conversions")))
    return agg.withColumn("conversion_rate", rounded_ratio(F.col("conversions"), F.col("clicks")))


def value_shares(df: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, value, rows, total)``: rows per non-null value and per-feature totals."""
    pairs = _pairs(df, features, "feature", "value", dtype="int").where(F.col("value").isNotNull())
    counts = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("feature").agg(F.sum("rows").alias("total"))
    return counts.join(totals, "feature")


def train_test_value_shift(train: DataFrame, test: DataFrame,
                           features: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Share of each category value in both logs and the shift between them."""
    a = value_shares(train, features)
    b = value_shares(test, features)
    a_tot = a.select("feature", F.col("total").alias("a_total")).distinct()
    b_tot = b.select("feature", F.col("total").alias("b_total")).distinct()
    both = (a.select("feature", "value", F.col("rows").alias("a_rows"))
            .join(b.select("feature", "value", F.col("rows").alias("b_rows")), ["feature", "value"], "full")
            .join(a_tot, "feature", "left").join(b_tot, "feature", "left"))
    train_share = F.when(F.col("a_total").isNotNull(),
                         F.coalesce(F.col("a_rows"), F.lit(0)) / F.col("a_total"))
    test_share = F.when(F.col("b_total").isNotNull(),
                        F.coalesce(F.col("b_rows"), F.lit(0)) / F.col("b_total"))
    return both.select("feature", "value", train_share.alias("train_share"),
                       test_share.alias("test_share"), (test_share - train_share).alias("shift"))


def ip_overlap(train: DataFrame, test: DataFrame, key: str = "ip") -> DataFrame:
    """How much of the log to score comes from addresses seen in the labelled log."""
    seen = train.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_seen", F.lit(1))
    per_ip = test.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))  # the null address is one group
    marked = per_ip.join(seen, key, "left")
    is_seen = F.col("_seen").isNotNull()
    out = marked.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum(F.when(is_seen, F.col("_rows"))), F.lit(0)).cast("long").alias("test_rows_seen"),
        F.count(key).alias("test_ips"),
        F.count(F.when(is_seen, F.col(key))).alias("test_ips_seen"))
    return out.withColumn("seen_row_share", rounded_ratio(F.col("test_rows_seen"), F.col("test_rows")))


def attribution_consistency(df: DataFrame, key: str = "row_no") -> DataFrame:
    """Rows whose download time disagrees with the label or precedes the click."""
    label, at, ct = F.col("is_attributed"), F.col("attributed_time"), F.col("click_time")
    problem = (F.when((label == 1) & at.isNull(), "label_without_time")
               .when((label == 0) & at.isNotNull(), "time_without_label")
               .when(at.isNotNull() & ct.isNotNull() & (at < ct), "download_before_click"))
    return df.select(key, problem.alias("problem")).where(F.col("problem").isNotNull())
