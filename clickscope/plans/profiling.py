"""Exploration jobs over the labelled click log (and the log to score).

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame.  Only the columns a report needs are selected, so
the parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import profile, sketches, topk
from clickscope.operators.auc import roc_auc
from clickscope.operators.counts import group_count
from clickscope.operators.sampling import uniform_sample
from clickscope.operators.slices import row_range_slice, row_tail_slice, sort_clicks_by_time
from clickscope.functions.time import add_time_parts
from clickscope.plans.features import build_train_features
from clickscope.schemas import CATEGORY_COLUMNS, FEATURE_COLUMNS
from clickscope.session import checkpoint_dir, scratch_path
from clickscope.sources.tables import read_test_clicks, read_train_clicks


def _train(spark, base_dir, cols=None):
    return read_train_clicks(spark, base_dir, cols)


def null_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of nulls in every column of the labelled log, to 3 decimals."""
    return profile.null_rate_profile(_train(spark, base_dir))


def cardinality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different values of app, device, os and channel, null counted as a value."""
    return profile.cardinality_profile(_train(spark, base_dir, CATEGORY_COLUMNS))


def value_frequency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per value of each category column."""
    return profile.value_frequency(_train(spark, base_dir, CATEGORY_COLUMNS))


def day_hour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per day of month and hour."""
    return profile.day_hour_counts(_train(spark, base_dir, ["click_time"]))


def day_hour_pivot_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-by-day cross-tab of clicks (the heat map table)."""
    return profile.day_hour_pivot(_train(spark, base_dir, ["click_time"]))


def two_minute_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per two-minute bin over the whole span, empty bins as zero."""
    return profile.resample_counts(_train(spark, base_dir, ["click_time"]), 2)


def hourly_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly instants from the first click, the axis of the time series."""
    return profile.time_spine(_train(spark, base_dir, ["click_time"]), 1)


def entity_totals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and conversions per address."""
    return profile.entity_totals(_train(spark, base_dir, ["ip", "is_attributed"]))


def clicks_per_ip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average clicks per address."""
    return profile.clicks_per_entity(_train(spark, base_dir, ["ip"]))


def time_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with its place in time order."""
    return sort_clicks_by_time(_train(spark, base_dir, ["row_no", "click_time"]))


def top_clicks_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty addresses with most clicks."""
    return topk.top_by_clicks(_train(spark, base_dir, ["ip", "is_attributed"]), 20)


def top_conversions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten addresses with most conversions."""
    return topk.top_by_conversions(_train(spark, base_dir, ["ip", "is_attributed"]), 10)


def bursty_values_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per attribute, the ten values with the largest sum of squared hourly counts."""
    cols = ["ip", "app", "device", "os", "channel", "click_time"]
    return topk.top_by_hourly_count(_train(spark, base_dir, cols))


def conversion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, conversions and rate per value of each attribute and hour."""
    return profile.conversion_by_feature(
        _train(spark, base_dir, CATEGORY_COLUMNS + ["click_time", "is_attributed"]))


def value_shift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each category value in the labelled log versus the log to score."""
    return profile.train_test_value_shift(_train(spark, base_dir, CATEGORY_COLUMNS),
                                          read_test_clicks(spark, base_dir, CATEGORY_COLUMNS))


def ip_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the log to score coming from addresses seen in the labelled log."""
    return profile.ip_overlap(_train(spark, base_dir, ["ip"]), read_test_clicks(spark, base_dir, ["ip"]))


def attribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks whose download time contradicts the label or precedes the click."""
    return profile.attribution_consistency(
        _train(spark, base_dir, ["row_no", "click_time", "attributed_time", "is_attributed"]))


def address_hour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per address, day of month and hour."""
    timed = add_time_parts(_train(spark, base_dir, ["ip", "click_time"]))
    return group_count(timed, ["ip", "day", "hour"], "clicks")


def range_slice(spark: SparkSession, base_dir: str, skip: int = 122_903_890,
                take: int = 62_000_000) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + take`` of the labelled log in file order."""
    return row_range_slice(_train(spark, base_dir), skip, take)


def tail_slice(spark: SparkSession, base_dir: str, skip: int = 139_999_999) -> DataFrame:
    """Rows after the first ``skip`` of the labelled log in file order."""
    return row_tail_slice(_train(spark, base_dir), skip)


def profile_sample(spark: SparkSession, base_dir: str, size: int = 100_000, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of labelled clicks for exploration."""
    return uniform_sample(_train(spark, base_dir), size, seed)


def approx_cardinality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of each attribute in one pass."""
    return sketches.approx_cardinality(_train(spark, base_dir, ["ip"] + CATEGORY_COLUMNS),
                                       ["ip"] + CATEGORY_COLUMNS)


def approx_clicks_per_ip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per address from an estimated distinct count."""
    return sketches.approx_clicks_per_entity(_train(spark, base_dir, ["ip"]))


def heavy_ips_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses holding about 1% of clicks or more, from a bounded summary."""
    return sketches.heavy_hitters(_train(spark, base_dir, ["ip"]), "ip")


def expected_conversions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions of each address beside those its apps would lead one to expect; far too few hint at fake clicks."""
    return profile.expected_conversions(_train(spark, base_dir, ["ip", "app", "is_attributed"]))


def feature_auc_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of each model feature used alone as a score for the label; one row per feature, values or not."""
    checkpoint_dir(spark)
    feats = build_train_features(_train(spark, base_dir))
    long = (feats.select("is_attributed", *[F.col(c).cast("double") for c in FEATURE_COLUMNS])
            .unpivot(["is_attributed"], FEATURE_COLUMNS, "feature", "value"))
    found = roc_auc(long, "is_attributed", "value", ["feature"], materialize=True)
    every = spark.createDataFrame([(c,) for c in FEATURE_COLUMNS], "feature string")
    return every.join(found, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("positives", "negatives")], "auc")


#: Reports of the exploration pass, in the order they are written.
EXPLORATION_REPORTS = {
    "null_rates": lambda s: profile.null_rate_profile(s),
    "cardinalities": lambda s: profile.cardinality_profile(s),
    "value_frequency": lambda s: profile.value_frequency(s),
    "day_hour_pivot": lambda s: profile.day_hour_pivot(s),
    "two_minute_counts": lambda s: profile.resample_counts(s, 2),
    "hourly_ticks": lambda s: profile.time_spine(s, 1),
    "top_by_clicks": lambda s: topk.top_by_clicks(s, 20),
    "top_by_conversions": lambda s: topk.top_by_conversions(s, 10),
    "clicks_per_ip": lambda s: profile.clicks_per_entity(s),
    "bursty_values": lambda s: topk.top_by_hourly_count(s),
}


def exploration_job(spark: SparkSession, base_dir: str, size: int = 100_000, seed: int = 7,
                    out_dir: str | None = None) -> DataFrame:
    """The whole exploration pass over a uniform sample of the labelled log.

    Draws the sample once (checkpointed), writes every report as a table under
    ``out_dir`` and returns ``(report, rows, path)`` for each.
    """
    out_dir = out_dir or scratch_path(spark, "exploration")
    sample = uniform_sample(_train(spark, base_dir), size, seed).checkpoint(eager=True)
    written = []
    for name, build in EXPLORATION_REPORTS.items():
        path = f"{out_dir}/{name}"
        build(sample).write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "report string, rows long, path string")
