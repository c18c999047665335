"""The model's feature table.

For each click: app, device, os, channel and hour as they are, plus

* ``clickt_ip`` -- clicks of its address in the same day of month and hour;
* ``clickf_ip`` -- clicks of its address on the same app over the whole log.

Counts are taken within one log over all its rows (before any holdout split),
so the labelled and the unlabelled log are each counted on their own.  Rows
with a null address or time drop out of the first count, rows with a null app
out of the second.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.time import add_time_parts
from clickscope.operators.counts import clicks_by_feature, clicks_by_time
from clickscope.operators.gaps import neighbour_gaps
from clickscope.schemas import CATEGORY_COLUMNS, FEATURE_COLUMNS


def add_click_counts(clicks: DataFrame, method: str = "aggregate") -> DataFrame:
    """Time parts and both address counts on every surviving click.

    The per-app count is taken over the rows that survive the per-hour count
    (non-null address and time) with a non-null app; both count tables are
    aggregated from the filtered scan and joined back to the rows.
    """
    with_time = add_time_parts(clicks)
    if method == "window":
        timed = clicks_by_time(with_time, ["ip"], ["hour", "day"], method)
        return clicks_by_feature(timed, ["ip"], ["app"], method)
    kept = with_time.dropna(subset=["ip", "day", "hour"])
    by_hour = kept.groupBy("ip", "day", "hour").agg(F.count(F.lit(1)).alias("clickt_ip"))
    kept_app = kept.dropna(subset=["app"])
    by_app = kept_app.groupBy("ip", "app").agg(F.count(F.lit(1)).alias("clickf_ip"))
    return kept_app.join(by_hour, ["ip", "day", "hour"]).join(by_app, ["ip", "app"])


def build_features(clicks: DataFrame, key: str, extra: list[str] | None = None,
                   method: str = "aggregate") -> DataFrame:
    """``key``, the seven features and ``extra`` columns (such as the label)."""
    counted = add_click_counts(clicks, method)
    cols = [key] + CATEGORY_COLUMNS + ["hour", "clickt_ip", "clickf_ip"] + list(extra or [])
    return counted.select(*cols)


def build_train_features(train: DataFrame, method: str = "aggregate") -> DataFrame:
    """Feature rows of the labelled log, keyed by ``row_no``, with the label."""
    return build_features(train, "row_no", ["is_attributed"], method)


def build_test_features(test: DataFrame, method: str = "aggregate") -> DataFrame:
    """Feature rows of the log to score, keyed by ``click_id``."""
    return build_features(test, "click_id", None, method)


def look_up_features(clicks: DataFrame, counts: DataFrame, key: str = "click_id") -> DataFrame:
    """``key`` and the seven features, with click counts from a table of counts kept by a stream.

    ``counts`` has ``feature, ip, day, hour, app, clicks``.  Clicks without a count, as those without address,
    time or app, are left out.
    """
    rows = add_time_parts(clicks)
    for name, keys in (("clickt_ip", ["ip", "day", "hour"]), ("clickf_ip", ["ip", "app"])):
        found = counts.where(F.col("feature") == name).select(*keys, F.col("clicks").alias(name))
        rows = rows.join(found, keys)
    return rows.select(key, *FEATURE_COLUMNS)


def feature_array(features: list[str] = FEATURE_COLUMNS):
    """The features as ``ARRAY<DOUBLE>``; a null value becomes NaN."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in features])


def assemble_features(feature_rows: DataFrame, key: str = "row_no",
                      label: str = "is_attributed") -> DataFrame:
    """``key``, ``label`` as a double and the seven features as one array."""
    return feature_rows.select(key, F.col(label).cast("double").alias("label"),
                               feature_array().alias("features"))


def with_feature_vector(feature_rows: DataFrame, output: str = "features") -> DataFrame:
    """Add the features as an MLlib dense vector, ready for tree learners."""
    return feature_rows.withColumn(output, array_to_vector(feature_array()))


# Jobs over the stored tables: (session, folder of tables) -> DataFrame.

def _train(spark, base_dir, cols=None):
    from clickscope.sources.tables import read_train_clicks
    return read_train_clicks(spark, base_dir, cols)


def time_parts_job(spark, base_dir: str) -> DataFrame:
    """Every labelled click with its day of month and hour."""
    return add_time_parts(_train(spark, base_dir, ["row_no", "click_time"]))


def clicks_by_time_job(spark, base_dir: str) -> DataFrame:
    """Clicks of each click's address in the same day and hour."""
    counted = clicks_by_time(_train(spark, base_dir, ["row_no", "ip", "click_time"]))
    return counted.select("row_no", "clickt_ip")


def clicks_by_time_of_each_job(spark, base_dir: str) -> DataFrame:
    """Clicks of each click's address, and of its app, in the same day and hour."""
    counted = clicks_by_time(_train(spark, base_dir, ["row_no", "ip", "app", "click_time"]), ["ip", "app"])
    return counted.select("row_no", "clickt_ip", "clickt_app")


def click_gaps_job(spark, base_dir: str) -> DataFrame:
    """Seconds between a click and its address's previous and next click on the same app.

    Rapid, regular clicking tells automated traffic from people.
    """
    gaps = neighbour_gaps(_train(spark, base_dir, ["row_no", "ip", "app", "click_time"]), ["ip", "app"],
                          "click_time", "row_no")
    return gaps.select("row_no", "seconds_since_previous", "seconds_to_next")


def clicks_by_feature_job(spark, base_dir: str) -> DataFrame:
    """Clicks sharing each click's address and app."""
    counted = clicks_by_feature(_train(spark, base_dir, ["row_no", "ip", "app"]))
    return counted.select("row_no", "clickf_ip")


def train_features_job(spark, base_dir: str) -> DataFrame:
    """The labelled feature table."""
    return build_train_features(_train(spark, base_dir))


def test_features_job(spark, base_dir: str) -> DataFrame:
    """The feature table of the log to score."""
    from clickscope.sources.tables import read_test_clicks
    return build_test_features(read_test_clicks(spark, base_dir))


def assembled_features_job(spark, base_dir: str) -> DataFrame:
    """Labelled feature rows packed as ``(row_no, label, features)``."""
    return assemble_features(train_features_job(spark, base_dir))


def fixed_weight_job(spark, base_dir: str) -> DataFrame:
    """Training weight 9 for positive clicks, 1 for the rest."""
    from clickscope.operators.weights import fixed_class_weight
    return fixed_class_weight(_train(spark, base_dir, ["row_no", "is_attributed"]))


def balanced_weight_job(spark, base_dir: str) -> DataFrame:
    """Training weights that balance the two classes' totals."""
    from clickscope.operators.weights import balanced_class_weight
    return balanced_class_weight(_train(spark, base_dir, ["row_no", "is_attributed"]))


def _surviving_rows(spark, base_dir: str) -> DataFrame:
    """``row_no`` of the rows that the feature table keeps, without building its counts."""
    needed = ["ip", "click_time", "app"]
    return _train(spark, base_dir, ["row_no", *needed]).dropna(subset=needed).select("row_no")


def holdout_job(spark, base_dir: str, seed: int = 1) -> DataFrame:
    """Each labelled feature row with its held-out flag (a seeded tenth)."""
    from clickscope.operators.sampling import holdout_split
    return holdout_split(_surviving_rows(spark, base_dir), "row_no", seed).select("row_no", "is_holdout")


def folds_job(spark, base_dir: str, seed: int = 42, holdout_seed: int = 1) -> DataFrame:
    """Five seeded folds over the labelled feature rows that are not held out."""
    from clickscope.operators.sampling import assign_folds, holdout_split
    rows = holdout_split(_surviving_rows(spark, base_dir), "row_no", holdout_seed)
    return assign_folds(rows.where(~F.col("is_holdout")), "row_no", seed).select("row_no", "fold")
