"""Analyses of the per-round training log: early stopping, learning-rate choice
and fold summaries.

Exactly repeated log rows (resent batches) count once.  The watched series of
a fit is its validation AUC per round; for cross-validation runs it is the mean
over folds of the non-null validation AUC.  Patience is 20 rounds for the
``fast`` preset and 30 for ``slow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators.stopping import early_stopping
from clickscope.sources.tables import read_table

#: Rounds without a strict gain before a fit stops, per preset.
PATIENCE = {"fast": 20, "slow": 30}


def _log(spark, base_dir):
    return read_table(spark, base_dir, "round_metrics").dropDuplicates()


def patience_of(preset_col: str = "preset"):
    """Patience per row, looked up from the preset name."""
    expr = None
    for name, p in PATIENCE.items():
        expr = (F.when(F.col(preset_col) == name, p) if expr is None
                else expr.when(F.col(preset_col) == name, p))
    return expr.otherwise(PATIENCE["fast"])


def watched_series(log: DataFrame) -> DataFrame:
    """``(run_id, learning_rate, preset, round, value)``: the validation series of each fit.

    Logged values have six decimals.  Averaging them as whole millionths keeps equal means equal,
    so a tie never looks like a gain.
    """
    valid = log.where(F.col("dataset") == "valid").withColumn("auc", F.round(F.col("auc") * 1_000_000))
    per_fold = valid.groupBy("run_id", "learning_rate", "preset", "round", "fold").agg(
        F.avg("auc").alias("auc"))
    return per_fold.groupBy("run_id", "learning_rate", "preset", "round").agg((F.avg("auc") / 1_000_000).alias("value"))


def fold_summary(log: DataFrame) -> DataFrame:
    """Mean and population spread of AUC over folds per run, rate, round and data set."""
    cv = log.where(F.col("fold").isNotNull())
    per_fold = cv.groupBy("run_id", "learning_rate", "round", "dataset", "fold").agg(
        F.avg("auc").alias("auc"))
    summary = per_fold.groupBy("run_id", "learning_rate", "round", "dataset").agg(
        F.count("auc").cast("int").alias("folds"), F.avg("auc").alias("auc_mean"),
        F.stddev_pop("auc").alias("auc_std"))
    return summary


def stopping_points(log: DataFrame) -> DataFrame:
    """Per fit: best round, its AUC and the round where early stopping ends it."""
    series = watched_series(log)
    keys = ["run_id", "learning_rate", "preset"]
    stops = early_stopping(series, keys, patience_of("preset"), "round", "value")
    return stops.select("run_id", "learning_rate", "preset", "best_round",
                        F.col("best_value").alias("best_auc"), "stop_round")


def rate_choice(log: DataFrame) -> DataFrame:
    """Per cross-validation run and rate: best round and AUC; the highest AUC is chosen.

    Ties go to the larger rate, the earlier one in the searched order
    0.3, 0.2, 0.1, 0.05, 0.01, 0.005.
    """
    cv = log.where(F.col("fold").isNotNull())
    series = watched_series(cv)
    stops = early_stopping(series, ["run_id", "learning_rate"], 20, "round", "value")
    pick = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("best_value"), F.desc("learning_rate"))
    return stops.select("run_id", "learning_rate", "best_round", F.col("best_value").alias("best_auc"),
                        (F.row_number().over(pick) == 1).alias("chosen"))


def early_stopping_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each logged fit stops early and which round it keeps."""
    return stopping_points(_log(spark, base_dir))


def learning_rate_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged rate's peak fold-mean AUC and the chosen rate per run."""
    return rate_choice(_log(spark, base_dir))


def cv_curve_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold mean and spread of AUC per round for every logged cross-validation run."""
    return fold_summary(_log(spark, base_dir))
