"""Training, scoring and tuning jobs for the two boosted-tree presets.

Features are built per log over all its rows (labelled and unlabelled logs
apart), before any split.  A seeded tenth of the labelled feature rows is held
out; the rest trains.  Fits stop early on holdout AUC and keep their best
round; scores come from the trees up to that round.

Prepared tables are stored in the shared checkpoint folder, so the many
passes of tree fitting re-read a compact table and a lost executor recomputes
from it rather than from the raw logs.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators.blend import blend_scores, weighted_models
from clickscope.operators.sampling import assign_folds, holdout_split
from clickscope.operators.weights import balanced_class_weight, class_counts, fixed_class_weight
from clickscope.plans.boosting import FAST, SLOW, EarlyStopped, Fit, TreePreset, fit_early_stopped
from clickscope.plans.features import build_test_features, build_train_features
from clickscope.plans.trees import LEAF
from clickscope.schemas import FEATURE_COLUMNS
from clickscope.session import remove_scratch, scratch_path, write_scratch
from clickscope.sources.csv_files import read_score_csv, write_single_csv
from clickscope.sources.tables import read_table, read_test_clicks, read_train_clicks

log = logging.getLogger(__name__)

#: Learning rates searched by the tuning job, in order of preference on ties.
TUNING_RATES = [0.3, 0.2, 0.1, 0.05, 0.01, 0.005]

#: Rounds allowed in cross-validation.
CV_MAX_ROUNDS = 999


def split_features(clicks: DataFrame) -> DataFrame:
    """Feature rows of labelled ``clicks`` with the holdout flag, stored once."""
    # The split and the fits read some columns several times; the count joins run once.
    feats = clicks.sparkSession.read.parquet(write_scratch(build_train_features(clicks), "features"))
    return holdout_split(feats, "row_no", seed=1).select("row_no", *FEATURE_COLUMNS, "is_attributed", "is_holdout")


def labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of the labelled log with the holdout flag, stored once."""
    return split_features(read_train_clicks(spark, base_dir))


def test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of the log to score."""
    return build_test_features(read_test_clicks(spark, base_dir)).select("click_id", *FEATURE_COLUMNS)


def weighted(rows: DataFrame, preset: TreePreset) -> DataFrame:
    """``rows`` with the preset's class weights; balanced ones follow the counts of the training part."""
    if preset.class_weighting == "balanced":
        return balanced_class_weight(rows, "is_attributed", counts=class_counts(rows.where(~F.col("is_holdout"))))
    return fixed_class_weight(rows, "is_attributed", preset.positive_weight)


def fit_preset(rows: DataFrame, preset: TreePreset) -> EarlyStopped:
    """Fit ``preset`` on the training part of ``rows``, stopping on the held-out part."""
    folds = weighted(rows, preset).withColumn("fold", F.col("is_holdout").cast("int"))
    fit = fit_early_stopped(folds, [Fit("fit", 1, preset.learning_rate, "fit")], preset)["fit"]
    log.info("preset %s: best round %d, stopped at %d", preset.name, fit.best_round, fit.stop_round)
    return fit


def holdout_scores(rows: DataFrame, fit: EarlyStopped) -> DataFrame:
    """``(row_no, is_attributed, score, best_round)`` for the held-out rows."""
    held = rows.where(F.col("is_holdout"))
    return fit.score(held).select("row_no", "is_attributed", "score",
                                  F.lit(fit.best_round).cast("int").alias("best_round"))


def curve_frame(spark: SparkSession, fit: EarlyStopped) -> DataFrame:
    """The fit's per-round AUC as ``(dataset, round, auc)``; one row per round and set."""
    return spark.createDataFrame([(ds, int(r), a) for ds, r, a in fit.curve],
                                 "dataset string, round int, auc double")


def split_counts(spark: SparkSession, fit: EarlyStopped) -> DataFrame:
    """Splits and share of split gain per feature over the kept trees."""
    splits, gains = np.zeros(len(FEATURE_COLUMNS), np.int64), np.zeros(len(FEATURE_COLUMNS))
    for tree in fit.trees:
        inner = tree.feature != LEAF
        np.add.at(splits, tree.feature[inner], 1)
        np.add.at(gains, tree.feature[inner], tree.gain[inner])
    shares = gains / (gains.sum() or 1.0)
    return spark.createDataFrame([(f, int(n), float(g)) for f, n, g in zip(FEATURE_COLUMNS, splits, shares)],
                                 "feature string, splits long, gain_share double")


def _fit_job(spark, base_dir, preset):
    rows = labelled_rows(spark, base_dir)
    return rows, fit_preset(rows, preset)


def train_fast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quick preset: held-out rows with their scores at the best round."""
    rows, fit = _fit_job(spark, base_dir, FAST)
    return holdout_scores(rows, fit)


def train_slow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slow preset: held-out rows with their scores at the best round."""
    rows, fit = _fit_job(spark, base_dir, SLOW)
    return holdout_scores(rows, fit)


def learning_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and holdout AUC after every round of the quick preset, up to its stop."""
    _, fit = _fit_job(spark, base_dir, FAST)
    return curve_frame(spark, fit)


def feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split counts and gain shares per feature of the slow-preset model."""
    _, fit = _fit_job(spark, base_dir, SLOW)
    return split_counts(spark, fit)


def score_clicks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every click to score from the quick preset at its best round."""
    _, fit = _fit_job(spark, base_dir, FAST)
    return fit.score(test_rows(spark, base_dir), "is_attributed").select("click_id", "is_attributed")


def train_and_write(spark: SparkSession, base_dir: str, preset: TreePreset, out_dir: str,
                    rows: DataFrame | None = None, tests: DataFrame | None = None) -> tuple[EarlyStopped, str]:
    """Fit ``preset``, write its curve and its score file; return the fit and the file."""
    rows = labelled_rows(spark, base_dir) if rows is None else rows
    fit = fit_preset(rows, preset)
    curve_frame(spark, fit).write.mode("overwrite").parquet(f"{out_dir}/curve_{preset.name}")
    tests = test_rows(spark, base_dir) if tests is None else tests
    # Sorting reads its input twice; the trees are followed once.
    scores = write_scratch(fit.score(tests, "is_attributed").select("click_id", "is_attributed"), "scores")
    path = write_single_csv(spark.read.parquet(scores), f"{out_dir}/submit_gbt_{preset.name}.csv", ["click_id"])
    remove_scratch(spark, scores)
    return fit, path


def train_score_fast_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole quick job: features, holdout, fit, curve, sorted score file (read back)."""
    out_dir = out_dir or scratch_path(spark, "train-fast")
    _, path = train_and_write(spark, base_dir, FAST, out_dir)
    return read_score_csv(spark, path)


def train_score_slow_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole slow job: as the quick one, plus the split counts per feature."""
    out_dir = out_dir or scratch_path(spark, "train-slow")
    fit, path = train_and_write(spark, base_dir, SLOW, out_dir)
    split_counts(spark, fit).write.mode("overwrite").parquet(f"{out_dir}/feature_splits")
    return read_score_csv(spark, path)


def score_and_blend_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit both presets, write both score files and blend them by the stored weights."""
    out_dir = out_dir or scratch_path(spark, "score-blend")
    rows = labelled_rows(spark, base_dir)
    tests = test_rows(spark, base_dir).checkpoint(eager=True)
    paths = {}
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = {p.name: pool.submit(train_and_write, spark, base_dir, p, out_dir, rows, tests)
                   for p in (FAST, SLOW)}
        for name, fut in futures.items():
            paths[name] = fut.result()[1]
    scores = read_score_csv(spark, paths["fast"]).withColumn("model", F.lit("gbt_fast")).unionByName(
        read_score_csv(spark, paths["slow"]).withColumn("model", F.lit("gbt_slow")))
    weights = weighted_models(read_table(spark, base_dir, "blend_weights"))
    blended, _ = blend_scores(scores, weights)
    path = write_single_csv(blended, f"{out_dir}/submit_blend.csv", ["click_id"])
    return read_score_csv(spark, path)


def cross_validate(rows: DataFrame, preset: TreePreset, rates: list[float], folds: int = 5, seed: int = 42,
                   max_rounds: int = CV_MAX_ROUNDS, curves: tuple[str, ...] = ("train", "valid")) -> DataFrame:
    """AUC per round of ``preset`` at each of ``rates``, over ``folds`` folds of the training part of ``rows``.

    Folds are built once and the fits of all rates grow side by side; those of one rate stop together,
    on the mean AUC of their left-out folds.  Returns ``learning_rate, fold, dataset, round, auc`` (``curves``
    names the data sets): one row per fit and round, far fewer than clicks.
    """
    parts = weighted(assign_folds(rows.where(~F.col("is_holdout")), "row_no", seed, folds)
                     .withColumn("is_holdout", F.lit(False)), preset).checkpoint(eager=True)
    fits = [Fit(f"{rate}/{fold}", fold, rate, str(rate)) for rate in rates for fold in range(folds)]
    done = fit_early_stopped(parts, fits, preset, max_rounds=max_rounds, curves=curves)
    cells = [(fit.learning_rate, fit.left_out, *cell) for fit in fits for cell in done[fit.name].curve]
    return rows.sparkSession.createDataFrame(
        cells, "learning_rate double, fold int, dataset string, round int, auc double")


def fold_means(curves: DataFrame) -> DataFrame:
    """Mean and spread over folds of the AUC of every rate, round and data set."""
    return curves.groupBy("learning_rate", "round", "dataset").agg(
        F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_std"))


def cross_validate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold AUC per round of the quick preset, stopping on the fold mean."""
    curves = cross_validate(labelled_rows(spark, base_dir), FAST, [FAST.learning_rate])
    return fold_means(curves).select("round", "dataset", "auc_mean", "auc_std")


def choose_rate(means: DataFrame, rates: list[float]) -> DataFrame:
    """``learning_rate, best_round, auc_mean, chosen`` for each of ``rates`` from their fold means.

    A rate's best round is the first with its highest mean; the rate with the highest mean is chosen,
    ties going to the earlier one in ``rates``.
    """
    spark = means.sparkSession
    order = spark.createDataFrame([(float(rate), i) for i, rate in enumerate(rates)], "learning_rate double, place int")
    first = F.struct(F.col("auc_mean"), -F.col("round"))
    best = (means.where((F.col("dataset") == "valid") & F.col("auc_mean").isNotNull()).groupBy("learning_rate")
            .agg(F.max_by("round", first).alias("best_round"), F.max("auc_mean").alias("auc_mean")))
    ranked = Window.orderBy(F.desc_nulls_last("auc_mean"), "place")  # one row per rate
    return (order.join(best, "learning_rate", "left").withColumn("chosen", F.row_number().over(ranked) == 1)
            .select("learning_rate", "best_round", "auc_mean", "chosen"))


def tune_learning_rate_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           rates: list[float] = TUNING_RATES) -> DataFrame:
    """Cross-validate the quick preset at each rate and choose the one with the highest AUC.

    The curve of every rate is written to ``<out_dir>/curves``.
    """
    curves = f"{out_dir or scratch_path(spark, 'tuning')}/curves"
    fold_means(cross_validate(labelled_rows(spark, base_dir), FAST, rates, curves=("valid",))).write.parquet(curves)
    chosen = choose_rate(spark.read.parquet(curves), rates)
    for row in chosen.where("chosen").collect():
        log.info("chosen learning rate %s with AUC %s", row.learning_rate, row.auc_mean)
    return chosen
