import dataclasses
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickscope.plans.training import (TUNING_RATES, choose_rate,
                                        tune_learning_rate_job)


def planted(spark, n=4000, seed=3):
    # Invented feature rows whose label depends on app and channel, with noise.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        app, channel = rng.randint(0, 30), rng.randint(0, 500)
        p = 0.6 if (app < 3 or channel >= 450) else 0.02
        rows.append((i, app, rng.randint(0, 3), rng.randint(0, 50), channel, rng.randint(0, 23),
                     rng.randint(1, 9), rng.randint(1, 40), int(rng.random() < p)))
    df = spark.createDataFrame(rows, "row_no long, app int, device int, os int, channel int, hour int, "
                                     "clickt_ip long, clickf_ip long, is_attributed int")
    return df.withColumn("is_holdout", F.col("row_no") % 10 == 0)


def folds_of(df):
    return df.withColumn("weight", F.lit(1.0)).withColumn("fold", F.col("is_holdout").cast("int"))


def test_rate_with_highest_mean_is_chosen(spark):
    means = spark.createDataFrame(
        [(0.3, 1, "valid", 0.7), (0.3, 2, "valid", 0.8), (0.3, 3, "valid", 0.8), (0.3, 4, "train", 0.99),
         (0.1, 1, "valid", 0.8), (0.05, 1, "valid", None)],
        "learning_rate double, round int, dataset string, auc_mean double")
    rows = {r.learning_rate: tuple(r)[1:] for r in choose_rate(means, [0.3, 0.1, 0.05]).collect()}
    assert rows == {0.3: (2, 0.8, True), 0.1: (1, 0.8, False), 0.05: (None, None, False)}


def test_tuning_reports_every_rate_and_chooses_one(spark, sf01, tmp_path):
    rows = tune_learning_rate_job(spark, sf01, str(tmp_path)).collect()
    assert sorted(r.learning_rate for r in rows) == sorted(TUNING_RATES)
    chosen, = [r for r in rows if r.chosen]
    assert chosen.auc_mean == max(r.auc_mean for r in rows) > 0.7
    curves = spark.read.parquet(f"{tmp_path}/curves")
    for r in rows:
        assert curves.where((F.col("learning_rate") == r.learning_rate) & (F.col("round") == r.best_round + 20)).count()
