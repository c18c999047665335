import random

import pytest
from clickscope.operators.stopping import early_stopping
from clickscope.plans import round_logs, round_logs_sql
from conftest import same_rows


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_early_stopping_operator_examples(spark):
    rows = [(p, r, v) for p in (2, 3) for r, v in enumerate([0.70, 0.80, 0.80, 0.79, 0.90], start=1)]
    df = spark.createDataFrame(rows, "p int, round int, value double")
    out = {}
    for p in (2, 3):
        res = early_stopping(df.where(f"p = {p}"), ["p"], p).collect()[0]
        out[p] = (res["best_round"], res["stop_round"])
    assert out == {2: (2, 4), 3: (5, 5)}


def test_rate_choice_takes_highest(spark):
    rows = []
    for rate, peak in [(0.3, 0.91), (0.1, 0.95), (0.01, 0.90)]:
        for fold in range(2):
            rows.append((1, "fast", rate, fold, 1, "valid", peak, None))
    df = spark.createDataFrame(rows, "run_id long, preset string, learning_rate double, fold int, round int, "
                                     "dataset string, auc double, logged_at timestamp_ntz")
    chosen = [r["learning_rate"] for r in round_logs.rate_choice(df).where("chosen").collect()]
    assert chosen == [0.1]


@pytest.mark.parametrize("job,sql", [
    (round_logs.early_stopping_job, round_logs_sql.EARLY_STOPPING_SQL),
    (round_logs.learning_rate_search_job, round_logs_sql.LEARNING_RATE_SEARCH_SQL),
    (round_logs.cv_curve_summary_job, round_logs_sql.CV_CURVE_SUMMARY_SQL),
])
def test_round_logs_match_sql(spark, sf01, duck, job, sql):
    same_rows(job(spark, sf01), duck, sql)


def test_equal_fold_means_are_a_tie(spark):
    # 0.1 + 0.2 and 0.3 + 0 differ as floating-point sums.
    rows = [(1, "fast", 0.3, f, r, "valid", v) for r, vs in enumerate([(0.3, 0.0, 0.6), (0.1, 0.2, 0.6)], 1)
            for f, v in enumerate(vs)]
    log = spark.createDataFrame(rows, "run_id long, preset string, learning_rate double, fold int, round int, "
                                      "dataset string, auc double")
    assert [r.best_round for r in round_logs.stopping_points(log).collect()] == [1]
