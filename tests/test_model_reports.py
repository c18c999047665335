import random

import pytest
from pyspark.sql import functions as F

from clickscope.operators.profile import expected_conversions
from clickscope.plans.profiling import expected_conversions_report, feature_auc_report
from clickscope.plans.profiling_sql import EXPECTED_CONVERSIONS_SQL
from clickscope.schemas import FEATURE_COLUMNS, TRAIN_SCHEMA
from conftest import same_rows


def pair_share(rows):
    """The share of (positive, negative) pairs ranked rightly, ties counting half."""
    up, down = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((a > b) + (a == b) / 2 for a in up for b in down) / len(up) / len(down)


def test_expected_conversions_follow_app_rates(spark, sf01, duck):
    clicks = [(1, 1, 0), (1, 1, 0), (1, 2, 0), (2, 1, 1), (2, 1, 1), (2, 2, 0), (3, 2, 0), (None, 1, 1), (4, None, 1)]
    got = expected_conversions(spark.createDataFrame(clicks, "ip long, app int, is_attributed int"))
    assert {r.ip: tuple(r)[1:] for r in got.collect()} == {1: (3, 0, 1.0), 2: (3, 2, 1.0), 3: (1, 0, 0.0)}
    same_rows(expected_conversions_report(spark, sf01), duck, EXPECTED_CONVERSIONS_SQL)


def test_every_feature_has_an_auc_row(spark, tmp_path):
    # One invented click without device, and a table without clicks.
    clicks = spark.range(1).selectExpr("id as row_no", "1L as ip", "2 as app", "3 as os", "4 as channel",
                                       "timestamp_ntz'2026-03-30 08:00:00' as click_time", "1 as is_attributed")
    for name, n in (("one", 1), ("none", 0)):
        full = clicks.limit(n).select([F.col(f.name) if f.name in clicks.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in TRAIN_SCHEMA])
        full.write.parquet(f"{tmp_path}/{name}/train_clicks.parquet")
        got = {r.feature: tuple(r)[1:] for r in feature_auc_report(spark, f"{tmp_path}/{name}").collect()}
        assert got == {f: (int(n and f != "device"), 0, None) for f in FEATURE_COLUMNS}
