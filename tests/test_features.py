from pyspark.sql import functions as F

from clickscope.operators.counts import add_group_counts, clicks_by_feature, clicks_by_time
from clickscope.plans import features, features_sql
from clicks import EIGHT, NULL_APP, frame
from conftest import same_rows


def by_row(df, col):
    return [r[col] for r in df.orderBy("row_no").collect()]


def test_clicks_by_time_eight(spark):
    out = clicks_by_time(frame(spark, EIGHT))
    assert by_row(out, "clickt_ip") == [3, 3, 3, 1, 3, 3, 3, 1]


def test_clicks_by_feature_eight(spark):
    out = clicks_by_feature(frame(spark, EIGHT))
    assert by_row(out, "clickf_ip") == [3, 3, 1, 3, 1, 2, 2, 1]


def test_null_app_drops_from_feature_count_only(spark):
    df = frame(spark, EIGHT + [NULL_APP])
    assert clicks_by_time(df).count() == 9
    assert clicks_by_feature(df).count() == 8


def test_window_and_aggregate_forms_agree(spark, sf01):
    train = spark.read.parquet(f"{sf01}/train_clicks.parquet")
    a = features.add_click_counts(train, "aggregate").select("row_no", "clickt_ip", "clickf_ip")
    w = features.add_click_counts(train, "window").select("row_no", "clickt_ip", "clickf_ip")
    assert a.exceptAll(w).count() == 0 and w.exceptAll(a).count() == 0


def test_existing_count_column_is_kept(spark):
    df = frame(spark, EIGHT).withColumn("clickf_ip", F.lit(-1))
    out = add_group_counts(df, ["ip"], ["app"], "clickf")
    assert set(by_row(out, "clickf_ip")) == {-1}


def test_train_features_match_sql(spark, sf01, duck):
    same_rows(features.train_features_job(spark, sf01), duck, features_sql.TRAIN_FEATURES_SQL)


def test_test_features_match_sql(spark, sf01, duck):
    same_rows(features.test_features_job(spark, sf01), duck, features_sql.TEST_FEATURES_SQL)


def test_time_parts_and_counts_match_sql(spark, sf01, duck):
    same_rows(features.time_parts_job(spark, sf01), duck, features_sql.TIME_PARTS_SQL)
    same_rows(features.clicks_by_time_job(spark, sf01), duck, features_sql.CLICKS_BY_TIME_SQL)
    same_rows(features.clicks_by_feature_job(spark, sf01), duck, features_sql.CLICKS_BY_FEATURE_SQL)


def test_weights_match_sql(spark, sf01, duck):
    same_rows(features.fixed_weight_job(spark, sf01), duck, features_sql.FIXED_WEIGHT_SQL)
    same_rows(features.balanced_weight_job(spark, sf01), duck, features_sql.BALANCED_WEIGHT_SQL)


def test_balanced_weight_example(spark):
    from clickscope.operators.weights import balanced_class_weight
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(8)], "row_no long, is_attributed int")
    w = {r["is_attributed"]: r["weight"] for r in balanced_class_weight(df).collect()}
    assert w == {1: 3.0, 0: 1.0}


def test_assembled_vector_has_nan_for_missing_ids(spark):
    df = frame(spark, EIGHT).withColumn("device", F.when(F.col("row_no") == 1, None).otherwise(F.col("device")))
    rows = features.assemble_features(features.build_train_features(df)).orderBy("row_no").collect()
    first = rows[0]["features"]
    assert len(first) == 7 and first[1] != first[1]  # NaN
    assert rows[0]["label"] == 0.0


def test_counts_and_gaps_equal_their_sql(spark, duck, sf01):
    same_rows(features.clicks_by_time_of_each_job(spark, sf01), duck, features_sql.CLICKS_BY_TIME_OF_EACH_SQL)
    same_rows(features.click_gaps_job(spark, sf01), duck, features_sql.CLICK_GAPS_SQL)


def test_gaps_across_days(spark):
    from clickscope.operators.gaps import neighbour_gaps
    rows = [(1, 5, "2026-03-30 23:59:50"), (2, 5, "2026-03-30 23:59:50"), (3, 5, "2026-04-02 00:00:00"), (4, 5, None)]
    df = spark.createDataFrame(rows, "n int, k int, t string").selectExpr("n", "k", "cast(t as timestamp_ntz) t")
    got = {r.n: (r.seconds_since_previous, r.seconds_to_next) for r in neighbour_gaps(df, ["k"], "t", "n").collect()}
    assert got == {1: (None, 0), 2: (0, 172_810), 3: (172_810, None)}


def test_second_sixty_is_no_time(spark):
    from clickscope.functions.time import parse_wallclock
    df = spark.createDataFrame([("2026-03-30 08:51:60",), ("2026-03-30 08:51:59",)], "t string")
    assert [r[0] is None for r in df.select(parse_wallclock("t")).collect()] == [True, False]
