from datetime import datetime

import pytest

from clickscope.operators import profile, topk
from clickscope.plans import profiling, profiling_sql
from clicks import EIGHT, NULL_APP, frame
from conftest import same_rows


def test_null_rates_eight(spark):
    out = {r["column_name"]: r["null_rate"] for r in profile.null_rate_profile(frame(spark, EIGHT)).collect()}
    assert out["attributed_time"] == 0.75
    assert all(v == 0.0 for k, v in out.items() if k != "attributed_time")


def test_null_rate_rounds_half_even(spark):
    rows = [(i, None if i == 0 else 1) for i in range(16)]
    df = spark.createDataFrame(rows, "row_no long, ip long")
    out = {r["column_name"]: r["null_rate"] for r in profile.null_rate_profile(df).collect()}
    assert out["ip"] == 0.062


def test_cardinality_counts_null_once(spark):
    base = {r[0]: r[1] for r in profile.cardinality_profile(frame(spark, EIGHT)).collect()}
    assert base == {"app": 3, "device": 2, "os": 2, "channel": 2}
    with_null = {r[0]: r[1] for r in profile.cardinality_profile(frame(spark, EIGHT + [NULL_APP])).collect()}
    assert with_null["app"] == 4


def test_value_frequency_app(spark):
    out = profile.value_frequency(frame(spark, EIGHT + [NULL_APP])).where("feature = 'app'")
    assert sorted((r["id"], r["n_clicking"]) for r in out.collect()) == [(3, 4), (9, 3), (65535, 1)]


def test_day_hour_pivot(spark):
    out = profile.day_hour_pivot(frame(spark, EIGHT))
    assert out.columns == ["hour", "day_6", "day_7"]
    assert sorted(tuple(r) for r in out.collect()) == [(0, 0, 5), (23, 3, 0)]


def test_resample_fills_gaps(spark):
    out = profile.resample_counts(frame(spark, EIGHT), 2).orderBy("bin_start").collect()
    got = [(r["bin_start"].strftime("%H:%M"), r["clicks"]) for r in out]
    assert got == [("23:58", 3), ("00:00", 2), ("00:02", 1), ("00:04", 0), ("00:06", 2)]


def test_time_spine_single_tick(spark):
    out = profile.time_spine(frame(spark, EIGHT)).collect()
    assert [r["tick"] for r in out] == [datetime(2021, 3, 6, 23, 58, 10)]


def test_tops_and_totals(spark):
    df = frame(spark, EIGHT)
    clicks = [(r["ip"], r["clicks"], r["conversions"]) for r in topk.top_by_clicks(df).orderBy("place").collect()]
    assert clicks == [(10, 4, 1), (20, 3, 1), (4294967295, 1, 0)]
    conv = [r["ip"] for r in topk.top_by_conversions(df).orderBy("place").collect()]
    assert conv == [10, 20, 4294967295]
    per = profile.clicks_per_entity(df).collect()[0]
    assert per["clicks_per_ip"] == pytest.approx(8 / 3)


def test_bursty_values(spark):
    out = topk.top_by_hourly_count(frame(spark, EIGHT), ["ip"]).orderBy("place").collect()
    assert [(r["value"], r["burst"], r["clicks"]) for r in out] == [(10, 10, 4), (20, 9, 3), (4294967295, 1, 1)]


@pytest.mark.parametrize("job,sql", [
    (profiling.null_rate_report, profiling_sql.NULL_RATE_SQL),
    (profiling.cardinality_report, profiling_sql.CARDINALITY_SQL),
    (profiling.value_frequency_report, profiling_sql.VALUE_FREQUENCY_SQL),
    (profiling.day_hour_report, profiling_sql.DAY_HOUR_SQL),
    (profiling.day_hour_pivot_report, profiling_sql.DAY_HOUR_PIVOT_SQL),
    (profiling.two_minute_report, profiling_sql.TWO_MINUTE_SQL),
    (profiling.hourly_ticks, profiling_sql.TIME_SPINE_SQL),
    (profiling.entity_totals_report, profiling_sql.ENTITY_TOTALS_SQL),
    (profiling.clicks_per_ip_report, profiling_sql.CLICKS_PER_ENTITY_SQL),
    (profiling.time_order_report, profiling_sql.TIME_ORDER_SQL),
    (profiling.top_clicks_report, profiling_sql.TOP_CLICKS_SQL),
    (profiling.top_conversions_report, profiling_sql.TOP_CONVERSIONS_SQL),
    (profiling.bursty_values_report, profiling_sql.BURSTY_VALUES_SQL),
    (profiling.conversion_report, profiling_sql.CONVERSION_SQL),
    (profiling.value_shift_report, profiling_sql.VALUE_SHIFT_SQL),
    (profiling.ip_overlap_report, profiling_sql.IP_OVERLAP_SQL),
    (profiling.attribution_report, profiling_sql.ATTRIBUTION_SQL),
    (profiling.address_hour_counts, profiling_sql.GROUP_COUNT_SQL),
])
def test_reports_match_sql(spark, sf01, duck, job, sql):
    same_rows(job(spark, sf01), duck, sql)
