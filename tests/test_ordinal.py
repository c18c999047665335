import math

from pyspark.sql import functions as F

from clickscope.operators.ordinal import value_at_rank, with_ordinal
from clickscope.operators.sampling import assign_folds, holdout_split, uniform_sample
from clickscope.operators.slices import row_range_slice, row_tail_slice
from clickscope.plans import profiling, profiling_sql
from clicks import EIGHT, frame
from conftest import same_rows


def test_range_slice_skip_two_take_three(spark):
    out = row_range_slice(frame(spark, EIGHT), 2, 3)
    assert sorted(r["row_no"] for r in out.collect()) == [3, 4, 5]
    assert row_range_slice(frame(spark, EIGHT), 8, 3).count() == 0
    assert sorted(r["row_no"] for r in row_tail_slice(frame(spark, EIGHT), 6).collect()) == [7, 8]


def test_slices_ignore_gaps_and_partitioning(spark, sf01, duck):
    train = spark.read.parquet(f"{sf01}/train_clicks.parquet").repartition(7)
    n = train.count()
    out = row_range_slice(train, n // 3, n // 4)
    same_rows(out, duck, profiling_sql.RANGE_SLICE_SQL.format(skip=n // 3, take=n // 4))
    same_rows(row_tail_slice(train, n - 17), duck, profiling_sql.TAIL_SLICE_SQL.format(skip=n - 17))


def test_ordinal_is_dense_with_many_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k")).repartition(5)
    ranked = with_ordinal(df, [F.col("k")], F.col("k"), "pos", buckets=37)
    rows = ranked.orderBy("k").collect()
    assert [r["pos"] for r in rows] == list(range(1, 5001))


def test_holdout_is_exact_and_stable(spark):
    df = spark.range(0, 1234).withColumnRenamed("id", "row_no")
    a = holdout_split(df, "row_no", 1)
    b = holdout_split(df.repartition(3), "row_no", 1)
    held = {r["row_no"] for r in a.where("is_holdout").collect()}
    assert len(held) == math.ceil(0.1 * 1234)
    assert held == {r["row_no"] for r in b.where("is_holdout").collect()}


def test_folds_balanced(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "row_no")
    sizes = [r["count"] for r in assign_folds(df, "row_no", 42).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003


def test_uniform_sample_exact_size(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "row_no")
    s1 = {r["row_no"] for r in uniform_sample(df, 250, 7).collect()}
    s2 = {r["row_no"] for r in uniform_sample(df.repartition(4), 250, 7).collect()}
    assert len(s1) == 250 and s1 == s2
    assert uniform_sample(df, 5000, 7).count() == 3000


def test_time_order_matches_sql(spark, sf01, duck):
    same_rows(profiling.time_order_report(spark, sf01), duck, profiling_sql.TIME_ORDER_SQL)


def test_value_at_rank_over_the_whole_range_of_numbers(spark):
    values = sorted([-2**63, -5, -1, 0, 3, 3, 3, 70_000, 2**40, 2**63 - 1])
    df = spark.createDataFrame([(v,) for v in values[::-1]] + [(None,)], "v long")
    assert [value_at_rank(df, "v", r) for r in range(1, 11)] == values
    assert value_at_rank(df, "v", 11) is None
    assert value_at_rank(df.limit(0), "v", 1) is None
