from pyspark.sql import functions as F

from clickscope.operators.sketches import approx_cardinality, heavy_hitters


def test_heavy_hitters_guarantees(spark):
    # Invented skewed traffic: key 0 holds a third of rows, keys 1-3 about 1-2%, a long tail after.
    n = 200_000
    df = spark.range(0, n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0))
        .when(F.col("id") % 60 == 1, F.lit(1))
        .when(F.col("id") % 90 == 2, F.lit(2))
        .when(F.col("id") % 105 == 5, F.lit(3))
        .otherwise(F.col("id") % 20011 + 10).cast("long").alias("ip")).repartition(6)
    exact = {r["ip"]: r["count"] for r in df.groupBy("ip").count().collect()}
    got = {r["ip"]: r["est_clicks"] for r in heavy_hitters(df, "ip").collect()}
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
        if ip in got:
            assert c >= 0.009 * n
            assert abs(got[ip] - c) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 12_345).alias("a"), (F.col("id") % 77).alias("b"))
    got = {r["column_name"]: r["approx_distinct"] for r in approx_cardinality(df, ["a", "b"]).collect()}
    assert abs(got["a"] - 12_345) <= 0.05 * 12_345
    assert abs(got["b"] - 77) <= 0.05 * 77
