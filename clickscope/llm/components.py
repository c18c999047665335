"""Connected components of a link table, by star contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import remove_scratch, write_scratch


def _least(links: DataFrame) -> DataFrame:
    """``u, m``: the smallest of each node and its neighbours."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (columns ``a, b``); the component is its smallest node.

    Each turn moves links towards the smallest neighbour, first from larger nodes and then from
    smaller ones, and stores them, until every node points straight at its component's smallest.
    Minimum per node is an aggregate, so a node with very many links is combined map-side.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before, stored = None, None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.where("v > u").join(_least(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        low = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = _least(low)
        small = (low.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        path = write_scratch(small, "links")
        if stored:
            remove_scratch(spark, stored)
        links, stored = spark.read.parquet(path), path
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
