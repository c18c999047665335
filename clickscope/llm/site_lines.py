"""Remove boilerplate: lines that spread over many sites.

One HyperLogLog sketch of sites per line hash merges map-side, so a line that half of all
documents hold costs one small sketch per task.  Only lines whose estimate lies near the limit
are counted exactly.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.tables import read_table

#: A line on at least this many distinct sites is boilerplate.
MIN_SITES = 10
#: Estimates within this share of the limit are checked by an exact count.
MARGIN = 0.25
SKETCH_BITS = 10


def line_hash(line: Column) -> Column:
    """Hash of a line without case and outer blanks; null for a line without other characters."""
    plain = F.lower(F.trim(F.regexp_replace(line, r"[\t\r]", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` distinct sites (null sites don't count)."""
    lines = (docs.where(F.col(site).isNotNull())
             .select(F.col(site).alias("site"),
                     F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line"))
             .where("line is not null"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), SKETCH_BITS))
    spread = lines.groupBy("line").agg(estimate.alias("sites")).where(F.col("sites") >= min_sites * (1 - MARGIN))
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    exact = (lines.join(spread.where(~sure).select("line"), "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(sure).select("line").union(exact.select("line"))


def remove_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and the number taken as ``removed_lines``.

    A document that would have only blank lines left stays whole: it is a copy, which near-duplicate
    removal judges.  Null texts and rows without ``doc_id`` stay as they are; rows that repeat a
    ``doc_id`` lose the same lines; all other columns stay.
    """
    held = (docs.where("doc_id is not null")
            .select(F.col("doc_id").alias("_doc"),
                    F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line"))
            .join(spread_lines(docs, site, min_sites), "line")
            .groupBy("_doc").agg(F.collect_set("line").alias("_spread")))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_spread", line_hash(x)), F.lit(False)))
    joined = docs.join(held, docs["doc_id"] == held["_doc"], "left").withColumn(
        "_left", F.when(F.col("_spread").isNotNull(), left))
    cleaned = F.array_join("_left", "\n")
    cut = F.col("_left").isNotNull() & cleaned.rlike(r"[^ \t\r\n]")
    return joined.select(
        *(F.when(cut, cleaned).otherwise(F.col("text")).alias("text") if c == "text" else docs[c] for c in docs.columns),
        F.when(cut, F.size(lines) - F.size("_left")).otherwise(0).alias("removed_lines"))


def site_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many were removed."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return remove_spread_lines(docs).select("doc_id", "removed_lines", "text")
