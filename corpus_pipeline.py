"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's ``docs``.  Run all of them with ``run(spark, base_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import packing, quality, shingle_join, site_lines, toxicity
from clickscope.session import remove_scratch, write_scratch
from clickscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, doesn't reject."""
    score = toxicity.toxicity_scorer(toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels")))
    return docs.where(score("text") < toxicity.THRESHOLD)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on all labels, accepts."""
    score = quality.quality_scorer(quality.fit_quality(docs, read_table(spark, base_dir, "labels")))
    return docs.where(score("text") >= quality.THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that spread over many sites; ``n_chars`` follows the text."""
    cleaned = site_lines.remove_spread_lines(docs)
    size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; rows without an id stay."""
    copies = (shingle_join.link_documents(docs).where("doc_id <> component_id")
              .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token windows: every document's pieces with their ids, sequence and offset."""
    return packing.pack_documents(spark, docs, packing.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one made."""
    docs, before = read_table(spark, base_dir, "documents"), None
    for name, stage in STAGES:
        path = write_scratch(stage(spark, docs, base_dir), name.replace(" ", "-"))
        if before:
            remove_scratch(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
