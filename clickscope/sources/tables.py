"""Reading the click tables by name, with declared types and named columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.schemas import TEST_COLUMNS, TRAIN_COLUMNS, CLICK_FIELD_TYPES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _typed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` by name and cast each to its declared type.

    Binding by name (never by position) keeps a reordered file from feeding the
    wrong column into the label.
    """
    out = []
    for name in columns:
        dtype = CLICK_FIELD_TYPES.get(name)
        col = F.col(name)
        out.append(col.cast(dtype).alias(name) if dtype is not None else col)
    return df.select(*out)


def read_train_clicks(spark: SparkSession, base_dir: str,
                      columns: list[str] | None = None) -> DataFrame:
    """The labelled click log with declared types (all columns by default)."""
    return _typed(read_table(spark, base_dir, "train_clicks"), columns or TRAIN_COLUMNS)


def read_test_clicks(spark: SparkSession, base_dir: str,
                     columns: list[str] | None = None) -> DataFrame:
    """The log of clicks to score, keyed by ``click_id``."""
    return _typed(read_table(spark, base_dir, "test_clicks"), columns or TEST_COLUMNS)
