"""Ingestion jobs for landed click CSV files.

Input is the table of landed lines ``(source_file, line_no, line)``.  Train
files live under ``landing/train/``, files to score under ``landing/test/``.
Valid lines become typed rows; invalid ones go to a quarantine table with the
reason.  Valid, quarantined, blank and header lines together make up every
line.  Outputs are written with overwrite, so a rerun replaces them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.session import scratch_path
from clickscope.sources import landing
from clickscope.sources.tables import read_table

log = logging.getLogger(__name__)

TRAIN_PREFIX = "landing/train/"
TEST_PREFIX = "landing/test/"

#: Typed columns of an ingested labelled file and of a file to score.
TRAIN_FILE_COLUMNS = ["ip", "app", "device", "os", "channel", "click_time", "attributed_time",
                      "is_attributed"]
TEST_FILE_COLUMNS = ["ip", "app", "device", "os", "channel", "click_time", "click_id"]


def _lines(spark, base_dir, prefix=None):
    lines = read_table(spark, base_dir, "click_lines")
    return lines.where(F.col("source_file").startswith(prefix)) if prefix else lines


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its cleaned fields, reason and first bad column."""
    return landing.validate(landing.data_lines(lines))


def ingest_lines(lines: DataFrame, columns: list[str], out_dir: str) -> tuple[str, str]:
    """Validate ``lines``, write the typed rows and the quarantine; return both paths.

    The checked lines are computed once per write; both outputs come from the
    same deterministic expressions, so they partition the input exactly.
    """
    checked = checked_lines(lines)
    typed_path, bad_path = f"{out_dir}/clicks", f"{out_dir}/quarantine"
    landing.typed_clicks(checked, columns).write.mode("overwrite").parquet(typed_path)
    landing.quarantine(checked).write.mode("overwrite").parquet(bad_path)
    return typed_path, bad_path


def ingest_train_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest landed labelled files; returns the written typed log."""
    out_dir = out_dir or scratch_path(spark, "ingest-train")
    typed, _ = ingest_lines(_lines(spark, base_dir, TRAIN_PREFIX), TRAIN_FILE_COLUMNS, out_dir)
    return spark.read.parquet(typed)


def ingest_test_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest landed files to score; returns the written typed log."""
    out_dir = out_dir or scratch_path(spark, "ingest-test")
    typed, _ = ingest_lines(_lines(spark, base_dir, TEST_PREFIX), TEST_FILE_COLUMNS, out_dir)
    return spark.read.parquet(typed).select("source_file", "line_no", *TEST_FILE_COLUMNS[:-1], "click_id")


def bad_line_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invalid landed data line with its reason: the quarantine table."""
    return landing.quarantine(checked_lines(_lines(spark, base_dir)))


def inferred_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inferred type of every column of every landed file."""
    return landing.infer_types(_lines(spark, base_dir))


def click_time_texts(lines: DataFrame) -> DataFrame:
    """Click-time text and parsed time of each data line with the header's field count."""
    parsed = landing.data_lines(lines).where(F.size("fields") == F.size("names"))
    text = landing.field("click_time")
    return parsed.select("source_file", "line_no", text.alias("click_time_text"),
                         landing.parse_wallclock(F.when(text != "", text)).alias("click_time"))


def unparsed_count(times: DataFrame) -> int:
    """How many non-empty click-time texts did not parse."""
    return times.where((F.col("click_time_text") != "") & F.col("click_time").isNull()).count()


def parse_click_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click times of landed train lines, parsed; logs how many texts failed."""
    times = click_time_texts(_lines(spark, base_dir, TRAIN_PREFIX))
    log.info("click_time texts that did not parse: %d", unparsed_count(times))
    return times
