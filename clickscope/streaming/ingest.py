"""Continuous ingestion of landed CSV files, given as streams of their lines.

The file source remembers which files it has processed in the checkpoint, and
each micro-batch writes its typed rows and quarantined lines into its own
batch folders, replacing them if the batch is replayed; so every file is
ingested exactly once across stops and restarts.  The lines of a landed file may
arrive in several micro-batches and in any order: headers are stored, and lines
wait in a folder of their own until the header of their file has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.plans.landing import TRAIN_FILE_COLUMNS, TRAIN_PREFIX, checked_lines
from clickscope.schemas import CLICK_FIELD_TYPES
from clickscope.sources import landing
from clickscope.streaming.common import line_table_stream, read_batches, run_available, write_batch


def ingest_stream(lines: DataFrame, out_dir: str, columns: list[str] = TRAIN_FILE_COLUMNS,
                  prefix: str = TRAIN_PREFIX) -> DataFrame:
    """Run the ingestion on what has arrived; return the typed table so far."""
    spark = lines.sparkSession
    wanted = lines.where(F.col("source_file").startswith(prefix))

    def sink(batch: DataFrame, batch_id: int) -> None:
        stored = "source_file string, line_no bigint, line string, batch_id bigint"
        stored = T._parse_datatype_string(stored)
        batch = batch.select("source_file", "line_no", "line")
        write_batch(batch.where("line_no = 1"), f"{out_dir}/headers", batch_id)
        headers = (read_batches(spark, f"{out_dir}/headers", stored)
                   .where(F.col("batch_id") <= batch_id).drop("batch_id").dropDuplicates(["source_file"]))
        waiting = read_batches(spark, f"{out_dir}/waiting", stored).where(F.col("batch_id") == batch_id - 1)
        lines = batch.where("line_no > 1").unionByName(waiting.drop("batch_id"))
        write_batch(lines.join(headers, "source_file", "left_anti"), f"{out_dir}/waiting", batch_id)
        ready = lines.join(headers.select("source_file"), "source_file", "left_semi")
        checked = checked_lines(ready.unionByName(headers)).persist()
        write_batch(landing.typed_clicks(checked, columns), f"{out_dir}/clicks", batch_id)
        write_batch(landing.quarantine(checked), f"{out_dir}/quarantine", batch_id)
        checked.unpersist()

    run_available(wanted.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
                          + [T.StructField(c, CLICK_FIELD_TYPES[c]) for c in columns]
                          + [T.StructField("batch_id", T.LongType())])
    return read_batches(spark, f"{out_dir}/clicks", schema).drop("batch_id")


def ingest_stream_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed train files of ``base_dir`` into the typed click log."""
    from clickscope.session import scratch_path
    out_dir = out_dir or scratch_path(spark, "stream-ingest")
    return ingest_stream(line_table_stream(spark, base_dir), out_dir)
