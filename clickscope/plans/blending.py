"""Blending jobs: check score files, line them up by click id and blend them.

Scores are matched by ``click_id`` only.  Ids that a weighted model lacks or
repeats are left out of the blend and written to a rejection table with the
reason, instead of being paired by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.blend import align_scores, blend_ranks, blend_scores, score_id_audit, weighted_models
from clickscope.session import checkpoint_dir, scratch_path
from clickscope.sources.csv_files import read_score_csv, write_single_csv
from clickscope.sources.tables import read_table


def _inputs(spark, base_dir):
    scores = read_table(spark, base_dir, "model_scores").select("model", "click_id", "is_attributed")
    weights = weighted_models(read_table(spark, base_dir, "blend_weights"))
    return scores, weights


def align_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click id, each weighted model's row count and (single) score."""
    scores, weights = _inputs(spark, base_dir)
    return align_scores(scores, [m for m, _ in weights])


def audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids each weighted model lacks, repeats or scores as null."""
    scores, weights = _inputs(spark, base_dir)
    return score_id_audit(scores, [m for m, _ in weights])


def blend_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blend the weighted models' scores and write the sorted blended CSV.

    Writes ``<out_dir>/submit_blend.csv`` (one file, sorted by click id) and
    ``<out_dir>/rejected_ids`` (ids left out, with the reason); returns the
    written file read back.
    """
    out_dir = out_dir or scratch_path(spark, "blend")
    scores, weights = _inputs(spark, base_dir)
    blended, rejected = blend_scores(scores, weights)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected_ids")
    path = write_single_csv(blended, f"{out_dir}/submit_blend.csv", ["click_id"])
    return read_score_csv(spark, path)


def blend_ranks_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blend the weighted models by averaged ranks instead of probabilities.

    Writes ``<out_dir>/submit_rank_blend.csv`` (one file, sorted by click id) and returns it read back.
    """
    checkpoint_dir(spark)
    out_dir = out_dir or scratch_path(spark, "rank-blend")
    path = write_single_csv(blend_ranks(*_inputs(spark, base_dir)), f"{out_dir}/submit_rank_blend.csv", ["click_id"])
    return read_score_csv(spark, path)


def write_scores_job(spark: SparkSession, base_dir: str, model: str = "gbt_fast",
                     out_dir: str | None = None) -> DataFrame:
    """Write one model's scores as a single CSV sorted by click id; read it back."""
    out_dir = out_dir or scratch_path(spark, "scores")
    scores = (read_table(spark, base_dir, "model_scores")
              .where(F.col("model") == F.lit(model)).select("click_id", "is_attributed"))
    path = write_single_csv(scores, f"{out_dir}/submit_{model}.csv", ["click_id"])
    return read_score_csv(spark, path)
