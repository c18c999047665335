"""Text quality learned from trusted good documents and unlabelled web text.

Positive-unlabelled learning: the risk on negatives is the risk on unlabelled text minus the part
that its share of positives (the class prior) accounts for.  That estimate is kept from going
below zero, which is what a flexible model would otherwise exploit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.labelled import Adam, hashed_sample, label_votes, sigmoid, texts_of
from clickscope.llm.text import in_fold, split_words, text_chunks, window_hashes
from clickscope.sources.tables import read_table

#: Documents that the model is fitted on at most.
FIT_TRUSTED, FIT_UNLABELLED = 15_000, 30_000
THRESHOLD = 0.3
#: Text bytes whose words a task holds at once.
FEATURE_BYTES = 4 << 20
STEPS, BATCH, RATE, PENALTY = 1500, 2048, 0.02, 1e-4
_SHARES = np.array([0.001, 0.003, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5])
_SIZES = np.array([1, 3, 10, 30, 100, 300, 1000, 3000])
_CLASSES = {"symbols": b"#*$%&<>~^=+@\\_{}[]", "bars": b"|", "shouts": b"!?", "digits": b"0123456789",
            "capitals": bytes(range(65, 91)), "points": b".,;:"}


def quality_features(texts: pa.Array) -> np.ndarray:
    """One row per text: how far shares of kinds of characters and of repeated words reach fixed steps."""
    words = split_words(texts)
    counts = words.counts()
    n = np.maximum(1, counts)
    raw = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    columns = []
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        found = np.diff(np.concatenate([[0], np.cumsum(table[raw], dtype=np.int64)])[ends])
        columns.append((found / np.maximum(1, np.diff(ends)))[:, None] >= _SHARES)
    owner, hashes = words.owners(), words.hashes()[words.codes]
    same = np.zeros(len(owner), bool)
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    columns.append((np.bincount(owner[same], minlength=len(texts)) / n)[:, None] >= _SHARES)
    for size in (1, 3):  # share of words, and of three words in a row, that the text has had before
        windows, at = window_hashes(hashes, words.starts, size)
        codes = np.sort(owner[at] * np.int64(1 << 40) + (windows >> np.uint64(24)).astype(np.int64))
        fresh = np.ones(len(codes), bool)
        fresh[1:] = codes[1:] != codes[:-1]
        distinct = np.bincount(codes[fresh] >> 40, minlength=len(texts))
        columns.append((1 - distinct / np.maximum(1, np.bincount(owner[at], minlength=len(texts))))[:, None] >= _SHARES)
    columns.append(counts[:, None] >= _SIZES)
    return np.hstack([np.ones((len(texts), 1), bool), *columns]).astype(np.float32)


def _sample(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row for chunk in text_chunks(texts, FEATURE_BYTES) for row in quality_features(chunk)], pa.list_(pa.float32()))

    rows = texts_of(docs, ids).select(features("text").alias("x")).collect()  # at most the fixed sample
    return np.array([r.x for r in rows], np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, learnable: Column | bool = True,
                prior: float | None = None) -> np.ndarray:
    """Weights that minimise the non-negative positive-unlabelled risk.

    ``prior`` is the share of good documents in unlabelled text; by default it is estimated as
    the share of label 1 among learnable labels.  Without trusted documents all weights are 0.
    """
    learnable = F.lit(True) if learnable is True else learnable
    votes = label_votes(labels, "quality", learnable)
    if prior is None:
        prior = votes.agg(F.avg("label")).first()[0] or 0.0
    trusted = _sample(docs, hashed_sample(votes.where("label = 1").select("doc_id"), FIT_TRUSTED))
    free = _sample(docs, hashed_sample(docs.where(learnable & F.col("doc_id").isNotNull()).select("doc_id"),
                                       FIT_UNLABELLED).distinct())
    w = np.zeros(len(quality_features(pa.array(["a"]))[0]), np.float32)
    if not len(trusted) or not len(free):
        return w
    rng, adam = np.random.default_rng(5), Adam([w], RATE)
    for _ in range(STEPS):
        good, other = trusted[rng.integers(0, len(trusted), BATCH)], free[rng.integers(0, len(free), BATCH)]
        p, u = sigmoid(good @ w), sigmoid(other @ w)
        # Sigmoid loss: 1 - p as a positive, p as a negative; both have the slope p * (1 - p).
        slope_p, slope_u = good.T @ (p * (1 - p)) / BATCH, other.T @ (u * (1 - u)) / BATCH
        negative_risk = u.mean() - prior * p.mean()
        gradient = -2 * prior * slope_p + slope_u if negative_risk >= 0 else prior * slope_p - slope_u
        adam.step([gradient + PENALTY * w])
    return w


def quality_scorer(weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A column function: the quality of a whole text from 0 to 1 (a null text counts as empty)."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [sigmoid(quality_features(chunk) @ weights).astype(np.float64) for chunk in text_chunks(texts, FEATURE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of learning."""
    docs, held_out = read_table(spark, base_dir, "documents"), in_fold("doc_id", 5, 0)
    score = quality_scorer(fit_quality(docs, read_table(spark, base_dir, "labels"), ~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
