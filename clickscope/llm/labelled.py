"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_votes(labels: DataFrame, column: str, learnable: Column) -> DataFrame:
    """One row ``doc_id, label`` per learnable document; of repeated labels most decide, ties count as 1."""
    return (labels.where(learnable & F.col("doc_id").isNotNull() & F.col(column).isNotNull())
            .groupBy("doc_id").agg((F.avg(F.col(column).cast("double")) >= 0.5).cast("int").alias("label")))


def hashed_sample(ids: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of ``ids``: those with the smallest hash of ``doc_id``, the same on every run."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of the documents in ``ids``, a sample small enough to broadcast because its size is fixed."""
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


class Adam:
    """Adam steps over a list of numpy parameters, changed in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.means = [np.zeros_like(p) for p in parameters]
        self.squares = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for p, m, s, g in zip(self.parameters, self.means, self.squares, gradients):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.999 ** self.steps)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
