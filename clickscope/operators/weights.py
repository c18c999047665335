"""Class weights for training on rare positive labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_class_weight(df: DataFrame, label: str = "is_attributed", positive_weight: float = 9.0,
                       weight: str = "weight") -> DataFrame:
    """Positives weigh ``positive_weight``, negatives 1."""
    return df.withColumn(weight, F.when(F.col(label) == 1, F.lit(float(positive_weight)))
                         .otherwise(F.lit(1.0)))


def class_counts(df: DataFrame, label: str = "is_attributed") -> tuple[int, int]:
    """``(positives, negatives)``; one small aggregate."""
    row = df.agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("p"),
                 F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("n")).collect()[0]
    return int(row["p"] or 0), int(row["n"] or 0)


def balanced_class_weight(df: DataFrame, label: str = "is_attributed", weight: str = "weight",
                          counts: tuple[int, int] | None = None) -> DataFrame:
    """The rarer class weighs (commoner count) / (rarer count), the other 1.

    Equal classes, or a missing class, give every row weight 1.
    """
    p, n = counts if counts is not None else class_counts(df, label)
    pos_w = neg_w = 1.0
    if p > 0 and n > 0 and p != n:
        if p < n:
            pos_w = n / p
        else:
            neg_w = p / n
    return df.withColumn(weight, F.when(F.col(label) == 1, F.lit(pos_w)).otherwise(F.lit(neg_w)))
