"""Shuffle rows into shards by a keyed permutation of their row numbers.

Rows are numbered in the order of a key.  A Feistel network permutes the numbers; results that fall outside
the table are permuted again until they fall inside (cycle walking).  So the shuffle takes no random
draws and no sort: shard and slot of a row follow from its number, and the number from shard and slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text import mix
from clickscope.operators.ordinal import with_ordinal
from clickscope.sources.tables import read_table

SHARDS = 40
ROUNDS = 6


class Permutation:
    """A seeded permutation of the numbers from 0 up to ``size``, with its inverse."""

    def __init__(self, size: int, seed: int = 1):
        self.size, self.half = size, max(1, ((size - 1).bit_length() + 1) // 2)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * ROUNDS))

    def _once(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        left, right = values >> half, values & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        return right << half | left  # swapped, so that the same steps with the keys reversed lead back

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        out = self._once(values.astype(np.uint64), keys)
        while len(outside := np.flatnonzero(out >= self.size)):
            out[outside] = self._once(out[outside], keys)
        return out.astype(np.int64)

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        """The shuffled position of each row number."""
        return self._walk(numbers, self.keys)

    def back(self, positions: np.ndarray) -> np.ndarray:
        """The row number at each shuffled position."""
        return self._walk(positions, self.keys[::-1])


def shard_rows(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, seed: int = 1,
               ties: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 and so on in each shard).

    Shards differ by one row at most.  Rows are numbered from 0 by the numeric ``key`` (nulls last), then by
    ``ties``; rows equal in all of these take neighbouring numbers in any order.  Columns of ``rows`` that have
    the new names are replaced.  ``rows`` is read three times, twice for the key alone.
    """
    new = ("row_number", "shard", "slot")
    rows = rows.drop(*(c for c in rows.columns if c.lower() in new))
    order = [F.col(c).asc_nulls_last() for c in (key, *ties)]
    numbered = with_ordinal(rows, order, F.col(key), "row_number").withColumn("row_number", F.col("row_number") - 1)
    permutation = Permutation(max(1, rows.count()), seed)

    @F.arrow_udf("long")
    def shuffled(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(numbers.to_numpy(zero_copy_only=False)))

    return (numbered.withColumn("_position", shuffled("row_number"))
            .withColumns({"shard": (F.col("_position") % shards).cast("int"),
                          "slot": F.floor(F.col("_position") / shards).cast("long")}).drop("_position"))


def sharding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(docs, ties=("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
