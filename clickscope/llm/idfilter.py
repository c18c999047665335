"""A bitmap of ids, to drop most rows that a join would drop before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.text import mix

#: Bits of the map (8 MB), however many ids there are, and bytes of the blocks in which it is put together.
BITS, BLOCK = 1 << 26, 1 << 16


def _places(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(BITS)).astype(np.int64)


def maybe_among(ids: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """A function for use inside tasks that is true for every id in the first column of ``ids``, and for few others.

    With very many ids it is true more often, so it may save less but never loses a row.  Null ids: false.
    A task that works on rows in Python anyway calls it there, so no second Python process has to run for it.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(BITS, bool)
        for batch in batches:
            marks[_places(batch.column(0).to_numpy(zero_copy_only=False))] = True
        blocks = np.packbits(marks).reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())],
                                         ["block", "marks"])

    def combine(parts: pa.Table) -> pa.Table:
        rows = np.stack([np.frombuffer(m, np.uint8) for m in parts.column("marks").to_pylist()])
        return pa.table({"block": parts.column("block").slice(0, 1),
                         "marks": pa.array([np.bitwise_or.reduce(rows).tobytes()], pa.binary())})

    known = ids.select(F.col(ids.columns[0]).cast("long")).where(F.col(ids.columns[0]).isNotNull())
    marks = np.zeros((BITS // 8 // BLOCK, BLOCK), np.uint8)
    for row in known.mapInArrow(mark, "block long, marks binary").groupBy("block").applyInArrow(
            combine, "block long, marks binary").collect():
        marks[row.block] = np.frombuffer(row.marks, np.uint8)
    sent = ids.sparkSession.sparkContext.broadcast(marks.reshape(-1))

    def among(values: pa.Array) -> np.ndarray:
        at = _places(values.fill_null(0).to_numpy(zero_copy_only=False))
        return (sent.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool) & values.is_valid().to_numpy(zero_copy_only=False)

    return among
