"""Word tables of Arrow text batches, shared by the operators of this package.

Words are runs of characters other than ASCII white space.  A batch is split once,
each distinct word is hashed once, and everything else works on numpy arrays.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text bytes handled at once inside a task; a longer single text forms its own chunk.
CHUNK_BYTES = 8 << 20


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose ``crc32(key as text) mod folds`` is ``fold`` (null keys: false)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def release_memory() -> None:
    """Give freed memory back to the system; Python workers live on and would keep it for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` (nulls become empty) of about ``limit`` bytes each."""
    release_memory()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(at, stop - at)
        at = stop
    release_memory()


@dataclass
class Words:
    """Words of a batch: ``codes`` index ``dictionary``; document i owns ``starts[i]:starts[i+1]``."""

    codes: np.ndarray
    starts: np.ndarray
    dictionary: pa.Array

    def hashes(self) -> np.ndarray:
        """A stable 64-bit hash of each word of the dictionary."""
        return text_hashes(self.dictionary)

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def owners(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts())


def text_hashes(strings: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each string, the same in every process."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def list_parts(lists: pa.Array, keep: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """Flat values and document offsets of a list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of non-null ``texts``; ``lower`` turns A-Z into a-z and leaves other letters alone."""
    if lower:
        texts = pc.ascii_lower(texts)
    flat, starts = list_parts(pc.ascii_split_whitespace(texts))
    encoded = flat.dictionary_encode()
    codes, words = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
    blank = pc.index(words, pa.scalar("", words.type)).as_py()
    if blank >= 0:  # leading and trailing white space leaves empty strings
        keep = codes != blank
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return Words(codes, starts, words)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within documents, and the position each begins at."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    ends = np.repeat(starts[1:], np.diff(starts))[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(total[at]), at
