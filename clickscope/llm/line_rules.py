"""Quality rules on lines that many documents of a host repeat.

Lines are normalised and hashed, and the distinct documents that hold each are counted per host.
Lines above the limit are removed from all but the first document that holds them; a document of
which too little is left is rejected, as are documents that are too short or repeat themselves.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clickscope.llm.text import list_parts, mix, split_words, text_chunks, text_hashes, window_hashes
from clickscope.session import write_scratch
from clickscope.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: A line is boilerplate of a host when more distinct documents than this hold it.
MAX_DOCUMENTS = 20
#: A document is depleted when less than this share of its words is left.
MIN_LEFT = 0.1
SYMBOLS = b"#*$%&|<>"

_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_BLANK = re.compile(r"[\x20\x09-\x0D]+")


def normal_line(line: str) -> str:
    """``line`` in lower case, with single blanks and every digit as 0."""
    return re.sub(r"\d", "0", _BLANK.sub(" ", line).strip(" ").lower())


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[starts])


def repeated_words(hashes: np.ndarray, starts: np.ndarray, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found at least twice in it."""
    windows, at = window_hashes(hashes, starts, size)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    key = mix(windows + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(hashes) + size + 1, np.int64)
    edge[:len(hashes)][at[twice]] += 1
    edge[size:][at[twice]] -= 1
    return _per_text(np.cumsum(edge)[:len(hashes)] > 0, starts)


def text_stats(texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array, pa.Array]:
    """Counts of each non-null text, the hashes of its distinct normalised lines and their words."""
    words = split_words(texts)
    stats = {"n_words": words.counts()}
    raw = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    symbol, visible = np.zeros(256, bool), np.ones(256, bool)
    symbol[list(SYMBOLS)] = True
    visible[[32, *range(9, 14), *range(0x80, 0xC0)]] = False  # white space, and all but the first byte of a character
    stats["word_chars"], stats["n_symbols"] = _per_text(visible[raw], ends), _per_text(symbol[raw], ends)

    flat, line_starts = list_parts(pc.split_pattern(texts, "\n"))
    encoded = flat.dictionary_encode()
    codes, lines = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
    sizes = split_words(lines).counts()
    owner = np.repeat(np.arange(len(texts)), np.diff(line_starts))
    worded = sizes[codes] > 0
    pairs, first = np.unique(owner[worded] * np.int64(len(lines)) + codes[worded], return_index=True)
    held = np.bincount(owner[worded], minlength=len(texts))
    distinct = np.bincount(pairs // max(1, len(lines)), minlength=len(texts))
    stats["n_dup_lines"] = held - distinct
    stats["n_repeat_words"] = repeated_words(words.hashes()[words.codes], words.starts)

    # Words of equal normalised lines of a text add up under one hash.
    normal = text_hashes(pa.array([normal_line(x) for x in lines.to_pylist()], pa.string()))[codes[worded]]
    order = np.lexsort((normal, owner[worded]))
    own, key, size = owner[worded][order], normal[order], sizes[codes[worded]][order]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (key[1:] != key[:-1])])) if len(own) else []
    totals = np.add.reduceat(size, new) if len(new) else np.zeros(0, np.int64)
    offsets = pa.array(np.searchsorted(own[new] if len(new) else np.zeros(0), np.arange(len(texts) + 1)), pa.int32())
    hashes = key[new].view(np.int64) if len(new) else np.zeros(0, np.int64)
    return (stats, pa.ListArray.from_arrays(offsets, pa.array(hashes, pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(totals, pa.int64())))


def line_counter() -> Callable[[Column | str], Column]:
    """A column function: counts of each whole text (null: none) with its distinct lines."""
    kind = pa.struct([(s, pa.int64()) for s in _STATS] + [(s, pa.list_(pa.int64())) for s in ("lines", "line_words")])

    @F.arrow_udf(from_arrow_type(kind))
    def count(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], kind)]
        for chunk in text_chunks(texts):
            stats, lines, sizes = text_stats(chunk)
            parts.append(pa.StructArray.from_arrays([*(pa.array(stats[s], pa.int64()) for s in _STATS), lines, sizes],
                                                    fields=list(kind)))
        return pa.concat_arrays(parts)

    return count


def judge_documents(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                    min_left: float = MIN_LEFT) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``removed_words`` and ``kept``.

    A null host is a host of its own; a null text has no words and fails; rows that repeat a
    ``doc_id`` count as one document and share their removed words; other columns are left out.
    """
    spark = docs.sparkSession
    path = write_scratch(
        docs.select("doc_id", F.col(host).alias("host"), line_counter()("text").alias("c"))
        .select("doc_id", "host", "c.*"), "line-counts")
    counted = spark.read.parquet(path)
    lines = (counted.select("doc_id", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
             .select("doc_id", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words")))
    frequent = (lines.select("host", "line", "doc_id").distinct().groupBy("host", "line")
                .agg(F.count("doc_id").alias("documents"), F.min("doc_id").alias("first_doc"))
                .where(F.col("documents") > max_documents))
    removed = (lines.join(frequent.withColumnRenamed("host", "h"),
                          F.col("host").eqNullSafe(F.col("h")) & (lines["line"] == frequent["line"])
                          & (F.col("doc_id") != F.col("first_doc")))
               .groupBy("doc_id").agg(F.sum("words").alias("removed_words")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (counted.drop("lines", "line_words", "host").join(removed, "doc_id", "left")
            .select("doc_id", *_STATS, failed.alias("base_failed"),
                    F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
                    (~failed & (left >= min_left * F.col("n_words"))).alias("kept")))


def line_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_documents(read_table(spark, base_dir, "documents"))
