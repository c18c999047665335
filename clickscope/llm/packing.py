"""Pack tokenised documents into fixed windows by best-fit decreasing.

Documents are tokenised once.  What exceeds a window is cut into full windows first;
the pieces that remain go, longest first, to the open window with the least room that
still takes them.  Only the *number* of pieces of each length matters for that, so the
placement is worked out on a histogram with at most ``window`` rows, whatever the size
of the corpus, and pieces then look up their place by length and rank.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscope.llm.text import CHUNK_BYTES, split_words, text_chunks
from clickscope.session import write_scratch
from clickscope.sources.tables import read_table

WINDOW = 4096
END_ID = 2
#: Ranks within a length are counted in so many parts, so that a length that very many pieces share is split.
RANK_PARTS = 64
#: Text bytes tokenised at once where the ids are kept; they stand beside their text in memory.
KEPT_BYTES = 4 << 20
#: Distinct words whose ids a worker remembers between batches.
CACHED_WORDS = 600_000

#: Per vocabulary: the tokenizer, a pattern that finds its special tokens in any case, and the ids of known words.
_caches: dict[int, tuple[Tokenizer, str, dict[str, bytes]]] = {}


def _checked_tokenizer(vocabulary: str) -> tuple[Tokenizer, str]:
    """The tokenizer and its special-token pattern; an error if a text's ids aren't those of its words."""
    tokenizer = Tokenizer.from_str(vocabulary)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    words = ["Don't", "STOP", "me,", "now!", "é", "12ab"]
    stems = [part for word in words for part in _stem(word) if part]
    if ids(" " + "\n ".join(words) + "\t") != [i for part in stems for i in ids(part)] or any(re.search(r"\s", t) for t in special):
        raise ValueError("the vocabulary must ignore case and white space, and part words from the marks behind them")
    return tokenizer, "|".join(map(re.escape, special)) or "$^"


def _word_cache(vocabulary: str) -> tuple[Tokenizer, str, dict[str, bytes]]:
    key = hash(vocabulary)
    if key not in _caches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _caches[key] = *_checked_tokenizer(vocabulary), {}
    if len(_caches[key][2]) > CACHED_WORDS:
        _caches[key][2].clear()
    return _caches[key]


def _stem(word: str) -> tuple[str, str]:
    """The part of ``word`` to encode and a closing mark to encode apart, with equal ids.

    The vocabulary ignores case and separates letters from marks, so "Word," is "word" and ",".
    """
    if word[-1] in ".,!?;:" and word[-2:-1].isalpha():
        word, mark = word[:-1], word[-1]
    else:
        mark = ""
    return (word.lower() if word.isascii() else word), mark


def encode_words(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``texts`` in one array, and where each text begins in it.

    The vocabulary drops white space and never joins across it, so a text's ids are those of
    its words in order, and each distinct word is encoded once.
    """
    tokenizer, special, cache = _word_cache(vocabulary)
    words = split_words(texts)
    # Special tokens are told by their case, so words that look like one stay as they are.
    marked = pc.match_substring_regex(words.dictionary, special, ignore_case=True).to_pylist()
    stems = [(w, "") if whole or not w else _stem(w) for w, whole in zip(words.dictionary.to_pylist(), marked)]
    new = list({part for stem in stems for part in stem if part not in cache})
    for part, encoding in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        cache[part] = np.array(encoding.ids, "<u4").tobytes()
    coded = [cache[word] + cache[mark] for word, mark in stems]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    table, begins = np.frombuffer(b"".join(coded), "<u4"), np.cumsum(sizes) - sizes
    each = sizes[words.codes]
    ends = np.concatenate([[0], np.cumsum(each)])
    ids = table[np.repeat(begins[words.codes] - ends[:-1], each) + np.arange(ends[-1])]
    return ids, ends[words.starts]


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 window: int = WINDOW, end_id: int = END_ID, kind: str = "<u4",
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut every document's ids, ended by ``end_id``, into full windows and one rest.

    Returns ``key, start, length, doc_tokens, ids`` (``ids`` as numbers of the numpy ``kind``).  A null
    text counts as empty and gives one piece that holds the end id alone; repeated rows give
    repeated pieces; other columns are left out.
    """
    end, width = np.array([end_id], kind).tobytes(), np.dtype(kind).itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column(1), chunk_bytes):
                keys = batch.column(0).slice(at, len(texts))
                at += len(texts)
                owner, start, total, ids = [], [], [], []
                tokens, begins = encode_words(texts, vocabulary)
                for i in range(len(texts)):
                    raw = tokens[begins[i]:begins[i + 1]].astype(kind).tobytes() + end
                    for low in range(0, len(raw), width * window):
                        owner.append(i)
                        start.append(low // width)
                        total.append(len(raw) // width)
                        ids.append(raw[low:low + width * window])
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                    pa.array([len(x) // width for x in ids], pa.int64()), pa.array(total, pa.int64()),
                    pa.array(ids, pa.binary())], ["key", "start", "length", "doc_tokens", "ids"])

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {key_type}, start long, length long, doc_tokens long, ids binary").withColumnRenamed("key", key)


class RoomTree:
    """A segment tree over remaining capacities that finds the tightest room of at least a size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, windows: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += windows
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """The smallest capacity >= ``size`` that has an open window."""
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def plan_windows(lengths: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs ``(length, first_rank, first_window, per_window, offset)``: from ``first_rank`` on,
    pieces of that length fill consecutive windows, ``per_window`` in each, starting at ``offset``.
    """
    tree, open_at, runs, made = RoomTree(window), {}, [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, many = window, made, -(-left // (window // length))
                made += many
            else:
                first, many = open_at[room].pop()
                tree.add(room, -many)
            each = min(room // length, left)
            used = min(many, left // each)
            runs.append((length, rank, first, each, window - room))
            rank, left = rank + used * each, left - used * each
            for low, n, rest in ((first, used, room - each * length), (first + used, many - used, room)):
                if n and rest:
                    open_at.setdefault(rest, []).append((low, n))
                    tree.add(rest, n)
    return runs


def place_pieces(pieces: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; other columns stay.

    ``pieces`` must give the same rows each time it is read (a written table).  Equal pieces are
    told apart by their rank, so repeated rows get places of their own.
    """
    part = F.pmod(F.xxhash64(key, "start"), F.lit(RANK_PARTS))
    pieces = pieces.withColumn("_part", part)
    # At most window * RANK_PARTS rows, whatever the number of documents.
    counts = pieces.groupBy("length", "_part").count().collect()
    before, lengths = {}, {}
    for length, p, n in sorted(map(tuple, counts)):
        before[length, p] = lengths.get(length, 0)
        lengths[length] = before[length, p] + n
    runs = plan_windows(lengths, window)
    span = 1 << 44
    starts = np.array([r[0] * span + r[1] for r in runs], np.int64)
    order = np.argsort(starts)
    starts, table = starts[order], np.array(runs, np.int64).reshape(-1, 5)[order]
    bases = np.zeros((window + 1, RANK_PARTS), np.int64)
    for (length, p), n in before.items():
        bases[length, p] = n

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, p: pa.Array, rank: pa.Array) -> pa.Array:
        length = length.to_numpy(zero_copy_only=False)
        at = bases[length, p.to_numpy(zero_copy_only=False)] + rank.to_numpy(zero_copy_only=False) - 1
        run = table[np.searchsorted(starts, length * span + at, side="right") - 1]
        step, turn = np.divmod(at - run[:, 1], run[:, 3])
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + step), pa.array(run[:, 4] + turn * length)],
                                          ["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy(key, "start"))
    return (pieces.withColumn("_rank", rank.cast("long")).withColumn("_place", place("length", "_part", "_rank"))
            .select("*", "_place.sequence_id", "_place.offset").drop("_part", "_rank", "_place"))


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text (default: ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Token windows of ``docs``: one row per piece with its ids, sequence and offset.

    Ids are little-endian 16-bit numbers, or 32-bit ones for a vocabulary that needs them.
    """
    kind = "<u2" if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"
    path = write_scratch(
        token_pieces(docs, vocabulary, window=window, kind=kind, chunk_bytes=KEPT_BYTES), "pieces")
    return place_pieces(spark.read.parquet(path), window=window)


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    path = write_scratch(
        token_pieces(read_table(spark, base_dir, "documents"), read_vocabulary())
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return place_pieces(spark.read.parquet(path))
