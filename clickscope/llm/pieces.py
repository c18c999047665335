"""Encode and decode text with a merge-type SentencePiece vocabulary.

The encoder keeps an agenda of adjacent symbol pairs ordered by the score of the piece
they would form; the best pair merges first and its new neighbours join the agenda.
Symbols that are no piece at the end fall back to their UTF-8 bytes.  The distinct words of a
batch that are not known from earlier ones are encoded together: each turn merges the best pair
of every word.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text import text_chunks
from clickscope.sources.tables import read_table

SPACE = "▁"
#: Longer units get an agenda of their own, as a turn for each of their merges would take too long.
SHARED_LENGTH = 64
SLOT_BITS = 21
#: Bytes of words whose ids a process remembers before it starts over.
KNOWN_BYTES = 8 << 20
#: Rank of a pair that forms no piece, and one more than the highest code point.
NEVER, POINTS = np.iinfo(np.int64).max, 0x110000

_codecs: dict[int, "PieceCodec"] = {}


class PieceCodec:
    """Encoder and decoder of one vocabulary.

    No piece holds a space mark after another character, so merges never cross from one word to
    the next one's space marks: each run of space marks with the word behind it is a unit whose
    ids don't depend on the rest of the text.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) or not library.is_byte(self.bytes[0]):
            raise ValueError("the vocabulary needs byte pieces and no piece that spans two words")
        plain = [b"" if library.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(self.bytes):
            plain[i] = bytes([value])
        self.plain = pa.array(plain, pa.binary())
        self.forget()
        # In arrays a symbol is the id of its piece, or else its code point, counted from ``base``.
        self.base = size
        self.symbols = np.arange(POINTS) + size
        for p, i in self.ids.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        ranks = {score: rank for rank, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = [(self.symbol(p[:k]) * (size + POINTS) + self.symbol(p[k:]), ranks[self.scores[p]], i)
                 for p, i in self.ids.items() for k in range(1, len(p)) if self.symbol(p[:k]) >= 0 <= self.symbol(p[k:])]
        self.pairs, self.ranks, self.formed = np.array(sorted(pairs) + [(NEVER, NEVER, 0)], np.int64).T.copy()
        # A hash table of the pairs: the place of the only pair in a slot, that of NEVER if none, -1 if several.
        slots = self.slot(self.pairs[:-1])
        self.places = np.full(1 << SLOT_BITS, len(pairs), np.int64)
        self.places[slots] = np.arange(len(pairs))
        self.places[np.bincount(slots, minlength=1 << SLOT_BITS) > 1] = -1

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def symbol(self, part: str) -> int:
        """The symbol of a piece or character; -1 for other text."""
        return int(self.symbols[ord(part)]) if len(part) == 1 else self.ids.get(part, -1)

    def merge_all(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``units`` (none is empty) in one array, and how many ids each has."""
        own = [self.merge(u) if len(u) > SHARED_LENGTH else None for u in units]
        sizes = np.array([len(u) if ids is None else 0 for u, ids in zip(units, own)], np.int64)
        text = "".join([u for u, ids in zip(units, own) if ids is None])
        symbol = self.symbols[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        owner = np.repeat(np.arange(len(units)), sizes)
        done = [(np.repeat(i, len(ids)), np.array(ids, np.int64)) for i, ids in enumerate(own) if ids is not None]

        def look_up(at: np.ndarray) -> None:
            """Find the rank and id of what the symbols at ``at`` form with the next one."""
            after = np.minimum(at + 1, len(symbol) - 1)
            key = symbol[at] * (self.base + POINTS) + symbol[after]
            place = self.places[self.slot(key)]
            several = np.flatnonzero(place < 0)
            place[several] = np.searchsorted(self.pairs, key[several])
            fits = (self.pairs[place] == key) & (owner[after] == owner[at]) & (after > at)
            rank[at], piece[at] = np.where(fits, self.ranks[place], NEVER), self.formed[place]

        rank, piece = np.empty(len(symbol), np.int64), np.empty(len(symbol), np.int64)
        look_up(np.arange(len(symbol)))
        while len(symbol):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(owner)))
            ended = best == NEVER
            done.append((owner[ended], symbol[ended]))
            top = np.flatnonzero((rank == best) & ~ended)
            left = top[np.diff(owner[top], prepend=-1) != 0]  # of equal scores the leftmost
            symbol[left] = piece[left]
            keep = ~ended
            keep[left + 1] = False
            left = np.cumsum(keep)[left] - 1
            owner, symbol, rank, piece = owner[keep], symbol[keep], rank[keep], piece[keep]
            look_up(np.concatenate([left, np.maximum(left - 1, 0)]))
        owner, symbol = (np.concatenate(x) for x in zip(*done)) if done else (owner, symbol)
        order = np.argsort(owner, kind="stable")
        owner, symbol = owner[order], symbol[order]
        # Characters that are no piece become their bytes.
        other = np.flatnonzero(symbol >= self.base)
        coded = [[self.bytes[b] for b in chr(c).encode()] for c in (symbol[other] - self.base).tolist()]
        times = np.ones(len(symbol), np.int64)
        times[other] = [len(x) for x in coded]
        ids = np.repeat(symbol, times)
        ids[np.repeat(symbol >= self.base, times)] = list(chain.from_iterable(coded))
        return ids, np.bincount(np.repeat(owner, times), minlength=len(units))

    def merge(self, unit: str) -> list[int]:
        """Ids of ``unit`` by merging the best-scored adjacent pair until none forms a piece."""
        if unit in self.ids and len(unit) == 1:
            return [self.ids[unit]]
        scores, symbols = self.scores, list(unit)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        agenda = [(-scores[p], i, i + 1, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, piece = heapq.heappop(agenda)
            if after[left] != right or not symbols[left] or symbols[left] + symbols[right] != piece:
                continue  # one of the two has merged with another neighbour since
            symbols[left], symbols[right] = piece, ""
            after[left] = follow = after[right]
            if follow >= 0:
                before[follow] = left
                if (p := piece + symbols[follow]) in scores:
                    heapq.heappush(agenda, (-scores[p], left, follow, p))
            lead = before[left]
            if lead >= 0 and (p := symbols[lead] + piece) in scores:
                heapq.heappush(agenda, (-scores[p], lead, left, p))
        ids = []
        for s in symbols:
            if s in self.ids:
                ids.append(self.ids[s])
            elif s:
                ids.extend(self.bytes[b] for b in s.encode())
        return ids

    def forget(self) -> None:
        """Start over with remembering words and their ids."""
        self.known, self.known_ids, self.known_ends = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def look_up_units(self, units: pa.StringArray) -> np.ndarray:
        """Places of distinct ``units`` among the known ones, which they join if they are new."""
        if self.known.nbytes > KNOWN_BYTES:
            self.forget()
        at = pc.index_in(units, value_set=self.known)
        new, place = units.filter(at.is_null()), at.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.known) + np.arange(len(new))
        ids, sizes = self.merge_all(new.to_pylist())
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids = np.concatenate([self.known_ids, ids.astype("<u4")])
        self.known_ends = np.concatenate([self.known_ends, self.known_ends[-1] + np.cumsum(sizes)])
        return place

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of the whole texts with begin and end ids, as little-endian 32-bit integers."""
        plain = pa.array([self.library.normalize(t) if t else "" for t in texts], pa.string())
        units, cuts = split_units(plain)
        words = units.dictionary_encode()
        code = self.look_up_units(words.dictionary)[words.indices.to_numpy()]
        each = np.diff(self.known_ends)[code]
        ends = np.cumsum(each)
        flat = self.known_ids[np.repeat(self.known_ends[code] - ends + each, each) + np.arange(each.sum())]
        cuts = np.append(0, ends)[cuts]
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [begin + flat[low:high].tobytes() + end for low, high in zip(cuts[:-1], cuts[1:])]

    def decode(self, rows: list[bytes]) -> list[str]:
        """The texts of ids: pieces joined, byte pieces as UTF-8, without the leading space mark."""
        pieces = self.plain.take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
        ends = np.frombuffer(pieces.buffers()[1], np.int32) if len(pieces) else np.zeros(1, np.int32)
        cuts = ends[np.cumsum([0, *(len(r) // 4 for r in rows)])].tolist()
        joined = memoryview(pieces.buffers()[2] or b"")
        return [bytes(joined[low:high]).removeprefix(b" ").decode("utf-8", "replace") for low, high in zip(cuts, cuts[1:])]


def split_units(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Units of all texts, and how many precede each text: a unit begins with a text or a run of space marks."""
    starts = np.frombuffer(texts.buffers()[1], np.int32)[:len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    raw = np.frombuffer(data, np.uint8)[:starts[-1]]
    first, second, third = SPACE.encode()
    mark = np.flatnonzero((raw[:-2] == first) & (raw[1:-1] == second) & (raw[2:] == third))
    is_begin = np.zeros(len(raw), bool)
    is_begin[mark[np.diff(mark, prepend=-3) != 3]] = True
    is_begin[starts[:-1][np.diff(starts) > 0]] = True
    begins = np.flatnonzero(is_begin)
    offsets = np.append(begins, starts[-1]).astype(np.int32)
    return pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), data), np.searchsorted(begins, starts)


def codec_of(model: bytes) -> PieceCodec:
    """The codec of ``model``, built once in each process."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def piece_encoder(model: bytes) -> Callable[[Column | str], Column]:
    """A column function: text to ids (little-endian 32-bit integers; a null text counts as empty)."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [pa.array(codec_of(model).encode(chunk.to_pylist()), pa.binary())
                 for chunk in text_chunks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return encode


def piece_decoder(model: bytes) -> Callable[[Column | str], Column]:
    """A column function: ids, as the encoder writes them, to text (null ids: null)."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = [t for chunk in text_chunks(ids) for t in codec_of(model).decode(chunk.to_pylist())]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return decode


def library_check(model: bytes) -> Callable[[Column | str, Column | str], Column]:
    """A column function of text and ids: whether the sentencepiece library gives the same ids and text."""

    @F.arrow_udf("boolean")
    def agree(texts: pa.Array, ids: pa.Array) -> pa.Array:
        codec, out = codec_of(model), []
        for text, raw in zip(pc.fill_null(texts, "").to_pylist(), ids.to_pylist()):
            own = np.frombuffer(raw, "<u4").tolist()
            out.append(codec.library.encode(text, add_bos=True, add_eos=True) == own
                       and codec.library.decode(own) == codec.decode([raw])[0])
        return pa.array(out, pa.bool_())

    return agree


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes (default: ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` of every document; other columns are left out."""
    return (docs.select("doc_id", piece_encoder(model)("text").alias("ids"))
            .withColumn("decoded", piece_decoder(model)("ids")))


def round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    out = piece_round_trip(read_table(spark, base_dir, "documents"), read_model())
    return out.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
