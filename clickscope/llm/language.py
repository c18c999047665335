"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1.  An n-gram's vector binds (multiplies) its
letters' vectors, each rotated by its position; a document's vector bundles (adds) those of its
n-grams, a language's prototype those of its documents.  The prediction is the prototype with
the largest cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text import in_fold, text_chunks
from clickscope.sources.tables import read_table

DIMENSIONS = 256
NGRAM = 3
SYMBOLS = 127
UNKNOWN = "und"
#: Documents whose n-gram counts are turned into vectors by one matrix product.
DOCUMENTS_AT_ONCE = 512
#: Characters handled at once; longer documents are counted in parts and added up.
CHARS_AT_ONCE = 2 << 20

_tables: dict[str, np.ndarray] = {}


def _letter_symbols() -> np.ndarray:
    """For each code point 0 if it is no letter, else a symbol: a-z have their own, others share 100."""
    if "letters" not in _tables:
        _tables["letters"] = np.array([(c - 96 if 97 <= c <= 122 else 27 + c % 100) if chr(c).isalpha() else 0
                                       for c in range(0x110000)], np.int32)
    return _tables["letters"]


def _letter_vectors() -> np.ndarray:
    """Random vectors of the symbols; symbol 0 stands for a gap between words."""
    if "vectors" not in _tables:
        _tables["vectors"] = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS + 1, DIMENSIONS))
    return _tables["vectors"]


def _bound(grams: np.ndarray) -> np.ndarray:
    """The bound vector of each n-gram code."""
    vectors, out = _letter_vectors(), None
    for place in range(NGRAM):
        letter = np.roll(vectors, place, axis=1)[grams % (SYMBOLS + 1)]
        out = letter if out is None else out * letter
        grams = grams // (SYMBOLS + 1)
    return out


def _profiles(texts: list[str], groups: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Bundled vector of each group of ``texts``, and which groups hold a letter."""
    points = np.frombuffer("\x00".join(texts).lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = _letter_symbols()[points]
    keep = (symbols > 0) | np.concatenate([[True], symbols[:-1] > 0])  # runs of other characters count as one gap
    owner = groups[np.cumsum(points == 0)[keep]]
    symbols = np.concatenate([[0], symbols[keep], [0]])
    centre = symbols[1:-1] > 0  # every letter is the centre of one n-gram
    owner = owner[centre]
    grams = (symbols[:-2] + (SYMBOLS + 1) * (symbols[1:-1] + (SYMBOLS + 1) * symbols[2:]))[centre]
    index = np.zeros((SYMBOLS + 1) ** NGRAM, np.int32)
    index[grams] = 1
    distinct = np.flatnonzero(index)
    index[distinct] = np.arange(len(distinct))
    counts = np.bincount(owner * np.int64(len(distinct)) + index[grams], minlength=n_groups * len(distinct))
    counts = counts.reshape(n_groups, len(distinct)).astype(np.float32)
    return counts @ _bound(distinct), counts.any(axis=1)


def text_profiles(texts: list[str], groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bundled n-gram vectors of whole texts, or of groups of them, and whether they hold a letter."""
    own = groups is None
    groups = np.arange(len(texts)) if own else groups
    n = int(groups.max()) + 1 if len(texts) else 0
    vectors, lettered = np.zeros((n, DIMENSIONS)), np.zeros(n, bool)
    parts, at, size = [], [], 0

    def add() -> None:
        first, last = min(groups[at]), max(groups[at]) + 1
        found, holds = _profiles(parts, groups[at] - first, last - first)
        vectors[first:last] += found
        lettered[first:last] |= holds

    for i, text in enumerate(texts):
        text = text.replace("\x00", " ")
        for low in range(0, max(1, len(text)), CHARS_AT_ONCE):
            part = text[low:low + CHARS_AT_ONCE]
            if parts and (size + len(part) > CHARS_AT_ONCE or own and len(parts) == DOCUMENTS_AT_ONCE):
                add()
                parts, at, size = [], [], 0
            parts.append(part)
            at.append(i)
            size += len(part)
    if parts:
        add()
    return vectors, lettered


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype of each language, learned from all rows of ``docs`` with a text and a lang."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column(0)):
                langs = batch.column(1).slice(at, len(texts)).dictionary_encode()
                at += len(texts)
                vectors, _ = text_profiles(texts.to_pylist(), langs.indices.to_numpy(zero_copy_only=False))
                for lang, vector in zip(langs.dictionary.to_pylist(), vectors):
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "bundle"])

    sums = (docs.select("text", "lang").where("text is not null and lang is not null")
            .mapInArrow(bundle, "lang string, bundle array<double>")
            .select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
            .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))),
                                             lambda x: x["value"]).alias("bundle")))
    found = {}
    for lang, values in sorted(map(tuple, sums.collect())):  # one short vector per language
        vector = np.array(values, np.float64)
        if np.linalg.norm(vector) > 0:
            found[lang] = vector / np.linalg.norm(vector)
    return found


def language_predictor(prototypes: dict[str, np.ndarray]) -> Callable[[Column | str], Column]:
    """A column function: text to ``lang_pred`` and ``score`` (its cosine, at least 0).

    A text that is null or has no letter gets ``und`` and 0; equal cosines go to the first name.
    """
    names = list(prototypes)
    table = np.array([prototypes[n] for n in names]).reshape(len(names), DIMENSIONS)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for chunk in text_chunks(texts):
            vectors, lettered = text_profiles(chunk.to_pylist())
            if not names:
                lettered[:] = False
            norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
            cosines = vectors @ table.T / norms[:, None] if names else np.zeros((len(chunk), 1))
            best = cosines.argmax(axis=1)
            langs += [names[b] if k else UNKNOWN for b, k in zip(best, lettered)]
            scores += [float(min(1, max(0, c[b]))) if k else 0.0 for c, b, k in zip(cosines, best, lettered)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return predict


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a fourth of the documents is held out of learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    predict = language_predictor(learn_prototypes(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
