"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for every term the model holds a short factor per term; the product of two
factors is the weight of their pair, so that an insult together with the mention of a group can
count for more than both apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.labelled import Adam, hashed_sample, label_votes, sigmoid, texts_of
from clickscope.llm.text import in_fold, split_words, text_chunks, text_hashes
from clickscope.sources.tables import read_table

TERM_BITS = 20
#: A word stands for itself and its beginnings of these lengths, so that inflected forms share terms.
BEGINNINGS = (4, 6)
#: Labelled documents of each class that the model is fitted on at most.
FIT_TOXIC, FIT_CLEAN = 3_000, 6_000
#: Terms enter the model when their toxic share is so many standard errors off that of all documents.
MIN_SURPRISE, MAX_TERMS, MIN_DOCUMENTS = 6.0, 512, 5
#: Of so many most frequent terms, those also enter that say nothing alone but do beside another one.
PAIR_TERMS = 1024
FACTORS, STEPS, BATCH, RATE, PENALTY = 8, 600, 2048, 0.05, 1e-4
THRESHOLD = 0.7
#: Text bytes whose terms a task holds at once.
TERM_BYTES = 2 << 20
_MARKS = re.compile(r"[\W_]+")


@dataclass
class ToxicityModel:
    """``terms`` maps a hashed term to its row in ``weights`` and ``factors``, or -1."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Scores of rows that mark the terms present."""
        sums = present @ self.factors
        pairs = (sums ** 2 - present @ self.factors ** 2).sum(axis=1) / 2
        return sigmoid(self.bias + present @ self.weights + pairs)


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of the words of ``texts`` (lower case, letters and digits only) and their texts' indexes."""
    words = split_words(texts)
    plain = [_MARKS.sub("", w.lower()) for w in words.dictionary.to_pylist()]
    forms = [plain, *([w[:n] + "-" for w in plain] for n in BEGINNINGS)]
    terms = [text_hashes(pa.array(f, pa.string())) >> np.uint64(64 - TERM_BITS) for f in forms]
    return np.concatenate([t[words.codes] for t in terms]).astype(np.int64), np.tile(words.owners(), len(forms))


def _sampled_terms(docs: DataFrame, ids: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels of the sampled documents, and the distinct (document, term) pairs."""

    @F.arrow_udf("binary")
    def distinct(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in text_chunks(texts, TERM_BYTES):
            terms, owner = hashed_terms(chunk)
            pairs = np.unique((owner << TERM_BITS) + terms)
            cuts = np.searchsorted(pairs >> TERM_BITS, np.arange(1, len(chunk)))
            out += [(p & ((1 << TERM_BITS) - 1)).astype(np.uint32).tobytes() for p in np.split(pairs, cuts)]
        return pa.array(out, pa.binary())

    rows = texts_of(docs, ids).select("label", distinct("text").alias("terms")).collect()  # at most the fixed sample
    labels = np.array([r.label for r in rows], np.float32)
    terms = [np.frombuffer(r.terms, np.uint32) for r in rows]
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(t) for t in terms])
    return labels, owner, np.concatenate([np.zeros(0, np.int32), *(t.view(np.int32) for t in terms)])


def _telling_together(term: np.ndarray, owner: np.ndarray, y: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Frequent terms that with some other one are toxic far more or less often than either of the two is."""
    frequent = np.argsort(-held, kind="stable")[:PAIR_TERMS]
    frequent = frequent[held[frequent] >= MIN_DOCUMENTS]
    column = np.full(len(held), -1, np.int32)
    column[frequent] = np.arange(len(frequent))
    x = np.zeros((len(y), len(frequent)), np.float32)
    known = column[term] >= 0
    x[owner[known], column[term[known]]] = 1
    both, hits = x.T @ x, x.T @ (x * y[:, None])
    share = np.diag(hits) / np.diag(both)
    # The spread of a share of nearly 0 or 1 is that of one document more on the other side.
    odd = np.abs(hits - both * share) / np.sqrt(both * share * (1 - share) + 1)
    odd = np.where(both >= MIN_DOCUMENTS, np.minimum(odd, odd.T), 0)
    return frequent[odd.max(axis=1, initial=0) >= MIN_SURPRISE]


def fit_toxicity(docs: DataFrame, labels: DataFrame, learnable: Column | bool = True) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents for which ``learnable`` holds.

    Classes are weighted by their share of all learnable labels.  Without documents of both
    classes every score is the share of label 1 (0 without labels).
    """
    votes = label_votes(labels, "toxic", F.lit(True) if learnable is True else learnable)
    sizes = {r.label: r["count"] for r in votes.groupBy("label").count().collect()}
    ids = hashed_sample(votes.where("label = 1"), FIT_TOXIC).union(hashed_sample(votes.where("label = 0"), FIT_CLEAN))
    y, owner, term = _sampled_terms(docs, ids)
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    model = ToxicityModel(np.full(1 << TERM_BITS, -1, np.int32), float(np.log((rate + 1e-6) / (1 - rate + 1e-6))),
                          np.zeros(0, np.float32), np.zeros((0, FACTORS), np.float32))
    toxic, clean = y.sum(), len(y) - y.sum()
    if not toxic or not clean:
        return model
    held = np.bincount(term, minlength=1 << TERM_BITS)
    hits = np.bincount(term, weights=y[owner], minlength=1 << TERM_BITS)
    share = toxic / len(y)
    surprise = np.abs(hits - held * share) / np.sqrt(np.maximum(held, 1) * share * (1 - share))
    surprise[held < MIN_DOCUMENTS] = 0
    chosen = np.argsort(-surprise, kind="stable")[:MAX_TERMS]
    chosen = chosen[surprise[chosen] >= MIN_SURPRISE]
    together = _telling_together(term, owner, y, held)
    chosen = np.concatenate([chosen, together[~np.isin(together, chosen)]])
    model.terms[chosen] = np.arange(len(chosen))
    x = np.zeros((len(y), len(chosen)), np.float32)
    known = model.terms[term] >= 0
    x[owner[known], model.terms[term[known]]] = 1

    rng = np.random.default_rng(3)
    bias, w = np.array([model.bias], np.float32), np.zeros(len(chosen), np.float32)
    v = rng.normal(0, 0.01, (len(chosen), FACTORS)).astype(np.float32)
    importance = np.where(y == 1, rate * len(y) / toxic, (1 - rate) * len(y) / clean).astype(np.float32)
    adam = Adam([bias, w, v], RATE)
    for _ in range(STEPS):
        at = rng.integers(0, len(y), BATCH)
        model.bias, model.weights, model.factors = float(bias[0]), w, v
        part = x[at]
        error = ((model.scores(part) - y[at]) * importance[at] / len(at)).astype(np.float32)
        sums = part @ v
        adam.step([np.array([error.sum()], np.float32), part.T @ error + PENALTY * w,
                   part.T @ (error[:, None] * sums) - v * (part.T @ error)[:, None] + PENALTY * v])
    model.bias, model.weights, model.factors = float(bias[0]), w, v
    return model


def toxicity_scorer(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function: the toxicity of a whole text from 0 to 1 (a null text counts as empty)."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for chunk in text_chunks(texts, TERM_BYTES):
            terms, owner = hashed_terms(chunk)
            rows = model.terms[terms]
            present = np.zeros((len(chunk), len(model.weights)), np.float32)
            present[owner[rows >= 0], rows[rows >= 0]] = 1
            out.append(model.scores(present).astype(np.float64))
        return pa.array(np.concatenate(out))

    return score


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of learning."""
    docs, held_out = read_table(spark, base_dir, "documents"), in_fold("doc_id", 3, 1)
    score = toxicity_scorer(fit_toxicity(docs, read_table(spark, base_dir, "labels"), ~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
