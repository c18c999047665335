"""Language-model scores of whole texts: Katz backoff over words.

Counts come from all training text.  A word or word pair that makes up at least ``MIN_SHARE`` of
all tokens enters the model's core, which holds at most ``1 / MIN_SHARE`` of either whatever the
size of the corpus, so every task can keep it.  Counts and backoff weights of all other words stay
in a table partitioned by word, and all pairs in one partitioned by pair; the tokens that need them
are joined with these.  No word or pair looked up there is frequent, so the joins have no hot keys.

The probability of a word after another is its discounted pair count if the training text has the
pair, else the first word's backoff weight times the probability of the second word alone, which
backs off to an even share for unseen words.  A text is first scored as if all pairs outside the core
were unseen; the table of pairs holds what each seen one adds to that.  A text ends with an end mark,
which is also what its first word follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text import in_fold, release_memory, split_words, text_chunks
from clickscope.session import remove_scratch, write_scratch
from clickscope.sources.tables import read_table

MIN_SHARE = 1e-6
#: Counts up to this one are discounted by Good and Turing's estimate, larger ones by LARGE_DISCOUNT.
RELIABLE, LARGE_DISCOUNT = 5, 0.5
END = np.uint64(0x5D)
#: Training tokens for each part that pairs are dealt to, and in how many turns texts are scored and, in each,
#: pairs looked up (less disk at once).
PART_TOKENS, TURNS = 1_000_000, 2
#: A block, whose texts get their sums together, has up to two to the power of this many texts.
BLOCK_BITS = 8


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of non-null ``texts``, each text followed by the end mark, and where each text begins."""
    words = split_words(texts, lower=True)
    starts = words.starts + np.arange(len(words.starts))
    out = np.full(starts[-1], END, np.uint64)
    out[np.arange(len(words.codes)) + words.owners()] = words.hashes()[words.codes]
    return out, starts


def discounts(of_count: dict[int, int]) -> np.ndarray:
    """What is left of the counts 0 to RELIABLE, from the number of n-grams that have each count."""
    n = np.array([of_count.get(r, 0) for r in range(RELIABLE + 2)], float)
    r = np.arange(RELIABLE + 1)
    left = np.maximum(0.0, r - LARGE_DISCOUNT)
    if (n[1:] > 0).all():
        common = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        turing = (r + 1) * n[1:] / np.maximum(n[:-1], 1)
        katz = (turing - common * r) / (1 - common) if common < 1 else left
        if (katz[1:] > 0).all() and (katz[1:] < r[1:]).all():
            left[1:] = katz[1:]
    return left


def discounted(counts: np.ndarray, left: np.ndarray) -> np.ndarray:
    return np.where(counts <= RELIABLE, left[np.minimum(counts, RELIABLE)], counts - LARGE_DISCOUNT)


@dataclass
class KatzModel:
    """Core words (sorted hashes) with their counts, and core pairs with their log10 probabilities."""

    total: int
    types: int
    word_left: np.ndarray
    unseen: float
    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    pair_logs: np.ndarray
    backoff_logs: np.ndarray

    @property
    def parts(self) -> int:
        return TURNS * (1 + self.total // (TURNS * PART_TOKENS))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashed words in the core, -1 for others."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = nearest(self.words, hashes)
        return np.where(self.words[at] == hashes, at, -1)

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a word by its count; unseen words share what discounting leaves."""
        return np.where(counts > 0, discounted(counts, self.word_left) / max(1, self.total), self.unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.types + 1)))


class KatzTables(NamedTuple):
    """Stored tables: ``gram, n, backoff`` of all words, and all pairs in lists by part."""

    words: DataFrame
    pairs: DataFrame


def _count_rows(count: Callable[[pa.Array], np.ndarray]) -> Callable:
    """Distinct values and their numbers in each piece of a batch of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(0), 16 << 20):
                values, n = np.unique(count(texts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["gram", "n"])

    return run


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashed words."""
    return before * np.uint64(0x9E3779B97F4A7C15) + after


def _deal(to: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part in ``to``, with lists of the values that go there."""
    near = len(to) and int(to.max()) - int(to.min()) < 1 << 16  # short numbers are sorted several times faster
    order = np.argsort((to - to.min()).astype(np.uint16) if near else to, kind="stable")
    first = _firsts(to[order])
    cuts = pa.array(np.append(first, len(to)), pa.int32())
    signed = (c.view(np.int64) if c.dtype == np.uint64 else c for c in columns.values())
    lists = [pa.ListArray.from_arrays(cuts, pa.array(c[order])) for c in signed]
    return pa.RecordBatch.from_arrays([pa.array(to[order][first].astype(np.int64)), *lists], ["part", *columns])


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    """All values of list columns; words and pairs as the hashes that they are."""
    values = {c: pc.list_flatten(table.column(c)).to_numpy() for c in names}
    return [v.view(np.uint64) if c in ("before", "after", "pair", "asked") else v for c, v in values.items()]


def nearest(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value is in the sorted ``known``, if it is there (0 if ``known`` is empty).

    Sorting the values first is several times faster than looking them up in any order.
    """
    order, at = np.argsort(values), np.empty(len(values), np.int64)
    at[order] = np.searchsorted(known, values[order])
    return np.minimum(at, max(0, len(known) - 1))


def _rows(df: DataFrame, *columns: str) -> list[np.ndarray]:
    table = df.select(*columns).toArrow()
    return [table.column(c).to_numpy() for c in columns]


def fit_katz(training: DataFrame) -> tuple[KatzModel, KatzTables]:
    """The model of all texts of ``training``, and the stored tables of all its words and pairs."""
    spark = training.sparkSession
    texts = training.select("text")
    counts_path = write_scratch(
        texts.mapInArrow(_count_rows(lambda t: tokens(t)[0]), "gram long, n long")
        .groupBy("gram").agg(F.sum("n").alias("n")), "word-counts")
    words = spark.read.parquet(counts_path)
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    few = lambda df: {r.n: r["count"] for r in df.where(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect()}
    word_counts, least = few(words), MIN_SHARE * total
    word_left = discounts(word_counts)
    lost = sum(n * (r - word_left[r]) for r, n in word_counts.items() if r <= RELIABLE)
    lost += LARGE_DISCOUNT * (types - sum(n for r, n in word_counts.items() if r <= RELIABLE))
    grams, counts = _rows(words.where(F.col("n") >= least), "gram", "n")  # at most 1 / MIN_SHARE rows
    order = np.argsort(grams.view(np.uint64))
    core, counts = grams.view(np.uint64)[order], counts[order]
    none = np.zeros(0)
    # Unseen words are taken to be as many as the seen ones.
    model = KatzModel(total, types, word_left, lost / max(1, total * types) if types else 1.0, core, counts,
                      none.astype(np.int64), none, np.zeros(len(core) + 1))

    parts = np.uint64(model.parts)

    def part(word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """All pairs of a word meet in one part, but those of frequent words are spread over several."""
        at = model.places(word)
        if not len(core):
            return word % parts
        spread = np.where(at >= 0, 1 + model.counts[at] // (PART_TOKENS // 10), 1).astype(np.uint64)
        return (word + pair % spread) % parts

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column(0), 8 << 20):
                after = tokens(texts)[0]
                before = np.concatenate([[END], after[:-1]])
                pair = pair_keys(before, after)
                order = np.argsort(pair)
                first = _firsts(pair[order])
                at, n = order[first], np.diff(np.append(first, len(pair)))
                yield _deal(part(after[at], pair[at]), before=before[at], after=after[at], n=n)

    def add_word_counts(table: pa.Table) -> pa.Table:
        before, after, n = _flat(table, "before", "after", "n")
        pair = pair_keys(before, after)
        order = np.argsort(pair)
        first = _firsts(pair[order])
        before, after, n = before[order[first]], after[order[first]], np.add.reduceat(n[order], first)
        order = np.argsort(after)
        before, after, n = before[order], after[order], n[order]
        # Each token ends one pair, so the pairs of a word add up to its count.
        first, at = _firsts(after), model.places(after)
        alone = np.repeat(np.add.reduceat(n, first), np.diff(np.append(first, len(n))))
        of_word = np.where(at >= 0, model.counts[at], alone) if len(core) else alone
        to = part(before, pair_keys(before, after))
        return pa.Table.from_batches([_deal(to, before=before, after=after, n=n, of_word=of_word)])

    dealt = "part long, before array<long>, after array<long>, n array<long>"
    path = write_scratch(texts.mapInArrow(count_pairs, dealt).groupBy("part").applyInArrow(
        add_word_counts, dealt + ", of_word array<long>"), "pair-counts")
    counted = spark.read.parquet(path)
    pair_left = discounts(few(counted.select(F.explode("n").alias("n"))))
    frequent = F.filter(F.arrays_zip("before", "after", "n"), lambda x: x["n"] >= least)
    before, after, n = _rows(counted.select(F.inline(frequent)), "before", "after", "n")  # at most 1 / MIN_SHARE rows
    if len(n):
        before, after = model.places(before.view(np.uint64)), model.places(after.view(np.uint64))
        order = np.argsort(before * len(core) + after)
        model.pairs = (before * len(core) + after)[order]
        model.pair_logs = np.log10(discounted(n, pair_left) / counts[before])[order]

    def weigh(table: pa.Table) -> pa.Table:
        before, after, n, of_word = _flat(table, "before", "after", "n", "of_word")
        order = np.argsort(before)
        before, after, n, of_word = before[order], after[order], n[order], of_word[order]
        first, at = _firsts(before), model.places(before)
        spread = lambda v: np.repeat(v, np.diff(np.append(first, len(n))))
        alone = spread(np.add.reduceat(n, first))  # and each token begins one pair
        chance = discounted(n, pair_left) / (np.where(at >= 0, counts[at], alone) if len(core) else alone)
        single = model.word_probability(of_word)
        taken, covered = np.add.reduceat(chance, first), np.add.reduceat(single, first)
        # Backoff weights of core words need the sums of all parts.
        backoff = np.where(at >= 0, 0, spread(np.log10(np.where(at[first] >= 0, 1, (1 - taken) / (1 - covered)))))
        pair = pair_keys(before, after)
        gains = _deal(pair % parts, pair=pair, gain=(np.log10(chance / single) - backoff).astype(np.float32),
                      place=np.where(at >= 0, at, len(core)).astype(np.int32))
        sums = _deal(np.full(len(first), -1), word=before[first].view(np.int64), taken=taken, covered=covered)
        return pa.concat_tables([pa.Table.from_batches([t]) for t in (gains, sums)], promote_options="default")

    weighed = spark.read.parquet(write_scratch(counted.groupBy("part").applyInArrow(
        weigh, "part long, pair array<long>, gain array<float>, place array<int>, "
               "word array<long>, taken array<double>, covered array<double>"), "pair-gains"))
    remove_scratch(spark, path)
    sums = (weighed.where("part < 0").select(F.inline(F.arrays_zip("word", "taken", "covered")))
            .groupBy(F.col("word").alias("gram")).agg(F.sum("taken").alias("taken"), F.sum("covered").alias("covered")))
    words = spark.read.parquet(write_scratch(
        words.join(sums, "gram").select("gram", "n", F.log10((1 - F.col("taken")) / (1 - F.col("covered"))).alias("backoff")),
        "word-weights"))
    remove_scratch(spark, counts_path)
    grams, backoff = _rows(words.where(F.col("n") >= least), "gram", "backoff")
    model.backoff_logs[:-1] = backoff[np.argsort(grams.view(np.uint64))]
    return model, KatzTables(words, weighed.where("part >= 0").select("part", "pair", "gain", "place"))


def _pair_gains(stored: DataFrame, model: KatzModel, pairs: DataFrame) -> DataFrame:
    """``row, gain``: what the seen ones of the pairs in ``asked`` add to the score of a row.

    Texts send their pairs to the parts that hold them.  Every part adds up what it has for a text, so that only
    sums come back, and the sums of all parts meet by blocks of texts.
    """
    parts, last = np.uint64(model.parts), (1 << BLOCK_BITS) - 1

    def ask(turn: int) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pair = pc.list_flatten(batch.column(1)).to_numpy().view(np.uint64)
                row = np.repeat(batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy())
                now = pair % parts % np.uint64(TURNS) == turn
                pair, row = pair[now], row[now]
                if len(pair):
                    yield _deal(pair % parts, pair=pair, block=row >> BLOCK_BITS, text=(row & last).astype(np.int16))

        return run

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        (pair, block, text), (known, gain, place) = _flat(asked, "pair", "block", "text"), _flat(held, "pair", "gain", "place")
        order = np.argsort(known)
        known, gain = known[order], (gain - model.backoff_logs[place])[order]
        at = nearest(known, pair)
        gains = np.where(known[at] == pair, gain[at], 0.0) if len(known) else np.zeros(len(pair))
        first = _firsts(block, text)  # the pairs of a text come together
        sums = _deal(block[first], text=text[first], gain=np.add.reduceat(gains, first) if len(first) else gains)
        return pa.Table.from_batches([sums]).rename_columns(["block", "text", "gain"])

    def add_up(sums: pa.Table) -> pa.Table:
        text, gain = _flat(sums, "text", "gain")
        present = np.unique(text)
        return pa.table({"row": (sums.column("block")[0].as_py() << BLOCK_BITS) + present.astype(np.int64),
                         "gain": np.bincount(text, gain)[present]})

    paths = []
    for turn in range(TURNS):
        asked = stored.select("row", "asked").mapInArrow(ask(turn), "part long, pair array<long>, block array<long>, text array<short>")
        paths.append(write_scratch(
            asked.groupBy("part").cogroup(pairs.where(F.col("part") % TURNS == turn).groupBy("part"))
            .applyInArrow(look_up, "block long, text array<short>, gain array<double>")
            .groupBy("block").applyInArrow(add_up, "row long, gain double"), "gains"))
    return stored.sparkSession.read.parquet(*paths).groupBy("row").agg(F.sum("gain").alias("gain"))


def _score_turn(docs: DataFrame, model: KatzModel, tables: KatzTables, *keep: str) -> str:
    """Where the scores of ``docs`` are stored."""
    fields = "n_tokens long, n_known long, base double, log double, rare array<long>, times array<long>, asked array<long>"

    @F.arrow_udf("struct<" + fields.replace(" ", ": ").replace(",:", ",") + ">")
    def local(column: pa.Array) -> pa.Array:
        out = []
        for texts in text_chunks(column):
            hashes, starts = tokens(texts)
            at = model.places(hashes)
            before = np.concatenate([[-1], at[:-1]])
            before[starts[:-1]] = model.places(np.array([END]))[0]
            core = at >= 0
            counts = np.where(core, model.counts[at], 0) if len(model.counts) else np.zeros(len(at), np.int64)
            pair = np.where(core & (before >= 0), before * len(model.words) + at, -1)
            place = nearest(model.pairs, pair)
            held = model.pairs[place] == pair if len(model.pairs) else np.zeros(len(at), bool)
            log = model.backoff_logs[before] + np.where(core, np.log10(model.word_probability(counts)), 0)
            if held.any():
                log[held] = model.pair_logs[place[held]]
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))
            previous = np.concatenate([[END], hashes[:-1]])
            asks = pa.array(np.concatenate([[0], np.cumsum(~held)])[starts], pa.int32())
            total = lambda v: np.bincount(owner, v, len(texts))
            rare = np.flatnonzero(~core)
            order = rare[np.lexsort((hashes[rare], owner[rare]))]
            h, o = hashes[order], owner[order]
            new = np.flatnonzero(np.concatenate([np.ones(min(1, len(h)), bool), (h[1:] != h[:-1]) | (o[1:] != o[:-1])]))
            cuts = pa.array(np.searchsorted(o[new], np.arange(len(texts) + 1)), pa.int32())
            out.append(pa.StructArray.from_arrays([
                pa.array(np.diff(starts)), pa.array(total(core).astype(np.int64)),
                pa.array(total(np.where(core, model.base(counts), 0))), pa.array(total(log)),
                pa.ListArray.from_arrays(cuts, pa.array(h[new].view(np.int64))),
                pa.ListArray.from_arrays(cuts, pa.array(np.diff(np.append(new, len(h))))),
                pa.ListArray.from_arrays(asks, pa.array(pair_keys(previous, hashes)[~held].view(np.int64)))],
                ["n_tokens", "n_known", "base", "log", "rare", "times", "asked"]))
        return pa.chunked_array(out, out[0].type).combine_chunks() if out else pa.array([], pa.struct([
            ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("log", pa.float64()),
            ("rare", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("asked", pa.list_(pa.int64()))]))

    path = write_scratch(
        docs.select(F.struct(*keep).alias("kept"), local("text").alias("s"))
        .select("kept", "s.*", F.monotonically_increasing_id().alias("row")), "core-scores")
    stored = docs.sparkSession.read.parquet(path)
    asked = (stored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r"))
             .select("row", F.col("r.rare").alias("gram"), F.col("r.times").alias("times")))
    n = F.coalesce("n", F.lit(0))
    left = F.when(n > RELIABLE, n - LARGE_DISCOUNT).otherwise(
        F.element_at(F.array(*map(F.lit, map(float, model.word_left))), (F.least(n, F.lit(RELIABLE)) + 1).cast("int")))
    chance = F.when(n > 0, left / max(1, model.total)).otherwise(model.unseen)
    found = (asked.join(tables.words.where(F.col("n") < MIN_SHARE * model.total), "gram", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10((n + 0.5) / (model.total + 0.5 * (model.types + 1)))).alias("base_more"),
        F.sum(F.col("times") * (F.log10(chance) + F.coalesce("backoff", F.lit(0.0)))).alias("log_more")))
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    gains = _pair_gains(stored, model, tables.pairs)
    scores = stored.drop("rare", "times", "asked").join(found, "row", "left").join(gains, "row", "left").select(
        "kept.*", "n_tokens", add("n_known", "more").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        add("base", "base_more").alias("base_score"), (add("log", "log_more") + F.coalesce("gain", F.lit(0.0))).alias("score"))
    scored = write_scratch(scores, "scores")
    remove_scratch(docs.sparkSession, path)
    return scored


def score_texts(docs: DataFrame, model: KatzModel, tables: KatzTables, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_tokens, n_known, train_tokens, base_score, score`` per row.

    A null or empty text is the end mark alone.  Without training text every score is that of unseen words.
    """
    turn = F.pmod(F.xxhash64("text"), F.lit(TURNS))
    paths = [_score_turn(docs.where(turn == i), model, tables, *keep) for i in range(TURNS)]
    return docs.sparkSession.read.parquet(*paths)


def katz_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document; a fifth of the documents is held out of training."""
    docs, held_out = read_table(spark, base_dir, "documents"), in_fold("doc_id", 5, 1)
    model, tables = fit_katz(docs.where(~held_out))
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), model, tables, "doc_id", "held_out")
