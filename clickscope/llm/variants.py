"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

Every beginning of a word is a node of a trie, and every ending a node of the trie of the reversed
words.  Both tries are numbered.  A word that lacks the letter at one position is then a pair of whole
numbers (node before the gap, node behind it), whatever its length.  Two words with the same pair differ in
that letter alone; a word whose own two halves make the pair lacks it.  So equal pairs give exactly the near words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import remove_scratch, write_scratch

#: Runs of Latin letters, with those of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words numbered by one task, and sampled words for each boundary between tasks.
PART_WORDS, SAMPLE = 200_000, 50
#: A pair of nodes is met by a whole word, or by one that has another letter there; the letter
#: counts as ``LAST`` unless it is repeated behind the gap, as removing either of the two gives the same word.
WHOLE, LAST, REPEATED = 0, 1, 2


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: runs of letters in ``text`` with A-Z in lower case, and how often each occurs.

    Null and empty texts hold no words; repeated rows count each time.  Shorter and rarer words are left out.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    written = runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return (written.groupBy(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def shared_length(a: str, b: str) -> int:
    """How many letters ``a`` and ``b`` have in common at their beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def boundary_paths(bounds: list[str]) -> list[tuple[str, list[int]]]:
    """The node numbers along each of the ascending ``bounds``; the root is 0."""
    paths, last, path, made = [], "", [0], 0
    for word in bounds:
        keep = shared_length(last, word)
        new = len(word) - keep
        path = path[:keep + 1] + list(range(made + 1, made + new + 1))
        made, last = made + new, word
        paths.append((word, path))
    return paths


def number_nodes(words: DataFrame, column: str, nodes: str, place: str) -> DataFrame:
    """Add ``nodes``, the trie nodes from the root to each string of ``column``, and its ``place`` in code-point order.

    Strings are unique and not null.  They are dealt into alphabetical parts, each numbered by one task.
    A node that several parts share lies on the path to a boundary between them, and those paths are numbered before.
    """
    parts = words.count() // PART_WORDS
    # One boundary for each part, so this is small beside the table.
    sample = sorted(r[0] for r in words.select(column).orderBy(F.xxhash64(column)).limit(SAMPLE * parts).collect())
    paths = boundary_paths(sorted({sample[i * len(sample) // (parts + 1)] for i in range(1, parts + 1)} if parts else []))
    bounds = np.array([word for word, _ in paths], object)

    @F.arrow_udf("int")
    def part_of(strings: pa.Array) -> pa.Array:
        values = strings.to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, values, side="right").astype(np.int32))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, last, path = None, 0, "", [0]
        for batch in batches:
            found, places = [], []
            for word, own in zip(batch.column(column).to_pylist(), batch.column("_part").to_pylist()):
                if own != part:
                    part, made, last, path, row = own, (own + 1) << 36, "", [0], own << 36
                    edges = paths[max(own - 1, 0):own + 1]
                keep = shared_length(last, word)
                for edge, known in edges:
                    if (n := shared_length(edge, word)) > keep:
                        keep, path = n, known
                new = len(word) - keep
                path = path[:keep + 1] + list(range(made, made + new))
                made, last, row = made + new, word, row + 1
                found.append(path)
                places.append(row)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.int64())],
                [*batch.schema.names[:-1], nodes, place])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return (words.withColumn("_part", part_of(column)).repartition("_part").sortWithinPartitions("_part", column)
            .mapInArrow(walk, f"{schema}, `{nodes}` array<long>, `{place}` long"))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``before, behind, role, n, place`` for every position of every word."""
    for batch in batches:
        before = batch.column("prefixes").flatten().to_numpy()
        sizes = batch.column("prefixes").value_lengths().to_numpy().astype(np.int64)  # letters and one
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # The ending behind position i of a word of m letters has m - i letters.
        behind = batch.column("suffixes").flatten().to_numpy()[(2 * ends - sizes - 1)[owner] - np.arange(len(owner))]
        letters = np.frombuffer("".join(w + "\0" for w in batch.column("word").to_pylist()).encode("utf-32-le"), "<u4")
        at = np.flatnonzero(letters)  # every position but the end of a word
        role = np.where(letters[at] == letters[at + 1], REPEATED, LAST)
        rows = np.concatenate([np.arange(len(owner)), at])
        yield pa.RecordBatch.from_arrays(
            [pa.array(before[rows]), pa.array(np.concatenate([behind, behind[at + 1]])),
             pa.array(np.concatenate([np.full(len(owner), WHOLE), role]).astype(np.int32)),
             *(batch.column(c).take(pa.array(owner[rows])) for c in ("n", "place"))],
            ["before", "behind", "role", "n", "place"])


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, n_near, n, back`` of the words in each pair of nodes, which come sorted: the whole word, then by count."""
    held = np.zeros((5, 0), np.int64)
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.hstack([held, [c.to_numpy().astype(np.int64) for c in batch.columns]])
        new = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
        cut = rows.shape[1] if batch is None else int(new[-1]) if len(new) else 0  # the last pair may go on
        rows, held = rows[:, :cut], rows[:, cut:]
        if not cut:
            continue
        begin = np.append(0, new[new < cut])
        size = np.diff(begin, append=cut)
        owner = np.repeat(np.arange(len(begin)), size)
        _, _, role, n, place = rows
        at, last, whole = np.arange(cut), role == LAST, role[begin] == WHOLE
        top = begin + whole  # the commonest of the words with a letter between the nodes
        count = size[owner] - 1 - (whole[owner] & ~last)
        beside = np.where(at == top[owner], at + 1, top[owner])
        best = np.where(size[owner] - whole[owner] > 1, np.minimum(beside, cut - 1), begin[owner])
        shorter = last & whole[owner]
        rank = n[begin[owner]] - n[best], place[best] - place[begin[owner]]
        best = np.where(shorter & ((rank[0] > 0) | ((rank[0] == 0) & (rank[1] > 0))), begin[owner], best)
        # The whole word has as near words only those whose letter is not repeated.
        count[begin[whole]] = np.add.reduceat(last.astype(np.int64), begin)[whole]
        best[begin[whole]] = np.minimum(np.minimum.reduceat(np.where(last, at, cut - 1), begin)[whole], cut - 1)
        some = count > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (place, count, n[best], -place[best])],
                                         ["place", "n_near", "n", "back"])


def near_words(numbered: DataFrame) -> DataFrame:
    """``place, n_near, best``: how many near words a word has, and the commonest (``n``, minus its place).

    Words without any are left out.  The words of one pair differ in a single letter, so there are no more
    of them than letters; each takes the count and the best of the others, and no pairs of words are made.
    """
    return (numbered.mapInArrow(_node_pairs, "before long, behind long, role int, n long, place long")
            .repartition("before", "behind")
            .sortWithinPartitions("before", "behind", F.col("role") != WHOLE, F.desc("n"), "place")
            .mapInArrow(_nearest, "place long, n_near long, n long, back long")
            .groupBy("place").agg(F.sum("n_near").alias("n_near"), F.max(F.struct("n", "back")).alias("best")))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (unique ``word`` with its count ``n``).

    ``form`` is the commonest near word (ties: first in code-point order) if it occurs at least ``ratio`` times
    as often, else null; ``root`` is the last word reached by following forms, or the word itself.
    """
    if ratio < 2:
        raise ValueError("a ratio of 2 or more is needed, so that following forms comes to an end")
    spark = words.sparkSession
    words = spark.read.parquet(write_scratch(words.select("word", F.col("n").cast("long")), "word-counts"))
    words = number_nodes(words, "word", "prefixes", "place")
    turned = number_nodes(words.withColumn("turned", F.reverse("word")), "turned", "suffixes", "turned_place")
    numbered = spark.read.parquet(write_scratch(turned.drop("turned", "turned_place"), "word-nodes"))
    own = numbered.select("place", "word", "n")
    known = spark.read.parquet(write_scratch(
        own.join(near_words(numbered), "place", "left")
        .withColumn("best", F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")))
        .select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                (-F.col("best.back")).alias("form_place"), F.col("best.n").alias("form_n")), "near-words"))

    # Counts at least double from form to form, and each turn doubles the steps taken: a handful of turns.
    path = write_scratch(known.where("form_place is not null").select("place", F.col("form_place").alias("root")), "forms")
    while True:
        steps = spark.read.parquet(path)
        further = steps.select(F.col("place").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        after = write_scratch(steps.join(further, "root", "left")
                              .select("place", F.coalesce("next", "root").alias("root")), "forms")
        remove_scratch(spark, path)
        path = after

    def named(place: str, name: str) -> DataFrame:
        return own.select(F.col("place").alias(place), F.col("word").alias(name))

    return (known.join(steps, "place", "left").withColumnRenamed("root", "root_place")
            .join(named("form_place", "form"), "form_place", "left")
            .join(named("root_place", "root"), "root_place", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
