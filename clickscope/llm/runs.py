"""Periodic runs: stretches of words that repeat with a fixed period, such as looping generated text.

Every run has a root: a block of one period that is smaller than all its own endings (a Lyndon word), in some
order of the words or in the opposite one.  The longest Lyndon word at each position comes from the first phase
of Baier's suffix sorter: suffixes stand in ordered groups, the highest group is settled first, and each
settled suffix appends its word to the nearest unsettled one before it.  Extending those words to both
sides, as far as words one period apart agree, gives every run exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.text import Words, mix, split_words, text_chunks, window_hashes

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that begins at each position of ``codes``."""
    n = len(codes)
    values, first = np.unique(codes, return_inverse=True)
    group, out = first.tolist(), np.empty(n, np.int64)
    members: list[set[int]] = [set() for _ in values]
    for i, g in enumerate(group):
        members[g].add(i)
    length = [1] * len(values)
    below, above = list(range(-1, len(values) - 1)), [*range(1, len(values)), -1]
    left, settled = list(range(-1, n - 1)), bytearray(n)
    current = len(values) - 1
    while current >= 0:
        own, size = members[current], length[current]
        for i in own:
            settled[i], out[i] = 1, size
        votes: dict[int, int] = defaultdict(int)
        for i in own:
            j = left[i]
            while j >= 0 and settled[j]:
                k = left[j]
                if k >= 0 and settled[k]:
                    left[j] = left[k]
                j = k
            left[i] = j
            if j >= 0:
                votes[j] += 1
        # More copies of the settled word behind a suffix make it larger, so those groups end up higher.
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in votes.items():
            moved[times, group[j]].append(j)
        for times, old in sorted(moved, reverse=True):
            found = moved[times, old]
            if len(found) == len(members[old]):  # all that is left of the group: it keeps its place
                length[old] += times * size
                continue
            new, over = len(members), above[old]
            members[old].difference_update(found)
            members.append(set(found))
            length.append(length[old] + times * size)
            below.append(old)
            above.append(over)
            above[old] = new
            if over >= 0:
                below[over] = new
            for j in found:
                group[j] = new
        current = below[current]
    return out


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` (equally long) agree."""
    at, step = 0, 16
    while at < len(a):
        differ = a[at:at + step] != b[at:at + step]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + step, 2 * step
    return len(a)


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of ``codes``, by start and period; periods are the smallest."""
    found, n = set(), len(codes)
    for order in (codes, -codes):
        period = lyndon_lengths(order)
        # A run of three periods holds its root twice in a row.
        at = np.flatnonzero(np.arange(n) + 2 * period <= n)
        p = period[at]
        at = at[(codes[at] == codes[at + p]) & (codes[at + p - 1] == codes[at + 2 * p - 1])]
        at = at[np.lexsort((at, period[at]))]
        last, end = 0, 0
        for i, p in zip(at.tolist(), period[at].tolist()):
            if p == last and i < end:
                continue  # another root of the run before
            last, end = p, i + common_length(codes[i:n - p], codes[i + p:])
            start = i - common_length(codes[:i][::-1], codes[p:i + p][::-1])
            if end + p - start >= max(MIN_WORDS, MIN_PERIODS * p):
                found.add((start, end + p - start, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeated_stretches(words: Words) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``MIN_WORDS`` words that hold every run of the documents in ``words``.

    Any window of a third of ``MIN_WORDS`` words inside a run occurs in the run again, one period before or behind,
    so words that no repeated window covers belong to no run.
    """
    size = MIN_WORDS // MIN_PERIODS
    hashes, at = window_hashes(words.hashes()[words.codes], words.starts, size)
    hashes = hashes + mix(words.owners()[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    repeated = at[np.unique(order[np.concatenate([same, same + 1])])]
    cover = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + size, -1)
    inside = np.cumsum(cover) > 0
    edge = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
    edge = np.union1d(edge, words.starts[inside[words.starts]])
    for begin, end in zip(edge[:-1], edge[1:]):
        if inside[begin] and end - begin >= MIN_WORDS:
            yield int(begin), int(end)


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in text_chunks(batch.column(1)):
            keys = batch.column(0).slice(at, len(texts))
            at += len(texts)
            words = split_words(texts)
            drop = np.zeros(len(words.codes) + 1, np.int64)
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for begin, end in repeated_stretches(words):
                owner = int(np.searchsorted(words.starts, begin, side="right")) - 1
                for start, length, period in find_runs(words.codes[begin:end].astype(np.int64)):
                    start += begin
                    drop[start + period] += 1
                    drop[start + length] -= 1
                    found[owner].append({"start": start - int(words.starts[owner]), "length": length, "period": period})
            keep = np.cumsum(drop[:-1]) == 0
            starts = np.concatenate([[0], np.cumsum(keep)])[words.starts].astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(starts), words.dictionary.take(pa.array(words.codes[keep])))
            yield pa.RecordBatch.from_arrays([keys, pa.array(found, _RUNS), pc.binary_join(kept, " ")],
                                             ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``; other columns are left out).

    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period`` by start and period.  ``collapsed`` is the
    text with each run cut to its first period, words joined by one space.  Null and empty texts have no
    runs and collapse to an empty text; repeated rows are handled one by one.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _runs_of, f"doc_id {key}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """One row per row of :func:`collapse_runs`: how many runs, the one with most periods, and digests of runs and text.

    Ties go to the smallest start, then period.
    """
    rank = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("top", F.array_max(rank)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
