"""Documents whose five-word shingles overlap: an exact similarity join with signature trees.

Documents with equal shingle sets are joined first.  The others meet in groups that share one of
several minimum hashes: two sets with a similarity of 0.75 miss each other in all of them with a
chance of 0.25 ** ROUTES.  Inside a group a signature tree (nodes with OR-combined bitmaps and
size ranges) is joined with itself; pairs of nodes that can't reach the overlap, or whose
documents are connected already, are left out, and what remains is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.components import connected_components
from clickscope.llm.idfilter import maybe_among
from clickscope.llm.text import mix, release_memory, split_words, text_chunks, window_hashes
from clickscope.session import write_scratch
from clickscope.sources.tables import read_table

SHINGLE = 5
MIN_PERCENT = 75
#: Minimum hashes of a document, and how many of them the first pass uses; it links most copies at little cost.
ROUTES, FIRST_ROUTES = 14, 2
#: Groups with more documents or shingles are dealt into parts of about this size; see ``link_documents``.
GROUP_SIZE, GROUP_SHINGLES = 2000, 4_000_000
LEAF, FANOUT = 8, 8
SETS_AT_ONCE = 500_000
#: Text bytes whose shingles are made at once; words and hashes take many times this room.
SHINGLED_BYTES = 2 << 20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each non-null text; a text under five words is one shingle."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()[words.codes]
    windows, at = window_hashes(hashes, words.starts, SHINGLE)
    cuts = np.searchsorted(at, words.starts)
    for i, count in enumerate(words.counts()):
        if count >= SHINGLE:
            yield np.unique(windows[cuts[i]:cuts[i + 1]])
        elif count:
            own = hashes[words.starts[i]:words.starts[i + 1]]
            yield window_hashes(own, np.array([0, count]), count)[0] + np.uint64(count)
        else:
            yield np.zeros(0, np.uint64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    odd = mix(np.arange(1, ROUTES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        at = 0
        for texts in text_chunks(batch.column(1), SHINGLED_BYTES):
            keys = batch.column(0).slice(at, len(texts))
            at += len(texts)
            sizes, sums, checks, routes = [], [], [], []
            for s in shingle_sets(texts):
                sizes.append(len(s))
                sums.append(int(s.sum().astype(np.int64)) if len(s) else None)
                checks.append(int(mix(s).sum().astype(np.int64)) if len(s) else None)
                routes.append(np.array([(s * m).min() for m in odd]).view(np.int64) if len(s) else [])
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(checks, pa.int64()),
                 pa.array(routes, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "sum", "check", "routes"])


def _packer(wanted: Callable[[pa.Array], np.ndarray]) -> Callable:
    """Compresses the texts of ``wanted`` ids; they take half the room of their shingle hashes.  Null without words."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            batch, at = batch.filter(pa.array(wanted(batch.column(0)))), 0
            for texts in text_chunks(batch.column(1)):
                keys = batch.column(0).slice(at, len(texts))
                at += len(texts)
                rows = [pack(t) if (t := text.strip()) else None for text in texts.cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([keys, pa.array(rows, pa.binary())], ["id", "packed"])

    return packed


def _with_sets(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows of ``batch`` with shingle sets in place of packed texts, made for about ``SETS_AT_ONCE`` shingles at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    turn = np.cumsum(batch.column("n").to_numpy()) // SETS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        *columns, packed = (c.to_pylist() for c in batch.slice(low, high - low).columns)
        texts = pa.array([unpack(t) for t in packed], pa.binary()).cast(pa.string())
        yield from zip(*columns, shingle_sets(texts))


class SignatureTree:
    """A tree over sets sorted by size; each node ORs the bitmaps of its sets and keeps their size range."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sets, self.sizes = sets, sizes
        bits = 1 << min(16, max(8, int(4 * sizes[-1]).bit_length()))
        packed = np.empty((len(sets), bits // 8), np.uint8)
        for i, s in enumerate(sets):  # one at a time, as a map takes eight times its room before it is packed
            one = np.zeros(bits, bool)
            one[s & np.uint64(bits - 1)] = True
            packed[i] = np.packbits(one)
        packed = packed.view(np.uint64)
        # A shared bit stands for one shared shingle, plus at most those that collide within a set.
        extra = sizes - np.bitwise_count(packed).sum(axis=1, dtype=np.int64)
        low = np.arange(len(sets))
        self.levels = [(low, low + 1, packed, sizes, sizes, extra)]
        while len(self.levels[-1][0]) > 1:
            low, high, packed, least, most, extra = self.levels[-1]
            cut = np.arange(0, len(low), LEAF if len(self.levels) == 1 else FANOUT)
            ends = np.append(cut[1:], len(low)) - 1
            self.levels.append((low[cut], high[ends], np.bitwise_or.reduceat(packed, cut), least[cut], most[ends],
                                np.maximum.reduceat(extra, cut)))

    def links(self, labels: np.ndarray) -> list[tuple[int, int]]:
        """Pairs that connect sets with different ``labels`` (changed in place); no more than needed."""
        found, stack = [], [(len(self.levels) - 1, 0, 0)]
        while stack:
            depth, a, b = stack.pop()
            low, high, packed, least, most, extra = self.levels[depth]
            if depth and labels[low[a]] == labels[low[b]]:
                own = labels[low[a]]
                if (labels[low[a]:high[a]] == own).all() and (labels[low[b]:high[b]] == own).all():
                    continue
            if depth == 0:
                if a != b and labels[a] != labels[b] and self.similar(a, b):
                    found.append((a, b))
                    labels[labels == labels[b]] = labels[a]
                continue
            step = LEAF if depth == 1 else FANOUT
            below = self.levels[depth - 1]
            first = np.arange(a * step, min((a + 1) * step, len(below[0])))
            second = np.arange(b * step, min((b + 1) * step, len(below[0])))
            shared = np.bitwise_count(below[2][first][:, None] & below[2][second][None]).sum(axis=2, dtype=np.int64)
            most_overlap = shared + np.minimum(below[5][first][:, None], below[5][second][None])
            total = below[3][first][:, None] + below[3][second][None]
            fits = (100 + MIN_PERCENT) * most_overlap >= MIN_PERCENT * total
            fits &= 100 * below[4][first][:, None] >= MIN_PERCENT * below[3][second][None]
            fits &= 100 * below[4][second][None] >= MIN_PERCENT * below[3][first][:, None]
            if a == b:
                fits = np.triu(fits, 1 if depth == 1 else 0)
            stack += [(depth - 1, int(first[i]), int(second[j])) for i, j in zip(*np.nonzero(fits))]
        return found

    def similar(self, a: int, b: int) -> bool:
        both = np.concatenate([self.sets[a], self.sets[b]])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= MIN_PERCENT * (int(self.sizes[a]) + int(self.sizes[b]) - shared)


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows that have the same ``key`` and ``part``."""

    def join(rows: list[tuple]) -> list[tuple[int, int]]:
        rows = sorted({r[2]: r for r in rows}.values(), key=lambda r: r[3])
        if len(rows) < 2:
            return []
        ids = [r[2] for r in rows]
        tree = SignatureTree([r[5] for r in rows], np.array([r[3] for r in rows]))
        return [(ids[a], ids[b]) for a, b in tree.links(np.array([r[4] for r in rows]))]

    group, found = [], []
    for batch in batches:
        for row in _with_sets(batch):
            if group and group[0][:2] != row[:2]:
                found += join(group)
                group = []
            group.append(row)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])
        found = []
        release_memory()
    found = join(group)
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _joined(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links found in the groups ``key, part`` of ``members``, stored.

    Only texts of documents in a group are sent, compressed, and their sets are made where groups are joined.
    """
    packed = (texts.mapInArrow(_packer(maybe_among(members.select("id"))), "id long, packed binary")
              .where("packed is not null"))
    links = (members.join(packed, "id").select("key", "part", "id", "n", "label", "packed")
             .repartition("key", "part").sortWithinPartitions("key", "part")
             .mapInArrow(_group_links, "a long, b long"))
    return members.sparkSession.read.parquet(write_scratch(links, "tree-links"))


def _worth_comparing(members: DataFrame) -> DataFrame:
    """Members whose group has a document of another ``label`` and of similar enough size.

    Sizes of similar documents differ by a third at most, so they lie in the same size class or in neighbouring ones.
    """
    members = members.withColumn("size_class", F.floor(F.log("n") / math.log(1.34)))
    beside = F.explode(F.array(*(F.col("size_class") + i for i in (-1, 0, 1))))
    others = (members.groupBy("key", "size_class").agg(F.min("label").alias("l"), F.max("label").alias("m"))
              .select("key", "l", "m", beside.alias("size_class"))
              .groupBy("key", "size_class").agg(F.min("l").alias("l"), F.max("m").alias("m")).where("l <> m"))
    return members.join(others.select("key", "size_class"), ["key", "size_class"], "left_semi").drop("size_class")


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id`` a whole number, ``text``).

    Null and empty texts have no shingles and are linked with nothing; a null ``doc_id`` has a null
    component.  Groups above ``GROUP_SIZE`` are dealt into parts by hash, differently for each route.  A first pass
    joins the groups of a few routes part by part; every group that still holds several components is then joined
    part against part, so no link is lost and no task holds a whole group.  ``docs`` is read up to three times:
    pass a stored table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    same = ["n_shingles", "sum", "check"]
    stored = spark.read.parquet(write_scratch(texts.mapInArrow(
        _fingerprints, "doc_id long, n_shingles long, sum long, check long, routes array<long>"), "fingerprints"))
    distinct = spark.read.parquet(write_scratch(
        stored.where("doc_id is not null and n_shingles > 0").groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.first("routes").alias("routes")), "distinct-sets"))

    routed = distinct.select("id", F.col("n_shingles").alias("n"), F.posexplode("routes").alias("route", "least"))
    routed = routed.select("id", "n", "route", F.xxhash64("route", "least").alias("key"))
    # Groups with the same members are joined once: equal in size, ends and two independent hashes of all ids.
    who = [F.count("*").alias("size"), F.min("id").alias("least_id"), F.max("id").alias("most_id"),
           F.sum(F.xxhash64("id") % (1 << 40)).alias("who"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("also")]
    groups = (routed.groupBy("route", "key").agg(*who, F.sum("n").alias("shingles")).where("size > 1")
              .groupBy("size", "least_id", "most_id", "who", "also", "shingles")
              .agg(F.min(F.struct("route", "key")).alias("g")).select("size", "shingles", "g.*"))
    parts = F.ceil(F.greatest(F.col("size") / GROUP_SIZE, F.col("shingles") / GROUP_SHINGLES)).cast("int")
    members = spark.read.parquet(write_scratch(
        routed.join(groups.select("route", "key", parts.alias("parts")), ["route", "key"])
        .withColumn("part", F.pmod(F.xxhash64("id", "key"), F.col("parts")).cast("int")), "groups"))
    first = members.where(F.col("route") < FIRST_ROUTES)
    first = spark.read.parquet(write_scratch(_worth_comparing(first.withColumn("label", F.col("id"))), "first-groups"))
    links = _joined(first, texts)
    component = connected_components(links)

    rest = members.where((F.col("route") >= FIRST_ROUTES) | (F.col("parts") > 1))
    labelled = (rest.join(component, "id", "left")
                .withColumn("label", F.coalesce("component", "id")).drop("component"))
    paired = (_worth_comparing(labelled)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("part", F.least("part", "other") * F.col("parts") + F.greatest("part", "other")))
    paired = spark.read.parquet(write_scratch(paired.drop("other"), "open-groups"))
    if not paired.isEmpty():
        component = connected_components(links.union(_joined(paired, texts)))

    named = (distinct.join(component, "id", "left")
             .select(*same, F.coalesce("component", "id").alias("component_id")))
    return (stored.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def shingle_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return link_documents(read_table(spark, base_dir, "documents"))
