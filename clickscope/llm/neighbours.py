"""Nearest neighbours by inner product: a small-world graph per shard, results merged.

Each shard of vectors gets a hierarchy of graphs, stored as flat neighbour arrays.  A search goes
down greedily from the sparse upper graph and then follows the dense one with a beam; all queries
of a block walk at once.  Vectors are lengthened by one component that makes all norms equal, so
that the largest inner product is also the closest vector and the graph stays navigable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.session import write_scratch
from clickscope.sources.tables import read_table

SHARD_ROWS, BLOCK_ROWS = 8192, 1024
#: Nearest vectors considered for links, links chosen for each node, most links of a node with those made to it.
NEAREST, CHOSEN, DEGREE = 48, 16, 32
#: The very nearest are always linked, whether or not they lie in new directions.
ALWAYS = 4
LEVEL_SHARE = 8
#: Nodes kept while searching the upper graphs, where the next one is entered, and in the lowest graph.
ENTRIES, BEAM, EXPANDED = 64, 128, 4
NEIGHBOURS = 20


def link_nodes(x: np.ndarray) -> np.ndarray:
    """Neighbour array of one graph: diverse near nodes and the reverse links, -1 where there is none."""
    n = len(x)
    near = min(NEAREST, n - 1)
    links = np.full((n, DEGREE), -1, np.int32)
    if near < 1:
        return links
    chosen = np.full((n, CHOSEN), -1, np.int32)
    for low in range(0, n, 256):
        own = np.arange(low, min(n, low + 256))
        sims = x[own] @ x.T
        sims[np.arange(len(own)), own] = -np.inf
        found = np.argpartition(-sims, near - 1, axis=1)[:, :near]
        score = np.take_along_axis(sims, found, 1)
        order = np.argsort(-score, axis=1, kind="stable")
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        among = x[found] @ x[found].transpose(0, 2, 1)
        closest = np.full(score.shape, -np.inf, np.float32)  # to a node that is already linked
        used = np.zeros(len(own), np.int64)
        for c in range(near):
            take = ((score[:, c] > closest[:, c]) | (c < ALWAYS)) & (used < CHOSEN)
            chosen[own[take], used[take]] = found[take, c]
            used[take] += 1
            closest[take] = np.maximum(closest[take], among[take, :, c])
    degree = (chosen >= 0).sum(axis=1)
    links[:, :CHOSEN] = chosen
    source = np.repeat(np.arange(n), CHOSEN)[chosen.ravel() >= 0]
    target = chosen.ravel()[chosen.ravel() >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = degree[target] + np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < DEGREE
    links[target[fits], place[fits]] = source[fits]
    return links


def build_graphs(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from dense to sparse: the nodes of each and their neighbour array (positions in that level)."""
    nodes, levels, rng = np.arange(len(x)), [], np.random.default_rng(11)
    while True:
        levels.append((nodes, link_nodes(x[nodes])))
        if len(nodes) <= 4 * LEVEL_SHARE:
            return levels
        nodes = np.sort(rng.choice(nodes, len(nodes) // LEVEL_SHARE, replace=False))


def walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``beam`` nodes for each query and their inner products, walking from ``start``."""
    q, n = len(queries), len(x)
    rows = np.arange(q)[:, None]
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True
    ids = np.full((q, beam), n, np.int64)
    sims, open_ = np.full((q, beam), -np.inf, np.float32), np.zeros((q, beam), bool)
    start = np.sort(start[:, :beam], axis=1)
    new = np.hstack([np.ones((q, 1), bool), start[:, 1:] != start[:, :-1]])
    width = start.shape[1]
    ids[:, :width] = np.where(new, start, n)
    sims[:, :width] = np.where(new, np.einsum("qd,qkd->qk", queries, x[start]), -np.inf)
    open_[:, :width] = new
    seen[rows, start] = True
    padded = np.vstack([np.where(links < 0, n, links), np.full((1, links.shape[1]), n)])
    while open_.any():
        best = np.argsort(np.where(open_, -sims, np.inf), axis=1)[:, :EXPANDED]
        source = np.where(np.take_along_axis(open_, best, 1), np.take_along_axis(ids, best, 1), n)
        np.put_along_axis(open_, best, False, 1)
        found = np.sort(padded[source].reshape(q, -1), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        found[seen[rows, found]] = n
        seen[rows, found] = True
        fresh = np.flatnonzero((found < n).any(axis=1))
        if not len(fresh):
            continue
        got = found[fresh]
        score = np.einsum("qd,qkd->qk", queries[fresh], x[np.minimum(got, n - 1)])
        score[got == n] = -np.inf
        all_ids, all_sims = np.hstack([ids[fresh], got]), np.hstack([sims[fresh], score])
        all_open = np.hstack([open_[fresh], score > -np.inf])
        top = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        ids[fresh], sims[fresh] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(all_sims, top, 1)
        open_[fresh] = np.take_along_axis(all_open, top, 1)
    return ids, sims


def search_graphs(x: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """Positions in ``x`` of the nodes found for each query; ``len(x)`` fills up short lists."""
    start = np.tile(np.arange(min(ENTRIES, len(levels[-1][0]))), (len(queries), 1))
    for depth in range(len(levels) - 1, 0, -1):
        nodes, links = levels[depth]
        ids, _ = walk(x[nodes], links, queries, start, ENTRIES)
        start = np.searchsorted(levels[depth - 1][0], nodes[np.minimum(ids, len(nodes) - 1)])
    return walk(x, levels[0][1], queries, start, BEAM)[0]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float32).reshape(len(column), -1)


def build_shards(vectors: DataFrame, longest: float) -> DataFrame:
    """One row per shard with its ids, vectors and graphs as flat arrays; ``longest`` is the largest norm."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        x = _matrix(rows.embedding)
        room = np.sqrt(np.maximum(0, longest ** 2 - (x.astype(np.float64) ** 2).sum(axis=1)))
        levels = build_graphs(np.hstack([x, room[:, None].astype(np.float32)]))
        return pd.DataFrame({"dims": [x.shape[1]], "shard": [int(rows.shard.iloc[0])],
                             "ids": [rows.vec_id.to_numpy(np.int64).tobytes()], "vectors": [x.tobytes()],
                             "nodes": [[a.astype(np.int64).tobytes() for a, _ in levels]],
                             "links": [[b.tobytes() for _, b in levels]]})

    return vectors.groupBy("dims", "shard").applyInPandas(
        build, "dims int, shard long, ids binary, vectors binary, nodes array<binary>, links array<binary>")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, x = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.float32)
            x = x.reshape(len(ids), -1)
            levels = [(np.frombuffer(a, np.int64), np.frombuffer(b, np.int32).reshape(-1, DEGREE))
                      for a, b in zip(row["nodes"], row["links"])]
            asked, queries = np.array(row["query_ids"], np.int64), np.array(row["queries"], np.float32)
            found = search_graphs(x, levels, queries)
            at = np.minimum(found, len(ids) - 1)
            score = np.einsum("qd,qkd->qk", queries.astype(np.float64), x[at].astype(np.float64))
            score[(found == len(ids)) | (ids[at] == asked[:, None])] = -np.inf
            order = np.lexsort((ids[at], -score), axis=1)[:, :NEIGHBOURS]
            score = np.take_along_axis(score, order, 1)
            held = score > -np.inf
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(asked, held.sum(axis=1))), pa.array(np.take_along_axis(ids[at], order, 1)[held]),
                pa.array(score[held])], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to 20 nearest rows of ``vectors`` for each row of ``queries``.

    Both hold ``vec_id, embedding``.  Rows that are null, all zero or hold a null or non-finite component
    take no part; vectors of another length aren't compared; a row with the query's own id is left out;
    equal scores go to the smaller id.  Of identical vectors the smallest ids are indexed, one more than
    a result can hold, which changes no result and keeps large groups of copies out of the graphs.
    """
    spark = vectors.sparkSession
    fine = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
            & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
            & F.exists("embedding", lambda v: v != 0))
    clean = lambda df: df.where(fine).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = (clean(vectors).distinct().withColumn("_copy", F.row_number().over(copies))
               .where(F.col("_copy") <= NEIGHBOURS + 1).drop("_copy").withColumn("dims", F.size("embedding")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v.cast("double") ** 2))
    rows, longest = indexed.agg(F.count("*"), F.max(norm)).first()
    shards = max(1, -(-rows // SHARD_ROWS))
    path = write_scratch(
        build_shards(indexed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))), longest or 0.0), "shards")
    asked = clean(queries).distinct().withColumn("dims", F.size("embedding"))
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("dims", "block")
             .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("q"))  # about BLOCK_ROWS rows
             .select("dims", "block", F.col("q.vec_id").alias("query_ids"), F.col("q.embedding").alias("queries")))
    pairs = (spark.read.parquet(path).join(asked, "dims")
             .repartition(min(shards * blocks, 20_000), "shard", "block").drop("dims", "shard", "block"))
    found = pairs.mapInArrow(_search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector among all vectors."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
