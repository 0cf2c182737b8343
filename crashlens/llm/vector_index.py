"""Approximate nearest neighbours by inner product over sharded HNSW graphs.

Vectors are spread over shards by hash.  Each shard gets a hierarchical
navigable small-world graph: every vector is on the ground layer, a thinning
random part on each layer above, and on each layer a vector links to near but
mutually distant ones.  Links are flat arrays of row numbers, so a graph is a
few binary columns and one search advances a whole block of queries at once.
Every query block visits every shard, and the shards' results are merged.

Equal vectors are one node with the smallest ids it could ever return, so
copies neither crowd the graph nor lengthen a task.

Defined cases: vectors that are null, zero or hold a null or non-finite
component take no part; vectors of different lengths never meet; equal scores
go to the smaller id; fewer candidates than asked for are all returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.session import materialize

SHARD_ROWS = 16384
QUERY_BLOCK = 8192
LINKS = 32  # per vector on upper layers; twice as many on the ground
CANDIDATES = 128  # nearest vectors that links are chosen from
BEAM = 128  # best vectors a search keeps track of
STEP = 4  # vectors a search follows at a time


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_links(vectors: np.ndarray, links: int) -> np.ndarray:
    """Row numbers each vector links to on one layer, padded with -1.

    A near vector is passed over when one already chosen is nearer to it than
    the vector itself; places left free go to the nearest passed over.  Links
    are then made mutual, the nearest winning where there are too many.
    """
    n = len(vectors)
    width = min(CANDIDATES, n - 1)
    if width < 1:
        return np.full((n, links), -1, np.int32)
    chosen = []
    for start in range(0, n, 256):
        own = np.arange(start, min(n, start + 256))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        top = np.argpartition(-near, width - 1, axis=1)[:, :width]
        score = np.take_along_axis(near, top, 1)
        order = np.argsort(-score, axis=1, kind="stable")
        top, score = np.take_along_axis(top, order, 1), np.take_along_axis(score, order, 1)
        between = np.matmul(vectors[top], vectors[top].transpose(0, 2, 1))
        kept = np.zeros(top.shape, bool)
        for c in range(width):
            rival = np.where(kept, between[:, :, c], -np.inf).max(axis=1)
            kept[:, c] = (rival < score[:, c]) & (kept.sum(axis=1) < links // 2)
        first = np.argsort(~kept, axis=1, kind="stable")[:, :links // 2]
        pairs = np.stack([np.repeat(own, first.shape[1]), np.take_along_axis(top, first, 1).ravel()])
        chosen.append(np.vstack([pairs, np.take_along_axis(score, first, 1).ravel()]))
    source, target, score = np.concatenate(chosen, axis=1)
    source, target = np.concatenate([source, target]).astype(int), np.concatenate([target, source]).astype(int)
    _, once = np.unique(source * n + target, return_index=True)
    source, target, score = source[once], target[once], np.concatenate([score, score])[once]
    order = np.lexsort((-score, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    table = np.full((n, links), -1, np.int32)
    fits = place < links
    table[source[fits], place[fits]] = target[fits]
    return table


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for all queries at once: rows and scores, best first, -1 for none."""
    count, rows = len(queries), np.arange(len(queries))[:, None]
    # One more column and row take the padding.
    seen = np.zeros((count, len(vectors) + 1), bool)
    best = np.full((count, beam), -1)
    best[:, :entries.shape[1]] = entries
    scores = np.where(best >= 0, np.einsum("qd,qbd->qb", queries, vectors[best]), -np.inf)
    seen[rows, best] = True
    open_ = best >= 0
    while open_.any():
        step = np.argsort(np.where(open_, -scores, np.inf), axis=1, kind="stable")[:, :STEP]
        follow = np.where(np.take_along_axis(open_, step, 1), np.take_along_axis(best, step, 1), -1)
        np.put_along_axis(open_, step, False, 1)
        found = np.where(follow[:, :, None] >= 0, links[follow], -1).reshape(count, -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        score = np.where(found >= 0, np.einsum("qd,qbd->qb", queries, vectors[found]), -np.inf)
        best, scores = np.concatenate([best, found], 1), np.concatenate([scores, score], 1)
        open_ = np.concatenate([open_, found >= 0], 1)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        best, scores, open_ = (np.take_along_axis(a, order, 1) for a in (best, scores, open_))
    return best, scores


def build_graph(vectors: np.ndarray, seed: int = 11) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Row order, and per layer (ground first) its links; layer ``l`` holds the first rows of that order."""
    levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
    order = np.argsort(-levels, kind="stable")
    sizes = [max(1, int((levels >= level).sum())) for level in range(levels.max() + 1)]
    placed = vectors[order]
    return order, [choose_links(placed[:size], LINKS if level else 2 * LINKS) for level, size in enumerate(sizes)]


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    entries = np.zeros((len(queries), 1), int)
    for links in reversed(layers[1:]):
        entries, _ = search_layer(vectors[:len(links)], links, queries, entries, min(beam, 16))
    return search_layer(vectors, layers[0], queries, entries, beam)[0]


def build_index(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                max_k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard with its vectors, their ids and the graph's layers.

    ``max_k`` is the largest number of neighbours a search may ask for.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).filter(usable(F.col("vector")))
    # No result needs more than the max_k + 1 smallest ids of one vector; Spark applies this limit before the exchange.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = materialize(rows.withColumn("place", place).filter(F.col("place") <= max_k + 1)
                        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    n_shards = max(1, -(-nodes.count() // shard_rows))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(shard["vector"].to_numpy()).astype(np.float64)
        order, layers = build_graph(data.astype(np.float32))
        return pd.DataFrame({
            "width": [data.shape[1]], "shard": shard["shard"].iloc[:1].to_numpy(), "vectors": [data[order].tobytes()],
            "ids": [[shard["ids"].iloc[i] for i in order]], "layers": [[links.tobytes() for links in layers]]})

    return materialize(
        nodes.withColumn("width", F.size("vector"))
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(n_shards)).cast("int"))
        .groupBy("width", "shard")
        .applyInPandas(build, "width int, shard int, vectors binary, ids array<array<bigint>>, layers array<binary>"))


def search(index: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
           beam: int = BEAM, block_rows: int = QUERY_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest found, never the query's own row."""
    asked = (queries.select(F.col(vec_id).alias("query_id"), F.col(vector).alias("vector"))
             .filter(usable(F.col("vector"))).withColumn("width", F.size("vector")))
    n_blocks = max(1, -(-asked.count() // block_rows))
    shards = index.select(F.col("width").alias("width"), F.col("shard").alias("shard"))
    blocked = (asked.join(F.broadcast(shards), "width")
               .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int")))
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def visit(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            graph = shard.iloc[0]
            vectors = np.frombuffer(graph["vectors"], np.float64).reshape(-1, graph["width"])
            sizes = [2 * LINKS, *[LINKS] * (len(graph["layers"]) - 1)]
            layers = [np.frombuffer(links, np.int32).reshape(-1, size) for links, size in zip(graph["layers"], sizes)]
            padded = vectors.astype(np.float32)
            for start in range(0, len(block), 256):
                part = block.iloc[start:start + 256]
                wanted = np.stack(part["vector"].to_numpy()).astype(np.float64)
                near = search_graph(padded, layers, wanted.astype(np.float32), max(beam, k + 1))
                scores = np.where(near >= 0, np.einsum("qd,qbd->qb", wanted, vectors[near]), -np.inf)
                for query, rows, score in zip(part["query_id"], near, scores):
                    top = np.argsort(-score, kind="stable")[:k + 1]
                    hits = [(-s, i) for s, r in zip(score[top], rows[top]) if r >= 0
                            for i in graph["ids"][r] if i != query]
                    found += [(query, i, -s) for s, i in sorted(hits)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["width", "shard", "block"]
    found = blocked.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(
        lambda block, shard: visit(shard, block), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among the whole ``embeddings`` table."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"))
