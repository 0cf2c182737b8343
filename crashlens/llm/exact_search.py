"""Exact top-k search by integer inner product, by narrowing score histograms.

Every candidate is scored against every query.  Instead of moving scores, each
task counts them per query in 256 equal bins, from the highest bin down to the
one in which that task alone has enough.  The sums of these histograms tell in
which bin a query's k-th highest score lies.  The next pass spreads that bin
over 256 finer ones, until a bin is a single number.  One last pass returns
the scores that reach it, and ties go to the smaller ids.

Candidates never move and are read in place.  Queries are sent to them in
parts of at most ``QUERIES_AT_ONCE`` vectors, so neither a broadcast nor the
counters of a task grow with the table; more queries mean more parts.

Defined cases: vectors that are null or hold a null or non-finite component
take no part, nor do rows with a null id; vectors of different lengths never
meet; a query never finds rows with its own id, and an id that occurs several
times asks once, with its smallest vector; fewer candidates than asked for are
all returned.  Scaled components and scores beyond 2^61 count as 2^61.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.session import materialize, new_output_path

QUERIES_AT_ONCE = 16384
BIN_BITS = 8  # 256 bins a pass
TILE = 256  # queries scored at once against one batch of candidates
LIMIT = 2 ** 61
RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"


def scaled(vector: Column, scale: int) -> Column:
    """Components as whole numbers, rounded down; null unless all are finite."""
    numbers = F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * scale))))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, numbers)


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact products of whole-number vectors; floats serve where they hold every partial sum."""
    largest = np.abs(queries.astype(float)).sum(axis=1).max() * np.abs(candidates.astype(float)).max()
    for kind, exact in ((np.float32, 2 ** 24), (np.float64, 2 ** 53)):
        if largest < exact:
            return (queries.astype(kind) @ candidates.astype(kind).T).astype(np.int64)
    return np.clip(queries.astype(object) @ candidates.astype(object).T, -LIMIT, LIMIT).astype(np.int64)


def _scores(ids: np.ndarray, queries: np.ndarray, batches: Iterator[pa.RecordBatch]):
    """First query of a tile, the tile's scores against a batch, the batch's ids, and which pairs count."""
    for batch in batches:
        if batch.num_rows:
            found = batch["id"].to_numpy()
            vectors = batch["numbers"].flatten().to_numpy().reshape(batch.num_rows, -1)
            for start in range(0, len(ids), TILE):
                own = ids[start:start + TILE]
                other = np.ones((len(own), len(found)), bool)
                at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                same = np.flatnonzero(own[at] == found)
                other[at[same], same] = False
                yield start, inner_products(queries[start:start + TILE], vectors), found, other


def _histograms(ids: np.ndarray, queries: np.ndarray, low: np.ndarray, wanted: np.ndarray, shift: int) -> Callable:
    """Counts scores from ``low`` on in bins of ``2 ** shift``, highest first until ``wanted`` are reached."""
    bins = 1 << BIN_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ids), bins), np.int64)
        for start, scores, _, other in _scores(ids, queries, batches):
            rows = slice(start, start + len(scores))
            place = (scores - low[rows, None]) >> shift
            other &= (place >= 0) & (place < bins)
            place += np.arange(len(scores))[:, None] * bins
            counts[rows] += np.bincount(place[other], minlength=len(scores) * bins).reshape(-1, bins)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < wanted[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(place, pa.int32()), pa.array(counts[query, place])],
            names=["query", "bin", "n"])

    return count


def _reaching(ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Callable:
    """Scores of at least ``least``; of each batch's no more than the ``k`` best per query, ties by id."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, scores, found, other in _scores(ids, queries, batches):
            query, at = np.nonzero(other & (scores >= least[start:start + len(scores), None]))
            score = scores[query, at]
            order = np.lexsort((found[at], -score, query))
            query, at, score = query[order], at[order], score[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[start + query[first]]), pa.array(found[at[first]]), pa.array(score[first])],
                names=["query_id", "vec_id", "score"])

    return select


def kth_scores(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, largest: float, k: int) -> np.ndarray:
    """Each query's k-th highest score, or the least possible one where there are fewer candidates.

    ``largest`` bounds the components of the candidates.
    """
    bound = int(min(LIMIT, np.abs(queries.astype(float)).sum(axis=1).max() * largest + 1))
    low, wanted = np.full(len(ids), -bound, np.int64), np.full(len(ids), k, np.int64)
    few = np.zeros(len(ids), bool)
    shift = -(-(2 * bound).bit_length() // BIN_BITS) * BIN_BITS
    while shift > 0:
        shift -= BIN_BITS
        counts = (candidates.mapInArrow(_histograms(ids, queries, low, wanted, shift), "query int, bin int, n bigint")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n")).toPandas().sort_values(["query", "bin"]))
        table = np.zeros((len(ids), 1 << BIN_BITS), np.int64)
        table[counts["query"], counts["bin"]] = counts["n"]
        reached = table[:, ::-1].cumsum(axis=1)[:, ::-1]
        few |= reached[:, 0] < wanted
        # Of the bins from which on enough scores lie above, the highest holds the k-th.
        place = np.maximum((reached >= wanted[:, None]).sum(axis=1) - 1, 0)
        wanted = np.where(few, 0, wanted - (reached - table)[np.arange(len(ids)), place])
        low += place << shift
    return np.where(few, -LIMIT, low)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
           vector: str = "embedding", queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` highest scores.

    Components are multiplied by ``scale`` and rounded down before scoring.
    """
    spark = vectors.sparkSession

    def numbers(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(vec_id).cast("bigint").alias("id"), scaled(F.col(vector), scale).alias("numbers")
                           ).filter("id IS NOT NULL AND numbers IS NOT NULL AND size(numbers) > 0")

    candidates = materialize(numbers(vectors))
    asked = materialize(numbers(queries).groupBy("id").agg(F.min("numbers").alias("numbers")))
    largest = {r["width"]: float(r["largest"]) for r in candidates.groupBy(F.size("numbers").alias("width")).agg(
        F.max(F.greatest(F.array_max("numbers"), -F.array_min("numbers"))).alias("largest")).collect()}
    found = [spark.createDataFrame([], RESULT)]
    for width, n_queries in asked.groupBy(F.size("numbers")).count().collect():
        if width not in largest:
            continue
        n_parts = -(-n_queries // queries_at_once)
        path = new_output_path(spark, "top-scores")
        same = candidates.filter(F.size("numbers") == width)
        for part in range(n_parts):
            rows = asked.filter((F.size("numbers") == width) & (F.pmod(F.xxhash64("id"), F.lit(n_parts)) == part)
                                ).toArrow().sort_by("id")
            if rows.num_rows:
                ids = rows["id"].to_numpy()
                wanted = rows["numbers"].combine_chunks().flatten().to_numpy().reshape(len(ids), width)
                least = kth_scores(same, ids, wanted, largest[width], k)
                same.mapInArrow(_reaching(ids, wanted, least, k), "query_id bigint, vec_id bigint, score bigint"
                                ).write.mode("append").parquet(path)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        found.append(spark.read.parquet(path).withColumn("rank", rank).filter(F.col("rank") <= k)
                     .select("query_id", "rank", "vec_id", "score"))
    return reduce(DataFrame.unionByName, found)


def run_exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest scores of every fiftieth vector among the whole ``embeddings`` table."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(vectors, vectors.filter("vec_id % 50 = 0"))


TOP_SCORES_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS numbers
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id, CAST(row_number() OVER best AS INTEGER) AS rank, c.vec_id,
       CAST(list_dot_product(q.numbers::DOUBLE[], c.numbers::DOUBLE[]) AS BIGINT) AS score
FROM v q JOIN v c ON c.vec_id <> q.vec_id
WHERE q.vec_id % 50 = 0
WINDOW best AS (PARTITION BY q.vec_id ORDER BY list_dot_product(q.numbers::DOUBLE[], c.numbers::DOUBLE[]) DESC, c.vec_id)
QUALIFY rank <= 5
"""
