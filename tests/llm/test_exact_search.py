"""Exact top-k search against scoring every pair."""

import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from crashlens.llm import exact_search

SCHEMA = "vec_id bigint, embedding array<double>"


def _expected(rows, k):
    usable = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    asked = {}
    for i, v in usable:
        if i % 50 == 0:
            asked[i] = min(v, asked.get(i, v))
    out = []
    for q, v in asked.items():
        hits = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q and len(w) == len(v))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(hits[:k], 1)]
    return sorted(out)


def _found(spark, rows, **options):
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({n: F.lit(-1) for n in ("id", "numbers", "rank", "score")})
    return sorted(map(tuple, exact_search.search(vectors, vectors.filter("vec_id % 50 = 0"), **options).collect()))


def test_scores_ranks_and_ties_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(700, 6)).round(1).tolist())]
    common = [0.5, -0.5, 1.0, 0.0, 2.0, 0.25]
    rows += [(1000 + i, common) for i in range(350)]  # a third of the rows are one vector
    rows += [(None, common), (2000, None), (2050, [float("nan")] * 6), (2100, [1.0, None]), (2150, [float("inf")] * 6),
             (2200, []), (2250, [0.0] * 6), (2300, [1.0, 2.0]), (2301, [3.0, -1.0]), (50, common), (50, common)]
    assert _found(spark, rows) == _expected(rows, 5)
    assert _found(spark, rows, k=3, queries_at_once=4) == _expected(rows, 3)


def test_large_numbers_stay_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate((rng.normal(size=(120, 5)) * 10 ** rng.integers(0, 6, (120, 1))).tolist())]
    assert _found(spark, rows) == _expected(rows, 5)
    huge = _found(spark, [(50, [1e300, 1e300]), (51, [1e30, 1.0]), (52, [-1e30, 0.0]), (53, [0.0, 0.0])])
    assert huge == [(50, 1, 51, exact_search.LIMIT), (50, 2, 53, 0), (50, 3, 52, -exact_search.LIMIT)]


def test_no_rows(spark):
    assert _found(spark, []) == [] and _found(spark, [(1, [1.0])]) == [] and _found(spark, [(50, [1.0])]) == []


def test_against_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{folder}/embeddings.parquet')")
    expected = con.execute(exact_search.TOP_SCORES_SQL).fetchall()
    assert sorted(map(tuple, exact_search.run_exact_search(spark, folder).collect())) == sorted(expected)
