"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of edges ``u``, ``v``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    edge list never grows, and a component ends as a star around its root.
    """
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .filter("u != v").distinct())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_nearest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        known = large.join(_nearest(large), "u")
        small = (known.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
                 .unionByName(known.select("u", F.col("m").alias("v"))).distinct())
        edges = materialize(small)
        last, mark = mark, edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if mark == last:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
