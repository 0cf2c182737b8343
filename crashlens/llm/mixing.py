"""Mixing sources to target word counts by entropy balancing.

Each document gets a repeat rate.  Among all rates whose words add up to the
source's target, entropy balancing takes those closest to one.  Changing a
document costs as much as its own words plus a typical document's, so the
solution is an exponential tilt ``min(cap, exp(dual * size / (size + mean)))``
with one dual value per source.  Newton steps on all sources at once find the
duals: every step is one aggregation over counts of equal sizes, not over
documents.  Rates are then rounded into whole copies.

Defined cases: null sources are one source, last in order; documents without
words are kept once and take no part in the balance; repeated rows are
documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import broadcast_if_small
from crashlens.session import materialize

MAX_REPEATS = 3
TOLERANCE = 1e-4
ROWS_PER_DRAW = 10_000


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Target words per source from weights that repeat over the sorted sources.

    ``sizes`` holds one row per source with its ``source_size``.  A source
    stops at ``cap`` times its size; what it cannot take goes to the others
    by weight.  Filling the sources in order of size per weight gives the
    final share directly: levels fall from the first source that is not
    full, so the highest level that leaves its source open is the one.
    """
    every = Window.partitionBy()
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = (sizes
              .withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("_weight", share)
              .withColumn("_full", F.col("source_size") * F.lit(float(cap))))
    before = Window.orderBy(F.col("_full") / F.col("_weight"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("_full").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    open_level = F.when(F.col("_full") / F.col("_weight") >= F.col("_level"), F.col("_level"))
    return (ranked.withColumn("_level", level)
            .withColumn("_final", F.max(open_level).over(every))
            .select("source", "source_size",
                    F.least("_full", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_full"))).alias("target")))


def _rate(cap: float) -> Column:
    # exp() is cut off where it passes the cap anyway, so it never overflows.
    return F.least(F.lit(float(cap)), F.exp(F.least(F.col("dual") * F.col("tilt"), F.lit(50.0))))


def balance(cells: DataFrame, targets: DataFrame, cap: float, tolerance: float = TOLERANCE,
            max_steps: int = 60) -> DataFrame:
    """Newton iterations for the dual value of every source.

    ``cells`` counts documents (``n``) per source and size, with their
    ``tilt``.  A step that leaves the known bracket of a source is replaced by
    its midpoint, so every source converges.
    """
    state = materialize(targets.select(
        "source", "target", F.lit(0.0).alias("dual"), F.lit(-1e4).alias("low"), F.lit(1e7).alias("high")))
    words = F.col("n") * F.col("size") * F.col("rate")
    for _ in range(max_steps):
        at = (cells.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
              .select("s.*", "c.n", "c.size", "c.tilt").withColumn("rate", _rate(cap)))
        stepped = (at.groupBy("source", "target", "dual", "low", "high")
                   .agg(F.sum(words).alias("taken"),
                        F.sum(F.when(F.col("rate") < cap, words * F.col("tilt")).otherwise(0.0)).alias("slope"))
                   .withColumn("low", F.when(F.col("taken") < F.col("target"), F.col("dual")).otherwise(F.col("low")))
                   .withColumn("high", F.when(F.col("taken") >= F.col("target"), F.col("dual")).otherwise(F.col("high")))
                   # The logarithm of the words taken is nearly linear in the dual.
                   .withColumn("newton", F.col("dual") + F.try_divide(
                       F.col("taken") * F.ln(F.col("target") / F.greatest("taken", F.lit(1e-300))), F.col("slope")))
                   .withColumn("off", F.abs(F.col("taken") / F.col("target") - 1)))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        stepped = materialize(stepped.select(
            "source", "target", F.when(F.col("off") <= tolerance, F.col("dual"))
            .when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2).alias("dual"),
            "low", "high", "off"))
        state = stepped.drop("off")
        if (stepped.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return state.select("source", "dual")


def _round_source(cells: pd.DataFrame, cap: int) -> pd.DataFrame:
    """Whole copies per size: each size also settles what larger sizes left over."""
    cells = cells.sort_values("size", ascending=False)
    left, copies = 0.0, []
    for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
        left += size * n * rate
        take = int(min(max(round(left / size), 0), cap * n))
        left -= take * size
        copies.append(take)
    return cells.assign(copies=np.array(copies, dtype=np.int64))[["source", "size", "n", "copies"]]


def mix_sources(docs: DataFrame, weights: Sequence[float], cap: int = MAX_REPEATS, doc_id: str = "doc_id",
                source: str = "source", size: str = "size", seed: int = 29) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and the ``copies`` of each row the mix takes (replacing such columns).

    ``size`` names a column of word counts.  A source's sizes are rounded in
    one task; there are as many as distinct document lengths, however many
    documents it has.
    """
    counts = materialize(docs.groupBy(F.col(source).alias("source"), F.col(size).alias("size"))
                         .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = materialize(source_targets(totals, weights, cap))
    mean = counts.agg(F.sum(F.col("size") * F.col("n")) / F.greatest(F.sum("n"), F.lit(1))).first()[0] or 1.0
    cells = counts.filter("size > 0").withColumn("tilt", F.col("size") / (F.col("size") + F.lit(float(mean))))
    duals = balance(cells, targets.filter("target > 0"), cap)

    rated = (cells.alias("c").join(duals.alias("d"), F.col("c.source").eqNullSafe(F.col("d.source")))
             .select("c.source", "size", "n", _rate(cap).alias("rate")))
    rounded = rated.groupBy("source").applyInPandas(
        lambda cell: _round_source(cell, cap), "source string, size bigint, n bigint, copies bigint")
    plan = materialize(rounded.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
                       .select(F.col("t.source").alias("plan_source"), F.col("size").alias("plan_size"), "n", "copies"))

    # Documents of equal size in a source share its copies; who gets one more is drawn by
    # hash, within groups of bounded size.
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(source).alias("source"),
                       F.col(size).alias("size"))
    groups = F.greatest(F.lit(1), F.ceil(F.coalesce("n", F.lit(1000 * ROWS_PER_DRAW)) / ROWS_PER_DRAW))
    same = Window.partitionBy("source", "size", "draw")
    order = [F.xxhash64("id", F.lit(seed)), F.col("id")]
    extra = F.round((F.col("copies") % F.col("n")) / F.col("n") * F.count(F.lit(1)).over(same))
    copies = F.floor(F.col("copies") / F.col("n")) + (F.col("place") <= F.col("extra")).cast("int")
    settled = (rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("plan_source"))
                         & (F.col("size") == F.col("plan_size")), "left")
               .withColumn("draw", F.pmod(F.xxhash64(F.lit(seed), "id"), groups))
               .withColumn("place", F.row_number().over(same.orderBy(*order))).withColumn("extra", extra)
               .select("row", "source", F.coalesce(copies, F.lit(1)).cast("int").alias("copies")))
    wide = broadcast_if_small(targets.select(F.col("source").alias("of"), "source_size", "target"))
    added = ["source_size", "target", "copies"]
    return (settled.join(wide, F.col("source").eqNullSafe(F.col("of")))
            .select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *added))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes the whole ``documents`` table to source weights 5, 2, 1 in turn."""
    docs = (spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", "source", word_count().alias("size")))
    return (mix_sources(docs, weights=(5, 2, 1))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
