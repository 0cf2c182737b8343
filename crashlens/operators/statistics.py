"""Distribution statistics on long ``(group..., value)`` frames.

Most statistics here take a long frame: one row per (group keys, value).
Grouping by the keys lets Spark spread measures and populations over tasks,
and every aggregate is a built-in one with partial aggregation.  Exact
quantiles and ranks count the smaller values of every value: values are dealt
out by range, so that each task counts its own range and adds what the ranges
before it hold.  No task keeps all values of a group, however many differ.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import broadcast_if_small
from crashlens.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
            name: str = "measure", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and measure (NULL values kept)."""
    return df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures]) \
             .unpivot(list(ids), list(measures), name, value)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL when undefined.

    Built from ``covar_samp`` and ``stddev_samp`` with ``try_divide`` because
    the built-in ``corr`` fails on a constant column under ANSI mode.
    """
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))


def _pairs(cols: Sequence[str], ordered: bool, diagonal: bool) -> list[tuple[str, str]]:
    out = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if (ordered and (diagonal or i != j)) or (not ordered and i < j):
                out.append((x, y))
    return out


def pearson_pairs(df: DataFrame, cols: Sequence[str], ordered_pairs: bool = True,
                  with_n: bool = True, drop_constant: bool = True,
                  diagonal: bool = True) -> DataFrame:
    """Pairwise-complete Pearson correlations in long form ``(x, y[, n], value)``.

    All pairs are computed in one aggregation pass.  Undefined correlations
    (fewer than two complete rows, or a constant column) are left out.
    """
    pairs = _pairs(cols, ordered_pairs, diagonal)
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs.append(pearson(F.col(x), F.col(y)).alias(f"_c{i}"))
        if with_n:
            aggs.append(F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull()).alias(f"_n{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, (x, y) in enumerate(pairs):
        fields = [F.lit(x).alias("x"), F.lit(y).alias("y")]
        if with_n:
            fields.append(F.col(f"_n{i}").alias("n"))
        fields.append(F.col(f"_c{i}").alias("value"))
        entries.append(F.struct(*fields))
    out = wide.select(F.explode(F.array(*entries)).alias("p")).select("p.*")
    if drop_constant:
        out = out.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return out


def running_counts(values: DataFrame, by: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Each distinct ``value`` per group with its count ``n`` and the count ``before`` it of smaller ones.

    ``weight`` names a column that says how often a row counts.  Missing
    values are left out; the keys ``by`` must not be NULL.
    """
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = values.where(F.col(value).isNotNull()).groupBy(*by, value).agg(n.cast("bigint").alias("n"))
    ranged = materialize(counts.repartitionByRange(*by, value).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*by, "_range").agg(F.sum("n").alias("_size"))
               .select(*by, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")))
    smaller = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(broadcast_if_small(offsets), [*by, "_range"])
            .select(*by, value, "n", (F.col("_offset") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).alias("before")))


def exact_quantiles(values: DataFrame, by: Sequence[str], value: str = "value", weight: str | None = None,
                    shares: Sequence[float] = QUARTILES) -> DataFrame:
    """Total count ``n`` and ``quantiles`` per group, interpolated linearly at 0-based position p*(n-1).

    Groups without any value are absent.
    """
    placed = running_counts(values, by, value, weight)
    totals = placed.groupBy(*by).agg(F.sum("n").alias("_total"))
    placed = placed.join(broadcast_if_small(totals), list(by))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("before") <= place) & (place < F.col("before") + F.col("n")), F.col(value)))

    places = [F.lit(float(p)) * (F.col("_total") - 1) for p in shares]
    found = placed.groupBy(*by, "_total").agg(
        *[at(f(place)).alias(f"_{name}{i}") for i, place in enumerate(places) for name, f in (("low", F.floor), ("high", F.ceil))])
    quantiles = [F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (place - F.floor(place))
                 for i, place in enumerate(places)]
    return found.select(*by, F.col("_total").alias("n"), F.array(*quantiles).alias("quantiles"))


def spearman_pairs(df: DataFrame, cols: Sequence[str], row_id: str) -> DataFrame:
    """Spearman correlation of each ordered pair, diagonal included.

    Ranks are taken over the rows where both values are present, ties share
    their average rank.  Rows are counted per pair of values first, and ranks
    come from the running counts of either side.
    """
    upper = _pairs(cols, ordered=False, diagonal=False) + [(c, c) for c in cols]
    entries = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                        F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
               for x, y in upper]
    cells = (df.select(row_id, F.explode(F.array(*entries)).alias("p")).select("p.*")
             .where(F.col("xv").isNotNull() & F.col("yv").isNotNull())
             .groupBy("x", "y", "xv", "yv").agg(F.count(F.lit(1)).alias("w")))
    cells = materialize(cells)
    sides = cells.select("x", "y", "w", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(side).alias("v")) for side in ("xv", "yv")])).alias("s")).select("x", "y", "w", "s.*")
    ranks = materialize(running_counts(sides, ["x", "y", "side"], "v", "w").select(
        "x", "y", "side", "v", (F.col("before") + (F.col("n") + 1) / 2.0).alias("rank")))
    for side in ("xv", "yv"):
        own = ranks.where(F.col("side") == side).select("x", "y", F.col("v").alias(side), F.col("rank").alias(f"r{side}"))
        cells = cells.join(broadcast_if_small(own), ["x", "y", side])
    # Ranks average (n + 1) / 2, whatever the ties.
    totals = cells.groupBy("x", "y").agg(F.sum("w").alias("n"))
    off = {side: F.col(f"r{side}") - (F.col("n") + 1) / 2.0 for side in ("xv", "yv")}
    sums = (cells.join(broadcast_if_small(totals), ["x", "y"]).groupBy("x", "y", "n").agg(
        *[F.sum(F.col("w") * off[a] * off[b]).alias(name) for name, a, b in (
            ("_xy", "xv", "yv"), ("_xx", "xv", "xv"), ("_yy", "yv", "yv"))]))
    half = sums.select("x", "y", "n", F.try_divide(F.col("_xy"), F.sqrt(F.col("_xx")) * F.sqrt(F.col("_yy"))).alias("value"))
    mirrored = half.where(F.col("x") != F.col("y")).select(
        F.col("y").alias("x"), F.col("x").alias("y"), "n", "value")
    out = half.unionByName(mirrored)
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def describe_long(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max per group.

    Quartile p interpolates linearly at 0-based position p*(n-1).
    """
    v = F.col(value)
    out = long.groupBy(*by).agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
                                F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = exact_quantiles(long, by, value).select(*by, F.col("quantiles").alias("_q"))
    out = out.join(broadcast_if_small(quartiles), list(by), "left")
    return out.select(*by, "n", "mean", "sd", "min",
                      F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"),
                      F.get("_q", 2).alias("q3"), "max")


def quartiles_long(long: DataFrame, by: Sequence[str], value: str = "value",
                   accuracy: int | None = None) -> DataFrame:
    """Quartiles per group; exact, or rank-bounded approximate with ``accuracy``.

    With ``accuracy`` the answer is an actual value whose rank is within
    ``n / accuracy`` of the exact position (Greenwald-Khanna summary), in
    memory bounded by the accuracy rather than the data.
    """
    if accuracy is None:
        out = exact_quantiles(long, by, value).withColumnRenamed("quantiles", "_q")
    else:
        out = long.groupBy(*by).agg(F.count(value).alias("n"), F.percentile_approx(value, list(QUARTILES), accuracy).alias("_q"))
    return out.select(*by, "n", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"),
                      F.get("_q", 2).alias("q3"))


# ------------------------------------------------------------------ bins

def bin_edges(stats: DataFrame, k: int, lo: str = "a", hi: str = "b") -> DataFrame:
    """Adds the equal-width edge parameters to a frame holding min ``a`` / max ``b``.

    A constant range is first widened by 0.1% of |a| each way (0.001 at 0);
    the first edge is then lowered by 0.1% of the range.
    """
    a, b = F.col(lo), F.col(hi)
    pad = F.when(a == 0, F.lit(0.001)).otherwise(F.abs(a) * 0.001)
    a2 = F.when(a == b, a - pad).otherwise(a)
    b2 = F.when(a == b, b + pad).otherwise(b)
    return stats.withColumn("_a", a2).withColumn("_b", b2).withColumn("_k", F.lit(k))


def edge(j: Column) -> Column:
    """Edge j of the equal-width grid set up by :func:`bin_edges`: a + j*(b-a)/k."""
    return F.col("_a") + j * (F.col("_b") - F.col("_a")) / F.col("_k")


def bin_index(v: Column, k: int) -> Column:
    """Number of inner edges e_1..e_(k-1) strictly below ``v``: intervals are (lo, hi]."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(k - 1)) if k > 1 else F.array().cast("array<int>"),
                       F.lit(0), lambda acc, j: acc + F.when(edge(j) < v, 1).otherwise(0))


def bin_domain(params: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """One row per bin 0..k-1 with lo, hi and mid (rounded half to even)."""
    rows = params.select(*by, "_a", "_b", "_k", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bin"))
    lo = F.when(F.col("bin") == 0, F.col("_a") - (F.col("_b") - F.col("_a")) * 0.001).otherwise(edge(F.col("bin")))
    hi = edge(F.col("bin") + 1)
    return rows.select(*by, "_a", "_b", "_k", F.col("bin").cast("int").alias("bin"),
                       lo.alias("lo"), hi.alias("hi"),
                       F.bround((lo + hi) / 2, 2).alias("mid"))


# --------------------------------------------------------------- density

def bandwidth(n: Column, sd: Column, q1: Column, q3: Column) -> Column:
    """Rule-of-thumb Gaussian bandwidth 1.06*s*n^-0.2, s = min(sd, IQR/1.34).

    Falls back to sd, then |q1|, then 1 when the spread is zero.
    """
    s = F.least(sd, (q3 - q1) / 1.34)
    s = F.when(s.isNull() | (s == 0), sd).otherwise(s)
    s = F.when(s.isNull() | (s == 0), F.abs(q1)).otherwise(s)
    s = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
    return F.lit(1.06) * s * F.pow(n.cast("double"), F.lit(-0.2))


def gaussian_density(weighted: DataFrame, params: DataFrame, by: Sequence[str],
                     steps: int = 100) -> DataFrame:
    """Gaussian kernel density on a fixed grid per group.

    ``weighted`` holds (by..., v, w): distinct values with their counts.
    ``params`` holds (by..., n, h, lo, hi): count, bandwidth and extent.
    Each value row emits one partial term per grid point; the terms are
    summed by a partially aggregated ``groupBy``, so the expansion never
    crosses a shuffle.
    """
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    x = F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / F.lit(steps - 1)
    terms = (weighted.join(F.broadcast(params), list(by))
             .select(*by, "v", "w", "n", "h", "lo", "hi",
                     F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("j"))
             .select(*by, "j", x.alias("x"), "n", "h",
                     (F.col("w") * F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2)).alias("t")))
    out = terms.groupBy(*by, "j").agg(F.first("x").alias("x"), F.sum("t").alias("s"),
                                      F.first("n").alias("n"), F.first("h").alias("h"))
    return out.select(*by, F.col("j").cast("int").alias("j"), "x",
                      (F.col("s") * norm / (F.col("n") * F.col("h"))).alias("density"))


# ----------------------------------------------------------- fits, bands

def linear_fit(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Unweighted least-squares line per group with fitted values at min and max x."""
    out = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"))
    return out.select(*by, "n", "slope", "intercept", "x_min", "x_max",
                      (F.col("intercept") + F.col("slope") * F.col("x_min")).alias("y_at_min"),
                      (F.col("intercept") + F.col("slope") * F.col("x_max")).alias("y_at_max"))


def zscore_bands(df: DataFrame, value: str, k: float = 2.0) -> DataFrame:
    """Z-score from the mean and sample sd of the non-null values, bands at mean ± k·sd."""
    stats = F.broadcast(df.agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd")))
    out = df.crossJoin(stats)
    z = F.try_divide(F.col(value) - F.col("mean"), F.col("sd"))
    return (out.withColumn("z", z)
               .withColumn("band_lo", F.col("mean") - k * F.col("sd"))
               .withColumn("band_hi", F.col("mean") + k * F.col("sd"))
               .withColumn("outlier", F.abs(F.col("z")) > k))
