"""Spatial crash clusters and significance tests of crash rates.

Clusters: located crashes are snapped to a square grid and counted per
cell (one aggregation; a location holding a third of all crashes collapses
to one row in the partial aggregate).  Cells with at least ``min_crashes``
are dense; dense cells that touch (eight-neighbourhood) form one cluster.
Components are found by min-label propagation over the cell table, which
is bounded by the map area over the cell size, not by the crash volume;
each round is a neighbour exchange plus a pointer jump (a cell also takes
the label its label's cell holds), checkpointed to keep the lineage short.

Tests: for each weather measure, crashes per observed hour at the ideal
reading against all other hours, and the 2020 rate against the earlier
one.  With c crashes over h hours per group, the counts are compared with
the conditional test of two Poisson rates: given c_a + c_b, c_a is
binomial with p = h_a / (h_a + h_b) under equal rates; the statistic is its
normal approximation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.measures import safe_ratio
from crashlens.plans.crashes import clean_crashes_from
from crashlens.plans.exposure import crashes_per_hour, ideal_vs_other_rate
from crashlens.plans.weather import hourly_weather_from
from crashlens.session import materialize

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def dense_cells(c: DataFrame, cell_deg: float, min_density: float) -> DataFrame:
    """Crash count, injuries and coordinate sums per grid cell with at least ``min_density``
    times the crashes of an average occupied cell."""
    located = c.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = located.groupBy(F.floor(F.col("lon") / cell_deg).alias("cx"),
                            F.floor(F.col("lat") / cell_deg).alias("cy")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("injured").alias("injured"),
        F.sum("lat").alias("sum_lat"), F.sum("lon").alias("sum_lon"))
    average = cells.agg(F.avg("n").alias("average"))
    return cells.join(F.broadcast(average), F.col("n") >= min_density * F.col("average")).drop("average")


def connected_cells(cells: DataFrame) -> DataFrame:
    """Adds ``label``: the smallest cell id of the cell's eight-connected component."""
    cell_id = F.col("cx") * F.lit(1 << 31) + F.col("cy")
    nodes = materialize(cells.select("cx", "cy", cell_id.alias("id")))
    labels = nodes.select("cx", "cy", F.col("id").alias("label"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    while True:  # labels only fall, so this ends
        # every cell offers its label to its eight neighbours
        offers = (labels.select("cx", "cy", "label", F.explode(offsets).alias("o"))
                  .select((F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
                          "label"))
        best = (labels.unionByName(offers.join(nodes.select("cx", "cy"), ["cx", "cy"], "left_semi"))
                .groupBy("cx", "cy").agg(F.min("label").alias("label")))
        # pointer jumping: also take the label that the label's own cell holds,
        # so labels travel along chains in logarithmically many rounds
        hop = best.join(nodes.select("id", "cx", "cy"), ["cx", "cy"]).select(
            F.col("id").alias("label"), F.col("label").alias("_hop"))
        best = materialize(best.join(hop, "label", "left").select(
            "cx", "cy", F.least("label", F.coalesce("_hop", "label")).alias("label")))
        changed = best.join(labels.withColumnRenamed("label", "old"), ["cx", "cy"]) \
                      .where(F.col("label") != F.col("old")).limit(1).count()
        labels = best
        if not changed:
            break
    return cells.join(labels, ["cx", "cy"])


def crash_location_clusters(c: DataFrame, cell_deg: float = 0.002, min_density: float = 4.0) -> DataFrame:
    """Clusters of dense, touching grid cells, largest first.

    One row per cluster: crashes, injuries, cells, crash-weighted centre and
    bounding box, with ``rank`` 1 for the cluster holding most crashes.
    """
    cells = connected_cells(dense_cells(c, cell_deg, min_density))
    out = cells.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n"), F.sum("injured").alias("injured"),
        (F.sum("sum_lat") / F.sum("n")).alias("center_lat"), (F.sum("sum_lon") / F.sum("n")).alias("center_lon"),
        (F.min("cy") * cell_deg).alias("min_lat"), ((F.max("cy") + 1) * cell_deg).alias("max_lat"),
        (F.min("cx") * cell_deg).alias("min_lon"), ((F.max("cx") + 1) * cell_deg).alias("max_lon"))
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "label"))
    return out.select(rank.alias("rank"), F.col("label").alias("cluster_id"), "n", "injured", "n_cells",
                      "center_lat", "center_lon", "min_lat", "max_lat", "min_lon", "max_lon")


def run_crash_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_location_clusters(clean_crashes_from(spark, data_dir))


# ------------------------------------------------------------------ tests

def normal_two_sided_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|)) via the Abramowitz-Stegun 7.1.26 erfc approximation (|error| < 1.5e-7)."""
    x = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return poly * F.exp(-x * x)


def rate_test(a_crashes: Column, a_hours: Column, b_crashes: Column, b_hours: Column) -> dict[str, Column]:
    """Conditional two-sample Poisson rate test, normal approximation."""
    n = a_crashes + b_crashes
    p = safe_ratio(a_hours, a_hours + b_hours)
    z = F.try_divide(a_crashes - n * p, F.sqrt(n * p * (F.lit(1.0) - p)))
    return {"rate_ratio": F.try_divide(safe_ratio(a_crashes, a_hours), safe_ratio(b_crashes, b_hours)),
            "z": z, "p_value": normal_two_sided_p(z)}


def weather_effect_tests(c: DataFrame, h: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Do crash rates per observed hour differ at ideal weather, or after 2020?"""
    ideal = ideal_vs_other_rate(c, h)
    pairs = (ideal.groupBy("measure").agg(
        F.max(F.when(F.col("ideal"), F.col("crashes"))).alias("crashes_a"),
        F.max(F.when(F.col("ideal"), F.col("hours"))).alias("hours_a"),
        F.max(F.when(~F.col("ideal"), F.col("crashes"))).alias("crashes_b"),
        F.max(F.when(~F.col("ideal"), F.col("hours"))).alias("hours_b"))
        .select(F.concat(F.lit("ideal "), F.col("measure")).alias("test"), F.lit("ideal").alias("group_a"),
                F.lit("other").alias("group_b"), "crashes_a", "hours_a", "crashes_b", "hours_b"))
    per = crashes_per_hour(c).select("ts", "crashes")
    hours = h.select("ts").join(per, "ts", "left").select(
        (F.year("ts") == 2020).alias("after"), F.coalesce("crashes", F.lit(0)).alias("crashes"))
    period = hours.agg(
        F.sum(F.when(F.col("after"), F.col("crashes")).otherwise(0)).alias("crashes_a"),
        F.count_if(F.col("after")).alias("hours_a"),
        F.sum(F.when(~F.col("after"), F.col("crashes")).otherwise(0)).alias("crashes_b"),
        F.count_if(~F.col("after")).alias("hours_b")).select(
        F.lit("period").alias("test"), F.lit("2020").alias("group_a"), F.lit("before").alias("group_b"),
        "crashes_a", "hours_a", "crashes_b", "hours_b")
    both = pairs.unionByName(period).select(
        "test", "group_a", "group_b", *[F.col(x).cast("bigint").alias(x) for x in
                                        ("crashes_a", "hours_a", "crashes_b", "hours_b")])
    stats = rate_test(F.col("crashes_a").cast("double"), F.col("hours_a").cast("double"),
                      F.col("crashes_b").cast("double"), F.col("hours_b").cast("double"))
    return both.select(
        "test", "group_a", "group_b", "crashes_a", "hours_a",
        safe_ratio(F.col("crashes_a"), F.col("hours_a")).alias("rate_a"), "crashes_b", "hours_b",
        safe_ratio(F.col("crashes_b"), F.col("hours_b")).alias("rate_b"),
        stats["rate_ratio"].alias("rate_ratio"), stats["z"].alias("z"), stats["p_value"].alias("p_value"),
        F.coalesce(stats["p_value"] < alpha, F.lit(False)).alias("significant"))


def run_weather_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_effect_tests(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))

