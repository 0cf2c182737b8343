"""Distributed point-in-polygon assignment and polygon metrics.

Assignment never pairs every point with every polygon.  Polygon edges are
cut into a grid: a cell keeps the edges that pass through it, and of those to
its right no more than the even-odd rule needs.  Cells without either cannot
contain the polygon and are absent.  Points then find their cell with an
equi-join and run the even-odd test on a handful of edges.

The index depends only on the polygons.  It is broadcast when an upper
bound on its size, computed from the polygons, is small, so the point rows
are never shuffled: a location holding a third
of all rows costs no more than any other.  Beyond the bound the join falls
back to a shuffle on the cell key, where AQE splits skewed cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.geometry import polygon_edges, ring_moments, strictly_inside
from crashlens.operators.joins import broadcast_if_small

# Broadcast the region index only while it holds at most this many edges.
INDEX_MAX_EDGES = 2_000_000


@dataclass(frozen=True)
class Grid:
    x0: float
    y0: float
    size: float

    def cell(self, x, y):
        return (F.floor((x - F.lit(self.x0)) / F.lit(self.size)),
                F.floor((y - F.lit(self.y0)) / F.lit(self.size)))


def region_parts(regions: DataFrame, pos: str) -> DataFrame:
    """One row per polygon part: (pos, part, edges, bounding box)."""
    parts = regions.select(F.col(pos).alias("region_pos"),
                           F.posexplode("geometry").alias("part", "polygon"))
    parts = parts.select("region_pos", "part", polygon_edges(F.col("polygon")).alias("edges"))
    xs = F.transform("edges", lambda e: F.least(e["x1"], e["x2"]))
    xe = F.transform("edges", lambda e: F.greatest(e["x1"], e["x2"]))
    ys = F.transform("edges", lambda e: F.least(e["y1"], e["y2"]))
    ye = F.transform("edges", lambda e: F.greatest(e["y1"], e["y2"]))
    return parts.select("region_pos", "part", "edges",
                        F.array_min(xs).alias("min_x"), F.array_max(xe).alias("max_x"),
                        F.array_min(ys).alias("min_y"), F.array_max(ye).alias("max_y"))


def choose_grid(parts: DataFrame, cells_per_side: int = 64) -> Grid:
    """Grid over the polygons' joint extent (one small aggregate to the driver)."""
    r = parts.agg(F.min("min_x").alias("a"), F.min("min_y").alias("b"),
                  F.max("max_x").alias("c"), F.max("max_y").alias("d")).first()
    if r["a"] is None:
        return Grid(0.0, 0.0, 1.0)
    span = max(r["c"] - r["a"], r["d"] - r["b"])
    size = span / cells_per_side if span > 0 else 1.0
    return Grid(float(r["a"]), float(r["b"]), float(size))


def _banded_edges(parts: DataFrame, grid: Grid) -> DataFrame:
    """Every edge once per grid row that it reaches, with its first and last cell there."""
    eps = grid.size * 1e-6
    edges = parts.select("region_pos", "part", F.explode("edges").alias("edge"))
    low = grid.cell(F.least("edge.x1", "edge.x2") - eps, F.least("edge.y1", "edge.y2") - eps)
    high = grid.cell(F.greatest("edge.x1", "edge.x2") + eps, F.greatest("edge.y1", "edge.y2") + eps)
    return edges.select("region_pos", "part", "edge", low[0].alias("first"), high[0].alias("last"),
                        F.explode(F.sequence(low[1], high[1])).alias("cy"))


def region_index(regions: DataFrame, pos: str, grid: Grid | None = None,
                 cells_per_side: int = 64) -> tuple[DataFrame, Grid]:
    """Grid index: one row per cell with its candidate polygon parts.

    A candidate has the edges that pass through the cell.  Of the edges right
    of the cell only their ends count for the even-odd rule, and ends that
    two of them share cancel out.  What is left are a few ``turns``: heights
    below which being inside and outside swap.  So a cell deep inside a
    polygon holds no edge at all, however detailed the outline is.
    Candidates are sorted by region position so the first hit wins.
    """
    parts = region_parts(regions, pos)
    grid = grid or choose_grid(parts, cells_per_side)
    eps = grid.size * 1e-6
    banded = _banded_edges(parts, grid)
    keys = ["cx", "cy", "region_pos", "part"]
    near = banded.select(F.explode(F.sequence("first", "last")).alias("cx"), *keys[1:], "edge",
                         F.lit(None).cast("double").alias("turn"))
    # Half the margin by which edges enter a row, so that both edges of every end counted are there.
    bottom = F.lit(grid.y0) + F.col("cy") * F.lit(grid.size) - eps / 2
    top = F.lit(grid.y0) + (F.col("cy") + 1) * F.lit(grid.size) + eps / 2
    ends = (banded.select("region_pos", "part", "cy", "first", F.explode(F.array("edge.y1", "edge.y2")).alias("y"))
            .where(F.col("y") >= bottom)
            .withColumn("turn", F.when(F.col("y") > top, float("inf")).otherwise(F.col("y")))
            .groupBy("region_pos", "part", "cy", "turn")
            .agg(F.sort_array(F.collect_list("first"), asc=False).alias("firsts")))
    # An edge lies right of all cells before its first.  Outlines are closed, so ends come in pairs,
    # and only between the first cells of a pair does one of them count alone.
    alone = F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size("firsts") - 2, F.lit(0)), F.lit(2)), lambda i: F.when(
        F.get("firsts", i) > F.get("firsts", i + 1), F.sequence(F.get("firsts", i + 1), F.get("firsts", i) - 1))
        .otherwise(F.array().cast("array<bigint>"))))
    turns = ends.select(F.explode(alone).alias("cx"), *keys[1:], F.lit(None).cast(near.schema["edge"].dataType).alias("edge"), "turn")
    index = (near.unionByName(turns).repartition("cx", "cy").groupBy(*keys)
             .agg(F.collect_list("edge").alias("edges"), F.collect_list("turn").alias("turns"))
             .groupBy("cx", "cy")
             .agg(F.sort_array(F.collect_list(F.struct("region_pos", "part", "edges", "turns"))).alias("cands")))
    return index, grid


def index_size_bound(regions: DataFrame, pos: str, grid: Grid) -> int:
    """Upper bound on the edges and turns that the grid index holds, from the polygons alone.

    One small aggregation over the polygons, so the index itself is built only
    once, inside the broadcast.
    """
    parts = region_parts(regions, pos)
    passed = _banded_edges(parts, grid).agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0
    cx0, cy0 = grid.cell(F.col("min_x"), F.col("min_y"))
    cx1, cy1 = grid.cell(F.col("max_x"), F.col("max_y"))
    covered = parts.agg(F.sum((cx1 - cx0 + 2) * (cy1 - cy0 + 2))).first()[0] or 0
    # Two edges that meet have first cells no further apart than the longer one reaches.
    return int(3 * passed + covered)


def assign_region(points: DataFrame, regions: DataFrame, lon: str = "lon", lat: str = "lat",
                  pos: str = "district_pos", out: str | None = None,
                  cells_per_side: int = 64) -> DataFrame:
    """Adds ``out``: the lowest region position whose geometry strictly contains
    the point (boundary and holes are outside).  NULL when no region contains
    it or a coordinate is missing.  Row count and order of ``points`` are kept.
    """
    out = out or pos
    grid = choose_grid(region_parts(regions, pos), cells_per_side)
    index, _ = region_index(regions, pos, grid=grid)
    index = broadcast_if_small(index, max_rows=INDEX_MAX_EDGES, n_rows=index_size_bound(regions, pos, grid))
    cx, cy = grid.cell(F.col(lon), F.col(lat))
    keyed = points.withColumn("_cx", cx).withColumn("_cy", cy)
    joined = keyed.join(index.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy"),
                        ["_cx", "_cy"], "left")
    px, py = F.col(lon), F.col(lat)
    hits = F.filter("cands", lambda c: strictly_inside(c["edges"], px, py, F.size(F.filter(c["turns"], lambda y: y > py))))
    found = F.when(px.isNotNull() & py.isNotNull(), F.array_min(F.transform(hits, lambda c: c["region_pos"])))
    return joined.withColumn(out, found).drop("_cx", "_cy", "cands")


def polygon_metrics(regions: DataFrame, pos: str) -> DataFrame:
    """Planar area (outer rings add, holes subtract, parts add) and the
    area-weighted centroid of every region, in squared degrees and degrees."""
    rings = (regions.select(F.col(pos), F.explode("geometry").alias("polygon"))
                    .select(pos, F.posexplode("polygon").alias("ring_no", "ring"))
                    .select(pos, "ring_no", ring_moments(F.col("ring")).alias("m")))
    sign = F.when(F.col("ring_no") == 0, 1.0).otherwise(-1.0)
    w = sign * F.col("m.a")
    agg = rings.groupBy(pos).agg(F.sum(w).alias("area"),
                                 F.sum(w * F.col("m.cx")).alias("_mx"),
                                 F.sum(w * F.col("m.cy")).alias("_my"))
    return agg.select(pos, "area", F.try_divide(F.col("_mx"), F.col("area")).alias("centroid_lon"),
                      F.try_divide(F.col("_my"), F.col("area")).alias("centroid_lat"))


def apportion_area(metrics: DataFrame, total_km2: float) -> DataFrame:
    """Area share of each region and a known total area split in proportion."""
    total = F.broadcast(metrics.agg(F.sum("area").alias("_total")))
    out = metrics.crossJoin(total).withColumn("area_share", F.try_divide(F.col("area"), F.col("_total")))
    return out.withColumn("area_km2", F.col("area_share") * F.lit(total_km2)).drop("_total")
