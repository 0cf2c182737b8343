"""Planar geometry as column expressions.

Geometries are ``array<array<array<array<double>>>>``: polygons, rings
(first outer, then holes), vertices ``[x, y]`` (longitude, latitude), each
ring closed.  Everything is evaluated with Spark's higher-order array
functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_FIELDS = ("x1", "y1", "x2", "y2")


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring as ``struct<x1, y1, x2, y2>``."""
    n = F.size(ring) - 1
    return F.zip_with(F.slice(ring, F.lit(1), n), F.slice(ring, F.lit(2), n),
                      lambda p, q: F.struct(p[0].alias("x1"), p[1].alias("y1"),
                                            q[0].alias("x2"), q[1].alias("y2")))


def polygon_edges(polygon: Column) -> Column:
    """All edges of a polygon's rings (outer and holes) in one array."""
    return F.flatten(F.transform(polygon, ring_edges))


def ring_moments(ring: Column) -> Column:
    """``struct<a, cx, cy>``: unsigned ring area and its centroid.

    The shoelace sums run relative to the ring's first vertex, which keeps
    precision for small rings far from the origin; dividing the moments by
    the signed area makes the centroid independent of ring direction.
    """
    x0, y0 = ring[0][0], ring[0][1]

    def term(acc, e):
        ax, ay = e["x1"] - x0, e["y1"] - y0
        bx, by = e["x2"] - x0, e["y2"] - y0
        cross = ax * by - bx * ay
        return F.struct((acc["s"] + cross).alias("s"),
                        (acc["mx"] + (ax + bx) * cross).alias("mx"),
                        (acc["my"] + (ay + by) * cross).alias("my"))

    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    sums = F.aggregate(ring_edges(ring), zero, term)
    signed = sums["s"] / 2
    return F.struct(F.abs(signed).alias("a"),
                    (x0 + F.try_divide(sums["mx"], 6 * signed)).alias("cx"),
                    (y0 + F.try_divide(sums["my"], 6 * signed)).alias("cy"))


def crossings(edges: Column, px: Column, py: Column) -> Column:
    """Number of edges crossed by the ray from (px, py) towards +x (half-open rule)."""
    def cross(acc, e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = F.try_divide((e["x2"] - e["x1"]) * (py - e["y1"]), e["y2"] - e["y1"]) + e["x1"]
        return acc + F.when(straddles & (px < x_at), 1).otherwise(0)
    return F.aggregate(edges, F.lit(0), cross)


def on_boundary(edges: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies on one of the edges (vertices included)."""
    def touches(e):
        collinear = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"]) == 0
        return (collinear
                & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    return F.exists(edges, touches)


def strictly_inside(edges: Column, px: Column, py: Column, more_crossings: Column | int = 0) -> Column:
    """Even-odd containment over a polygon's rings, boundary excluded.

    Holes flip the parity back, so a point in a hole is outside; ring
    direction plays no part.  ``more_crossings`` adds those with edges that
    are not listed.
    """
    return (((crossings(edges, px, py) + more_crossings) % 2) == 1) & ~on_boundary(edges, px, py)
