"""Events that follow others closely in space and time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres on a sphere of 6,371 km radius; coordinates in degrees."""
    half = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _cells(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def preceded_events(events: DataFrame, max_metres: float, max_minutes: int) -> DataFrame:
    """Events with an earlier one at most ``max_minutes`` before and ``max_metres`` away.

    ``events`` has ``id``, ``lat``, ``lon`` and ``minute`` (a number), none of
    them null.  Returns ``id``, the ``earlier_id`` of the latest preceding event
    (the lowest id among ties), ``minutes`` and ``distance_m`` between the two,
    and ``n_earlier``, the number of preceding events.

    All events of one place and minute are preceded by the same others, so
    they are compared as one row: a place with very many events costs at most
    one row a minute.  Rows meet in cells twice as wide as the limits; a row
    looks only into the cells that its limits reach.  Places whose limits
    cross a pole or the 180th meridian are not matched across it.
    """
    events = materialize(events.select("id", "lat", "lon", "minute"))
    place = ["lat", "lon", "minute"]
    moments = events.groupBy(*place).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    # A hair wider than the limit, so rounding loses no pair at its very edge.
    reach = math.degrees(max_metres / EARTH_RADIUS_M) * (1 + 1e-6) + 1e-9
    size, span = 2 * reach, 2 * max_minutes
    sideways = F.degrees(F.asin(F.least(F.sin(F.radians(F.lit(reach))) / F.cos(F.radians("lat")), F.lit(1.0))))
    earlier = moments.select(
        F.floor(F.col("lat") / size).alias("y"), F.floor(F.col("lon") / size).alias("x"),
        F.floor(F.col("minute") / span).alias("t"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        F.col("minute").alias("a_minute"), F.col("id").alias("a_id"), "n")
    later = (moments.select(*place)
             .withColumn("y", _cells(F.col("lat") - reach, F.col("lat") + reach, size))
             .withColumn("x", _cells(F.col("lon") - sideways, F.col("lon") + sideways, size))
             .withColumn("t", _cells(F.col("minute") - max_minutes, F.col("minute") - 1, span)))
    distance = great_circle_m(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon"))
    gap = F.col("minute") - F.col("a_minute")
    # Every side grows with the events, so none is broadcast, however small Spark takes it to be.
    pairs = (later.join(earlier.hint("merge"), ["y", "x", "t"]).where(gap.between(1, max_minutes))
             .withColumn("distance_m", distance).where(F.col("distance_m") <= max_metres))
    latest = F.min(F.struct(gap.alias("minutes"), F.col("a_id").alias("earlier_id"), "distance_m")).alias("latest")
    found = pairs.groupBy(*place).agg(latest, F.sum("n").alias("n_earlier"))
    return events.join(found.hint("merge"), place).select(
        "id", "latest.earlier_id", "latest.minutes", "latest.distance_m", "n_earlier")
