"""District and borough reports: point assignment, areas, densities, hot spots.

Crashes are assigned to polygons with the broadcast grid index of
``crashlens.operators.spatial``; region tables are tiny dimension tables,
so their metrics are computed with ordinary DataFrame aggregations and
joined back to crash aggregates, never to crash rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.measures import safe_ratio
from crashlens.operators.joins import broadcast_if_small
from crashlens.operators.spatial import apportion_area, assign_region, polygon_metrics
from crashlens.plans.crashes import CLEAN_CRASHES_SQL, clean_crashes_from, period_change
from crashlens.session import new_output_path
from crashlens.sources import geojson
from crashlens.sources.tables import Tables

# Land area of the city in square kilometres, split across polygons by planar area.
CITY_AREA_KM2 = 783.84


def assign_district(c: DataFrame, districts: DataFrame) -> DataFrame:
    """Every crash with the lowest district strictly containing it, and its code."""
    assigned = assign_region(c.select("collision_id", "lat", "lon"), districts,
                             pos="district_pos")
    codes = broadcast_if_small(districts.select("district_pos", "boro_cd"))
    return assigned.join(codes, "district_pos", "left").select("collision_id", "district_pos", "boro_cd")


def run_assign_district(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return assign_district(clean_crashes_from(spark, data_dir), t.districts)


def district_centroids(districts: DataFrame) -> DataFrame:
    """Planar area and area-weighted centroid of every district."""
    m = polygon_metrics(districts, "district_pos")
    return districts.select("district_pos", "boro_cd").join(m, "district_pos") \
                    .select("district_pos", "boro_cd", "area", "centroid_lon", "centroid_lat")


def run_district_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_centroids(Tables(spark, data_dir).districts)


def district_stats(c: DataFrame, districts: DataFrame, total_km2: float = CITY_AREA_KM2) -> DataFrame:
    """Area, area share, apportioned km², crash count and density per district."""
    counts = (assign_region(c.select("lat", "lon"), districts, pos="district_pos")
              .where(F.col("district_pos").isNotNull())
              .groupBy("district_pos").agg(F.count(F.lit(1)).alias("n")))
    areas = apportion_area(polygon_metrics(districts, "district_pos"), total_km2)
    out = (districts.select("district_pos", "boro_cd", "boro_name")
           .join(areas, "district_pos", "left")
           .join(counts, "district_pos", "left")
           .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))
    density = F.when(F.col("n") > 0, safe_ratio(F.col("n"), F.col("area_km2")))
    return out.select("district_pos", "boro_cd", "boro_name", "area", "area_share", "area_km2",
                      "n", density.alias("n_per_km2"))


STATS_PROPERTIES = T.StructType([
    T.StructField("district_pos", T.LongType()),
    T.StructField("boro_cd", T.StringType()),
    T.StructField("boro_name", T.StringType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("area_share", T.DoubleType()),
    T.StructField("area_km2", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_per_km2", T.DoubleType()),
])


def write_district_stats(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Compute district metrics, write them as GeoJSON lines and return the written rows."""
    t = Tables(spark, data_dir)
    stats = district_stats(clean_crashes_from(spark, data_dir), t.districts)
    with_geometry = stats.join(broadcast_if_small(t.districts.select("district_pos", "geometry")), "district_pos")
    out_path = out_path or new_output_path(spark, "district_stats")
    props = [f.name for f in STATS_PROPERTIES.fields]
    geojson.write_feature_lines(with_geometry, out_path, "district_pos", props)
    back = geojson.read_feature_lines(spark, out_path, STATS_PROPERTIES, pos="_pos")
    return back.select(*props)


def run_district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_district_stats(spark, data_dir)


def district_hotspots(stats: DataFrame, districts: DataFrame, k: int = 4) -> DataFrame:
    """The k densest districts (nulls last, lower position first) with centroids."""
    top = stats.orderBy(F.desc_nulls_last("n_per_km2"), "district_pos").limit(k)
    cent = polygon_metrics(districts, "district_pos").select("district_pos", "centroid_lon", "centroid_lat")
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("n_per_km2"), "district_pos")))
    return ranked.join(cent, "district_pos").select(
        "rank", "district_pos", "boro_cd", "n", "n_per_km2", "centroid_lon", "centroid_lat")


def run_district_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    stats = district_stats(clean_crashes_from(spark, data_dir), t.districts)
    return district_hotspots(stats, t.districts)


def district_hour_counts(c: DataFrame, districts: DataFrame) -> DataFrame:
    """Crashes and injuries per (district, hour of day, period); unplaced crashes left out."""
    assigned = assign_region(c.select("ts", "is_after", "injured", "lat", "lon"), districts,
                             pos="district_pos")
    return (assigned.where(F.col("district_pos").isNotNull())
            .groupBy("district_pos", F.hour("ts").alias("hour"), "is_after")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("injured").alias("injured")))


def run_district_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return district_hour_counts(clean_crashes_from(spark, data_dir), t.districts)


def district_period_change(c: DataFrame, districts: DataFrame) -> DataFrame:
    """Crashes per district before and after the period split, with % change.

    The district counterpart of the reported-borough change: the place comes
    from the coordinates, so misreported boroughs do not blur it.
    """
    assigned = assign_region(c.select("is_after", "lat", "lon"), districts, pos="district_pos")
    out = period_change(assigned.where(F.col("district_pos").isNotNull()), "district_pos")
    codes = broadcast_if_small(districts.select("district_pos", "boro_cd"))
    return out.join(codes, "district_pos").select("district_pos", "boro_cd", "n_before", "n_after", "change_pct")


def run_district_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return district_period_change(clean_crashes_from(spark, data_dir), t.districts)


def locate_borough(df: DataFrame, boroughs: DataFrame, out: str = "located") -> DataFrame:
    """Adds the name of the lowest borough polygon strictly containing (lon, lat)."""
    assigned = assign_region(df, boroughs, pos="borough_pos", out="_borough_pos")
    names = broadcast_if_small(boroughs.select(F.col("borough_pos").alias("_borough_pos"),
                                        F.col("boro_name").alias(out)))
    return assigned.join(names, "_borough_pos", "left").drop("_borough_pos")


def reported_borough_agreement(c: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Reported against located borough (both upper case), with counts."""
    located = locate_borough(c.select("borough", "lat", "lon"), boroughs)
    pairs = located.select(F.upper("borough").alias("reported"), F.upper("located").alias("located"))
    out = pairs.groupBy("reported", "located").agg(F.count(F.lit(1)).alias("n"))
    agree = F.coalesce(F.col("reported") == F.col("located"), F.lit(False))
    return out.withColumn("agree", agree)


def run_reported_borough_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reported_borough_agreement(clean_crashes_from(spark, data_dir), t.borough_shapes)


def approx_distinct_points(c: DataFrame, districts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact crash count and HyperLogLog++ estimate of distinct locations per district.

    The sketch keeps memory per district constant however many crashes share
    or spread over locations; ``rsd`` is its relative standard error.
    """
    located = c.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon")
    assigned = assign_region(located, districts, pos="district_pos")
    return assigned.groupBy("district_pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct(F.xxhash64("lat", "lon"), rsd).alias("n_points"))


def run_approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx_distinct_points(clean_crashes_from(spark, data_dir), t.districts)


# ------------------------------------------------ cross-check SQL (DuckDB)

def region_edges_sql(table: str, pos: str) -> str:
    return f"""
  parts_{table} AS (SELECT {pos} AS pos, unnest(geometry) AS poly,
                           generate_subscripts(geometry, 1) AS part FROM {table}),
  rings_{table} AS (SELECT pos, part, unnest(poly) AS ring FROM parts_{table}),
  edges_{table} AS (SELECT pos, part, ring[i][1] AS x1, ring[i][2] AS y1,
                           ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
                    FROM rings_{table}, range(1, len(ring)) t(i))"""


def region_assign_sql(table: str, pos: str, points: str, point_id: str) -> str:
    """Brute force: every point against every edge whose latitude range covers it."""
    return f"""
  hits_{table} AS (
    SELECT p.{point_id} AS pid, e.pos, e.part,
           sum(CASE WHEN ((e.y1 > p.lat) <> (e.y2 > p.lat))
                     AND p.lon < (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
                   AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS touches
    FROM {points} p JOIN edges_{table} e
      ON p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
    WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
    GROUP BY ALL),
  assigned_{table} AS (SELECT pid, min(pos) AS pos FROM hits_{table}
                       WHERE crossings % 2 = 1 AND NOT touches GROUP BY pid)"""


_CD = f"WITH c AS ({CLEAN_CRASHES_SQL}),\n{region_edges_sql('districts', 'district_pos')},\n" \
      f"{region_assign_sql('districts', 'district_pos', 'c', 'collision_id')}\n"

ASSIGN_DISTRICT_SQL = _CD + """
SELECT c.collision_id, a.pos AS district_pos, d.boro_cd
FROM c LEFT JOIN assigned_districts a ON a.pid = c.collision_id
LEFT JOIN districts d ON d.district_pos = a.pos
"""

_AREA_SQL = """
  ring_m_{t} AS (
    SELECT pos, rn, ring[1][1] AS x0, ring[1][2] AS y0,
           list_sum([(ring[i][1] - ring[1][1]) * (ring[i + 1][2] - ring[1][2])
                     - (ring[i + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2])
                     FOR i IN range(1, len(ring))]) AS s,
           list_sum([((ring[i][1] - ring[1][1]) + (ring[i + 1][1] - ring[1][1]))
                     * ((ring[i][1] - ring[1][1]) * (ring[i + 1][2] - ring[1][2])
                        - (ring[i + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2]))
                     FOR i IN range(1, len(ring))]) AS mx,
           list_sum([((ring[i][2] - ring[1][2]) + (ring[i + 1][2] - ring[1][2]))
                     * ((ring[i][1] - ring[1][1]) * (ring[i + 1][2] - ring[1][2])
                        - (ring[i + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2]))
                     FOR i IN range(1, len(ring))]) AS my
    FROM (SELECT pos, unnest(poly) AS ring, generate_subscripts(poly, 1) AS rn FROM parts_{t})),
  metrics_{t} AS (
    SELECT pos, sum(w) AS area, sum(w * cx) / sum(w) AS centroid_lon, sum(w * cy) / sum(w) AS centroid_lat
    FROM (SELECT pos, CASE WHEN rn = 1 THEN 1 ELSE -1 END * abs(s / 2) AS w,
                 x0 + mx / (3 * s) AS cx, y0 + my / (3 * s) AS cy FROM ring_m_{t})
    GROUP BY pos)"""

DISTRICT_CENTROIDS_SQL = f"WITH {region_edges_sql('districts', 'district_pos')},\n" \
    + _AREA_SQL.format(t="districts") + """
SELECT d.district_pos, d.boro_cd, m.area, m.centroid_lon, m.centroid_lat
FROM districts d JOIN metrics_districts m ON m.pos = d.district_pos
"""

DISTRICT_STATS_SQL = _CD + "," + _AREA_SQL.format(t="districts") + """
, counts AS (SELECT pos, count(*) AS n FROM assigned_districts GROUP BY pos)
, s AS (SELECT d.district_pos, d.boro_cd, d.boro_name, m.area, m.area / sum(m.area) OVER () AS area_share,
               coalesce(k.n, 0) AS n
        FROM districts d JOIN metrics_districts m ON m.pos = d.district_pos
        LEFT JOIN counts k ON k.pos = d.district_pos)
SELECT district_pos, boro_cd, boro_name, area, area_share, area_share * 783.84 AS area_km2, n,
       CASE WHEN n > 0 THEN n / (area_share * 783.84) END AS n_per_km2
FROM s
"""

DISTRICT_HOTSPOTS_SQL = f"WITH stats AS ({DISTRICT_STATS_SQL}),\n" \
    + region_edges_sql('districts', 'district_pos') + "," + _AREA_SQL.format(t="districts") + """
SELECT row_number() OVER (ORDER BY n_per_km2 DESC NULLS LAST, district_pos)::INT AS rank,
       district_pos, boro_cd, n, n_per_km2, m.centroid_lon, m.centroid_lat
FROM stats JOIN metrics_districts m ON m.pos = stats.district_pos
ORDER BY n_per_km2 DESC NULLS LAST, district_pos LIMIT 4
"""

DISTRICT_HOUR_COUNTS_SQL = _CD + """
SELECT a.pos AS district_pos, hour(c.ts)::INT AS hour, c.is_after, count(*) AS n, sum(c.injured)::BIGINT AS injured
FROM c JOIN assigned_districts a ON a.pid = c.collision_id
GROUP BY 1, 2, 3
"""

REPORTED_BOROUGH_AGREEMENT_SQL = f"WITH c AS ({CLEAN_CRASHES_SQL}),\n" \
    + region_edges_sql('borough_shapes', 'borough_pos') + ",\n" \
    + region_assign_sql('borough_shapes', 'borough_pos', 'c', 'collision_id') + """
, pairs AS (SELECT upper(c.borough) AS reported, upper(b.boro_name) AS located
            FROM c LEFT JOIN assigned_borough_shapes a ON a.pid = c.collision_id
            LEFT JOIN borough_shapes b ON b.borough_pos = a.pos)
SELECT reported, located, count(*) AS n, coalesce(reported = located, false) AS agree
FROM pairs GROUP BY reported, located
"""

EXACT_DISTINCT_POINTS_SQL = _CD + """
SELECT a.pos AS district_pos, count(*) AS n, count(DISTINCT (c.lat, c.lon)) AS n_points
FROM c LEFT JOIN assigned_districts a ON a.pid = c.collision_id
WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
GROUP BY 1
"""

DISTRICT_PERIOD_CHANGE_SQL = _CD + """
SELECT a.pos AS district_pos, d.boro_cd, count(*) FILTER (WHERE NOT c.is_after) AS n_before,
       count(*) FILTER (WHERE c.is_after) AS n_after,
       100.0 * (count(*) FILTER (WHERE c.is_after) - count(*) FILTER (WHERE NOT c.is_after))
         / nullif(count(*) FILTER (WHERE NOT c.is_after), 0) AS change_pct
FROM c JOIN assigned_districts a ON a.pid = c.collision_id JOIN districts d ON d.district_pos = a.pos
GROUP BY 1, 2
"""
