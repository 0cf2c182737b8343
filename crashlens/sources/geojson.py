"""GeoJSON polygons: write and read region tables.

Two layouts are supported.  *Lines* holds one Feature per line, so it
splits across tasks on read and write like any text table.  *Collection*
is a single FeatureCollection document, as most GIS tools expect.

A feature's position is its 0-based order in the output.  For lines it is
recovered from file order and line order within each file: per-file row
numbers plus offsets from a small per-file count summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.tables import GEOMETRY


def _feature(properties: Sequence[str], geometry: str = "geometry"):
    return F.struct(F.lit("Feature").alias("type"),
                    F.struct(*[F.col(p) for p in properties]).alias("properties"),
                    F.struct(F.lit("MultiPolygon").alias("type"),
                             F.col(geometry).alias("coordinates")).alias("geometry"))


def write_feature_lines(df: DataFrame, path: str, order: str, properties: Sequence[str],
                        geometry: str = "geometry") -> None:
    """One GeoJSON Feature per line, in ``order``; part files follow that order."""
    (df.repartitionByRange(order)
       .sortWithinPartitions(order)
       .select(F.to_json(_feature(properties, geometry)).alias("value"))
       .write.mode("overwrite").text(path))


def write_feature_collection(df: DataFrame, path: str, order: str, properties: Sequence[str],
                             geometry: str = "geometry") -> None:
    """One FeatureCollection document holding every feature, in ``order``."""
    feats = df.select(F.struct(F.col(order).alias("k"), _feature(properties, geometry).alias("f")).alias("e"))
    doc = feats.agg(F.sort_array(F.collect_list("e")).alias("es")).select(
        F.to_json(F.struct(F.lit("FeatureCollection").alias("type"),
                           F.transform("es", lambda e: e["f"]).alias("features"))).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def _feature_schema(properties: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", properties),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),  # raw JSON, parsed by type below
        ])),
    ])


def _coordinates(geom_type, coords):
    """MultiPolygon coordinates as-is; a Polygon becomes a one-part MultiPolygon."""
    return F.when(geom_type == "Polygon",
                  F.array(F.from_json(coords, "array<array<array<double>>>"))) \
            .otherwise(F.from_json(coords, GEOMETRY))


def _flatten(feature: DataFrame, pos: str, properties: T.StructType) -> DataFrame:
    return feature.select(
        pos, *[F.col(f"f.properties.{p.name}").alias(p.name) for p in properties.fields],
        _coordinates(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geometry"))


def read_feature_lines(spark: SparkSession, path: str, properties: T.StructType,
                       pos: str = "pos") -> DataFrame:
    """Read one-Feature-per-line GeoJSON into (pos, properties..., geometry)."""
    lines = (spark.read.text(path)
                  .where(F.length(F.trim("value")) > 0)
                  .select(F.input_file_name().alias("_file"),
                          F.monotonically_increasing_id().alias("_id"), "value"))
    lines = lines.withColumn("_line", F.row_number().over(Window.partitionBy("_file").orderBy("_id")) - 1)
    sizes = lines.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_off"))
    feats = (lines.join(F.broadcast(offsets), "_file")
                  .select((F.col("_off") + F.col("_line")).cast("bigint").alias(pos),
                          F.from_json("value", _feature_schema(properties)).alias("f")))
    return _flatten(feats, pos, properties)


def read_feature_collection(spark: SparkSession, path: str, properties: T.StructType,
                            pos: str = "pos") -> DataFrame:
    """Read FeatureCollection documents into (pos, properties..., geometry)."""
    schema = T.StructType([T.StructField("type", T.StringType()),
                           T.StructField("features", T.ArrayType(_feature_schema(properties)))])
    docs = spark.read.text(path, wholetext=True).select(F.from_json("value", schema).alias("d"))
    feats = docs.select(F.posexplode("d.features").alias(pos, "f")) \
                .withColumn(pos, F.col(pos).cast("bigint"))
    return _flatten(feats, pos, properties)
