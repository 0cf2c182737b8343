"""Round trips through the exchange formats: cleaned crashes as CSV and
district polygons as GeoJSON.  Each job writes under the shared folder and
returns what it reads back, so a caller can compare it with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans.crashes import clean_crashes_from
from crashlens.session import new_output_path
from crashlens.sources import geojson
from crashlens.sources.csv_io import read_csv_table, write_csv_table
from crashlens.sources.tables import Tables

DISTRICT_PROPERTIES = T.StructType([T.StructField("boro_cd", T.StringType()),
                                    T.StructField("boro_name", T.StringType())])


def csv_round_trip(spark: SparkSession, c: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write ``c`` as headed CSV and read it back with ``c``'s schema."""
    out_path = out_path or new_output_path(spark, "crashes_csv")
    write_csv_table(c, out_path)
    return read_csv_table(spark, out_path, c.schema)


def run_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_round_trip(spark, clean_crashes_from(spark, data_dir))


def geojson_round_trip(spark: SparkSession, districts: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write districts as a FeatureCollection and as one Feature per line, read both back."""
    out_path = out_path or new_output_path(spark, "districts_geojson")
    props = ["boro_cd", "boro_name"]
    geojson.write_feature_collection(districts, f"{out_path}/collection", "district_pos", props)
    geojson.write_feature_lines(districts, f"{out_path}/lines", "district_pos", props)
    coll = geojson.read_feature_collection(spark, f"{out_path}/collection", DISTRICT_PROPERTIES, "district_pos")
    lines = geojson.read_feature_lines(spark, f"{out_path}/lines", DISTRICT_PROPERTIES, "district_pos")
    cols = ["district_pos", "boro_cd", "boro_name", "geometry"]
    return (coll.select(F.lit("collection").alias("form"), *cols)
            .unionByName(lines.select(F.lit("lines").alias("form"), *cols)))


def run_geojson_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson_round_trip(spark, Tables(spark, data_dir).districts)


GEOJSON_ROUND_TRIP_SQL = """
SELECT f.form, district_pos, boro_cd, boro_name, geometry
FROM districts, (VALUES ('collection'), ('lines')) f(form)
"""
