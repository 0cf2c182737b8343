"""Declared schemas and readers for the raw input tables.

Inputs are read with a declared schema instead of inference, so a file that
drifts fails loudly and the scan can prune columns from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

CRASH_REPORTS = T.StructType([
    T.StructField("collision_id", T.LongType()),
    T.StructField("crash_date", T.StringType()),
    T.StructField("crash_time", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("on_street_name", T.StringType()),
    T.StructField("cross_street_name", T.StringType()),
    T.StructField("off_street_name", T.StringType()),
    T.StructField("persons_injured", T.LongType()),
    T.StructField("persons_killed", T.LongType()),
    T.StructField("pedestrians_injured", T.LongType()),
    T.StructField("pedestrians_killed", T.LongType()),
    T.StructField("contributing_factor_1", T.StringType()),
    T.StructField("contributing_factor_2", T.StringType()),
    T.StructField("vehicle_type_1", T.StringType()),
    T.StructField("vehicle_type_2", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Station reports arrive as text: any measure may be a sentinel such as 'M'.
STATION_COLUMNS = ["station", "valid", "tmpf", "dwpf", "relh", "drct", "sknt",
                   "p01i", "alti", "mslp", "vsby", "gust", "skyc1", "wxcodes",
                   "metar"]
STATION_READINGS = T.StructType(
    [T.StructField(c, T.StringType()) for c in STATION_COLUMNS])

DAY_CONDITIONS = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("tempmax", T.DoubleType()),
    T.StructField("tempmin", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("precip", T.DoubleType()),
    T.StructField("preciptype", T.StringType()),
    T.StructField("conditions", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
])

DISTRICTS = T.StructType([
    T.StructField("district_pos", T.LongType()),
    T.StructField("boro_cd", T.StringType()),
    T.StructField("boro_name", T.StringType()),
    T.StructField("geometry", GEOMETRY),
])

BOROUGH_SHAPES = T.StructType([
    T.StructField("borough_pos", T.LongType()),
    T.StructField("boro_code", T.StringType()),
    T.StructField("boro_name", T.StringType()),
    T.StructField("geometry", GEOMETRY),
])

VEHICLE_CODES = T.StructType([
    T.StructField("raw_value", T.StringType()),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("fleet_class", T.StringType()),
])

FACTOR_CODES = T.StructType([
    T.StructField("raw_value", T.StringType()),
    T.StructField("factor_class", T.StringType()),
])

# Whole CSV files as downloaded, one per row.
CSV_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "crash_reports": CRASH_REPORTS,
    "station_readings": STATION_READINGS,
    "day_conditions": DAY_CONDITIONS,
    "districts": DISTRICTS,
    "borough_shapes": BOROUGH_SHAPES,
    "vehicle_codes": VEHICLE_CODES,
    "factor_codes": FACTOR_CODES,
    "crash_exports": CSV_FILES,
    "station_exports": CSV_FILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
