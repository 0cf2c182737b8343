"""Loading CSV downloads: crash records and weather-station reports.

Both jobs read every file once, write the records that cannot be used to a
table of their own with file name and reason, and put the others through the
same cleaning as the record feeds.  Where downloads overlap, the record of the
latest file counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.operators.cleaning import latest_versions
from crashlens.plans.crashes import clean_crash_reports, cleaning_profile
from crashlens.plans.weather import MEASURES, repair_stations
from crashlens.session import new_output_path
from crashlens.sources.csv_exports import not_a_number, read_exports
from crashlens.sources.tables import Tables

CRASH_NUMBERS = {"collision_id": "bigint", "latitude": "double", "longitude": "double",
                 "persons_injured": "bigint", "persons_killed": "bigint"}
CRASH_TEXTS = ["crash_date", "crash_time", "borough", "contributing_factor_1", "vehicle_type_1"]


def _sort_out(spark: SparkSession, read: DataFrame, out_path: str) -> DataFrame:
    """Write all records read and, apart, the rejected ones; return the good ones.

    ``received_at`` orders records by file and place in the file.
    """
    read.write.parquet(f"{out_path}/records")
    records = spark.read.parquet(f"{out_path}/records")
    (records.filter("reason IS NOT NULL").select("file_id", "file_name", "line", "reason", "record")
     .write.parquet(f"{out_path}/rejected"))
    return (records.filter("reason IS NULL").withColumn("received_at", F.struct("file_id", "line"))
            .drop("file_id", "file_name", "line", "record", "reason"))


def read_crash_exports(files: DataFrame) -> DataFrame:
    """Crash records of all files as text, with the reason where one is rejected."""
    faults = {"no collision_id": F.col("collision_id").isNull()}
    faults |= {f"{c} is not a number": not_a_number(F.col(c)) for c in CRASH_NUMBERS}
    return read_exports(files, [*CRASH_NUMBERS, *CRASH_TEXTS], faults)


def ingest_crash_exports(spark: SparkSession, files: DataFrame, vehicle_codes: DataFrame, factor_codes: DataFrame,
                         out_path: str) -> DataFrame:
    """Write ``records``, ``rejected``, ``crashes`` and ``profile`` under ``out_path``; return the written crashes."""
    good = _sort_out(spark, read_crash_exports(files), out_path)

    def number(name: str, kind: str):
        text = F.trim(F.col(name))
        return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))

    typed = good.withColumns({name: number(name, kind) for name, kind in CRASH_NUMBERS.items()})
    clean_crash_reports(typed, vehicle_codes, factor_codes).write.parquet(f"{out_path}/crashes")
    crashes = spark.read.parquet(f"{out_path}/crashes")
    cleaning_profile(typed.drop("received_at"), crashes).write.parquet(f"{out_path}/profile")
    return crashes


def run_ingest_crash_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned crash table of all exported files."""
    t = Tables(spark, data_dir)
    return ingest_crash_exports(spark, t.crash_exports, t.vehicle_codes, t.factor_codes,
                                new_output_path(spark, "crash_exports"))


def read_station_exports(files: DataFrame) -> DataFrame:
    """Station reports of all files as text, with the reason where one is rejected."""
    valid = F.col("valid")
    is_time = valid.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$") & tf.parse_iso_minute(valid).isNotNull()
    return read_exports(files, ["station", "valid", *MEASURES], {
        "no station": F.col("station").isNull(),
        "valid is not a time": ~F.coalesce(is_time, F.lit(False))}, skip_comments=True)


def ingest_station_exports(spark: SparkSession, files: DataFrame, out_path: str) -> DataFrame:
    """Write ``records``, ``rejected``, ``outages`` and ``hourly`` under ``out_path``; return the written hours."""
    good = _sort_out(spark, read_station_exports(files), out_path)
    hourly, outages = repair_stations(latest_versions(good, ["station", "valid"], "received_at"))
    outages.write.parquet(f"{out_path}/outages")
    hourly.write.parquet(f"{out_path}/hourly")
    return spark.read.parquet(f"{out_path}/hourly")


def run_ingest_station_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather of every station in the exported files."""
    return ingest_station_exports(spark, Tables(spark, data_dir).station_exports, new_output_path(spark, "station_exports"))
