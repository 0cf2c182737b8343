"""Crashes that may be consequences of an earlier one nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.functions.measures import within
from crashlens.operators.cleaning import latest_versions
from crashlens.operators.proximity import preceded_events
from crashlens.plans.crashes import CLEAN_CRASHES_SQL, LAT_RANGE, LON_RANGE
from crashlens.sources.tables import Tables

MAX_METRES = 500.0
MAX_MINUTES = 60


def timed_crashes(raw: DataFrame) -> DataFrame:
    """``id``, ``lat``, ``lon`` and ``minute`` (since 1970, wall clock) of every located crash.

    Latest versions count, with the coordinates of the cleaned crash table.
    Crashes at 0:00 are left out, since that often stands for an unknown time.
    """
    latest = latest_versions(raw.select("collision_id", "crash_date", "crash_time", "latitude", "longitude",
                                        "received_at"), "collision_id", "received_at")
    at = tf.parse_us_date_time(F.col("crash_date"), F.col("crash_time"))
    minute = F.date_diff(F.col("at"), F.lit("1970-01-01").cast("date")) * 1440 + F.hour("at") * 60 + F.minute("at")
    return (latest.select(F.col("collision_id").alias("id"), within(F.col("latitude"), *LAT_RANGE).alias("lat"),
                          within(F.col("longitude"), *LON_RANGE).alias("lon"), at.alias("at"))
            .withColumn("minute", minute).drop("at").dropna().where("minute % 1440 <> 0"))


def secondary_crashes(raw: DataFrame, max_metres: float = MAX_METRES, max_minutes: int = MAX_MINUTES) -> DataFrame:
    """Crashes shortly after and close to others, with the latest of those."""
    return preceded_events(timed_crashes(raw), max_metres, max_minutes).select(
        F.col("id").alias("collision_id"), "earlier_id", F.col("minutes").cast("int").alias("minutes"), "distance_m",
        "n_earlier")


def run_secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return secondary_crashes(Tables(spark, data_dir).crash_reports)


# ------------------------------------------------ cross-check SQL (DuckDB)

SECONDARY_CRASHES_SQL = f"""
WITH timed AS (
  SELECT c.collision_id, c.lat, c.lon, try_strptime(r.crash_date || ' ' || r.crash_time, '%m/%d/%Y %H:%M') AS crashed_at
  FROM ({CLEAN_CRASHES_SQL}) c JOIN (
    SELECT * FROM crash_reports QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY received_at DESC) = 1
  ) r USING (collision_id)
  WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
), crashes AS (SELECT *, date_trunc('day', crashed_at) AS day FROM timed WHERE crashed_at <> date_trunc('day', crashed_at)
), pairs AS (
  SELECT b.collision_id, a.collision_id AS earlier_id, date_diff('minute', a.crashed_at, b.crashed_at)::INT AS minutes,
         2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
  FROM (SELECT *, unnest([day, day + INTERVAL 1 DAY]) AS near_day FROM crashes) a
  JOIN crashes b ON b.day = a.near_day AND b.crashed_at > a.crashed_at AND b.crashed_at <= a.crashed_at + INTERVAL 60 MINUTE
)
SELECT collision_id, earlier_id, minutes, distance_m, count(*) OVER (PARTITION BY collision_id) AS n_earlier
FROM pairs WHERE distance_m <= 500
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY minutes, earlier_id) = 1
"""
