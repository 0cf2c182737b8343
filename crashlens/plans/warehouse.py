"""Materialise the shared tables once and run reports over the written copies.

Every ``run_*`` job reads raw inputs, which is what a one-off question
needs.  A team refreshing many reports over the same inputs writes the
shared tables first: the cleaned crashes (whose latest-version dedup is the
one full shuffle of the raw records), the hourly weather table, the fleet
facts and their cubes.  Reports then take those DataFrames, and each
one's work starts from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.crashes import write_clean_crashes
from crashlens.plans.fleet import CUBE_KEYS, build_fleet_cubes, build_fleet_facts
from crashlens.plans.weather import write_hourly_weather
from crashlens.sources.tables import Tables


def write_core_tables(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, DataFrame]:
    """Write cleaned crashes, hourly weather, fleet facts and cubes under ``out_root``.

    Returns the written tables, read back, keyed by name.
    """
    t = Tables(spark, data_dir)
    crashes = write_clean_crashes(spark, data_dir, f"{out_root}/crashes")
    hourly = write_hourly_weather(spark, data_dir, f"{out_root}/weather")
    facts = build_fleet_facts(crashes, t.vehicle_codes, t.day_conditions, t.borough_shapes)
    facts.write.mode("overwrite").parquet(f"{out_root}/fleet_facts")
    facts = spark.read.parquet(f"{out_root}/fleet_facts")
    build_fleet_cubes(facts).write.mode("overwrite").partitionBy("grain").parquet(f"{out_root}/fleet_cubes")
    cubes = spark.read.parquet(f"{out_root}/fleet_cubes").select("grain", *CUBE_KEYS, "n", "injured", "killed")
    return {"crashes": crashes, "hourly_weather": hourly, "fleet_facts": facts, "fleet_cubes": cubes}
