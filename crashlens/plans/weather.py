"""Station reports: profiling, gap finding, interpolation and the hourly weather table.

Reports arrive as text with sentinels ('M' missing, 'T' trace) and with
blocks of exact repeats.  Every job first collapses repeated
(station, valid) rows, parses the report time and reads measures as
numbers; ordered work then goes through the bucketed scans of
``crashlens.operators.series``, so no single task has to hold a whole
station series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.functions.measures import (INCHES_TO_CM, KNOTS_TO_KMH, MILES_TO_KM,
                                          fahrenheit_to_celsius, parse_measure)
from crashlens.operators import series
from crashlens.operators.joins import broadcast_if_small
from crashlens.operators.quality import nullity_by_time, nullity_correlation
from crashlens.session import materialize, new_output_path
from crashlens.sources.tables import Tables

MEASURES = ["tmpf", "relh", "sknt", "p01i", "vsby"]
PROFILED = ["tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "alti", "mslp", "vsby", "gust"]
NULLITY_MEASURES = ["tmpf", "relh", "sknt", "p01i", "mslp", "vsby"]
HOURLY_COLUMNS = ["ts", "temp_c", "humidity", "wind_kmh", "rain_cm", "visibility_km"]

# Study windows searched for the longest wind-sensor outage: [start, end).
OUTAGE_SLICES = [("2018-09-01", "2018-09-30"), ("2020-06-01", "2020-06-30")]
DEFAULT_STATION = "Q000"


def station_reports(readings: DataFrame, measures: Sequence[str] = MEASURES,
                    station: str | None = None) -> DataFrame:
    """One row per (station, valid) with the report time parsed and measures as doubles.

    Repeated reports are copies, so any one of them is kept.  Reports whose
    time does not parse cannot be ordered and are left out.
    """
    if station is not None:
        readings = readings.where(F.col("station") == station)
    rows = readings.select("station", "valid", *measures).dropDuplicates(["station", "valid"])
    return rows.select("station", tf.parse_iso_minute(F.col("valid")).alias("valid"),
                       *[parse_measure(F.col(m)).alias(m) for m in measures]) \
               .where(F.col("valid").isNotNull())


def hourly_station_means(readings: DataFrame) -> DataFrame:
    """Per station and hour with reports: report count and null-skipping means."""
    rows = station_reports(readings)
    return rows.groupBy("station", tf.floor_hour(F.col("valid")).alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("n_reports"), *[F.avg(m).alias(m) for m in MEASURES])


def run_hourly_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_station_means(Tables(spark, data_dir).station_readings)


def nullity_by_day(readings: DataFrame) -> DataFrame:
    """Missing ('M' or NULL) counts per station, day and measure, repeats included."""
    def missing(c):
        return c.isNull() | (c == "M")
    day = F.to_date(tf.parse_iso_minute(F.col("valid"))).alias("day")
    return nullity_by_time(readings, [F.col("station"), day], PROFILED, missing)


def run_nullity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullity_by_day(Tables(spark, data_dir).station_readings)


def run_nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    def missing(c):
        return c.isNull() | c.isin("M", "T")
    return nullity_correlation(Tables(spark, data_dir).station_readings, NULLITY_MEASURES, missing)


def sensor_gap_runs(readings: DataFrame, measure: str = "sknt") -> DataFrame:
    """Every run of consecutive missing reports of ``measure`` per station."""
    rows = station_reports(readings, [measure])
    runs = series.gap_runs(rows, ["station"], "valid", measure)
    return runs.select("station", F.col("first").alias("first_valid"), F.col("last").alias("last_valid"),
                       "length", F.col("before").alias("before_valid"), F.col("after").alias("after_valid"))


def run_sensor_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_gap_runs(Tables(spark, data_dir).station_readings)


def _sliced(rows: DataFrame, slices) -> DataFrame:
    """Rows tagged with the study window that holds them; others are left out."""
    tag = F.lit(None).cast("date")
    for start, end in reversed(slices):
        tag = F.when(tf.time_slice(F.col("valid"), start, end), F.lit(start).cast("date")).otherwise(tag)
    return rows.withColumn("slice_start", tag).where(F.col("slice_start").isNotNull())


def longest_gaps(rows: DataFrame, measure: str, slices=OUTAGE_SLICES) -> DataFrame:
    """Longest missing run of ``measure`` per station and study window.

    Each window is its own series.  ``start_bound`` is the present report
    before the run, or the run's own first report when it opens the window;
    ``end_bound`` is the next present report, NULL when the run reaches the
    window's end.  ``last`` is the run's last report, which is the window's
    last report whenever ``end_bound`` is NULL.
    """
    tagged = _sliced(rows, slices)
    runs = series.gap_runs(tagged, ["station", "slice_start"], "valid", measure)
    top = series.longest_runs(runs, ["station", "slice_start"])
    return top.select("station", "slice_start", "length",
                      F.coalesce("before", "first").alias("start_bound"),
                      F.col("after").alias("end_bound"), "last")


def longest_sensor_gap(readings: DataFrame) -> DataFrame:
    """The longest wind-sensor outage per station in each study window."""
    gaps = longest_gaps(station_reports(readings, ["sknt"]), "sknt")
    return gaps.select("station", "slice_start", "length", "start_bound", "end_bound")


def run_longest_sensor_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_sensor_gap(Tables(spark, data_dir).station_readings)


def interpolate_series(readings: DataFrame) -> DataFrame:
    """Linear fill by report order of every measure, independently per station."""
    rows = station_reports(readings)
    return series.interpolate(rows, ["station"], "valid", MEASURES).select("station", "valid", *MEASURES)


def run_interpolate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return interpolate_series(Tables(spark, data_dir).station_readings)


def readings_after_gap(readings: DataFrame, measure: str = "p01i") -> DataFrame:
    """Present reports whose previous report of the station is missing (or absent)."""
    rows = station_reports(readings, [measure])
    hits = series.after_gap(rows, ["station"], "valid", measure)
    return hits.select("station", "valid", F.col(measure).alias("value"))


def run_readings_after_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_after_gap(Tables(spark, data_dir).station_readings)


# ------------------------------------------------------ hourly weather (H)

def outage_intervals(rows: DataFrame, slices=OUTAGE_SLICES) -> DataFrame:
    """Closed wind-outage interval per station and study window.

    From the present report before the longest missing run (or the window's
    first report) to the next present report (or the window's last report).
    """
    gaps = longest_gaps(rows, "sknt", slices)
    return gaps.select("station", "slice_start", "length",
                       F.col("start_bound").alias("outage_start"),
                       F.coalesce("end_bound", "last").alias("outage_end"))


def repair_stations(readings: DataFrame, station: str | None = None,
                    slices=OUTAGE_SLICES) -> tuple[DataFrame, DataFrame]:
    """Repair every station's reports on their own and average them per hour.

    Wind is interpolated over reports outside the outage intervals only
    (renumbered without them); rain over all reports; visibility over
    reports that have a temperature (renumbered).  Temperature and humidity
    are not filled.  Units are converted before the hourly means.
    The parsed reports and the outage intervals are checkpointed: both feed
    several branches, and cutting their lineage keeps the plans of the
    ordered scans small.  Returns (hourly table, outage intervals).
    """
    rows = materialize(station_reports(readings, MEASURES, station=station))
    outages = materialize(outage_intervals(rows, slices))
    o = broadcast_if_small(outages.select(F.col("station").alias("_o_station"), "outage_start", "outage_end"))
    flagged = rows.join(o, (F.col("station") == F.col("_o_station"))
                        & F.col("valid").between(F.col("outage_start"), F.col("outage_end")), "left")
    flagged = flagged.withColumn("_wind_ok", F.col("_o_station").isNull()) \
                     .drop("_o_station", "outage_start", "outage_end")
    filled = series.interpolate(flagged, ["station"], "valid", ["sknt", "p01i", "vsby"],
                                eligible={"sknt": F.col("_wind_ok"), "vsby": F.col("tmpf").isNotNull()})
    converted = filled.select(
        "station", tf.floor_hour(F.col("valid")).alias("ts"),
        fahrenheit_to_celsius(F.col("tmpf")).alias("temp_c"),
        F.col("relh").alias("humidity"),
        (F.col("sknt") * KNOTS_TO_KMH).alias("wind_kmh"),
        (F.col("p01i") * INCHES_TO_CM).alias("rain_cm"),
        (F.col("vsby") * MILES_TO_KM).alias("visibility_km"))
    hourly = converted.groupBy("station", "ts").agg(*[F.avg(c).alias(c) for c in HOURLY_COLUMNS[1:]])
    return hourly, outages


def clean_weather_readings(readings: DataFrame, station: str = DEFAULT_STATION,
                           slices=OUTAGE_SLICES) -> tuple[DataFrame, DataFrame]:
    """One station's repaired hours and its outage intervals."""
    hourly, outages = repair_stations(readings, station, slices)
    return hourly.drop("station"), outages


def hourly_weather_from(spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION) -> DataFrame:
    """The hourly weather table computed from the input folder, checkpointed.

    It holds one row per observed hour, so materialising it is cheap, and
    every report reads it in several branches.
    """
    return materialize(clean_weather_readings(Tables(spark, data_dir).station_readings, station)[0])


def write_hourly_weather(spark: SparkSession, data_dir: str, out_path: str | None = None,
                         station: str = DEFAULT_STATION) -> DataFrame:
    """Repair, convert and average one station's reports; write the hourly
    table and the outage intervals; return the written hourly table."""
    hourly, outages = clean_weather_readings(Tables(spark, data_dir).station_readings, station)
    out_path = out_path or new_output_path(spark, "hourly_weather")
    outages.write.mode("overwrite").parquet(f"{out_path}/outages")
    hourly.write.mode("overwrite").parquet(f"{out_path}/hourly")
    return spark.read.parquet(f"{out_path}/hourly")


def run_clean_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_hourly_weather(spark, data_dir)


# ------------------------------------------------ cross-check SQL (DuckDB)

def _num(m: str) -> str:
    return f"TRY_CAST(CASE WHEN {m} NOT IN ('M', 'T') THEN {m} END AS DOUBLE) AS {m}"


def _reports_sql(measures, where: str = "") -> str:
    return f"""SELECT DISTINCT ON (station, valid) station, valid, {', '.join(_num(m) for m in measures)}
  FROM (SELECT station, try_strptime(valid, '%Y-%m-%d %H:%M') AS valid, {', '.join(measures)}
        FROM station_readings {where}) WHERE valid IS NOT NULL"""


def _fill_sql(m: str, part: str, pos: str) -> str:
    """Linear fill of ``m`` by position ``pos`` within ``part``."""
    w_prev = f"PARTITION BY {part} ORDER BY {pos} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    w_next = f"PARTITION BY {part} ORDER BY {pos} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    i0 = f"last_value(CASE WHEN {m} IS NOT NULL THEN {pos} END IGNORE NULLS) OVER ({w_prev})"
    v0 = f"last_value({m} IGNORE NULLS) OVER ({w_prev})"
    i1 = f"first_value(CASE WHEN {m} IS NOT NULL THEN {pos} END IGNORE NULLS) OVER ({w_next})"
    v1 = f"first_value({m} IGNORE NULLS) OVER ({w_next})"
    return (f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN {i0} IS NULL THEN NULL WHEN {i1} IS NULL THEN {v0} "
            f"ELSE {v0} + ({v1} - {v0}) * ({pos} - {i0}) / ({i1} - {i0}) END")


HOURLY_STATION_MEANS_SQL = f"""
SELECT station, date_trunc('hour', valid) AS hour_ts, count(*) AS n_reports,
       avg(tmpf) AS tmpf, avg(relh) AS relh, avg(sknt) AS sknt, avg(p01i) AS p01i, avg(vsby) AS vsby
FROM ({_reports_sql(MEASURES)}) GROUP BY 1, 2
"""

NULLITY_BY_DAY_SQL = "WITH r AS (SELECT station, CAST(try_strptime(valid, '%Y-%m-%d %H:%M') AS DATE) AS day, * EXCLUDE (station) FROM station_readings)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT station, day, '{m}' AS measure, count(*) AS n_rows, count(*) FILTER (WHERE {m} IS NULL OR {m} = 'M') AS n_missing FROM r GROUP BY 1, 2"
        for m in PROFILED)

NULLITY_CORRELATION_SQL = "WITH f AS (SELECT " + ", ".join(
    f"CASE WHEN {m} IS NULL OR {m} IN ('M', 'T') THEN 1.0 ELSE 0.0 END AS {m}" for m in NULLITY_MEASURES) + \
    " FROM station_readings)\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS x, '{y}' AS y, corr({x}, {y}) AS value FROM f"
        for i, x in enumerate(NULLITY_MEASURES) for y in NULLITY_MEASURES[i + 1:]) + \
    ") WHERE value IS NOT NULL AND NOT isnan(value)"

_GAPS = """
, g AS (SELECT *, count({m}) OVER (PARTITION BY {part} ORDER BY valid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp,
               last_value(CASE WHEN {m} IS NOT NULL THEN valid END IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY valid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bef,
               first_value(CASE WHEN {m} IS NOT NULL THEN valid END IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY valid ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS aft
        FROM {src})
, runs AS (SELECT {part}, min(valid) AS first_valid, max(valid) AS last_valid, count(*) AS length,
                  any_value(bef) AS before_valid, any_value(aft) AS after_valid
           FROM g WHERE {m} IS NULL GROUP BY {part}, grp)"""

SENSOR_GAP_RUNS_SQL = f"WITH r AS ({_reports_sql(['sknt'])})" + _GAPS.format(m="sknt", part="station", src="r") + """
SELECT station, first_valid, last_valid, length, before_valid, after_valid FROM runs
"""

_SLICES_SQL = " UNION ALL ".join(
    f"SELECT DATE '{s}' AS slice_start, TIMESTAMP '{s}' AS s, TIMESTAMP '{e}' AS e" for s, e in OUTAGE_SLICES)

LONGEST_SENSOR_GAP_SQL = f"""WITH r AS ({_reports_sql(['sknt'])}),
sl AS ({_SLICES_SQL}),
rs AS (SELECT r.*, sl.slice_start FROM r JOIN sl ON r.valid >= sl.s AND r.valid < sl.e)""" + \
    _GAPS.format(m="sknt", part="station, slice_start", src="rs") + """
SELECT station, slice_start, length, coalesce(before_valid, first_valid) AS start_bound, after_valid AS end_bound
FROM runs QUALIFY row_number() OVER (PARTITION BY station, slice_start ORDER BY length DESC, first_valid) = 1
"""

INTERPOLATE_SERIES_SQL = f"""WITH r AS ({_reports_sql(MEASURES)}),
p AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY valid) - 1 AS i FROM r)
SELECT station, valid, {', '.join(_fill_sql(m, 'station', 'i') + ' AS ' + m for m in MEASURES)} FROM p
"""

READINGS_AFTER_GAP_SQL = f"""WITH r AS ({_reports_sql(['p01i'])})
SELECT station, valid, p01i AS value FROM (
  SELECT *, lag(p01i IS NULL) OVER (PARTITION BY station ORDER BY valid) AS prev_missing FROM r)
WHERE p01i IS NOT NULL AND (prev_missing IS NULL OR prev_missing)
"""

CLEAN_WEATHER_SQL = f"""WITH r AS ({_reports_sql(MEASURES, "WHERE station = 'Q000'")}),
sl AS ({_SLICES_SQL}),
rs AS (SELECT r.*, sl.slice_start FROM r JOIN sl ON r.valid >= sl.s AND r.valid < sl.e)""" + \
    _GAPS.format(m="sknt", part="station, slice_start", src="rs") + f"""
, lim AS (SELECT station, slice_start, max(valid) AS slice_last FROM rs GROUP BY ALL)
, outage AS (SELECT coalesce(before_valid, first_valid) AS o_start, coalesce(after_valid, slice_last) AS o_end
             FROM runs JOIN lim USING (station, slice_start)
             QUALIFY row_number() OVER (PARTITION BY station, slice_start ORDER BY length DESC, first_valid) = 1)
, f AS (SELECT r.*, NOT EXISTS (SELECT 1 FROM outage o WHERE r.valid BETWEEN o.o_start AND o.o_end) AS wind_ok,
               tmpf IS NOT NULL AS vis_ok FROM r)
, p AS (SELECT *, row_number() OVER (ORDER BY valid) AS i,
               row_number() OVER (PARTITION BY wind_ok ORDER BY valid) AS iw,
               row_number() OVER (PARTITION BY vis_ok ORDER BY valid) AS iv FROM f)
, x AS (SELECT valid, tmpf, relh,
               CASE WHEN wind_ok THEN {_fill_sql('sknt', 'wind_ok', 'iw')} ELSE sknt END AS sknt,
               {_fill_sql('p01i', 'station', 'i')} AS p01i,
               CASE WHEN vis_ok THEN {_fill_sql('vsby', 'vis_ok', 'iv')} ELSE vsby END AS vsby FROM p)
SELECT date_trunc('hour', valid) AS ts, avg((tmpf - 32) * 5 / 9) AS temp_c, avg(relh) AS humidity,
       avg(sknt * 1.852) AS wind_kmh, avg(p01i * 2.54) AS rain_cm, avg(vsby * 1.609344) AS visibility_km
FROM x GROUP BY 1
"""
