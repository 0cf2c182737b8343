"""Cleaning of raw crash records and the reports that read only cleaned crashes.

``clean_crash_reports`` turns delivered record versions into one classified
row per collision (the table every other report starts from).  The reports
below are small aggregates of it; each is one scan of the cleaned rows and
one shuffle on its grouping keys, with partial aggregation before the
shuffle.  Per-report totals are joined back as one-row frames or taken with
windows over the already-aggregated rows, never over the crash rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.functions.measures import safe_ratio, within
from crashlens.operators.cleaning import latest_versions, recode
from crashlens.operators.quality import location_consistency, null_counts
from crashlens.session import new_output_path
from crashlens.sources.tables import CRASH_REPORTS, Tables

LAT_RANGE = (38.0, 42.0)
LON_RANGE = (-76.0, -72.0)
PERIOD_YEAR = 2020

CLEAN_COLUMNS = ["collision_id", "ts", "weekday", "is_after", "borough", "lat", "lon",
                 "injured", "killed", "vehicle_raw", "vehicle", "factor_raw", "factor"]


def clean_crash_reports(raw: DataFrame, vehicle_codes: DataFrame, factor_codes: DataFrame,
                        lat_range=LAT_RANGE, lon_range=LON_RANGE,
                        period_year: int = PERIOD_YEAR) -> DataFrame:
    """One cleaned, classified row per collision.

    Keeps each collision's latest version, parses the wall-clock crash hour,
    fills missing casualties and classes, recodes vehicle and factor
    spellings exactly through the code lists (unmatched spellings pass
    through), nulls coordinates outside the city box and drops rows that
    can be placed neither by borough nor by coordinates.
    """
    latest = latest_versions(
        raw.select("collision_id", "crash_date", "crash_time", "borough", "latitude",
                   "longitude", "persons_injured", "persons_killed",
                   "contributing_factor_1", "vehicle_type_1", "received_at"),
        "collision_id", "received_at")
    rows = latest.select(
        "collision_id",
        tf.parse_us_hour(F.col("crash_date"), F.col("crash_time")).alias("ts"),
        "borough",
        within(F.col("latitude"), *lat_range).alias("lat"),
        within(F.col("longitude"), *lon_range).alias("lon"),
        F.coalesce("persons_injured", F.lit(0)).cast("bigint").alias("injured"),
        F.coalesce("persons_killed", F.lit(0)).cast("bigint").alias("killed"),
        F.coalesce("vehicle_type_1", F.lit("Unknown")).alias("vehicle_raw"),
        F.coalesce("contributing_factor_1", F.lit("Unspecified")).alias("factor_raw"),
    ).where(F.col("ts").isNotNull()
            & ~(F.col("borough").isNull() & (F.col("lat").isNull() | F.col("lon").isNull())))
    rows = recode(rows, "vehicle_raw", vehicle_codes, "raw_value", "vehicle_class", "vehicle")
    rows = recode(rows, "factor_raw", factor_codes, "raw_value", "factor_class", "factor")
    return rows.select(
        "collision_id", "ts", tf.weekday_name(F.col("ts")).alias("weekday"),
        tf.period_flag(F.col("ts"), period_year).alias("is_after"),
        "borough", "lat", "lon", "injured", "killed",
        "vehicle_raw", "vehicle", "factor_raw", "factor")


def clean_crashes_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned crash table computed from the input folder."""
    t = Tables(spark, data_dir)
    return clean_crash_reports(t.crash_reports, t.vehicle_codes, t.factor_codes)


def cleaning_profile(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Row and null counts of every column before and after cleaning."""
    return (null_counts(raw).withColumn("stage", F.lit("raw"))
            .unionByName(null_counts(cleaned).withColumn("stage", F.lit("clean"))))


def write_clean_crashes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the crash records, write the table and its profile, return the written table.

    Reading the written table back cuts the lineage for the reports that
    follow.
    """
    t = Tables(spark, data_dir)
    raw = t.crash_reports
    cleaned = clean_crash_reports(raw, t.vehicle_codes, t.factor_codes)
    out_path = out_path or new_output_path(spark, "clean_crashes")
    cleaned.write.mode("overwrite").parquet(f"{out_path}/crashes")
    written = spark.read.parquet(f"{out_path}/crashes")
    cleaning_profile(raw, written).write.mode("overwrite").parquet(f"{out_path}/profile")
    return written


def run_clean_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_clean_crashes(spark, data_dir)


# ---------------------------------------------------------------- reports

def _totals(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One-row frame of column totals, named ``total_<measure>``; safe to broadcast."""
    return F.broadcast(df.agg(*[F.sum(m).alias(f"total_{m}") for m in measures]))


def weekday_profile(c: DataFrame) -> DataFrame:
    """Crashes per (period, weekday) with the mean of weekdays and of weekend days."""
    counts = c.groupBy("is_after", "weekday").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("day_type", tf.day_type(F.col("weekday")))
    w = Window.partitionBy("is_after", "day_type")
    return counts.select("is_after", "weekday", "day_type", "n",
                         F.avg("n").over(w).alias("mean_n"))


def run_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_profile(clean_crashes_from(spark, data_dir))


def vehicle_severity(c: DataFrame) -> DataFrame:
    """Per vehicle class: crashes, casualties, their shares and per-crash rates.

    'Unknown' vehicles are removed before any total is taken.
    """
    per = (c.where(F.col("vehicle") != "Unknown")
            .groupBy("vehicle")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("injured").alias("injured"),
                 F.sum("killed").alias("killed")))
    return per.crossJoin(_totals(per, ["n", "injured", "killed"])).select(
        "vehicle", "n", "injured", "killed",
        safe_ratio(F.col("n"), F.col("total_n"), 100.0).alias("pct_n"),
        safe_ratio(F.col("injured"), F.col("total_injured"), 100.0).alias("pct_injured"),
        safe_ratio(F.col("killed"), F.col("total_killed"), 100.0).alias("pct_killed"),
        safe_ratio(F.col("injured"), F.col("n")).alias("injured_per_n"),
        safe_ratio(F.col("killed"), F.col("n")).alias("killed_per_n"))


def run_vehicle_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_severity(clean_crashes_from(spark, data_dir))


def hourly_profile(c: DataFrame) -> DataFrame:
    """Crashes per (hour, period), the hour's total and the mean hourly total."""
    counts = c.groupBy(F.hour("ts").alias("hour"), "is_after").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("hour_total", F.sum("n").over(Window.partitionBy("hour")))
    mean = F.broadcast(counts.groupBy("hour").agg(F.first("hour_total").alias("t"))
                       .agg(F.avg("t").alias("mean_hour_total")))
    return counts.crossJoin(mean).select("hour", "is_after", "n", "hour_total", "mean_hour_total")


def run_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_profile(clean_crashes_from(spark, data_dir))


def share_within(df: DataFrame, by: Sequence[str], category: str,
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Count per (group, category) and its percentage within the group.

    Excluded categories are counted in the denominator, then left out.
    """
    counts = df.groupBy(*by, category).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_den", F.sum("n").over(Window.partitionBy(*by)))
    if exclude:
        counts = counts.where(~F.col(category).isin(*exclude))
    return counts.select(*by, category, "n", safe_ratio(F.col("n"), F.col("_den"), 100.0).alias("pct"))


def factor_shares(c: DataFrame) -> DataFrame:
    """Factor-class percentage per vehicle class; 'Unspecified' hidden but counted."""
    return share_within(c.where(F.col("vehicle") != "Unknown"), ["vehicle"], "factor",
                        exclude=["Unspecified"])


def run_factor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_shares(clean_crashes_from(spark, data_dir))


def factor_drilldown(c: DataFrame, factor_class: str = "Driving Infraction") -> DataFrame:
    """Within one factor class, the raw-factor percentage per known vehicle class."""
    rows = c.where((F.col("factor") == factor_class) & (F.col("vehicle") != "Unknown"))
    return share_within(rows, ["vehicle"], "factor_raw")


def run_factor_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_drilldown(clean_crashes_from(spark, data_dir))


def minmax_normalize(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Adds group min, max, midrange and ``(v - min) / (max - min)``."""
    w = Window.partitionBy(*by)
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    return (df.withColumn("lo", lo).withColumn("hi", hi)
              .withColumn("mid", (F.col("lo") + F.col("hi")) / 2)
              .withColumn("scaled", F.try_divide(F.col(value) - F.col("lo"), F.col("hi") - F.col("lo"))))


def vehicle_metric_profile(c: DataFrame) -> DataFrame:
    """Crash share, injury rate and death rate per vehicle, each rescaled to 0..1."""
    sev = vehicle_severity(c)
    long = sev.unpivot(["vehicle"], ["pct_n", "injured_per_n", "killed_per_n"], "metric", "value")
    return minmax_normalize(long, "value", ["metric"]).select(
        "vehicle", "metric", "value", "lo", "hi", "mid", "scaled")


def run_vehicle_metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_metric_profile(clean_crashes_from(spark, data_dir))


def category_counts(c: DataFrame) -> DataFrame:
    """Frequency of each vehicle and factor class after recoding."""
    long = c.select("vehicle", "factor").unpivot([], ["vehicle", "factor"], "attribute", "value")
    return long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))


def run_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_counts(clean_crashes_from(spark, data_dir))


def unmapped_codes(c: DataFrame, vehicle_codes: DataFrame, factor_codes: DataFrame) -> DataFrame:
    """Raw vehicle and factor spellings that match no code-list entry, with counts."""
    seen = (c.select(F.col("vehicle_raw").alias("vehicle"), F.col("factor_raw").alias("factor"))
             .unpivot([], ["vehicle", "factor"], "attribute", "raw_value")
             .groupBy("attribute", "raw_value").agg(F.count(F.lit(1)).alias("n")))
    known = (vehicle_codes.select(F.lit("vehicle").alias("attribute"), "raw_value")
             .unionByName(factor_codes.select(F.lit("factor").alias("attribute"), "raw_value")))
    return seen.join(known, ["attribute", "raw_value"], "left_anti")


def run_unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    c = clean_crash_reports(t.crash_reports, t.vehicle_codes, t.factor_codes)
    return unmapped_codes(c, t.vehicle_codes, t.factor_codes)


def time_coverage(c: DataFrame, expected_years: Sequence[int] = (2019,)) -> DataFrame:
    """First and last crash hour overall (year NULL) and per year.

    The overall row and the years in ``expected_years`` are there even without crashes (n = 0).
    """
    spark = c.sparkSession
    per = (c.rollup(F.year("ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))
    expected = spark.createDataFrame([(None,), *((y,) for y in expected_years)], "year int")
    found = per.select(F.col("year").alias("_found"))
    missing = (expected.join(found, F.col("year").eqNullSafe(F.col("_found")), "left_anti")
               .select("year", F.lit(0).cast("bigint").alias("n"),
                       F.lit(None).cast("timestamp_ntz").alias("first_ts"),
                       F.lit(None).cast("timestamp_ntz").alias("last_ts")))
    return per.unionByName(missing)


def run_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_coverage(clean_crashes_from(spark, data_dir))


def period_change(c: DataFrame, by: str, extra: Sequence[str] = ()) -> DataFrame:
    """Counts (and sums of ``extra``) before and after the period split, with % change."""
    before, after = ~F.col("is_after"), F.col("is_after")
    aggs = [F.count_if(before).alias("n_before")]
    aggs += [F.coalesce(F.sum(F.when(before, F.col(m))), F.lit(0)).alias(f"{m}_before") for m in extra]
    aggs += [F.count_if(after).alias("n_after")]
    aggs += [F.coalesce(F.sum(F.when(after, F.col(m))), F.lit(0)).alias(f"{m}_after") for m in extra]
    out = c.groupBy(by).agg(*aggs)
    return out.withColumn("change_pct", safe_ratio(F.col("n_after") - F.col("n_before"),
                                                   F.col("n_before"), 100.0))


def borough_period_change(c: DataFrame) -> DataFrame:
    """Crashes per reported borough before and after the period split."""
    return period_change(c.where(F.col("borough").isNotNull()), "borough")


def run_borough_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_period_change(clean_crashes_from(spark, data_dir))


def vehicle_period_change(c: DataFrame) -> DataFrame:
    """Crashes, injuries and deaths per vehicle class before and after the split."""
    out = period_change(c, "vehicle", ["injured", "killed"])
    return out.select("vehicle", "n_before", "injured_before", "killed_before",
                      "n_after", "injured_after", "killed_after", "change_pct")


def run_vehicle_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_period_change(clean_crashes_from(spark, data_dir))


def weekday_hour_profile(c: DataFrame) -> DataFrame:
    """Crashes per (period, weekday, hour) and the hour's share of its weekday."""
    counts = c.groupBy("is_after", "weekday", F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    den = F.sum("n").over(Window.partitionBy("is_after", "weekday"))
    return counts.withColumn("share_pct", safe_ratio(F.col("n"), den, 100.0))


def run_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_profile(clean_crashes_from(spark, data_dir))


def first_located_crashes(c: DataFrame, n: int = 5000) -> DataFrame:
    """The first ``n`` located crashes by (ts, collision_id), ranked 1..n.

    The limit is the feature.  Spark plans it as a per-partition top-k and a
    merge of at most ``n`` rows per task; the ranking window then sees only
    those ``n`` rows.
    """
    top = (c.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("collision_id", "ts", "lat", "lon", "vehicle")
            .orderBy("ts", "collision_id").limit(n))
    rank = F.row_number().over(Window.orderBy("ts", "collision_id"))
    return top.select(rank.alias("rank"), "collision_id", "ts", "lat", "lon", "vehicle")


def run_first_located_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_located_crashes(clean_crashes_from(spark, data_dir))


def rare_vehicle_locations(c: DataFrame, vehicles: Sequence[str] = ("Horse", "Go kart")) -> DataFrame:
    """Located crashes whose raw vehicle spelling is one of ``vehicles`` exactly."""
    return (c.where(F.col("vehicle_raw").isin(*vehicles)
                    & F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select("collision_id", "vehicle_raw", "ts", "lat", "lon"))


def run_rare_vehicle_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rare_vehicle_locations(clean_crashes_from(spark, data_dir))


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(Tables(spark, data_dir).crash_reports)


def run_location_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_consistency(Tables(spark, data_dir).crash_reports)


# ------------------------------------------------ cross-check SQL (DuckDB)

CLEAN_CRASHES_SQL = """
SELECT collision_id, ts, dayname(ts) AS weekday, year(ts) = 2020 AS is_after, borough, lat, lon,
       injured, killed, vehicle_raw, coalesce(v.vehicle_class, vehicle_raw) AS vehicle,
       factor_raw, coalesce(f.factor_class, factor_raw) AS factor
FROM (
  SELECT collision_id,
         CAST(date_trunc('hour', try_strptime(crash_date || ' ' || crash_time, '%m/%d/%Y %H:%M')) AS TIMESTAMP) AS ts,
         borough,
         CASE WHEN latitude BETWEEN 38 AND 42 THEN latitude END AS lat,
         CASE WHEN longitude BETWEEN -76 AND -72 THEN longitude END AS lon,
         CAST(coalesce(persons_injured, 0) AS BIGINT) AS injured,
         CAST(coalesce(persons_killed, 0) AS BIGINT) AS killed,
         coalesce(vehicle_type_1, 'Unknown') AS vehicle_raw,
         coalesce(contributing_factor_1, 'Unspecified') AS factor_raw
  FROM crash_reports
  QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY received_at DESC) = 1
) r
LEFT JOIN vehicle_codes v ON v.raw_value = r.vehicle_raw
LEFT JOIN factor_codes f ON f.raw_value = r.factor_raw
WHERE ts IS NOT NULL AND NOT (borough IS NULL AND (lat IS NULL OR lon IS NULL))
"""

_C = f"WITH c AS ({CLEAN_CRASHES_SQL})\n"

WEEKDAY_PROFILE_SQL = _C + """
SELECT is_after, weekday, day_type, n, avg(n) OVER (PARTITION BY is_after, day_type) AS mean_n
FROM (SELECT is_after, weekday,
             CASE WHEN weekday IN ('Saturday', 'Sunday') THEN 'weekend' ELSE 'weekday' END AS day_type,
             count(*) AS n
      FROM c GROUP BY ALL)
"""

VEHICLE_SEVERITY_SQL = _C + """
, v AS (SELECT vehicle, count(*) AS n, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
        FROM c WHERE vehicle <> 'Unknown' GROUP BY vehicle)
SELECT vehicle, n, injured, killed,
       100.0 * n / nullif(sum(n) OVER (), 0) AS pct_n,
       100.0 * injured / nullif(sum(injured) OVER (), 0) AS pct_injured,
       100.0 * killed / nullif(sum(killed) OVER (), 0) AS pct_killed,
       injured / n AS injured_per_n, killed / n AS killed_per_n
FROM v
"""

HOURLY_PROFILE_SQL = _C + """
, h AS (SELECT hour(ts)::INT AS hour, is_after, count(*) AS n FROM c GROUP BY ALL)
SELECT hour, is_after, n, sum(n) OVER (PARTITION BY hour)::BIGINT AS hour_total,
       (SELECT avg(t) FROM (SELECT sum(n) AS t FROM h GROUP BY hour)) AS mean_hour_total
FROM h
"""

FACTOR_SHARES_SQL = _C + """
SELECT vehicle, factor, n, pct FROM (
  SELECT vehicle, factor, count(*) AS n,
         100.0 * count(*) / sum(count(*)) OVER (PARTITION BY vehicle) AS pct
  FROM c WHERE vehicle <> 'Unknown' GROUP BY vehicle, factor)
WHERE factor <> 'Unspecified'
"""

FACTOR_DRILLDOWN_SQL = _C + """
SELECT vehicle, factor_raw, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY vehicle) AS pct
FROM c WHERE factor = 'Driving Infraction' AND vehicle <> 'Unknown'
GROUP BY vehicle, factor_raw
"""

VEHICLE_METRIC_PROFILE_SQL = _C + """
, v AS (SELECT vehicle, count(*) AS n, sum(injured) AS injured, sum(killed) AS killed
        FROM c WHERE vehicle <> 'Unknown' GROUP BY vehicle)
, m AS (SELECT vehicle, 100.0 * n / sum(n) OVER () AS pct_n, injured / n AS injured_per_n,
               killed / n AS killed_per_n FROM v)
, l AS (UNPIVOT m ON pct_n, injured_per_n, killed_per_n INTO NAME metric VALUE value)
SELECT vehicle, metric, value, lo, hi, (lo + hi) / 2 AS mid,
       CASE WHEN hi <> lo THEN (value - lo) / (hi - lo) END AS scaled
FROM (SELECT *, min(value) OVER (PARTITION BY metric) AS lo, max(value) OVER (PARTITION BY metric) AS hi FROM l)
"""

CATEGORY_COUNTS_SQL = _C + """
SELECT 'vehicle' AS attribute, vehicle AS value, count(*) AS n FROM c GROUP BY vehicle
UNION ALL
SELECT 'factor', factor, count(*) FROM c GROUP BY factor
"""

UNMAPPED_CODES_SQL = _C + """
SELECT 'vehicle' AS attribute, vehicle_raw AS raw_value, count(*) AS n FROM c
WHERE vehicle_raw NOT IN (SELECT raw_value FROM vehicle_codes) GROUP BY vehicle_raw
UNION ALL
SELECT 'factor', factor_raw, count(*) FROM c
WHERE factor_raw NOT IN (SELECT raw_value FROM factor_codes) GROUP BY factor_raw
"""

TIME_COVERAGE_SQL = _C + """
, y AS (SELECT year(ts)::INT AS year, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM c GROUP BY 1)
SELECT * FROM y
UNION ALL SELECT 2019, 0, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM y WHERE year = 2019)
UNION ALL SELECT NULL, count(*), min(ts), max(ts) FROM c
"""

BOROUGH_PERIOD_CHANGE_SQL = _C + """
SELECT borough, count(*) FILTER (WHERE NOT is_after) AS n_before, count(*) FILTER (WHERE is_after) AS n_after,
       100.0 * (n_after - n_before) / nullif(n_before, 0) AS change_pct
FROM c WHERE borough IS NOT NULL GROUP BY borough
"""

VEHICLE_PERIOD_CHANGE_SQL = _C + """
SELECT vehicle,
       count(*) FILTER (WHERE NOT is_after) AS n_before,
       coalesce(sum(injured) FILTER (WHERE NOT is_after), 0)::BIGINT AS injured_before,
       coalesce(sum(killed) FILTER (WHERE NOT is_after), 0)::BIGINT AS killed_before,
       count(*) FILTER (WHERE is_after) AS n_after,
       coalesce(sum(injured) FILTER (WHERE is_after), 0)::BIGINT AS injured_after,
       coalesce(sum(killed) FILTER (WHERE is_after), 0)::BIGINT AS killed_after,
       100.0 * (n_after - n_before) / nullif(n_before, 0) AS change_pct
FROM c GROUP BY vehicle
"""

WEEKDAY_HOUR_PROFILE_SQL = _C + """
SELECT is_after, weekday, hour(ts)::INT AS hour, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY is_after, weekday) AS share_pct
FROM c GROUP BY 1, 2, 3
"""

FIRST_LOCATED_CRASHES_SQL = _C + """
SELECT row_number() OVER (ORDER BY ts, collision_id)::INT AS rank, collision_id, ts, lat, lon, vehicle
FROM c WHERE lat IS NOT NULL AND lon IS NOT NULL
ORDER BY ts, collision_id LIMIT 5000
"""

RARE_VEHICLE_LOCATIONS_SQL = _C + """
SELECT collision_id, vehicle_raw, ts, lat, lon FROM c
WHERE vehicle_raw IN ('Horse', 'Go kart') AND lat IS NOT NULL AND lon IS NOT NULL
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS n_rows, count(*) - count({f.name}) AS n_missing, "
    f"count({f.name}) AS n_present FROM crash_reports" for f in CRASH_REPORTS.fields)

LOCATION_CONSISTENCY_SQL = """
WITH p AS (SELECT *, string_split(substr(location, 2, length(location) - 2), ', ') AS parts FROM crash_reports),
a AS (SELECT *, location IS NOT NULL AND coalesce(len(parts) = 2
                 AND TRY_CAST(parts[1] AS DOUBLE) = latitude AND TRY_CAST(parts[2] AS DOUBLE) = longitude, false) AS agrees
      FROM p)
SELECT count(*) AS n_rows, count(location) AS n_text, count(*) FILTER (WHERE agrees) AS n_agree,
       count(location) - count(*) FILTER (WHERE agrees) AS n_disagree,
       count(*) FILTER (WHERE location IS NULL AND (latitude IS NOT NULL OR longitude IS NOT NULL)) AS n_orphan_numbers,
       count(location) - count(*) FILTER (WHERE agrees) = 0
         AND count(*) FILTER (WHERE location IS NULL AND (latitude IS NOT NULL OR longitude IS NOT NULL)) = 0 AS consistent
FROM a
"""
