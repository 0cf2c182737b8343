"""Crashes against the weather they happened in: enrichment, distributions, rates.

The hourly weather table H has one row per observed hour, so it is bounded
by the length of the observation period, not by the crash volume.  Crashes
meet it in two ways, neither of which shuffles crash rows:

* ``enrich_crashes`` looks each crash's hour up in a size-checked broadcast
  of H and appends the hours that saw no crash (found from the distinct
  crash hours, an aggregate of at most one row per hour).
* Distribution and rate reports first reduce crashes to per-hour counts and
  sums, then join those to H.  A crash-time statistic is an hour-level
  statistic weighted by the hour's crash count, so quantiles use
  ``percentile`` with a frequency column instead of one row per crash.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.functions.measures import safe_ratio
from crashlens.operators import statistics as st
from crashlens.operators.cleaning import map_values
from crashlens.operators.joins import broadcast_if_small
from crashlens.operators.spatial import assign_region
from crashlens.plans.crashes import CLEAN_CRASHES_SQL, clean_crashes_from, write_clean_crashes
from crashlens.plans.districts import region_assign_sql, region_edges_sql
from crashlens.plans.weather import CLEAN_WEATHER_SQL, HOURLY_COLUMNS, hourly_weather_from
from crashlens.session import materialize, new_output_path
from crashlens.sources.tables import Tables

WEATHER_MEASURES = HOURLY_COLUMNS[1:]
# Fixed extents of the density curves, per measure.
DENSITY_EXTENTS = {"temp_c": (5.0, 45.0), "humidity": (0.0, 100.0), "wind_kmh": (0.0, 25.0),
                   "rain_cm": (0.0, 0.5), "visibility_km": (0.0, 20.0)}
# Ideal readings: calm, dry, and unrestricted visibility (10 miles in km).
IDEALS = {"wind_kmh": 0.0, "rain_cm": 0.0, "visibility_km": 16.09344}
IDEAL_TOLERANCE = 1e-9
SEVERITY_LEVELS = ["Perfect", "Moderate", "Bad", "Terrible"]
# Daily weather icons and their display names; other icons map to NULL.
WEATHER_ICONS = {"rain": "Rainy", "clear-day": "Clear", "cloudy": "Cloudy",
                 "partly-cloudy-day": "Partly cloudy"}

ENRICHED_COLUMNS = ["collision_id", "hour_ts", "has_event", "borough", "lat", "lon", "injured",
                    "killed", "vehicle", "factor", *WEATHER_MEASURES, "district_pos"]


def _hourly_lookup(h: DataFrame) -> DataFrame:
    return broadcast_if_small(h.select("ts", *WEATHER_MEASURES))


def crash_weather(c: DataFrame, h: DataFrame) -> DataFrame:
    """Every crash with its hour's five measures (NULL when the hour is unobserved)."""
    return c.join(_hourly_lookup(h), "ts", "left")


def enrich_crashes(c: DataFrame, h: DataFrame, districts: DataFrame) -> DataFrame:
    """Full outer match of crashes and observed hours, plus the containing district.

    Crash rows get ``has_event`` true; each observed hour without a crash
    adds one row with ``has_event`` false and NULL crash columns.
    """
    crashes = assign_region(crash_weather(c, h), districts, pos="district_pos")
    crashes = crashes.select(
        "collision_id", F.col("ts").alias("hour_ts"), F.lit(True).alias("has_event"), "borough", "lat",
        "lon", "injured", "killed", "vehicle", "factor", *WEATHER_MEASURES, "district_pos")
    crash_hours = c.select("ts").where(F.col("ts").isNotNull()).distinct()
    empty = h.join(crash_hours, "ts", "left_anti").select(
        F.lit(None).cast("bigint").alias("collision_id"), F.col("ts").alias("hour_ts"),
        F.lit(False).alias("has_event"), F.lit(None).cast("string").alias("borough"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("bigint").alias("injured"), F.lit(None).cast("bigint").alias("killed"),
        F.lit(None).cast("string").alias("vehicle"), F.lit(None).cast("string").alias("factor"),
        *WEATHER_MEASURES, F.lit(None).cast("bigint").alias("district_pos"))
    return crashes.unionByName(empty)


def write_enriched(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the enriched crash table, write it, and return the written table.

    The cleaned crashes are written first: enrichment reads them twice (crash
    rows and the set of crash hours), and reading a written table twice is
    far cheaper than deduplicating the raw records twice.
    """
    t = Tables(spark, data_dir)
    out_path = out_path or new_output_path(spark, "enriched_crashes")
    crashes = write_clean_crashes(spark, data_dir, f"{out_path}/_crashes")
    out = enrich_crashes(crashes, hourly_weather_from(spark, data_dir), t.districts)
    out_path = f"{out_path}/enriched"
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_enrich_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_enriched(spark, data_dir)


def visibility_by_hour(c: DataFrame, h: DataFrame, clear_km: float = 16.0) -> DataFrame:
    """Per hour of day: crashes, mean visibility at them, and the clear share.

    A crash is clear when visibility exceeds ``clear_km``; every other crash,
    missing visibility included, counts as reduced.
    """
    rows = crash_weather(c, h)
    out = rows.groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("visibility_km").alias("mean_visibility_km"),
        F.count_if(F.col("visibility_km") > clear_km).alias("n_clear"))
    pct = safe_ratio(F.col("n_clear"), F.col("n"), 100.0)
    return out.select("hour", "n", "mean_visibility_km", "n_clear", pct.alias("pct_clear"),
                      (F.lit(100.0) - pct).alias("pct_reduced"))


def run_visibility_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return visibility_by_hour(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


# ----------------------------------------------------------- populations

def crashes_per_hour(c: DataFrame) -> DataFrame:
    """Crash count and casualty sums per crash hour: at most one row per hour."""
    return c.groupBy("ts").agg(F.count(F.lit(1)).alias("crashes"), F.sum("injured").alias("injured"),
                               F.sum("killed").alias("killed"))


def weather_populations(c: DataFrame, h: DataFrame, measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """Long (measure, population, value, w) over non-null values.

    'hours' weighs each observed hour once; 'crashes' weighs it by the
    number of crashes in that hour, which equals one value per crash.
    """
    long = st.to_long(h, ["ts"], measures).where(F.col("value").isNotNull())
    per_hour = crashes_per_hour(c).select("ts", "crashes")
    hours = long.select("measure", F.lit("hours").alias("population"), "value", F.lit(1).cast("bigint").alias("w"))
    at_crash = long.join(per_hour, "ts").select("measure", F.lit("crashes").alias("population"), "value",
                                                F.col("crashes").alias("w"))
    return hours.unionByName(at_crash)


def every_group(result: DataFrame, **groups: Sequence[str]) -> DataFrame:
    """``result`` with a row for every combination of ``groups``; absent ones have n = 0 and NULLs."""
    keys = list(groups)
    wanted = result.sparkSession.createDataFrame(list(product(*groups.values())), ", ".join(f"{k} string" for k in keys))
    return (wanted.join(result, keys, "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
            .select(result.columns))


def describe_weather(h: DataFrame) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of each hourly measure."""
    return every_group(st.describe_long(st.to_long(h, ["ts"], WEATHER_MEASURES), ["measure"]), measure=WEATHER_MEASURES)


def run_describe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_weather(hourly_weather_from(spark, data_dir))


def weighted_quartiles(pop: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact weighted quartiles (and n = total weight) per group."""
    out = st.exact_quantiles(pop, by, weight="w").withColumnRenamed("quantiles", "_q")
    return out.select(*by, "n", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"),
                      F.get("_q", 2).alias("q3"))


def weather_quartiles(c: DataFrame, h: DataFrame) -> DataFrame:
    """Quartiles of each measure over all hours and at crash times."""
    return every_group(weighted_quartiles(weather_populations(c, h), ["measure", "population"]),
                       measure=WEATHER_MEASURES, population=["hours", "crashes"])


def run_weather_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_quartiles(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def approx_weather_quantiles(h: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rank-bounded approximate quartiles of each hourly measure (exact n)."""
    return every_group(st.quartiles_long(st.to_long(h, ["ts"], WEATHER_MEASURES), ["measure"], accuracy=accuracy),
                       measure=WEATHER_MEASURES)


def run_approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_weather_quantiles(hourly_weather_from(spark, data_dir))


def _density_params(pop: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, bandwidth and extent per group from the exact weighted values."""
    q = weighted_quartiles(pop, by)
    mean = pop.groupBy(*by).agg((F.sum(F.col("w") * F.col("value")) / F.sum("w")).alias("_mean"))
    ss = pop.join(F.broadcast(mean), list(by)).groupBy(*by).agg(
        F.sum(F.col("w") * F.pow(F.col("value") - F.col("_mean"), 2)).alias("_ss"))
    params = q.join(ss, list(by))
    sd = F.sqrt(F.try_divide(F.col("_ss"), F.col("n") - 1))
    extents = pop.sparkSession.createDataFrame(
        [(m, lo, hi) for m, (lo, hi) in DENSITY_EXTENTS.items()], "measure string, lo double, hi double")
    return params.select(*by, "n", st.bandwidth(F.col("n"), sd, F.col("q1"), F.col("q3")).alias("h")) \
                 .join(F.broadcast(extents), "measure")


def weather_density(c: DataFrame, h: DataFrame, steps: int = 100) -> DataFrame:
    """Gaussian density of each measure and population on a fixed 100-point grid."""
    pop = materialize(weather_populations(c, h))
    by = ["measure", "population"]
    weighted = pop.groupBy(*by, F.col("value").alias("v")).agg(F.sum("w").alias("w"))
    return st.gaussian_density(weighted, _density_params(pop, by), by, steps)


def run_weather_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_density(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def binned_weather_density(c: DataFrame, h: DataFrame, steps: int = 100, bins: int = 1000) -> DataFrame:
    """The density curves from values pre-binned to (hi-lo)/bins wide cells.

    Bandwidths come from the exact values; the kernel sums use one point
    per occupied bin, its weighted mean, which cancels the first-order
    binning error and bounds the work per group by the number of bins.
    """
    pop = materialize(weather_populations(c, h))
    by = ["measure", "population"]
    params = _density_params(pop, by)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    cell = F.floor((F.col("value") - F.col("lo")) / width)
    binned = (pop.join(F.broadcast(params.select("measure", "lo", "hi").distinct()), "measure")
              .groupBy(*by, cell.alias("_cell"))
              .agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("value")).alias("_wv"))
              .select(*by, (F.col("_wv") / F.col("w")).alias("v"), "w"))
    return st.gaussian_density(binned, params, by, steps)


def run_binned_weather_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return binned_weather_density(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def weather_correlation_matrix(h: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of measures, diagonal included."""
    return st.pearson_pairs(h, WEATHER_MEASURES)


def run_weather_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_correlation_matrix(hourly_weather_from(spark, data_dir))


def run_spearman_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.spearman_pairs(hourly_weather_from(spark, data_dir), WEATHER_MEASURES, "ts")


# ------------------------------------------------------------------ bins

def _edges_of(values: DataFrame, value: str, k: int) -> DataFrame:
    stats = values.agg(F.min(value).alias("a"), F.max(value).alias("b")).where(F.col("a").isNotNull())
    return F.broadcast(st.bin_edges(stats, k))


def weather_histogram(h: DataFrame, measure: str = "visibility_km", k: int = 17) -> DataFrame:
    """Equal-width histogram of one hourly measure, empty bins kept."""
    vals = h.select(F.col(measure).alias("v")).where(F.col("v").isNotNull())
    params = _edges_of(vals, "v", k)
    counts = vals.crossJoin(params).groupBy(st.bin_index(F.col("v"), k).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    dom = st.bin_domain(params, k).select("bin", "lo", "hi", "mid")
    return dom.join(counts, "bin", "left").select("bin", "lo", "hi", "mid",
                                                  F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def run_weather_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_histogram(hourly_weather_from(spark, data_dir))


def _hours_with_crashes(c: DataFrame, h: DataFrame, measure: str, count_empty_hours: bool = False) -> DataFrame:
    """Observed hours with the measure and the crash count and sums of that hour.

    ``count_empty_hours`` counts an hour without crashes as one crash, as rates
    taken over the rows of a full join of crashes and hours do.
    """
    per = crashes_per_hour(c)
    return h.select("ts", F.col(measure).alias("v")).join(per, "ts", "left").select(
        "ts", "v", F.coalesce("crashes", F.lit(int(count_empty_hours))).alias("crashes"),
        F.coalesce("injured", F.lit(0)).alias("injured"), F.coalesce("killed", F.lit(0)).alias("killed"))


def exposure_rate_by_bin(c: DataFrame, h: DataFrame, measure: str = "visibility_km", k: int = 17,
                         count_empty_hours: bool = False) -> DataFrame:
    """Crashes per observed hour in equal-width bins of a measure (edges from H)."""
    hours = _hours_with_crashes(c, h, measure, count_empty_hours).where(F.col("v").isNotNull())
    params = _edges_of(hours, "v", k)
    per_bin = hours.crossJoin(params).groupBy(st.bin_index(F.col("v"), k).alias("bin")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("crashes").alias("crashes"))
    dom = st.bin_domain(params, k).select("bin", "lo", "hi", "mid")
    out = dom.join(per_bin, "bin", "left").select(
        "bin", "lo", "hi", "mid", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"),
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"))
    return out.withColumn("rate", safe_ratio(F.col("crashes"), F.col("hours")))


def run_exposure_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_rate_by_bin(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def weather_rate_outliers(c: DataFrame, h: DataFrame) -> DataFrame:
    """Visibility-binned crash rates with z-scores and two-sigma bands."""
    rates = exposure_rate_by_bin(c, h, "visibility_km", 17)
    banded = st.zscore_bands(rates.withColumn("rate", F.when(F.col("hours") > 0, F.col("rate"))), "rate")
    return banded.select("bin", "mid", "hours", "crashes", "rate", "mean", "sd", "z", "band_lo",
                         "band_hi", "outlier")


def run_weather_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_rate_outliers(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def baseline_rate_bins(c: DataFrame, h: DataFrame, measure: str, k: int = 10, baseline: float = 0.0,
                       falling: bool = False, count_empty_hours: bool = False) -> DataFrame:
    """Crashes per observed hour with the measure at ``baseline`` (bin 0) and in ``k`` equal-width bins of the rest.

    Bins are numbered from the lowest readings up, or down from the highest if
    ``falling``, which suits a baseline at the top such as full visibility.
    Readings and edges are rounded to 9 decimals, so noise in the last digits moves no reading.
    """
    baseline = round(float(baseline), 9)
    hours = (_hours_with_crashes(c, h, measure, count_empty_hours)
             .withColumn("v", F.round("v", 9)).where(F.col("v").isNotNull()))
    rest = hours.where(F.col("v") != baseline)
    params = _edges_of(rest, "v", k)

    def number(upwards: Column) -> Column:
        return k - upwards if falling else upwards + 1

    inner = F.transform(F.sequence(F.lit(1), F.lit(k - 1)), lambda j: F.round(st.edge(j), 9))
    binned = rest.crossJoin(params).select(
        number(F.size(F.filter(inner, lambda e: e < F.col("v")))).alias("bin"), "crashes")
    per_bin = (binned.unionByName(hours.where(F.col("v") == baseline).select(F.lit(0).alias("bin"), "crashes"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("hours"), F.sum("crashes").alias("crashes")))
    edges = st.bin_domain(params, k).select(number(F.col("bin")).alias("bin"), F.round("lo", 9).alias("lo"),
                                            F.round("hi", 9).alias("hi"), "mid")
    ideal = F.when(F.col("bin") == 0, baseline)
    out = c.sparkSession.range(k + 1).select(F.col("id").cast("int").alias("bin")).join(edges, "bin", "left").join(
        per_bin, "bin", "left")
    return out.select(
        F.lit(measure).alias("measure"), "bin", *[F.coalesce(ideal, F.col(e)).alias(e) for e in ("lo", "hi", "mid")],
        F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"),
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
        F.try_divide(F.col("crashes"), F.col("hours")).alias("rate"))


def wind_rain_rate_outliers(c: DataFrame, h: DataFrame) -> DataFrame:
    """Crash rates by rain and by wind level, dry or calm hours apart, with z-scores and two-sigma bands."""
    c, h = materialize(c.select("ts", "injured", "killed")), materialize(h)
    banded = [st.zscore_bands(baseline_rate_bins(c, h, m), "rate") for m in ("rain_cm", "wind_kmh")]
    return banded[0].unionByName(banded[1]).select(
        "measure", "bin", "lo", "hi", "mid", "hours", "crashes", "rate", "mean", "sd", "z", "band_lo", "band_hi", "outlier")


def run_wind_rain_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind_rain_rate_outliers(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def hourly_weather_coverage(c: DataFrame, h: DataFrame) -> DataFrame:
    """Observed and unobserved weather hours per day, and the crashes that fall in unobserved ones."""
    complete = F.lit(True)
    for m in WEATHER_MEASURES:
        complete = complete & F.col(m).isNotNull()
    hours = h.select("ts", F.lit(1).alias("observed"), complete.cast("int").alias("complete"))
    per_hour = c.where(F.col("ts").isNotNull()).groupBy("ts").agg(F.count(F.lit(1)).alias("crashes"))
    both = per_hour.join(hours, "ts", "full").withColumn("crashes", F.coalesce("crashes", F.lit(0)))
    missed = F.col("observed").isNull()
    counts = {"hours_observed": F.count("observed"), "hours_unobserved": 24 - F.count("observed"),
              "hours_complete": F.coalesce(F.sum("complete"), F.lit(0)), "crashes": F.sum("crashes"),
              "crashes_unobserved": F.sum(F.when(missed, F.col("crashes")).otherwise(0)),
              "crash_hours_unobserved": F.count_if(missed)}
    return both.groupBy(F.to_date("ts").alias("day")).agg(*[v.cast("bigint").alias(n) for n, v in counts.items()])


def run_hourly_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_weather_coverage(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def _is_ideal(value, ideal: float):
    return F.coalesce(F.abs(value - F.lit(ideal)) <= IDEAL_TOLERANCE, F.lit(False))


def ideal_vs_other_rate(c: DataFrame, h: DataFrame) -> DataFrame:
    """Crashes per hour at the ideal reading against all other hours (missing is other)."""
    per = crashes_per_hour(c).select("ts", "crashes")
    hours = h.join(per, "ts", "left").select(*IDEALS, F.coalesce("crashes", F.lit(0)).alias("crashes"))
    long = hours.unpivot(["crashes"], list(IDEALS), "measure", "value")
    ideal = F.lit(False)
    for m, v in IDEALS.items():
        ideal = F.when(F.col("measure") == m, _is_ideal(F.col("value"), v)).otherwise(ideal)
    agg = long.groupBy("measure", ideal.alias("ideal")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("crashes").alias("crashes"))
    spark = c.sparkSession
    dom = spark.createDataFrame([(m, b) for m in IDEALS for b in (True, False)], "measure string, ideal boolean")
    out = dom.join(agg, ["measure", "ideal"], "left").select(
        "measure", "ideal", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"),
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"))
    return out.withColumn("rate", safe_ratio(F.col("crashes"), F.col("hours")))


def run_ideal_vs_other_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ideal_vs_other_rate(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def weather_severity_rates(c: DataFrame, h: DataFrame) -> DataFrame:
    """Crashes per hour at Perfect, Moderate, Bad and Terrible levels of wind,
    rain and visibility.  Non-ideal readings fall in three equal-width bins
    over their own range; visibility bins run from clear to poor."""
    per = crashes_per_hour(c).select("ts", "crashes")
    hours = h.join(per, "ts", "left").select(*IDEALS, F.coalesce("crashes", F.lit(0)).alias("crashes"))
    long = hours.unpivot(["crashes"], list(IDEALS), "measure", "value").where(F.col("value").isNotNull())
    ideal = F.lit(False)
    for m, v in IDEALS.items():
        ideal = F.when(F.col("measure") == m, _is_ideal(F.col("value"), v)).otherwise(ideal)
    long = long.withColumn("_ideal", ideal)
    ranges = long.where(~F.col("_ideal")).groupBy("measure").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    params = F.broadcast(st.bin_edges(ranges, 3))
    binned = long.join(params, "measure", "left").withColumn(
        "_bin", F.when(~F.col("_ideal"), st.bin_index(F.col("value"), 3)))
    descending = F.col("measure") == "visibility_km"
    level_no = F.when(F.col("_ideal"), 0).when(descending, 3 - F.col("_bin")).otherwise(F.col("_bin") + 1)
    levels = F.array(*[F.lit(x) for x in SEVERITY_LEVELS])
    agg = binned.groupBy("measure", F.get(levels, level_no).alias("level")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("crashes").alias("crashes"))
    spark = c.sparkSession
    dom = spark.createDataFrame([(m, lv) for m in IDEALS for lv in SEVERITY_LEVELS], "measure string, level string")
    out = dom.join(agg, ["measure", "level"], "left").select(
        "measure", "level", F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
        F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"))
    return out.withColumn("rate", safe_ratio(F.col("crashes"), F.col("hours")))


def run_weather_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_severity_rates(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def rate_by_reading(c: DataFrame, h: DataFrame, measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """Per exact reading (rounded to 9 places): crashes per hour and casualties per crash."""
    per = crashes_per_hour(c)
    hours = h.join(per, "ts", "left").select(
        *measures, F.coalesce("crashes", F.lit(0)).alias("crashes"),
        F.coalesce("injured", F.lit(0)).alias("injured"), F.coalesce("killed", F.lit(0)).alias("killed"))
    long = hours.unpivot(["crashes", "injured", "killed"], list(measures), "measure", "value") \
                .where(F.col("value").isNotNull())
    agg = long.groupBy("measure", F.round("value", 9).alias("value")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("crashes").cast("bigint").alias("crashes"),
        F.sum("injured").cast("bigint").alias("injured"), F.sum("killed").cast("bigint").alias("killed"))
    return agg.where(F.col("crashes") > 0).select(
        "measure", "value", "hours", "crashes", "injured", "killed",
        safe_ratio(F.col("crashes"), F.col("hours")).alias("crashes_per_hour"),
        safe_ratio(F.col("injured"), F.col("crashes")).alias("injured_per_crash"),
        safe_ratio(F.col("killed"), F.col("crashes")).alias("killed_per_crash"))


def run_rate_by_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_by_reading(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


TREND_MEASURES = ["visibility_km", "temp_c", "wind_kmh", "rain_cm"]
TREND_RATES = ["crashes_per_hour", "injured_per_crash", "killed_per_crash"]


def weather_trends(c: DataFrame, h: DataFrame) -> DataFrame:
    """Least-squares line of each rate against each measure's readings."""
    rates = rate_by_reading(c, h, TREND_MEASURES)
    long = rates.unpivot(["measure", "value"], TREND_RATES, "rate", "y")
    return every_group(st.linear_fit(long, ["measure", "rate"], "value", "y"), measure=TREND_MEASURES, rate=TREND_RATES)


def run_weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_trends(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


def daily_condition_severity(c: DataFrame, day_conditions: DataFrame) -> DataFrame:
    """Crashes per day and injuries per crash under each daily weather condition."""
    days = day_conditions.select(tf.parse_iso_date(F.col("datetime")).alias("day"),
                                 map_values(F.col("icon"), WEATHER_ICONS).alias("weather")) \
                         .where(F.col("weather").isNotNull())
    per_day = c.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("injured").alias("injured"), F.sum("killed").alias("killed"))
    joined = days.join(per_day, "day", "left")
    out = joined.groupBy("weather").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("crashes"), F.lit(0)).cast("bigint").alias("crashes"),
        F.coalesce(F.sum("injured"), F.lit(0)).cast("bigint").alias("injured"),
        F.coalesce(F.sum("killed"), F.lit(0)).cast("bigint").alias("killed"))
    return out.select("weather", "days", "crashes", "injured", "killed",
                      safe_ratio(F.col("crashes"), F.col("days")).alias("crashes_per_day"),
                      safe_ratio(F.col("injured"), F.col("crashes")).alias("injured_per_crash"))


def run_daily_condition_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_condition_severity(clean_crashes_from(spark, data_dir), t.day_conditions)


# ------------------------------------------------ cross-check SQL (DuckDB)

_CH = f"WITH c AS ({CLEAN_CRASHES_SQL}),\nh AS ({CLEAN_WEATHER_SQL}),\n" \
      "hl AS (UNPIVOT h ON temp_c, humidity, wind_kmh, rain_cm, visibility_km INTO NAME measure VALUE value)\n"

_POP = """
, pop AS (SELECT measure, 'hours' AS population, value FROM hl
          UNION ALL SELECT hl.measure, 'crashes', hl.value FROM hl JOIN c ON c.ts = hl.ts)
"""

VISIBILITY_BY_HOUR_SQL = _CH + """
SELECT hour(c.ts)::INT AS hour, count(*) AS n, avg(h.visibility_km) AS mean_visibility_km,
       count(*) FILTER (WHERE h.visibility_km > 16) AS n_clear,
       100.0 * count(*) FILTER (WHERE h.visibility_km > 16) / count(*) AS pct_clear,
       100.0 - 100.0 * count(*) FILTER (WHERE h.visibility_km > 16) / count(*) AS pct_reduced
FROM c LEFT JOIN h ON h.ts = c.ts GROUP BY 1
"""

DESCRIBE_WEATHER_SQL = _CH + """
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM hl GROUP BY measure
"""

WEATHER_QUARTILES_SQL = _CH + _POP + """
SELECT measure, population, count(*) AS n, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM pop GROUP BY ALL
"""

_EXT = " UNION ALL ".join(f"SELECT '{m}' AS measure, {lo} AS lo, {hi} AS hi"
                          for m, (lo, hi) in DENSITY_EXTENTS.items())

WEATHER_DENSITY_SQL = _CH + _POP + f"""
, par AS (SELECT measure, population, count(*) AS n, stddev_samp(value) AS sd,
                 quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM pop GROUP BY ALL)
, s0 AS (SELECT *, least(sd, (q3 - q1) / 1.34) AS s FROM par)
, s1 AS (SELECT *, CASE WHEN s IS NULL OR s = 0 THEN sd ELSE s END AS s1 FROM s0)
, s2 AS (SELECT *, CASE WHEN s1 IS NULL OR s1 = 0 THEN abs(q1) ELSE s1 END AS s2 FROM s1)
, bw AS (SELECT measure, population, n, 1.06 * CASE WHEN s2 IS NULL OR s2 = 0 THEN 1 ELSE s2 END * pow(n, -0.2) AS bw FROM s2)
, ext AS ({_EXT})
, grid AS (SELECT bw.*, t.j, lo + t.j * (hi - lo) / 99 AS x FROM bw JOIN ext USING (measure), range(0, 100) t(j))
SELECT g.measure, g.population, g.j::INT AS j, g.x,
       sum(exp(-pow((g.x - p.value) / g.bw, 2) / 2)) / (g.n * g.bw * sqrt(2 * pi())) AS density
FROM grid g JOIN pop p ON p.measure = g.measure AND p.population = g.population
GROUP BY g.measure, g.population, g.j, g.x, g.n, g.bw
"""

_MEAS = list(WEATHER_MEASURES)

WEATHER_CORRELATION_MATRIX_SQL = _CH + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, "
    f"corr({y}, {x}) AS value FROM h" for x in _MEAS for y in _MEAS) + \
    ") WHERE value IS NOT NULL AND NOT isnan(value)"

SPEARMAN_WEATHER_CORRELATION_SQL = _CH + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) AS n, corr(rx, ry) AS value FROM (
  SELECT rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2.0 AS ry
  FROM (SELECT {x} AS a, {y} AS b FROM h WHERE {x} IS NOT NULL AND {y} IS NOT NULL))"""
    for x in _MEAS for y in _MEAS) + ") WHERE value IS NOT NULL AND NOT isnan(value)"


def _bins_sql(src: str, k: int) -> str:
    """Edges over ``src(v)`` and each row's bin, as in the equal-width rule."""
    return f"""
, mm AS (SELECT min(v) AS a0, max(v) AS b0 FROM {src})
, ed AS (SELECT CASE WHEN a0 = b0 THEN a0 - CASE WHEN a0 = 0 THEN 0.001 ELSE abs(a0) * 0.001 END ELSE a0 END AS a,
                CASE WHEN a0 = b0 THEN b0 + CASE WHEN a0 = 0 THEN 0.001 ELSE abs(a0) * 0.001 END ELSE b0 END AS b
         FROM mm WHERE a0 IS NOT NULL)
, dom AS (SELECT t.bin::INT AS bin,
                 CASE WHEN t.bin = 0 THEN a - (b - a) * 0.001 ELSE a + t.bin * (b - a) / {k} END AS lo,
                 a + (t.bin + 1) * (b - a) / {k} AS hi FROM ed, range(0, {k}) t(bin))
, binned AS (SELECT s.*, (SELECT count(*) FROM ed, range(1, {k}) j(j) WHERE a + j.j * (b - a) / {k} < s.v)::INT AS bin
             FROM {src} s)"""


WEATHER_HISTOGRAM_SQL = _CH + ", vals AS (SELECT visibility_km AS v FROM h WHERE visibility_km IS NOT NULL)" + \
    _bins_sql("vals", 17) + """
SELECT d.bin, d.lo, d.hi, round_even((d.lo + d.hi) / 2, 2) AS mid, count(b.v) AS n
FROM dom d LEFT JOIN binned b ON b.bin = d.bin GROUP BY d.bin, d.lo, d.hi
"""

_EXPOSURE_BINS = _CH + """
, per AS (SELECT ts, count(*) AS crashes FROM c GROUP BY ts)
, vals AS (SELECT h.visibility_km AS v, coalesce(per.crashes, 0) AS crashes FROM h LEFT JOIN per ON per.ts = h.ts
           WHERE h.visibility_km IS NOT NULL)""" + _bins_sql("vals", 17) + """
, rates AS (SELECT d.bin, d.lo, d.hi, round_even((d.lo + d.hi) / 2, 2) AS mid, count(b.v) AS hours,
                   coalesce(sum(b.crashes), 0)::BIGINT AS crashes
            FROM dom d LEFT JOIN binned b ON b.bin = d.bin GROUP BY d.bin, d.lo, d.hi)
"""

EXPOSURE_RATE_BY_BIN_SQL = _EXPOSURE_BINS + """
SELECT bin, lo, hi, mid, hours, crashes, crashes / nullif(hours, 0) AS rate FROM rates
"""

WEATHER_RATE_OUTLIERS_SQL = _EXPOSURE_BINS + """
, r AS (SELECT *, CASE WHEN hours > 0 THEN crashes / hours END AS rate FROM rates)
, m AS (SELECT avg(rate) AS mean, stddev_samp(rate) AS sd FROM r)
SELECT bin, mid, hours, crashes, rate, mean, sd, (rate - mean) / nullif(sd, 0) AS z,
       mean - 2 * sd AS band_lo, mean + 2 * sd AS band_hi, abs((rate - mean) / nullif(sd, 0)) > 2 AS outlier
FROM r, m
"""

_IDEAL_ROWS = """
, per AS (SELECT ts, count(*) AS crashes FROM c GROUP BY ts)
, hw AS (SELECT h.*, coalesce(per.crashes, 0) AS crashes FROM h LEFT JOIN per ON per.ts = h.ts)
, il AS (SELECT 'wind_kmh' AS measure, wind_kmh AS value, 0.0 AS ideal_value, crashes FROM hw
         UNION ALL SELECT 'rain_cm', rain_cm, 0.0, crashes FROM hw
         UNION ALL SELECT 'visibility_km', visibility_km, 16.09344, crashes FROM hw)
"""

IDEAL_VS_OTHER_RATE_SQL = _CH + _IDEAL_ROWS + """
, agg AS (SELECT measure, coalesce(abs(value - ideal_value) <= 1e-9, false) AS ideal, count(*) AS hours,
                 sum(crashes)::BIGINT AS crashes FROM il GROUP BY ALL)
, dom AS (SELECT m.measure, b.ideal FROM (VALUES ('wind_kmh'), ('rain_cm'), ('visibility_km')) m(measure),
                 (VALUES (true), (false)) b(ideal))
SELECT dom.measure, dom.ideal, coalesce(hours, 0) AS hours, coalesce(crashes, 0)::BIGINT AS crashes,
       coalesce(crashes, 0) / nullif(coalesce(hours, 0), 0) AS rate
FROM dom LEFT JOIN agg USING (measure, ideal)
"""

WEATHER_SEVERITY_RATES_SQL = _CH + _IDEAL_ROWS + """
, tagged AS (SELECT *, abs(value - ideal_value) <= 1e-9 AS is_ideal FROM il WHERE value IS NOT NULL)
, rng AS (SELECT measure, min(value) AS a0, max(value) AS b0 FROM tagged WHERE NOT is_ideal GROUP BY measure)
, ed AS (SELECT measure,
                CASE WHEN a0 = b0 THEN a0 - CASE WHEN a0 = 0 THEN 0.001 ELSE abs(a0) * 0.001 END ELSE a0 END AS a,
                CASE WHEN a0 = b0 THEN b0 + CASE WHEN a0 = 0 THEN 0.001 ELSE abs(a0) * 0.001 END ELSE b0 END AS b
         FROM rng)
, binned AS (SELECT t.*, CASE WHEN is_ideal THEN NULL ELSE
                    (a + 1 * (b - a) / 3 < value)::INT + (a + 2 * (b - a) / 3 < value)::INT END AS bin
             FROM tagged t LEFT JOIN ed USING (measure))
, lv AS (SELECT measure, CASE WHEN is_ideal THEN 'Perfect'
                 ELSE ['Moderate', 'Bad', 'Terrible'][CASE WHEN measure = 'visibility_km' THEN 3 - bin ELSE bin + 1 END]
                 END AS level, crashes FROM binned)
, agg AS (SELECT measure, level, count(*) AS hours, sum(crashes)::BIGINT AS crashes FROM lv GROUP BY ALL)
, dom AS (SELECT m.measure, l.level FROM (VALUES ('wind_kmh'), ('rain_cm'), ('visibility_km')) m(measure),
                 (VALUES ('Perfect'), ('Moderate'), ('Bad'), ('Terrible')) l(level))
SELECT dom.measure, dom.level, coalesce(crashes, 0)::BIGINT AS crashes, coalesce(hours, 0) AS hours,
       coalesce(crashes, 0) / nullif(coalesce(hours, 0), 0) AS rate
FROM dom LEFT JOIN agg USING (measure, level)
"""

_READINGS = _CH + """
, per AS (SELECT ts, count(*) AS crashes, sum(injured) AS injured, sum(killed) AS killed FROM c GROUP BY ts)
, rr AS (SELECT hl.measure, round(hl.value, 9) AS value, count(*) AS hours,
                coalesce(sum(per.crashes), 0)::BIGINT AS crashes, coalesce(sum(per.injured), 0)::BIGINT AS injured,
                coalesce(sum(per.killed), 0)::BIGINT AS killed
         FROM hl LEFT JOIN per ON per.ts = hl.ts GROUP BY 1, 2)
, rates AS (SELECT measure, value, hours, crashes, injured, killed, crashes / hours AS crashes_per_hour,
                   injured / crashes AS injured_per_crash, killed / crashes AS killed_per_crash
            FROM rr WHERE crashes > 0)
"""

RATE_BY_READING_SQL = _READINGS + "SELECT * FROM rates"

WEATHER_TRENDS_SQL = _READINGS + """
, long AS (UNPIVOT (SELECT * FROM rates WHERE measure IN ('visibility_km', 'temp_c', 'wind_kmh', 'rain_cm'))
           ON crashes_per_hour, injured_per_crash, killed_per_crash INTO NAME rate VALUE y)
, fit AS (SELECT measure, rate, count(*) AS n, regr_slope(y, value) AS slope, regr_intercept(y, value) AS intercept,
                 min(value) AS x_min, max(value) AS x_max FROM long GROUP BY ALL)
SELECT measure, rate, n, slope, intercept, x_min, x_max, intercept + slope * x_min AS y_at_min,
       intercept + slope * x_max AS y_at_max FROM fit
"""

DAILY_CONDITION_SEVERITY_SQL = f"WITH c AS ({CLEAN_CRASHES_SQL})" + """
, d AS (SELECT CAST(datetime AS DATE) AS day,
               CASE icon WHEN 'rain' THEN 'Rainy' WHEN 'clear-day' THEN 'Clear' WHEN 'cloudy' THEN 'Cloudy'
                         WHEN 'partly-cloudy-day' THEN 'Partly cloudy' END AS weather FROM day_conditions)
, per AS (SELECT CAST(ts AS DATE) AS day, count(*) AS crashes, sum(injured) AS injured, sum(killed) AS killed
          FROM c GROUP BY 1)
SELECT weather, count(*) AS days, coalesce(sum(crashes), 0)::BIGINT AS crashes,
       coalesce(sum(injured), 0)::BIGINT AS injured, coalesce(sum(killed), 0)::BIGINT AS killed,
       coalesce(sum(crashes), 0) / count(*) AS crashes_per_day,
       coalesce(sum(injured), 0) / nullif(coalesce(sum(crashes), 0), 0) AS injured_per_crash
FROM d LEFT JOIN per USING (day) WHERE weather IS NOT NULL GROUP BY weather
"""

ENRICH_CRASHES_SQL = f"WITH c AS ({CLEAN_CRASHES_SQL}),\nh AS ({CLEAN_WEATHER_SQL}),\n" \
    + region_edges_sql("districts", "district_pos") + "," \
    + region_assign_sql("districts", "district_pos", "c", "collision_id") + """
SELECT c.collision_id, coalesce(c.ts, h.ts) AS hour_ts, c.collision_id IS NOT NULL AS has_event, c.borough,
       c.lat, c.lon, c.injured, c.killed, c.vehicle, c.factor, h.temp_c, h.humidity, h.wind_kmh, h.rain_cm,
       h.visibility_km, a.pos AS district_pos
FROM c FULL OUTER JOIN h ON h.ts = c.ts
LEFT JOIN assigned_districts a ON a.pid = c.collision_id
"""
