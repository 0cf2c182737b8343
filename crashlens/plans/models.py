"""Statistical models of crashes: what weather, vehicles and factors change about their number and harm.

All models start from one row per observed weather hour or per combination of
a crash's classes, so their cost follows the length of the period and the
size of the code lists, not the number of crashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.time import WEEKDAYS
from crashlens.operators.clustering import k_means
from crashlens.operators.joins import broadcast_if_small
from crashlens.operators.regression import fit
from crashlens.plans.crashes import CLEAN_CRASHES_SQL, PERIOD_YEAR, clean_crashes_from
from crashlens.plans.exposure import crashes_per_hour
from crashlens.plans.weather import CLEAN_WEATHER_SQL, HOURLY_COLUMNS, hourly_weather_from
from crashlens.session import materialize

MEASURES = HOURLY_COLUMNS[1:]
CRITICAL_T = 1.96


def hours_with_counts(c: DataFrame, h: DataFrame) -> DataFrame:
    """Every observed hour with its measures and its number of crashes, 0 included."""
    return (h.join(broadcast_if_small(crashes_per_hour(c).select("ts", "crashes")), "ts", "left")
            .withColumn("crashes", F.coalesce("crashes", F.lit(0)).cast("bigint")))


# ---------------------------------------------------------------- busy hours

def busy_hour_weather(c: DataFrame, h: DataFrame) -> DataFrame:
    """Per hour of day and measure: does the weather of hours with many crashes differ from that of quiet ones?

    An hour is busy when it has more crashes than the mean of its hour of day
    in its year.  Means are compared by the t statistic for unequal variances.
    """
    usual = F.avg("crashes").over(Window.partitionBy("hour", F.year("ts")))
    hours = hours_with_counts(c, h).withColumn("hour", F.hour("ts")).withColumn("busy", F.col("crashes") > usual)
    values = hours.select("hour", "busy", *MEASURES).unpivot(["hour", "busy"], MEASURES, "measure", "value")
    groups = {"busy": F.when(F.col("busy"), F.col("value")), "quiet": F.when(~F.col("busy"), F.col("value"))}
    out = values.groupBy("hour", "measure").agg(*[
        f(value).alias(f"{name}_{group}") for name, f in (("n", F.count), ("mean", F.avg), ("v", F.var_samp))
        for group, value in groups.items()])
    spread = F.sqrt(F.try_divide("v_busy", "n_busy") + F.try_divide("v_quiet", "n_quiet"))
    t = F.when((F.col("n_busy") > 1) & (F.col("n_quiet") > 1),
               F.try_divide(F.col("mean_busy") - F.col("mean_quiet"), spread))
    return out.select("hour", "measure", "n_busy", "n_quiet", "mean_busy", "mean_quiet", t.alias("t"),
                      (F.abs(t) > CRITICAL_T).alias("significant"))


def run_busy_hour_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return busy_hour_weather(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


# ------------------------------------------------------------- crash counts

def hourly_crash_model(c: DataFrame, h: DataFrame) -> DataFrame:
    """Poisson regression of hourly crash counts on weather, period, weekday and hour of day.

    Monday, hour 0 and the earlier period are the base.  Coefficients and what
    follows from them are NULL if the likelihood has no unique finite maximum,
    as when no crash ever happened at some hour of day.
    """
    hours = materialize(hours_with_counts(c, h).where(" AND ".join(f"{m} IS NOT NULL" for m in MEASURES)))
    terms = {"intercept": F.lit(1.0)} | {m: F.col(m) for m in MEASURES} | {"is_after": F.year("ts") == PERIOD_YEAR}
    terms |= {day: F.weekday("ts") == n for n, day in enumerate(WEEKDAYS) if n}
    terms |= {f"hour_{n}": F.hour("ts") == n for n in range(1, 24)}
    rows = hours.select(F.array(*map(F.lit, range(len(terms)))).alias("terms"),
                        F.array(*[term.cast("double") for term in terms.values()]).alias("values"),
                        F.lit(1.0).alias("n"), F.col("crashes").cast("double").alias("y"))
    total = hours.agg(F.count(F.lit(1)).alias("hours"), F.coalesce(F.sum("crashes"), F.lit(0)).alias("crashes")).first()
    model = fit(rows, len(terms), "poisson") if total["crashes"] else None
    found = [(name, *((None,) * 4 if model is None else (
        float(b), float(e), float(b / e), float(np.exp(b)))), total["hours"], total["crashes"])
        for name, b, e in zip(terms, *((model.coefficients, model.std_errors) if model else [[0.0] * len(terms)] * 2))]
    return c.sparkSession.createDataFrame(found, (
        "term string, coefficient double, std_error double, z double, rate_ratio double, n_hours bigint, n_crashes bigint"))


def run_hourly_crash_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_crash_model(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


# -------------------------------------------------------------- harm of crashes

def injury_odds_model(c: DataFrame) -> DataFrame:
    """How each vehicle class, factor class, hour of day and period changes the odds that a crash injures or kills.

    Logistic regression in which every value has its own coefficient, held
    small by half its square.  Crashes are counted per combination of values
    first.
    """
    spark, fields = c.sparkSession, ["vehicle", "factor", "hour", "is_after"]
    values = {"vehicle": F.col("vehicle"), "factor": F.col("factor"), "hour": F.hour("ts").cast("string"),
              "is_after": F.col("is_after").cast("string")}
    cells = materialize(c.select(*[v.alias(f) for f, v in values.items()], (F.col("injured") + F.col("killed") > 0).alias("harm"))
                        .groupBy(*fields).agg(F.count(F.lit(1)).alias("n"), F.count_if("harm").alias("harmful")))
    # Values come from the code lists plus spellings missing there.
    known = (cells.select("n", "harmful", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("t"))
        .groupBy("t.field", "t.value").agg(F.sum("n").alias("n"), F.sum("harmful").alias("harmful"))
        .orderBy("field", "value").collect())
    n, harmful = (sum(r[name] for r in known if r["field"] == "hour") for name in ("n", "harmful"))
    numbered = spark.createDataFrame([(r["field"], r["value"], i) for i, r in enumerate(known, 1)],
                                     "field string, value string, term int")
    rows = cells
    for field in fields:
        own = numbered.where(F.col("field") == field).select(F.col("value").alias(field), F.col("term").alias(f"{field}_term"))
        rows = rows.join(broadcast_if_small(own, n_rows=len(known)), field)
    rows = rows.select(F.array(F.lit(0), *[f"{f}_term" for f in fields]).alias("terms"),
                       F.array(*[F.lit(1.0)] * 5).alias("values"),
                       F.col("n").cast("double").alias("n"), F.col("harmful").cast("double").alias("y"))
    model = fit(rows, len(known) + 1, "logistic", [0.0] + [1.0] * len(known)) if 0 < harmful < n else None
    odds = [None] * (len(known) + 1) if model is None else np.exp(model.coefficients).tolist()
    found = [("intercept", None, n, harmful, odds[0])] if n else []
    found += [(r["field"], r["value"], r["n"], r["harmful"], o) for r, o in zip(known, odds[1:])]
    return spark.createDataFrame(found, "field string, value string, n bigint, harmful bigint, odds_ratio double")


def run_injury_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return injury_odds_model(clean_crashes_from(spark, data_dir))


# ------------------------------------------------------------- weather of days

def weather_day_clusters(c: DataFrame, h: DataFrame, k: int = 4) -> DataFrame:
    """Days grouped by similar weather, with the mean number of crashes per day of each group.

    Measures count in standard deviations.  Days lacking one are not grouped.
    There is one row per day, so the grouping itself works on a small table.
    """
    day = F.to_date("ts").alias("day")
    crashes = c.groupBy(day).agg(F.count(F.lit(1)).alias("crashes"))
    days = materialize(h.groupBy(day).agg(*[F.avg(m).alias(m) for m in MEASURES])
                       .join(broadcast_if_small(crashes), "day", "left")
                       .withColumn("crashes", F.coalesce("crashes", F.lit(0)).cast("bigint")))
    table = days.dropna(subset=MEASURES).select("day", *MEASURES).toPandas().sort_values("day")
    points = table[MEASURES].to_numpy(float)
    spread = points.std(axis=0, ddof=1) if len(points) > 1 else np.zeros(len(MEASURES))
    points = np.where(spread > 0, (points - points.mean(axis=0)) / np.where(spread > 0, spread, 1), 0) if len(points) else points
    groups = k_means(c.sparkSession, points, k) if len(points) else []
    order = {group: n for n, group in enumerate(dict.fromkeys(groups), 1)}
    labels = c.sparkSession.createDataFrame([(d, order[g]) for d, g in zip(table["day"], groups)], "day date, cluster int")
    per_day = F.when(F.col("cluster").isNotNull(), F.avg("crashes").over(Window.partitionBy("cluster")))
    return (days.join(broadcast_if_small(labels, n_rows=len(table)), "day", "left")
            .select("day", *MEASURES, "crashes", "cluster", per_day.alias("cluster_crashes_per_day")))


def run_weather_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_day_clusters(clean_crashes_from(spark, data_dir), hourly_weather_from(spark, data_dir))


# ------------------------------------------------ cross-check SQL (DuckDB)

HOURS_WITH_COUNTS_SQL = f"""WITH c AS ({CLEAN_CRASHES_SQL}), h AS ({CLEAN_WEATHER_SQL}),
hours AS (SELECT h.*, coalesce(n, 0) AS crashes FROM h LEFT JOIN (SELECT ts, count(*) AS n FROM c GROUP BY ts) USING (ts))
"""

BUSY_HOUR_WEATHER_SQL = HOURS_WITH_COUNTS_SQL + """
, flagged AS (SELECT *, hour(ts)::INT AS hour, crashes > avg(crashes) OVER (PARTITION BY hour(ts), year(ts)) AS busy FROM hours)
, long AS (SELECT hour, busy, measure, value FROM flagged
           UNPIVOT INCLUDE NULLS (value FOR measure IN (temp_c, humidity, wind_kmh, rain_cm, visibility_km)))
, s AS (SELECT hour, measure, count(value) FILTER (busy) AS n_busy, count(value) FILTER (NOT busy) AS n_quiet,
               avg(value) FILTER (busy) AS mean_busy, avg(value) FILTER (NOT busy) AS mean_quiet,
               var_samp(value) FILTER (busy) AS v_busy, var_samp(value) FILTER (NOT busy) AS v_quiet FROM long GROUP BY ALL)
, t AS (SELECT *, CASE WHEN n_busy > 1 AND n_quiet > 1 AND v_busy + v_quiet > 0
                       THEN (mean_busy - mean_quiet) / sqrt(v_busy / n_busy + v_quiet / n_quiet) END AS t FROM s)
SELECT hour, measure, n_busy, n_quiet, mean_busy, mean_quiet, t, abs(t) > 1.96 AS significant FROM t
"""
