"""Fleet facts (taxis, ambulances, fire trucks) and the cross-filtered reports over them.

The fact table F keeps one row per fleet crash with its daily weather, the
borough polygon that contains it and calendar labels.  Reports take value
lists per field as selections: an empty list passes every row, a non-empty
one keeps rows whose value is listed (a NULL never matches).  Some fields
only *highlight* (set ``selected``) instead of filtering, as in a linked
dashboard where a chart does not filter itself.

Every report is one pass over F with built-in aggregates.  ``build_fleet_cubes``
materialises the five additive pre-aggregates with one ``groupingSets``
aggregation (one Expand, one shuffle) for consumers that re-slice them.
"""

from __future__ import annotations

import inspect

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.functions.measures import safe_ratio
from crashlens.operators.cleaning import map_values, selection
from crashlens.operators.joins import broadcast_if_small, check_unique_key
from crashlens.operators.spatial import apportion_area, polygon_metrics
from crashlens.plans.crashes import CLEAN_CRASHES_SQL, clean_crashes_from
from crashlens.plans.districts import CITY_AREA_KM2, locate_borough, region_assign_sql, region_edges_sql
from crashlens.plans.exposure import WEATHER_ICONS
from crashlens.session import new_output_path
from crashlens.sources.tables import Tables

FACT_COLUMNS = ["collision_id", "ts", "day", "iso_week", "weekday", "hour", "month", "vehicle",
                "weather", "borough", "injured", "killed", "factor_raw", "factor", "hour_label",
                "place_hour", "weight"]
FLEET_CUTOFF = "2019-01-01"

# The five cube grains: each adds columns to a coarser one.
GRAINS = {
    "g1": ["month", "vehicle", "weather"],
    "g2": ["month", "vehicle", "weather", "borough"],
    "g3": ["month", "vehicle", "weather", "borough", "day"],
    "g4": ["month", "vehicle", "weather", "borough", "day", "hour"],
    "g5": ["month", "vehicle", "weather", "borough", "day", "factor_raw"],
}
CUBE_KEYS = ["month", "vehicle", "weather", "borough", "day", "hour", "factor_raw"]


def _calendar(ts: Column, borough: Column) -> dict[str, Column]:
    hour = F.hour(ts)
    return {"day": F.to_date(ts), "iso_week": tf.iso_week(ts), "weekday": tf.weekday_short(ts),
            "hour": hour, "month": tf.month_name(ts), "hour_label": tf.hour_label(hour),
            "place_hour": tf.place_hour_label(borough, hour)}


def build_fleet_facts(c: DataFrame, vehicle_codes: DataFrame, day_conditions: DataFrame,
                      boroughs: DataFrame, cutoff: str = FLEET_CUTOFF) -> DataFrame:
    """Fleet crashes before ``cutoff`` with daily weather, located borough and labels.

    The vehicle is the fleet class of the raw spelling; crashes on days
    without daily weather drop out; the borough comes from the coordinates,
    not from the report.
    """
    n_codes = check_unique_key(vehicle_codes, "raw_value", "vehicle code list")
    fleet = broadcast_if_small(
        vehicle_codes.where(F.col("fleet_class").isNotNull())
                     .select(F.col("raw_value").alias("vehicle_raw"), F.col("fleet_class").alias("vehicle")),
        n_rows=n_codes)
    n_days = check_unique_key(day_conditions, "datetime", "daily conditions")
    days = broadcast_if_small(
        day_conditions.select(tf.parse_iso_date(F.col("datetime")).alias("day"),
                              map_values(F.col("icon"), WEATHER_ICONS).alias("weather")),
        n_rows=n_days)
    rows = (c.where(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz"))
             .select("collision_id", "ts", "lat", "lon", "vehicle_raw", "injured", "killed",
                     "factor_raw", "factor")
             .join(fleet, "vehicle_raw")
             .withColumn("day", F.to_date("ts"))
             .join(days, "day"))
    located = locate_borough(rows, boroughs, out="borough")
    return located.withColumns(_calendar(F.col("ts"), F.col("borough"))) \
                  .withColumn("weight", F.lit(1).cast("bigint")).select(*FACT_COLUMNS)


def fleet_facts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return build_fleet_facts(clean_crashes_from(spark, data_dir), t.vehicle_codes, t.day_conditions,
                             t.borough_shapes)


def write_fleet_facts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the fleet fact table, write it, and return the written table."""
    out_path = out_path or new_output_path(spark, "fleet_facts")
    fleet_facts_from(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_build_fleet_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_fleet_facts(spark, data_dir)


def pad_fleet_facts(facts: DataFrame) -> DataFrame:
    """F plus zero-weight filler rows for every observed day x borough x vehicle
    x weather x hour combination, so that every grouping has all its cells.

    The borough, vehicle and weather domains are low-cardinality dimension
    values (collected once); the grid is then expanded per observed day, so
    the filler is produced in parallel across day partitions.
    """
    doms = facts.agg(F.sort_array(F.collect_set("borough")).alias("b"),
                     F.sort_array(F.collect_set("vehicle")).alias("v"),
                     F.sort_array(F.collect_set("weather")).alias("w")).first()
    if not (doms["b"] and doms["v"] and doms["w"]):
        return facts
    days = facts.select("day").distinct()
    grid = (days.select("day", F.explode(F.array(*[F.lit(x) for x in doms["b"]])).alias("borough"))
                .select("day", "borough", F.explode(F.array(*[F.lit(x) for x in doms["v"]])).alias("vehicle"))
                .select("day", "borough", "vehicle",
                        F.explode(F.array(*[F.lit(x) for x in doms["w"]])).alias("weather"))
                .select("day", "borough", "vehicle", "weather",
                        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")))
    ts = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("_h"), F.lit(0), F.lit(0))
    filler = grid.withColumn("ts", ts).withColumns(_calendar(F.col("ts"), F.col("borough"))).select(
        F.lit(None).cast("bigint").alias("collision_id"), "ts", "day", "iso_week", "weekday", "hour", "month",
        "vehicle", "weather", "borough", F.lit(None).cast("bigint").alias("injured"),
        F.lit(None).cast("bigint").alias("killed"), F.lit(None).cast("string").alias("factor_raw"),
        F.lit(None).cast("string").alias("factor"), "hour_label", "place_hour",
        F.lit(0).cast("bigint").alias("weight"))
    return facts.unionByName(filler)


def run_pad_fleet_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pad_fleet_facts(fleet_facts_from(spark, data_dir))


def build_fleet_cubes(facts: DataFrame, keep_missing: bool = False) -> DataFrame:
    """The five additive pre-aggregates in one long table keyed by ``grain``.

    Groups with a NULL in one of their grain's columns are dropped unless
    ``keep_missing`` is set, as reports need that also count crashes without a
    borough or weather.  Injuries and deaths are summed only at the factor grain.
    """
    sets = [[F.col(c) for c in cols] for cols in GRAINS.values()]
    agg = facts.groupingSets(sets, *[F.col(c) for c in CUBE_KEYS]).agg(
        F.grouping_id().alias("_gid"), F.sum("weight").alias("n"), F.sum("injured").alias("_inj"),
        F.sum("killed").alias("_kil"))
    # grouping_id sets a bit (most significant first) for every key left out of the set.
    grain = F.lit(None).cast("string")
    complete = F.lit(False)
    for name, cols in GRAINS.items():
        gid = sum(1 << (len(CUBE_KEYS) - 1 - i) for i, k in enumerate(CUBE_KEYS) if k not in cols)
        is_it = F.col("_gid") == gid
        grain = F.when(is_it, F.lit(name)).otherwise(grain)
        nonnull = F.lit(True)
        for k in cols:
            nonnull = nonnull & F.col(k).isNotNull()
        complete = F.when(is_it, F.lit(keep_missing) | nonnull).otherwise(complete)
    out = agg.withColumn("grain", grain).where(complete)
    is_g5 = F.col("grain") == "g5"
    return out.select("grain", *CUBE_KEYS, F.col("n").cast("bigint").alias("n"),
                      F.when(is_g5, F.col("_inj")).cast("bigint").alias("injured"),
                      F.when(is_g5, F.col("_kil")).cast("bigint").alias("killed"))


def write_fleet_cubes(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      keep_missing: bool = False) -> DataFrame:
    """Persist the five pre-aggregates (partitioned by grain) and return the written table."""
    out_path = out_path or new_output_path(spark, "fleet_cubes")
    build_fleet_cubes(fleet_facts_from(spark, data_dir), keep_missing).write.mode("overwrite") \
        .partitionBy("grain").parquet(out_path)
    return spark.read.parquet(out_path).select("grain", *CUBE_KEYS, "n", "injured", "killed")


def run_build_fleet_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_fleet_cubes(spark, data_dir)


def monthly_leaders(cubes: DataFrame) -> DataFrame:
    """The leading weather, vehicle, borough and borough-hour per month and over all months, ties kept.

    Answered from the pre-aggregates alone, each question from the coarsest grain that holds it.
    """
    def answer(question: str, value: Column) -> Column:
        return F.struct(F.lit(question).alias("question"), value.alias("value"))

    grain = F.col("grain")
    answers = F.when(grain == "g1", F.array(answer("weather", F.col("weather")), answer("vehicle", F.col("vehicle")))) \
        .when(grain == "g2", F.array(answer("borough", F.col("borough")))) \
        .when(grain == "g4", F.array(answer("place_hour", tf.place_hour_label(F.col("borough"), F.col("hour")))))
    totals = (cubes.where(grain.isin("g1", "g2", "g4")).select("month", "n", F.explode(answers).alias("a"))
              .groupBy("month", "a.question", "a.value").agg(F.sum("n").alias("n")))
    every = (totals.select(F.explode(F.array("month", F.lit("All"))).alias("month"), "question", "value", "n")
             .groupBy("month", "question", "value").agg(F.sum("n").alias("n")))
    same = Window.partitionBy("month", "question")
    return (every.withColumns({"_top": F.max("n").over(same), "_all": F.sum("n").over(same)})
            .where(F.col("n") == F.col("_top"))
            .select("month", "question", "value", F.col("n").cast("bigint").alias("n"),
                    safe_ratio(F.col("n"), F.col("_all"), 100.0).alias("share_pct")))


def run_monthly_fleet_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_leaders(write_fleet_cubes(spark, data_dir))


def dashboard_answers(cubes: DataFrame) -> DataFrame:
    """Total, busiest day, busiest borough-hour and commonest factor for every choice of the dashboard.

    A choice sets month, vehicle, weather and borough to one value each or
    leaves them open (NULL).  Totals of choices without a borough come from the
    grain without boroughs, so crashes whose borough is unknown count there.
    Cube rows are few, whatever the number of crashes: each goes to the up to
    16 choices that it meets.
    """
    grain = F.col("grain")
    question = F.when(grain.isin("g1", "g2"), "total").when(grain == "g3", "day") \
        .when(grain == "g4", "place_hour").otherwise("factor")
    value = F.when(grain == "g3", F.col("day").cast("string")) \
        .when(grain == "g4", tf.place_hour_label(F.col("borough"), F.col("hour"))) \
        .when(grain == "g5", F.col("factor_raw"))
    rows = cubes.select("grain", "month", "vehicle", "weather", "borough", "n", question.alias("question"),
                        value.alias("value"))
    for field in ("month", "vehicle", "weather"):
        rows = rows.withColumn(field, F.explode(F.array(F.col(field), F.lit(None))))
    boroughs = F.when(grain.isin("g1", "g2"), F.array("borough")).otherwise(F.array(F.col("borough"), F.lit(None)))
    choice = ["month", "vehicle", "weather", "borough", "question"]
    counts = (rows.withColumn("borough", F.explode(boroughs)).groupBy(*choice, "value").agg(F.sum("n").alias("n")))
    return (counts.withColumn("_top", F.max("n").over(Window.partitionBy(*choice))).where("n = _top")
            .select(*choice, "value", F.col("n").cast("bigint").alias("n")))


def run_dashboard_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers from the written pre-aggregates, written for the dashboard to look up."""
    out_path = new_output_path(spark, "dashboard_answers")
    dashboard_answers(write_fleet_cubes(spark, data_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


# ------------------------------------------------------------ selections

def _filter(facts: DataFrame, **lists) -> DataFrame:
    cond = F.lit(True)
    for field, values in lists.items():
        cond = cond & selection(F.col(field), values)
    return facts.where(cond)


def _selected(field: str, values) -> Column:
    return selection(F.col(field), values)


def linked_totals(facts: DataFrame, months=(), vehicles=(), weathers=()) -> DataFrame:
    """Totals by month, by vehicle and by weather, each filtered by the other two lists."""
    lists = {"month": list(months), "vehicle": list(vehicles), "weather": list(weathers)}
    entries = []
    for dim in lists:
        others = F.lit(True)
        for o, vals in lists.items():
            if o != dim:
                others = others & selection(F.col(o), vals)
        entries.append(F.struct(F.lit(dim).alias("dimension"), F.col(dim).alias("value"),
                                others.alias("passes"), selection(F.col(dim), lists[dim]).alias("selected")))
    long = facts.select("weight", F.explode(F.array(*entries)).alias("e")).select("weight", "e.*")
    return (long.where(F.col("passes") & F.col("value").isNotNull())
                .groupBy("dimension", "value", "selected")
                .agg(F.sum("weight").alias("n"))
                .select("dimension", "value", "n", "selected"))


def run_linked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked_totals(fleet_facts_from(spark, data_dir))


def borough_density(facts: DataFrame, boroughs: DataFrame, months=(), vehicles=(), weathers=(),
                    selected_boroughs=(), total_km2: float = CITY_AREA_KM2) -> DataFrame:
    """Filtered count and count per km² for every borough polygon, zeros kept."""
    rows = _filter(facts, month=list(months), vehicle=list(vehicles), weather=list(weathers))
    counts = rows.where(F.col("borough").isNotNull()).groupBy(F.col("borough").alias("boro_name")) \
                 .agg(F.sum("weight").alias("n"))
    areas = apportion_area(polygon_metrics(boroughs, "borough_pos"), total_km2).select("borough_pos", "area_km2")
    out = boroughs.select("borough_pos", "boro_name").join(areas, "borough_pos", "left") \
                  .join(counts, "boro_name", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select("borough_pos", "boro_name", n.alias("n"), "area_km2",
                      safe_ratio(n, F.col("area_km2")).alias("n_per_km2"),
                      _selected("boro_name", list(selected_boroughs)).alias("selected"))


def run_borough_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_density(fleet_facts_from(spark, data_dir), Tables(spark, data_dir).borough_shapes)


def calendar_totals(facts: DataFrame, months=(), vehicles=(), weathers=(), boroughs=(),
                    weekdays=("Mon",)) -> DataFrame:
    """Filtered crashes per day of the month-selected calendar, with peak days of
    the highlighted weekdays.

    One pass: days come from rows passing the month list, and each day's
    count sums only the rows that also pass the other lists.
    """
    rest = (selection(F.col("vehicle"), list(vehicles)) & selection(F.col("weather"), list(weathers))
            & selection(F.col("borough"), list(boroughs)))
    per_day = _filter(facts, month=list(months)).groupBy("day").agg(
        F.coalesce(F.sum(F.when(rest, F.col("weight"))), F.lit(0)).cast("bigint").alias("n"))
    out = per_day.select("day", tf.weekday_short(F.col("day")).alias("weekday"),
                         tf.iso_week(F.col("day")).alias("iso_week"), "n")
    out = out.withColumn("selected", _selected("weekday", list(weekdays)))
    top = F.broadcast(out.where("selected").agg(F.max("n").alias("_max")))
    return out.crossJoin(top).select(
        "day", "weekday", "iso_week", "n", "selected",
        F.coalesce(F.col("selected") & (F.col("n") > 0) & (F.col("n") == F.col("_max")), F.lit(False)).alias("is_peak"))


def run_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_totals(fleet_facts_from(spark, data_dir))


def hourly_series(facts: DataFrame, months=(), vehicles=(), weathers=(), weekdays=("Mon",),
                  boroughs=()) -> DataFrame:
    """Filtered counts per borough for all 24 hours, missing hours as zero.

    One pass: counts per (borough, hour) are gathered into one small map per
    borough (at most 24 entries) and densified with ``transform``.
    """
    rows = _filter(facts, month=list(months), vehicle=list(vehicles), weather=list(weathers),
                   weekday=list(weekdays)).where(F.col("borough").isNotNull())
    counts = rows.groupBy("borough", "hour").agg(F.sum("weight").alias("n"))
    per_borough = counts.groupBy("borough").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("_by_hour"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(23)),
                        lambda h: F.struct(h.alias("hour"),
                                           F.coalesce(F.element_at("_by_hour", h), F.lit(0)).alias("n")))
    out = per_borough.select("borough", F.explode(dense).alias("e"))
    return out.select("borough", F.col("e.hour").cast("int").alias("hour"), F.col("e.n").cast("bigint").alias("n"),
                      _selected("borough", list(boroughs)).alias("selected"))


def run_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_series(fleet_facts_from(spark, data_dir))


def peaks(df: DataFrame, measure: str = "n") -> DataFrame:
    """All rows whose measure equals the overall maximum; none when it is 0 or absent."""
    top = F.broadcast(df.agg(F.max(measure).alias("_max")))
    return df.crossJoin(top).where((F.col(measure) == F.col("_max")) & (F.col("_max") > 0)).drop("_max")


def peak_place_hour(facts: DataFrame, months=(), vehicles=(), weathers=(), weekdays=("Mon",),
                    boroughs=()) -> DataFrame:
    """The busiest borough-and-hour pairs of the selection, ties kept."""
    rows = _filter(facts, month=list(months), vehicle=list(vehicles), weather=list(weathers),
                   weekday=list(weekdays)).where(F.col("borough").isNotNull())
    counts = rows.groupBy("borough", "hour").agg(F.sum("weight").alias("n"))
    return peaks(counts).select("borough", F.col("hour").cast("int").alias("hour"),
                                tf.place_hour_label(F.col("borough"), F.col("hour")).alias("place_hour"),
                                F.col("n").cast("bigint").alias("n"),
                                _selected("borough", list(boroughs)).alias("selected"))


def run_peak_place_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_place_hour(fleet_facts_from(spark, data_dir))


def leaders_at_hour(facts: DataFrame, months=(), vehicles=(), weathers=(), weekdays=("Mon",),
                    hours=(12,), boroughs=()) -> DataFrame:
    """The busiest boroughs in the selected hours, ties kept."""
    rows = _filter(facts, month=list(months), vehicle=list(vehicles), weather=list(weathers),
                   weekday=list(weekdays), hour=list(hours)).where(F.col("borough").isNotNull())
    counts = rows.groupBy("borough").agg(F.sum("weight").alias("n"))
    return peaks(counts).select("borough", F.col("n").cast("bigint").alias("n"),
                                _selected("borough", list(boroughs)).alias("selected"))


def run_leaders_at_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders_at_hour(fleet_facts_from(spark, data_dir))


def hourly_ties(facts: DataFrame, months=(), vehicles=(), weathers=(), weekdays=("Mon",)) -> DataFrame:
    """Per hour, the counts shared by two or more boroughs and who shares them."""
    rows = _filter(facts, month=list(months), vehicle=list(vehicles), weather=list(weathers),
                   weekday=list(weekdays)).where(F.col("borough").isNotNull())
    counts = rows.groupBy("hour", "borough").agg(F.sum("weight").alias("n"))
    ties = counts.groupBy("hour", "n").agg(F.count(F.lit(1)).cast("int").alias("n_members"),
                                           F.sort_array(F.collect_list("borough")).alias("_m"))
    return ties.where(F.col("n_members") >= 2).select(
        F.col("hour").cast("int").alias("hour"), F.col("n").cast("bigint").alias("n"), "n_members",
        F.array_join("_m", ", ").alias("members"))


def run_hourly_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ties(fleet_facts_from(spark, data_dir))


def factor_risk(facts: DataFrame, months=(), vehicles=(), weathers=(), boroughs=(), factors=()) -> DataFrame:
    """Crashes and injuries per crash by raw factor and borough under the selection."""
    rows = _filter(facts, month=list(months), vehicle=list(vehicles), weather=list(weathers)) \
        .where(F.col("borough").isNotNull())
    out = rows.groupBy("factor_raw", "borough").agg(F.sum("weight").alias("n"), F.sum("injured").alias("injured"))
    return out.select("factor_raw", "borough", F.col("n").cast("bigint").alias("n"),
                      F.col("injured").cast("bigint").alias("injured"),
                      safe_ratio(F.col("injured"), F.col("n")).alias("injured_per_n"),
                      (_selected("borough", list(boroughs)) & _selected("factor_raw", list(factors))).alias("selected"))


def run_factor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_risk(fleet_facts_from(spark, data_dir))


# ------------------------------------------------ reports from the pre-aggregates

# The fields by which each report groups; its selections add theirs.
REPORT_FIELDS = {
    linked_totals: {"month", "vehicle", "weather"},
    borough_density: {"borough"},
    calendar_totals: {"day"},
    hourly_series: {"borough", "hour"},
    peak_place_hour: {"borough", "hour"},
    leaders_at_hour: {"borough", "hour", "day"},
    hourly_ties: {"borough", "hour"},
    factor_risk: {"borough", "factor_raw"},
}
SELECTED_FIELDS = {"months": "month", "vehicles": "vehicle", "weathers": "weather", "boroughs": "borough",
                   "selected_boroughs": "borough", "weekdays": "day", "hours": "hour", "factors": "factor_raw"}


def coarsest_grain(fields: set[str]) -> str:
    """The first stored grain that holds all ``fields``; each later one is finer and larger."""
    for name, columns in GRAINS.items():
        if fields <= set(columns):
            return name
    raise ValueError(f"no pre-aggregate holds {sorted(fields)} together")


def facts_from_cubes(cubes: DataFrame, fields: set[str]) -> DataFrame:
    """The coarsest grain with all ``fields`` in the shape of the fact table: counts become weights.

    ``cubes`` must have been built with ``keep_missing``.
    """
    rows = cubes.where(F.col("grain") == coarsest_grain(fields))
    return rows.select(*CUBE_KEYS, tf.weekday_short(F.col("day")).alias("weekday"), "injured", "killed",
                       F.col("n").alias("weight"))


def report_from_cubes(report, cubes: DataFrame, *tables: DataFrame, **selections) -> DataFrame:
    """The same rows as ``report(facts, *tables, **selections)`` without reading the facts."""
    defaults = {name: p.default for name, p in inspect.signature(report).parameters.items() if name in SELECTED_FIELDS}
    chosen = {SELECTED_FIELDS[name] for name, values in (defaults | selections).items() if name in SELECTED_FIELDS and values}
    return report(facts_from_cubes(cubes, REPORT_FIELDS[report] | chosen), *tables, **selections)


# ------------------------------------------------ cross-check SQL (DuckDB)

FLEET_FACTS_SQL = f"WITH c AS ({CLEAN_CRASHES_SQL}),\n" + region_edges_sql("borough_shapes", "borough_pos") + ",\n" \
    + region_assign_sql("borough_shapes", "borough_pos", "c", "collision_id") + """
, base AS (
  SELECT c.collision_id, c.ts, CAST(c.ts AS DATE) AS day, weekofyear(c.ts)::INT AS iso_week,
         strftime(c.ts, '%a') AS weekday, hour(c.ts)::INT AS hour, monthname(c.ts) AS month,
         v.fleet_class AS vehicle,
         CASE d.icon WHEN 'rain' THEN 'Rainy' WHEN 'clear-day' THEN 'Clear' WHEN 'cloudy' THEN 'Cloudy'
                     WHEN 'partly-cloudy-day' THEN 'Partly cloudy' END AS weather,
         b.boro_name AS borough, c.injured, c.killed, c.factor_raw, c.factor
  FROM c JOIN vehicle_codes v ON v.raw_value = c.vehicle_raw AND v.fleet_class IS NOT NULL
  JOIN day_conditions d ON CAST(d.datetime AS DATE) = CAST(c.ts AS DATE)
  LEFT JOIN assigned_borough_shapes a ON a.pid = c.collision_id
  LEFT JOIN borough_shapes b ON b.borough_pos = a.pos
  WHERE c.ts < TIMESTAMP '2019-01-01')
SELECT *, lpad(hour::VARCHAR, 2, '0') || ':00H' AS hour_label,
       borough || ', ' || lpad(hour::VARCHAR, 2, '0') || ':00H' AS place_hour, 1::BIGINT AS weight
FROM base
"""

_F = f"WITH f AS ({FLEET_FACTS_SQL})\n"

LINKED_TOTALS_SQL = _F + """
SELECT 'month' AS dimension, month AS value, sum(weight)::BIGINT AS n, true AS selected FROM f WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT 'vehicle', vehicle, sum(weight)::BIGINT, true FROM f WHERE vehicle IS NOT NULL GROUP BY vehicle
UNION ALL SELECT 'weather', weather, sum(weight)::BIGINT, true FROM f WHERE weather IS NOT NULL GROUP BY weather
"""

BOROUGH_DENSITY_SQL = _F + ", " + region_edges_sql("borough_shapes", "borough_pos") + """
, areas AS (SELECT pos, sum(CASE WHEN rn = 1 THEN 1 ELSE -1 END * abs(s) / 2) AS area FROM (
    SELECT pos, generate_subscripts(poly, 1) AS rn, unnest([list_sum([
        (r[i][1] - r[1][1]) * (r[i + 1][2] - r[1][2]) - (r[i + 1][1] - r[1][1]) * (r[i][2] - r[1][2])
        FOR i IN range(1, len(r))]) FOR r IN poly]) AS s
    FROM parts_borough_shapes) GROUP BY pos)
, counts AS (SELECT borough, sum(weight) AS n FROM f WHERE borough IS NOT NULL GROUP BY borough)
SELECT b.borough_pos, b.boro_name, coalesce(k.n, 0)::BIGINT AS n, 783.84 * a.area / sum(a.area) OVER () AS area_km2,
       coalesce(k.n, 0) / (783.84 * a.area / sum(a.area) OVER ()) AS n_per_km2, true AS selected
FROM borough_shapes b JOIN areas a ON a.pos = b.borough_pos LEFT JOIN counts k ON k.borough = b.boro_name
"""

CALENDAR_TOTALS_SQL = _F + """
, dom AS (SELECT DISTINCT day FROM f)
, counts AS (SELECT day, sum(weight) AS n FROM f GROUP BY day)
, t AS (SELECT dom.day, strftime(dom.day, '%a') AS weekday, weekofyear(dom.day)::INT AS iso_week,
               coalesce(counts.n, 0)::BIGINT AS n, strftime(dom.day, '%a') = 'Mon' AS selected
        FROM dom LEFT JOIN counts USING (day))
SELECT *, coalesce(selected AND n > 0 AND n = (SELECT max(n) FROM t WHERE selected), false) AS is_peak FROM t
"""

_FMON = _F + ", fm AS (SELECT * FROM f WHERE weekday = 'Mon' AND borough IS NOT NULL)\n"

HOURLY_SERIES_SQL = _FMON + """
, counts AS (SELECT borough, hour, sum(weight) AS n FROM fm GROUP BY ALL)
SELECT b.borough, h.hour::INT AS hour, coalesce(counts.n, 0)::BIGINT AS n, true AS selected
FROM (SELECT DISTINCT borough FROM fm) b, range(0, 24) h(hour)
LEFT JOIN counts ON counts.borough = b.borough AND counts.hour = h.hour
"""

PEAK_PLACE_HOUR_SQL = _FMON + """
, counts AS (SELECT borough, hour, sum(weight)::BIGINT AS n FROM fm GROUP BY ALL)
SELECT borough, hour, borough || ', ' || lpad(hour::VARCHAR, 2, '0') || ':00H' AS place_hour, n, true AS selected
FROM counts WHERE n = (SELECT max(n) FROM counts) AND n > 0
"""

LEADERS_AT_HOUR_SQL = _FMON + """
, counts AS (SELECT borough, sum(weight)::BIGINT AS n FROM fm WHERE hour = 12 GROUP BY ALL)
SELECT borough, n, true AS selected FROM counts WHERE n = (SELECT max(n) FROM counts) AND n > 0
"""

HOURLY_TIES_SQL = _FMON + """
, counts AS (SELECT hour, borough, sum(weight)::BIGINT AS n FROM fm GROUP BY ALL)
SELECT hour, n, count(*)::INT AS n_members, array_to_string(list_sort(list(borough)), ', ') AS members
FROM counts GROUP BY hour, n HAVING count(*) >= 2
"""

FACTOR_RISK_SQL = _F + """
SELECT factor_raw, borough, sum(weight)::BIGINT AS n, sum(injured)::BIGINT AS injured,
       sum(injured) / nullif(sum(weight), 0) AS injured_per_n, true AS selected
FROM f WHERE borough IS NOT NULL GROUP BY ALL
"""

BUILD_FLEET_CUBES_SQL = _F + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grain, " + ", ".join(
        (k if k in cols else f"NULL AS {k}") for k in CUBE_KEYS) +
    ", sum(weight)::BIGINT AS n, " +
    ("sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed" if g == "g5"
     else "NULL::BIGINT AS injured, NULL::BIGINT AS killed") +
    f" FROM f WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)}"
    for g, cols in GRAINS.items())

PAD_FLEET_FACTS_SQL = _F + """
, grid AS (SELECT d.day, b.borough, v.vehicle, w.weather, h.hour::INT AS hour,
                  CAST(d.day AS TIMESTAMP) + to_hours(h.hour) AS ts
           FROM (SELECT DISTINCT day FROM f) d,
                (SELECT DISTINCT borough FROM f WHERE borough IS NOT NULL) b,
                (SELECT DISTINCT vehicle FROM f WHERE vehicle IS NOT NULL) v,
                (SELECT DISTINCT weather FROM f WHERE weather IS NOT NULL) w,
                range(0, 24) h(hour))
SELECT * FROM f
UNION ALL
SELECT NULL::BIGINT AS collision_id, ts, day, weekofyear(ts)::INT AS iso_week, strftime(ts, '%a') AS weekday, hour,
       monthname(ts) AS month, vehicle, weather, borough, NULL::BIGINT AS injured, NULL::BIGINT AS killed,
       NULL AS factor_raw, NULL AS factor, lpad(hour::VARCHAR, 2, '0') || ':00H' AS hour_label,
       borough || ', ' || lpad(hour::VARCHAR, 2, '0') || ':00H' AS place_hour, 0::BIGINT AS weight
FROM grid
"""

MONTHLY_LEADERS_SQL = f"""WITH cubes AS ({BUILD_FLEET_CUBES_SQL})
, q AS (SELECT month, 'weather' AS question, weather AS value, n FROM cubes WHERE grain = 'g1'
  UNION ALL SELECT month, 'vehicle', vehicle, n FROM cubes WHERE grain = 'g1'
  UNION ALL SELECT month, 'borough', borough, n FROM cubes WHERE grain = 'g2'
  UNION ALL SELECT month, 'place_hour', borough || ', ' || lpad(hour::VARCHAR, 2, '0') || ':00H', n
            FROM cubes WHERE grain = 'g4')
, t AS (SELECT month, question, value, sum(n)::BIGINT AS n FROM q GROUP BY ALL
  UNION ALL SELECT 'All', question, value, sum(n)::BIGINT FROM q GROUP BY question, value)
SELECT month, question, value, n, 100.0 * n / sum(n) OVER (PARTITION BY month, question) AS share_pct
FROM t QUALIFY n = max(n) OVER (PARTITION BY month, question)
"""

DASHBOARD_ANSWERS_SQL = f"WITH k AS ({BUILD_FLEET_CUBES_SQL})\n" + """
, q AS (
  SELECT grain, month, vehicle, weather, borough, n, CASE grain WHEN 'g3' THEN 'day' WHEN 'g4' THEN 'place_hour' ELSE 'factor' END AS question,
         CASE grain WHEN 'g3' THEN CAST(day AS VARCHAR) WHEN 'g4' THEN borough || ', ' || lpad(hour::VARCHAR, 2, '0') || ':00H'
                    ELSE factor_raw END AS value
  FROM k WHERE grain IN ('g3', 'g4', 'g5'))
, answers AS (
  SELECT month, vehicle, weather, NULL AS borough, 'total' AS question, NULL AS value, sum(n)::BIGINT AS n
  FROM k WHERE grain = 'g1' GROUP BY CUBE (month, vehicle, weather)
  UNION ALL
  SELECT month, vehicle, weather, borough, 'total', NULL, sum(n)::BIGINT
  FROM k WHERE grain = 'g2' GROUP BY borough, CUBE (month, vehicle, weather)
  UNION ALL
  SELECT month, vehicle, weather, borough, question, value, sum(n)::BIGINT
  FROM q GROUP BY question, value, CUBE (month, vehicle, weather, borough))
SELECT * FROM answers
QUALIFY n = max(n) OVER (PARTITION BY month, vehicle, weather, borough, question)
"""
