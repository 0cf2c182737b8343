"""Estimate of final crash counts while reports are still arriving.

Reports reach the table up to months after the crash, so the latest months
always look quiet.  How much older months grew from one month after the crash
to the next tells how much the recent ones will still grow (the chain-ladder
method).  Crashes are counted once per month and reporting delay; all later
steps work on those few counts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.sources.tables import Tables

AS_OF = datetime.date(2020, 10, 1)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def reporting_delays(raw: DataFrame, as_of: datetime.date = AS_OF) -> DataFrame:
    """``received`` and, before ``as_of``, ``known`` crashes per crash month and ``lag`` in months.

    Months are numbered from year 0.  A collision counts by its first version;
    one whose date can't be read is left out.
    """
    crash_day = tf.parse_us_date_time(F.col("crash_date"), F.lit("0:00"))
    first = (raw.select("collision_id", _month_number(crash_day).alias("m"), "received_at")
             .groupBy("collision_id")
             .agg(F.min_by("m", "received_at").alias("m"), F.min("received_at").alias("received_at"))
             .where(F.col("m").isNotNull()))
    lag = F.greatest(_month_number(F.col("received_at")) - F.col("m"), F.lit(0))
    in_time = F.col("received_at") < F.lit(as_of).cast("timestamp_ntz")
    return first.groupBy("m", lag.alias("lag")).agg(F.count(F.lit(1)).alias("received"), F.count_if(in_time).alias("known"))


def expected_late_reports(raw: DataFrame, as_of: datetime.date = AS_OF) -> DataFrame:
    """Known, expected and finally received crashes per month before ``as_of`` (the first day of a month)."""
    age = F.lit(as_of.year * 12 + as_of.month - 2) - F.col("m")
    delays = reporting_delays(raw, as_of).withColumn("age", age).where("age >= 0")
    months = (delays.groupBy("m", "age").agg(F.sum("known").alias("known"), F.sum("received").alias("received"))
              .where("known > 0"))
    # Growth from k to k + 1 months after the crash, over the months old enough to show it.
    steps = (delays.where("known > 0 AND age > 0")
             .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("age") - 1)))
             .groupBy("k").agg(F.sum(F.when(F.col("lag") <= F.col("k"), F.col("known"))).alias("before"),
                               F.sum(F.when(F.col("lag") <= F.col("k") + 1, F.col("known"))).alias("after")))
    growth = F.coalesce(F.col("after") / F.col("before"), F.lit(1.0))
    still_to_come = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = steps.select(F.col("k").alias("age"), F.product(growth).over(still_to_come).alias("factor"))
    month = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return months.join(factors, "age", "left").select(
        month.alias("month"), F.col("age").cast("int").alias("age"), "known",
        (F.col("known") * F.coalesce("factor", F.lit(1.0))).alias("expected"), "received")


def run_expected_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_late_reports(Tables(spark, data_dir).crash_reports)


# ------------------------------------------------ cross-check SQL (DuckDB)

EXPECTED_LATE_REPORTS_SQL = """
WITH firsts AS (
  SELECT date_trunc('month', try_strptime(crash_date, '%m/%d/%Y'))::DATE AS month, received_at
  FROM crash_reports QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY received_at) = 1
), crashes AS (
  SELECT month, received_at < DATE '2020-10-01' AS in_time,
         greatest(date_diff('month', month, received_at::DATE), 0) AS lag,
         date_diff('month', month, DATE '2020-09-01') AS age
  FROM firsts WHERE month < DATE '2020-10-01'
), months AS (
  SELECT month, age, count(*) FILTER (in_time) AS known, count(*) AS received
  FROM crashes GROUP BY ALL HAVING known > 0
), growth AS (
  SELECT k, coalesce(count(*) FILTER (lag <= k + 1) / nullif(count(*) FILTER (lag <= k), 0), 1) AS g
  FROM crashes, range((SELECT max(age) FROM months)) ks(k) WHERE in_time AND age > k GROUP BY k
)
SELECT month, age::INT AS age, known, known * coalesce((SELECT product(g) FROM growth WHERE k >= age), 1) AS expected,
       received
FROM months
"""
