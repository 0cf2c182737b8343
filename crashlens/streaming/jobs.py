"""Incremental jobs: upserts of arriving crash versions and live rollups.

Crash records arrive as versions: the same collision again, later, with
amended values.  The jobs append them and take each collision's latest
version on reading.  Rollups are kept as signed deltas: when a collision's
version changes, the old version's contribution is subtracted and the new
one's added, so an amendment moves a collision between groups instead of
counting it twice.

Streaming jobs keep their progress in the query's checkpoint, from which Spark
repeats an unfinished micro-batch after a restart.  A repeated batch appends
the same versions and deltas again, and such repeats drop out on reading.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.functions.measures import parse_measure
from crashlens.plans.crashes import clean_crash_reports
from crashlens.plans.fleet import CUBE_KEYS, build_fleet_cubes, build_fleet_facts
from crashlens.plans.weather import MEASURES
from crashlens.session import new_output_path
from crashlens.sources.tables import CRASH_REPORTS, STATION_READINGS, Tables
from crashlens.streaming.versions import append_versions, changes, current_crashes, publish, read_appended

# --------------------------------------------------------------- upserts

def arrival_batches(raw: DataFrame, n_batches: int) -> list[tuple[str, DataFrame]]:
    """Split records into ``n_batches`` consecutive ranges of arrival time.

    Range bounds come from approximate quantiles of ``received_at`` (a few
    numbers to the driver); every record falls in exactly one range.
    """
    secs = F.unix_micros(F.col("received_at").cast("timestamp")).cast("double")
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = raw.select(secs.alias("_t")).approxQuantile("_t", probs, 0.001) if probs else []
    cuts = sorted(set(cuts))
    out = []
    lo = None
    for i, hi in enumerate(cuts + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (secs >= lo)
        if hi is not None:
            cond = cond & (secs < hi)
        out.append((f"b{i:05d}", raw.where(cond)))
        lo = hi
    return out


def upsert_crash_reports(spark: SparkSession, raw: DataFrame, root: str, n_batches: int = 4) -> DataFrame:
    """Merge the records batch by batch in arrival order; return the current table.

    After each batch its latest arrival is noted.  A later run, with more
    records or after a failure, goes on from the last one noted.  Records that
    arrived at that very moment are appended again, which changes nothing.
    """
    versions, progress = f"{root}/versions", f"{root}/progress"
    noted = read_appended(spark, progress, "received_at timestamp_ntz")
    mark = noted.agg(F.max("received_at")).first()[0]
    fresh = raw if mark is None else raw.where(F.col("received_at") >= F.lit(mark))
    for _, batch in arrival_batches(fresh, n_batches):
        batch.write.mode("append").parquet(versions)
        batch.agg(F.max("received_at").alias("received_at")).write.mode("append").parquet(progress)
    return current_crashes(read_appended(spark, versions, CRASH_REPORTS))


def run_upsert_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_crash_reports(spark, Tables(spark, data_dir).crash_reports,
                                new_output_path(spark, "crash_upserts"))


# ------------------------------------------------------------- streaming

# A micro-batch takes files up to this size, and one at least. Every batch has its fixed cost,
# so their number must follow the bytes that arrive and not the number of files.
BATCH_BYTES = 256 << 20


def crash_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return spark.readStream.schema(CRASH_REPORTS).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def stream_crash_ingest(spark: SparkSession, source: str, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Ingest every crash-record file under ``source``, then write the current table."""
    versions = f"{root}/versions"
    (crash_stream(spark, source, batch_bytes).writeStream.format("parquet").option("path", versions)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return publish(current_crashes(read_appended(spark, versions, CRASH_REPORTS)), f"{root}/current")


def run_stream_crash_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_crash_ingest(spark, _crash_source(data_dir), new_output_path(spark, "crash_stream"))


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly one input table, a single file or a folder of
    part files; the file-stream source needs a glob or a folder."""
    return os.path.join(data_dir, "{" + f"{name}.parquet" + "}")


def _crash_source(data_dir: str) -> str:
    return table_glob(data_dir, "crash_reports")


def _stream_rollup(spark: SparkSession, source: str, root: str, deltas: Callable[[DataFrame, DataFrame], DataFrame],
                   schema: str, keys: Sequence[str], measures: Sequence[str], batch_bytes: int) -> DataFrame:
    """Sums of ``measures`` per ``keys`` over the current crashes, ``n`` of them, as their versions stream in.

    ``deltas`` turns the crashes before and after a batch into one signed row per
    key.  It must give the same rows when a batch is repeated.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_versions(batch, f"{root}/versions", batch_id)
        (deltas(*changes(spark, f"{root}/versions", batch_id)).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{root}/deltas"))

    (crash_stream(spark, source, batch_bytes).writeStream.foreachBatch(apply)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    once = read_appended(spark, f"{root}/deltas", schema + ", batch bigint").distinct()
    return once.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]).where("n > 0")


def hourly_borough_deltas(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Signed (hour, borough) contributions of replaced and replacing versions."""
    def contrib(df: DataFrame, sign: int) -> DataFrame:
        hour = tf.floor_hour(tf.parse_us_date_time(F.col("crash_date"), F.col("crash_time")))
        return df.select(hour.alias("hour_ts"), "borough", F.lit(sign).cast("bigint").alias("n"),
                         (F.coalesce("persons_injured", F.lit(0)) * sign).cast("bigint").alias("injured")) \
                 .where(F.col("hour_ts").isNotNull())
    both = contrib(previous, -1).unionByName(contrib(current, 1))
    return both.groupBy("hour_ts", "borough").agg(F.sum("n").alias("n"), F.sum("injured").alias("injured"))


def stream_hourly_borough_counts(spark: SparkSession, source: str, root: str,
                                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Collisions and injuries per crash hour and reported borough, kept current
    as versions (late and amended ones included) stream in."""
    counts = _stream_rollup(spark, source, root, hourly_borough_deltas,
                            "hour_ts timestamp_ntz, borough string, n bigint, injured bigint",
                            ["hour_ts", "borough"], ["n", "injured"], batch_bytes)
    return publish(counts, f"{root}/counts")


def run_stream_hourly_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_hourly_borough_counts(spark, _crash_source(data_dir),
                                        new_output_path(spark, "hourly_borough_stream"))


CUBE_DELTAS = ("grain string, month string, vehicle string, weather string, borough string, day date, hour int, "
               "factor_raw string, n bigint, injured bigint, killed bigint")


def fleet_cube_deltas(previous: DataFrame, current: DataFrame, codes: Tables) -> DataFrame:
    """Signed cube rows: the replaced versions' fleet facts count -1, the new ones +1."""
    def facts(raw: DataFrame, sign: int) -> DataFrame:
        c = clean_crash_reports(raw, codes.vehicle_codes, codes.factor_codes)
        f = build_fleet_facts(c, codes.vehicle_codes, codes.day_conditions, codes.borough_shapes)
        return f.withColumns({"weight": F.col("weight") * sign, "injured": F.col("injured") * sign,
                              "killed": F.col("killed") * sign})
    return build_fleet_cubes(facts(previous, -1).unionByName(facts(current, 1)))


def stream_fleet_cube_refresh(spark: SparkSession, source: str, dims: Tables, root: str,
                              batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The five fleet pre-aggregates kept current as crash versions stream in."""
    cubes = _stream_rollup(spark, source, root, lambda before, after: fleet_cube_deltas(before, after, dims),
                           CUBE_DELTAS, ["grain", *CUBE_KEYS], ["n", "injured", "killed"], batch_bytes)
    return publish(cubes, f"{root}/cubes")


def run_stream_fleet_cube_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_fleet_cube_refresh(spark, _crash_source(data_dir), Tables(spark, data_dir),
                                     new_output_path(spark, "fleet_cube_stream"))


def stream_station_hourly_means(spark: SparkSession, source: str, root: str,
                                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Hourly station means maintained from a stream of station reports.

    Repeated reports are dropped by Spark's streaming deduplication; the
    means are a stateful streaming aggregation.  Each micro-batch writes only
    the hours it changed, under its own batch folder, and a replayed one
    rewrites that folder.  An hour's latest row is its answer.
    """
    stream = (spark.readStream.schema(STATION_READINGS).option("maxBytesPerTrigger", batch_bytes)
              .parquet(source))
    rows = (stream.select("station", "valid", *MEASURES).dropDuplicates(["station", "valid"])
            .select("station", tf.parse_iso_minute(F.col("valid")).alias("valid"),
                    *[parse_measure(F.col(m)).alias(m) for m in MEASURES])
            .where(F.col("valid").isNotNull()))
    means = rows.groupBy("station", tf.floor_hour(F.col("valid")).alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("n_reports"), *[F.avg(m).alias(m) for m in MEASURES])
    out_root = f"{root}/means"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/batch={batch_id:012d}")

    query = (means.writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    written = spark.read.parquet(out_root)
    latest = F.max_by(F.struct("n_reports", *MEASURES), "batch").alias("row")
    return written.groupBy("station", "hour_ts").agg(latest).select("station", "hour_ts", "row.*")


def run_stream_station_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_station_hourly_means(spark, table_glob(data_dir, "station_readings"),
                                       new_output_path(spark, "station_means_stream"))


# ------------------------------------------------ cross-check SQL (DuckDB)

LATEST_VERSIONS_SQL = """
SELECT * FROM crash_reports
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY received_at DESC) = 1
"""

HOURLY_BOROUGH_COUNTS_SQL = f"""
SELECT CAST(date_trunc('hour', try_strptime(crash_date || ' ' || crash_time, '%m/%d/%Y %H:%M')) AS TIMESTAMP) AS hour_ts,
       borough, count(*) AS n, sum(coalesce(persons_injured, 0))::BIGINT AS injured
FROM ({LATEST_VERSIONS_SQL}) WHERE try_strptime(crash_date || ' ' || crash_time, '%m/%d/%Y %H:%M') IS NOT NULL
GROUP BY 1, 2
"""
