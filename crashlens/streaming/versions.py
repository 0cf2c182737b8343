"""Appended record versions and what each batch of them changed.

Arriving versions are only ever appended, as plain Parquet partitioned by the
batch and by ranges of a million ids.  The current row of a collision is its
latest version, so rows appended twice by a repeated batch change nothing, and
the work of a batch follows its own size.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.cleaning import latest_versions
from crashlens.sources.tables import CRASH_REPORTS

CRASH_COLUMNS = CRASH_REPORTS.fieldNames()
VERSIONS = T.StructType([*CRASH_REPORTS.fields, T.StructField("batch", T.LongType()),
                         T.StructField("id_range", T.LongType())])
IDS_PER_RANGE = 1_000_000


def read_appended(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Everything appended under ``path``; no rows if nothing was yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to a new folder under ``path`` and read it back; earlier ones stay for their readers."""
    folder = f"{path}/{uuid.uuid4().hex}"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def current_crashes(versions: DataFrame) -> DataFrame:
    return latest_versions(versions.select(*CRASH_COLUMNS), "collision_id", "received_at")


def append_versions(batch: DataFrame, path: str, batch_id: int) -> None:
    id_range = F.floor(F.col("collision_id") / IDS_PER_RANGE).cast("bigint")
    (batch.select(*CRASH_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch"), id_range.alias("id_range"))
     .write.mode("append").partitionBy("batch", "id_range").parquet(path))


def changes(spark: SparkSession, path: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The crashes of an appended batch as they stood before it and as they stand after it.

    Only the id ranges of the batch are read.  Crash ids rise with time, so
    these are few however long the table has grown.
    """
    versions = read_appended(spark, path, VERSIONS).where(F.col("batch") <= batch_id)
    arrived = versions.where(F.col("batch") == batch_id)
    ranges = [row["id_range"] for row in arrived.select("id_range").distinct().collect()]
    touched = (versions.where(F.col("id_range").isin(ranges))
               .join(arrived.select("collision_id").hint("merge"), "collision_id", "left_semi"))
    return current_crashes(touched.where(F.col("batch") < batch_id)), current_crashes(touched)
