"""Globally shuffled shards by a two-pass external shuffle.

Pass one scatters rows by a seeded hash of their key into buckets small
enough for one task's memory.  Pass two shuffles each bucket with
Fisher-Yates and writes it.  Buckets follow each other in one global order
that is cut into shards of equal row counts (they differ by one at most), so
a bucket touches few shards and no third shuffle is needed.

Defined cases: null texts have no bytes; rows with equal keys share a bucket,
so the key should be a row id; an empty table gives empty shards; columns named
``shard`` and ``slot`` are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.columns import unused_name
from crashlens.session import new_output_path

BUCKET_BYTES = 24 << 20
ROW_OVERHEAD = 16


def row_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus a fixed overhead per row."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + ROW_OVERHEAD).cast("bigint")


def write_shards(docs: DataFrame, path: str, n_shards: int, key: str = "doc_id",
                 text: str = "text", seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all columns of ``docs`` to ``path``, one folder per shard, and read them back.

    Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot``, the gapless position
    in the shard.  The same rows and seed give the same order again.
    """
    docs = docs.drop("shard", "slot")
    in_bucket, before_it = unused_name(docs, "bucket"), unused_name(docs, "offset")
    total = docs.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes(text)).alias("bytes")).first()
    n_rows, n_buckets = total["n"], max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(n_buckets)).cast("int")

    before = Window.orderBy(in_bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (docs.groupBy(bucket.alias(in_bucket)).agg(F.count(F.lit(1)).alias("n"))
               .select(in_bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(before_it)))

    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])
    starts = np.array([s * n_rows // n_shards for s in range(n_shards + 1)], dtype=np.int64)

    def shuffle_bucket(rows: pa.Table) -> pa.Table:
        number, offset = rows[in_bucket][0].as_py(), rows[before_it][0].as_py()
        rows = rows.drop_columns([in_bucket, before_it])
        # A fixed order first, so that a task that is run again gives the same shuffle.
        rows = rows.take(pc.sort_indices(rows.select([key]), sort_keys=[(key, "ascending")]))
        order = np.arange(len(rows))
        np.random.default_rng([seed, number]).shuffle(order)
        at = offset + np.arange(len(rows), dtype=np.int64)
        shard = np.searchsorted(starts, at, side="right") - 1
        return (rows.take(pa.array(order))
                .append_column("shard", pa.array(shard.astype(np.int32)))
                .append_column("slot", pa.array(at - starts[shard])))

    shuffled = (docs.withColumn(in_bucket, bucket).join(offsets, in_bucket)
                .groupBy(in_bucket).applyInArrow(shuffle_bucket, schema))
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffles the whole ``documents`` table into 40 shards with equal row counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    shards = write_shards(docs, new_output_path(spark, "shards"), n_shards=40)
    return shards.select(
        "doc_id", row_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
