"""Exact duplicate removal in two passes over a Bloom filter.

The first pass counts how often each filter cell is hit.  A text that occurs
twice hits all of its cells at least twice, so rows with a cell hit only once
are certainly unique.  They pass straight through the second pass; only the
remaining rows are shuffled and compared by SHA-256.

Defined cases: a null text counts as the empty text; rows that repeat both id
and text are copies like any other and exactly one of them stays; null ids
order below all others; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_PER_TEXT = 3
# Cells per row keep false suspicions near 0.5 %; the cap keeps the broadcast
# filter at 128 MB.  A fuller filter only sends more rows to the exact pass.
CELLS_PER_ROW = 16
MAX_CELLS = 1 << 30
CELLS_PER_BLOCK = 32768  # one block of Spark's bitmap functions


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in lowercase hex."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _cells(text: str, n_cells: int) -> Column:
    body = F.coalesce(F.col(text), F.lit(""))
    return F.array(*[F.pmod(F.xxhash64(body, F.lit(i)), F.lit(n_cells))
                     for i in range(CELLS_PER_TEXT)])


def repeated_cells(docs: DataFrame, text: str = "text",
                   max_cells: int = MAX_CELLS) -> np.ndarray:
    """Filter cells hit at least twice, as a packed bit array of bounded size."""
    n_cells = CELLS_PER_BLOCK
    n_rows = docs.count()
    while n_cells < min(max_cells, CELLS_PER_ROW * n_rows):
        n_cells *= 2
    hits = (docs.select(F.explode(F.array_distinct(_cells(text, n_cells))).alias("cell"))
            .groupBy("cell").count().filter("count > 1"))
    blocks = (hits.groupBy(F.floor(F.col("cell") / CELLS_PER_BLOCK).alias("block"))
              .agg(F.bitmap_construct_agg(F.col("cell") % CELLS_PER_BLOCK).alias("bits")))
    packed = np.zeros(n_cells // 8, dtype=np.uint8)
    for row in blocks.toLocalIterator():
        start = row["block"] * (CELLS_PER_BLOCK // 8)
        packed[start:start + CELLS_PER_BLOCK // 8] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return packed


def _maybe_repeated(spark: SparkSession, packed: np.ndarray):
    shared = spark.sparkContext.broadcast(packed)

    @F.pandas_udf("boolean")
    def maybe_repeated(cells: pd.Series) -> pd.Series:
        if cells.empty:
            return pd.Series([], dtype=bool)
        at = np.stack(cells.to_numpy())
        bits = shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
        return pd.Series(bits.all(axis=1))

    return maybe_repeated


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    max_cells: int = MAX_CELLS) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest id stays.
    """
    packed = repeated_cells(docs, text, max_cells)
    flag = _maybe_repeated(docs.sparkSession, packed)
    digests = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256"),
                          flag(_cells(text, packed.size * 8)).alias("suspect"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    unique = (digests.filter(~F.col("suspect"))
              .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
                      F.lit(True).alias("kept"), "text_sha256"))
    # Counting equal (text, id) rows first leaves one row per id to join, however often a row repeats.
    rows = (digests.filter("suspect").groupBy("text_sha256", "doc_id")
            .agg(F.count(F.lit(1)).alias("repeats")))
    groups = rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                             F.sum("repeats").alias("group_size"))
    compared = (rows.join(groups, "text_sha256")
                .withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("repeats"))))
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)))
    return unique.unionByName(compared.select(*columns))


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    max_cells: int = MAX_CELLS) -> DataFrame:
    """The input rows without later copies; columns and whole texts are unchanged.

    Every map task sends at most one row per repeated text, so a text that
    fills a third of the table costs no more than any other.
    """
    packed = repeated_cells(docs, text, max_cells)
    flag = _maybe_repeated(docs.sparkSession, packed)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    flagged = docs.select(row.alias("row"), F.col(doc_id).alias("id"), text_digest(text).alias("digest"),
                          flag(_cells(text, packed.size * 8)).alias("suspect"))
    unique = flagged.filter(~F.col("suspect")).select("row.*")
    compared = (flagged.filter("suspect").groupBy("digest")
                .agg(F.max_by("row", F.struct("id")).alias("row")).select("row.*"))
    return unique.unionByName(compared)


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks exact copies in the whole ``documents`` table."""
    return mark_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
