"""Removal of repeated line runs through a suffix array over line ids.

Every document is a sequence of line ids (hashes of its non-blank lines).
Prefix doubling names the run of 2, 4, 8, ... lines at every position from the
names of its two halves.  Runs never cross documents, so doubling needs no
exchange: each task doubles the documents it reads.  Names replace sorted
ranks; suffixes that share their first lines still form one interval of the
suffix array, found by grouping on the name, and only that grouping shuffles.

A run counts when it has at least ``min_words`` words.  The union of the
shortest such runs that start or end at each line covers every maximal
repeated run, so whole maximal runs go, not pieces of them.  The first copy
(smallest id, then line) stays; all later ones are deleted.

Defined cases: null texts stay null; blank lines belong to no run and stay;
rows that repeat both id and text count as one place and are treated alike; a run that
overlaps its own first copy stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.columns import unused_name

MIN_WORDS = 50
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def _mix(names: np.ndarray) -> np.ndarray:
    names = (names ^ names >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (names ^ names >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def line_runs(texts: Iterable[str], min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, start, length and 128-bit name of each line's shortest runs of ``min_words`` words.

    Starts and lengths count non-blank lines of the text.
    """
    words, ids, first = [], [], [0]
    for text in texts:
        for line in text.split("\n"):
            if n := len(line.split()):
                words.append(n)
                ids.append(xxhash.xxh128_digest(line.strip()))
        first.append(len(words))
    if sum(words) < min_words:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros((0, 2), np.uint64)
    # All texts are handled as one sequence; runs that would leave their text are dropped.
    first = np.array(first)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    forward = np.searchsorted(total, total[:-1] + min_words)  # end of the run that starts at each line
    backward = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # start of the one that ends there
    runs = np.concatenate([np.stack([lines, forward])[:, forward <= first[text_of + 1]],
                           np.stack([backward, lines + 1])[:, backward >= first[text_of]]], axis=1)
    starts, ends = np.divmod(np.unique(runs[0] * (len(words) + 1) + runs[1]), len(words) + 1)
    lengths = ends - starts

    names = np.frombuffer(b"".join(ids), dtype=np.uint64).reshape(-1, 2)
    found = np.empty((len(starts), 2), np.uint64)
    span = 1
    while len(starts):
        # Two overlapping runs of ``span`` lines identify any run of up to twice that length.
        fits = (lengths >= span) & (lengths < 2 * span)
        found[fits] = _mix(names[starts[fits]] * ODD + _mix(names[ends[fits] - span])
                           + lengths[fits, None].astype(np.uint64))
        if lengths.max() < 2 * span:
            break
        names = _mix(names[:-span] * ODD + _mix(names[span:]))
        span *= 2
    return text_of[starts], starts - first[text_of[starts]], lengths, found


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """The ``runs`` (start, lines) that repeat an earlier place, per ``doc_id`` and ``body`` (hash of the text)."""
    def name_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            of, starts, lengths, names = line_runs(batch["text"], min_words)
            signed = names.view(np.int64)
            yield pd.DataFrame({"id": batch["id"].to_numpy()[of], "body": batch["body"].to_numpy()[of],
                                "start": starts, "lines": lengths, "a": signed[:, 0], "b": signed[:, 1]})

    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                        F.xxhash64(text).alias("body")).filter("text IS NOT NULL")
    runs = texts.mapInPandas(name_runs, f"id {id_type}, body bigint, start bigint, lines bigint, a bigint, b bigint")
    intervals = (runs.groupBy("a", "b")
                 .agg(F.min(F.struct("id", "body", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
                 .filter("n > 1").drop("n"))
    same_doc = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("body") == F.col("first.body"))
    later = runs.join(intervals, ["a", "b"]).filter(
        ~same_doc | (F.col("start") >= F.col("first.start") + F.col("lines")))
    return later.groupBy(F.col("id").alias("doc_id"), "body").agg(F.collect_set(F.struct("start", "lines")).alias("runs"))


def _without_runs(text: str, runs) -> tuple[str, int]:
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.split()]
    gone = {filled[i] for run in runs for i in range(run["start"], run["start"] + run["lines"])}
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def drop_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from the text, and ``lines_removed``."""
    @F.pandas_udf("text string, removed bigint")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, 0) if r is None or t is None else _without_runs(t, r) for t, r in zip(texts, runs)],
                            columns=["text", "removed"])

    run_id, run_body, run_list, without = (unused_name(docs, name) for name in ("_id", "_body", "_runs", "_cut"))
    runs = repeated_runs(docs, doc_id, text, min_words).select(
        F.col("doc_id").alias(run_id), F.col("body").alias(run_body), F.col("runs").alias(run_list))
    kept = [c for c in docs.columns if c != "lines_removed"]
    same = F.col(doc_id).eqNullSafe(F.col(run_id)) & (F.xxhash64(text) == F.col(run_body))
    joined = (docs.select(*[F.col(f"`{c}`") for c in kept]).join(runs, same, "left")
              .withColumn(without, F.when(F.col(run_list).isNotNull(), cut(F.col(text), F.col(run_list)))))
    return joined.select(
        *[F.when(F.col(run_list).isNull(), F.col(text)).otherwise(F.col(f"{without}.text")).alias(text) if c == text
          else F.col(f"`{c}`") for c in kept],
        F.coalesce(F.col(f"{without}.removed"), F.lit(0)).alias("lines_removed"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts repeated runs of 50 words or more from the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_runs(docs)
