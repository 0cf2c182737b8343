"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of letter trigrams.  Every language
is described by several centroids, found by clustering the vectors of a
bounded sample of its labelled texts.  A text gets the language of the
centroid with the largest cosine, and is rejected when it lies much further
from that centroid than any text the centroid was built from.

Defined cases: null texts and texts without a letter are ``und`` with score 0
and rejected; without any labelled text everything is; equally near languages
go to the alphabetically first; labels that are null teach nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.memory import release_memory
from crashlens.session import materialize

BUCKETS = 1 << 13
SAMPLE_PER_LANGUAGE = 600  # labelled texts per language that the centroids are fitted on
CENTROIDS_PER_LANGUAGE = 4
# A text is rejected below this part of the smallest cosine seen in its cluster.
REJECT_BELOW = 0.25
FULL_LENGTH = 1000  # letters from which a text's cosine no longer depends on its length
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the letter trigrams of a whole text, None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B)
              ^ codes[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - 13)
    return np.bincount(hashed[letter], minlength=BUCKETS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class CentroidModel:
    """Inverse document frequencies, centroids and the smallest cosine accepted at each."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    limits: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            counts = trigram_counts(text) if self.languages else None
            if counts is None:
                out.append((UNDETERMINED, 0.0, True))
                continue
            cosines = self.centroids @ _unit(np.log1p(counts) * self.idf)
            best = int(np.argmax(cosines))
            # A short text shares few trigrams with anything, so less is asked of it.
            limit = self.limits[best] * min(1.0, (counts.sum() / FULL_LENGTH) ** 0.5)
            out.append((self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < limit)))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])


def _clusters(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: centroids and their smallest member cosine."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        nearest = (vectors @ centroids.T).max(axis=1)
        centroids = np.vstack([centroids, vectors[np.argmin(nearest)]])
    for _ in range(12):
        member = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.stack([_unit(vectors[member == c].mean(axis=0)) if (member == c).any() else centroids[c]
                              for c in range(len(centroids))])
    cosines = vectors @ centroids.T
    member = np.argmax(cosines, axis=1)
    used = np.unique(member)
    return centroids[used], np.array([cosines[member == c, c].min() for c in used])


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE, k: int = CENTROIDS_PER_LANGUAGE) -> CentroidModel:
    """Fit centroids on at most ``per_language`` texts of each label, chosen by a hash of the id.

    What reaches the driver is a fixed number of vectors per language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang")).filter("lang IS NOT NULL")
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
              .select("id").distinct())
    texts = (labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
             .filter("lang IS NOT NULL").join(F.broadcast(chosen), "id"))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if (c := trigram_counts(t)) is None else c.astype(np.uint16).tobytes())

    # Filtered only once it is written: before, Spark would count all texts to filter them ahead of the join.
    sample = materialize(texts.select("lang", counted("text").alias("counts"))).filter("counts IS NOT NULL")

    def vectors(rows: pd.DataFrame) -> np.ndarray:
        return np.stack([np.frombuffer(c, np.uint16) for c in rows["counts"]]).astype(np.float32)

    def frequencies(rows: pd.DataFrame) -> pd.DataFrame:
        seen = (vectors(rows) > 0).sum(axis=0).astype(np.int64)
        return pd.DataFrame({"n": [len(rows)], "seen": [seen.tobytes()]})

    parts = sample.groupBy("lang").applyInPandas(frequencies, "n bigint, seen binary").collect()
    total = sum(p["n"] for p in parts)
    seen = sum((np.frombuffer(bytes(p["seen"]), np.int64) for p in parts), np.zeros(BUCKETS, np.int64))
    idf = np.log((1 + total) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def describe(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("counts")
        centroids, lowest = _clusters(_unit(np.log1p(vectors(rows)) * idf), k)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centroids],
                             "lowest": lowest.astype(float)})

    found = sorted(sample.groupBy("lang").applyInPandas(describe, "lang string, centroid binary, lowest double").collect())
    centroids = [np.frombuffer(bytes(r["centroid"]), np.float32) for r in found]
    return CentroidModel(tuple(r["lang"] for r in found), idf,
                         np.stack(centroids) if centroids else np.zeros((0, BUCKETS), np.float32),
                         np.array([r["lowest"] * REJECT_BELOW for r in found]))


def predict(docs: DataFrame, model: CentroidModel, text: str = "text") -> Column:
    """A struct of ``lang_pred``, ``score`` (cosine) and ``rejected`` from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        found = shared.value.predict(texts)
        release_memory()
        return found

    return classify(F.col(text))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the language of the whole ``documents`` table; a third of the ids is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict(docs, model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
