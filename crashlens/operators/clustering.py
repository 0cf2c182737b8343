"""K-means over a small table of points, from many starts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

STARTS = 64


def _one_start(points: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Sum of squared distances and each point's group, once no single move lowers the sum."""
    rng, n = np.random.default_rng(seed), len(points)
    centers = [points[rng.integers(n)]]
    for _ in range(k - 1):  # far points are likelier to start a group, equal ones never do
        nearest = np.min([((points - c) ** 2).sum(axis=1) for c in centers], axis=0)
        centers.append(points[rng.choice(n, p=nearest / nearest.sum())])
    group = np.argmin([((points - c) ** 2).sum(axis=1) for c in centers], axis=0)
    while True:
        counts = np.bincount(group, minlength=k)
        means = np.stack([np.bincount(group, column, k) for column in points.T], axis=1) / np.maximum(counts, 1)[:, None]
        distance = ((points[:, None] - means[None]) ** 2).sum(axis=2)
        own, rows = counts[group], np.arange(n)
        # What the sum loses when a point leaves its group, and gains where it arrives.
        leaving = np.where(own > 1, distance[rows, group] * own / np.maximum(own - 1, 1), -1)
        arriving = distance * (counts / (counts + 1))[None]
        arriving[rows, group] = np.inf
        gain = leaving - arriving.min(axis=1)
        best = int(gain.argmax())
        if gain[best] <= 1e-12 * (1 + distance.max()):
            return float(distance[rows, group].sum()), group
        group[best] = arriving[best].argmin()


def k_means(spark: SparkSession, points: np.ndarray, k: int, starts: int = STARTS) -> np.ndarray:
    """Each point's group, 0 to k - 1, of the tightest grouping that any start found.

    There are fewer groups only where fewer points differ.  ``points`` is sent
    to every task, so it must be small, such as one row per day.
    """
    k = min(k, len(np.unique(points, axis=0)))
    if k < 2:
        return np.zeros(len(points), int)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_one_start(points, k, seed) for seed in batch["id"]]
            yield pd.DataFrame({"seed": batch["id"], "total": [t for t, _ in found], "groups": [g for _, g in found]})

    tried = spark.range(0, starts, 1, min(starts, spark.sparkContext.defaultParallelism))
    best = tried.mapInPandas(run, "seed bigint, total double, groups array<int>").orderBy("total", "seed").first()
    return np.array(best["groups"])
