"""Poisson and logistic regression by Newton's method, one distributed aggregate per step.

Every task adds up the likelihood, its slope and its curvature over its own
rows.  Only these sums reach the driver.  Their size depends on the number of
terms, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 40
STEP_LIMIT = 1e-8  # steps below this size, measured in typical values of a term, end the search
CELLS = 4_000_000  # of the design matrix that a task holds at once


@dataclass
class Fit:
    coefficients: np.ndarray
    std_errors: np.ndarray


def _poisson(linear: np.ndarray, n: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    mean = n * np.exp(linear)
    return float((y * linear - mean).sum()), y - mean, mean


def _logistic(linear: np.ndarray, n: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    share = 1 / (1 + np.exp(-linear))
    return float((y * linear - n * np.logaddexp(0, linear)).sum()), y - n * share, n * share * (1 - share)


FAMILIES = {"poisson": _poisson, "logistic": _logistic}


def _sums(rows: DataFrame, family: str, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood, slope, curvature and mean square of every term at coefficients ``at``."""
    size = len(at)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 3, size))
        for batch in batches:
            step = max(1, CELLS // size)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                design = np.zeros((part.num_rows, size))
                row = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                design[row, part["terms"].flatten().to_numpy()] = part["values"].flatten().to_numpy()
                level, slope, weight = FAMILIES[family](design @ at, part["n"].to_numpy(), part["y"].to_numpy())
                total[:size] += (design * weight[:, None]).T @ design
                total[size] += slope @ design
                total[size + 1] += (design ** 2).sum(axis=0)
                total[size + 2, :1] += level
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         names=["i", "j", "v"])

    found = rows.mapInArrow(add, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros((size + 3, size))
    total[found["i"], found["j"]] = found["v"]
    return total[size + 2, 0], total[size], total[:size], total[size + 1]


def fit(rows: DataFrame, size: int, family: str, penalty: Sequence[float] | None = None) -> Fit | None:
    """Coefficients of ``size`` terms that maximise the likelihood, or None without a unique finite maximum.

    ``rows`` has ``terms`` (term numbers from 0) with their ``values``, other
    terms being 0, the result ``y`` and ``n``: the exposure of a count
    (``poisson``) or the trials of which ``y`` succeeded (``logistic``).
    Half of ``penalty`` times each squared coefficient is taken off.

    Near a finite maximum Newton's steps shrink fast.  A maximum at infinity
    is approached in steps of equal size that never end.
    """
    ridge = np.zeros(size) if penalty is None else np.asarray(penalty, float)
    at, last, best = np.zeros(size), None, -np.inf
    for _ in range(MAX_STEPS):
        level, slope, curvature, squares = _sums(rows, family, at)
        level -= (ridge * at ** 2).sum() / 2
        if last is not None and not level >= best - 1e-9 * abs(best):
            at = (at + last) / 2  # overshot
            continue
        curvature = curvature + np.diag(ridge)
        scale = np.sqrt(np.diag(curvature))
        if not scale.all() or not np.isfinite(scale).all():
            return None
        even = curvature / np.outer(scale, scale)
        if last is None and np.linalg.eigvalsh(even)[0] < 1e-10:
            return None
        try:
            inverse = np.linalg.inv(even) / np.outer(scale, scale)
        except np.linalg.LinAlgError:
            return None
        step = inverse @ (slope - ridge * at)
        last, best, at = at, level, at + step
        if (np.abs(step) * np.sqrt(squares / squares.max())).max() < STEP_LIMIT:
            return Fit(at, np.sqrt(np.diag(inverse)))
    return None
