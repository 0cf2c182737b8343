"""Join helpers: size-checked broadcasts, densification and zero fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables with at most this many rows are shipped to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       n_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Counting runs one small job.  Beyond the bound the frame is returned
    unchanged and Spark plans a shuffle join (AQE may still convert it to a
    broadcast from run-time statistics).
    """
    if n_rows is None:
        n_rows = df.count()
    return F.broadcast(df) if n_rows <= max_rows else df


def check_unique_key(df: DataFrame, key: str, what: str = "code list") -> int:
    """Raise when ``key`` repeats or is NULL; return the row count."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct(F.col(key)).alias("d"),
                 F.count_if(F.col(key).isNull()).alias("z")).first()
    if row["z"]:
        raise ValueError(f"{what}: {row['z']} rows without a {key}")
    if row["n"] != row["d"]:
        raise ValueError(f"{what}: {row['n'] - row['d']} repeated values of {key}")
    return int(row["n"])


def zero_fill(domain: DataFrame, facts: DataFrame, keys: Sequence[str],
              measures: Sequence[str]) -> DataFrame:
    """Every domain row, with the facts' measures or 0 where a key is absent."""
    joined = domain.join(facts, list(keys), "left")
    return joined.select(
        *[c for c in joined.columns if c not in measures],
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def hours_of_day() -> Column:
    """Array 0..23, for densifying hourly series."""
    return F.sequence(F.lit(0), F.lit(23))
