"""Data-quality profiling: null counts, agreement checks and nullity patterns.

Each profile is a single aggregation pass (``count_if`` per column) followed
by an ``unpivot`` of the one-row or small result, so the cost is one scan
no matter how many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.statistics import pearson_pairs


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows, missing and present values per column, one row per column.

    Only NULL counts as missing; empty or blank strings are present.
    """
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot(["n_rows"], cols, "column_name", "n_missing")
    return long.select("column_name", "n_rows", "n_missing",
                       (F.col("n_rows") - F.col("n_missing")).alias("n_present"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, largest first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), col))


def location_agrees(text: Column, lat: Column, lon: Column) -> Column:
    """True when '(lat, lon)' text, stripped of its outer characters and split
    at ', ', gives exactly two numbers equal to ``lat`` and ``lon``."""
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    parts = F.split(inner, ", ")
    ok = ((F.size(parts) == 2)
          & (F.get(parts, 0).try_cast("double") == lat)
          & (F.get(parts, 1).try_cast("double") == lon))
    return F.coalesce(ok, F.lit(False))


def location_consistency(df: DataFrame, text: str = "location", lat: str = "latitude",
                         lon: str = "longitude") -> DataFrame:
    """One-row check that location text and numeric coordinates agree."""
    t, y, x = F.col(text), F.col(lat), F.col(lon)
    out = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t.isNotNull()).alias("n_text"),
        F.count_if(t.isNotNull() & location_agrees(t, y, x)).alias("n_agree"),
        F.count_if(t.isNull() & (y.isNotNull() | x.isNotNull())).alias("n_orphan_numbers"))
    out = out.withColumn("n_disagree", F.col("n_text") - F.col("n_agree"))
    return out.select("n_rows", "n_text", "n_agree", "n_disagree", "n_orphan_numbers",
                      ((F.col("n_disagree") == 0) & (F.col("n_orphan_numbers") == 0)).alias("consistent"))


def nullity_by_time(df: DataFrame, keys: Sequence[Column], measures: Sequence[str],
                    missing) -> DataFrame:
    """Missing counts per time bucket (and other keys) and measure, long form.

    ``missing`` maps a measure column to its is-missing predicate.
    """
    wide = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(missing(F.col(m))).alias(m) for m in measures])
    key_names = [k for k in wide.columns if k not in measures and k != "n_rows"]
    return (wide.unpivot(key_names + ["n_rows"], list(measures), "measure", "n_missing")
                .select(*key_names, "measure", "n_rows", "n_missing"))


def nullity_correlation(df: DataFrame, measures: Sequence[str], missing) -> DataFrame:
    """Pearson correlation of the is-missing flags of each ordered pair x < y.

    Measures whose flag never varies are dropped.
    """
    flags = df.select(*[F.when(missing(F.col(m)), 1.0).otherwise(0.0).alias(m) for m in measures])
    return pearson_pairs(flags, measures, ordered_pairs=False, with_n=False, drop_constant=True)
