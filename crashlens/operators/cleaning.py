"""Row-level cleaning operators: versions, recoding, ranges and missing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import broadcast_if_small, check_unique_key


def latest_versions(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Planned as ``row_number() = 1`` so that Spark inserts a partial
    window-group limit before the shuffle: each map task forwards at most one
    row per key, which also collapses exact repeats and hot keys early.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def recode(df: DataFrame, col: str, codes: DataFrame, code_key: str, code_value: str,
           out: str, keep_unmatched: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Exact, case- and space-sensitive recoding of ``col`` through a code list.

    The code list must not repeat a key.  Unmatched values pass through
    unchanged when ``keep_unmatched``, else become NULL.  ``extra`` names
    further code-list columns to carry along.
    """
    n = check_unique_key(codes, code_key)
    small = codes.select(F.col(code_key).alias("_code_key"), F.col(code_value).alias("_code_value"),
                         *[F.col(e) for e in extra])
    joined = df.join(broadcast_if_small(small, n_rows=n), F.col(col) == F.col("_code_key"), "left")
    value = F.coalesce(F.col("_code_value"), F.col(col)) if keep_unmatched else F.col("_code_value")
    return joined.withColumn(out, value).drop("_code_key", "_code_value")


def map_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Literal lookup; values outside the mapping become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def null_outside_range(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """NULL each bounded column outside its closed range; rows are kept."""
    return df.withColumns({c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi) in bounds.items()})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def selection(field: Column, values: Sequence | None) -> Column:
    """Cross-filter predicate for one field.

    An empty selection passes every row (NULLs included); a non-empty one
    keeps rows whose value is in the list, so a NULL never matches.
    """
    if not values:
        return F.lit(True)
    return F.coalesce(field.isin(*values), F.lit(False))


def selections(fields: Mapping[str, Sequence | None]) -> Column:
    """AND across fields of per-field selections (OR within a field)."""
    cond = F.lit(True)
    for name, values in fields.items():
        cond = cond & selection(F.col(name), values)
    return cond
