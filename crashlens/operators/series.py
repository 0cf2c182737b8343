"""Ordered work on sensor series: positions, neighbours, gap runs, interpolation.

A series is the rows of one key (a station, say) ordered by time.  A plain
window over the key would put a whole series in one task, so a station
holding a third of all reports would hold a third of the work.  Instead the
scan runs in two levels:

1. Rows are windowed within buckets (series key + day).  Each bucket gets
   local row numbers and its own last/next present readings.
2. A summary with one row per bucket (row count, first and last present
   reading, whether its last row is missing) is scanned per series to get
   each bucket's row offset and the readings carried in from neighbouring
   buckets.  It is tiny compared with the rows.

Joining the summary back gives every row its global position and its
nearest present neighbours on both sides, which is all that interpolation,
gap runs and after-gap detection need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"


def _bucket_default(df: DataFrame, order: str) -> Column:
    """Day buckets for time-ordered series; one bucket per series otherwise."""
    kind = df.schema[order].dataType.typeName()
    if kind in ("timestamp", "timestamp_ntz", "date"):
        return F.to_date(F.col(order))
    return F.lit(0)


def ordered_scan(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                 bucket: Column | None = None,
                 eligible: Mapping[str, Column] | None = None) -> DataFrame:
    """Adds, per row, its 0-based position in the series and for each value ``v``:

    * ``_v_pos``: 0-based position among the rows eligible for ``v``
      (all rows unless ``eligible[v]`` says otherwise), so a fill over a
      subset numbers that subset without building a second series;
    * ``_v_prev``: struct(pos, val, ord) of the last present eligible ``v``
      at or before the row;
    * ``_v_next``: struct(pos, val, ord) of the first present eligible ``v``
      at or after the row;
    * ``_v_seen``: number of present eligible ``v`` at or before the row;
    * ``_v_prev_missing``: whether the previous row's ``v`` is missing (NULL on the first row).

    ``order`` must be unique within a series.  ``bucket`` splits a series
    into ordered pieces that are windowed in parallel; it must not decrease
    as ``order`` grows (the default is the day of a time order).
    """
    by = list(by)
    eligible = dict(eligible or {})
    bucket = _bucket_default(df, order) if bucket is None else bucket
    ok = {v: f"_{v}_ok" for v in values}
    d = df.select("*", bucket.alias("_b"),
                  *[F.coalesce(eligible.get(v, F.lit(True)), F.lit(False)).alias(ok[v]) for v in values])
    wb = Window.partitionBy(*by, "_b").orderBy(order)
    run = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rev = Window.partitionBy(*by, "_b").orderBy(F.col(order).desc()) \
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select("*", (F.row_number().over(wb) - 1).alias("_r"),
                 *[(F.count_if(F.col(ok[v])).over(run) - 1).alias(f"_{v}_lc") for v in values])

    def present(v: str) -> Column:
        return F.col(ok[v]) & F.col(v).isNotNull()

    def here(v: str) -> Column:
        return F.when(present(v), F.struct(F.col(f"_{v}_lc").alias("r"), F.col(v).alias("val"),
                                           F.col(order).alias("ord")))

    local_cols = []
    for v in values:
        local_cols += [F.last(here(v), ignorenulls=True).over(run).alias(f"_{v}_lp"),
                       F.last(here(v), ignorenulls=True).over(rev).alias(f"_{v}_np"),
                       F.count_if(present(v)).over(run).alias(f"_{v}_cp"),
                       F.lag(F.col(v).isNull()).over(wb).alias(f"_{v}_lm")]
    d = d.select("*", *local_cols)

    # one summary row per bucket, scanned per series for offsets and carried-in readings
    aggs = [F.count(F.lit(1)).alias("_n")]
    for v in values:
        aggs += [F.min(here(v)).alias(f"_{v}_first"), F.max(here(v)).alias(f"_{v}_last"),
                 F.count_if(F.col(ok[v])).alias(f"_{v}_ecnt"), F.count_if(present(v)).alias(f"_{v}_cnt"),
                 F.max(F.struct(F.col("_r"), F.col(v).isNull().alias("m")))["m"].alias(f"_{v}_endm")]
    s = d.groupBy(*by, "_b").agg(*aggs)
    ws = Window.partitionBy(*by).orderBy("_b")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    s = s.select("*", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                 *[F.coalesce(F.sum(f"_{v}_ecnt").over(before), F.lit(0)).alias(f"_{v}_eoff") for v in values])

    def glob(v: str, st: str) -> Column:
        return F.when(F.col(st).isNotNull(),
                      F.struct((F.col(f"_{v}_eoff") + F.col(st)["r"]).alias("pos"),
                               F.col(st)["val"].alias("val"), F.col(st)["ord"].alias("ord")))

    carried = []
    for v in values:
        carried += [F.col(f"_{v}_eoff"),
                    F.last(glob(v, f"_{v}_last"), ignorenulls=True).over(before).alias(f"_{v}_cin_prev"),
                    F.last(glob(v, f"_{v}_first"), ignorenulls=True).over(after).alias(f"_{v}_cin_next"),
                    F.coalesce(F.sum(f"_{v}_cnt").over(before), F.lit(0)).alias(f"_{v}_cin_seen"),
                    F.lag(f"_{v}_endm").over(ws).alias(f"_{v}_cin_m")]
    s = s.select(*by, "_b", "_off", *carried)
    out = d.join(s, [*by, "_b"])

    internal = {"_b", "_r", "_off"} | {f"_{v}_{k}" for v in values for k in
                                         ("ok", "lc", "lp", "np", "cp", "lm", "eoff", "cin_prev", "cin_next",
                                          "cin_seen", "cin_m")}
    res = [(F.col("_off") + F.col("_r")).alias(POS)]
    for v in values:
        res += [(F.col(f"_{v}_eoff") + F.col(f"_{v}_lc")).alias(f"_{v}_pos"),
                F.coalesce(glob(v, f"_{v}_lp"), F.col(f"_{v}_cin_prev")).alias(f"_{v}_prev"),
                F.coalesce(glob(v, f"_{v}_np"), F.col(f"_{v}_cin_next")).alias(f"_{v}_next"),
                (F.col(f"_{v}_cin_seen") + F.col(f"_{v}_cp")).alias(f"_{v}_seen"),
                F.coalesce(F.col(f"_{v}_lm"), F.col(f"_{v}_cin_m")).alias(f"_{v}_prev_missing")]
    return out.select(*[c for c in df.columns if c not in internal], *res)


def interpolated(v: str) -> Column:
    """Linear fill by position from the neighbours found by :func:`ordered_scan`.

    Present values and rows not eligible for the fill are kept as they are;
    leading gaps stay NULL; trailing gaps repeat the last present value.
    """
    p, n, i = F.col(f"_{v}_prev"), F.col(f"_{v}_next"), F.col(f"_{v}_pos")
    between = p["val"] + (n["val"] - p["val"]) * (i - p["pos"]) / (n["pos"] - p["pos"])
    return (F.when(F.col(v).isNotNull() | p.isNull(), F.col(v))
             .when(n.isNull(), p["val"])
             .otherwise(between))


def scan_columns(values: Sequence[str]) -> list[str]:
    return [POS] + [f"_{v}_{k}" for v in values for k in ("pos", "prev", "next", "seen", "prev_missing")]


def interpolate(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                bucket: Column | None = None,
                eligible: Mapping[str, Column] | None = None) -> DataFrame:
    """Fill each value column linearly by row position within its series.

    With ``eligible[v]`` only those rows take part in ``v``'s fill and are
    renumbered without the others; the other rows keep their value.
    """
    eligible = dict(eligible or {})
    scanned = ordered_scan(df, by, order, values, bucket, eligible)
    fills = {}
    for v in values:
        ok = eligible.get(v)
        fills[v] = interpolated(v) if ok is None else F.when(F.coalesce(ok, F.lit(False)), interpolated(v)).otherwise(F.col(v))
    return scanned.withColumns(fills).drop(*scan_columns(values))


def gap_runs(df: DataFrame, by: Sequence[str], order: str, value: str,
             bucket: Column | None = None) -> DataFrame:
    """Every maximal run of consecutive missing ``value`` rows of each series.

    Returns (by..., first, last, length, before, after): the order values of
    the run's first and last row, its row count, and the order values of
    the present rows just before and after it (NULL at the series ends).
    Runs are keyed by the number of present rows seen so far, so grouping
    them is one aggregation with partial aggregation, however long a run is.
    """
    scanned = ordered_scan(df, by, order, [value], bucket)
    missing = scanned.where(F.col(value).isNull())
    return (missing.groupBy(*by, F.col(f"_{value}_seen").alias("_run"))
            .agg(F.min(order).alias("first"), F.max(order).alias("last"),
                 F.count(F.lit(1)).alias("length"),
                 F.first(F.col(f"_{value}_prev")["ord"], ignorenulls=True).alias("before"),
                 F.first(F.col(f"_{value}_next")["ord"], ignorenulls=True).alias("after"))
            .drop("_run"))


def longest_runs(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """The longest run per series, the earliest one on ties."""
    w = Window.partitionBy(*by).orderBy(F.col("length").desc(), F.col("first").asc())
    return runs.withColumn("_k", F.row_number().over(w)).where("_k = 1").drop("_k")


def after_gap(df: DataFrame, by: Sequence[str], order: str, value: str,
              bucket: Column | None = None) -> DataFrame:
    """Rows whose value is present and whose previous row's value is missing,
    or that start their series."""
    scanned = ordered_scan(df, by, order, [value], bucket)
    prev_missing = F.col(f"_{value}_prev_missing")
    keep = F.col(value).isNotNull() & (prev_missing.isNull() | prev_missing)
    return scanned.where(keep).drop(*scan_columns([value]))
