"""Randomised differential tests against NumPy and pandas."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as stg
from pyspark.sql import functions as F

from crashlens.operators import series
from crashlens.operators import statistics as st

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
values = stg.lists(stg.integers(-50, 50).map(lambda i: i / 4), min_size=1, max_size=30)


def _numpy_bins(vals, k):
    a, b = min(vals), max(vals)
    if a == b:
        pad = 0.001 if a == 0 else abs(a) * 0.001
        a, b = a - pad, b + pad
    inner = [a + j * (b - a) / k for j in range(1, k)]
    counts = [0] * k
    for v in vals:
        counts[sum(e < v for e in inner)] += 1
    return counts


@SETTINGS
@given(values, stg.integers(1, 6))
def test_bins_match_the_edge_rule(spark, vals, k):
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    params = F.broadcast(st.bin_edges(df.agg(F.min("v").alias("a"), F.max("v").alias("b")), k))
    got = {r["bin"]: r["n"] for r in df.crossJoin(params).groupBy(st.bin_index(F.col("v"), k).alias("bin"))
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert [got.get(i, 0) for i in range(k)] == _numpy_bins(vals, k)


@SETTINGS
@given(values)
def test_quartiles_match_numpy_linear(spark, vals):
    long = spark.createDataFrame([("m", float(v)) for v in vals], "measure string, value double")
    r = st.describe_long(long, ["measure"]).first()
    q = np.percentile(np.array(vals, dtype=float), [25, 50, 75], method="linear")
    assert np.allclose([r["q1"], r["median"], r["q3"]], q)
    assert np.isclose(r["mean"], np.mean(vals))


@SETTINGS
@given(stg.lists(stg.one_of(stg.none(), stg.integers(0, 20).map(float)), min_size=1, max_size=40),
       stg.integers(1, 9))
def test_interpolation_matches_pandas(spark, vals, width):
    df = spark.createDataFrame([("S", i, v) for i, v in enumerate(vals)], "station string, t long, v double")
    out = series.interpolate(df, ["station"], "t", ["v"], bucket=F.floor(F.col("t") / width))
    got = [r["v"] for r in out.orderBy("t").collect()]
    expected = pd.Series(vals, dtype="float64").interpolate(method="linear", limit_direction="forward")
    assert np.allclose(np.array(got, dtype=float), expected.to_numpy(), equal_nan=True)
