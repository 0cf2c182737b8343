import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens.operators import series
from crashlens.plans import weather as wx
from conftest import check_against_sql, data_dir, duck

CASES = [
    ("hourly_station_means", wx.run_hourly_station_means, wx.HOURLY_STATION_MEANS_SQL, ["station", "hour_ts"]),
    ("nullity_by_day", wx.run_nullity_by_day, wx.NULLITY_BY_DAY_SQL, ["station", "day", "measure"]),
    ("nullity_correlation", wx.run_nullity_correlation, wx.NULLITY_CORRELATION_SQL, ["x", "y"]),
    ("sensor_gap_runs", wx.run_sensor_gap_runs, wx.SENSOR_GAP_RUNS_SQL, ["station", "first_valid"]),
    ("longest_sensor_gap", wx.run_longest_sensor_gap, wx.LONGEST_SENSOR_GAP_SQL, ["station", "slice_start"]),
    ("interpolate_series", wx.run_interpolate_series, wx.INTERPOLATE_SERIES_SQL, ["station", "valid"]),
    ("readings_after_gap", wx.run_readings_after_gap, wx.READINGS_AFTER_GAP_SQL, ["station", "valid"]),
    ("clean_weather_readings", wx.run_clean_weather_readings, wx.CLEAN_WEATHER_SQL, ["ts"]),
]


@pytest.mark.parametrize("name,run,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_jobs_match_sql(spark, folder, name, run, sql, keys):
    d = data_dir(folder)
    check_against_sql(run(spark, d), duck(d), sql, keys, rtol=1e-9, atol=1e-9)


def _series(spark, values):
    rows = [("S", i + 1, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station string, t long, v double")


def _fill(spark, values, bucket=None):
    df = _series(spark, values)
    out = series.interpolate(df, ["station"], "t", ["v"], bucket=bucket)
    return [r["v"] for r in out.orderBy("t").collect()]


@pytest.mark.parametrize("bucket", [None, "single", "pairs"])
def test_interpolation_hand_case(spark, bucket):
    b = {None: F.lit(0), "single": F.col("t"), "pairs": F.floor(F.col("t") / 2)}[bucket]
    assert _fill(spark, [None, 1, None, None, 4, None], b) == [None, 1, 2, 3, 4, 4]


def test_interpolation_matches_pandas_under_any_bucketing(spark):
    rng = np.random.default_rng(7)
    vals = [None if rng.random() < 0.4 else float(rng.integers(0, 50)) for _ in range(300)]
    vals[0] = None
    expected = pd.Series(vals, dtype="float64").interpolate(method="linear", limit_direction="forward")
    for b in [F.lit(0), F.floor(F.col("t") / 7), F.floor(F.col("t") / 50), F.col("t")]:
        got = _fill(spark, vals, b)
        np.testing.assert_allclose(np.array(got, dtype=float), expected.to_numpy(), rtol=1e-12, equal_nan=True)


def test_renumbered_fill_skips_ineligible_rows(spark):
    df = spark.createDataFrame([("S", 1, 0.0, True), ("S", 2, None, False), ("S", 3, None, False),
                                ("S", 4, None, True), ("S", 5, 8.0, True)],
                               "station string, t long, v double, ok boolean")
    out = series.interpolate(df.withColumn("raw", F.col("v")), ["station", "ok"], "t", ["v"])
    got = [r["v"] if r["ok"] else r["raw"] for r in out.orderBy("t").collect()]
    assert got == [0.0, None, None, 4.0, 8.0]


@pytest.mark.parametrize("per_row", [False, True])
def test_gap_runs_hand_cases(spark, per_row):
    bucket = F.col("t") if per_row else F.lit(0)
    runs = series.gap_runs(_series(spark, [1, None, None, 4, None, 6]), ["station"], "t", "v", bucket).collect()
    got = sorted((r["first"], r["length"], r["before"], r["after"]) for r in runs)
    assert got == [(2, 2, 1, 4), (5, 1, 4, 6)]
    runs = series.gap_runs(_series(spark, [1, 2, None, None]), ["station"], "t", "v", bucket).collect()
    assert [(r["length"], r["before"], r["after"]) for r in runs] == [(2, 2, None)]


@pytest.mark.parametrize("per_row", [False, True])
def test_after_gap_hand_case(spark, per_row):
    bucket = F.col("t") if per_row else F.lit(0)
    out = series.after_gap(_series(spark, [1, None, 3, 4]), ["station"], "t", "v", bucket)
    assert sorted(r["v"] for r in out.collect()) == [1, 3]


def test_repeated_reports_collapse(spark):
    rows = [("Q1", "2018-06-01 00:51", "70", "50", "5", "0.00", "10.00")] * 3 + \
           [("Q1", "2018-06-01 01:51", "M", "M", "T", "T", "M")]
    df = spark.createDataFrame(rows, "station string, valid string, tmpf string, relh string, "
                                     "sknt string, p01i string, vsby string")
    out = wx.hourly_station_means(df).orderBy("hour_ts").collect()
    assert [r["n_reports"] for r in out] == [1, 1]
    assert out[1]["sknt"] is None and out[0]["tmpf"] == 70.0
