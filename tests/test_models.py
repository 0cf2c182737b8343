"""Regressions, clusters and tests against independent calculations."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.operators.clustering import k_means
from crashlens.operators.regression import fit
from crashlens.plans import models
from crashlens.plans.crashes import clean_crashes_from
from conftest import check_against_sql, data_dir, duck

C = "ts timestamp_ntz, injured bigint, killed bigint, vehicle string, factor string, is_after boolean"
H = "ts timestamp_ntz, temp_c double, humidity double, wind_kmh double, rain_cm double, visibility_km double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_busy_hours_match_sql(spark, folder):
    d = data_dir(folder)
    check_against_sql(models.run_busy_hour_weather(spark, d), duck(d), models.BUSY_HOUR_WEATHER_SQL,
                      ["hour", "measure"], rtol=1e-6, atol=1e-9)


def test_busy_hours_without_spread(spark):
    hours = [(dt.datetime(2018, 6, day, 5), 10.0 + (day > 3), None, float(day), 0.0, 16.0) for day in range(1, 7)]
    crashes = [(hours[day][0], 0, 0, "Car", "x", False) for day in (3, 4, 5) for _ in range(2)]
    out = {r["measure"]: r for r in models.busy_hour_weather(
        spark.createDataFrame(crashes, C), spark.createDataFrame(hours, H)).collect()}
    assert (out["temp_c"]["n_busy"], out["temp_c"]["mean_busy"], out["temp_c"]["t"]) == (3, 11.0, None)
    assert (out["humidity"]["n_quiet"], out["humidity"]["mean_quiet"], out["humidity"]["significant"]) == (0, None, None)
    assert out["wind_kmh"]["t"] == pytest.approx(3 / np.sqrt(2 / 3)) and out["wind_kmh"]["significant"]


def _design(rows):
    """The hourly model's terms, written out once more."""
    out = []
    for r in rows:
        ts = r["ts"]
        out.append([1, *[r[m] for m in models.MEASURES], ts.year == 2020, *[ts.weekday() == d for d in range(1, 7)],
                    *[ts.hour == x for x in range(1, 24)]])
    return np.array(out, float)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_model_is_at_the_maximum(spark, folder):
    d = data_dir(folder)
    found = models.run_hourly_crash_model(spark, d).collect()
    hours = duck(d).execute(models.HOURS_WITH_COUNTS_SQL + "SELECT * FROM hours").df().dropna().to_dict("records")
    x, y = _design(hours), np.array([r["crashes"] for r in hours], float)
    assert len(found) == 36 and {(r["n_hours"], r["n_crashes"]) for r in found} == {(len(y), int(y.sum()))}
    b = np.array([r["coefficient"] for r in found])
    mean = np.exp(x @ b)
    scale = np.abs(x).max(axis=0)
    assert np.abs((y - mean) @ (x / scale)).max() < 1e-5 * y.sum()
    errors = np.sqrt(np.diag(np.linalg.inv((x / scale).T @ ((x / scale) * mean[:, None])))) / scale
    assert np.allclose([r["std_error"] for r in found], errors, rtol=1e-5)
    assert np.allclose([r["z"] for r in found], b / errors, rtol=1e-4)


def _rows(spark, x, y, n=None):
    n = np.ones(len(y)) if n is None else n
    return spark.createDataFrame([(list(range(len(r))), [float(v) for v in r], float(a), float(b)) for r, a, b in zip(x, n, y)],
                                 "terms array<int>, values array<double>, n double, y double").repartition(3)


def test_no_unique_finite_maximum(spark):
    x = np.array([[1, a, b] for a in (0, 1) for b in (0, 1, 2)])
    assert fit(_rows(spark, x, [3, 2, 4, 1, 2, 2]), 3, "poisson") is not None
    assert fit(_rows(spark, x, [3, 2, 4, 0, 0, 0]), 3, "poisson") is None  # one group without any event
    assert fit(_rows(spark, np.hstack([x, x[:, 1:2]]), [3, 2, 4, 1, 2, 2]), 4, "poisson") is None  # a term twice
    assert fit(_rows(spark, x, [0, 0, 0, 1, 1, 1]), 3, "logistic") is None  # separated
    assert fit(_rows(spark, x[:0], []), 3, "poisson") is None
    # Zeros on both sides of a term hold its coefficient in place although no event has the term.
    bound = fit(_rows(spark, [[1, 0], [1, 0], [1, 1], [1, -1]], [2, 3, 0, 0]), 2, "poisson")
    assert bound is not None and bound.coefficients[1] == pytest.approx(0, abs=1e-6)


def test_empty_tables(spark):
    none, hours = spark.createDataFrame([], C), spark.createDataFrame([], H)
    assert {(r["coefficient"], r["n_hours"]) for r in models.hourly_crash_model(none, hours).collect()} == {(None, 0)}
    assert models.injury_odds_model(none).count() == models.busy_hour_weather(none, hours).count() == 0
    assert models.weather_day_clusters(none, hours).count() == 0


def test_injury_odds_are_at_the_minimum(spark):
    c = clean_crashes_from(spark, data_dir("odd")).cache()
    found = {(r["field"], r["value"]): r for r in models.injury_odds_model(c).collect()}
    rows = c.select("vehicle", "factor", F.hour("ts").cast("string"), F.col("is_after").cast("string"),
                    (F.col("injured") + F.col("killed") > 0)).collect()
    b = {key: np.log(r["odds_ratio"]) for key, r in found.items()}
    slope = dict.fromkeys(b, 0.0)
    for *values, harm in rows:
        keys = [("intercept", None), *zip(("vehicle", "factor", "hour", "is_after"), values)]
        miss = harm - 1 / (1 + np.exp(-sum(b[k] for k in keys)))
        for k in keys:
            slope[k] += miss
    assert max(abs(slope[k] - (b[k] if k[1] is not None else 0)) for k in b) < 1e-5 * len(rows)
    assert found["intercept", None]["n"] == len(rows)
    harmless = c.withColumns({"injured": F.lit(0), "killed": F.lit(0)})
    assert {r["odds_ratio"] for r in models.injury_odds_model(harmless).collect()} == {None}
    c.unpersist()


def _total(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))


@pytest.mark.parametrize("seed", range(4))
def test_small_groupings_equal_exhaustive_search(spark, seed):
    points = np.random.default_rng(seed).normal(size=(9, 2)).round(1)
    best = min(_total(points, np.array(g)) for g in itertools.product(range(3), repeat=9) if len(set(g)) == 3)
    groups = k_means(spark, points, 3, starts=16)
    assert len(set(groups)) == 3 and _total(points, groups) == pytest.approx(best)


def test_groups_of_days(spark):
    out = models.run_weather_day_clusters(spark, data_dir("odd")).toPandas().sort_values("day")
    grouped = out.dropna(subset=models.MEASURES)
    assert (grouped.drop_duplicates("cluster")["cluster"].tolist()) == [1, 2, 3, 4]
    assert out.loc[~out.index.isin(grouped.index), "cluster"].isna().all()
    means = grouped.groupby("cluster")["crashes"].transform("mean")
    assert np.allclose(grouped["cluster_crashes_per_day"], means)
    points = grouped[models.MEASURES].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    more = k_means(spark, points, 4, starts=400)
    assert _total(points, grouped["cluster"].to_numpy()) <= 1.02 * _total(points, more)
    assert set(k_means(spark, np.repeat([[1.0], [2.0]], 3, axis=0), 4)) == {0, 1}
