import numpy as np
import pytest

from crashlens.functions import time as tf
from crashlens.plans import crashes as cr
from crashlens.plans import exposure as ex
from conftest import check_against_sql, data_dir, duck

CASES = [
    ("enrich_crashes", ex.run_enrich_crashes, ex.ENRICH_CRASHES_SQL, ["hour_ts", "collision_id"]),
    ("visibility_by_hour", ex.run_visibility_by_hour, ex.VISIBILITY_BY_HOUR_SQL, ["hour"]),
    ("describe_weather", ex.run_describe_weather, ex.DESCRIBE_WEATHER_SQL, ["measure"]),
    ("weather_quartiles", ex.run_weather_quartiles, ex.WEATHER_QUARTILES_SQL, ["measure", "population"]),
    ("weather_density", ex.run_weather_density, ex.WEATHER_DENSITY_SQL, ["measure", "population", "j"]),
    ("weather_correlation_matrix", ex.run_weather_correlation_matrix, ex.WEATHER_CORRELATION_MATRIX_SQL, ["x", "y"]),
    ("spearman_weather_correlation", ex.run_spearman_weather_correlation, ex.SPEARMAN_WEATHER_CORRELATION_SQL, ["x", "y"]),
    ("weather_histogram", ex.run_weather_histogram, ex.WEATHER_HISTOGRAM_SQL, ["bin"]),
    ("exposure_rate_by_bin", ex.run_exposure_rate_by_bin, ex.EXPOSURE_RATE_BY_BIN_SQL, ["bin"]),
    ("weather_rate_outliers", ex.run_weather_rate_outliers, ex.WEATHER_RATE_OUTLIERS_SQL, ["bin"]),
    ("ideal_vs_other_rate", ex.run_ideal_vs_other_rate, ex.IDEAL_VS_OTHER_RATE_SQL, ["measure", "ideal"]),
    ("weather_severity_rates", ex.run_weather_severity_rates, ex.WEATHER_SEVERITY_RATES_SQL, ["measure", "level"]),
    ("rate_by_reading", ex.run_rate_by_reading, ex.RATE_BY_READING_SQL, ["measure", "value"]),
    ("weather_trends", ex.run_weather_trends, ex.WEATHER_TRENDS_SQL, ["measure", "rate"]),
    ("daily_condition_severity", ex.run_daily_condition_severity, ex.DAILY_CONDITION_SEVERITY_SQL, ["weather"]),
]


@pytest.mark.parametrize("name,run,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exposure_reports_match_sql(spark, folder, name, run, sql, keys):
    d = data_dir(folder)
    check_against_sql(run(spark, d), duck(d), sql, keys, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, folder):
    d = data_dir(folder)
    got = ex.run_approx_weather_quantiles(spark, d).toPandas().set_index("measure")
    con = duck(d)
    hl = con.execute(ex._CH + "SELECT measure, value FROM hl").df()
    for m, grp in hl.groupby("measure"):
        vals = np.sort(grp["value"].to_numpy())
        n = len(vals)
        assert got.loc[m, "n"] == n
        for p, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            ranks = np.nonzero(vals == got.loc[m, col])[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_binned_density_within_one_percent(spark, folder):
    d = data_dir(folder)
    exact = duck(d).execute(ex.WEATHER_DENSITY_SQL).df()
    got = ex.run_binned_weather_density(spark, d).toPandas()
    m = got.merge(exact, on=["measure", "population", "j"], suffixes=("", "_e"))
    assert len(m) == len(exact) == len(got)
    tol = np.maximum(0.01 * m["density_e"].abs(), 1e-6)
    assert ((m["density"] - m["density_e"]).abs() <= tol).all()
    assert np.allclose(m["x"], m["x_e"])


def test_promised_rows_without_values(spark):
    c = spark.createDataFrame([], "ts timestamp_ntz, injured int, killed int")
    h = spark.createDataFrame([(None, 1.0, 2.0, 3.0, 4.0, None)],
                              "ts timestamp_ntz, temp_c double, humidity double, wind_kmh double, rain_cm double, "
                              "visibility_km double")
    for out, rows in ((ex.describe_weather(h), 5), (ex.approx_weather_quantiles(h), 5), (ex.weather_quartiles(c, h), 10),
                      (ex.weather_trends(c, h), 12)):
        found = out.where("measure = 'visibility_km'").collect()
        assert out.count() == rows and found and all(r["n"] == 0 for r in found)
    assert [(r["year"], r["n"]) for r in cr.time_coverage(c).orderBy("year").collect()] == [(None, 0), (2019, 0)]


def test_zero_and_equal_width_rate_bins_by_hand(spark):
    hour = "timestamp_ntz'2020-07-01 {:02d}:00:00'"
    h = spark.sql(" UNION ALL ".join(
        f"SELECT {hour.format(i)} AS ts, {v}D AS rain_cm, {v}D AS wind_kmh" for i, v in enumerate([0, 0, 1, 11, 11])))
    c = spark.sql(" UNION ALL ".join(f"SELECT {hour.format(i)} AS ts, 0 AS injured, 0 AS killed" for i in (0, 3, 3, 4)))
    out = ex.wind_rain_rate_outliers(c, h).where("measure = 'rain_cm'").orderBy("bin").collect()
    assert [(r["hours"], r["crashes"]) for r in out] == [(2, 1), (1, 0), *[(0, 0)] * 8, (2, 3)]
    assert [r["rate"] for r in out] == [0.5, 0.0, *[None] * 8, 1.5]
    assert (out[0]["lo"], out[1]["lo"], out[1]["hi"], out[10]["hi"]) == (0.0, 0.99, 2.0, 11.0)
    assert abs(out[5]["mean"] - 2 / 3) < 1e-12


def test_rates_away_from_full_visibility(spark):
    hour = "timestamp_ntz'2020-07-01 0{}:00:00'"
    h = spark.sql(" UNION ALL ".join(f"SELECT {hour.format(i)} AS ts, {v}D AS visibility_km" for i, v in enumerate(
        [16.09344, 16.093440000000004, 12, 7, 2])))
    c = spark.sql(" UNION ALL ".join(f"SELECT {hour.format(i)} AS ts, 0 AS injured, 0 AS killed" for i in (0, 2, 2, 4)))
    for empty in (0, 1):
        out = ex.baseline_rate_bins(c, h, "visibility_km", 2, 16.09344, falling=True, count_empty_hours=bool(empty))
        rows = [(r["bin"], r["hi"], r["hours"], r["crashes"]) for r in out.orderBy("bin").collect()]
        assert rows == [(0, 16.09344, 2, 1 + empty), (1, 12.0, 1, 2), (2, 7.0, 2, 1 + empty)]
        rates = ex.exposure_rate_by_bin(c, h, k=2, count_empty_hours=bool(empty)).agg({"crashes": "sum"}).first()[0]
        assert rates == 4 + 2 * empty


def test_weather_coverage_by_hand(spark):
    h = spark.sql("SELECT timestamp_ntz'2020-07-01 05:00:00' AS ts, 1D AS temp_c, 1D AS humidity, 1D AS wind_kmh, "
                  "CAST(NULL AS DOUBLE) AS rain_cm, 1D AS visibility_km")
    c = spark.sql("SELECT explode(array(timestamp_ntz'2020-07-01 05:00:00', timestamp_ntz'2020-07-01 06:00:00', "
                  "timestamp_ntz'2020-07-01 06:00:00', timestamp_ntz'2020-07-02 00:00:00')) AS ts")
    out = ex.hourly_weather_coverage(c, h).orderBy("day").collect()
    assert [tuple(r)[1:] for r in out] == [(1, 23, 0, 3, 2, 1), (0, 24, 0, 1, 1, 1)]


def test_hours_are_zoneless(spark):
    rows = spark.sql("SELECT timestamp_ntz'2020-03-08 02:45:10' AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        out = rows.select(tf.floor_hour(rows["t"]).alias("t"))
        assert out.dtypes == [("t", "timestamp_ntz")] and str(out.first()["t"]) == "2020-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
