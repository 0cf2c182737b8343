import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from crashlens.functions import time as tf
from crashlens.operators import statistics as st
from crashlens.operators.cleaning import latest_versions, map_values, selection
from crashlens.plans import crashes as cr
from crashlens.sources.tables import CRASH_REPORTS


def _values(spark, vals, name="v"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in vals], f"{name} double")


def _histogram(spark, vals, k):
    df = _values(spark, vals)
    stats = df.agg(F.min("v").alias("a"), F.max("v").alias("b"))
    params = F.broadcast(st.bin_edges(stats, k))
    counts = {r["bin"]: r["n"] for r in df.crossJoin(params).groupBy(st.bin_index(F.col("v"), k).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    dom = st.bin_domain(params, k).orderBy("bin").collect()
    return [(r["lo"], r["hi"]) for r in dom], [counts.get(r["bin"], 0) for r in dom]


def test_equal_width_bins_are_right_closed(spark):
    edges, counts = _histogram(spark, [1, 2, 3, 4, 7], 3)
    assert edges[0][0] == pytest.approx(0.994) and [hi for _, hi in edges] == pytest.approx([3, 5, 7])
    assert counts == [3, 1, 1]
    assert _histogram(spark, [1, 1.5, 10], 3)[1] == [2, 0, 1]
    assert _histogram(spark, [5, 5], 3)[1] == [0, 2, 0]


def test_describe_and_quartiles(spark):
    long = _values(spark, [1, 2, 4, 8, None], "value").withColumn("measure", F.lit("m"))
    r = st.describe_long(long, ["measure"]).first()
    assert (r["n"], r["mean"], r["min"], r["max"]) == (4, 3.75, 1.0, 8.0)
    assert r["sd"] == pytest.approx(3.095696, abs=1e-6)
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 3.0, 5.0)


def test_exact_quantiles_equal_percentile(spark):
    """Many different values, one of them in a third of all rows, over several ranges."""
    rows = spark.range(6000).selectExpr("id % 3 AS g", "IF(id % 9 < 3, 50.0D, hash(id) % 100000 / 7.0D) AS value", "id % 4 AS w")
    expected = rows.groupBy("g").agg(F.sum("w").alias("n"), F.percentile("value", [0.1, 0.5, 0.999], F.col("w")).alias("q"))
    found = st.exact_quantiles(rows, ["g"], weight="w", shares=[0.1, 0.5, 0.999])
    for a, b in zip(found.orderBy("g").collect(), expected.orderBy("g").collect(), strict=True):
        assert (a["g"], a["n"]) == (b["g"], b["n"]) and a["quantiles"] == pytest.approx(b["q"])
    assert st.exact_quantiles(rows.limit(0), ["g"]).count() == 0


def test_pearson_pairs_skip_missing_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (None, 9.0, 5.0)],
                               "a double, b double, c double")
    rows = {(r["x"], r["y"]): r["value"] for r in st.pearson_pairs(df, ["a", "b", "c"]).collect()}
    assert rows[("a", "b")] == pytest.approx(0.5) and rows[("b", "a")] == pytest.approx(0.5)
    assert not any("c" in k for k in rows)


def test_spearman_uses_average_ranks(spark):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (4.0, 4.0)])],
                               "id long, x double, y double")
    rows = {(r["x"], r["y"]): r["value"] for r in st.spearman_pairs(df, ["x", "y"], "id").collect()}
    # ranks x: 1,2,3,4; y: 1.5,1.5,4,3 -> Pearson of the ranks
    rx, ry = [1, 2, 3, 4], [1.5, 1.5, 4, 3]
    mx, my = sum(rx) / 4, sum(ry) / 4
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    exp = cov / math.sqrt(sum((a - mx) ** 2 for a in rx) * sum((b - my) ** 2 for b in ry))
    assert rows[("x", "y")] == pytest.approx(exp) and rows[("x", "x")] == pytest.approx(1.0)


def test_gaussian_density_point(spark):
    weighted = spark.createDataFrame([("m", 0.0, 1), ("m", 2.0, 1)], "g string, v double, w long")
    params = spark.createDataFrame([("m", 2, 1.0, 0.0, 2.0)], "g string, n long, h double, lo double, hi double")
    out = {r["j"]: r["density"] for r in st.gaussian_density(weighted, params, ["g"], steps=3).collect()}
    assert out[1] == pytest.approx(0.241971, abs=1e-6)


def test_bandwidth_fallbacks(spark):
    row = spark.range(1).select(
        st.bandwidth(F.lit(100), F.lit(2.0), F.lit(1.0), F.lit(1.0)).alias("iqr_zero"),
        st.bandwidth(F.lit(100), F.lit(0.0), F.lit(0.0), F.lit(0.0)).alias("all_zero")).first()
    assert row["iqr_zero"] == pytest.approx(1.06 * 2.0 * 100 ** -0.2)
    assert row["all_zero"] == pytest.approx(1.06 * 100 ** -0.2)


def test_linear_fit(spark):
    df = spark.createDataFrame([("g", 0.0, 1.0), ("g", 1.0, 3.0), ("g", 2.0, 4.0), ("h", 1.0, 2.0)],
                               "k string, x double, y double")
    rows = {r["k"]: r for r in st.linear_fit(df, ["k"], "x", "y").collect()}
    assert rows["g"]["slope"] == pytest.approx(1.5) and rows["g"]["intercept"] == pytest.approx(1.166667, abs=1e-6)
    assert rows["g"]["y_at_max"] == pytest.approx(1.166667 + 3.0, abs=1e-6)
    assert rows["h"]["slope"] is None and rows["h"]["n"] == 1


def test_zscore_bands(spark):
    out = st.zscore_bands(_values(spark, [2, 4, 6]), "v").orderBy("v").collect()
    assert [r["z"] for r in out] == pytest.approx([-1.0, 0.0, 1.0])
    assert out[0]["band_lo"] == pytest.approx(0.0) and out[0]["band_hi"] == pytest.approx(8.0)


def test_iso_weeks_and_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 6, 1, 7),), (dt.datetime(2018, 12, 31, 23),)], "ts timestamp_ntz")
    rows = df.select(tf.iso_week(F.col("ts")).alias("w"), tf.weekday_short(F.col("ts")).alias("d"),
                     tf.hour_label(F.hour("ts")).alias("h"),
                     tf.place_hour_label(F.lit(None).cast("string"), F.hour("ts")).alias("p")).collect()
    assert [(r["w"], r["d"], r["h"], r["p"]) for r in rows] == [(22, "Fri", "07:00H", None), (1, "Mon", "23:00H", None)]


def test_wall_clock_parsing_rejects_bad_text(spark):
    df = spark.createDataFrame([("06/01/2018", "7:05"), ("02/30/2018", "1:00"), ("06/01/2018", "24:00"), ("x", "1:00")],
                               "d string, t string")
    got = [r[0] for r in df.select(tf.parse_us_date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2018, 6, 1, 7, 5), None, None, None]


def _raw(spark, rows):
    base = {f.name: None for f in CRASH_REPORTS.fields}
    out = []
    for r in rows:
        x = dict(base, crash_date="06/01/2018", crash_time="7:30", received_at=dt.datetime(2018, 6, 2))
        x.update(r)
        out.append(tuple(x[f.name] for f in CRASH_REPORTS.fields))
    return spark.createDataFrame(out, CRASH_REPORTS)


def _codes(spark):
    v = spark.createDataFrame([("Taxi", "Car", "Taxi")], "raw_value string, vehicle_class string, fleet_class string")
    f = spark.createDataFrame([("Texting", "Driver Inattention"), ("No Factor", "Unspecified")],
                              "raw_value string, factor_class string")
    return v, f


def test_cleaning_rules(spark):
    # made-up crash records exercising the range, drop, fill and recode rules
    raw = _raw(spark, [
        dict(collision_id=1, latitude=0.0, longitude=-74.0, borough="B1", vehicle_type_1="Hovercraft"),
        dict(collision_id=2, latitude=0.0, longitude=-74.0),
        dict(collision_id=3, latitude=40.5, longitude=-73.9, vehicle_type_1="Taxi", persons_injured=2,
             received_at=dt.datetime(2018, 6, 2)),
        dict(collision_id=3, latitude=40.5, longitude=-73.9, vehicle_type_1="Taxi", persons_injured=3,
             received_at=dt.datetime(2018, 6, 9)),
        dict(collision_id=4, crash_date="13/45/2018", borough="B1"),
    ])
    v, f = _codes(spark)
    rows = {r["collision_id"]: r for r in cr.clean_crash_reports(raw, v, f).collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["lat"] is None and rows[1]["lon"] == -74.0 and rows[1]["vehicle"] == "Hovercraft"
    assert rows[1]["factor"] == "Unspecified" and rows[1]["injured"] == 0
    assert rows[3]["vehicle"] == "Car" and rows[3]["injured"] == 3 and rows[3]["ts"] == dt.datetime(2018, 6, 1, 7)
    assert rows[3]["weekday"] == "Friday" and rows[3]["is_after"] is False


def test_code_lists_must_not_repeat(spark):
    raw = _raw(spark, [dict(collision_id=1, borough="B1")])
    v = spark.createDataFrame([("Taxi", "Car", None), ("Taxi", "Truck", None)],
                              "raw_value string, vehicle_class string, fleet_class string")
    _, f = _codes(spark)
    with pytest.raises(ValueError):
        cr.clean_crash_reports(raw, v, f).collect()


def test_factor_share_keeps_unspecified_in_denominator(spark):
    c = spark.createDataFrame([("Car", "Driving Infraction")] + [("Car", "Unspecified")] * 3 + [("Unknown", "X")],
                              "vehicle string, factor string")
    rows = cr.factor_shares(c).collect()
    assert [(r["vehicle"], r["factor"], r["n"], r["pct"]) for r in rows] == [("Car", "Driving Infraction", 1, 25.0)]


def test_latest_versions_and_selections(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")],
                               "k long, v long, s string")
    assert sorted((r["k"], r["s"]) for r in latest_versions(df, "k", "v").collect()) == [(1, "c"), (2, "x")]
    sel = spark.createDataFrame([("a",), (None,)], "f string")
    assert sel.where(selection(F.col("f"), [])).count() == 2
    assert sel.where(selection(F.col("f"), ["a"])).count() == 1
    assert sel.select(map_values(F.col("f"), {"b": "B"}).alias("m")).where("m IS NOT NULL").count() == 0
