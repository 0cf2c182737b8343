import math

import pytest
from pyspark.sql import functions as F

from crashlens.plans import hotspots as hs
from crashlens.plans.crashes import clean_crashes_from
from crashlens.plans.weather import hourly_weather_from
from conftest import data_dir


def _union_find_clusters(cells):
    parent = {c: c for c in cells}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (x, y) in cells:
        for dx, dy in hs.NEIGHBOURS:
            other = (x + dx, y + dy)
            if other in parent:
                parent[find(other)] = find((x, y))
    groups = {}
    for c in cells:
        groups.setdefault(find(c), set()).add(c)
    return sorted(sorted(g) for g in groups.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_brute_force_components(spark, folder):
    c = clean_crashes_from(spark, data_dir(folder))
    cells = hs.dense_cells(c, 0.002, 4.0).collect()
    expected = _union_find_clusters([(r["cx"], r["cy"]) for r in cells])
    labelled = hs.connected_cells(hs.dense_cells(c, 0.002, 4.0)).collect()
    groups = {}
    for r in labelled:
        groups.setdefault(r["label"], set()).add((r["cx"], r["cy"]))
    assert sorted(sorted(g) for g in groups.values()) == expected
    out = hs.crash_location_clusters(c).toPandas()
    assert out["n"].sum() == sum(r["n"] for r in cells)
    assert list(out["rank"]) == list(range(1, len(out) + 1))
    assert (out["n"].diff().dropna() <= 0).all()


def test_clusters_of_a_hand_made_grid(spark):
    # made-up crash points: two touching dense cells, one separate dense cell, one sparse cell
    pts = [(1, 40.0005, -73.9995)] * 3 + [(2, 40.0025, -73.9975)] * 3 + [(3, 40.0105, -73.9905)] * 3 + \
          [(4, 40.0205, -73.9805)]
    c = spark.createDataFrame([(i, lat, lon, 1) for i, (_, lat, lon) in enumerate(pts)],
                              "collision_id long, lat double, lon double, injured long")
    out = hs.crash_location_clusters(c, cell_deg=0.002, min_density=1.0).orderBy("rank").collect()
    assert [(r["n"], r["n_cells"]) for r in out] == [(6, 2), (3, 1)]


def test_clusters_do_not_depend_on_volume(spark):
    c = clean_crashes_from(spark, data_dir("odd"))
    once = hs.crash_location_clusters(c).toPandas()
    tenfold = hs.crash_location_clusters(c.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10))))).toPandas()
    assert len(once) and list(once["cluster_id"]) == list(tenfold["cluster_id"])
    assert list(once["n"] * 10) == list(tenfold["n"])


def test_effect_tests_statistics(spark):
    d = data_dir("sf0.01")
    out = hs.weather_effect_tests(clean_crashes_from(spark, d), hourly_weather_from(spark, d)).toPandas()
    assert set(out["test"]) == {"ideal wind_kmh", "ideal rain_cm", "ideal visibility_km", "period"}
    for r in out.itertuples():
        n = r.crashes_a + r.crashes_b
        p = r.hours_a / (r.hours_a + r.hours_b)
        z = (r.crashes_a - n * p) / math.sqrt(n * p * (1 - p))
        assert r.z == pytest.approx(z)
        assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=2e-7)
        assert r.significant == (r.p_value < 0.05)
