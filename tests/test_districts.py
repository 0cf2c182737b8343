import numpy as np
import pytest

from crashlens.operators.spatial import assign_region, polygon_metrics
from crashlens.plans import districts as ds
from conftest import check_against_sql, data_dir, duck

CASES = [
    ("assign_district", ds.run_assign_district, ds.ASSIGN_DISTRICT_SQL, ["collision_id"]),
    ("district_centroids", ds.run_district_centroids, ds.DISTRICT_CENTROIDS_SQL, ["district_pos"]),
    ("district_stats", ds.run_district_stats, ds.DISTRICT_STATS_SQL, ["district_pos"]),
    ("district_hotspots", ds.run_district_hotspots, ds.DISTRICT_HOTSPOTS_SQL, ["rank"]),
    ("district_hour_counts", ds.run_district_hour_counts, ds.DISTRICT_HOUR_COUNTS_SQL,
     ["district_pos", "hour", "is_after"]),
    ("reported_borough_agreement", ds.run_reported_borough_agreement,
     ds.REPORTED_BOROUGH_AGREEMENT_SQL, ["reported", "located"]),
    ("district_period_change", ds.run_district_period_change, ds.DISTRICT_PERIOD_CHANGE_SQL, ["district_pos"]),
]


@pytest.mark.parametrize("name,run,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_district_reports_match_sql(spark, folder, name, run, sql, keys):
    d = data_dir(folder)
    check_against_sql(run(spark, d), duck(d), sql, keys, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_points_within_bound(spark, folder):
    d = data_dir(folder)
    got = ds.run_approx_distinct_points(spark, d).toPandas()
    exact = duck(d).execute(ds.EXACT_DISTINCT_POINTS_SQL).df()
    merged = got.merge(exact, on="district_pos", how="outer", suffixes=("", "_x"))
    assert len(merged) == len(got) == len(exact)
    assert (merged["n"] == merged["n_x"]).all()
    err = (merged["n_points"] - merged["n_points_x"]).abs()
    assert ((err <= 2) | (err <= 0.05 * merged["n_points_x"])).all()


def _square_with_hole(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
    overlap = [[3.0, 1.0], [6.0, 1.0], [6.0, 5.0], [3.0, 5.0], [3.0, 1.0]]
    return spark.createDataFrame(
        [(1, [[square, hole]]), (0, [[overlap]])],
        "district_pos long, geometry array<array<array<array<double>>>>")


def test_point_in_polygon_edges_holes_and_overlap(spark):
    regions = _square_with_hole(spark)
    pts = spark.createDataFrame(
        [(1, 3.0, 3.0), (2, 1.5, 1.5), (3, 4.0, 2.0), (4, 9.0, 9.0), (5, 0.5, 0.5),
         (6, 0.0, 2.0), (7, 1.0, 1.5), (8, None, 1.0), (9, 3.5, 2.0), (10, 4.0, 4.0)],
        "id long, lon double, lat double")
    got = {r["id"]: r["district_pos"] for r in assign_region(pts, regions).collect()}
    # (3,3) is on the overlapping polygon's edge, so only the square holds it;
    # (3.5,2) lies in both and the lower position wins; (4,2) is on the
    # square's edge but strictly inside the overlapping polygon.
    assert got == {1: 1, 2: None, 3: 0, 4: None, 5: 1, 6: None, 7: None, 8: None, 9: 0, 10: 0}


def test_area_and_centroid_of_square_with_hole(spark):
    regions = _square_with_hole(spark).where("district_pos = 1")
    row = polygon_metrics(regions, "district_pos").first()
    assert row["area"] == pytest.approx(15.0)
    assert row["centroid_lon"] == pytest.approx(2.0333333333)
    assert row["centroid_lat"] == pytest.approx(2.0333333333)


def test_ring_direction_does_not_matter(spark):
    cw = [[[[0.0, 0.0], [0.0, 2.0], [2.0, 2.0], [2.0, 0.0], [0.0, 0.0]]]]
    regions = spark.createDataFrame([(0, cw)], "district_pos long, geometry array<array<array<array<double>>>>")
    row = polygon_metrics(regions, "district_pos").first()
    assert row["area"] == pytest.approx(4.0)
    pts = spark.createDataFrame([(1, 1.0, 1.0)], "id long, lon double, lat double")
    assert assign_region(pts, regions).first()["district_pos"] == 0


def test_core_tables_feed_the_reports(spark, tmp_path_factory):
    from crashlens.plans import crashes as cr, fleet as fl
    from crashlens.plans.warehouse import write_core_tables
    d = data_dir("sf0.01")
    out = str(tmp_path_factory.mktemp("core"))
    tables = write_core_tables(spark, d, out)
    assert tables["crashes"].count() == cr.clean_crashes_from(spark, d).count()
    a = sorted(map(tuple, cr.weekday_profile(tables["crashes"]).collect()))
    b = sorted(map(tuple, cr.run_weekday_profile(spark, d).collect()))
    assert a == b
    assert tables["fleet_cubes"].where("grain = 'g1'").agg({"n": "sum"}).first()[0] == \
        tables["fleet_facts"].where("month IS NOT NULL AND vehicle IS NOT NULL AND weather IS NOT NULL").count()
    assert sorted(map(tuple, fl.hourly_ties(tables["fleet_facts"]).collect())) == \
        sorted(map(tuple, fl.run_hourly_ties(spark, d).collect()))


def _crossings(ring, x, y):
    (x1, y1), (x2, y2) = ring[:-1].T, ring[1:].T
    over = (y1 > y) != (y2 > y)
    return int((x < (x2 - x1)[over] * (y - y1[over]) / (y2 - y1)[over] + x1[over]).sum())


def test_detailed_outlines_are_still_broadcast(spark):
    """Two made-up outlines with 100,000 vertices each, one with a hole, against the plain even-odd rule."""
    angle = np.linspace(0, 2 * np.pi, 100_001)[:-1]
    rng = np.random.default_rng(8)

    def ring(x, y, size, rough):
        radius = size * (1 + rough * np.sin(37 * angle) + 0.001 * rng.normal(size=len(angle)))
        points = np.stack([x + radius * np.cos(angle), y + radius * np.sin(angle)], axis=1)
        return np.vstack([points, points[:1]])

    outlines = [[ring(0, 0, 1, 0.3), ring(0.1, 0, 0.3, 0.1)], [ring(1.5, 0.5, 0.8, 0.2)]]
    regions = spark.createDataFrame([(i, [[r.tolist() for r in rings]]) for i, rings in enumerate(outlines)],
                                    "district_pos bigint, geometry array<array<array<array<double>>>>")
    points = rng.uniform(-1.5, 2.5, size=(2000, 2))
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())], "id int, lon double, lat double")
    out = assign_region(table, regions)
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
    found = {r["id"]: r["district_pos"] for r in out.collect()}
    for i, (x, y) in enumerate(points):
        inside = [sum(_crossings(r, x, y) for r in rings) % 2 for rings in outlines]
        assert found[i] == next((n for n, odd in enumerate(inside) if odd), None)
