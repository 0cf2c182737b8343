"""Plan-shape checks: the physical plans keep the properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from crashlens.plans import crashes as cr
from crashlens.plans import districts as ds
from crashlens.plans import exposure as ex
from crashlens.plans import fleet as fl
from crashlens.plans import weather as wx
from conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


def test_clean_crashes_dedups_before_the_shuffle(spark, d):
    plan = _plan(cr.clean_crashes_from(spark, d))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(op in plan for op in PYTHON_OPERATORS + PAIRWISE)


def test_scan_reads_only_needed_columns(spark, d):
    plan = _plan(cr.run_vehicle_severity(spark, d))
    scan = [line for line in plan.splitlines() if "crash_reports.parquet" in line][0]
    for unused in ("zip_code", "on_street_name", "location", "vehicle_type_2", "pedestrians_killed"):
        assert unused not in scan


def test_point_in_polygon_is_a_broadcast_lookup(spark, d):
    plan = _plan(ds.run_assign_district(spark, d))
    assert "BroadcastHashJoin" in plan
    assert not any(op in plan for op in PYTHON_OPERATORS + PAIRWISE)


def test_weather_lookup_does_not_shuffle_crash_rows_for_the_join(spark, d):
    c = cr.clean_crashes_from(spark, d)
    h = wx.hourly_weather_from(spark, d)
    plan = _plan(ex.crash_weather(c, h))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("run", [wx.run_interpolate_series, fl.run_linked_totals, ex.run_weather_density,
                                 fl.run_build_fleet_cubes, ex.run_spearman_weather_correlation])
def test_no_python_or_pairwise_operators(spark, d, run):
    plan = _plan(run(spark, d))
    assert not any(op in plan for op in PYTHON_OPERATORS + PAIRWISE)


def test_series_windows_are_bucketed(spark, d):
    plan = _plan(wx.run_interpolate_series(spark, d))
    # the row-level windows partition by station and day bucket, not by station alone
    assert "Window" in plan and "_b#" in plan


def test_results_ignore_input_partitioning(spark, d):
    base = sorted(map(tuple, cr.run_hourly_profile(spark, d).collect()))
    raw = cr.Tables(spark, d)
    shuffled = raw.crash_reports.repartition(13, F.rand(7))
    again = cr.hourly_profile(cr.clean_crash_reports(shuffled, raw.vehicle_codes, raw.factor_codes))
    assert sorted(map(tuple, again.collect())) == base


def test_shares_and_areas_sum_to_their_totals(spark, d):
    shares = cr.run_factor_drilldown(spark, d).groupBy("vehicle").agg(F.sum("pct").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in shares)
    stats = ds.run_district_stats(spark, d).agg(F.sum("area_share"), F.sum("area_km2")).first()
    assert abs(stats[0] - 1.0) < 1e-12 and abs(stats[1] - ds.CITY_AREA_KM2) < 1e-9


def test_report_from_cubes_equals_report_from_facts(spark, d):
    facts = fl.fleet_facts_from(spark, d)
    cubes = fl.build_fleet_cubes(facts)
    from_cubes = {(r["borough"], r["hour"]): r["n"] for r in
                  cubes.where("grain = 'g4'").groupBy("borough", "hour").agg(F.sum("n").alias("n")).collect()}
    complete = facts.where("month IS NOT NULL AND vehicle IS NOT NULL AND weather IS NOT NULL AND borough IS NOT NULL")
    from_facts = {(r["borough"], r["hour"]): r["n"] for r in
                  complete.groupBy("borough", "hour").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert from_cubes == from_facts
