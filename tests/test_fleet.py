import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.plans import fleet as fl
from crashlens.sources.tables import Tables
from conftest import assert_same, check_against_sql, data_dir, duck

CASES = [
    ("build_fleet_facts", fl.run_build_fleet_facts, fl.FLEET_FACTS_SQL, ["collision_id"]),
    ("build_fleet_cubes", fl.run_build_fleet_cubes, fl.BUILD_FLEET_CUBES_SQL, ["grain"] + fl.CUBE_KEYS),
    ("linked_totals", fl.run_linked_totals, fl.LINKED_TOTALS_SQL, ["dimension", "value"]),
    ("borough_density", fl.run_borough_density, fl.BOROUGH_DENSITY_SQL, ["borough_pos"]),
    ("calendar_totals", fl.run_calendar_totals, fl.CALENDAR_TOTALS_SQL, ["day"]),
    ("hourly_series", fl.run_hourly_series, fl.HOURLY_SERIES_SQL, ["borough", "hour"]),
    ("peak_place_hour", fl.run_peak_place_hour, fl.PEAK_PLACE_HOUR_SQL, ["borough", "hour"]),
    ("leaders_at_hour", fl.run_leaders_at_hour, fl.LEADERS_AT_HOUR_SQL, ["borough"]),
    ("hourly_ties", fl.run_hourly_ties, fl.HOURLY_TIES_SQL, ["hour", "n"]),
    ("factor_risk", fl.run_factor_risk, fl.FACTOR_RISK_SQL, ["factor_raw", "borough"]),
    ("dashboard_answers", fl.run_dashboard_answers, fl.DASHBOARD_ANSWERS_SQL,
     ["month", "vehicle", "weather", "borough", "question", "value"]),
    ("pad_fleet_facts", fl.run_pad_fleet_facts, fl.PAD_FLEET_FACTS_SQL,
     ["weight", "collision_id", "ts", "borough", "vehicle", "weather"]),
]


@pytest.mark.parametrize("name,run,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_reports_match_sql(spark, folder, name, run, sql, keys):
    d = data_dir(folder)
    check_against_sql(run(spark, d), duck(d), sql, keys, rtol=1e-9, atol=1e-12)


def test_padding_changes_no_total(spark):
    d = data_dir("sf0.01")
    facts = fl.fleet_facts_from(spark, d).cache()
    padded = fl.pad_fleet_facts(facts)
    for keys in (["month"], ["borough", "hour"], ["day", "weather", "vehicle"]):
        a = {tuple(r[:-1]): r[-1] for r in facts.groupBy(*keys).agg(F.count(F.lit(1))).collect()}
        b = {tuple(r[:-1]): r[-1] for r in padded.groupBy(*keys).agg(F.sum("weight")).collect()}
        assert {k: v for k, v in b.items() if v} == a
    doms = [facts.where(F.col(c).isNotNull()).select(c).distinct().count() for c in ("day", "borough", "vehicle", "weather")]
    n_fill = padded.where("weight = 0").count()
    assert n_fill == doms[0] * doms[1] * doms[2] * doms[3] * 24
    sample = padded.where("weight = 0").first()
    assert sample["hour_label"] == f"{sample['hour']:02d}:00H"
    facts.unpersist()


def _toy_facts(spark):
    rows = [  # made-up fleet facts for selection rules
        (1, "June", "Taxi", "Clear", None, 12, "Mon", dt.date(2018, 6, 4), "A", 2),
        (2, "June", "Taxi", "Rainy", "Bx", 12, "Mon", dt.date(2018, 6, 4), "A", 1),
        (3, "July", "Ambulance", None, "Bx", 12, "Mon", dt.date(2018, 7, 2), "B", 0),
        (4, "July", "Taxi", "Clear", "Qn", 12, "Mon", dt.date(2018, 7, 2), "B", 0),
    ]
    return spark.createDataFrame(rows, "collision_id long, month string, vehicle string, weather string, "
                                       "borough string, hour int, weekday string, day date, factor_raw string, "
                                       "injured long").withColumn("weight", F.lit(1).cast("bigint"))


def test_null_borough_counts_in_linked_totals_only(spark):
    f = _toy_facts(spark)
    lt = {(r["dimension"], r["value"]): (r["n"], r["selected"]) for r in fl.linked_totals(f, months=["June"]).collect()}
    assert lt[("month", "June")] == (2, True) and lt[("month", "July")] == (2, False)
    assert lt[("vehicle", "Taxi")] == (2, True) and ("vehicle", "Ambulance") not in lt
    assert lt[("weather", "Clear")] == (1, True)
    lt = {(r["dimension"], r["value"]): r["n"] for r in fl.linked_totals(f, weathers=["Clear"]).collect()}
    assert lt[("month", "June")] == 1 and lt[("month", "July")] == 1
    leaders = fl.leaders_at_hour(f).collect()
    assert sorted((r["borough"], r["n"]) for r in leaders) == [("Bx", 2)]
    risk = {(r["factor_raw"], r["borough"]): (r["n"], r["injured"]) for r in fl.factor_risk(f, boroughs=["Qn"]).collect()}
    assert risk == {("A", "Bx"): (1, 1), ("B", "Bx"): (1, 0), ("B", "Qn"): (1, 0)}


def test_hourly_series_densifies_to_24_hours(spark):
    f = _toy_facts(spark).where("borough = 'Qn'")
    out = fl.hourly_series(f).collect()
    assert len(out) == 24 and sum(r["n"] for r in out) == 1 and sum(r["n"] == 0 for r in out) == 23


def test_peaks_keep_ties_and_skip_zero(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "k string, n long")
    assert sorted(r["k"] for r in fl.peaks(df).collect()) == ["a", "b"]
    zero = spark.createDataFrame([("a", 0), ("b", 0)], "k string, n long")
    assert fl.peaks(zero).count() == 0


SELECTIONS = [
    (fl.linked_totals, {}), (fl.linked_totals, {"months": ["July"], "weathers": ["Rainy", "Clear"]}),
    (fl.borough_density, {"vehicles": ["Taxi"]}), (fl.borough_density, {"selected_boroughs": ["Bronx"]}),
    (fl.calendar_totals, {}), (fl.calendar_totals, {"weathers": ["Clear"], "months": ["June", "July"]}),
    (fl.calendar_totals, {"boroughs": ["Queens"], "weekdays": ["Fri", "Sat"]}),
    (fl.hourly_series, {}), (fl.hourly_series, {"weekdays": [], "vehicles": ["Ambulance"]}),
    (fl.peak_place_hour, {"weekdays": []}), (fl.leaders_at_hour, {"hours": [8, 9], "months": ["August"]}),
    (fl.hourly_ties, {"weekdays": ["Mon", "Tue"]}), (fl.factor_risk, {}), (fl.factor_risk, {"weathers": ["Cloudy"]}),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def facts_and_cubes(spark, request):
    d = data_dir(request.param)
    boroughs = Tables(spark, d).borough_shapes
    return fl.write_fleet_facts(spark, d), fl.write_fleet_cubes(spark, d, keep_missing=True), boroughs


@pytest.mark.parametrize("report,selection", SELECTIONS)
def test_reports_from_the_pre_aggregates(facts_and_cubes, report, selection):
    facts, cubes, boroughs = facts_and_cubes
    assert facts.where("borough IS NULL").count() > 0
    tables = [boroughs] if report is fl.borough_density else []
    expected = report(facts, *tables, **selection)
    assert_same(fl.report_from_cubes(report, cubes, *tables, **selection).toPandas(), expected.toPandas())


def test_the_coarsest_grain_answers():
    assert [fl.coarsest_grain(f) for f in ({"month"}, {"borough"}, {"day"}, {"hour"}, {"factor_raw", "month"})] == [
        "g1", "g2", "g3", "g4", "g5"]
    with pytest.raises(ValueError, match="hour"):
        fl.coarsest_grain({"hour", "factor_raw"})
