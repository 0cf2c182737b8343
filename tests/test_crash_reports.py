import pytest

from crashlens.plans import crashes as cr
from conftest import check_against_sql, data_dir, duck

CASES = [
    ("weekday_profile", cr.run_weekday_profile, cr.WEEKDAY_PROFILE_SQL, ["is_after", "weekday"]),
    ("vehicle_severity", cr.run_vehicle_severity, cr.VEHICLE_SEVERITY_SQL, ["vehicle"]),
    ("hourly_profile", cr.run_hourly_profile, cr.HOURLY_PROFILE_SQL, ["hour", "is_after"]),
    ("factor_shares", cr.run_factor_shares, cr.FACTOR_SHARES_SQL, ["vehicle", "factor"]),
    ("factor_drilldown", cr.run_factor_drilldown, cr.FACTOR_DRILLDOWN_SQL, ["vehicle", "factor_raw"]),
    ("vehicle_metric_profile", cr.run_vehicle_metric_profile, cr.VEHICLE_METRIC_PROFILE_SQL, ["vehicle", "metric"]),
    ("category_counts", cr.run_category_counts, cr.CATEGORY_COUNTS_SQL, ["attribute", "value"]),
    ("unmapped_codes", cr.run_unmapped_codes, cr.UNMAPPED_CODES_SQL, ["attribute", "raw_value"]),
    ("time_coverage", cr.run_time_coverage, cr.TIME_COVERAGE_SQL, ["year"]),
    ("borough_period_change", cr.run_borough_period_change, cr.BOROUGH_PERIOD_CHANGE_SQL, ["borough"]),
    ("vehicle_period_change", cr.run_vehicle_period_change, cr.VEHICLE_PERIOD_CHANGE_SQL, ["vehicle"]),
    ("weekday_hour_profile", cr.run_weekday_hour_profile, cr.WEEKDAY_HOUR_PROFILE_SQL, ["is_after", "weekday", "hour"]),
    ("first_located_crashes", cr.run_first_located_crashes, cr.FIRST_LOCATED_CRASHES_SQL, ["rank"]),
    ("rare_vehicle_locations", cr.run_rare_vehicle_locations, cr.RARE_VEHICLE_LOCATIONS_SQL, ["collision_id"]),
    ("null_counts", cr.run_null_counts, cr.NULL_COUNTS_SQL, ["column_name"]),
    ("location_consistency", cr.run_location_consistency, cr.LOCATION_CONSISTENCY_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_crashes_match_sql(spark, folder):
    d = data_dir(folder)
    df = cr.clean_crashes_from(spark, d)
    assert df.columns == cr.CLEAN_COLUMNS
    check_against_sql(df, duck(d), cr.CLEAN_CRASHES_SQL, ["collision_id"])


@pytest.mark.parametrize("name,run,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crash_reports_match_sql(spark, folder, name, run, sql, keys):
    d = data_dir(folder)
    check_against_sql(run(spark, d), duck(d), sql, keys)
