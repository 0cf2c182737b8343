import datetime
import math
import random

import pytest

from conftest import check_against_sql, data_dir, duck
from crashlens.operators.proximity import preceded_events
from crashlens.plans import late_reports, secondary

REPORTS = "collision_id bigint, crash_date string, received_at timestamp_ntz"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_expected_reports_against_sql(spark, folder):
    d = data_dir(folder)
    out = late_reports.run_expected_late_reports(spark, d)
    assert len(check_against_sql(out, duck(d), late_reports.EXPECTED_LATE_REPORTS_SQL, ["month"])) > 0


def test_recent_months_grow_like_older_ones(spark):
    def reports(start, month, received):
        return [(start + i, month, datetime.datetime(*day)) for i, day in enumerate(received)]
    rows = (reports(0, "06/10/2020", [(2020, 6, 20)] * 2 + [(2020, 7, 5)] * 2)  # doubles after a month
            + reports(10, "07/10/2020", [(2020, 7, 20)] * 3 + [(2020, 9, 1)])
            + reports(20, "13/10/2020", [(2020, 7, 20)])  # no such month
            + [(0, "06/10/2020", datetime.datetime(2020, 9, 9))])  # a later version of a known crash
    out = late_reports.expected_late_reports(spark.createDataFrame(rows, REPORTS), datetime.date(2020, 8, 1))
    assert sorted(map(tuple, out.collect())) == [
        (datetime.date(2020, 6, 1), 1, 4, 4.0, 4), (datetime.date(2020, 7, 1), 0, 3, 6.0, 4)]
    assert late_reports.expected_late_reports(spark.createDataFrame([], REPORTS)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_secondary_crashes_against_sql(spark, folder):
    d = data_dir(folder)
    out = secondary.run_secondary_crashes(spark, d)
    check_against_sql(out, duck(d), secondary.SECONDARY_CRASHES_SQL, ["collision_id"], atol=1e-5)


def test_preceded_events_against_all_pairs(spark):
    rng = random.Random(5)
    places = [(rng.uniform(-0.02, 0.02) + lat, rng.uniform(-0.02, 0.02)) for lat in (0.0, 60.0) for _ in range(40)]
    events = [(i, *rng.choice(places[:3] if i % 3 == 0 else places), rng.randrange(-100, 400)) for i in range(1500)]

    def metres(a, b):
        (lat1, lon1), (lat2, lon2) = [(math.radians(e[1]), math.radians(e[2])) for e in (a, b)]
        half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(half))

    expected = {}
    for b in events:
        before = [(b[3] - a[3], a[0]) for a in events if 0 < b[3] - a[3] <= 30 and metres(a, b) <= 700]
        if before:
            expected[b[0]] = (*min(before), len(before))
    out = preceded_events(spark.createDataFrame(events, "id bigint, lat double, lon double, minute bigint"), 700, 30)
    assert {r["id"]: (r["minutes"], r["earlier_id"], r["n_earlier"]) for r in out.collect()} == expected


def test_preceded_events_broadcast_no_events(spark, capsys):
    events = [(1, 40.7, -73.9, 10), (2, 40.7, -73.9, 20)]
    preceded_events(spark.createDataFrame(events, "id bigint, lat double, lon double, minute bigint"), 500, 60).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
