import datetime as dt

import pytest

from crashlens.plans import crashes as cr
from crashlens.plans import roundtrip as rt
from conftest import check_against_sql, data_dir, duck


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trip_is_lossless(spark, folder):
    c = cr.clean_crashes_from(spark, data_dir(folder)).cache()
    back = rt.csv_round_trip(spark, c)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in c.schema]
    assert c.exceptAll(back).count() == 0 and back.exceptAll(c).count() == 0
    c.unpersist()


def test_csv_round_trip_hard_strings(spark):
    # made-up values that stress quoting, spacing and encodings
    vals = [None, "", "a,b", 'say "hi"', "trail  ", "  lead", "ümlaut ＴＡＸＩ 🚕", "back\\slash",
            "line\nbreak", '"', "null", "\r\n"]
    df = spark.createDataFrame(
        [(i, v, 1.0 / 3 if i % 2 else None, dt.datetime(2018, 6, 1, 7, 0, 59) if i % 3 else None)
         for i, v in enumerate(vals)], "i long, s string, d double, t timestamp_ntz")
    back = rt.csv_round_trip(spark, df)
    assert _rows(back) == _rows(df)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geojson_round_trip(spark, folder):
    d = data_dir(folder)
    check_against_sql(rt.run_geojson_round_trip(spark, d), duck(d), rt.GEOJSON_ROUND_TRIP_SQL,
                      ["form", "district_pos"], rtol=0, atol=0)
