"""CSV downloads: hand-made files with every fault, and agreement with independent readers."""

import csv
import io

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql, data_dir, duck
from crashlens.plans import exports, fleet
from crashlens.plans.crashes import CLEAN_CRASHES_SQL
from crashlens.plans.weather import CLEAN_WEATHER_SQL, DEFAULT_STATION
from crashlens.session import new_output_path
from crashlens.sources.csv_exports import NULL_TOKENS
from crashlens.sources.tables import Tables

FILES = "file_id bigint, file_name string, content string"
HEADER = ("collision_id,crash_date,crash_time,borough,latitude,longitude,persons_injured,persons_killed,"
          "contributing_factor_1,vehicle_type_1")

# Made-up crash files: quoted fields, both line ends, missing values and broken records.
CRASH_FILES = [
    (1, "a.csv", HEADER + "\n1,07/01/2018,0:05,BRONX,,NA,1,0,\"Glare, \"\"low\"\" sun\",\"two\nlines\"\n"
     "2,07/01/2018,1:05,BRONX,40.7\n#3,07/01/2018,1:05,BRONX,,,0,0,x,y\n4,07/01/2018,2:05,BRONX,,,many,0,x,y\n"),
    (2, "b.csv", "batch_note," + HEADER + "\r\nn,1,07/01/2018,3:05,QUEENS,,,2,0,None, Taxi \r\n"
     "n,1,07/01/2018,4:05,QUEENS,,,3,0,None, Taxi \r\nn,,07/01/2018,4:05,QUEENS,,,3,0,a,b\r\n"),
    (3, "c.csv", "collision_id,crash_date\n9,07/01/2018\n"), (4, "d.csv", ""), (5, "e.csv", HEADER + "\n"),
]


def test_crash_files_by_hand(spark):
    read = exports.read_crash_exports(spark.createDataFrame(CRASH_FILES, FILES)).collect()
    good = [(r["file_id"], r["line"], r["contributing_factor_1"], r["vehicle_type_1"]) for r in read if not r["reason"]]
    assert sorted(good) == [(1, 1, 'Glare, "low" sun', "two\nlines"), (2, 1, None, " Taxi "), (2, 2, None, " Taxi ")]
    reasons = {(r["file_id"], r["line"]): r["reason"] for r in read if r["reason"]}
    assert reasons.pop((3, None)).startswith("header lacks") and reasons.pop((4, None)).startswith("header lacks")
    assert reasons == {(1, 2): "field count differs from header", (1, 3): "collision_id is not a number",
                       (1, 4): "persons_injured is not a number", (2, 3): "no collision_id"}


def test_latest_file_counts(spark):
    out = new_output_path(spark, "exports")
    t = Tables(spark, data_dir("sf0.001"))
    crashes = exports.ingest_crash_exports(spark, spark.createDataFrame(CRASH_FILES, FILES), t.vehicle_codes,
                                           t.factor_codes, out).collect()
    assert [(r["collision_id"], r["borough"], r["injured"], r["ts"].hour, r["factor"]) for r in crashes] \
        == [(1, "QUEENS", 3, 4, "Unspecified")]
    assert spark.read.parquet(f"{out}/rejected").count() == 6


def _with_csv_module(folder: str, table: str) -> pd.DataFrame:
    """Records of all files by Python's own CSV reader, later ones last."""
    files = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{table}.parquet') ORDER BY file_id").fetchall()
    rows = []
    for file_id, _, content in files:
        while content.startswith("#"):
            content = content.partition("\n")[2]
        header, *records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        rows += [dict(zip(header, (None if v in NULL_TOKENS else v for v in r))) | {"at": (file_id, i)}
                 for i, r in enumerate(records) if len(r) == len(header)]
    return pd.DataFrame(rows)


def test_crash_exports_match_feed_cleaning(spark):
    folder = data_dir("sf0.01")
    rows = _with_csv_module(folder, "crash_exports")
    numbers = ["collision_id", "latitude", "longitude", "persons_injured", "persons_killed"]
    values = rows[numbers].apply(pd.to_numeric, errors="coerce")
    rows = rows[values["collision_id"].notna() & (values.notna() == rows[numbers].notna()).all(axis=1)].copy()
    rows[numbers] = values.loc[rows.index]
    rows["received_at"] = pd.to_datetime(range(len(rows)), unit="s")
    con = duck(folder)
    con.execute("DROP VIEW crash_reports")
    con.register("parsed", rows.drop(columns="at"))
    con.execute("CREATE VIEW crash_reports AS SELECT * REPLACE (collision_id::BIGINT AS collision_id,"
                " persons_injured::BIGINT AS persons_injured, persons_killed::BIGINT AS persons_killed) FROM parsed")
    check_against_sql(exports.run_ingest_crash_exports(spark, folder), con, CLEAN_CRASHES_SQL, ["collision_id"])


def test_stations_are_repaired_apart(spark):
    folder = data_dir("sf0.001")
    hourly = exports.run_ingest_station_exports(spark, folder)
    rows = _with_csv_module(folder, "station_exports")
    hours = rows.dropna(subset=["station"]).query(r"valid.str.fullmatch(r'\d{4}-\d\d-\d\d \d\d:\d\d')", engine="python")
    assert hourly.count() == len(set(zip(hours["station"], hours["valid"].str[:13])))
    con = duck(folder)
    con.execute("DROP VIEW station_readings")
    con.register("station_readings", rows.drop(columns="at"))
    for station in rows["station"].dropna().unique()[:2]:
        check_against_sql(hourly.filter(F.col("station") == station).drop("station"), con,
                          CLEAN_WEATHER_SQL.replace(f"'{DEFAULT_STATION}'", f"'{station}'"), ["ts"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_leaders_match_sql(spark, folder):
    d = data_dir(folder)
    check_against_sql(fleet.run_monthly_fleet_leaders(spark, d), duck(d), fleet.MONTHLY_LEADERS_SQL,
                      ["month", "question", "value"])
