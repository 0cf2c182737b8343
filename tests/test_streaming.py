import os
import tempfile

from crashlens.plans import fleet as fl
from crashlens.plans import weather as wx
from crashlens.sources.tables import Tables
from crashlens.streaming import jobs
from conftest import check_against_sql, data_dir, duck

LATEST_SQL = jobs.LATEST_VERSIONS_SQL
HOURLY_BOROUGH_SQL = jobs.HOURLY_BOROUGH_COUNTS_SQL
ONE_FILE = 1  # bytes of a micro-batch, so each holds a single file


def _split_by_arrival(spark, folder, parts):
    """Stage the crash records as several files in arrival order, as a feed would deliver them."""
    raw = Tables(spark, folder).crash_reports
    out = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for i, (_, batch) in enumerate(jobs.arrival_batches(raw, parts)):
        batch.coalesce(1).write.parquet(f"{out}/part{i:03d}")
    return out, sorted(os.listdir(out))


def test_upserts_go_on_with_a_longer_feed(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    raw = Tables(spark, d).crash_reports
    early = raw.where("received_at < timestamp'2020-01-01'")
    jobs.upsert_crash_reports(spark, early, root, n_batches=3)
    out = jobs.upsert_crash_reports(spark, raw, root, n_batches=4)
    check_against_sql(out, duck(d), LATEST_SQL, ["collision_id"], rtol=0, atol=0)


def _in_two_runs(spark, folder, parts, job):
    """Run a streaming job over half of the feed's files, stop, and run it again over all of them."""
    feed, names = _split_by_arrival(spark, folder, parts)
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    for half in (names[:parts // 2], names[parts // 2:]):
        for name in half:
            os.symlink(f"{feed}/{name}", f"{src}/{name}")
        out = job(f"{src}/*")
    return out


def test_stream_ingest_multi_batch_with_restart(spark):
    d = data_dir("odd")
    feed, parts = _split_by_arrival(spark, d, 6)
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    for p in parts[:2]:
        os.symlink(f"{feed}/{p}", f"{src}/{p}")
    jobs.stream_crash_ingest(spark, f"{src}/*", root, ONE_FILE)
    for p in parts[2:]:
        os.symlink(f"{feed}/{p}", f"{src}/{p}")
    out = jobs.stream_crash_ingest(spark, f"{src}/*", root, ONE_FILE)
    check_against_sql(out, duck(d), LATEST_SQL, ["collision_id"], rtol=0, atol=0)


def test_stream_hourly_borough_counts_with_amendments_and_a_repeated_batch(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="hb-", dir="/tmp")

    def count_then_forget_last_batch(src):
        out = jobs.stream_hourly_borough_counts(spark, src, root, ONE_FILE)
        commits = f"{root}/_checkpoint/commits"
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        os.remove(f"{commits}/{last}")  # as if the job had died before its last commit
        os.remove(f"{commits}/.{last}.crc")
        return out

    out = _in_two_runs(spark, d, 4, count_then_forget_last_batch)
    batches = spark.read.parquet(f"{root}/deltas").groupBy("batch", "hour_ts", "borough").count()
    assert batches.where("count > 1").count() > 0
    check_against_sql(out, duck(d), HOURLY_BOROUGH_SQL, ["hour_ts", "borough"], rtol=0, atol=0)


def test_stream_station_means_equal_batch_means(spark):
    d = data_dir("odd")
    readings = Tables(spark, d).station_readings
    src, root = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("readings-", "means-"))
    # the second file repeats a part of the first and splits hours between them
    for part, rows in (("a", readings.where("valid < '2018-08-01 10:30'")), ("b", readings.where("valid > '2018-07-20'"))):
        rows.write.parquet(f"{src}/{part}")
        out = jobs.stream_station_hourly_means(spark, f"{src}/*", root, ONE_FILE)
    check_against_sql(out, duck(d), wx.HOURLY_STATION_MEANS_SQL, ["station", "hour_ts"])


def test_stream_fleet_cubes_equal_batch_cubes(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="cubes-", dir="/tmp")
    out = _in_two_runs(spark, d, 2, lambda src: jobs.stream_fleet_cube_refresh(spark, src, Tables(spark, d), root, ONE_FILE))
    check_against_sql(out, duck(d), fl.BUILD_FLEET_CUBES_SQL, ["grain"] + fl.CUBE_KEYS, rtol=0, atol=0)


def test_small_files_share_a_micro_batch(spark):
    feed, names = _split_by_arrival(spark, data_dir("odd"), 4)
    for size, batches in ((jobs.BATCH_BYTES, 1), (ONE_FILE, len(names))):
        root = tempfile.mkdtemp(prefix="batches-", dir="/tmp")
        jobs.stream_hourly_borough_counts(spark, f"{feed}/*", root, size)
        assert spark.read.parquet(f"{root}/deltas").select("batch").distinct().count() == batches
