"""Archive idempotence and streaming restarts.

File contents, users and order lines are made up for the test.
"""

import datetime as dt
import os
import tempfile

from ledgerlens.sources import landing
from ledgerlens.streaming import landing_stream, order_stream

FILES_SCHEMA = "upload_id long, user_ref string, file_name string, received_at timestamp_ntz, content binary"


def files_rows():
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    return [
        (1, "guest", "a.csv", t, b"x,y\n1,2\n"),
        (2, "u1", "Sales File.CSV", t + dt.timedelta(hours=1), b"x,y\n1,2\n"),
        (3, "guest", "a.csv", t + dt.timedelta(days=2), b"x,y\n1,2\n"),
        (4, "guest", "b.csv", t + dt.timedelta(days=3), b"other"),
    ]


def test_landing_once_per_user_and_content(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    files = spark.createDataFrame(files_rows(), FILES_SCHEMA)
    first = {r.upload_id: r for r in landing.land_files(files, root).collect()}
    assert [first[i].is_new for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert first[3].archive_key == first[1].archive_key
    assert first[1].archive_key == f"uploads/guest/1704110400_{first[1].sha256}_a.csv"
    archived = spark.read.parquet(f"{root}/archive").count()
    assert archived == 3
    again = {r.upload_id: r for r in landing.land_files(files, root).collect()}
    assert {k: (v.archive_key, v.is_new) for k, v in again.items()} == \
        {k: (v.archive_key, v.is_new) for k, v in first.items()}
    assert spark.read.parquet(f"{root}/archive").count() == archived
    assert spark.read.parquet(f"{root}/manifest").count() == 4


def test_copy_in_a_later_run_is_not_new(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    rows = files_rows()
    landing.land_files(spark.createDataFrame(rows[:2], FILES_SCHEMA), root)
    later = {r.upload_id: r.is_new for r in landing.land_files(spark.createDataFrame(rows[2:], FILES_SCHEMA), root).collect()}
    assert later == {3: False, 4: True}


def test_each_user_gets_one_archive_file_however_many_tasks_read_the_uploads(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(i, f"u{i % 5}", f"{i}.csv", t + dt.timedelta(hours=i), b"same" if i % 4 == 0 else b"own %d" % i) for i in range(60)]
    rows += [(60, None, "no user.csv", t, b"x"), (61, "u1", "no content.csv", t, None), (62, "u1", "empty.csv", t, b"")]
    for part in range(4):
        spark.createDataFrame(rows[part::4], FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
    files = spark.read.parquet(f"{base}/in")
    assert files.rdd.getNumPartitions() > 1
    manifest = landing.land_files(files, f"{base}/out").collect()
    assert sorted(r.upload_id for r in manifest) == [*range(60), 62]
    stored = spark.read.parquet(f"{base}/out/archive").collect()
    contents = {r[0]: r[4] for r in rows}
    assert sorted((r.archive_key, r.content) for r in stored) == sorted((r.archive_key, contents[r.upload_id]) for r in manifest if r.is_new)
    # The 15 files with the same content are three of each user.
    assert len(stored) == 61 - 10
    found = [folder for folder, _, names in os.walk(f"{base}/out/archive") for n in names if n.endswith(".parquet")]
    assert sorted(found) == [f"{base}/out/archive/user_ref=u{i}" for i in range(5)]


ORDER_SCHEMA = "order_ref string, order_ts timestamp_ntz, sales double, loaded_at timestamp_ntz"


def write_arrival(spark, folder, name, rows):
    spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_daily_stream_survives_restart_and_late_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    arrivals, state, ckpt = f"{base}/in", f"{base}/state", f"{base}/ckpt"
    os.makedirs(arrivals)
    d = dt.datetime
    write_arrival(spark, arrivals, "b1", [("o1", d(2024, 1, 1, 9), 10.0, d(2024, 1, 2)),
                                          ("o2", d(2024, 1, 3, 9), float("nan"), d(2024, 1, 4))])
    schema = spark.read.parquet(f"{arrivals}/b1").schema
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(arrivals)
    order_stream.start_daily_value(stream, state, ckpt).awaitTermination()
    write_arrival(spark, arrivals, "b2", [("o3", d(2024, 1, 1, 18), 5.0, d(2025, 3, 1)),
                                          ("o4", None, 7.0, d(2025, 3, 1))])
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(arrivals)
    order_stream.start_daily_value(stream, state, ckpt).awaitTermination()
    got = {r.ds: r.y for r in order_stream.read_daily_value(spark, state).collect()}
    assert got == {dt.date(2024, 1, 1): 15.0, dt.date(2024, 1, 2): 0.0, dt.date(2024, 1, 3): 0.0}


def test_kpi_stream_counts_each_row_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    arrivals, state, ckpt = f"{base}/in", f"{base}/state", f"{base}/ckpt"
    os.makedirs(arrivals)
    d = dt.datetime
    write_arrival(spark, arrivals, "b1", [("o1", d(2024, 1, 1), 10.0, d(2024, 1, 2)),
                                          ("o1", d(2024, 1, 1), 5.0, d(2024, 1, 2))])
    schema = spark.read.parquet(f"{arrivals}/b1").schema
    make = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(arrivals)
    for _ in range(2):
        for q in order_stream.start_order_kpis(make(), state, ckpt):
            q.awaitTermination()
    write_arrival(spark, arrivals, "b2", [("o1", d(2023, 1, 1), 1.0, d(2025, 1, 1)),
                                          ("o2", d(2024, 2, 1), float("nan"), d(2025, 1, 1))])
    for q in order_stream.start_order_kpis(make(), state, ckpt):
        q.awaitTermination()
    k = order_stream.read_order_kpis(spark, state).first()
    assert (k.revenue, k.total_orders, k.distinct_orders) == (16.0, 4, 2)
    assert k.avg_order_value == 8.0


def test_landing_stream_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    arrivals = f"{base}/in"
    os.makedirs(arrivals)
    rows = files_rows()
    for i, chunk in enumerate((rows[:2], rows[2:])):
        spark.createDataFrame(chunk, FILES_SCHEMA).coalesce(1).write.parquet(f"{arrivals}/b{i}")
        schema = spark.read.parquet(f"{arrivals}/b0").schema
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(arrivals)
        landing_stream.start_landing(stream, f"{base}/archive", f"{base}/ckpt").awaitTermination()
    streamed = {r.upload_id: (r.archive_key, r.is_new)
                for r in landing_stream.read_manifest(spark, f"{base}/archive").collect()}
    batch_root = tempfile.mkdtemp(prefix="landing-")
    batch = {r.upload_id: (r.archive_key, r.is_new)
             for r in landing.land_files(spark.createDataFrame(rows, FILES_SCHEMA), batch_root).collect()}
    assert streamed == batch


def test_readers_before_any_batch(spark):
    state = tempfile.mkdtemp(prefix="stream-empty-") + "/state"
    k = order_stream.read_order_kpis(spark, state).first()
    assert (k.revenue, k.total_orders, k.distinct_orders, k.avg_order_value) == (0.0, 0, 0, None)
    assert order_stream.read_daily_value(spark, state).count() == 0
