"""Streaming jobs that are stopped and started again give each result once."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from folder_store import CONSUMER, STORE, FolderStore
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lake_export.operators.archive import partition_value, read_archived_parquet
from lake_export.operators.delivery import DeliveryError
from lake_export.operators.tables import read_staged_table
from lake_export.streaming import exports, hourly, keyed

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def land(spark, folder, rows, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def at(minutes) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def naive(minutes) -> dt.datetime:
    return at(minutes).replace(tzinfo=None)


def test_first_accepted_notice_is_given_out_once(spark, tmp_path):
    schema = "notice_id long, archive_id long, sent_at timestamp, http_status int"
    parts = [[(1, 7, at(0), 500), (1, 7, at(0), 500), (2, 8, at(1), 200), (5, 9, at(2), None)],
             [(4, 7, at(5), 202), (3, 7, at(5), 200), (6, 8, at(6), 200), (5, 9, at(2), None)], [(8, 7, at(9), 200), (9, 9, at(9), 200)]]
    for rows in parts:
        land(spark, tmp_path / "in", rows, schema)
        found = keyed.first_accepted_notices(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"))
        keyed.append_results(found, f"{tmp_path}/state", f"{tmp_path}/out")
    got = Counter(tuple(r)[:4] for r in keyed.results(spark, f"{tmp_path}/out", keyed.FIRST_ACCEPTED).collect())
    assert {(k[0], k[1], k[3]) for k in got} == {(8, 2, 0), (7, 3, 1), (9, 9, 1)} and set(got.values()) == {1}


def test_archives_share_calls_and_state(spark, tmp_path):
    schema = "notice_id long, archive_id long, sent_at timestamp, http_status int"
    rows = spark.range(6000).selectExpr("id notice_id", "id % 2000 archive_id", "timestamp_seconds(id) sent_at", "if(id < 2000, 500, 200) http_status")
    rows.write.parquet(f"{tmp_path}/in")
    keyed.append_results(keyed.first_accepted_notices(spark.readStream.schema(schema).parquet(f"{tmp_path}/in")), f"{tmp_path}/state", f"{tmp_path}/out")
    got = keyed.results(spark, f"{tmp_path}/out", keyed.FIRST_ACCEPTED)
    assert got.count() == 2000 and got.where("notice_id = archive_id + 2000 and n_before = 1").count() == 2000
    assert spark.read.format("statestore").load(f"{tmp_path}/state").count() <= keyed.GROUPS


def test_first_path_owns_its_key(spark, tmp_path):
    schema = "archive_id long, archive_path string, logged_at timestamp"
    parts = [[(2, "file:/a/b~c", at(1)), (1, "file:/a/b/c", at(1)), (3, "file:/x", at(2))], [(4, "file:/a~b/c", at(3)), (5, "file:/a/b/c", at(4)), (6, "file:/x", at(5))]]
    for rows in parts:
        land(spark, tmp_path / "in", rows, schema)
        keyed.append_results(keyed.own_object_keys(spark.readStream.schema(schema).parquet(f"{tmp_path}/in")), f"{tmp_path}/state", f"{tmp_path}/out")
    got = Counter(tuple(r)[:4] for r in keyed.results(spark, f"{tmp_path}/out", keyed.KEY_OWNERS).collect())
    assert got == Counter([("file:/a/b/c", "a~b~c", 1, True), ("file:/a/b~c", "a~b~c", 2, False), ("file:/x", "x", 3, True), ("file:/a~b/c", "a~b~c", 4, False)])


def test_paths_share_calls_and_state(spark, tmp_path):
    schema = "archive_id long, archive_path string, logged_at timestamp"
    rows = spark.range(4000).selectExpr("id archive_id", "concat('file:/a/', id div 2, if(id % 2 = 0, '/b', '~b')) archive_path", "timestamp_seconds(id) logged_at")
    rows.write.parquet(f"{tmp_path}/in")
    keyed.append_results(keyed.own_object_keys(spark.readStream.schema(schema).parquet(f"{tmp_path}/in")), f"{tmp_path}/state", f"{tmp_path}/out")
    got = keyed.results(spark, f"{tmp_path}/out", keyed.KEY_OWNERS)
    assert got.count() == 4000 and got.where("accepted = (first_archive_id % 2 = 0)").count() == 4000
    assert spark.read.format("statestore").load(f"{tmp_path}/state").count() <= keyed.GROUPS


def test_uploads_meet_their_first_notice_in_any_order(spark, tmp_path):
    draw = random.Random(2)
    uploads = [(i, i // 3, draw.choice([200, 200, 500]), at(draw.randrange(4000))) for i in range(60)]
    notices = [(i, draw.randrange(20), at(draw.randrange(6000))) for i in range(60)]
    for some in (slice(0, 20), slice(20, 60)):
        land(spark, tmp_path / "up", uploads[some], "attempt_id long, archive_id long, http_status int, finished_at timestamp")
        land(spark, tmp_path / "told", notices[::-1][some], "notice_id long, archive_id long, sent_at timestamp")
        streams = [spark.readStream.schema(spark.read.parquet(f"{tmp_path}/{name}").schema).parquet(f"{tmp_path}/{name}") for name in ("up", "told")]
        keyed.append_results(keyed.match_notices(*streams), f"{tmp_path}/state", f"{tmp_path}/out", "update")
    got = {r["attempt_id"]: r["delay_s"] for r in keyed.latest_matches(keyed.results(spark, f"{tmp_path}/out", keyed.TOLD)).collect()}
    want = {}
    for i, archive, status, done in uploads:
        if status == 200:
            want[i] = min(((sent - done).total_seconds() for _, a, sent in notices if a == archive and 0 <= (sent - done).total_seconds() <= 86400), default=None)
    assert got == want


def test_matching_runs_in_spark_alone(spark, tmp_path):
    uploads = "attempt_id long, archive_id long, http_status int, finished_at timestamp"
    streams = []
    for name, schema in (("up", uploads), ("told", "archive_id long, sent_at timestamp")):
        land(spark, tmp_path / name, [], schema)
        streams.append(spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}"))
    assert "Pandas" not in keyed.match_notices(*streams)._jdf.queryExecution().analyzed().toString()


ROSTER = "id long, name string, age int, updated_at timestamp"


def test_stopped_export_delivers_each_row_once(spark, tmp_path):
    work, store = f"{tmp_path}/work", FolderStore(f"{tmp_path}/store", refuses="name=late")
    first = [(1, "a", 1, at(0)), (1, "a", 1, at(0)), (2, "n" * 300, 1, at(0)), (3, None, None, at(1))]
    second = [(4, "a", 2, at(2)), (5, "late", 3, at(3))]

    def run():
        rows = spark.readStream.schema(ROSTER).parquet(f"{tmp_path}/in")
        return exports.export_stream(spark, rows, work, "name", "roster", "b", STORE, CONSUMER, store, "20260101000000")

    land(spark, tmp_path / "in", first, ROSTER)
    run()
    land(spark, tmp_path / "in", second, ROSTER)
    with pytest.raises(StreamingQueryException):
        run()
    store.refuses = ""
    done = run()
    assert done.count() == len(store.objects()) == 4 and {r["http_status"] for r in done.collect()} == {202}
    objects = done.select("partition", F.concat(F.lit(f"{store.root}/"), F.replace(F.url_encode(F.concat_ws("/", "bucket", "object_key")), F.lit("%7E"), F.lit("~"))).alias("archive_path"), F.lit(True).alias("ok"))
    back = read_archived_parquet(objects, spark.createDataFrame([], "id long, age int").schema)
    assert Counter(map(tuple, back.select("id", partition_value(F.col("partition")), "age").collect())) == Counter(
        r[:3] for r in first + second if r[0] != 2)
    assert [r["id"] for r in spark.read.parquet(f"{work}/quarantine").collect()] == [2]
    assert sum("staging" in os.listdir(f"{work}/attempts/{a}") for a in os.listdir(f"{work}/attempts")) == 1  # that of the failed attempt


def test_upserts_keep_the_newest_version(spark, tmp_path):
    draw = random.Random(3)
    rows = [(draw.randrange(12), draw.choice("abc"), i, at(i)) for i in range(60)]
    draw.shuffle(rows)
    for some in (rows[:30], rows[30:]):
        land(spark, tmp_path / "in", some, ROSTER)
        exports.upsert_stream(spark, spark.readStream.schema(ROSTER).parquet(f"{tmp_path}/in"), f"{tmp_path}/t", f"{tmp_path}/w", f"{tmp_path}/old")
    newest = {r[0]: r for r in sorted(rows, key=lambda r: r[3])}
    found = read_staged_table(spark, f"{tmp_path}/t", spark.createDataFrame([], ROSTER).schema).collect()
    assert sorted((r["id"], r["name"], r["age"]) for r in found) == sorted(r[:3] for r in newest.values())


EVENTS = "event_id long, ts timestamp_ntz, value double"


def stored_events(spark, done, store) -> Counter:
    objects = done.select("partition", F.concat(F.lit(f"{store.root}/"), F.replace(F.url_encode(F.concat_ws("/", "bucket", "object_key")), F.lit("%7E"), F.lit("~"))).alias("archive_path"), F.lit(True).alias("ok"))
    back = read_archived_parquet(objects, spark.createDataFrame([], EVENTS).schema)
    return Counter(map(tuple, back.select("partition", "event_id", "ts", "value").collect()))


def by_hour(events) -> Counter:
    return Counter((f"hour={e[1]:%Y-%m-%d-%H}" if e[1] else "hour=__HIVE_DEFAULT_PARTITION__", *e) for e in set(events))


def test_each_hour_is_stored_once_it_has_closed(spark, tmp_path):
    store = FolderStore(f"{tmp_path}/store")

    def run(close):
        rows = spark.readStream.schema(EVENTS).parquet(f"{tmp_path}/in")
        return hourly.archive_hours(spark, rows, f"{tmp_path}/work", "events", "b", STORE, store, "20260101000000", wait_minutes=30, close=close)

    first = [(1, naive(0), 1.0), (1, naive(0), 1.0), (2, naive(59), None), (3, naive(70), 1.0), (4, None, 1.0), (4, None, 1.0)]
    land(spark, tmp_path / "in", first, EVENTS)
    assert run(False).count() == 0  # the first hour stays open until 01:30
    second = [(5, naive(89), 1.0), (1, naive(0), 1.0), (6, naive(90), 1.0)]
    land(spark, tmp_path / "in", second, EVENTS)
    assert [r["partition"] for r in run(False).collect()] == ["hour=2026-01-01-00"]
    before = {name: os.stat(f"{store.root}/{name}").st_mtime_ns for name in os.listdir(store.root)}
    third = [(7, naive(5), 2.0), (2, naive(59), None), (1, naive(0), 3.0), (8, naive(300), 1.0)]  # late, repeated, same id
    land(spark, tmp_path / "in", third, EVENTS)
    done = run(True)
    assert stored_events(spark, done, store) == by_hour(first + second + third)
    assert Counter(r["partition"] for r in done.collect()) == Counter(
        {"hour=2026-01-01-00": 2, "hour=2026-01-01-01": 1, "hour=2026-01-01-05": 1, "hour=__HIVE_DEFAULT_PARTITION__": 1})
    assert all(os.stat(f"{store.root}/{name}").st_mtime_ns == time for name, time in before.items())
    assert len(store.objects()) == done.count() == run(True).count()


def test_stopped_hourly_archive_keeps_each_event_once(spark, tmp_path):
    draw = random.Random(4)
    store = FolderStore(f"{tmp_path}/store", refuses="hour=2026-01-01-02")
    events = [(i % 50, None if i % 17 == 0 else naive(draw.randrange(400)), float(i % 3)) for i in range(80)]
    events += events[:40]

    def run():
        rows = spark.readStream.schema(EVENTS).parquet(f"{tmp_path}/in")
        return hourly.archive_hours(spark, rows, f"{tmp_path}/work", "events", "b", STORE, store, "20260101000000", wait_minutes=120)

    land(spark, tmp_path / "in", events[:60], EVENTS)
    with pytest.raises((StreamingQueryException, DeliveryError)):
        run()
    store.refuses = "end~hour=2026-01-01-05"  # stops while the last hours close
    with pytest.raises(DeliveryError):
        run()
    land(spark, tmp_path / "in", events[60:], EVENTS)
    store.refuses = ""
    done = run()
    assert stored_events(spark, done, store) == by_hour(events)
    assert len(store.objects()) == done.count()


def test_a_partition_takes_one_file_and_its_tar(spark, tmp_path):
    store = FolderStore(f"{tmp_path}/store")
    names = [None, "", "a b", "a/b%", "é=1", *map(str, range(30))]
    rows = spark.createDataFrame([(i, names[i % len(names)]) for i in range(2 * len(names))], "id long, name string").repartition(4)
    done = exports.store_partitions(spark, rows, f"{tmp_path}/run", "name", "k", "b", STORE, store, "20260101000000")
    staged = {folder: sorted(os.listdir(f"{tmp_path}/run/staging/{folder}")) for folder in os.listdir(f"{tmp_path}/run/staging")}
    assert len(staged) == len(names) - 1 and all([f.split(".")[-1] for f in files] == ["tar", "parquet"] for files in staged.values())
    back = read_archived_parquet(done.withColumn("ok", F.lit(True)), spark.createDataFrame([], "id long").schema)
    got = Counter((r["id"], r["name"]) for r in back.select("id", partition_value(F.col("partition")).alias("name")).collect())
    assert got == Counter((i, names[i % len(names)] or None) for i in range(2 * len(names)))
