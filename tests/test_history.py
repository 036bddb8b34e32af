"""Restoring, comparing and compacting tables, and checking and expiring their stored archives."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from folder_store import STORE, FolderStore
from pyspark.sql import functions as F

from lake_export.operators import bundles, changes, delivery, pipeline, restore, retention
from lake_export.operators.archive import read_archived_parquet
from lake_export.operators.tables import read_staged_table

SCHEMA = "id long, name string, age int, updated_at timestamp"
DAY = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 29)]


def rows_of(frame) -> Counter:
    return Counter(tuple(r) for r in frame.collect())


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def exported(spark, rows, run, store, work):
    archives, _ = pipeline.stage_and_archive(spark, table(spark, rows), f"{work}/staging", f"{work}/archives", which="all", stamp="20260101000000")
    sent = pipeline.deliver_archives(spark, archives, "b", STORE, store, work)
    return sent.select("partition", F.lit(DAY[run]).alias("run_at"), "bucket", "object_key", "sha256")


def test_restore_is_whole_or_absent(spark, tmp_path):
    store, target = FolderStore(f"{tmp_path}/store"), f"{tmp_path}/table"
    first = [(1, "a/b", 5, DAY[0]), (2, None, None, DAY[0]), (2, None, None, DAY[0]), (3, "c", 1, DAY[1])]
    exports = exported(spark, first, 2, store, f"{tmp_path}/w1").union(
        exported(spark, [(3, "c", 9, DAY[3]), (4, "d", 1, DAY[3])], 5, store, f"{tmp_path}/w2")).union(
        exported(spark, [(5, "c", 7, DAY[7])], 9, store, f"{tmp_path}/w3")).cache()
    restore.restore_table(spark, exports, DAY[6], target, STORE, store, f"{tmp_path}/r1")
    want = table(spark, [*first[:3], (3, "c", 9, DAY[3]), (4, "d", 1, DAY[3])])
    assert rows_of(read_staged_table(spark, target, want.schema).select(*want.columns)) == rows_of(want)
    with pytest.raises(restore.RestoreError):
        restore.restore_table(spark, exports, DAY[6], target, STORE, store, f"{tmp_path}/r2")

    damaged = os.path.join(store.root, sorted(os.listdir(store.root))[0])
    with open(damaged, "ab") as file:
        file.write(b"x")
    with pytest.raises(restore.RestoreError):
        restore.restore_table(spark, exports, DAY[2], f"{tmp_path}/other", STORE, store, f"{tmp_path}/r3")
    assert not os.path.exists(f"{tmp_path}/other")


def test_changes_lead_from_the_old_state_to_the_new(spark):
    draw = random.Random(1)
    rows = [(draw.randrange(30), draw.choice(["a", "b/c", "", None]), draw.choice([None, 1, 2]), draw.choice(DAY)) for _ in range(120)]
    rows += rows[:20]

    def state(before):
        # Nulls are the smallest of equals.
        order = lambda r: (r[3], r[1] is not None, r[1] or "", r[2] is not None, r[2] or 0)
        return {i: max((r for r in rows if r[0] == i and r[3] < before), key=order) for i in {r[0] for r in rows if r[3] < before}}

    old, new = state(DAY[20]), state(dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))
    found = {r["id"]: r for r in changes.row_changes(table(spark, rows), DAY[20]).collect()}
    assert set(found) == {i for i in new if new[i] != old.get(i)}
    for i, r in found.items():
        assert (r["name"], r["age"]) == new[i][1:3] and r["change"] == ("update" if i in old else "insert")
        assert r["old_partition"] == (None if i not in old else {"a": "name=a", "b/c": "name=b%2Fc"}.get(old[i][1], "name=__HIVE_DEFAULT_PARTITION__"))


def test_bundles_and_leftovers_are_the_tables(spark, tmp_path):
    owners = spark.createDataFrame([(1,), (2,), (3,)], "nation int")
    people = spark.createDataFrame([(10, 1), (11, 2), (12, None), (13, 9)], "person long, nation int")
    orders = spark.createDataFrame([(100, 10), (101, 10), (102, 12), (103, None), (100, 10)], "item long, person long")
    found = bundles.bundle_tables(spark, owners, [bundles.Linked("people", people, "nation", "person"), bundles.Linked("orders", orders, "person")],
                                  str(tmp_path), "20260101000000")
    assert {r["bundle_of"]: r["n_members"] > 0 for r in found.collect()} == {"1": True, "2": True, "3": False}
    for name, rows in (("people", people), ("orders", orders)):
        inside = read_archived_parquet(found, rows.schema, f"{name}/").select(*rows.columns)
        assert rows_of(inside.union(spark.read.parquet(f"{tmp_path}/leftover/{name}"))) == rows_of(rows)


def test_stored_objects_are_compared(spark, tmp_path):
    store = FolderStore(f"{tmp_path}/store")
    rows = []
    for name in ("good", "changed", "gone", "refused"):
        (tmp_path / name).write_text(name)
        rows.append((f"{tmp_path}/{name}", "b", name))
    uploads = spark.createDataFrame(rows, "archive_path string, bucket string, object_key string")
    delivery.upload_presigned(spark, uploads, store, f"{tmp_path}/sent", f"{tmp_path}/spool", store=STORE)
    os.remove(store.path("http://x/b/gone"))
    (tmp_path / "changed").write_text("CHANGED")
    store.refuses = "refused"
    found = delivery.verify_objects(spark, uploads, STORE, store, f"{tmp_path}/back")
    assert {r["object_key"]: r["state"] for r in found.collect()} == {"good": "match", "changed": "mismatch", "gone": "missing", "refused": "error"}


def test_bytes_that_agree_are_hashed_once(tmp_path, monkeypatch):
    hashed = []

    class Digest:
        def __init__(self, inner=None):
            self.inner = inner or sha256()

        def update(self, piece):
            hashed.append(len(piece))
            self.inner.update(piece)

        def copy(self):
            return Digest(self.inner.copy())

        def hexdigest(self):
            return self.inner.hexdigest()

    sha256 = hashlib.sha256
    monkeypatch.setattr(hashlib, "sha256", Digest)
    store = FolderStore(f"{tmp_path}/store")
    compare = delivery._compare_rows(store, lambda bucket, key: f"http://x/{bucket}/{key}")
    # Made-up archives and what the store holds for each.
    pairs = {"same": (b"abc" * 99, b"abc" * 99), "longer": (b"abcdef", b"abc"), "shorter": (b"abc", b"abcdef"), "other": (b"abcdef", b"abcxyz"),
             "empty": (b"", b""), "lost": (None, b"abc"), "absent": (b"abc", None)}
    for name, (sent, kept) in pairs.items():
        if sent is not None:
            (tmp_path / name).write_bytes(sent)
        if kept is not None:
            store.request("PUT", f"http://x/b/{name}", kept)
    columns = [[str(tmp_path / n) for n in pairs], ["b"] * len(pairs), list(pairs), [str(tmp_path / n) for n in pairs]]
    (found,) = compare([pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["archive_path", "bucket", "object_key", "source"])])
    known = lambda body: (None, None) if body is None else (len(body), sha256(body).hexdigest())
    rows = {r["object_key"]: r for r in found.to_pylist()}
    assert {n: ((r["local_bytes"], r["local_sha256"]), (r["bytes"], r["sha256"])) for n, r in rows.items()} == {
        n: (known(sent), known(kept)) for n, (sent, kept) in pairs.items()}
    assert rows["absent"]["http_status"] == 404 and hashed.count(297) == 1


def test_the_newest_intact_object_stays(spark, tmp_path):
    log = [(i, "file:///d/", "k=1", DAY[i]) for i in range(1, 5)] + [(9, "file:/d", "k=2", DAY[1])]
    attempts = [(i, i, "b", f"o{i}", 200, 10, DAY[i]) for i in range(1, 5)] + [(9, 9, "b", "o9", 200, 10, DAY[1])]
    inventory = [("b", f"o{i}", 10 if i < 4 else 7) for i in range(1, 5)] + [("b", "o9", 10), ("b", "other", 1)]
    found = retention.superseded_objects(
        spark.createDataFrame(inventory, "bucket string, object_key string, size long"),
        spark.createDataFrame(attempts, "attempt_id long, archive_id long, bucket string, object_key string, http_status int, bytes_sent long, finished_at timestamp"),
        spark.createDataFrame(log, "archive_id long, root string, partition string, created timestamp"))
    assert {r["object_key"]: r["action"] for r in found.collect()} == {"o1": "delete", "o2": "delete", "o3": "keep", "o4": "keep", "o9": "keep", "other": "unknown"}
    receipts = retention.expire_superseded(spark, found, STORE, FolderStore(f"{tmp_path}/s", refuses="o2"), f"{tmp_path}/r")
    assert {(r["object_key"], r["ok"]) for r in receipts.collect()} == {("o1", True), ("o2", False)}
