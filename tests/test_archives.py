"""Archive jobs: tars written from listings and file contents, read back and compared."""

from __future__ import annotations

import io
import os
import tarfile
import tempfile

import pytest

from lake_export.plans import exports as Q
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (Q.archive_partitions, Q.ARCHIVE_PARTITIONS_SQL),
    (Q.archive_existing_directory, Q.ARCHIVE_EXISTING_DIRECTORY_SQL),
], ids=["archive_partitions", "archive_existing_directory"])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_archives_match_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_orders_by_priority_matches_grouping(spark, sf_small):
    assert_same(Q.export_orders_by_priority(spark, sf_small), duck(sf_small), Q.EXPORT_ORDERS_BY_PRIORITY_SQL)


def test_tar_entries_are_deterministic(spark):
    from lake_export.operators import archive as A
    base = tempfile.mkdtemp(prefix="tar-test-")
    src = os.path.join(base, "src")
    os.makedirs(os.path.join(src, "p=1", "sub"))
    long_name = "n" * 101
    for rel, data in [("p=1/a.bin", b"hello"), ("p=1/sub/" + long_name, b""), ("p=1/empty", b"")]:
        with open(os.path.join(src, rel), "wb") as fh:
            fh.write(data)
    members = spark.createDataFrame(
        [("file:" + src, "p=1", rel.split("/", 1)[1], "file:" + os.path.join(src, rel))
         for rel in ["p=1/a.bin", "p=1/sub/" + long_name, "p=1/empty"]],
        "root string, partition string, member string, path string")
    targets = spark.createDataFrame([("file:" + src, "p=1")], "root string, partition string")
    t = A.archive_targets(targets, "20260102030405", "inside")
    out = A.write_archives(spark, t, members, "20260102030405", os.path.join(base, "res1")).collect()
    assert len(out) == 1 and out[0].ok and out[0].n_members == 3
    path = os.path.join(src, "p=1", "20260102030405.tar")
    with open(path, "rb") as fh:
        first = fh.read()
    with tarfile.open(fileobj=io.BytesIO(first)) as tar:
        infos = tar.getmembers()
        assert [i.name for i in infos] == sorted(["a.bin", "sub/" + long_name, "empty"])
        assert all(i.mode == 0o644 and i.mtime == A.stamp_epoch("20260102030405") for i in infos)
        assert tar.extractfile("a.bin").read() == b"hello"
    again = A.write_archives(spark, t, members, "20260102030405", os.path.join(base, "res2")).collect()
    with open(path, "rb") as fh:
        assert fh.read() == first
    assert again[0].sha256 == out[0].sha256
    assert not [n for n in os.listdir(os.path.join(src, "p=1")) if n.startswith("_attempt-")]


def test_missing_member_fails_only_its_partition(spark):
    from lake_export.operators import archive as A
    base = tempfile.mkdtemp(prefix="tar-missing-")
    os.makedirs(os.path.join(base, "a=1"))
    os.makedirs(os.path.join(base, "a=2"))
    with open(os.path.join(base, "a=1", "x"), "wb") as fh:
        fh.write(b"x")
    root = "file:" + base
    members = spark.createDataFrame(
        [(root, "a=1", "x", f"{root}/a=1/x"), (root, "a=2", "gone", f"{root}/a=2/gone")],
        "root string, partition string, member string, path string")
    parts = spark.createDataFrame([(root, "a=1"), (root, "a=2")], "root string, partition string")
    t = A.archive_targets(parts, "20260101000000", "inside")
    res = {r.partition: r for r in A.write_archives(spark, t, members, "20260101000000",
                                                     os.path.join(base, "_res")).collect()}
    assert res["a=1"].ok and not res["a=2"].ok
    assert res["a=2"].error_path == f"{root}/a=2/gone"
    assert os.path.exists(os.path.join(base, "a=1", "20260101000000.tar"))
    assert not os.path.exists(os.path.join(base, "a=2", "20260101000000.tar"))


def test_archives_are_written_by_several_tasks_and_repeated_members_once(spark, tmp_path):
    from lake_export.operators import archive as A
    root = f"file:{tmp_path}/out"
    parts = spark.createDataFrame([(root, f"p={i}") for i in range(20)], "root string, partition string")
    members = spark.createDataFrame([(root, f"p={i}", "x", f"{i}") for i in range(20)],
                                    "root string, partition string, member string, path string")
    content = spark.createDataFrame([(f"{i}", bytes([i])) for i in range(20)] + [("3", bytes([3]))], "path string, content binary")
    done = A.write_archives(spark, A.archive_targets(parts, "20260101000000", "inside"), members, "20260101000000",
                            f"{tmp_path}/results", content)
    assert [r.n_members for r in done.collect()] == [1] * 20
    assert done.select("_metadata.file_path").distinct().count() > 2
    assert A.read_archive_members(done).count() == 20


def test_damaged_parquet_member_raises(spark, tmp_path):
    from pyspark.sql import types as T

    from lake_export.operators import archive as A
    with tarfile.open(tmp_path / "a.tar", "w") as tar:
        info = tarfile.TarInfo("part-0.parquet")  # cut off after four bytes for the test
        info.size = 4
        tar.addfile(info, io.BytesIO(b"PAR1"))
    archives = spark.createDataFrame([(f"file:{tmp_path}/a.tar", "p=1", True)], "archive_path string, partition string, ok boolean")
    with pytest.raises(Exception, match="(?i)parquet"):
        A.read_archived_parquet(archives, T.StructType([T.StructField("id", T.LongType())])).collect()


def test_rows_are_read_from_archives_piece_by_piece(tmp_path, monkeypatch):
    import random

    import pyarrow as pa
    import pyarrow.parquet as pq

    from lake_export.operators import archive as A
    draw = random.Random(1)
    table = pa.table({"text": [draw.randbytes(64).hex() for _ in range(60_000)]})
    pq.write_table(table, tmp_path / "part-0.parquet", row_group_size=len(table), use_dictionary=False, compression="none")
    with tarfile.open(tmp_path / "a.tar", "w") as tar:
        tar.add(tmp_path / "part-0.parquet", "part-0.parquet")
    sizes, read = [], tarfile.ExFileObject.read
    monkeypatch.setattr(tarfile.ExFileObject, "read", lambda file, size=-1: sizes.append(size) or read(file, size))
    schema = pa.schema([("text", pa.string()), ("archive_path", pa.string()), ("partition", pa.string())])
    archives = pa.RecordBatch.from_pydict({"archive_path": [f"{tmp_path}/a.tar"], "partition": ["p=1"]})
    rows = list(A._parquet_in_tar_reader(schema.serialize().to_pybytes(), ["text"], "")([archives]))
    assert pa.Table.from_batches(rows).column("text").to_pylist() == table.column("text").to_pylist()
    assert sizes and max(sizes) <= 2 * A.COPY_CHUNK < table.nbytes and max(len(r) for r in rows) <= 10_000


def test_archive_with_many_members_is_packed_and_read_by_several_tasks(spark, tmp_path, monkeypatch):
    from lake_export.operators import archive as A
    root = f"file:{tmp_path}/out"
    names = [f"{'long/' * 30 if i % 7 == 0 else ''}é{i:03d}" for i in range(200)]
    parts = spark.createDataFrame([(root, "p=1"), (root, "p=2"), (root, "p=3")], "root string, partition string")
    members = spark.createDataFrame([(root, "p=1", n, n) for n in names + names[:9]] + [(root, "p=2", "x", names[0])]
                                    + [(root, "p=3", n, n if n != names[50] else "gone") for n in names],
                                    "root string, partition string, member string, path string")
    content = spark.createDataFrame([(n, n.encode() * i) for i, n in enumerate(names)], "path string, content binary")

    def write(label):
        targets = A.archive_targets(parts, "20260101000000", base=f"{tmp_path}/{label}")
        done = A.write_archives(spark, targets, members, "20260101000000", f"{tmp_path}/{label}-results", content).orderBy("partition")
        same = done.select("partition", "n_members", "payload_bytes", "archive_bytes", "sha256", "ok", "error", "error_path").collect()
        stored = A.read_archive_members(done).select("member", "length", "sha256")
        return done.collect(), same, sorted(stored.collect()), [f for _, _, files in os.walk(tmp_path / label) for f in files]

    whole = write("whole")
    monkeypatch.setattr(A, "ALONE", 20)
    pieces = write("pieces")
    assert whole[1:] == pieces[1:] and len(whole[2]) == len(names) + 1
    assert len(pieces[0][0]["starts"]) > 1 and pieces[0][1]["starts"] is None and pieces[0][2]["error_path"] == "gone"
    assert not [f for f in os.listdir(tmp_path / "pieces-results_pieces" / "files") if f.endswith(".tar")]


def test_unwritable_rows_are_kept_in_the_quarantine(spark, tmp_path):
    from lake_export.operators.pipeline import stage_and_archive
    rows = spark.createDataFrame([(1, "a"), (2, "é" * 200)], "id long, name string")
    archives, quarantined = stage_and_archive(spark, rows, f"{tmp_path}/staging", f"{tmp_path}/archives", which="all")
    assert archives.count() == 1
    assert [tuple(r) for r in quarantined.collect()] == [(2, "é" * 200)]
    assert spark.read.parquet(f"{tmp_path}/archives_quarantine").count() == 1


def test_object_store_paths_keep_their_bucket():
    from lake_export.sources.filesystem import canonical, split_uri
    assert split_uri("s3a://bucket/a/b") == ("s3a://", "bucket/a/b")
    assert canonical("s3://bucket/a/") == "s3://bucket/a"


def test_leftovers_of_killed_tasks_go(spark, tmp_path):
    from lake_export.operators.archive import delete_attempts
    for name in ("_attempt-mine-7-x.tar", "_attempt-other-7-x.tar", "x.tar"):
        (tmp_path / name).write_text("part of a tar")
    archives = spark.createDataFrame([(f"{tmp_path}/x.tar",), (f"{tmp_path}/y.tar",)], "archive_path string")
    assert delete_attempts(archives, "mine") == 1
    assert sorted(p.name for p in tmp_path.iterdir()) == ["_attempt-other-7-x.tar", "x.tar"]
