"""Merging updates into a published table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lake_export.operators.merge import merge_updates
from lake_export.operators.tables import read_staged_table, write_partitioned
from lake_export.plans import exports
from tests.compare import assert_same, duck

SCHEMA = "id long, name string, age int, updated_at timestamp"


def rows(spark, *found):
    return spark.createDataFrame([(i, name, age, dt.datetime(2026, 1, day)) for i, name, age, day in found], SCHEMA)


def state(spark, target):
    table = read_staged_table(spark, target, rows(spark).schema)
    return {(r.id, r.name, r.age) for r in table.collect()}, table.count()


def data_files(target, partition):
    return {f: os.stat(f"{target}/{partition}/{f}").st_mtime_ns for f in os.listdir(f"{target}/{partition}")}


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    target, old = f"{tmp_path}/t", f"{tmp_path}/old"
    write_partitioned(rows(spark, (1, "a", 1, 1), (2, "a", 2, 1), (3, "b", 3, 1), (4, "c", 4, 1), (5, None, 5, 1)), target)
    untouched = data_files(target, "name=c")
    updates = rows(spark, (1, "a", 9, 2), (1, "a", 8, 1), (3, "d", 3, 2), (4, "c", 4, 1), (5, "", 6, 2), (6, "x" * 300, 1, 2))
    want = {(1, "a", 9), (2, "a", 2), (3, "d", 3), (4, "c", 4), (5, None, 6)}
    touched = merge_updates(spark, target, updates, f"{tmp_path}/w1", old)
    assert {r[0] for r in touched.collect()} == {"name=a", "name=b", "name=d", "name=__HIVE_DEFAULT_PARTITION__"}
    assert state(spark, target) == (want, 5)
    assert not os.path.exists(f"{target}/name=b") and data_files(target, "name=c") == untouched
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/w1/quarantine").collect()] == [6]
    assert merge_updates(spark, target, updates, f"{tmp_path}/w2", old).count() == 0
    assert state(spark, target) == (want, 5)


def test_merge_finishes_one_that_stopped_between_swaps(spark, tmp_path):
    target = f"{tmp_path}/t"
    write_partitioned(rows(spark, (1, "a", 1, 1), (2, "a", 2, 1), (1, "b", 1, 2)), target)
    merge_updates(spark, target, rows(spark, (1, "b", 1, 2)), f"{tmp_path}/w", f"{tmp_path}/old")
    assert state(spark, target) == ({(2, "a", 2), (1, "b", 1)}, 2)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_documents_tree(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    found = exports.export_documents_tree(spark, data_dir, work_dir=str(tmp_path))
    assert_same(found, duck(data_dir), exports.EXPORT_DOCUMENTS_TREE_SQL)
    newest = max(os.listdir(tmp_path / "tree"), key=lambda name: os.stat(tmp_path / "tree" / name).st_mtime)
    first = duck(data_dir).execute("SELECT 'lang=' || max_by(lang, doc_id), max(doc_id) FROM documents "
                                   "WHERE lang IS NOT NULL AND source IS NOT NULL AND text IS NOT NULL").fetchone()
    assert (newest, int(os.stat(tmp_path / "tree" / newest).st_mtime)) == (first[0], exports.FIRST_DOCUMENT_TIME + first[1])
