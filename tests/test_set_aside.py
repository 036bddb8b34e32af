"""What reports leave out is written beside them."""

from __future__ import annotations

from collections import Counter

import duckdb

from lake_export.plans import deliveries, files


def test_invalid_token_answers_keep_their_body(spark, sf_odd, tmp_path):
    parsed = deliveries.parse_token_responses(spark, sf_odd, str(tmp_path))
    invalid = {(r["response_id"], r["reason"]) for r in parsed.where("not valid").collect()}
    kept = spark.read.parquet(f"{tmp_path}/quarantine")
    assert invalid and {(r["response_id"], r["reason"]) for r in kept.collect()} == invalid
    raw = spark.read.parquet(f"{sf_odd}/token_responses.parquet")
    assert kept.select("response_id", "body").exceptAll(raw.select("response_id", "body")).count() == 0


def test_clashing_keys_name_their_paths(spark, sf_odd, tmp_path):
    given = {r["archive_path"] for r in deliveries.assign_object_keys(spark, sf_odd, work_dir=str(tmp_path)).collect()}
    clashing = {p for r in spark.read.parquet(f"{tmp_path}/clashes").collect() for p in r["paths"]}
    every = {r[0] for r in spark.read.parquet(f"{sf_odd}/archive_log.parquet").select("archive_path").collect()}
    assert clashing and not given & clashing and given | clashing == every


def test_partitions_with_missing_or_changed_files_are_flagged(spark, sf_odd, tmp_path):
    found = files.blob_listing_mismatch(spark, sf_odd, str(tmp_path))
    want = Counter()
    for r in found.where("state <> 'unlisted'").collect():
        below = r["path"][len(r["root"]) + 1:].split("/")
        if len(below) > 1:
            want[r["root"], below[0]] += 1
    assert want and {(r["root"], r["partition"]): r["n_files"] for r in spark.read.parquet(f"{tmp_path}/flagged").collect()} == dict(want)
