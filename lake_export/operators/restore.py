"""Rebuilding a lost table from the archives that export runs delivered."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.operators.archive import unpack_archives
from lake_export.operators.delivery import fetch_objects
from lake_export.sources.filesystem import canonical, resolve


class RestoreError(RuntimeError):
    """The table could not be restored whole; nothing appears at its path."""


def newest_exports(exports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per partition, the object of its newest run at or before ``as_of``."""
    rest = [c for c in exports.columns if c not in ("partition", "run_at")]
    best = exports.where(F.col("run_at") <= F.lit(as_of)).groupBy("partition").agg(F.max(F.struct("run_at", *rest)).alias("best"))
    return best.select("partition", "best.*")


def restore_table(spark: SparkSession, exports: DataFrame, as_of: dt.datetime, target: str, store, transport, work: str,
                  now: dt.datetime | None = None) -> DataFrame:
    """Lay out at ``target`` what the newest exports at or before ``as_of`` hold, partition by partition.

    ``exports``: partition (directory name), run_at, bucket, object_key and sha256 of each delivered archive.
    Objects are fetched and compared with their digest by tasks, unpacked beside the target and moved to it
    with one rename. If an object is missing or damaged, ``RestoreError`` names how many and the
    target stays absent. An existing target is refused. Returns partition and n_files of each.
    """
    from pyarrow import fs as pafs
    target = canonical(target)
    files, path, prefix = resolve(target)
    if files.get_file_info(path).type != pafs.FileType.NotFound:
        raise RestoreError(f"there is a table already: {target}")
    newest_exports(exports, as_of).withColumn("path", F.concat(
        F.lit(f"{canonical(work)}/fetched/"), F.sha2(F.concat_ws("/", "bucket", "object_key"), 256), F.lit(".tar"))).write.parquet(f"{work}/chosen")
    chosen = spark.read.parquet(f"{work}/chosen")
    fetched = fetch_objects(spark, chosen, store, transport, f"{work}/receipts", now)
    arrived = chosen.join(fetched.select("bucket", "object_key", "ok", F.col("sha256").alias("found")), ["bucket", "object_key"], "left")
    whole = F.coalesce(F.col("ok") & (F.col("found") == F.col("sha256")), F.lit(False))
    counts = arrived.agg(F.count("*").alias("n"), F.count_if(~whole).alias("bad")).first()
    if not counts["n"] or counts["bad"]:
        raise RestoreError(f"{counts['bad']} of {counts['n']} objects are missing or damaged; receipts are in {work}/receipts")
    beside = prefix + posixpath.join(posixpath.dirname(path), f".{posixpath.basename(path)}.restoring-{uuid.uuid4().hex[:12]}")
    restored = unpack_archives(spark, chosen.select(F.col("path").alias("archive_path"), "partition"), beside, f"{work}/unpacked")
    files.move(resolve(beside)[1], path)
    return restored
