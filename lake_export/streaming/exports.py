"""Exporting a stream of rows: each micro-batch is archived, stored and announced exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.functions import paths as P
from lake_export.operators import archive as A
from lake_export.operators import delivery as D
from lake_export.operators.merge import merge_updates
from lake_export.operators.tables import split_unwritable, write_small_partitions
from lake_export.sources.filesystem import canonical, is_written, resolve


def run_batches(rows: DataFrame, checkpoint: str, done: str, handle) -> None:
    """``handle(batch, batch_id)`` for each batch that has arrived and has no record below ``done`` yet.

    Spark repeats the batch it was in when it stopped, with the same rows and number. ``handle`` returns
    the record, which is written last: a batch that has one is never handled again.
    """

    def once(batch: DataFrame, batch_id: int) -> None:
        record = f"{done}/batch={batch_id}"
        if not is_written(record):
            handle(batch, batch_id).write.mode("overwrite").parquet(record)

    query = rows.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def store_partitions(spark: SparkSession, rows: DataFrame, attempt: str, by: str, key: str, bucket: str, store, transport,
                     stamp: str, now=None) -> DataFrame:
    """Archive every partition of ``rows`` and store it as ``<key>~<partition>~<stamp>.tar``: partition, archive_path, sha256,
    bucket, object_key. Raises unless all are stored. Work files go below ``attempt``, a folder of this run."""
    root = canonical(f"{attempt}/staging")
    files = write_small_partitions(spark, rows, root, by, f"{attempt}/files").withColumn("root", F.lit(root))
    targets = A.archive_targets(files.select("root", "partition").distinct(), stamp)
    members = files.select("root", "partition", P.last_segment(F.col("path")).alias("member"), "path")
    archives = A.write_archives(spark, targets, members, stamp, f"{attempt}/archives")
    if archives.where("not ok").limit(1).count():
        raise D.DeliveryError(f"some partitions could not be archived; see {attempt}/archives")
    keyed = archives.select("partition", "archive_path", "sha256", F.lit(bucket).alias("bucket"),
                            F.concat(F.lit(f"{key}~"), "partition", F.lit(f"~{stamp}.tar")).alias("object_key"))
    D.upload_presigned(spark, keyed, transport, f"{attempt}/receipts", f"{attempt}/spool", store=store, now=now)
    return keyed


def export_stream(spark: SparkSession, rows: DataFrame, work: str, by: str, key: str, bucket: str, store, consumer, transport,
                  stamp: str, now=None) -> DataFrame:
    """Deliver what has arrived of a stream: one tar for each batch and partition, and a notice for each object.

    Object keys hold the batch's number, so a repeated batch replaces its own objects and no others. Rows whose partition
    makes no directory go to ``<work>/quarantine/batch=<id>``. A batch counts as done when all its objects are stored and the
    consumer was told; then its row for each object (partition, bucket, object_key, sha256, http_status of the notice) is written
    below ``<work>/done`` and its staging is removed. A failed upload stops the stream, and the next run repeats that
    batch. Notices can reach the consumer twice if a run stops between notice and record. Returns the rows of all batches.
    """

    def deliver(batch: DataFrame, batch_id: int) -> DataFrame:
        attempt = f"{work}/attempts/{batch_id}-{uuid.uuid4().hex[:12]}"
        writable, quarantined = split_unwritable(batch, (by,))
        quarantined.write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
        schema = "partition string, bucket string, object_key string, sha256 string, http_status int"
        if writable.isEmpty():
            return spark.createDataFrame([], schema)
        keyed = store_partitions(spark, writable, attempt, by, f"{key}~batch={batch_id:012d}", bucket, store, transport, stamp, now)
        urls = D.presign_objects(keyed.select(F.lit(None).cast("long").alias("archive_id"), "bucket", "object_key"), store, now=now, methods=("GET",))
        notices = D.notify_deliveries(spark, urls, consumer, transport, f"{attempt}/notices")
        record = keyed.join(notices.select("object_key", "http_status"), "object_key", "left").select("partition", "bucket", "object_key", "sha256", "http_status")
        files, staging, _ = resolve(f"{attempt}/staging")
        files.delete_dir(staging)
        return record

    run_batches(rows, f"{work}/checkpoint", f"{work}/done", deliver)
    return spark.read.parquet(f"{work}/done")


def upsert_stream(spark: SparkSession, rows: DataFrame, table: str, work: str, retire_dir: str, by: str = "name", key: str = "id",
                  time_col: str = "updated_at") -> None:
    """Keep the table at ``table`` at one current row per ``key`` while versions arrive in any order.

    Each batch is merged as ``merge_updates`` merges, so a repeated batch changes nothing. Per batch, the
    partitions it rewrote are written below ``<work>/done``.
    """

    files, path, _ = resolve(table)
    files.create_dir(path, recursive=True)

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        return merge_updates(spark, table, batch, f"{work}/merges/{batch_id}-{uuid.uuid4().hex[:12]}", retire_dir, by, key, time_col)

    run_batches(rows, f"{work}/checkpoint", f"{work}/done", merge)
