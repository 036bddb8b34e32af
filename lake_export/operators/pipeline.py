"""End-to-end export steps composed from the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.operators import archive as A
from lake_export.operators import listing as L
from lake_export.operators.tables import split_unwritable, write_partitioned
from lake_export.session import spread
from lake_export.sources.filesystem import canonical, scan_tree


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """The file table of a directory tree on disk."""
    return L.list_files(scan_tree(spark, [root]))


def stage_and_archive(spark: SparkSession, df: DataFrame, staging: str, results: str,
                      by: tuple[str, ...] | list[str] = ("name",), which: str = "latest",
                      stamp: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage ``df`` as partitioned Parquet and archive its newest (or every) partition in place.

    Returns ``(archives, quarantined)``: the archives table (with ``archive``,
    the tar path relative to staging) and the rows whose partition
    directory could not be written, which are kept in ``<results>_quarantine``. Raises ``ValueError`` when staging
    holds no partition to archive, for example for an empty table.
    """
    stamp = stamp or A.make_stamp()
    writable, quarantined = split_unwritable(df, tuple(by))
    quarantined.write.parquet(f"{results}_quarantine")
    write_partitioned(writable, staging, by)
    root = canonical(staging)
    parts = L.list_partitions(L.list_files(scan_tree(spark, [root], top_only=True))).cache()
    newest = L.latest_partition(parts).first()
    if newest is None:
        parts.unpersist()
        raise ValueError(f"staging holds no partition to archive: {staging}")
    if which == "latest":
        # Only the chosen partition is walked.
        parts = parts.where(F.col("partition") == newest["partition"])
        files = L.list_files(scan_tree(spark, [newest["path"]]).withColumn("root", F.lit(root)))
    else:
        files = list_tree(spark, root)
    chosen = parts.select("root", "partition")
    members = L.archive_members(files, parts, which="all")
    targets = A.archive_targets(chosen, stamp, "inside")
    archives = A.write_archives(spark, targets, members, stamp, results)
    parts.unpersist()
    archives = archives.withColumn(
        "archive", F.substring(F.col("archive_path"), F.length(F.lit(root)) + 2, 2**31 - 1))
    return archives, spark.read.parquet(f"{results}_quarantine")


def deliver_archives(spark: SparkSession, archives: DataFrame, bucket: str, store, transport, work: str,
                     now=None, expires_in: int = 3600, on_error: str = "raise",
                     strip_prefix: str = "file:/") -> DataFrame:
    """Key, sign and upload archives (rows with ``archive_path`` and ``ok``).

    Keys are the flattened archive paths; if two archives would share a key
    the job fails before any upload. Returns the archives joined with their
    upload receipts and, signed after the last upload, their download URLs.
    """
    from lake_export.functions import paths as P
    from lake_export.operators import delivery as D
    keyed = (archives.where(F.col("ok"))
             .withColumn("object_key", P.object_key(F.col("archive_path"), strip_prefix))
             .withColumn("bucket", F.lit(bucket)))
    clashes = keyed.groupBy("object_key").agg(F.countDistinct("archive_path").alias("n")).where(F.col("n") > 1)
    if clashes.limit(1).count():
        raise D.DeliveryError("two archives map to one object key; nothing was uploaded")
    receipts = D.upload_presigned(spark, keyed, transport, f"{work}/upload_receipts", f"{work}/spool",
                                  on_error=on_error, store=store, now=now)
    return D.presign_objects(keyed, store, expires_in, now, methods=("GET",)).join(
        receipts.select("archive_path", F.col("ok").alias("uploaded"), "http_status", "mode", "attempts",
                        F.col("error").alias("upload_error"), "bytes"), "archive_path", "left")


def deliver_and_announce(spark: SparkSession, archives: DataFrame, bucket: str, store, consumer, transport, work: str,
                         now=None, source_col: str = "archive_path") -> DataFrame:
    """Deliver archives and tell the consumer about each stored object; a failure stops only its own row.

    ``archives``: archive_path, and ``source_col`` where its bytes are. Returns per archive path:
    object_key, uploaded, upload_mode, notified and state: ``clash`` (several paths share the
    key, which is null here; none is sent, and ``<work>/clashes`` lists them), ``upload_failed``,
    ``notify_failed`` or ``delivered``. Receipts of uploads and notices stay below ``work``.
    """
    from lake_export.operators import delivery as D
    from lake_export.operators import keys as K
    paths = archives.groupBy("archive_path").agg(F.min(source_col).alias("source"))
    keyed = K.assign_object_keys(paths, bucket)
    paths.join(keyed, "archive_path", "left_anti").write.parquet(f"{work}/clashes")
    uploads = D.upload_presigned(spark, keyed.join(paths, "archive_path"), transport, f"{work}/upload_receipts",
                                 f"{work}/spool", on_error="record", source_col="source", store=store, now=now)
    stored = uploads.where("ok").select(F.lit(None).cast("long").alias("archive_id"), "bucket", "object_key")
    notices = D.notify_deliveries(spark, D.presign_objects(stored, store, now=now, methods=("GET",)), consumer,
                                  transport, f"{work}/notices")
    out = (paths.join(uploads.select("archive_path", "object_key", "ok", "mode"), "archive_path", "left")
           .join(notices.select("object_key", F.col("ok").alias("told")), "object_key", "left"))
    uploaded, notified = F.coalesce("ok", F.lit(False)), F.coalesce("told", F.lit(False))
    state = (F.when(F.col("object_key").isNull(), "clash").when(~uploaded, "upload_failed")
             .when(~notified, "notify_failed").otherwise("delivered"))
    return out.select("archive_path", "object_key", uploaded.alias("uploaded"), F.col("mode").alias("upload_mode"),
                      notified.alias("notified"), state.alias("state"))


def refresh_expired_urls(spark: SparkSession, notifications: DataFrame, store, consumer, transport, work: str, now) -> DataFrame:
    """Announce delivered objects again whose last accepted notice carries a URL that has expired at ``now``.

    A URL whose expiry can't be read counts as expired. Each such archive gets one notice with a new URL
    for the same object; no other archive gets any. Returns archive_id, bucket, object_key, old_expires_at,
    new_expires_at and ok; the consumer's answers are appended to ``<work>/notices``.
    """
    from lake_export.functions.times import is_2xx
    from lake_export.operators import delivery as D
    from lake_export.operators import logs as LG
    from lake_export.operators.notices import url_expiry_audit
    last = LG.distinct_notices(notifications).where(is_2xx(F.col("http_status"))).groupBy("archive_id").agg(
        F.max(F.struct("sent_at", "notice_id", "bucket", "object_key")).alias("n")).select("archive_id", "n.*")
    known = last.join(url_expiry_audit(notifications).select("notice_id", F.col("expires_at").alias("old_expires_at")), "notice_id")
    due = known.where(F.col("old_expires_at").isNull() | (F.col("old_expires_at") <= F.lit(now)))
    run = uuid.uuid4().hex[:12]
    due.select("archive_id", "bucket", "object_key", "old_expires_at").write.parquet(f"{work}/due-{run}")
    signed = D.presign_objects(spark.read.parquet(f"{work}/due-{run}"), store, now=now, methods=("GET",))
    answers = D.notify_deliveries(spark, spread(signed), consumer, transport, f"{work}/notices/run={run}")
    return signed.join(answers.select("archive_id", "ok"), "archive_id").select(
        "archive_id", "bucket", "object_key", "old_expires_at", F.col("expires_at").alias("new_expires_at"), "ok")


def restart_deliveries(spark: SparkSession, archive_log: DataFrame, attempts: DataFrame, notifications: DataFrame,
                       bucket: str, store, consumer, transport, work: str, attempts_log: str, notices_log: str,
                       now=None, source_col: str = "archive_path") -> DataFrame:
    """Finish a stopped run: upload and announce archives that were never stored, only announce the others.

    An upload goes to the bucket last tried for the archive, else to ``bucket``; archives written to
    one path share it. Archives whose path shares its key with another path are not uploaded, and
    ``<work>/clashes`` lists them. Every try and every notice is appended to the Parquet logs
    ``attempts_log`` and ``notices_log``, with the columns of ``attempts`` and ``notifications``, so
    the next restart sees only what failed. Returns what was owed, as ``logs.resume_deliveries`` does.
    """
    from lake_export.operators import delivery as D
    from lake_export.operators import keys as K
    from lake_export.operators import logs as LG
    run = F.lit(uuid.uuid4().hex)
    own_key = K.assign_object_keys(archive_log, bucket).select("archive_path", F.lit(True).alias("own_key"))
    tried = LG.upload_final_status(attempts).select("archive_id", F.col("bucket").alias("tried"))
    stored = LG.latest_ok_upload(attempts).select("archive_id", F.struct("bucket", "object_key").alias("stored"))
    (LG.resume_deliveries(archive_log, attempts, notifications).join(own_key, "archive_path", "left")
     .join(tried, "archive_id", "left").join(stored, "archive_id", "left").write.parquet(f"{work}/owed"))
    owed = spark.read.parquet(f"{work}/owed")
    result = owed.select("archive_id", "archive_path", "object_key", "action", "attempts")
    owed.where("action = 'upload' and own_key is null").select(*result.columns).write.parquet(f"{work}/clashes")

    missing = owed.where("action = 'upload' and own_key").select(
        "archive_id", "archive_path", F.coalesce("tried", F.lit(bucket)).alias("bucket"), "object_key")
    sources = archive_log.groupBy("archive_path").agg(F.min(source_col).alias("source"))
    files = missing.drop("archive_id").distinct().join(sources, "archive_path")
    uploads = D.upload_presigned(spark, files, transport, f"{work}/upload_receipts", f"{work}/spool", on_error="record",
                                 source_col="source", store=store, now=now)
    sent = missing.join(uploads.select("archive_path", "bucket", "ok", "tries"), ["archive_path", "bucket"])
    (sent.select("archive_id", "bucket", "object_key", F.posexplode("tries").alias("before", "t"))
     .select(F.xxhash64(run, "archive_id", "before").alias("attempt_id"), "archive_id", "bucket", "object_key",
             (F.col("before") + 1).alias("attempt"), "t.mode", "t.http_status", "t.error",
             F.col("t.bytes").alias("bytes_sent"), "t.started_at", "t.finished_at",
             F.current_timestamp().alias("logged_at"))
     .write.mode("append").parquet(attempts_log))

    untold = sent.where("ok").select("archive_id", "bucket", "object_key").union(
        owed.where("action = 'notify'").select("archive_id", "stored.bucket", "stored.object_key"))
    D.presign_objects(untold, store, now=now, methods=("GET",)).write.parquet(f"{work}/to_announce")
    untold = spark.read.parquet(f"{work}/to_announce")
    notices = D.notify_deliveries(spark, spread(untold), consumer, transport, f"{work}/notices")
    (notices.join(untold.select("archive_id", "bucket", "get_url"), "archive_id")
     .select(F.xxhash64(run, "archive_id").alias("notice_id"), "archive_id",
             F.lit(consumer.producer_id).alias("producer_id"), "bucket", "object_key",
             F.to_json(F.struct(F.col("get_url").alias("url"))).alias("body"),
             F.lit(consumer.signature).alias("signature"), "sent_at", "http_status", "response_body")
     .write.mode("append").parquet(notices_log))
    return result
