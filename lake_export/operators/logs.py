"""Analytics over the delivery logs: archives, upload attempts, notifications
and the object-store inventory.

The logs arrive at-least-once, so every job first collapses copies by the
log's own id (copies of an id are identical rows). Per-archive and per-day
results are single aggregations with map-side partial aggregation; "latest"
and "first" picks use ``max``/``min`` over structs instead of sorting
windows, so a hot key never has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lake_export.functions import paths as P
from lake_export.functions.times import (is_2xx, seconds_between, utc_date)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def distinct_attempts(upload_attempts: DataFrame) -> DataFrame:
    return upload_attempts.dropDuplicates(["attempt_id"])


def distinct_notices(notifications: DataFrame) -> DataFrame:
    return notifications.dropDuplicates(["notice_id"])


def distinct_archives(archive_log: DataFrame) -> DataFrame:
    return archive_log.dropDuplicates(["archive_id"])


def upload_final_status(attempts: DataFrame) -> DataFrame:
    """Final state of every attempted archive: tries, last outcome and mode, any success."""
    a = distinct_attempts(attempts)
    last = F.max(F.struct("finished_at", "attempt", "attempt_id", "bucket", "object_key", "http_status", "mode"))
    g = (a.groupBy("archive_id")
         .agg(last.alias("last"),
              F.count(F.lit(1)).alias("n_attempts"),
              F.max(is_2xx(F.col("http_status"))).alias("ok"),
              F.min("started_at").alias("first_started"),
              F.max("finished_at").alias("last_finished")))
    return g.select("archive_id", F.col("last.bucket").alias("bucket"), F.col("last.object_key").alias("object_key"),
                    F.col("n_attempts").cast("long").alias("n_attempts"),
                    F.col("last.http_status").alias("final_status"), F.col("last.mode").alias("final_mode"),
                    "ok", "first_started", "last_finished")


def upload_outcome(status) -> F.Column:
    return (F.when(status.isNull(), F.lit("no_response"))
            .when(status.between(200, 299), F.lit("ok"))
            .otherwise(F.concat(F.lit("http_"), status.cast("string"))))


def upload_error_summary(attempts: DataFrame) -> DataFrame:
    """Attempts, archives and bytes per UTC day, bucket and outcome."""
    a = distinct_attempts(attempts).select(
        utc_date(F.col("finished_at")).alias("day"), "bucket",
        upload_outcome(F.col("http_status")).alias("outcome"), "attempt_id", "archive_id", "bytes_sent")
    return (a.groupBy("day", "bucket", "outcome")
            .agg(F.count(F.lit(1)).cast("long").alias("n_attempts"),
                 F.countDistinct("archive_id").cast("long").alias("n_archives"),
                 F.sum("bytes_sent").cast("long").alias("bytes_sent")))


def spool_fallback_daily(attempts: DataFrame) -> DataFrame:
    """How often the streamed upload failed over to the spooled retry, and how often that rescued it."""
    a = distinct_attempts(attempts)
    ok = is_2xx(F.col("http_status"))
    spool = F.col("mode") == "spool"
    per_archive = (a.groupBy("archive_id")
                   .agg(F.min("started_at").alias("first_started"),
                        F.max(spool).alias("spooled"),
                        F.max(spool & ok).alias("spool_ok"),
                        F.max(ok).alias("any_ok")))
    return (per_archive.groupBy(utc_date(F.col("first_started")).alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_archives"),
                 _count_if(F.col("spooled")).alias("n_spooled"),
                 _count_if(F.col("spool_ok")).alias("n_spool_ok"),
                 _count_if(~F.col("any_ok")).alias("n_failed"))
            .withColumn("spool_rate", F.col("n_spooled").cast("double") / F.col("n_archives")))


def upload_throughput_daily(attempts: DataFrame) -> DataFrame:
    """Successful volume and throughput per bucket and UTC day.

    Durations are summed as whole microseconds, so the result does not depend
    on summation order.
    """
    a = distinct_attempts(attempts).where(is_2xx(F.col("http_status")))
    g = (a.groupBy("bucket", utc_date(F.col("finished_at")).alias("day"))
         .agg(F.count(F.lit(1)).cast("long").alias("n_ok"),
              F.sum("bytes_sent").cast("long").alias("bytes"),
              F.sum(F.unix_micros("finished_at") - F.unix_micros("started_at")).alias("micros")))
    seconds = F.col("micros").cast("double") / F.lit(1_000_000.0)
    return g.select("bucket", "day", "n_ok", "bytes", seconds.alias("seconds"),
                    F.when(F.col("micros") == 0, F.lit(None).cast("double"))
                    .otherwise(F.col("bytes") / F.lit(1_000_000.0) / seconds).alias("mb_per_s"))


def approx_distinct_keys_daily(attempts: DataFrame, log2_size: int = 14) -> DataFrame:
    """Distinct stored objects per bucket and day, estimated with HyperLogLog sketches.

    A sketch lists its keys while they are few, so small groups come out exact;
    it never grows beyond ``2 ** log2_size`` slots, which keep large groups within about 1%.
    """
    a = distinct_attempts(attempts).where(is_2xx(F.col("http_status")))
    return (a.groupBy("bucket", utc_date(F.col("finished_at")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("object_key", log2_size)).cast("double").alias("n_keys_approx"),
                 F.count(F.lit(1)).cast("long").alias("n_attempts")))


def upload_duration_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail durations of successful uploads per bucket (sketch-based)."""
    a = distinct_attempts(attempts).where(is_2xx(F.col("http_status")))
    d = seconds_between(F.col("started_at"), F.col("finished_at"))
    g = (a.groupBy("bucket")
         .agg(F.count(F.lit(1)).cast("long").alias("n"),
              F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy).alias("q")))
    return g.select("bucket", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def inventory_orphans(inventory: DataFrame, attempts: DataFrame) -> DataFrame:
    """Stored objects that no successful upload explains."""
    ok = (attempts.where(is_2xx(F.col("http_status"))).select("bucket", "object_key").distinct())
    inv = inventory.dropDuplicates(["bucket", "object_key"])
    return (inv.join(ok, ["bucket", "object_key"], "left_anti")
            .select("bucket", "object_key", "size", "last_modified", "storage_class"))


def bucket_usage_report(inventory: DataFrame) -> DataFrame:
    inv = inventory.dropDuplicates(["bucket", "object_key"])
    return (inv.groupBy("bucket", "storage_class")
            .agg(F.count(F.lit(1)).cast("long").alias("n_objects"),
                 F.sum("size").cast("long").alias("bytes"),
                 F.min("last_modified").alias("oldest"),
                 F.max("last_modified").alias("newest"),
                 F.sum(F.when(F.col("object_key").endswith(".tar"), 1).otherwise(0)).cast("long").alias("n_tar")))


def latest_ok_upload(attempts: DataFrame) -> DataFrame:
    """Per archive, its latest 2xx attempt (by finished_at, then attempt_id)."""
    a = distinct_attempts(attempts).where(is_2xx(F.col("http_status")))
    g = a.groupBy("archive_id").agg(
        F.max(F.struct("finished_at", "attempt_id", "bucket", "object_key", "bytes_sent")).alias("u"))
    return g.select("archive_id", F.col("u.bucket").alias("bucket"), F.col("u.object_key").alias("object_key"),
                    F.col("u.bytes_sent").alias("uploaded_bytes"), F.col("u.finished_at").alias("finished_at"),
                    F.col("u.attempt_id").alias("attempt_id"))


def delivery_reconciliation(archive_log: DataFrame, attempts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Classify each archive by what its successful upload sent against what the store holds."""
    archives = distinct_archives(archive_log).select("archive_id")
    up = latest_ok_upload(attempts).select("archive_id", "bucket", "object_key", "uploaded_bytes",
                                           F.lit(True).alias("has_upload"))
    inv = inventory.dropDuplicates(["bucket", "object_key"]).select(
        "bucket", "object_key", F.col("size").alias("stored_bytes"), F.lit(True).alias("in_store"))
    j = archives.join(up, "archive_id", "left").join(inv, ["bucket", "object_key"], "left")
    state = (F.when(F.col("has_upload").isNull(), "not_uploaded")
             .when(F.col("in_store").isNull(), "missing")
             .when(F.col("stored_bytes") != F.col("uploaded_bytes"), "size_mismatch")
             .otherwise("stored"))
    return j.select("archive_id", "bucket", "object_key", "uploaded_bytes", "stored_bytes", state.alias("state"))


def _band(micros) -> F.Column:
    return (F.when(micros < 60_000_000, "<1m")
            .when(micros < 3_600_000_000, "1m-1h")
            .when(micros < 86_400_000_000, "1h-1d")
            .otherwise(">=1d"))


def log_lateness_profile(archive_log: DataFrame, attempts: DataFrame) -> DataFrame:
    """How late rows reach the archive and upload logs, in bands, to size watermarks."""
    a = distinct_archives(archive_log).select(
        F.lit("archive_log").alias("log"), (F.unix_micros("logged_at") - F.unix_micros("created")).alias("late"))
    u = distinct_attempts(attempts).select(
        F.lit("upload_attempts").alias("log"), (F.unix_micros("logged_at") - F.unix_micros("finished_at")).alias("late"))
    both = a.unionByName(u)
    return (both.groupBy("log", _band(F.col("late")).alias("band"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 (F.max("late").cast("double") / F.lit(1_000_000.0)).alias("max_lateness_s")))


def end_to_end_latency(archive_log: DataFrame, attempts: DataFrame, notifications: DataFrame) -> DataFrame:
    """Creation → first stored upload → first accepted notification, per archive."""
    archives = distinct_archives(archive_log).select("archive_id", "created")
    up = (distinct_attempts(attempts).where(is_2xx(F.col("http_status")))
          .groupBy("archive_id").agg(F.min("finished_at").alias("uploaded_at")))
    nt = (distinct_notices(notifications).where(is_2xx(F.col("http_status")))
          .groupBy("archive_id").agg(F.min("sent_at").alias("notified_at")))
    j = archives.join(up, "archive_id", "left").join(nt, "archive_id", "left")
    return j.select("archive_id", "created", "uploaded_at", "notified_at",
                    seconds_between(F.col("created"), F.col("uploaded_at")).alias("upload_s"),
                    seconds_between(F.col("uploaded_at"), F.col("notified_at")).alias("notify_s"))


def archive_flags(archive_log: DataFrame, attempts: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per archive of the log: whether any upload and any notification succeeded, and its attempts."""
    archives = distinct_archives(archive_log)
    up = (distinct_attempts(attempts).groupBy("archive_id")
          .agg(F.max(is_2xx(F.col("http_status"))).alias("uploaded"),
               F.count(F.lit(1)).cast("long").alias("attempts")))
    nt = (distinct_notices(notifications).groupBy("archive_id")
          .agg(F.max(is_2xx(F.col("http_status"))).alias("notified")))
    j = archives.join(up, "archive_id", "left").join(nt, "archive_id", "left")
    return j.select("*").withColumns({
        "uploaded": F.coalesce("uploaded", F.lit(False)),
        "notified": F.coalesce("notified", F.lit(False)),
        "attempts": F.coalesce("attempts", F.lit(0)).cast("long"),
    })


def run_summary(archive_log: DataFrame, attempts: DataFrame, notifications: DataFrame) -> DataFrame:
    """Archives, sizes, uploads and announcements for every export run."""
    f = archive_flags(archive_log, attempts, notifications)
    return (f.groupBy("run_id")
            .agg(F.count(F.lit(1)).cast("long").alias("n_archives"),
                 F.countDistinct("archive_path").cast("long").alias("n_paths"),
                 F.sum("archive_bytes").cast("long").alias("bytes"),
                 _count_if(F.col("archive_bytes").isNull()).alias("n_unknown_size"),
                 _count_if(F.col("uploaded")).alias("n_uploaded"),
                 _count_if(F.col("notified")).alias("n_notified"),
                 F.min("created").alias("first_created"),
                 F.max("created").alias("last_created")))


def resume_deliveries(archive_log: DataFrame, attempts: DataFrame, notifications: DataFrame) -> DataFrame:
    """What each archive still needs after a stopped run: an upload, or only a notification."""
    f = archive_flags(archive_log, attempts, notifications)
    return (f.where(~(F.col("uploaded") & F.col("notified")))
            .select("archive_id", "archive_path", P.object_key(F.col("archive_path")).alias("object_key"),
                    F.when(~F.col("uploaded"), "upload").otherwise("notify").alias("action"), "attempts"))


def notification_dedupe(notifications: DataFrame) -> DataFrame:
    """One record per archive: its first accepted send and how many sends it took."""
    n = distinct_notices(notifications)
    acc = is_2xx(F.col("http_status"))
    g = (n.groupBy("archive_id")
         .agg(F.min(F.when(acc, F.struct("sent_at", "notice_id"))).alias("first"),
              F.count(F.lit(1)).cast("long").alias("n_sends"),
              F.sum(F.when(acc, 1).otherwise(0)).cast("long").alias("n_accepted"),
              F.sum(F.when(F.col("http_status").isNull(), 1).otherwise(0)).cast("long").alias("n_unanswered")))
    return g.select("archive_id", F.col("first.notice_id").alias("first_notice_id"),
                    F.col("first.sent_at").alias("first_sent_at"), "n_sends", "n_accepted", "n_unanswered",
                    (F.col("n_accepted") >= 1).alias("delivered"))


def notification_outcomes(notifications: DataFrame) -> DataFrame:
    """Consumer answers per producer and UTC day, with resends counted on their own day."""
    n = distinct_notices(notifications)
    first = (n.groupBy("archive_id").agg(F.min(F.struct("sent_at", "notice_id")).alias("first"))
             .select("archive_id", F.col("first.notice_id").alias("first_notice_id")))
    j = n.join(first, "archive_id", "left")
    s = F.col("http_status")
    return (j.groupBy("producer_id", utc_date(F.col("sent_at")).alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_sends"),
                 _count_if(s.between(200, 299)).alias("n_accepted"),
                 _count_if(s == 409).alias("n_conflict"),
                 _count_if(s.between(500, 599)).alias("n_error"),
                 _count_if(s.isNull()).alias("n_unanswered"),
                 _count_if(F.col("notice_id") != F.col("first_notice_id")).alias("n_resends")))
