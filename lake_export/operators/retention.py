"""Which stored archives a newer one replaces, and marking them for the store's own expiry rule."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.functions import paths as P
from lake_export.functions import sigv4
from lake_export.functions.times import is_2xx
from lake_export.operators.delivery import for_each_object
from lake_export.operators.logs import distinct_archives, distinct_attempts

#: A bucket's lifecycle rule expires objects with this tag.
SUPERSEDED_TAG = b"<Tagging><TagSet><Tag><Key>superseded</Key><Value>true</Value></Tag></TagSet></Tagging>"


def superseded_objects(inventory: DataFrame, attempts: DataFrame, archive_log: DataFrame) -> DataFrame:
    """For each stored object its archive and an ``action``.

    'delete': the same bucket holds an intact object of a newer archive of the same dataset root and partition.
    'unknown': no logged upload and archive explain the object. 'keep': all others, so the newest intact
    object of each partition always stays. An object is intact when it has the size that its latest
    successful upload sent.
    """
    sent = distinct_attempts(attempts).where(is_2xx(F.col("http_status"))).groupBy("bucket", "object_key").agg(
        F.max(F.struct("finished_at", "attempt_id", "archive_id", "bytes_sent")).alias("u"))
    archives = distinct_archives(archive_log).select("archive_id", P.canonical_root(F.col("root")).alias("root"), "partition", "created")
    known = (inventory.select("bucket", "object_key", "size").distinct().join(sent, ["bucket", "object_key"], "left")
             .withColumn("archive_id", F.col("u.archive_id")).join(archives.withColumn("logged", F.lit(True)), "archive_id", "left"))
    age = F.struct("created", "archive_id")
    newest = known.where("logged and size = u.bytes_sent").groupBy("bucket", "root", "partition").agg(F.max(age).alias("newest"))
    action = F.when(F.col("logged").isNull(), "unknown").when(F.col("newest") > age, "delete").otherwise("keep")
    return known.join(newest, ["bucket", "root", "partition"], "left").select(
        "bucket", "object_key", "size", F.when(F.col("logged"), F.col("archive_id")).alias("archive_id"), action.alias("action"))


def expire_superseded(spark: SparkSession, objects: DataFrame, store: sigv4.Store, transport, results_path: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Tag every object whose ``action`` is 'delete', so that the bucket's lifecycle rule removes it.

    Returns a receipt for each request, failed ones included; tagging an object again changes nothing.
    """

    def tag(bucket, key, path):
        when = sigv4.amz_date(now or dt.datetime.now(dt.timezone.utc))
        url = sigv4.presign_object(store, "PUT", bucket, key, when, 3600, {"tagging": ""})
        checksum = base64.b64encode(hashlib.md5(SUPERSEDED_TAG).digest()).decode()
        status, _ = transport.request("PUT", url, body=SUPERSEDED_TAG, length=len(SUPERSEDED_TAG), headers={"Content-MD5": checksum})
        return status, None, None

    return for_each_object(spark, objects.where("action = 'delete'"), tag, results_path)
