"""Archiving a stream of events by the hour in which they happened."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.sources.filesystem import is_written, numbered_folders, resolve
from lake_export.streaming.exports import run_batches, store_partitions

STORED = "partition string, bucket string, object_key string, sha256 string"


def hour_of(ts: Column) -> Column:
    """'yyyy-MM-dd-HH' of a timestamp without time zone, as it stands; null for null."""
    return F.regexp_replace(ts.cast("string"), " ([0-9]{2}):.*$", "-$1")


def archive_hours(spark: SparkSession, events: DataFrame, work: str, key: str, bucket: str, store, transport, stamp: str,
                  time_col: str = "ts", wait_minutes: int = 60, close: bool = True, now=None) -> DataFrame:
    """Store what has arrived of a stream of events as one tar for each hour of ``time_col`` that has closed.

    Rows equal in every column are one event, however far apart they arrive: Spark's state keeps every event, so it grows
    with the log. An hour closes when an event arrives that happened ``wait_minutes`` or more after its end. Later
    events of a closed hour go into further objects, whose keys hold the batch that closed them. Events without a time wait
    until the stream ends. With ``close`` all hours close after the last batch, as at the end of a stream.

    Open events are carried from batch to batch below ``<work>/open``, so each batch reads only those and its own. A
    stopped run is continued by the next: the batch, or the closing, that it was in is done again with the same events and
    keys. Returns a row for each object stored by this and all earlier runs: partition, bucket, object_key, sha256.
    """
    names = events.columns
    schema = events.schema

    def send(rows: DataFrame, label: str) -> DataFrame:
        if rows.isEmpty():
            return spark.createDataFrame([], STORED)
        attempt = f"{work}/attempts/{label}-{uuid.uuid4().hex[:12]}"
        rows = rows.withColumn("hour", hour_of(F.col(time_col)))
        return store_partitions(spark, rows, attempt, "hour", f"{key}~{label}", bucket, store, transport, stamp, now).select(
            "partition", "bucket", "object_key", "sha256")

    def batch(new: DataFrame, batch_id: int) -> DataFrame:
        seen = f"{work}/attempts/{batch_id}-{uuid.uuid4().hex[:12]}/events"
        before = f"{work}/open/{batch_id - 1}"
        if batch_id and not is_written(f"{work}/ended/batch={batch_id - 1}"):
            new = new.unionByName(spark.read.schema(schema).parquet(before))
        new.select(*names).write.parquet(seen)
        rows = spark.read.schema(schema).parquet(seen)
        # The newest event is always in an open hour, so the open events tell how far the stream has come.
        newest = rows.agg(hour_of(F.max(time_col) - F.make_dt_interval(mins=F.lit(wait_minutes + 60)))).first()[0]
        closed = F.coalesce(hour_of(F.col(time_col)) <= F.lit(newest), F.lit(False))
        rows.where(~closed).write.mode("overwrite").parquet(f"{work}/open/{batch_id}")
        return send(rows.where(closed), f"batch={batch_id:012d}")

    def end(batch_id: int) -> None:
        files, path, _ = resolve(f"{work}/ending/{batch_id}")
        files.create_dir(path, recursive=True)
        rows = spark.read.schema(schema).parquet(f"{work}/open/{batch_id}")
        send(rows, f"batch={batch_id:012d}-end").write.mode("overwrite").parquet(f"{work}/ended/batch={batch_id}")

    # An earlier run may have stopped while it closed the last hours; some of their objects are stored.
    for batch_id in numbered_folders(f"{work}/ending"):
        if not is_written(f"{work}/ended/batch={batch_id}"):
            end(batch_id)
    run_batches(events.dropDuplicates(), f"{work}/checkpoint", f"{work}/done", batch)
    last = max(numbered_folders(f"{work}/open"), default=None)
    if close and last is not None and not is_written(f"{work}/ended/batch={last}"):
        end(last)
    stored = [spark.read.schema(STORED).parquet(f"{work}/{kind}") for kind in ("done", "ended") if numbered_folders(f"{work}/{kind}")]
    return stored[0].unionByName(stored[-1]).distinct() if stored else spark.createDataFrame([], STORED)
