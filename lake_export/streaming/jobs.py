"""Structured Streaming jobs over log files arriving in a landing folder.

Each job reads new Parquet files from ``landing_dir`` with a file stream,
keeps its state in Spark's state store under ``checkpoint_dir`` (so a
restart resumes from saved progress without counting anything twice), and
writes the whole result to a folder of its own below ``result_path`` on every
micro-batch. ``latest_result`` reads the newest complete one, so readers never
find the table missing or half written.
``run_available`` processes what has arrived and stops, which is how a
scheduled job runs; ``start`` keeps the query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lake_export.functions.times import is_2xx
from lake_export.functions.tokens import parse_token_body
from lake_export.sources.filesystem import is_written, numbered_folders


def _stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _result_sink(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a stop replaces only what it wrote itself.
        if not is_written(f"{result_path}/{batch_id}"):
            batch.write.mode("overwrite").parquet(f"{result_path}/{batch_id}")
    return write


def latest_result(spark: SparkSession, result_path: str, schema: T.StructType) -> DataFrame:
    """The newest result that was written to its end; no rows if there is none yet."""
    for batch_id in reversed(numbered_folders(result_path)):
        if is_written(f"{result_path}/{batch_id}"):
            return spark.read.schema(schema).parquet(f"{result_path}/{batch_id}")
    return spark.createDataFrame([], schema)


def _run(query_df: DataFrame, checkpoint_dir: str, result_path: str, available_now: bool = True):
    writer = (query_df.writeStream.outputMode("complete").foreachBatch(_result_sink(result_path))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upload_status_plan(attempts: DataFrame) -> DataFrame:
    """Hourly attempts, successes, silent failures and delivered bytes per bucket.

    Copies of an attempt are dropped by id in the state store, however late
    they come; no watermark, so a late row still updates its hour.
    """
    a = attempts.dropDuplicates(["attempt_id"])
    ok = is_2xx(F.col("http_status"))
    g = (a.groupBy(F.window("finished_at", "1 hour").alias("w"), "bucket")
         .agg(F.count(F.lit(1)).cast("long").alias("n_attempts"),
              F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_ok"),
              F.sum(F.when(F.col("http_status").isNull(), 1).otherwise(0)).cast("long").alias("n_no_response"),
              F.sum(F.when(ok, F.col("bytes_sent")).otherwise(0)).cast("long").alias("bytes_ok")))
    return g.select(F.col("w.start").alias("window_start"), "bucket", "n_attempts", "n_ok", "n_no_response",
                    "bytes_ok")


def latest_token_plan(responses: DataFrame) -> DataFrame:
    """Per client, the newest usable token (by requested_at, then response_id) and its expiry.

    Token values are never kept: only the response id, type and expiry go
    into state and results.
    """
    p = responses.select("client_id", "response_id", "requested_at",
                         parse_token_body(F.col("body")).alias("t"))
    valid = F.col("t.reason").isNull()
    expires = F.when(F.col("t.expires_in").isNotNull(),
                     F.timestamp_micros(F.unix_micros("requested_at") + F.col("t.expires_in").cast("long")
                                        * F.lit(1_000_000)))
    p = p.select("client_id", valid.alias("valid"),
                 F.when(valid, F.struct(F.col("requested_at"), F.col("response_id"),
                                        F.col("t.token_type").alias("token_type"),
                                        expires.alias("expires_at"))).alias("cand"))
    g = (p.groupBy("client_id")
         .agg(F.max("cand").alias("best"),
              F.sum(F.when(F.col("valid"), 1).otherwise(0)).cast("long").alias("n_valid"),
              F.sum(F.when(F.col("valid"), 0).otherwise(1)).cast("long").alias("n_invalid")))
    return g.where(F.col("best").isNotNull()).select(
        "client_id", F.col("best.response_id").alias("response_id"), F.col("best.token_type").alias("token_type"),
        F.col("best.expires_at").alias("expires_at"), "n_valid", "n_invalid")


def run_upload_status_hourly(spark: SparkSession, landing_dir: str, schema: T.StructType, checkpoint_dir: str,
                             result_path: str, files_per_batch: int | None = None) -> DataFrame:
    report = upload_status_plan(_stream(spark, landing_dir, schema, files_per_batch))
    _run(report, checkpoint_dir, result_path).awaitTermination()
    return latest_result(spark, result_path, report.schema)


def run_latest_valid_token(spark: SparkSession, landing_dir: str, schema: T.StructType, checkpoint_dir: str,
                           result_path: str, files_per_batch: int | None = None) -> DataFrame:
    report = latest_token_plan(_stream(spark, landing_dir, schema, files_per_batch))
    _run(report, checkpoint_dir, result_path).awaitTermination()
    return latest_result(spark, result_path, report.schema)
