"""Staging a table as partitioned Parquet and reading it back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lake_export.functions import paths as P


def split_unwritable(df: DataFrame, by: tuple[str, ...] = ("name",)) -> tuple[DataFrame, DataFrame]:
    """(writable rows, rows whose partition directory name would exceed 255 UTF-8 bytes)."""
    bad = F.lit(False)
    for c in by:
        bad = bad | F.coalesce(F.octet_length(P.partition_dir_name(c, F.col(c))) > P.MAX_NAME_BYTES, F.lit(False))
    return df.where(~bad), df.where(bad)


def write_partitioned(df: DataFrame, path: str, by: tuple[str, ...] | list[str] = ("name",),
                      rebalance: bool = True) -> None:
    """Write ``df`` as Parquet partitioned by ``by``, replacing everything under ``path``.

    The overwrite is static: partitions of an earlier write that are absent
    now are removed too. With ``rebalance`` the rows pass through a
    ``REBALANCE`` by the partition columns first, so each directory gets a
    few well-sized files, while adaptive execution splits a hot value
    across several tasks instead of sending it to one.
    """
    by = list(by)
    out = df.hint("rebalance", *by) if rebalance else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*by).parquet(path))


def _write_runs(folder: str):
    """Task body: write each run of rows with an equal first column, a partition directory, as one Parquet file."""

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        from lake_export.sources.filesystem import resolve

        files, root, prefix = resolve(folder)
        partition, path, writer = None, None, None
        for batch in batches:
            rows = pa.RecordBatch.from_arrays(batch.columns[1:], schema=pa.schema(list(batch.schema)[1:]))
            runs, start, written = pc.run_end_encode(batch.column(0)), 0, []
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if name != partition:
                    if writer:
                        writer.close()
                    partition, path = name, f"{root}/{name}/part-{uuid.uuid4().hex}.parquet"
                    files.create_dir(f"{root}/{name}", recursive=True)
                    writer = pq.ParquetWriter(path, rows.schema, filesystem=files)
                    written.append((partition, prefix + path))
                writer.write_batch(rows.slice(start, end - start))
                start = end
            yield pa.RecordBatch.from_arrays([pa.array([w[i] for w in written], pa.string()) for i in (0, 1)], names=["partition", "path"])
        if writer:
            writer.close()
    return run


def write_small_partitions(spark: SparkSession, df: DataFrame, path: str, by: str, results_path: str) -> DataFrame:
    """Write ``df`` as Parquet files below new partition directories of ``path``; returns partition and path of each file.

    For tables with very many partitions of few rows: a file takes its task a few milliseconds, a small part of what
    ``write_partitioned`` needs. A large partition is split over several tasks. Only the returned files count: a task
    that failed may have left others.
    """
    from lake_export.session import ensure_shipped
    ensure_shipped(spark)
    name = P.partition_dir_name(by, F.col(by).cast("string"))
    rows = df.hint("rebalance", by).sortWithinPartitions(by).select(name, *[c for c in df.columns if c != by])
    rows.mapInArrow(_write_runs(path), "partition string, path string").write.mode("errorifexists").parquet(results_path)
    return spark.read.parquet(results_path)


def read_staged_table(spark: SparkSession, path: str, data_schema: T.StructType,
                      by: tuple[str, ...] | list[str] = ("name",)) -> DataFrame:
    """Read a staged partitioned directory back with its partition columns as text.

    The partition columns are declared as strings, so values come back
    exactly as written ('007' stays '007'), escapes are undone and the
    default directory reads as null. Only Parquet data files are read:
    names starting with '_' or '.', and tars, are skipped.
    """
    by = list(by)
    fields = [f for f in data_schema.fields if f.name not in by]
    schema = T.StructType(fields + [T.StructField(c, T.StringType()) for c in by])
    return (spark.read.schema(schema).option("basePath", path)
            .option("pathGlobFilter", "*.parquet").parquet(path))


def read_partitions(spark: SparkSession, path: str, data_schema: T.StructType, by: str, partitions: DataFrame, *more) -> DataFrame:
    """Rows of the named ``partition`` directories of a staged table, with ``more`` columns.

    The join is on the partition column itself, so Spark can skip the files of other partitions.
    """
    staged = read_staged_table(spark, path, data_schema, (by,)).select(*data_schema.names, *more)
    value = P.decode_partition_value(F.substring("partition", len(by) + 2, 2**31 - 1))
    wanted = partitions.select(value.alias(by))
    # The default directory reads back as null, which no equality finds.
    has_null = wanted.where(F.col(by).isNull()).limit(1).select(F.lit(1).alias("_null"))
    return staged.join(wanted.where(F.col(by).isNotNull()), by, "left_semi").select(*staged.columns).unionByName(
        staged.where(F.col(by).isNull()).join(has_null, F.lit(1) == F.col("_null"), "left_semi"))


def rows_per_partition_dir(staged: DataFrame, by: str = "name") -> DataFrame:
    """Rows per partition directory, the directory named as the writer names it."""
    return (staged.groupBy(P.partition_dir_name(by, F.col(by)).alias("partition"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))
