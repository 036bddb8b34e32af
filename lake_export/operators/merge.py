"""Merging changed rows into a published partitioned table that holds one current row per id.

Only partitions that gain, lose or change a row are written again. Each is assembled in a
staging folder and swapped in whole; the others keep their files. A merge that stopped
between two swaps is finished by running it again with the same updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.functions import paths as P
from lake_export.operators.publish import publish_replace_partitions, retire_partitions
from lake_export.operators.tables import read_partitions, read_staged_table, split_unwritable, write_partitioned


def merge_updates(spark: SparkSession, target: str, updates: DataFrame, work: str, retire_dir: str, by: str = "name",
                  key: str = "id", time_col: str = "updated_at") -> DataFrame:
    """Upsert ``updates`` into the table at ``target``; returns the rewritten ``partition`` names.

    Per ``key`` the row with the greatest ``time_col`` stays, ties going to the greatest
    remaining columns in order of the schema, ``by`` first. A row whose ``by`` changed moves.
    Rows whose partition makes no directory are kept in ``<work>/quarantine``; partitions left
    without rows, and the old files of the others, move to ``retire_dir``.
    """
    writable, quarantined = split_unwritable(updates, (by,))
    quarantined.write.parquet(f"{work}/quarantine")
    rest = [c for c in updates.columns if c not in (key, time_col, by)]
    version = F.struct(time_col, by, *rest).alias("version")
    current = read_staged_table(spark, target, updates.schema, (by,))
    # An empty partition value reads back as null, so it is compared as null.
    new = writable.withColumn(by, F.nullif(F.col(by), F.lit(""))).groupBy(key).agg(F.max(version).alias("version"))
    held = current.join(new.select(key), key, "left_semi").select(key, version, F.lit(1).alias("held"))
    seen = held.unionByName(new.withColumn("held", F.lit(0))).groupBy(key, "version").agg(F.sum("held").alias("held"))
    seen.write.parquet(f"{work}/versions")
    seen = spark.read.parquet(f"{work}/versions")

    best = seen.groupBy(key).agg(F.max("version").alias("best"))
    partition = P.partition_dir_name(by, F.col(f"version.{by}")).alias("partition")
    changed = seen.join(best, key).where(
        F.when(F.col("version").eqNullSafe(F.col("best")), F.col("held") != 1).otherwise(F.col("held") > 0))
    changed.select(partition).distinct().write.parquet(f"{work}/partitions")
    touched = spark.read.parquet(f"{work}/partitions")

    kept = read_partitions(spark, target, updates.schema, by, touched).join(best.select(key), key, "left_anti")
    newest = best.select(key, "best.*").withColumn("partition", P.partition_dir_name(by, F.col(by))).join(touched, "partition", "left_semi")
    write_partitioned(kept.unionByName(newest.select(*kept.columns)), f"{work}/staging", (by,))
    filled = read_staged_table(spark, f"{work}/staging", updates.schema, (by,)).select(
        P.partition_dir_name(by, F.col(by)).alias("partition")).distinct()
    filled.write.parquet(f"{work}/filled")
    publish_replace_partitions(spark, f"{work}/staging", target, f"{work}/published", retire_dir)
    emptied = touched.join(spark.read.parquet(f"{work}/filled"), "partition", "left_anti")
    retire_partitions(spark, target, emptied, f"{work}/emptied", retire_dir)
    return touched
