"""Bundles: one archive per owner with its rows of several linked tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.operators import archive as A
from lake_export.operators.pipeline import list_tree

OWNER = "bundle_of"


@dataclass(frozen=True)
class Linked:
    """A table whose ``link`` column names the ``key`` of a row in the table before it; the first
    table's names the owner."""
    name: str
    rows: DataFrame
    link: str
    key: str | None = None


def bundle_tables(spark: SparkSession, owners: DataFrame, tables: list[Linked], work: str, stamp: str) -> DataFrame:
    """Write one tar for each key in ``owners`` (one column) with a Parquet data set for each table.

    A row belongs to the owner that its links lead to. Rows whose links are null or lead nowhere go
    to ``<work>/leftover/<table>`` with all their columns, so bundles and leftovers together are the tables. An
    owner without rows gets an empty tar. Returns the archives with the owner's key in ``bundle_of``.
    """
    (key,) = owners.columns
    known = owners.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(key).cast("string").alias(OWNER)).distinct()
    for table in tables:
        owned = table.rows.join(known, F.col(table.link) == F.col("_key"), "left").drop("_key")
        owned.where(F.col(OWNER).isNull()).drop(OWNER).write.parquet(f"{work}/leftover/{table.name}")
        owned.where(F.col(OWNER).isNotNull()).hint("rebalance", OWNER).write.partitionBy(OWNER).parquet(f"{work}/staged/{table.name}")
        if table.key:
            # A repeated key would multiply the rows that link to it.
            known = owned.where(F.col(OWNER).isNotNull()).groupBy(F.col(table.key).alias("_key")).agg(F.min(OWNER).alias(OWNER))
    files = list_tree(spark, f"{work}/staged").where("depth = 3 and not is_dir and endswith(name, '.parquet')")
    members = files.select("root", F.split("rel_path", "/")[1].alias("partition"), F.concat("top_entry", F.lit("/"), "name").alias("member"), "path")
    chosen = owners.where(F.col(key).isNotNull()).distinct().select(
        F.lit(f"{work}/staged").alias("root"), F.concat(F.lit(f"{OWNER}="), F.col(key).cast("string")).alias("partition"))
    targets = A.archive_targets(chosen, stamp, "sibling", base=f"{work}/bundles")
    archives = A.write_archives(spark, targets, members.withColumn("root", F.lit(f"{work}/staged")), stamp, f"{work}/archives")
    return archives.withColumn(OWNER, A.partition_value(F.col("partition")))
