"""Export jobs with file effects: staging, archiving and reading archives back.

Each job takes ``(spark, data_dir)``, works in a fresh folder under the
session's checkpoint directory (shared by all executors), and returns its
result read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lake_export.operators import archive as A
from lake_export.operators.pipeline import list_tree, stage_and_archive
from lake_export.session import new_work_dir
from lake_export.sources.filesystem import set_times, write_files
from lake_export.sources.tables import read_table

DEFAULT_STAMP = "20260701000000"
#: Directory time, in seconds, that stands for doc_id 0.
FIRST_DOCUMENT_TIME = 1_700_000_000


def export_orders_by_priority(spark: SparkSession, data_dir: str, stamp: str = DEFAULT_STAMP,
                              work_dir: str | None = None) -> DataFrame:
    """Export orders as one archive per priority, then count orders and value from the archives alone.

    The priority comes from each archive's partition directory, decoded;
    the rows come from the Parquet files inside the tar.
    """
    work = work_dir or new_work_dir(spark, "orders-by-priority")
    orders = read_table(spark, data_dir, "orders")
    archives, _ = stage_and_archive(spark, orders, f"{work}/staging", f"{work}/archives",
                                    by=("o_orderpriority",), which="all", stamp=stamp)
    rows = A.read_archived_parquet(archives, T.StructType([T.StructField("o_totalprice", T.DoubleType())]))
    return (rows.groupBy(A.partition_value(F.col("partition")).alias("o_orderpriority"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 F.sum(F.round(F.col("o_totalprice") * 100).cast("long")).cast("long").alias("total_cents")))


EXPORT_ORDERS_BY_PRIORITY_SQL = """
SELECT o_orderpriority, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders GROUP BY 1
"""


def _listing_and_blobs(spark: SparkSession, data_dir: str):
    from lake_export.operators import listing as L
    files = L.list_files(read_table(spark, data_dir, "fs_entries"))
    blobs = read_table(spark, data_dir, "file_blobs").select("path", "content")
    return files, blobs


def archive_partitions(spark: SparkSession, data_dir: str, stamp: str = DEFAULT_STAMP,
                       work_dir: str | None = None) -> DataFrame:
    """One tar per top-level directory of every listed root, bytes taken from the
    file-contents table; report every stored member read back from the tars.

    The listed roots belong to other systems, so the archives are written
    under the work folder, one subfolder per root, keeping the
    ``<partition>/<stamp>.tar`` layout that ``archive`` reports.
    """
    from lake_export.operators import listing as L
    work = work_dir or new_work_dir(spark, "archive-partitions")
    files, blobs = _listing_and_blobs(spark, data_dir)
    parts = L.list_partitions(files)
    members = L.archive_members(files, parts, which="all")
    targets = A.archive_targets(parts, stamp, "inside", base=f"{work}/trees")
    archives = A.write_archives(spark, targets, members, stamp, f"{work}/archives", content=blobs)
    return _members_read_back(archives, targets, with_archive=True)


def _members_read_back(archives: DataFrame, targets: DataFrame, with_archive: bool) -> DataFrame:
    stored = A.read_archive_members(archives)
    where = targets.select("archive_path", "root", "partition", "archive")
    out = stored.join(where, "archive_path")
    cols = ["root", "partition"] + (["archive"] if with_archive else []) + ["member", "length", "sha256"]
    return out.select(*cols)


def archive_existing_directory(spark: SparkSession, data_dir: str, stamp: str = DEFAULT_STAMP,
                               work_dir: str | None = None) -> DataFrame:
    """Archive the newest subdirectory of every root as ``<root>/<stamp>.tar`` beside it.

    Roots without a top-level directory get no tar and an error row in the
    run's ``errors`` table, as do roots with a member whose bytes are missing.
    """
    from lake_export.operators import listing as L
    work = work_dir or new_work_dir(spark, "archive-existing-directory")
    files, blobs = _listing_and_blobs(spark, data_dir)
    parts = L.list_partitions(files)
    latest = L.latest_partition(parts)
    members = L.archive_members(files, parts, which="latest")
    targets = A.archive_targets(latest.select("root", "partition"), stamp, "sibling", one_per_root=True,
                                base=f"{work}/trees")
    archives = A.write_archives(spark, targets, members, stamp, f"{work}/archives", content=blobs)
    no_dir = (files.select("root").distinct().join(latest.select("root"), "root", "left_anti")
              .select("root", F.lit(None).cast("string").alias("partition"),
                      F.lit("no top-level directory").alias("error")))
    failed = archives.where(~F.col("ok")).select("root", "partition", "error")
    no_dir.unionByName(failed).write.parquet(f"{work}/errors")
    return _members_read_back(archives, targets, with_archive=False)


def export_documents_tree(spark: SparkSession, data_dir: str, stamp: str = DEFAULT_STAMP,
                          work_dir: str | None = None) -> DataFrame:
    """Lay documents out as ``lang=<lang>/<source>/<doc_id>.txt``, archive every language, and
    report each archived file as the archives hold it.

    A language's directory carries the time of its greatest doc_id, so the newest partition is
    the one that got the latest document. Documents without language, source or text are left out.
    """
    from lake_export.operators import listing as L
    work = work_dir or new_work_dir(spark, "documents-tree")
    docs = read_table(spark, data_dir, "documents").dropna(subset=["lang", "source", "text"])
    partition = F.concat(F.lit("lang="), "lang")
    files = docs.select(F.concat(partition, F.lit("/"), "source", F.lit("/"), "doc_id", F.lit(".txt")).alias("rel_path"),
                        F.encode("text", "UTF-8").alias("content"))
    write_files(spark, files, f"{work}/tree", f"{work}/written")
    set_times(spark, f"{work}/tree", docs.groupBy(partition.alias("rel_path")).agg(
        (F.max("doc_id") + FIRST_DOCUMENT_TIME).alias("seconds")))
    tree = list_tree(spark, f"{work}/tree")
    parts = L.list_partitions(tree)
    targets = A.archive_targets(parts, stamp, "sibling", base=f"{work}/tars")
    archives = A.write_archives(spark, targets, L.archive_members(tree, parts, which="all"), stamp, f"{work}/archives")
    return _members_read_back(archives, targets, with_archive=False).drop("root")


EXPORT_DOCUMENTS_TREE_SQL = """
SELECT 'lang=' || lang AS partition, source || '/' || doc_id || '.txt' AS member,
       CAST(strlen(text) AS BIGINT) AS length, sha256(text) AS sha256
FROM documents WHERE lang IS NOT NULL AND source IS NOT NULL AND text IS NOT NULL
"""


ARCHIVE_PARTITIONS_SQL_TEMPLATE = """
WITH {members_cte},
blob AS (SELECT DISTINCT ON (path) path, content FROM file_blobs),
joined AS (SELECT m.root, m.partition, m.member, b.content FROM {members} m LEFT JOIN blob b ON m.path = b.path),
broken AS (SELECT DISTINCT root, partition FROM joined WHERE content IS NULL)
SELECT j.root, j.partition, {archive_col}j.member, CAST(octet_length(j.content) AS BIGINT) AS length,
       sha256(j.content) AS sha256
FROM joined j WHERE NOT EXISTS (SELECT 1 FROM broken b WHERE b.root = j.root AND b.partition = j.partition)
"""


def _archive_sql(members_cte: str, members: str, archive_col: str) -> str:
    return ARCHIVE_PARTITIONS_SQL_TEMPLATE.format(members_cte=members_cte, members=members, archive_col=archive_col)


def _archive_partitions_sql() -> str:
    from lake_export.plans.files import MEMBERS_ALL_CTE
    return _archive_sql(MEMBERS_ALL_CTE, "members_all", f"j.partition || '/{DEFAULT_STAMP}.tar' AS archive, ")


def _archive_existing_directory_sql() -> str:
    from lake_export.plans.files import LATEST_CTE
    cte = LATEST_CTE + """,
members_latest AS (
  SELECT f.root, f.top_entry AS partition, substr(f.rel_path, length(f.top_entry) + 2) AS member, f.path
  FROM lf f JOIN latest l ON f.root = l.root AND f.top_entry = l.partition
  WHERE f.depth > 1 AND NOT f.is_dir AND NOT ends_with(f.name, '.tar'))"""
    return _archive_sql(cte, "members_latest", "")


ARCHIVE_PARTITIONS_SQL = _archive_partitions_sql()
ARCHIVE_EXISTING_DIRECTORY_SQL = _archive_existing_directory_sql()
