"""Jobs over staging listings: the file table and the reports built on it.

Each job takes ``(spark, data_dir)``, reads the listing table ``fs_entries``
(and ``file_blobs`` or ``archive_log`` where needed) from ``data_dir`` and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the raw tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.functions import paths as P
from lake_export.operators import listing as L
from lake_export.operators import planning
from lake_export.session import new_work_dir
from lake_export.sources.tables import read_table


def files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.list_files(read_table(spark, data_dir, "fs_entries"))


def blobs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """File contents by path: canonical root, path and content length."""
    b = read_table(spark, data_dir, "file_blobs")
    return (b.select(P.canonical_root(F.col("root")).alias("root"), "path",
                     F.octet_length("content").cast("long").alias("size"))
            .dropDuplicates(["path"]))


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files_table(spark, data_dir)


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.list_partitions(files_table(spark, data_dir))


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_partition(L.list_partitions(files_table(spark, data_dir)))


def archive_members(spark: SparkSession, data_dir: str, which: str = "latest") -> DataFrame:
    files = files_table(spark, data_dir)
    return L.archive_members(files, L.list_partitions(files), which=which)


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.directory_usage(files_table(spark, data_dir))


def directory_tree_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.directory_tree_levels(files_table(spark, data_dir))


def discover_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.discover_partition_values(files_table(spark, data_dir))


def stale_archives(spark: SparkSession, data_dir: str, retention_days: int = 7, as_of=None) -> DataFrame:
    return L.stale_archives(files_table(spark, data_dir), retention_days=retention_days, as_of=as_of)


def temporary_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.temporary_leftovers(files_table(spark, data_dir))


def empty_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    files = files_table(spark, data_dir)
    return L.empty_partitions(files, L.list_partitions(files))


def staging_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.staging_layout_report(files_table(spark, data_dir))


def sample_members_for_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 20260101) -> DataFrame:
    files = files_table(spark, data_dir)
    members = L.archive_members(files, L.list_partitions(files), which="all")
    return L.sample_members(members, fraction=fraction, seed=seed)


def archive_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    files = files_table(spark, data_dir)
    parts = L.list_partitions(files)
    members = L.archive_members(files, parts, which="all")
    return planning.archive_plan(parts, members, blobs_table(spark, data_dir))


def blob_listing_mismatch(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Files whose bytes don't fit the listing; ``flagged`` below the work folder names their partitions."""
    work = work_dir or new_work_dir(spark, "blob-mismatch")
    files = files_table(spark, data_dir)
    planning.blob_listing_mismatch(files, blobs_table(spark, data_dir)).write.parquet(f"{work}/mismatches")
    found = spark.read.parquet(f"{work}/mismatches")
    planning.broken_partitions(files, found).write.parquet(f"{work}/flagged")
    return found


def split_oversized_partitions(spark: SparkSession, data_dir: str, cap: int = 5_000_000_000) -> DataFrame:
    files = files_table(spark, data_dir)
    members = L.archive_members(files, L.list_partitions(files), which="all")
    return planning.split_into_chunks(members, blobs_table(spark, data_dir), cap=cap)


def partitions_to_rearchive(spark: SparkSession, data_dir: str) -> DataFrame:
    files = files_table(spark, data_dir)
    parts = L.list_partitions(files)
    log = read_table(spark, data_dir, "archive_log")
    return planning.partitions_to_rearchive(parts, L.partition_newest_member(files, parts), log)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

LIST_FILES_CTE = r"""
raw_entries AS (
  SELECT regexp_replace(regexp_replace(root, '/$', ''), '^file:///', 'file:/') AS root,
         path, is_dir, length, modified
  FROM fs_entries),
below_root AS (
  SELECT DISTINCT root, path, is_dir, length, modified FROM raw_entries
  WHERE starts_with(path, root || '/') AND length(path) > length(root) + 1),
named AS (
  SELECT root, path, substr(path, length(root) + 2) AS rel_path,
         regexp_extract(path, '[^/]*$') AS name, is_dir, length, modified
  FROM below_root),
lf AS (
  SELECT root, path, rel_path, name, split_part(rel_path, '/', 1) AS top_entry,
         CAST(length(rel_path) - length(replace(rel_path, '/', '')) + 1 AS INTEGER) AS depth,
         is_dir, length, modified
  FROM named
  WHERE NOT (starts_with(name, '.') AND ends_with(name, '.crc')))
"""

LIST_PARTITIONS_CTE = LIST_FILES_CTE + r""",
part_dirs AS (
  SELECT root, rel_path AS partition, path, modified FROM lf WHERE depth = 1 AND is_dir),
part_sizes AS (
  SELECT root, top_entry AS partition, count(*) AS n_files, sum(length) AS n_bytes
  FROM lf WHERE depth > 1 AND NOT is_dir GROUP BY 1, 2),
lp AS (
  SELECT d.root, d.partition, d.path, d.modified, contains(d.partition, '=') AS is_hive,
         CAST(coalesce(s.n_files, 0) AS BIGINT) AS n_files,
         CAST(coalesce(s.n_bytes, 0) AS BIGINT) AS n_bytes
  FROM part_dirs d LEFT JOIN part_sizes s ON d.root = s.root AND d.partition = s.partition)
"""

LATEST_CTE = LIST_PARTITIONS_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY root ORDER BY modified DESC, partition ASC) AS rn,
         count(*) OVER (PARTITION BY root, modified) AS same_time
  FROM lp),
latest AS (
  SELECT root, partition, path, modified, CAST(same_time AS INTEGER) AS n_ties FROM ranked WHERE rn = 1)
"""

MEMBERS_ALL_CTE = LIST_PARTITIONS_CTE + r""",
members_all AS (
  SELECT f.root, f.top_entry AS partition, substr(f.rel_path, length(f.top_entry) + 2) AS member,
         f.path, f.length, f.modified
  FROM lf f JOIN lp ON f.root = lp.root AND f.top_entry = lp.partition
  WHERE f.depth > 1 AND NOT f.is_dir AND NOT ends_with(f.name, '.tar'))
"""

BLOBS_CTE = r"""
blobs AS (
  SELECT DISTINCT ON (path) regexp_replace(regexp_replace(root, '/$', ''), '^file:///', 'file:/') AS root,
         path, CAST(octet_length(content) AS BIGINT) AS size
  FROM file_blobs)
"""

LIST_FILES_SQL = "WITH " + LIST_FILES_CTE + "SELECT * FROM lf"

LIST_PARTITIONS_SQL = "WITH " + LIST_PARTITIONS_CTE + "SELECT * FROM lp"

LATEST_PARTITION_SQL = "WITH " + LATEST_CTE + "SELECT * FROM latest"

ARCHIVE_MEMBERS_SQL = "WITH " + LATEST_CTE + r"""
SELECT f.root, f.top_entry AS partition, substr(f.rel_path, length(f.top_entry) + 2) AS member,
       f.path, f.length
FROM lf f JOIN latest l ON f.root = l.root AND f.top_entry = l.partition
WHERE f.depth > 1 AND NOT f.is_dir AND NOT ends_with(f.name, '.tar')
"""

DIRECTORY_USAGE_SQL = "WITH " + LIST_FILES_CTE + r""",
expanded AS (SELECT root, rel_path, is_dir, length, modified, unnest(range(0, depth)) AS k FROM lf),
anc AS (
  SELECT root, CASE WHEN k = 0 THEN '' ELSE array_to_string(string_split(rel_path, '/')[1:k], '/') END AS ancestor,
         is_dir, length, modified
  FROM expanded),
agg AS (
  SELECT root, ancestor AS rel_path,
         sum(CASE WHEN NOT is_dir THEN 1 ELSE 0 END) AS n_files,
         sum(CASE WHEN is_dir THEN 1 ELSE 0 END) AS n_dirs,
         sum(CASE WHEN NOT is_dir THEN length ELSE 0 END) AS n_bytes,
         max(modified) AS below_newest
  FROM anc GROUP BY 1, 2),
targets AS (
  SELECT root, rel_path, modified AS own FROM lf WHERE is_dir
  UNION ALL
  SELECT DISTINCT root, '' AS rel_path, CAST(NULL AS TIMESTAMPTZ) AS own FROM lf)
SELECT t.root, t.rel_path,
       CAST(coalesce(a.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(a.n_dirs, 0) AS BIGINT) AS n_dirs,
       CAST(coalesce(a.n_bytes, 0) AS BIGINT) AS n_bytes,
       greatest(t.own, a.below_newest) AS newest
FROM targets t LEFT JOIN agg a ON t.root = a.root AND t.rel_path = a.rel_path
"""

# The walk is stated recursively here, level by level from the root, as a
# recursive listing performs it; the Spark job computes the same levels with
# one ancestor join.
DIRECTORY_TREE_LEVELS_SQL = "WITH RECURSIVE " + LIST_FILES_CTE + r""",
with_parent AS (
  SELECT root, rel_path, is_dir, depth,
         CASE WHEN depth = 1 THEN '' ELSE substr(rel_path, 1, length(rel_path) - length(name) - 1) END AS parent
  FROM lf),
walk(root, rel_path, is_dir, level) AS (
  SELECT root, rel_path, is_dir, 1 FROM with_parent WHERE parent = ''
  UNION ALL
  SELECT c.root, c.rel_path, c.is_dir, w.level + 1
  FROM walk w JOIN with_parent c ON c.root = w.root AND c.parent = w.rel_path
  WHERE w.is_dir)
SELECT p.root, p.rel_path, p.is_dir, CAST(w.level AS INTEGER) AS level, w.level IS NOT NULL AS reachable
FROM with_parent p LEFT JOIN walk w ON p.root = w.root AND p.rel_path = w.rel_path
"""

DISCOVER_PARTITION_VALUES_SQL = "WITH " + LIST_FILES_CTE + r""",
segs AS (SELECT root, rel_path, string_split(rel_path, '/') AS s FROM lf WHERE NOT is_dir),
kv AS (SELECT root, rel_path, list_filter(s[1:len(s) - 1], lambda x: contains(x, '=')) AS kv FROM segs),
pairs AS (
  SELECT root, rel_path, len(kv) AS n,
         list_transform(kv, lambda x: {'key': split_part(x, '=', 1),
                                  'value': CASE WHEN substr(x, strpos(x, '=') + 1) = '__HIVE_DEFAULT_PARTITION__'
                                                THEN NULL ELSE url_decode(substr(x, strpos(x, '=') + 1)) END}) AS p
  FROM kv)
SELECT root, rel_path,
       map_from_entries(list_filter(p, lambda e, i: NOT list_contains(list_transform(p[i + 1:], lambda q: q.key), e.key))) AS spec,
       CAST(n AS INTEGER) AS n_levels
FROM pairs
"""

STALE_ARCHIVES_SQL = "WITH " + LIST_FILES_CTE + r""",
newest_listed AS (SELECT max(modified) AS as_of FROM lf),
tars AS (
  SELECT root, rel_path, CASE WHEN depth = 1 THEN 'sibling' ELSE 'inside' END AS placement, length, modified,
         CAST(floor((epoch_us(as_of) - epoch_us(modified)) / 86400000000.0) AS INTEGER) AS age_days
  FROM lf, newest_listed WHERE NOT is_dir AND ends_with(name, '.tar'))
SELECT *, age_days >= 7 AS expired FROM tars
"""

TEMPORARY_LEFTOVERS_SQL = "WITH " + LIST_FILES_CTE + r"""
SELECT root,
       CAST(sum(CASE WHEN depth > 1 AND NOT is_dir THEN 1 ELSE 0 END) AS BIGINT) AS n_files,
       CAST(sum(CASE WHEN depth > 1 AND NOT is_dir THEN length ELSE 0 END) AS BIGINT) AS n_bytes,
       CAST(sum(CASE WHEN depth > 1 AND is_dir AND starts_with(name, 'attempt_') THEN 1 ELSE 0 END) AS BIGINT)
         AS n_attempt_dirs,
       max(modified) AS newest
FROM lf WHERE top_entry = '_temporary' GROUP BY root
"""

EMPTY_PARTITIONS_SQL = "WITH " + MEMBERS_ALL_CTE + r""",
below AS (
  SELECT root, top_entry AS partition,
         sum(CASE WHEN is_dir THEN 1 ELSE 0 END) AS n_subdirs,
         sum(CASE WHEN NOT is_dir AND ends_with(name, '.tar') THEN 1 ELSE 0 END) AS n_tars
  FROM lf WHERE depth > 1 GROUP BY 1, 2)
SELECT lp.root, lp.partition, lp.modified,
       CAST(coalesce(b.n_subdirs, 0) AS BIGINT) AS n_subdirs,
       CAST(coalesce(b.n_tars, 0) AS BIGINT) AS n_tars
FROM lp LEFT JOIN below b ON lp.root = b.root AND lp.partition = b.partition
WHERE NOT EXISTS (SELECT 1 FROM members_all m WHERE m.root = lp.root AND m.partition = lp.partition)
"""

STAGING_LAYOUT_REPORT_SQL = "WITH " + LIST_FILES_CTE + r""",
dir_segments AS (
  SELECT root, unnest(CASE WHEN is_dir THEN string_split(rel_path, '/')
                           ELSE string_split(rel_path, '/')[1:depth - 1] END) AS seg
  FROM lf),
keys AS (
  SELECT root, list_sort(list(DISTINCT split_part(seg, '=', 1))) AS keys
  FROM dir_segments WHERE contains(seg, '=') GROUP BY root),
per_root AS (
  SELECT root,
         CAST(sum(CASE WHEN depth = 1 AND is_dir THEN 1 ELSE 0 END) AS BIGINT) AS n_partitions,
         CAST(sum(CASE WHEN depth = 1 AND is_dir AND contains(name, '=') THEN 1 ELSE 0 END) AS BIGINT) AS n_hive,
         CAST(max(depth) AS INTEGER) AS max_depth,
         CAST(sum(CASE WHEN depth = 1 AND NOT is_dir AND name <> '_SUCCESS' AND NOT ends_with(name, '.tar')
                  THEN 1 ELSE 0 END) AS BIGINT) AS loose_files,
         bool_or(depth = 1 AND NOT is_dir AND name = '_SUCCESS') AS has_success,
         bool_or(depth = 1 AND name = '_temporary') AS has_temporary
  FROM lf GROUP BY root)
SELECT p.root, p.n_partitions, p.n_hive, coalesce(k.keys, []) AS keys, p.max_depth, p.loose_files,
       p.has_success, p.has_temporary,
       p.n_hive >= 1 AND p.has_success AND NOT p.has_temporary AS publishable
FROM per_root p LEFT JOIN keys k ON p.root = k.root
"""

ARCHIVE_PLAN_SQL = "WITH " + MEMBERS_ALL_CTE + "," + BLOBS_CTE + r""",
sized AS (
  SELECT m.root, m.partition, m.member, b.size
  FROM members_all m LEFT JOIN blobs b ON m.path = b.path),
per_part AS (
  SELECT root, partition, count(*) AS n_members,
         sum(CASE WHEN size IS NULL THEN 1 ELSE 0 END) AS n_missing,
         sum(size) AS payload_bytes,
         sum(CASE WHEN size IS NULL THEN 0 ELSE
               512 + CAST(ceil(size / 512.0) AS BIGINT) * 512
               + CASE WHEN strlen(member) > 100 THEN 512 + CAST(ceil((strlen(member) + 1) / 512.0) AS BIGINT) * 512
                      ELSE 0 END END) AS entry_bytes
  FROM sized GROUP BY 1, 2)
SELECT lp.root, lp.partition,
       CAST(coalesce(p.n_members, 0) AS BIGINT) AS n_members,
       CAST(coalesce(p.n_missing, 0) AS BIGINT) AS n_missing,
       CAST(coalesce(p.payload_bytes, 0) AS BIGINT) AS payload_bytes,
       CAST(1024 + coalesce(p.entry_bytes, 0) AS BIGINT) AS min_tar_bytes
FROM lp LEFT JOIN per_part p ON lp.root = p.root AND lp.partition = p.partition
"""

BLOB_LISTING_MISMATCH_SQL = "WITH " + LIST_FILES_CTE + "," + BLOBS_CTE + r""",
listed AS (SELECT root, path, length FROM lf WHERE NOT is_dir AND NOT ends_with(name, '.tar'))
SELECT coalesce(l.root, b.root) AS root, coalesce(l.path, b.path) AS path,
       CASE WHEN b.path IS NULL THEN 'missing' WHEN l.path IS NULL THEN 'unlisted' ELSE 'length_changed' END AS state,
       l.length AS listed_length, b.size AS blob_length
FROM listed l FULL OUTER JOIN blobs b ON l.path = b.path
WHERE b.path IS NULL OR l.path IS NULL OR l.length <> b.size
"""

# Greedy chunking stated as a recursive walk over each partition's members in
# name order.
SPLIT_OVERSIZED_PARTITIONS_SQL = "WITH RECURSIVE " + MEMBERS_ALL_CTE + "," + BLOBS_CTE + r""",
ordered AS (
  SELECT m.root, m.partition, m.member, b.size,
         row_number() OVER (PARTITION BY m.root, m.partition ORDER BY m.member) AS rn
  FROM members_all m JOIN blobs b ON m.path = b.path),
walk(root, partition, rn, member, size, chunk, total) AS (
  SELECT root, partition, rn, member, size, 0, size FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.root, o.partition, o.rn, o.member, o.size,
         CASE WHEN w.total + o.size > 5000000000 THEN w.chunk + 1 ELSE w.chunk END,
         CASE WHEN w.total + o.size > 5000000000 THEN o.size ELSE w.total + o.size END
  FROM walk w JOIN ordered o ON o.root = w.root AND o.partition = w.partition AND o.rn = w.rn + 1)
SELECT root, partition, member, size, CAST(chunk AS INTEGER) AS chunk, size > 5000000000 AS oversized FROM walk
"""

PARTITIONS_TO_REARCHIVE_SQL = "WITH " + MEMBERS_ALL_CTE + r""",
arch AS (
  SELECT regexp_replace(regexp_replace(root, '/$', ''), '^file:///', 'file:/') AS root, partition,
         max(created) AS last_archived
  FROM archive_log GROUP BY 1, 2),
newest AS (SELECT root, partition, max(modified) AS newest_member FROM members_all GROUP BY 1, 2)
SELECT lp.root, lp.partition, a.last_archived, n.newest_member,
       n.newest_member IS NOT NULL AND (a.last_archived IS NULL OR a.last_archived < n.newest_member) AS needs_archive
FROM lp LEFT JOIN arch a ON lp.root = a.root AND lp.partition = a.partition
        LEFT JOIN newest n ON lp.root = n.root AND lp.partition = n.partition
"""
