"""File listings as tables.

A raw listing has one row per file or directory below a dataset root, with
the columns ``root, path, is_dir, length, modified`` (as a file-system client
returns them; see ``sources.filesystem.scan_tree``). Every file job starts
from the normalised listing that ``list_files`` builds: canonical roots,
repeats removed, checksum files hidden, and path columns derived.

All operators here are declarative DataFrame plans: filters and projections
push into the scan, aggregations combine map-side, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lake_export.functions import paths as P

FILE_COLUMNS = ["root", "path", "rel_path", "name", "top_entry", "depth", "is_dir", "length", "modified"]


def list_files(entries: DataFrame) -> DataFrame:
    """Normalise a raw listing into the file table.

    Roots are made canonical; each path counts once (copies of a path are
    identical rows); names starting with '.' and ending with '.crc' are
    hidden as the file-system client hides them. Paths stay exact strings.
    """
    e = (entries
         .select(P.canonical_root(F.col("root")).alias("root"), "path", "is_dir", "length", "modified")
         .where(P.is_below(F.col("path"), F.col("root")))
         .dropDuplicates(["root", "path"]))
    e = e.withColumn("rel_path", P.rel_path(F.col("path"), F.col("root")))
    e = e.withColumn("name", P.last_segment(F.col("path")))
    e = e.where(~P.is_checksum_name(F.col("name")))
    return e.select(
        "root", "path", "rel_path", "name",
        P.first_segment(F.col("rel_path")).alias("top_entry"),
        P.segment_count(F.col("rel_path")).alias("depth"),
        "is_dir", "length", "modified",
    )


def list_partitions(files: DataFrame) -> DataFrame:
    """One row per top-level directory of each root with the files and bytes below it.

    Any directory counts, Hive-style or not; ``is_hive`` says whether its name
    contains '='. Counts come from a map-side-combined aggregation of the
    files, joined back to the directory rows (a left join keeps empty ones).
    """
    dirs = (files.where((F.col("depth") == 1) & F.col("is_dir"))
            .select("root", F.col("rel_path").alias("partition"), "path", "modified"))
    below = (files.where((F.col("depth") > 1) & ~F.col("is_dir"))
             .groupBy("root", F.col("top_entry").alias("partition"))
             .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes")))
    return (dirs.join(below, ["root", "partition"], "left")
            .select("root", "partition", "path", "modified",
                    F.col("partition").contains("=").alias("is_hive"),
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                    F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes")))


def latest_partition(partitions: DataFrame) -> DataFrame:
    """Per root, the top-level directory whose own time is newest.

    Ties go to the smallest name in byte order; ``n_ties`` counts the
    directories sharing the newest time. Both steps are aggregations, so a
    root with many directories never has to be sorted in one task.
    """
    best = (partitions.groupBy("root")
            .agg(F.min(F.struct((-F.unix_micros("modified")).alias("neg"), "partition", "path", "modified"))
                 .alias("best")))
    best = best.select("root", F.col("best.partition").alias("partition"), F.col("best.path").alias("path"),
                       F.col("best.modified").alias("modified"))
    ties = (partitions.select("root", F.col("modified").alias("m"))
            .join(best.select("root", F.col("modified").alias("m")), ["root", "m"], "left_semi")
            .groupBy("root").agg(F.count(F.lit(1)).cast("int").alias("n_ties")))
    return best.join(ties, "root").select("root", "partition", "path", "modified", "n_ties")


def archive_members(files: DataFrame, partitions: DataFrame, which: str = "latest") -> DataFrame:
    """Files that go into each partition's archive.

    Every file at any depth below a chosen partition whose name does not end
    in '.tar' (case-sensitive, file name only). ``which='latest'`` chooses the
    newest partition of each root, ``'all'`` every top-level directory.
    """
    if which == "latest":
        chosen = latest_partition(partitions).select("root", "partition")
    elif which == "all":
        chosen = partitions.select("root", "partition")
    else:
        raise ValueError("which must be 'latest' or 'all'")
    cand = files.where((F.col("depth") > 1) & ~F.col("is_dir") & ~F.col("name").endswith(".tar"))
    cand = cand.select("root", F.col("top_entry").alias("partition"), "rel_path", "path", "length")
    members = cand.join(chosen, ["root", "partition"], "left_semi")
    return members.select(
        "root", "partition",
        F.substring(F.col("rel_path"), F.length("partition") + 2, 2**31 - 1).alias("member"),
        "path", "length")


def _ancestors(files: DataFrame, include_root: bool) -> DataFrame:
    """Each entry paired with each of its proper ancestors (relative paths).

    An entry of depth d has d - 1 ancestor directories, plus the root ('')
    when ``include_root``; the explode grows rows by the tree depth only.
    """
    start = 0 if include_root else 1
    segs = F.split(F.col("rel_path"), "/")
    ks = F.sequence(F.lit(start), F.col("depth") - 1)
    return (files.where(F.col("depth") - 1 >= start)
            .withColumn("k", F.explode(ks))
            .withColumn("ancestor", F.when(F.col("k") == 0, F.lit(""))
                        .otherwise(F.array_join(F.slice(segs, F.lit(1), F.col("k")), "/"))))


def directory_usage(files: DataFrame) -> DataFrame:
    """Files, subdirectories, bytes and newest time below every directory and root.

    Each entry is credited to all of its ancestors (rel_path '' is the root),
    then one map-side-combined aggregation sums them. Listed directories
    without anything below keep zero counts and their own time.
    """
    anc = _ancestors(files, include_root=True)
    agg = (anc.groupBy("root", F.col("ancestor").alias("rel_path"))
           .agg(F.sum(F.when(~F.col("is_dir"), 1).otherwise(0)).cast("long").alias("n_files"),
                F.sum(F.when(F.col("is_dir"), 1).otherwise(0)).cast("long").alias("n_dirs"),
                F.sum(F.when(~F.col("is_dir"), F.col("length")).otherwise(0)).cast("long").alias("n_bytes"),
                F.max("modified").alias("below_newest")))
    targets = (files.where(F.col("is_dir")).select("root", "rel_path", F.col("modified").alias("own"))
               .unionByName(files.select("root").distinct()
                            .select("root", F.lit("").alias("rel_path"),
                                    F.lit(None).cast("timestamp").alias("own"))))
    out = targets.join(agg, ["root", "rel_path"], "left")
    return out.select(
        "root", "rel_path",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_dirs", F.lit(0)).cast("long").alias("n_dirs"),
        F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
        F.greatest("own", "below_newest").alias("newest"))


def directory_tree_levels(files: DataFrame) -> DataFrame:
    """Level of every entry when the tree is walked from the root by parent links.

    A walk reaches an entry exactly when every ancestor directory between it
    and the root is listed as a directory, and then reaches it at its depth.
    So instead of one join per level, each entry's ancestors are joined once
    against the listed directories and counted.
    """
    dirs = files.where(F.col("is_dir")).select("root", F.col("rel_path").alias("ancestor"))
    anc = _ancestors(files, include_root=False).select("root", "rel_path", "ancestor")
    found = (anc.join(dirs, ["root", "ancestor"], "left_semi")
             .groupBy("root", "rel_path").agg(F.count(F.lit(1)).alias("n_found")))
    out = files.select("root", "rel_path", "is_dir", "depth").join(found, ["root", "rel_path"], "left")
    reachable = F.coalesce("n_found", F.lit(0)) == F.col("depth") - 1
    return out.select("root", "rel_path", "is_dir",
                      F.when(reachable, F.col("depth")).cast("int").alias("level"),
                      reachable.alias("reachable"))


def discover_partition_values(files: DataFrame) -> DataFrame:
    """Partition columns of every data file, decoded from its k=v directory names.

    When a key repeats along the path the deepest directory wins. Values stay
    text; the default directory reads as null.
    """
    f = files.where(~F.col("is_dir"))
    segs = F.split(F.col("rel_path"), "/")
    dir_segs = F.slice(segs, F.lit(1), F.size(segs) - 1)
    kv = F.filter(dir_segs, lambda s: F.instr(s, "=") > 0)
    pairs = F.transform(kv, lambda s: F.struct(
        F.substring_index(s, "=", 1).alias("key"),
        P.decode_partition_value(F.substring(s, F.instr(s, "=") + 1, 2**31 - 1)).alias("value")))
    f = f.withColumn("pairs", pairs)
    keys = F.transform(F.col("pairs"), lambda p: p["key"])
    deepest = F.filter(F.col("pairs"), lambda p, i: ~F.array_contains(
        F.slice(keys, i + 2, F.size(keys) - i - 1), p["key"]))
    return f.select("root", "rel_path",
                    F.map_from_entries(deepest).alias("spec"),
                    F.size("pairs").cast("int").alias("n_levels"))


def stale_archives(files: DataFrame, retention_days: int = 7, as_of=None) -> DataFrame:
    """Tar files in staging older than ``retention_days`` at ``as_of``.

    ``as_of`` defaults to the newest time in the listing (one scalar
    aggregate). A tar at the root is 'sibling', deeper ones 'inside'.
    """
    from lake_export.functions.times import floor_days_between
    if as_of is None:
        as_of = files.agg(F.max("modified")).first()[0]
    tars = files.where(~F.col("is_dir") & F.col("name").endswith(".tar"))
    age = floor_days_between(F.col("modified"), F.lit(as_of).cast("timestamp"))
    return tars.select(
        "root", "rel_path",
        F.when(F.col("depth") == 1, "sibling").otherwise("inside").alias("placement"),
        "length", "modified", age.alias("age_days"),
        (age >= retention_days).alias("expired"))


def temporary_leftovers(files: DataFrame) -> DataFrame:
    """Size and age of the '_temporary' tree under each root that has one."""
    t = files.where(F.col("top_entry") == "_temporary")
    below = F.col("depth") > 1
    return (t.groupBy("root")
            .agg(F.sum(F.when(below & ~F.col("is_dir"), 1).otherwise(0)).cast("long").alias("n_files"),
                 F.sum(F.when(below & ~F.col("is_dir"), F.col("length")).otherwise(0)).cast("long").alias("n_bytes"),
                 F.sum(F.when(below & F.col("is_dir") & F.col("name").startswith("attempt_"), 1).otherwise(0))
                 .cast("long").alias("n_attempt_dirs"),
                 F.max("modified").alias("newest")))


def empty_partitions(files: DataFrame, partitions: DataFrame) -> DataFrame:
    """Partitions with no archive member, with their subdirectories and tars counted."""
    members = archive_members(files, partitions, which="all").select("root", "partition").distinct()
    below = (files.where(F.col("depth") > 1)
             .groupBy("root", F.col("top_entry").alias("partition"))
             .agg(F.sum(F.when(F.col("is_dir"), 1).otherwise(0)).cast("long").alias("n_subdirs"),
                  F.sum(F.when(~F.col("is_dir") & F.col("name").endswith(".tar"), 1).otherwise(0))
                  .cast("long").alias("n_tars")))
    empty = partitions.join(members, ["root", "partition"], "left_anti")
    return (empty.join(below, ["root", "partition"], "left")
            .select("root", "partition", "modified",
                    F.coalesce("n_subdirs", F.lit(0)).cast("long").alias("n_subdirs"),
                    F.coalesce("n_tars", F.lit(0)).cast("long").alias("n_tars")))


def staging_layout_report(files: DataFrame) -> DataFrame:
    """Per root: partitions, Hive keys in use, loose files, success marker, leftovers."""
    segs = F.split(F.col("rel_path"), "/")
    dir_segs = F.when(F.col("is_dir"), segs).otherwise(F.slice(segs, F.lit(1), F.size(segs) - 1))
    keys = F.transform(F.filter(dir_segs, lambda s: F.instr(s, "=") > 0),
                       lambda s: F.substring_index(s, "=", 1))
    top = F.col("depth") == 1
    agg = (files.withColumn("keys", keys)
           .groupBy("root")
           .agg(F.sum(F.when(top & F.col("is_dir"), 1).otherwise(0)).cast("long").alias("n_partitions"),
                F.sum(F.when(top & F.col("is_dir") & F.col("name").contains("="), 1).otherwise(0))
                .cast("long").alias("n_hive"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("keys")))).alias("keys"),
                F.max("depth").cast("int").alias("max_depth"),
                F.sum(F.when(top & ~F.col("is_dir") & (F.col("name") != "_SUCCESS")
                             & ~F.col("name").endswith(".tar"), 1).otherwise(0)).cast("long").alias("loose_files"),
                F.max(top & ~F.col("is_dir") & (F.col("name") == "_SUCCESS")).alias("has_success"),
                F.max(top & (F.col("name") == "_temporary")).alias("has_temporary")))
    return agg.withColumn(
        "publishable",
        (F.col("n_hive") >= 1) & F.col("has_success") & ~F.col("has_temporary"))


def partition_newest_member(files: DataFrame, partitions: DataFrame) -> DataFrame:
    """Greatest modification time among each partition's members (which='all')."""
    members = files.where((F.col("depth") > 1) & ~F.col("is_dir") & ~F.col("name").endswith(".tar"))
    return (members.groupBy("root", F.col("top_entry").alias("partition"))
            .agg(F.max("modified").alias("newest_member"))
            .join(partitions.select("root", "partition"), ["root", "partition"], "left_semi"))


def sample_members(members: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each member independently with probability ``fraction``.

    The decision is a hash of the member's path and the seed, so the sample
    does not depend on partitioning, task order or retries.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.col("path"), F.lit(int(seed)))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return members.where(u < F.lit(fraction))
