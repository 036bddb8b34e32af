"""Reading directory trees as listings, on executors.

Paths are resolved once from their scheme: ``file:`` (and bare absolute
paths) go to the local file system, anything else to the matching
``pyarrow.fs`` client (HDFS, S3, ...). After that the raw path strings are
kept as they are; escapes such as ``%2F`` in partition directory names are
never decoded.

``scan_tree`` lists every level in Spark tasks, so a tree with millions of
files is listed in parallel and never passes through the driver.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampType()),
])

#: A listing on its way: entries below ``open`` directories are still to be listed.
SCAN_SCHEMA = T.StructType([*LISTING_SCHEMA.fields, T.StructField("open", T.BooleanType())])
LISTED_TOGETHER = 8192

OBJECT_STORES = ("s3", "s3a")


def split_uri(uri: str) -> tuple[str, str]:
    """(prefix, path): ``file:/x`` → ('file:', '/x'); ``hdfs://h:1/x`` → ('hdfs://h:1', '/x').

    In an object store the bucket is part of the path: ``s3a://b/x`` → ('s3a://', 'b/x')."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return "file:", rest if rest.startswith("/") else "/" + rest
    if "://" in uri:
        scheme, rest = uri.split("://", 1)
        if scheme in OBJECT_STORES:
            return f"{scheme}://", rest
        slash = rest.find("/")
        if slash < 0:
            return f"{scheme}://{rest}", "/"
        return f"{scheme}://{rest[:slash]}", rest[slash:]
    return "file:", posixpath.abspath(uri)


def resolve(uri: str):
    """(file system, path inside it, prefix to qualify paths again)."""
    from pyarrow import fs as pafs
    prefix, path = split_uri(uri)
    if prefix == "file:":
        return pafs.LocalFileSystem(), path, prefix
    if prefix.removesuffix("://") in OBJECT_STORES:
        return pafs.S3FileSystem(), path, prefix
    filesystem, _ = pafs.FileSystem.from_uri(prefix + "/")
    return filesystem, path, prefix


def qualify(prefix: str, path: str) -> str:
    return prefix + path


def canonical(uri: str) -> str:
    """``file:/x`` spelling for local paths, no trailing '/'."""
    prefix, path = split_uri(uri)
    path = path.rstrip("/") or "/"
    return qualify(prefix, path)


def _entry(root, prefix, info):
    from pyarrow import fs as pafs
    is_dir = info.type == pafs.FileType.Directory
    return (root, qualify(prefix, info.path), is_dir, 0 if is_dir else int(info.size or 0),
            int(info.mtime_ns // 1000) if info.mtime_ns is not None else None)


def _list_open(all_levels: bool):
    """Task body: pass listed entries on; list what is below each open directory.

    One level's directories stay open for the next step, or with ``all_levels`` everything below
    is listed. Entries leave in batches, so memory holds one directory at a time.
    """

    def run(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        def batch_of(rows):
            cols = list(zip(*rows)) if rows else [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cols, schema)], schema=schema)

        schema = pa.schema(list(zip(SCAN_SCHEMA.names, [
            pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", tz="UTC"), pa.bool_()])))
        for batch in batches:
            is_open = batch.column(5)
            # An open root has no entry of its own.
            kept = batch.filter(pa.array([p is not None for p in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(kept.columns[:5], schema)), pa.array([False] * len(kept), pa.bool_())],
                                             schema=schema)
            found = []
            for root, path, listed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), is_open.to_pylist()):
                waiting = [path or root] if listed else []
                while waiting:
                    filesystem, inner, prefix = resolve(waiting.pop())
                    for info in filesystem.get_file_info(pafs.FileSelector(inner, allow_not_found=True)):
                        row = _entry(root, prefix, info)
                        if row[2] and all_levels:
                            waiting.append(row[1])
                        found.append((*row, row[2] and not all_levels))
                        if len(found) == LISTED_TOGETHER:
                            yield batch_of(found)
                            found = []
            yield batch_of(found)
    return run


def scan_tree(spark: SparkSession, roots: list[str], parallelism: int | None = None, top_only: bool = False) -> DataFrame:
    """Raw listing (root, path, is_dir, length, modified) of every entry below each root.

    A missing root gives no rows. The result has the same shape as a stored
    listing, so ``operators.listing.list_files`` normalises either. Directories are dealt
    over the tasks again after the first and second level, so a deep partition is listed by
    many tasks. ``top_only`` lists the first level alone.
    """
    from pyspark.sql import functions as F

    from lake_export.session import ensure_shipped
    ensure_shipped(spark)
    n = parallelism or spark.sparkContext.defaultParallelism * 2
    found = spark.createDataFrame([(canonical(r), None, True, 0, None, True) for r in roots], SCAN_SCHEMA)
    found = found.repartition(max(1, min(n, len(roots)))).mapInArrow(_list_open(False), SCAN_SCHEMA)
    if not top_only:
        for all_levels in (False, True):
            found = found.repartition(n, F.col("path")).mapInArrow(_list_open(all_levels), SCAN_SCHEMA)
    return found.drop("open")


def _write_files(batches):
    """Task body: write each row's bytes to its path."""
    import pyarrow as pa
    made = set()
    for batch in batches:
        sizes = []
        for uri, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            filesystem, path, _ = resolve(uri)
            parent = posixpath.dirname(path)
            if parent not in made:
                filesystem.create_dir(parent, recursive=True)
                made.add(parent)
            with filesystem.open_output_stream(path) as out:
                out.write(content.as_buffer())
            sizes.append(content.as_buffer().size)
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sizes, pa.int64())], names=["path", "length"])


def write_files(spark: SparkSession, files: DataFrame, root: str, results_path: str) -> DataFrame:
    """Write rows of (rel_path, content) as files below ``root``; returns (path, length) of each.

    A repeated task writes the same bytes to the same path.
    """
    from pyspark.sql import functions as F

    from lake_export.session import ensure_shipped
    ensure_shipped(spark)
    rows = files.select(F.concat(F.lit(canonical(root) + "/"), "rel_path").alias("path"), "content")
    rows.mapInArrow(_write_files, "path string, length long").write.mode("errorifexists").parquet(results_path)
    return spark.read.parquet(results_path)


def set_times(spark: SparkSession, root: str, times: DataFrame) -> None:
    """Set the modification time of directories below ``root`` from rows of (rel_path, seconds).

    Meant for top-level directories: the rows are read one partition at a time by the driver,
    whose Hadoop client is the one that can set times on any file system.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for row in times.toLocalIterator():
        path = hadoop.Path(canonical(root), row["rel_path"])
        path.getFileSystem(conf).setTimes(path, int(row["seconds"]) * 1000, -1)


def is_written(folder: str) -> bool:
    """Whether a table was written to ``folder`` to its end."""
    from pyarrow import fs as pafs
    files, path, _ = resolve(f"{folder}/_SUCCESS")
    return files.get_file_info(path).type != pafs.FileType.NotFound


def numbered_folders(folder: str) -> list[int]:
    """Numbers that the folders in ``folder`` are named for, as ``12`` or ``batch=12``."""
    from pyarrow import fs as pafs
    files, path, _ = resolve(folder)
    found = files.get_file_info(pafs.FileSelector(path, allow_not_found=True))
    return sorted(int(f.base_name.removeprefix("batch=")) for f in found if f.type == pafs.FileType.Directory)
