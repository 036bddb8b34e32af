"""Packing partitions into tar archives, and reading archives back.

Writing is a Spark job: the member rows (paths only; bytes that come from a
table of file contents are written to files first) are hash-partitioned by archive
and sorted by member name within each task; a task then streams each archive's members
into one uncompressed GNU tar. Memory stays bounded by a copy buffer however
large a partition is, and file bytes never reach the driver.

Tars are deterministic: members in name order, mode 0644, owner 0, and the
run stamp as their time, so a retried task writes the same bytes. Each task
writes to ``_attempt-<run>-<id>.tar`` beside the target and renames it at the
end, so a failed or retried task never leaves a partial archive under the
final name; what killed tasks of the run left is deleted once all are done. An archive with very
many members is packed in pieces by many tasks, and one task puts the pieces together. A partition with a member that cannot be read gets no archive
and an error row instead.

Side effects run exactly once: the writer's result rows are written to a
results folder and read back from there.
"""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lake_export.functions import paths as P

COPY_CHUNK = 1 << 20
#: Rows of an archived table that are in memory at a time.
READ_ROWS = 8192
#: Archives with more members than this are packed and read by several tasks.
ALONE = 10_000

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("partition", T.StringType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("n_members", T.LongType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("archive_bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("error_path", T.StringType()),
    # Where pieces of an archive start that can be read by themselves; null for one piece.
    T.StructField("starts", T.ArrayType(T.LongType())),
])

#: A piece of an archive: its file, the first member in it, and its bytes without the end of the tar.
PIECE_SCHEMA = T.StructType([
    *ARCHIVE_SCHEMA.fields,
    T.StructField("piece", T.StringType()),
    T.StructField("first", T.StringType()),
    T.StructField("body", T.LongType()),
])

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("sha256", T.StringType()),
])


def make_stamp(now: dt.datetime | None = None) -> str:
    """Run stamp ``yyyyMMddHHmmss`` in UTC, fixed once per run."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc)
    return now.strftime("%Y%m%d%H%M%S")


def stamp_epoch(stamp: str) -> int:
    return calendar.timegm(dt.datetime.strptime(stamp, "%Y%m%d%H%M%S").timetuple())


def archive_targets(partitions: DataFrame, stamp: str, placement: str = "inside",
                    one_per_root: bool = False, base: str | None = None) -> DataFrame:
    """Where each chosen partition's archive goes.

    ``inside``: ``<root>/<partition>/<stamp>.tar``. ``sibling``:
    ``<root>/<stamp>.tar`` when one partition per root is archived, else
    ``<root>/<stamp>-<partition>.tar``. ``archive`` is that path relative to
    the root. With ``base``, archives are written under
    ``<base>/<hash of root>/`` instead of inside the root (for listings of
    trees this job cannot write to); ``archive`` is unchanged.
    """
    if placement == "inside":
        rel = F.concat(F.col("partition"), F.lit(f"/{stamp}.tar"))
    elif placement == "sibling":
        rel = (F.lit(f"{stamp}.tar") if one_per_root
               else F.concat(F.lit(f"{stamp}-"), F.col("partition"), F.lit(".tar")))
    else:
        raise ValueError("placement must be 'inside' or 'sibling'")
    where = F.col("root") if base is None else F.concat(
        F.lit(base.rstrip("/") + "/"), F.substring(F.sha2(F.col("root"), 256), 1, 16))
    return partitions.select("root", "partition", rel.alias("archive"),
                             F.concat(where, F.lit("/"), rel).alias("archive_path"))


class _CountingHash:
    """File-like sink that forwards writes and tracks size and SHA-256."""

    def __init__(self, raw):
        self.raw = raw
        self.size = 0
        self.digest = hashlib.sha256()

    def write(self, b):
        self.raw.write(b)
        self.size += len(b)
        self.digest.update(b)
        return len(b)

    def tell(self):
        return self.size

    def flush(self):
        pass


def _archive_arrow_schema():
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(ARCHIVE_SCHEMA)


def _tar_writer(stamp_time: int, run_id: str, pieces: str | None = None):
    """Task body: stream sorted member rows into one tar per archive_path.

    With a folder for ``pieces``, the tar goes there under a name of its own.
    """
    import tarfile

    import pyarrow as pa
    from pyarrow import fs as pafs
    from pyspark import TaskContext

    from lake_export.sources.filesystem import resolve

    schema = _archive_arrow_schema()
    if pieces:
        schema = schema.append(pa.field("piece", pa.string())).append(pa.field("first", pa.string())).append(pa.field("body", pa.int64()))

    def run(batches):
        ctx = TaskContext.get()
        attempt = ctx.taskAttemptId() if ctx else 0
        out_rows = []
        state = {}

        def start(root, partition, archive_path):
            piece = f"{pieces}/{uuid.uuid4().hex}.tar" if pieces else None
            filesystem, path, _ = resolve(piece or archive_path)
            parent = posixpath.dirname(path)
            filesystem.create_dir(parent, recursive=True)
            tmp = posixpath.join(parent, f"_attempt-{run_id}-{attempt}.tar")
            raw = filesystem.open_output_stream(tmp)
            sink = _CountingHash(raw)
            tar = tarfile.open(fileobj=sink, mode="w", format=tarfile.GNU_FORMAT, encoding="utf-8")
            state.update(root=root, partition=partition, archive_path=archive_path, fs=filesystem, final=path,
                         tmp=tmp, raw=raw, sink=sink, tar=tar, n=0, payload=0, last=None, error=None, error_path=None,
                         piece=piece, first=None)

        def add(member, src_path, source):
            if state["error"] is not None or state["last"] == member:
                return
            state["last"] = member
            state["first"] = state["first"] or member
            info = tarfile.TarInfo(member)
            info.mode = 0o644
            info.mtime = stamp_time
            info.uid = info.gid = 0
            info.uname = info.gname = ""
            try:
                src_fs, sp, _ = resolve(source)
                finfo = src_fs.get_file_info(sp)
                if finfo.type != pafs.FileType.File:
                    raise FileNotFoundError("member file is missing")
                info.size = int(finfo.size)
                with src_fs.open_input_stream(sp) as src:
                    state["tar"].addfile(info, src)
                state["tar"].members.clear()
            except (OSError, tarfile.TarError) as exc:
                state["error"] = f"{type(exc).__name__}: {exc}"
                state["error_path"] = src_path
                return
            state["n"] += 1
            state["payload"] += info.size

        def finish():
            if not state:
                return
            s = dict(state)
            state.clear()
            ok, body = s["error"] is None, s["tar"].offset
            try:
                s["tar"].close()
            except (OSError, tarfile.TarError) as exc:
                ok, s["error"] = False, f"{type(exc).__name__}: {exc}"
            s["raw"].close()
            if ok:
                s["fs"].move(s["tmp"], s["final"])
            else:
                s["fs"].delete_file(s["tmp"])
            out_rows.append((s["root"], s["partition"], s["archive_path"],
                             s["n"] if ok else None, s["payload"] if ok else None,
                             s["sink"].size if ok else None, s["sink"].digest.hexdigest() if ok else None,
                             ok, s["error"], s["error_path"], None, *((s["piece"], s["first"], body) if pieces else ())))

        def flush_rows():
            if not out_rows:
                return None
            cols = list(zip(*out_rows))
            out_rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cols, schema)], schema=schema)

        for batch in batches:
            d = batch.to_pydict()
            for root, part, ap, member, src, source in zip(
                    d["root"], d["partition"], d["archive_path"], d["member"], d["path"], d["source"]):
                if not state or state["archive_path"] != ap:
                    finish()
                    start(root, part, ap)
                if member is not None:
                    add(member, src, source)
            out = flush_rows()
            if out is not None:
                yield out
        finish()
        out = flush_rows()
        if out is not None:
            yield out

    return run


def _join_pieces(run_id: str):
    """Task body: put the pieces of each archive together, in order."""

    def run(batches):
        import tarfile

        import pyarrow as pa
        from pyspark import TaskContext

        from lake_export.sources.filesystem import resolve

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                pieces = row.pop("pieces")
                failed = next((p for p in pieces if not p["ok"]), None)
                if failed:
                    done.append(row | {"ok": False, "error": failed["error"], "error_path": failed["error_path"]})
                else:
                    filesystem, path, _ = resolve(row["archive_path"])
                    parent, starts = posixpath.dirname(path), []
                    filesystem.create_dir(parent, recursive=True)
                    tmp = posixpath.join(parent, f"_attempt-{run_id}-{TaskContext.get().taskAttemptId()}.tar")
                    with filesystem.open_output_stream(tmp) as raw:
                        sink = _CountingHash(raw)
                        for p in pieces:
                            starts.append(sink.size)
                            source, inner, _ = resolve(p["piece"])
                            with source.open_input_stream(inner) as piece:
                                tarfile.copyfileobj(piece, sink, p["body"], bufsize=COPY_CHUNK)
                        # A tar ends with two empty blocks and fills its last record.
                        size = sink.size + 2 * tarfile.BLOCKSIZE
                        sink.write(bytes(size + -size % tarfile.RECORDSIZE - sink.size))
                    filesystem.move(tmp, path)
                    done.append(row | {"ok": True, "n_members": sum(p["n_members"] for p in pieces), "payload_bytes": sum(p["payload_bytes"] for p in pieces),
                                       "archive_bytes": sink.size, "sha256": sink.digest.hexdigest(), "starts": starts})
            yield pa.RecordBatch.from_pylist(done, _archive_arrow_schema())
    return run


def _delete_pieces(batches):
    """Task body: delete the files of pieces; returns their paths."""
    from lake_export.sources.filesystem import resolve
    for batch in batches:
        for piece in batch.column("piece").to_pylist():
            filesystem, path, _ = resolve(piece)
            try:
                filesystem.delete_file(path)
            except FileNotFoundError:
                pass  # This task ran before.
        yield batch


def _delete_attempts(run_id: str):
    """Task body: delete the run's unfinished archives in each directory."""

    def run(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        from lake_export.sources.filesystem import resolve

        for batch in batches:
            deleted = []
            for folder in batch.column("folder").to_pylist():
                filesystem, path, _ = resolve(folder)
                for info in filesystem.get_file_info(pafs.FileSelector(path, allow_not_found=True)):
                    if info.base_name.startswith(f"_attempt-{run_id}-"):
                        filesystem.delete_file(info.path)
                        deleted.append(info.path)
            yield pa.RecordBatch.from_arrays([pa.array(deleted, pa.string())], names=["path"])

    return run


def delete_attempts(archives: DataFrame, run_id: str) -> int:
    """Delete what killed tasks of a run left beside its archives; returns the number of files."""
    from lake_export.session import spread
    folders = archives.select(F.regexp_extract("archive_path", "^(.*)/[^/]*$", 1).alias("folder")).distinct()
    return spread(folders).mapInArrow(_delete_attempts(run_id), "path string").count()


def write_archives(spark: SparkSession, targets: DataFrame, members: DataFrame, stamp: str,
                   results_path: str, content: DataFrame | None = None) -> DataFrame:
    """Write one tar per target and return the ``archives`` table.

    ``targets``: root, partition, archive_path (one row per archive; a
    target without members gets an empty tar). ``members``: root,
    partition, member, path. ``content``: optional (path, content) table of
    file bytes; each task writes its part of it to files below
    ``<results_path>_content``, so only paths are shuffled. Without it, bytes are
    read from ``path``. A member that is listed repeatedly is stored once. The members are kept
    in ``<results_path>_members``.
    """
    from lake_export.session import ensure_shipped, shuffle_tasks, spread
    from lake_export.sources.filesystem import canonical, write_files
    ensure_shipped(spark)
    run_id = uuid.uuid4().hex[:12]
    source = F.col("path")
    if content is not None:
        stored = f"{canonical(results_path)}_content"
        write_files(spark, content.select(F.sha2("path", 256).alias("rel_path"), "content"), f"{stored}/files", f"{stored}/written")
        source = F.concat(F.lit(f"{stored}/files/"), F.sha2("path", 256))
    m = members.select("root", "partition", "member", "path", source.alias("source"))
    rows = targets.select("root", "partition", "archive_path").join(m, ["root", "partition"], "left")
    rows.write.mode("errorifexists").parquet(f"{results_path}_members")
    rows = spark.read.parquet(f"{results_path}_members")
    large = rows.groupBy("archive_path").count().where(F.col("count") > ALONE).select("archive_path")
    ordered = spread(rows.join(large, "archive_path", "left_anti"), "archive_path").sortWithinPartitions("archive_path", "member")
    written = ordered.select(*rows.columns).mapInArrow(_tar_writer(stamp_epoch(stamp), run_id), ARCHIVE_SCHEMA)
    pieces = None
    if not large.isEmpty():
        folder = f"{canonical(results_path)}_pieces"
        dealt = rows.join(large, "archive_path", "left_semi").select(*rows.columns).repartitionByRange(
            shuffle_tasks(spark), "archive_path", "member").sortWithinPartitions("archive_path", "member")
        dealt.mapInArrow(_tar_writer(stamp_epoch(stamp), run_id, f"{folder}/files"), PIECE_SCHEMA).write.parquet(f"{folder}/written")
        pieces = spark.read.parquet(f"{folder}/written")
        # An archive has at most one piece for each task.
        whole = pieces.groupBy("root", "partition", "archive_path").agg(F.sort_array(F.collect_list(F.struct(
            "first", "piece", "body", "n_members", "payload_bytes", "ok", "error", "error_path"))).alias("pieces"))
        written = written.unionByName(spread(whole, "archive_path").mapInArrow(_join_pieces(run_id), ARCHIVE_SCHEMA))
    written.write.mode("errorifexists").parquet(results_path)
    archives = spark.read.parquet(results_path)
    delete_attempts(archives, run_id)
    if pieces is not None:
        spread(pieces.where("ok").select("piece")).mapInArrow(_delete_pieces, "piece string").count()
    return archives


def _tar_member_reader(batches):
    """Task body: one row per regular member of each part of a tar, with size and SHA-256."""
    import tarfile

    import pyarrow as pa

    from lake_export.sources.filesystem import resolve

    def batch_of(rows):
        cols = list(zip(*rows)) if rows else [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()),
             pa.array(cols[2], pa.int64()), pa.array(cols[3], pa.string())],
            names=["archive_path", "member", "length", "sha256"])

    for batch in batches:
        rows = []
        for ap, start, end in zip(*(batch.column(c).to_pylist() for c in ("archive_path", "start", "end"))):
            filesystem, path, _ = resolve(ap)
            with filesystem.open_input_file(path) as raw:
                raw.seek(start)
                with tarfile.open(fileobj=raw, mode="r:", encoding="utf-8") as tar:
                    while (m := tar.next()) and (end is None or m.offset < end):
                        tar.members.clear()
                        if not m.isfile():
                            continue
                        h = hashlib.sha256()
                        f = tar.extractfile(m)
                        n = 0
                        while True:
                            chunk = f.read(COPY_CHUNK)
                            if not chunk:
                                break
                            n += len(chunk)
                            h.update(chunk)
                        rows.append((ap, m.name, n, h.hexdigest()))
                        if len(rows) == READ_ROWS:
                            yield batch_of(rows)
                            rows = []
        yield batch_of(rows)


def read_archive_members(archives: DataFrame) -> DataFrame:
    """Members of each archive read back from the tar files: name, stored size, SHA-256."""
    from lake_export.session import spread
    starts = F.col("starts") if "starts" in archives.columns else F.lit(None)
    starts = F.coalesce(starts.cast("array<long>"), F.array(F.lit(0).cast("long"))).alias("start")
    found = archives.where(F.col("ok")).select("archive_path", starts).dropDuplicates(["archive_path"])
    ends = F.slice("start", F.lit(2), F.size("start")).alias("end")
    parts = found.select("archive_path", ends, "start").select("archive_path", F.inline(F.arrays_zip("start", "end")))
    return spread(parts).mapInArrow(_tar_member_reader, MEMBER_SCHEMA)


def _unpack(root: str):
    """Task body: write each member of each tar to ``<root>/<partition>/<member>``."""

    def run(batches):
        import shutil
        import tarfile

        import pyarrow as pa

        from lake_export.sources.filesystem import resolve

        target_fs, target, _ = resolve(root)
        for batch in batches:
            counts = []
            for ap, part in zip(batch.column("archive_path").to_pylist(), batch.column("partition").to_pylist()):
                filesystem, path, _ = resolve(ap)
                n = 0
                with filesystem.open_input_stream(path) as raw, tarfile.open(fileobj=raw, mode="r|", encoding="utf-8") as tar:
                    for member in tar:
                        if not member.isfile():
                            continue
                        out = posixpath.normpath(posixpath.join(target, part, member.name))
                        if not out.startswith(posixpath.join(target, part) + "/"):
                            raise ValueError(f"member {member.name!r} lies outside its partition")
                        target_fs.create_dir(posixpath.dirname(out), recursive=True)
                        with target_fs.open_output_stream(out) as file:
                            shutil.copyfileobj(tar.extractfile(member), file, COPY_CHUNK)
                        n += 1
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("partition"), pa.array(counts, pa.int64())], names=["partition", "n_files"])
    return run


def unpack_archives(spark: SparkSession, archives: DataFrame, root: str, results_path: str) -> DataFrame:
    """Lay the members of each tar out again as ``<root>/<partition>/<member>``; returns the files per partition.

    A damaged tar, or a member that would lie outside its partition, fails the job.
    """
    from lake_export.session import ensure_shipped, spread
    ensure_shipped(spark)
    rows = spread(archives.select("archive_path", "partition"))
    rows.mapInArrow(_unpack(root), "partition string, n_files long").write.mode("errorifexists").parquet(results_path)
    return spark.read.parquet(results_path)


def _parquet_in_tar_reader(arrow_schema_bytes: bytes, columns: list[str], below: str):
    """Task body: rows of every Parquet member of each tar, with the archive path."""

    def run(batches):
        import tarfile

        import pyarrow as pa
        import pyarrow.parquet as pq

        from lake_export.sources.filesystem import resolve

        target = pa.ipc.read_schema(pa.py_buffer(arrow_schema_bytes))
        data_fields = [f for f in target if f.name not in ("archive_path", "partition")]
        for batch in batches:
            for ap, part in zip(batch.column("archive_path").to_pylist(), batch.column("partition").to_pylist()):
                filesystem, path, _ = resolve(ap)
                with filesystem.open_input_file(path) as raw:
                    with tarfile.open(fileobj=raw, mode="r:", encoding="utf-8") as tar:
                        for m in tar.getmembers():
                            if not m.isfile() or not m.name.endswith(".parquet") or not m.name.startswith(below):
                                continue
                            f = tar.extractfile(m)
                            # Without a buffer size, a whole column of a row group is read at once.
                            pf = pq.ParquetFile(f, buffer_size=COPY_CHUNK)
                            for rb in pf.iter_batches(READ_ROWS, columns=[c for c in columns if c in pf.schema_arrow.names]):
                                arrays = []
                                for fld in data_fields:
                                    if fld.name in rb.schema.names:
                                        arrays.append(rb.column(fld.name).cast(fld.type))
                                    else:
                                        arrays.append(pa.nulls(rb.num_rows, fld.type))
                                arrays.append(pa.array([ap] * rb.num_rows, pa.string()))
                                arrays.append(pa.array([part] * rb.num_rows, pa.string()))
                                yield pa.RecordBatch.from_arrays(arrays, schema=target)
    return run


def read_archived_parquet(archives: DataFrame, data_schema: T.StructType, below: str = "") -> DataFrame:
    """Table rows stored as Parquet inside archives, plus the ``archive_path``
    and ``partition`` (directory name) they came from. Members not named
    ``.parquet``, or outside the folder ``below``, are skipped; a damaged Parquet member raises."""
    from lake_export.session import spread
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    out_schema = T.StructType(list(data_schema.fields) + [T.StructField("archive_path", T.StringType()),
                                                          T.StructField("partition", T.StringType())])
    arrow_schema = to_arrow_schema(out_schema)
    ts_fixed = pa.schema([pa.field(f.name, pa.timestamp("us", tz="UTC")) if pa.types.is_timestamp(f.type)
                          and f.type.tz is not None else f for f in arrow_schema])
    schema_bytes = ts_fixed.serialize().to_pybytes()
    paths = archives.where(F.col("ok")).select("archive_path", "partition").dropDuplicates(["archive_path"])
    return spread(paths).mapInArrow(_parquet_in_tar_reader(schema_bytes, [f.name for f in data_schema.fields], below),
                            out_schema)


def partition_value(partition_dir: F.Column) -> F.Column:
    """Decoded value of a ``key=value`` partition directory name."""
    return P.decode_partition_value(F.substring(partition_dir, F.instr(partition_dir, "=") + 1, F.lit(2**31 - 1)))
