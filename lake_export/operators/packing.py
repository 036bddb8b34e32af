"""Packing a partitioned table into archives of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.operators import archive as A
from lake_export.operators.pipeline import list_tree
from lake_export.operators.planning import TAR_END, tar_entry_bytes
from lake_export.operators.tables import read_staged_table, write_partitioned
from lake_export.session import ensure_shipped, spread
from lake_export.sources.filesystem import canonical

# Tars end at a multiple of this.
TAR_RECORD = 10_240
# Member header, and a second header with the name if that is long.
ENTRY_SPARE = 2_560


def _cut(limit: int, root: str):
    """Task body: write each Parquet file again as files of at most ``limit`` bytes, or of one row."""

    def run(batches):
        import posixpath

        import pyarrow as pa
        import pyarrow.parquet as pq

        from lake_export.sources.filesystem import resolve

        target_fs, target, _ = resolve(root)
        for batch in batches:
            for path, member, size in zip(*(batch.column(c).to_pylist() for c in ("path", "member", "size"))):
                filesystem, inner, _ = resolve(path)
                target_fs.create_dir(posixpath.dirname(posixpath.join(target, member)), recursive=True)
                done = []
                with filesystem.open_input_file(inner) as raw:
                    file = pq.ParquetFile(raw, buffer_size=A.COPY_CHUNK, coerce_int96_timestamp_unit="us")
                    int96 = any(file.schema.column(i).physical_type == "INT96" for i in range(len(file.schema)))
                    rows = max(1, file.metadata.num_rows * limit // size)
                    for found in file.iter_batches(batch_size=rows):
                        waiting = [pa.Table.from_batches([found])]
                        while waiting:
                            part = waiting.pop()
                            out = pa.BufferOutputStream()
                            pq.write_table(part, out, use_deprecated_int96_timestamps=int96)
                            data = out.getvalue()
                            if data.size > limit and len(part) > 1:
                                half = len(part) // 2
                                waiting += [part.slice(half), part.slice(0, half)]
                                continue
                            name = f"{member.removesuffix('.parquet')}-{len(done):05d}.parquet"
                            with target_fs.open_output_stream(posixpath.join(target, name)) as sink:
                                sink.write(data)
                            done.append((f"{root}/{name}", name, data.size))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["path", "member", "size"])
    return run


def _fill(cap: int, label: str):
    """Task body: deal items over packs of at most ``cap`` bytes.

    An item above half of ``cap`` is a pack by itself. Smaller ones share a pack until the next
    would overflow it, so each pack but the last of a task is more than half full.
    """

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        task, packs, total, shared = TaskContext.get().partitionId(), 0, 0, 0
        for batch in batches:
            names = []
            for size in batch.column("size").to_pylist():
                if 2 * size > cap:
                    packs += 1
                    names.append(f"{label}-{task:05d}-{packs:07d}")
                    continue
                if not shared or total + size > cap:
                    packs += 1
                    total, shared = 0, packs
                total += size
                names.append(f"{label}-{task:05d}-{shared:07d}")
            yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("size"), pa.array(names, pa.string())], names=["item", "size", "pack"])
    return run


def assign_packs(spark: SparkSession, items: DataFrame, cap: int, work: str) -> DataFrame:
    """Deal ``items`` (item, size) over packs of at most ``cap`` bytes; a larger item is alone in its pack.

    All packs but one are more than half full. Tasks fill packs side by side; then the
    pack that each task left less than half full, one a task, are put together. Returns item and pack.
    """
    ensure_shipped(spark)
    schema = "item string, size long, pack string"
    spread(items.select("item", F.col("size").cast("long").alias("size"))).mapInArrow(_fill(cap, "pack"), schema).write.parquet(f"{work}/filled")
    filled = spark.read.parquet(f"{work}/filled")
    light = filled.groupBy(F.col("pack").alias("item")).agg(F.sum("size").alias("size")).where(F.col("size") * 2 <= cap)
    light.coalesce(1).mapInArrow(_fill(cap, "rest"), schema).write.parquet(f"{work}/rest")
    rest = spark.read.parquet(f"{work}/rest").select(F.col("item").alias("pack"), F.col("pack").alias("rest"))
    return filled.join(rest, "pack", "left").select("item", F.coalesce("rest", "pack").alias("pack"))


def pack_table(spark: SparkSession, df: DataFrame, work: str, stamp: str, by: str = "name", max_bytes: int = 4_194_304) -> DataFrame:
    """Write ``df`` as tars of at most ``max_bytes``, whatever the size of its partitions by ``by``.

    Small partitions share a tar and large ones are cut into several; each row is in exactly one. In
    a tar, rows lie as Parquet below their partition directory. Only a tar with a single row may
    be larger. There are at most 1 + 2 * (bytes of all tars) / ``max_bytes`` tars. An empty table
    has none. Returns the archives; ``partition`` names the pack.
    """
    if max_bytes < 2 * TAR_RECORD:
        raise ValueError(f"max_bytes must be at least {2 * TAR_RECORD}")
    cap = max_bytes // TAR_RECORD * TAR_RECORD - TAR_END
    work = canonical(work)
    write_partitioned(df, f"{work}/staged", (by,))
    files = list_tree(spark, f"{work}/staged").where("depth = 2 and not is_dir and endswith(name, '.parquet')").select(
        "path", F.col("rel_path").alias("member"), F.col("length").alias("size"))
    limit = cap - ENTRY_SPARE
    ensure_shipped(spark)
    spread(files.where(F.col("size") > limit)).mapInArrow(_cut(limit, f"{work}/cut"), "path string, member string, size long").write.parquet(f"{work}/pieces")
    files = files.where(F.col("size") <= limit).union(spark.read.parquet(f"{work}/pieces"))
    packs = assign_packs(spark, files.select(F.col("path").alias("item"), tar_entry_bytes(F.octet_length("member"), F.col("size")).alias("size")), cap, f"{work}/packs")
    members = files.join(packs.withColumnRenamed("item", "path"), "path").select(F.lit(work).alias("root"), F.col("pack").alias("partition"), "member", "path")
    targets = A.archive_targets(members.select("root", "partition").distinct(), stamp, "sibling", base=f"{work}/tars")
    return A.write_archives(spark, targets, members, stamp, f"{work}/archives")


def read_packed_table(spark: SparkSession, archives: DataFrame, schema, work: str, by: str = "name") -> DataFrame:
    """Lay packed tars (archive_path, partition) out below ``work`` and read them as one table.

    ``pack`` tells which tar a row came from.
    """
    A.unpack_archives(spark, archives.select("archive_path", F.concat(F.lit("pack="), "partition").alias("partition")), f"{work}/table", f"{work}/unpacked")
    return read_staged_table(spark, f"{work}/table", schema, ("pack", by)).select(*schema.names, "pack")
