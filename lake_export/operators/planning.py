"""Planning archives before writing them: sizes, missing bytes, chunking and
incremental selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lake_export.functions import paths as P

# Tar layout used for size estimates: 512-byte blocks, a 1024-byte end
# marker, and a GNU long-name entry for names over 100 bytes.
TAR_BLOCK = 512
TAR_END = 1024
TAR_NAME_FIELD = 100


def _round_up(n, block: int = TAR_BLOCK):
    """``n`` rounded up to a multiple of ``block``, in exact integer arithmetic."""
    m = n.cast("long") + F.lit(block - 1)
    return m - F.pmod(m, F.lit(block))


def tar_entry_bytes(name_bytes, size):
    """Bytes one member takes in an uncompressed GNU tar, record padding aside."""
    long_name = F.when(name_bytes > TAR_NAME_FIELD, F.lit(TAR_BLOCK) + _round_up(name_bytes + 1)).otherwise(0)
    return F.lit(TAR_BLOCK) + _round_up(size) + long_name


def archive_plan(partitions: DataFrame, members: DataFrame, blobs: DataFrame) -> DataFrame:
    """Members, missing members, payload and the smallest possible tar size per partition."""
    sized = members.join(blobs.select("path", "size"), "path", "left")
    entry = tar_entry_bytes(F.octet_length("member"), F.col("size"))
    per = (sized.groupBy("root", "partition")
           .agg(F.count(F.lit(1)).alias("n_members"),
                F.sum(F.when(F.col("size").isNull(), 1).otherwise(0)).alias("n_missing"),
                F.sum("size").alias("payload_bytes"),
                F.sum(F.when(F.col("size").isNull(), 0).otherwise(entry)).alias("entry_bytes")))
    return (partitions.select("root", "partition").join(per, ["root", "partition"], "left")
            .select("root", "partition",
                    F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
                    F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
                    F.coalesce("payload_bytes", F.lit(0)).cast("long").alias("payload_bytes"),
                    (F.lit(TAR_END) + F.coalesce("entry_bytes", F.lit(0))).cast("long").alias("min_tar_bytes")))


def blob_listing_mismatch(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Listed files without bytes, bytes of another length, and bytes nobody listed."""
    listed = (files.where(~F.col("is_dir") & ~F.col("name").endswith(".tar"))
              .select(F.col("root").alias("l_root"), "path", F.col("length").alias("listed_length"),
                      F.lit(True).alias("is_listed")))
    b = blobs.select(F.col("root").alias("b_root"), "path", F.col("size").alias("blob_length"),
                     F.lit(True).alias("has_blob"))
    j = listed.join(b, "path", "full_outer")
    state = (F.when(F.col("has_blob").isNull(), "missing")
             .when(F.col("is_listed").isNull(), "unlisted")
             .otherwise("length_changed"))
    return (j.where(F.col("has_blob").isNull() | F.col("is_listed").isNull()
                    | (F.col("listed_length") != F.col("blob_length")))
            .select(F.coalesce("l_root", "b_root").alias("root"), "path", state.alias("state"),
                    "listed_length", "blob_length"))


def broken_partitions(files: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Partitions that can't be archived as listed: root, partition and how many files are missing or changed."""
    below = files.where((F.col("depth") > 1) & ~F.col("is_dir")).select("root", "path", F.col("top_entry").alias("partition"))
    return (mismatches.where("state in ('missing', 'length_changed')").select("root", "path").join(below, ["root", "path"])
            .groupBy("root", "partition").agg(F.count("*").alias("n_files")))


CHUNK_SCHEMA = T.StructType([
    T.StructField("root", T.StringType()),
    T.StructField("partition", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("oversized", T.BooleanType()),
])


def _chunk_stream(cap: int):
    """Greedy chunk assignment over rows sorted by (root, partition, member).

    State (current group, chunk number, running total) carries across Arrow
    batches, so a partition of any size streams through in bounded memory.
    """
    import pyarrow as pa

    def run(batches):
        key = None
        chunk = 0
        total = 0
        for batch in batches:
            d = batch.to_pydict()
            out_chunk, out_over = [], []
            for r, p, s in zip(d["root"], d["partition"], d["size"]):
                if (r, p) != key:
                    key, chunk, total = (r, p), 0, s
                elif total + s > cap:
                    chunk += 1
                    total = s
                else:
                    total += s
                out_chunk.append(chunk)
                out_over.append(s > cap)
            yield pa.RecordBatch.from_pydict({
                "root": d["root"], "partition": d["partition"], "member": d["member"], "size": d["size"],
                "chunk": pa.array(out_chunk, pa.int32()), "oversized": pa.array(out_over, pa.bool_()),
            })
    return run


def split_into_chunks(members: DataFrame, blobs: DataFrame, cap: int = 5_000_000_000) -> DataFrame:
    """Assign each member of each partition to a numbered chunk of at most ``cap`` bytes.

    Members are taken in name order (UTF-8 bytes) and a new chunk starts when
    the next member would overflow the current one; a member larger than
    ``cap`` fills a chunk alone. The plan is hash-partitioned by partition and
    sorted within tasks, then streamed, so no partition is held in memory.
    """
    sized = members.join(blobs.select("path", "size"), "path", "inner")
    ordered = (sized.select("root", "partition", "member", "size")
               .repartition("root", "partition")
               .sortWithinPartitions("root", "partition", "member"))
    return ordered.mapInArrow(_chunk_stream(int(cap)), CHUNK_SCHEMA)


def partitions_to_rearchive(partitions: DataFrame, newest_members: DataFrame, archive_log: DataFrame) -> DataFrame:
    """Partitions whose members changed after their last archive (or never archived)."""
    last = (archive_log.select(P.canonical_root(F.col("root")).alias("root"), "partition", "created")
            .groupBy("root", "partition").agg(F.max("created").alias("last_archived")))
    j = (partitions.select("root", "partition")
         .join(last, ["root", "partition"], "left")
         .join(newest_members, ["root", "partition"], "left"))
    needs = F.col("newest_member").isNotNull() & (
        F.col("last_archived").isNull() | (F.col("last_archived") < F.col("newest_member")))
    return j.select("root", "partition", "last_archived", "newest_member", F.coalesce(needs, F.lit(False))
                    .alias("needs_archive"))
