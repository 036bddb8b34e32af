"""Document fingerprints by winnowing: the smallest hash in each window of character k-grams.

Texts that share a stretch of `GRAM + WINDOW - 1` characters always share a fingerprint entry. At
15 characters, that holds for every text of 20 characters or more that keeps three quarters of itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.llm.textarrays import MASK, mix
from lake_export.session import checkpoint_dir, ensure_shipped
from lake_export.sources.tables import read_table

GRAM = 8
WINDOW = 8
FACTOR = 0xF1357AEA2E62A9C5
EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def winnow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of the chosen k-grams of a text, in order.

    Of each WINDOW consecutive k-grams the one with the smallest 32-bit hash is chosen, the
    rightmost among equals. A text shorter than GRAM is one gram; an empty one has none.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    h = points.astype(np.uint64) + np.uint64(1)
    size = 1
    while size < GRAM and n >= GRAM:  # hashes of 2, 4, 8, ... characters from two halves
        h = h[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + h[size:]
        size *= 2
    if n < GRAM:
        h = np.array([sum(int(x) * pow(FACTOR, i, 1 << 64) for i, x in enumerate(h, 1)) & MASK], np.uint64)
    # Smaller is a smaller hash, then a later position.
    m = len(h)
    least = (mix(h) & np.uint64(0xFFFFFFFF00000000)) | np.arange(m - 1, -1, -1, dtype=np.uint64)
    window, width = min(WINDOW, m), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (least >> np.uint64(32)).astype(np.uint32), m - 1 - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def written(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Ten hexadecimal digits for each chosen gram: its hash (8) and its distance from the one before (2)."""
    out = np.empty((len(hashes), 5), np.uint8)
    out[:, :4] = hashes.astype(">u4").view(np.uint8).reshape(-1, 4)
    out[:, 4] = np.diff(positions, prepend=0)
    return out.tobytes().hex()


def likeness(a: set[int], b: set[int]) -> float:
    """Shared hashes over all hashes of two fingerprints; 1 for two empty ones."""
    return len(a & b) / len(a | b) if a or b else 1.0


def edit_tail(text: str, following: str) -> str:
    """`text` with its last quarter replaced by as much of the start of the following text."""
    tail = len(text) // 4
    return text[:len(text) - tail] + following[:tail]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of `docs` (doc_id, text) and the text with its last quarter replaced by
    the start of the next document's (by doc_id; the last is followed by the first).

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (likeness to the edited text's and the next document's fingerprint). Null texts
    count as empty, a null doc_id comes first, and rows with equal doc_ids follow by text. An
    only row follows itself.

    Whole texts are shuffled once, into ranges of doc_id. The first row of each range goes to the
    range before it too, so each task finds all its next texts.
    """
    spark = docs.sparkSession
    ensure_shipped(spark)
    checkpoint_dir(spark)
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.selectExpr("coalesce(cast(doc_id as long), -9223372036854775808) id")
    cuts = sorted(set(ids.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []))
    cuts = [c for c in cuts if c > -(1 << 63)]
    place = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col("id"))) if cuts else F.lit(0)
    firsts = sorted((r[0], r[1]) for r in ids.groupBy(place.alias("part")).agg(F.min("id")).collect())
    before = {firsts[k][1]: firsts[k - 1][0] for k in range(len(firsts))}  # one entry for each range
    borders = spark.createDataFrame(list(before.items()), "first long, before int")
    rows = rows.withColumn("id", F.expr("coalesce(doc_id, -9223372036854775808)")).withColumn("part", place.cast("int"))
    rows = rows.join(F.broadcast(borders), F.col("id") == F.col("first"), "left")
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("before").alias("part"), F.lit(True).alias("guest"))
    rows = rows.withColumn("to", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    rows = rows.select("to.part", "to.guest", "doc_id", "text").repartition("part").sortWithinPartitions("part", "guest", "doc_id", "text")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read():
            for batch in batches:
                for start in range(0, len(batch), 256):
                    yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True)

        out: list[tuple] = []
        held = None
        for part, guest, doc_id, text in read():
            if guest and (held is None or held[0] != part):
                continue  # equal doc_ids at a border: only the first of them follows
            hashes, positions = winnow(code_points(text))
            found = set(hashes.tolist())
            if held is not None:
                _, last_id, last_text, last_written, last_found = held
                edited = edit_tail(last_text, text)
                chosen = winnow(code_points(edited))
                out.append((last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), last_written, written(*chosen),
                            likeness(last_found, set(chosen[0].tolist())), likeness(last_found, found)))
            held = None if guest else (part, doc_id, text, written(hashes, positions), found)
            if len(out) >= 256:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    def packed(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = [x.split()[0] for x in EDITED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return rows.mapInArrow(compare, EDITED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
