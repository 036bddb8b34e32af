"""Removing passages that repeat anywhere in a corpus, by recompression of its word sequences.

Rounds join neighbouring symbols to pairs. Each symbol falls by its name into one of two halves,
a symbol of the first half joins a following one of the second, and the new symbol is named by a
hash of both, so names are the same wherever the words are. Whether a symbol stands at a place is
then settled by few words around it, and two equal passages have equal symbols inside. (Runs of
one symbol stay as they are: joined, their length would decide names beyond any fixed distance.)

Every window of `WINDOW` words picks the symbol with the smallest name well inside it. Neighbouring
windows mostly pick the same one and travel as one span. A span whose surrounding words occur
once holds no repeat, one that occurs twice as a whole is all repeats, and only windows of the
others, at the ends of repeats, are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lake_export.llm.textarrays import BASE, Words, mix, powers, split_words, text_slices
from lake_export.session import checkpoint_dir, ensure_shipped
from lake_export.sources.tables import read_table

WINDOW = 35
ROUNDS = 2
#: A symbol covers up to 2**ROUNDS words, and up to AROUND words on either side decide on it.
AROUND = 2**ROUNDS - 1
BEYOND = 2**ROUNDS + AROUND


def recompress(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(names, first words) of the symbols after all rounds."""
    names, at = found.hash, np.arange(len(found.hash))
    opens = np.zeros(len(names) + 1, bool)
    opens[found.first] = True
    for turn in range(ROUNDS):
        second = (names * np.uint64(0xA0761D6478BD642F + 2 * turn)) >> np.uint64(63) == 1
        joins = np.zeros(len(names), bool)
        joins[:-1] = ~second[:-1] & second[1:] & ~opens[at[1:]]
        pairs = np.flatnonzero(joins)
        named = names.copy()
        named[pairs] = mix(names[pairs] * np.uint64(0xE7037ED1A0B428DB) + names[pairs + 1])
        stays = np.ones(len(names), bool)
        stays[pairs + 1] = False
        names, at = named[stays], at[stays]
    return names, at


class Passages:
    """64-bit hashes of any runs of words."""

    def __init__(self, names: np.ndarray):
        self.sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(names * powers(BASE, len(names)), out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), len(names) + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def spans(found: Words, window: int) -> tuple[np.ndarray, ...]:
    """Spans of neighbouring windows that pick the same symbol: text, first window's first word in
    the text, number of windows, hash of the words around the symbol, hash of the whole span."""
    n, sizes = len(found.hash), np.diff(found.first)
    names, at = recompress(found)
    key = np.full(n, np.uint64(0xFFFFFFFFFFFFFFFF))
    key[at] = (mix(names.copy()) & np.uint64(0xFFFFFFFF00000000)) | (n - 1 - at).astype(np.uint64)
    width, inner = 1, window - AROUND - BEYOND + 1
    while width < inner and len(key) > 1:
        step = min(width, inner - width)
        key = np.minimum(key[:-step], key[step:])
        width += step
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.flatnonzero(found.first[text + 1] - np.arange(n) >= window)
    pick = n - 1 - (key[start + AROUND] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (pick[1:] != pick[:-1]) | (text[start[1:]] != text[start[:-1]])])) if len(start) else start
    count = np.diff(np.append(new, len(start)))
    start, pick = start[new], pick[new]
    passages = Passages(found.hash)
    around = passages.hash(pick - AROUND, pick + BEYOND)
    whole = passages.hash(start, start + count - 1 + window) * np.uint64(BASE) + ((pick - start) * 1024 + count).astype(np.uint64)
    return text[start], start - found.first[text[start]], count, around, mix(whole)


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a run of `window` words that also starts anywhere else in `docs`
    (doc_id, text), the same text included. All occurrences go; what is a repeat is judged on the input.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept (the words left, joined by one space).
    Null texts count as empty. Each row is a text of its own, also where doc_ids or whole rows are equal.
    """
    if window < 2 * BEYOND:
        raise ValueError(f"a window has {2 * BEYOND} words at least")
    spark = docs.sparkSession
    ensure_shipped(spark)
    checkpoint_dir(spark)
    # Equal rows have the same repeats, so a hash of the row can stand for it.
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").withColumn("row", F.xxhash64("doc_id", "text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column(0)):
                text, start, count, around, whole = spans(split_words(data, offsets), window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(text + row)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(around.view(np.int64)), pa.array(whole.view(np.int64))], ["row", "start", "n", "around", "whole"])

    found = texts.select("text", "row").mapInArrow(find, "row long, start int, n int, around long, whole long")
    alike = Window.partitionBy("around")
    kinds = found.groupBy("around", "whole").agg(F.count("*").alias("times"))
    kinds = kinds.withColumn("kinds", F.count("*").over(alike)).withColumn("all", F.sum("times").over(alike)).where("all > 1")
    kinds = kinds.select("around", "whole", (F.col("times") > 1).alias("repeats"), (F.col("kinds") > 1).alias("mixed"))
    open_ = found.join(kinds, ["around", "whole"]).groupBy("row").agg(F.collect_list(F.struct("start", "n", "repeats", "mixed")).alias("spans")).checkpoint()

    def single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for row, end, data, offsets in text_slices(batch.column(0)):
                words = split_words(data, offsets)
                part = lists.slice(row, end - row)
                flat = part.flatten()
                size = part.value_lengths().to_numpy()
                start, n, repeats, mixed = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                text = np.repeat(np.arange(end - row), size)[mixed]
                start, n, repeats = start[mixed].astype(np.int64), n[mixed], repeats[mixed]
                at = np.repeat(start - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(n) else np.zeros(0, np.int64)
                text, repeats = np.repeat(text, n), np.repeat(repeats, n)
                name = Passages(words.hash).hash(words.first[text] + at, words.first[text] + at + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), batch.column(1).take(pa.array(text + row)), pa.array(at.astype(np.int32)), pa.array(repeats)],
                    ["name", "row", "start", "known"])

    mixed = open_.where(F.exists("spans", lambda s: s["mixed"]))
    # With the columns of the last join, so that the texts are shuffled once for both.
    windows = texts.join(mixed, "row").select("text", "row", "spans", "doc_id").mapInArrow(single, "name long, row long, start int, known boolean")
    twice = windows.groupBy("name").agg(F.count("*").alias("times")).where("times > 1").select("name")
    ends = windows.where("not known").join(twice, "name").groupBy("row").agg(F.collect_list(F.struct("start", F.lit(1).alias("n"))).alias("ends"))
    whole = open_.select("row", F.transform(F.filter("spans", lambda s: s["repeats"]), lambda s: F.struct(s["start"].alias("start"), s["n"].alias("n"))).alias("wholes"))
    repeats = whole.join(ends, "row", "full").select("row", F.concat(*(F.coalesce(c, F.array().cast("array<struct<start:int,n:int>>")) for c in ("wholes", "ends"))).alias("repeats"))

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 512):
                batch = whole.slice(first, 512)
                totals, removed, kept = [], [], []
                for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                    words = text.encode().split()
                    totals.append(len(words))
                    if ranges.is_valid and len(ranges.values):
                        start, n = (ranges.values.field(i).to_numpy() for i in (0, 1))
                        edge = np.zeros(len(words) + 1, np.int32)
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + n - 1 + window, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                    removed.append(totals[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array([k.decode() for k in kept], pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return texts.join(repeats, "row", "left").select("doc_id", "text", "repeats").mapInArrow(
        drop, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages of 35 words and more that repeat."""
    return drop_repeats(read_table(spark, data_dir, "documents")).drop("kept")
