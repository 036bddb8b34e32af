"""Runs of words that repeat with a fixed period, and texts with each run cut to its first period.

A run is a stretch of words in which words `period` apart are equal, which neither neighbour
extends. All texts of a batch are searched together, in two steps:

* Recursive frequency splitting. In a run with at least `times` periods each word stands at least
  `times` times, so words that are rarer within their segment split it, and the parts are counted
  again until none splits any more. Ordinary prose is gone after a few passes.
* Lag scan. For blocks of 1, 2, 4, ... words in the segments that are left, the lag to the next equal
  block is taken at each word. A stretch of one lag, between half the block's length and all of it,
  is a run of that period: within a run no block as long as the period comes back earlier.

Both take n log n steps for n words, whatever the periods are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lake_export.session import ensure_shipped

#: Bytes of text that are searched together; a longer text is searched alone.
TOGETHER = 1 << 22
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def split_by_frequency(words: np.ndarray, segment: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that can be part of a run, and the segment of each; `words` and `segment` name the
    word and the text at each position.

    Splitting stops when nothing splits or, for texts made to shed one word at a time, after
    2 log n passes. The scan finds the same runs in segments that could be split further.
    """
    at = np.arange(len(words))
    for _ in range(2 * len(words).bit_length()):
        if not len(at):
            break
        _, group, count = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        stays = count[group] >= times
        if stays.all():
            break
        at, segment = at[stays], segment[stays]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(new) - 1
    return at, segment


def scan_lags(words: np.ndarray, at: np.ndarray, segment: np.ndarray, times: int, least: int) -> np.ndarray:
    """(start, length, period) of each run within the segments, in order of start, then period.

    `at` has the first word of each block, `ends` the end of its segment and `name` a number that
    equal blocks share."""
    ends = at[np.searchsorted(segment, segment, "right") - 1] + 1
    name, block, runs = words[at], 1, [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(name, kind="stable")
        lag = np.zeros(len(at), np.int64)
        same = name[order[1:]] == name[order[:-1]]
        lag[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]
        lag[(lag > block) | (2 * lag <= block) | (at + lag + block > ends)] = 0
        edge = np.flatnonzero(np.concatenate([[True], (np.diff(lag) != 0) | (np.diff(at) > 1), [True]]))
        first, count = edge[:-1], np.diff(edge)
        period = lag[first]
        length = count + period + block - 1
        run = (period > 0) & (length >= np.maximum(least, times * period))
        runs.append(np.stack([at[first], length, period], axis=1)[run])
        # Blocks of twice the length are named by their halves, where a run of over `block` words a period fits.
        whole = (at + 2 * block <= ends) & (times * (block + 1) <= ends - at[np.searchsorted(ends, ends)])
        second = np.searchsorted(at, at[whole] + block)
        name = np.unique(name[whole] * (name.max() + 1) + name[second], return_inverse=True)[1]
        at, ends, block = at[whole], ends[whole], 2 * block
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def search(texts: list[list[bytes]], times: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts, their starts counted over all words, and the words that no run repeats."""
    table: dict[bytes, int] = {}
    words = np.fromiter((table.setdefault(w, len(table)) for text in texts for w in text), np.int64)
    segment = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    runs = scan_lags(words, *split_by_frequency(words, segment, times), times, least)
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    return runs, np.cumsum(repeated)[:-1] == 0


def find_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """The periodic runs of each text and the text without their repetitions.

    For each row of `docs` (doc_id, text; other columns are ignored): doc_id, n_words, runs
    (start: number of its first word from 0, length and period in words; by start, then period)
    and collapsed, the words that stay, joined by one space. A run has at least `times` periods and
    `least` words; all its words after the first period go. Words are what stands between spaces
    and the characters U+0009 to U+000D. A null or empty text has no words and no runs; repeated rows
    each get their row, and a null doc_id stays null.
    """
    if times < 3:
        raise ValueError("a run needs three periods at least")
    ensure_shipped(docs.sparkSession)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < len(batch):
                size, texts = 0, []
                while start + len(texts) < len(batch) and size < TOGETHER:
                    text = batch.column(1)[start + len(texts)].as_py() or b""
                    size += len(text)
                    texts.append(text.split())
                yield result(batch.column(0).slice(start, len(texts)), texts)
                start += len(texts)

    def result(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs, stays = search(texts, times, least)
        first = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        text_runs = np.searchsorted(runs[:, 0], first)
        owner = np.searchsorted(first, runs[:, 0], "right") - 1
        parts = [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
        collapsed = [b" ".join(text if stays[a:b].all() else [w for w, s in zip(text, stays[a:b].tolist(), strict=True) if s])
                     for text, a, b in zip(texts, first[:-1], first[1:], strict=True)]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(np.diff(first)),
             pa.ListArray.from_arrays(pa.array(text_runs.astype(np.int32)), pa.StructArray.from_arrays(parts, ["start", "length", "period"])),
             pa.array(collapsed, pa.binary())],
            ["doc_id", "n_words", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(rows, f"doc_id long, n_words long, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(found: DataFrame) -> DataFrame:
    """Per row of `find_runs`: its number of runs, the longest (the first of equals) with its exponent
    in thousandths, and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("runs_sha256"), F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
