"""Language of documents, also where it changes inside a text.

The script of a word narrows its languages. Letter trigrams score the rest, and a Viterbi pass
over the words of a document, with a penalty for each switch, labels spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.session import ensure_shipped
from lake_export.sources.tables import read_table

UNKNOWN = "und"
SLOTS = 1 << 16
SWITCH = 12.0
SAMPLE = 2000
GROUP_CHARS = 1 << 20
LABELS = "lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>"

#: First code points of blocks and the script of their letters.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Indic"), (0x0E00, "Thai"), (0x0E80, "Other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xD800, "Other"), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "Other"), (0xFF21, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, "Other"),
    (0x20000, "Han"), (0x32000, "Other"),
]
SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_BLOCK = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Each code point's lower-case letter, 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


@dataclass
class Spelled:
    """Words (runs of letters) of some texts: slots has the trigram slot of each letter; word w
    is made of slots[at[w]:at[w + 1]], lies at start[w]:end[w] and belongs to text[w]."""

    slots: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    script: np.ndarray


def spell(texts: list[str]) -> Spelled:
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    low = letters()[points]
    inside = low > 0
    edge = np.diff(inside.view(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    wide = np.concatenate([np.zeros(2, np.uint32), low])
    h = (wide[2:] * np.uint32(0x9E3779B1)) ^ (wide[1:-1] * np.uint32(0x85EBCA77)) ^ (np.where(wide[1:-1] > 0, wide[:-2], 0).astype(np.uint32) * np.uint32(0xC2B2AE3D))
    h ^= h >> np.uint32(15)
    slots = ((h * np.uint32(0x27D4EB2F)) >> np.uint32(16))[inside]
    first = np.concatenate([[0], np.cumsum(sizes)])
    text = np.searchsorted(first, start, "right") - 1
    at = np.concatenate([[0], np.cumsum(end - start)])
    script = SCRIPT_OF_BLOCK[np.searchsorted(SCRIPT_STARTS, points[start], "right") - 1]
    return Spelled(slots, at, start - first[text], end - first[text], text, script)


@dataclass
class LanguageModel:
    """Natural log-odds of trigram slots by language (SLOTS x languages), and the scripts each uses."""

    languages: list[str]
    odds: np.ndarray
    scripts: np.ndarray


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, seed: int = 1) -> LanguageModel:
    """Learn from rows (doc_id, text, lang); rows without text or lang are left out.

    The model needs only so many examples: about `sample` whole documents of each language are
    drawn by a hash of their id and text. Their trigram counts are summed on the executors.
    """
    spark = labelled.sparkSession
    ensure_shipped(spark)
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    drawn = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rate = F.create_map(*[x for r in sizes for x in (F.lit(r["lang"]), F.lit(sample / r["count"]))])
    drawn_rows = labelled.where(drawn < F.element_at(rate, F.col("lang"))).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 128):
                langs, texts = (c.to_pylist() for c in batch.slice(start, 128).columns)
                for lang in set(langs):
                    words = spell([t for l, t in zip(langs, texts, strict=True) if l == lang])
                    # The last slots count words by script.
                    found = np.bincount(np.concatenate([words.slots, SLOTS + words.script]), minlength=SLOTS + len(SCRIPT_NAMES))
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            slots = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots.astype(np.int32)), pa.array(found[slots])], ["lang", "slot", "n"])

    counts = drawn_rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(r["lang"] for r in sizes)
    table = np.zeros((SLOTS + len(SCRIPT_NAMES), len(languages)))
    table[counts["slot"].to_numpy(int), [languages.index(x) for x in counts["lang"]]] = counts["n"]
    chances = (table[:SLOTS] + 0.5) / (table[:SLOTS].sum(axis=0) + 0.5 * SLOTS)
    odds = np.log(chances)
    scripts = table[SLOTS:] > 0.01 * table[SLOTS:].sum(axis=0)
    return LanguageModel(languages, (odds - odds.mean(axis=1, keepdims=True)).astype(np.float32), scripts)


def best_labels(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of each word. Text t has the words first[t]:first[t + 1]; all texts take
    their next word at the same time. A path loses `switch` whenever its language changes."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")  # texts with more than t words
    came: list[np.ndarray] = []  # for each step: the language before, by text and language
    last: list[np.ndarray] = []  # for each step: the best final language of the texts that end there
    best = np.zeros((alive[0] if len(alive) else 0, scores.shape[1]), np.float32)
    for t, n in enumerate(alive):
        top = best.argmax(axis=1)
        moved = best[np.arange(n), top][:, None] - switch
        came.append(np.where(moved > best, top[:, None], np.arange(scores.shape[1])).astype(np.int16))
        best = np.maximum(best, moved) + scores[begin[:n] + t]
        going_on = alive[t + 1] if t + 1 < len(alive) else 0
        last.append(best[going_on:].argmax(axis=1))
        best = best[:going_on]
    labels = np.zeros(len(scores), np.int16)
    now = np.zeros(0, np.int64)
    for t in range(len(alive) - 1, -1, -1):
        now = np.concatenate([now, last[t]])
        labels[begin[:alive[t]] + t] = now
        now = came[t][np.arange(len(now)), now].astype(np.int64)
    return labels


def label_texts(model: LanguageModel, texts: list[str]) -> tuple[list[str], list[float], list[list[dict]]]:
    """Main language, its share of the letters, and spans in code points, for each text."""
    words = spell(texts)
    if not len(words.text) or not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    scores = np.stack([np.add.reduceat(model.odds[:, k][words.slots], words.at[:-1]) for k in range(len(model.languages))], axis=1)
    allowed = model.scripts[words.script]
    scores[~allowed & allowed.any(axis=1, keepdims=True)] = -1000.0
    first = np.searchsorted(words.text, np.arange(len(texts) + 1))
    labels = best_labels(scores, first)
    share = np.zeros((len(texts), len(model.languages)))
    np.add.at(share, (words.text, labels), words.end - words.start)
    total = share.sum(axis=1)
    top = share.argmax(axis=1)
    new = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (words.text[1:] != words.text[:-1])]))
    last = np.concatenate([new[1:], [len(labels)]]) - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for t, label, start, end in zip(words.text[new].tolist(), labels[new].tolist(), words.start[new].tolist(), words.end[last].tolist(), strict=True):
        spans[t].append({"lang": model.languages[label], "start": start, "end": end})
    langs = [model.languages[k] if n else UNKNOWN for k, n in zip(top, total, strict=True)]
    return langs, (share.max(axis=1) / np.maximum(total, 1)).tolist(), spans


def _labelled(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs` as the column `row`, with lang_pred, score and spans."""
    spark = docs.sparkSession
    ensure_shipped(spark)
    shared = spark.sparkContext.broadcast(model)  # SLOTS x languages numbers
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n", F.length("text").cast("long"))

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            sizes = np.cumsum(batch.column(2).to_numpy(zero_copy_only=False))
            row = 0
            while row < len(batch):
                to = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + GROUP_CHARS, "right")))
                part = batch.slice(row, to - row)
                langs, scores, spans = label_texts(shared.value, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs), pa.array(scores), pa.array(spans, kind)], ["row", "lang_pred", "score", "spans"])
                row = to

    return rows.mapInArrow(label, f"row {rows.schema['row'].dataType.simpleString()}, {LABELS}")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, lang_pred, score (its share of the letters)
    and spans (lang, start, end in code points) of the whole text. Null texts and texts without
    a letter get `und`, score 0 and no spans."""
    found = _labelled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return found.select("row.doc_id", "lang_pred", "score", "spans")


def keep_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs` (text, lang) that have a language, with it as their lang."""
    found = _labelled(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents by a model that learns from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
