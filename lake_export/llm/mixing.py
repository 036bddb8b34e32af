"""Mixing the sources of a corpus to target weights by balanced sampling (the cube method).

Every document of a source gets the same expected number of copies, the source's target over
its size. Whole copies are certain; the fractions are rounded by walks that keep the totals of
words and of documents. Blocks of documents walk side by side until each has at most two
undecided ones; those meet in new blocks, and the last few of a source land on 0 or 1.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.session import checkpoint_dir, ensure_shipped
from lake_export.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3.0
BLOCK = 4096
WAITING = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Share out the sum of all sizes. Sources in code-point order, null last, weigh `weights`
    in turn; a target above `most` times its source's size stops there and the others take the
    rest by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    rest, open_ = float(sum(sizes.values())), list(order)
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        rest -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def walk(sizes: np.ndarray, chances: np.ndarray, draw: random.Random) -> np.ndarray:
    """Move inclusion chances to 0 or 1, keeping the sums of chances and of sizes times chances.

    Three undecided units at a time move along the one direction that keeps both sums, until
    one of them is decided. At most two units stay undecided.
    """
    out, held = chances.tolist(), []
    for k in range(len(out)):
        if 0 < out[k] < 1:
            held.append(k)
        if len(held) < 3:
            continue
        a, b, c = (float(sizes[i]) for i in held)
        way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - out[i]) / w if w > 0 else -out[i] / w for i, w in zip(held, way, strict=True) if w)
        down = min(out[i] / w if w > 0 else (out[i] - 1) / w for i, w in zip(held, way, strict=True) if w)
        step = up if draw.random() * (up + down) < down else -down
        for i, w in zip(held, way, strict=True):
            out[i] += step * w
            if out[i] < 1e-9 or out[i] > 1 - 1e-9:
                out[i] = float(round(out[i]))
        held = [i for i in held if 0 < out[i] < 1]
    return np.array(out)


def land(sizes: np.ndarray, chances: np.ndarray, draw: random.Random) -> np.ndarray:
    """Decide all units. A few of all sizes wait until the others have walked; of all ways to
    decide these and what is left, take the one that comes nearest to both sums."""
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    waiting = open_[np.argsort(sizes[open_], kind="stable")][np.unique(np.linspace(0, len(open_) - 1, WAITING).astype(int))] if len(open_) else open_
    others = np.setdiff1d(np.arange(len(sizes)), waiting)
    out = chances.copy()
    out[others] = walk(sizes[others], chances[others], draw)
    last = np.flatnonzero((out > 0) & (out < 1))
    ways = (np.arange(1 << len(last))[:, None] >> np.arange(len(last))) & 1
    off = ways - out[last]
    cost = np.abs(off @ sizes[last]) + 0.02 * (sizes.mean() + 1) * np.abs(off.sum(axis=1))
    out[last] = ways[np.argmin(cost)]
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = 7) -> DataFrame:
    """How often a mix takes each row of `docs` (doc_id, source, text).

    Returns doc_id, source, size (words; 0 for null or blank texts), source_size, target (of the
    source), copies and taken (size times copies, at most `most` times the size). A null source
    is a source of its own, and equal doc_ids are rows of their own. The same rows give the same
    mix again. Only the totals of the sources pass through the driver. Rows without any words
    are taken like the others of their source; an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    ensure_shipped(spark)
    checkpoint_dir(spark)
    units = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("turn", F.xxhash64("doc_id", "size", F.lit(seed))).checkpoint()
    totals = units.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = source_targets({r["source"]: r["size"] for r in totals}, weights, most)
    plan = spark.createDataFrame(
        [(r["source"], r["size"], targets[r["source"]], targets[r["source"]] / r["size"] if r["size"] else 0.0, r["n"]) for r in totals],
        "source string, source_size long, target double, rate double, n long")
    state = units.join(plan, units["source"].eqNullSafe(plan["source"])).select(
        "doc_id", units["source"], "size", "turn", "source_size", "target", F.floor("rate").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("chance"), "n")
    open_rows = max((r["n"] for r in totals), default=0)
    done = None
    while True:
        last = open_rows <= BLOCK
        blocks = -(-open_rows // BLOCK) or 1

        def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["turn", "doc_id", "size"])
            draw = random.Random(zlib.crc32(f"{key}/{seed}/{last}".encode()))
            rows["chance"] = (land if last else walk)(rows["size"].to_numpy(float), rows["chance"].to_numpy(float), draw)
            return rows.drop(columns="block")

        # Blocks follow each source's own number of rows, so none outgrows a task.
        count = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(blocks / max(1, max((r["n"] for r in totals), default=1)))))
        state = state.withColumn("block", F.lit(0) if last else F.pmod("turn", count))
        state = state.groupBy("source", "block").applyInPandas(settle, state.drop("block").schema).checkpoint()
        settled = state if last else state.where("chance in (0, 1)")
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        state = state.where("chance > 0 and chance < 1")
        open_rows = state.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return done.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = 7) -> DataFrame:
    """The rows of `docs` as often as `mix_sources` takes them, with the columns of `docs`. Rows that
    share a doc_id are taken alike, as often as the one taken most."""
    copies = mix_sources(docs, weights, most, seed).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    copies = copies.where("_copies > 0")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
    rows = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    return taken.select(rows, F.explode(F.sequence(F.lit(1), copies["_copies"]))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default mix of all documents."""
    return mix_sources(read_table(spark, data_dir, "documents"))
