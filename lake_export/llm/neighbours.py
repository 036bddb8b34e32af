"""Approximate nearest neighbours by inner product: a forest of random-projection trees.

Each tree halves the space again and again between two random vectors. A query takes the
leaves of all trees from one priority queue, nearest split first, and the rows of these leaves
are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.llm.ranking import best_rows, matrix, neighbours_by_id, one_per_vector
from lake_export.session import checkpoint_dir, ensure_shipped
from lake_export.sources.tables import read_table

TREES = 4
SAMPLE = 8192
LEAF = 256
BLOCK = 32768
SEARCHED = 1.5


@dataclass
class Forest:
    """Node i sends a vector v to right[i] if v @ way[i] > cut[i], else to left[i]; a negative
    child -k-1 is leaf k. roots has the first node of each tree, share each leaf's part of the rows."""

    way: list = field(default_factory=list)
    cut: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    roots: list = field(default_factory=list)
    share: list = field(default_factory=list)

    def grow(self, rows: np.ndarray, all_rows: int, draw: np.random.Generator) -> int:
        if len(rows) > LEAF:
            a, b = rows[draw.choice(len(rows), 2, replace=False)]
            side = rows @ (a - b)
            cut = float(np.median(side))
            if (side > cut).any():
                node = len(self.way)
                for values, x in ((self.way, a - b), (self.cut, cut), (self.left, 0), (self.right, 0)):
                    values.append(x)
                self.left[node] = self.grow(rows[side <= cut], all_rows, draw)
                self.right[node] = self.grow(rows[side > cut], all_rows, draw)
                return node
        self.share.append(len(rows) / max(1, all_rows))
        return -len(self.share)

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ np.array(self.way).T - np.array(self.cut) if self.way else np.zeros((len(vectors), 0))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        sides, at = self.sides(vectors), np.tile(np.array(self.roots), (len(vectors), 1))
        left, right = np.array([*self.left, 0]), np.array([*self.right, 0])
        while (inner := at >= 0).any():
            row, tree = np.nonzero(inner)
            node = at[row, tree]
            at[row, tree] = np.where(sides[row, node] > 0, right[node], left[node])
        return -at - 1

    def search(self, sides: np.ndarray, rows: float) -> list[int]:
        """Leaves for one query, nearest first, until they hold `rows` times the table's rows."""
        heap = [(0.0, root) for root in self.roots]
        found, held = [], 0.0
        while heap and held < rows:
            far, node = heapq.heappop(heap)
            if node < 0:
                found.append(-node - 1)
                held += self.share[-node - 1]
                continue
            side = float(sides[node])
            near, other = (self.right, self.left) if side > 0 else (self.left, self.right)
            heapq.heappush(heap, (far, near[node]))
            heapq.heappush(heap, (max(far, abs(side)), other[node]))
        return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, searched: float = SEARCHED, seed: int = 5) -> DataFrame:
    """The `k` nearest found rows for each query row of `vectors` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision;
    ties go to the smaller vec_id, and a row is not its own neighbour. Null and zero vectors,
    vectors with null or non-finite components, and vectors of another length than most take no
    part; nor do null vec_ids. Rows that share a vec_id count as one row for each different vector.

    The trees are fitted on about `SAMPLE` vectors; every row is indexed. Equal vectors are
    searched once, with their k + 1 smallest ids, which is all that can be returned. A query
    looks at leaves that together hold `searched` times as many rows as the table (each tree has
    every row once): less is faster, more finds more. Leaves are compared in tasks of about
    `BLOCK` rows and `BLOCK` queries.
    """
    spark = vectors.sparkSession
    ensure_shipped(spark)
    checkpoint_dir(spark)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks"))
    usable = usable.where("vec_id is not null and v is not null and exists(v, x -> x <> 0) "
                          "and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))").distinct()
    sizes = usable.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    usable = usable.where(F.size("v") == (sizes["dim"] if sizes else 0))
    groups = one_per_vector(usable, k).checkpoint()
    count = groups.count()
    part = F.pmod(F.xxhash64("v", F.lit(seed)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / max(1, count)))
    sample = np.array(sorted(r["v"] for r in groups.where(part).select("v").collect()), float)
    draw, forest = np.random.default_rng(seed), Forest()
    for _ in range(TREES):
        forest.roots.append(forest.grow(sample, len(sample), draw))
    blocks = [max(1, round(share * count / BLOCK)) for share in forest.share]
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "v").join(groups.select("v", F.col("id").alias("asked")), "v").select("query_id", "asked", "v")
    distinct = queries.groupBy("asked").agg(F.first("v").alias("v")).checkpoint()
    parts = distinct.count() // BLOCK + 1
    shared = spark.sparkContext.broadcast((forest, blocks))  # bounded by SAMPLE

    def place(ask: bool):
        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forest, blocks = shared.value
            for batch in batches:
                if not len(batch):
                    continue
                v, spots = matrix(batch.column(1)), [hash((x,)) for x in batch.column(0).to_pylist()]
                if ask:
                    found = ((i, leaf, block, spots[i] % parts) for i, side in enumerate(forest.sides(v)) for leaf in forest.search(side, searched) for block in range(blocks[leaf]))
                else:
                    found = ((i, leaf, spots[i] % blocks[leaf], part) for i, leaves in enumerate(forest.leaves(v).tolist()) for leaf in leaves for part in range(parts))
                while some := list(itertools.islice(found, 4096)):
                    at, leaf, block, part = np.array(some).T
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(x.astype(np.int32)) for x in (leaf, block, part)), pa.array([ask] * len(at)), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))],
                        ["leaf", "block", "part", "asks", "id", "v"])
        return rows

    def rank(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        asks = table["asks"].to_numpy()
        v, ids = matrix(table["v"].combine_chunks()), table["id"].to_numpy()
        query, row, score = best_rows(v[asks], v[~asks], k + 1)
        return pa.table({"asked": ids[asks][query], "id": ids[~asks][row], "score": score})

    placed = "leaf int, block int, part int, asks boolean, id long, v array<double>"
    meeting = groups.select("id", "v").mapInArrow(place(False), placed).unionByName(distinct.mapInArrow(place(True), placed))
    pairs = meeting.groupBy("leaf", "block", "part").applyInArrow(rank, "asked long, id long, score double").groupBy("asked", "id").agg(F.max("score").alias("score"))
    return neighbours_by_id(queries, groups, pairs, k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding among all embeddings."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
