"""Exact nearest neighbours by integer inner product, searched best first through a paged metric tree.

Vectors get one more component that gives them all the same length, the greatest one, M; queries get a
zero there. Then the squared distance between a query and a row is |query|^2 + M^2 - 2 * score, so the
highest scores are the shortest distances and the triangle inequality holds.

Every row lies in the page of its nearest centre. The tree over the pages keeps a covering radius
for each node and the distance to its parent's centre. A query first searches the pages that can be
nearest. Its score in place k + 1 then bounds the rest: nodes, pages and rows that lie too far off by
their stored distances are passed over, most of them without computing their own distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.llm.ranking import best_found, best_rows, matrix, neighbours_by_id, one_per_vector
from lake_export.session import checkpoint_dir, ensure_shipped
from lake_export.sources.tables import read_table

#: Rows in a page, while there are less than PAGES of them; then pages grow.
PAGE = 1024
PAGES = 4096
#: Children of a node, at most.
FANOUT = 16
#: Rows of a page that one task holds. A larger page is dealt over several tasks.
HELD = 32768
#: Share of M by which a distance may be off through rounding.
ROUNDING = 1e-6
SCALE = 1024


class PageTree:
    """Node i has centre[i], radius[i], the distance far[i] to its parent's centre, and either the nodes
    inner[i] or the page page[i]. Node 0 is the root."""

    def __init__(self, centres: np.ndarray, longest: float, draw: np.random.Generator):
        self.centres, self.longest = centres, longest
        self.centre, self.far, self.inner, self.page = [], [], [], []
        self.radius = self.size = np.zeros(0)
        self.grow(np.arange(len(centres)), 0, 0.0, draw)

    def grow(self, members: np.ndarray, centre: int, far: float, draw: np.random.Generator) -> int:
        node = len(self.centre)
        self.centre.append(centre)
        self.far.append(far)
        self.page.append(centre if len(members) == 1 else -1)
        self.inner.append(np.zeros(0, np.int64))
        if len(members) > 1:
            seeds = members if len(members) <= FANOUT else draw.choice(members, FANOUT, replace=False)
            nearest = (self.centres[members] @ self.centres[seeds].T).argmax(axis=1)
            nearest[np.searchsorted(members, seeds)] = np.arange(len(seeds))
            away = between(self.centres[seeds] @ self.centres[centre], self.longest, self.longest)
            self.inner[node] = np.array([self.grow(members[nearest == i], int(seed), float(away[i]), draw) for i, seed in enumerate(seeds)])
        return node

    def cover(self, radius: np.ndarray, size: np.ndarray) -> None:
        """Set each page's covering radius and number of rows, and from them those of the nodes above."""
        self.size, self.radius = size, np.zeros(len(self.centre))
        for node in reversed(range(len(self.centre))):
            inner = self.inner[node]
            self.radius[node] = (self.radius[inner] + np.array(self.far)[inner]).max() if len(inner) else radius[self.page[node]]

    def search(self, query: np.ndarray, reach: float, rows: float) -> list[tuple[int, float]]:
        """Pages with rows within `reach` of the query, nearest first, and how far their centres are;
        no more of them than hold `rows` rows."""
        square = float(query @ query)
        distance = lambda nodes: between(self.centres[np.array(self.centre)[nodes], :-1] @ query, np.sqrt(square), self.longest)
        heap, found, held = [(0.0, 0, float(distance([0])[0]))], [], 0
        far = np.array(self.far)
        while heap and held < rows:
            least, node, away = heapq.heappop(heap)
            if least > reach:
                break
            if self.page[node] >= 0:
                found.append((self.page[node], away))
                held += int(self.size[self.page[node]])
                continue
            inner = self.inner[node]
            inner = inner[np.abs(away - far[inner]) - self.radius[inner] <= reach]
            for child, off in zip(inner.tolist(), distance(inner).tolist(), strict=True):
                heapq.heappush(heap, (max(least, off - self.radius[child]), child, off))
        return found


def between(scores: np.ndarray, a: float, b: float) -> np.ndarray:
    """Distances of vectors of length a and b from their inner products."""
    return np.sqrt(np.maximum(a * a + b * b - 2 * scores, 0))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """With the component that brings each to the length `longest`."""
    vectors = vectors.astype(float)
    return np.column_stack([vectors, np.sqrt(np.maximum(longest * longest - (vectors * vectors).sum(axis=1), 0))])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE, seed: int = 5) -> DataFrame:
    """The `k` rows with the highest scores for each query row of `vectors` (vec_id, embedding), exactly.

    Components x count as floor(scale * x); the score is the inner product of these whole numbers.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a row is
    not its own neighbour. Null vectors, vectors with null or non-finite components and vectors of
    another length than most take no part; nor do null vec_ids. Rows that share a vec_id count as one
    row for each different vector. Components and scores beyond a long count as its limits.

    Equal vectors are searched once. The centres are up to `PAGES` rows; all rows are in pages. In
    vectors without clusters hardly anything lies too far off, and the work grows with queries times rows.
    """
    spark = vectors.sparkSession
    ensure_shipped(spark)
    checkpoint_dir(spark)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale).alias("v"), is_query.alias("asks"))
    usable = usable.where("vec_id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = usable.withColumn("v", F.transform("v", lambda x: F.floor(x))).distinct()
    sizes = usable.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    usable = usable.where(F.size("v") == (sizes["dim"] if sizes else 0))
    groups = one_per_vector(usable, k).checkpoint()
    square = F.aggregate(F.col("v").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)
    count, longest = groups.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not count or not sizes["dim"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pages = min(PAGES, -(-count // PAGE))
    centres = groups.select("v").orderBy(F.xxhash64("v", F.lit(seed)), "v").limit(pages).collect()
    tree = PageTree(lifted(np.array([r["v"] for r in centres]), longest), longest, np.random.default_rng(seed))
    empty = spark.sparkContext.broadcast(tree)  # bounded by PAGES

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = empty.value
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, len(b), 4096)):
            scores = lifted(matrix(batch.column(1)), longest) @ tree.centres.T
            page = scores.argmax(axis=1)
            far = between(scores[np.arange(len(page)), page], longest, longest)
            yield pa.RecordBatch.from_arrays([pa.array(page.astype(np.int32)), pa.array(far), *batch.columns], ["page", "far", "id", "v"])

    rows = groups.select("id", "v").mapInArrow(file, "page int, far double, id long, v array<long>").checkpoint()
    radius, size = np.zeros(pages), np.zeros(pages, np.int64)
    for r in rows.groupBy("page").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():
        radius[r["page"]], size[r["page"]] = r["far"], r["n"]
    tree.cover(radius + ROUNDING * longest, size)
    shared = spark.sparkContext.broadcast(tree)
    parts = np.maximum(1, -(-size // HELD))
    dealt = F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("page") + 1) if parts.max() > 1 else F.lit(1)
    rows = rows.select("page", F.pmod(F.xxhash64("id"), dealt).cast("int").alias("part"), F.lit(False).alias("asks"), "far", "id", "v", F.lit(None).cast("long").alias("least"))

    def ask(first: bool):
        def spots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = shared.value
            for batch in batches:
                found = []
                for i, (query, least) in enumerate(zip(matrix(batch.column(1)).astype(float), batch.column(2).to_pylist(), strict=True)):
                    near = tree.search(query, np.inf, PAGE)
                    if not first:
                        seen = {page for page, _ in near}
                        near = [x for x in tree.search(query, reach(query, least), np.inf) if x[0] not in seen]
                    found += [(page, part, away, i) for page, away in near for part in range(parts[page])]
                for some in (found[i:i + 4096] for i in range(0, len(found), 4096)):
                    page, part, away, at = zip(*some, strict=True)
                    at = pa.array(at)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(page, pa.int32()), pa.array(part, pa.int32()), pa.array([True] * len(at)), pa.array(away), *(c.take(at) for c in batch.columns)],
                        ["page", "part", "asks", "far", "id", "v", "least"])
        return spots

    def reach(query: np.ndarray, least: int | None) -> float:
        """How far a row can be that scores `least`."""
        if least is None:
            return np.inf
        return float(between(np.float64(least), np.sqrt(query @ query), longest)) + ROUNDING * (longest + np.sqrt(query @ query))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Holds one part of a page at a time; its rows come first, then its queries."""
        here, held, page = None, [], None
        for batch in batches:
            spot = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(1).to_numpy() << 1 | batch.column(2).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(spot, prepend=-1, append=-1))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                run = batch.slice(start, end - start)
                if spot[start] >> 1 != here:
                    here, held, page = spot[start] >> 1, [], None
                if not spot[start] & 1:
                    held.append(run)
                elif held:
                    page = page or pa.Table.from_batches(held).sort_by("id").combine_chunks()
                    yield from compare(page, run)

    def compare(page: pa.Table, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, far, ids = matrix(page["v"].combine_chunks()), page["far"].to_numpy(), page["id"].to_numpy()
        for start in range(0, len(asked), 128):
            some = asked.slice(start, 128)
            queries, away, least = matrix(some.column(5)), some.column(3).to_numpy(), some.column(6)
            slack = np.array([reach(q.astype(float), x) for q, x in zip(queries, least.to_pylist(), strict=True)])
            near = np.flatnonzero((far >= (away - slack).min()) & (far <= (away + slack).max()))
            query, row, score = best_rows(queries, rows[near], k + 1)
            enough = score >= least.fill_null(-(1 << 63)).to_numpy()[query]
            yield pa.RecordBatch.from_arrays([some.column(4).take(pa.array(query[enough])), pa.array(ids[near][row[enough]]), pa.array(score[enough])], ["asked", "id", "score"])

    placed = "page int, part int, asks boolean, far double, id long, v array<long>, least long"

    def found(queries: DataFrame, first: bool) -> DataFrame:
        meeting = rows.unionByName(queries.select("id", "v", "least").mapInArrow(ask(first), placed))
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        together = meeting.repartition(tasks, "page", "part").sortWithinPartitions("page", "part", "asks", "far")
        return together.mapInArrow(rank, "asked long, id long, score long")

    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "v").join(groups.select("v", F.col("id").alias("asked")), "v").select("query_id", "asked")
    asked = groups.join(queries.select(F.col("asked").alias("id")).distinct(), "id", "left_semi").select("id", "v", F.lit(None).cast("long").alias("least"))
    near = best_found(found(asked, True), k + 1).checkpoint()
    bounds = near.where(F.col("place") == k + 1).select(F.col("asked").alias("id"), F.col("score").alias("least"))
    rest = found(asked.drop("least").join(bounds, "id", "left"), False)
    return neighbours_by_id(queries, groups, near.drop("place").unionByName(rest), k)


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest scores of every hundredth embedding among all embeddings."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
