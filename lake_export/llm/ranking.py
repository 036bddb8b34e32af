"""Parts that searches among vectors share: equal vectors as one, the best rows for many queries
at once, and results with ties settled by id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = (1 << 63) - 1


def matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten().to_numpy(zero_copy_only=False)).reshape(len(vectors), -1)


def best_rows(queries: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the `most` rows with the largest inner products for each query,
    best first; among equal scores the earlier row comes first, so give the rows in order of id.

    A matrix product finds the candidates. Its sums can differ in the last bits between equal
    pairs, so whatever lies within its rounding of the last place is scored again, pair by pair.
    Whole numbers give exact whole scores, or the limits of a long where one lies beyond.
    """
    most = min(most, len(rows))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, rows.dtype))]
    real = rows.astype(float)
    reach = np.sqrt((real * real).sum(axis=1).max()) if most else 0.0
    for start in range(0, len(queries) if most else 0, 128):
        some = queries[start:start + 128]
        rough = some.astype(float) @ real.T
        last = np.partition(rough, len(rows) - most, axis=1)[:, len(rows) - most]
        norms = np.sqrt((some.astype(float) ** 2).sum(axis=1))
        slack = 4 * np.finfo(float).eps * rows.shape[1] * reach * norms
        query, row = np.nonzero(rough >= (last - slack)[:, None])
        wide = rows.dtype.kind == "i" and reach * norms.max() >= 2.0 ** 62
        score = np.concatenate([pair_scores(some[query[i:i + 65536]], rows[row[i:i + 65536]], wide) for i in range(0, len(query), 65536)])
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < most
        found.append((query[kept] + start, row[kept], score[kept]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def pair_scores(a: np.ndarray, b: np.ndarray, wide: bool) -> np.ndarray:
    if not wide:
        return (a * b).sum(axis=1)
    return np.array([max(-LONGEST, min(LONGEST, s)) for s in (a.astype(object) * b.astype(object)).sum(axis=1)], np.int64)


def one_per_vector(vectors: DataFrame, k: int) -> DataFrame:
    """(id, v, ids) of each different `v` in `vectors` (vec_id, v): its k + 1 smallest ids, which is
    all that a search for k neighbours can return, and the smallest of them."""
    by_id = Window.partitionBy("v").orderBy("vec_id")
    few = vectors.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    return few.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(F.col("ids")[0].alias("id"), "v", "ids")


def best_found(pairs: DataFrame, most: int, row: str = "id") -> DataFrame:
    """The `most` best rows of each `asked` in (asked, `row`, score), with their place from 1."""
    nearest = Window.partitionBy("asked").orderBy(F.desc("score"), row)
    return pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= most)


def neighbours_by_id(queries: DataFrame, groups: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: the `k` best rows other than itself for each query.

    `queries` (query_id, asked) names each query's vector by the id in `groups`; `pairs` (asked, id,
    score) has the k + 1 best different vectors for each, or more.
    """
    found = best_found(pairs, k + 1).drop("place").join(groups.select("id", "ids"), "id").select("asked", F.explode("ids").alias("vec_id"), "score")
    found = best_found(found, k + 1, "vec_id")
    lists = found.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))  # k + 1 at most
    own = queries.select("query_id", "asked").join(lists, "asked").select(
        "query_id", F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("found"))
    return own.select("query_id", F.posexplode("found").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")
