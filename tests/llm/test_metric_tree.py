"""Exact search through the metric tree against ranking all rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lake_export.llm import metric_tree


def ranked(vectors, every: int, k: int) -> Counter:
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    want = Counter()
    for i, v in whole:
        if i % every == 0:
            near = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in whole if j != i)[:k]
            want.update((i, rank, j, -s) for rank, (s, j) in enumerate(near, 1))
    return want


@pytest.mark.parametrize(("page", "held"), [(1024, 32768), (20, 7)])
def test_matches_ranking_all_rows(spark, monkeypatch, page, held):
    monkeypatch.setattr(metric_tree, "PAGE", page)
    monkeypatch.setattr(metric_tree, "HELD", held)
    draw = np.random.default_rng(8)
    points = draw.normal(size=(12, 6)) * 5
    vectors = [(i, (points[i % 12] + draw.normal(size=6) * 0.1).tolist()) for i in range(600)]
    vectors += [(600 + i, vectors[0][1]) for i in range(40)] + [(640, [0.0] * 6), (641, [1e9] * 6)]
    odd = [(700, None), (701, [math.nan] * 6), (702, [1.0, None] * 3), (703, [1.0]), (704, [math.inf] * 6), (None, [1.0] * 6), vectors[0]]
    frame = spark.createDataFrame([(*r, 1, "x") for r in vectors + odd], "vec_id long, embedding array<double>, id int, page string")
    found = metric_tree.top_inner_products(frame, F.col("vec_id") % 20 == 0, k=5)
    assert Counter(map(tuple, found.collect())) == ranked(vectors, 20, 5)


def test_far_pages_are_passed_over():
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(200, 4))
    longest = float(np.sqrt((centres ** 2).sum(axis=1).max()))
    tree = metric_tree.PageTree(metric_tree.lifted(centres, longest), longest, draw)
    tree.cover(np.full(200, 0.01), np.ones(200, np.int64))
    query = centres[7]
    away = metric_tree.between(centres @ query, float(np.sqrt(query @ query)), longest)
    near = float(np.sort(away)[9])
    assert {page for page, _ in tree.search(query, near, np.inf)} == set(np.flatnonzero(away - 0.01 <= near).tolist())
    first = [page for page, _ in tree.search(query, np.inf, 5)]
    assert sorted(first) == sorted(np.argsort(away)[:5].tolist())


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert metric_tree.top_inner_products(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert metric_tree.top_inner_products(spark.createDataFrame([(1, [0.5])], schema), F.lit(True)).count() == 0
    two = metric_tree.top_inner_products(spark.createDataFrame([(1, [0.5]), (2, [-0.5])], schema), F.lit(True))
    assert sorted(map(tuple, two.collect())) == [(1, 1, 2, -262144), (2, 1, 1, -262144)]
