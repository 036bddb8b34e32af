"""Periodic runs against a search of every lag in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lake_export.llm import periodic_runs


def runs_by_every_lag(words: list[str], times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - lag + 1):
            if i < len(words) - lag and words[i] == words[i + lag]:
                start = i if start is None else start
            elif start is not None:
                length = i + lag - start
                # A stretch with a smaller period was found at that lag.
                if length >= max(least, times * lag) and not any(s <= start and start + length <= s + n for s, n, _ in found.values()):
                    found[start, lag] = (start, length, lag)
                start = None
    return sorted(found.values(), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def texts() -> list[str | None]:
    draw = random.Random(7)
    rows = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "a\tb c\n" * 20, "x " + "a a b " * 9 + "y", "a " * 3000]
    rows += ["é 你 " * 7 + "你 é " * 7, "one two three four five"]
    for _ in range(300):
        parts = []
        for _ in range(draw.randint(1, 4)):
            piece = draw.choices("abcdef"[:draw.randint(1, 6)], k=draw.randint(1, 12))
            parts += piece * draw.randint(1, 7) + piece[:draw.randint(0, len(piece))] + draw.choices("abcxyz", k=draw.randint(0, 5))
        rows.append(" ".join(parts))
    return rows


@pytest.mark.parametrize("together", [periodic_runs.TOGETHER, 50])
def test_runs_match_trying_every_lag(spark, monkeypatch, together):
    monkeypatch.setattr(periodic_runs, "TOGETHER", together)
    rows = [(i, t, "other", 1) for i, t in enumerate(texts())] + [(8, texts()[8], "other", 1), (None, "a " * 8, None, 2)]
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3))
    want = Counter()
    for i, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_every_lag(words)
        want[i, len(words), tuple(runs), collapsed(words, runs)] += 1
    assert Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in found.collect()) == want


def test_the_longest_run_is_reported(spark):
    rows = [(1, "a b " * 5 + "x " + "c d " * 5), (2, "x y"), (3, "q " * 7)]
    found = {r["doc_id"]: r for r in periodic_runs.run_report(periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert tuple(found[1])[1:6] == (2, 0, 10, 2, 5000) and tuple(found[3])[1:6] == (1, 0, 7, 1, 7000)
    assert tuple(found[2])[1:6] == (0, None, None, None, None)


def test_no_rows(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
