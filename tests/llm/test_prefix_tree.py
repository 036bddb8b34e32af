"""The prefix trie, running totals and list places against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lake_export.llm import ordered, prefix_tree


def trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = Counter()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = members[node[:-1]][0] if node else None
        rows[convs[0], len(node), parent, len(convs), children, leaves, saved, hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize("short", [ordered.SHORT, 5])
def test_trie_matches_plain_python(spark, monkeypatch, short):
    monkeypatch.setattr(ordered, "SHORT", short)
    draw = random.Random(10)
    # Made-up chat turns.
    conversations = {i: [(draw.choice(["user", "bot"]), draw.choice(["hi", "é?", ""])) for _ in range(draw.randint(1, 5))] for i in range(90)}
    conversations[200] = [("user", "hi")] * 300
    rows = [(c, None if k == 0 and c % 2 else k, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "lost", 2)], "conv_id long, turn long, role string, text string, depth int")
    conversations |= {300: [], 301: []}
    found = prefix_tree.prefix_tree(frame.repartition(5), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert Counter(map(tuple, found.collect())) == trie(conversations)


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_running_totals_cross_tasks(spark):
    draw = random.Random(11)
    rows = [(draw.choice([-5, 1, 2, 2, 2, 9]), i, draw.choice([3, -4, 2**62])) for i in range(500)]
    found = ordered.running_totals(ordered.in_order(spark.createDataFrame(rows, "g long, i long, v long"), "g", "i"), ["g"], {"total": F.col("v")})
    totals, want = Counter(), set()
    for g, i, v in sorted(rows):
        totals[g] = (totals[g] + v + 2**63) % 2**64 - 2**63
        want.add((g, i, v, totals[g]))
    assert set(map(tuple, found.collect())) == want


def test_places_in_lists(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SHORT", 20)
    ids = random.Random(12).sample(range(10**9), 900)
    lists = [ids[:700], ids[700:899], ids[899:]]
    links = [(x, before) for one in lists for x, before in zip(one, [None, *one], strict=False)]
    found = ordered.list_places(spark.createDataFrame(links, "id long, before long"))
    assert dict(map(tuple, found.collect())) == {x: place for one in lists for place, x in enumerate(one)}
