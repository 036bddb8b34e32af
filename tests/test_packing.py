"""Archives of bounded size, and the history of keys as periods."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from lake_export.operators.packing import pack_table, read_packed_table
from lake_export.operators.periods import validity_periods

DAY = [dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=9 * k) for k in range(20)]


def test_packs_are_bounded_and_hold_each_row_once(spark, tmp_path):
    draw = random.Random(3)
    # One large partition, many small ones, a row larger than a pack, repeated rows, nulls and odd names.
    rows = [(i, "large", draw.randbytes(300).hex(), DAY[i % 20]) for i in range(600)]
    rows += [(i, f"n/{i}" + "x" * (i % 2 * 120), None, None) for i in range(30)]
    rows += [(7, None, draw.randbytes(60_000).hex(), DAY[1]), (8, "ü=%", "", DAY[2]), (8, "ü=%", "", DAY[2])]
    table = spark.createDataFrame(rows, "id long, name string, bio string, at timestamp")
    limit = 50_000
    archives = pack_table(spark, table, f"{tmp_path}/w", "20260101000000", max_bytes=limit).cache()
    back = read_packed_table(spark, archives, table.schema, f"{tmp_path}/back").collect()
    assert Counter(tuple(r)[:4] for r in back) == Counter(tuple(r) for r in table.collect())

    sizes = {r["partition"]: r["archive_bytes"] for r in archives.collect()}
    held = Counter(r["pack"] for r in back)
    assert set(held) == set(sizes) and all(size <= limit or held[pack] == 1 for pack, size in sizes.items())
    assert max(sizes.values()) > limit and len(sizes) <= 1 + 2 * sum(sizes.values()) / limit
    assert all(os.path.getsize(r["archive_path"].removeprefix("file:")) == r["archive_bytes"] for r in archives.collect())


def test_periods_match_walking_each_history(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(12), draw.choice(DAY), draw.choice(["a", "b", None]), draw.choice([1, None])) for _ in range(200)]
    rows += [(99, day, None, None) for day in DAY] + rows[:30]
    want = []
    for key in {r[0] for r in rows}:
        versions = {}
        for _, at, name, age in (r for r in rows if r[0] == key):
            # Nulls are the smallest of equals.
            versions[at] = max(versions.get(at, (name, age)), (name, age), key=lambda v: (v[0] is not None, v[0] or "", v[1] is not None))
        periods = []
        for at in sorted(versions):
            if not periods or periods[-1][1] != versions[at]:
                periods.append((at, versions[at]))
        ends = [at for at, _ in periods[1:]] + [None]
        want += [(key, start.timestamp(), end and end.timestamp(), *values) for (start, values), end in zip(periods, ends)]
    table = spark.createDataFrame(rows, "id long, updated_at timestamp, name string, age int")
    found = validity_periods(table, values=("name", "age")).selectExpr("id", "double(valid_from)", "double(valid_to)", "name", "age")
    assert Counter(tuple(r) for r in found.collect()) == Counter(want)
    assert validity_periods(table.limit(0), values=("name", "age")).count() == 0
