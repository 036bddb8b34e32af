"""Sorted tables over many tasks: running totals within groups of any size, and places in linked lists."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lake_export.session import checkpoint_dir, ensure_shipped

#: A linked list of up to so many elements is walked by the driver.
SHORT = 1 << 14


def in_order(rows: DataFrame, *order: str | Column) -> DataFrame:
    """`rows` sorted over all tasks, and kept that way on disk. A group of equal leading columns is
    dealt over as many tasks as its size asks for."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).checkpoint()


def running_totals(rows: DataFrame, group: list[str], values: dict[str, Column], xor: bool = False) -> DataFrame:
    """`rows` with running totals of whole numbers, from the start of each group to the row itself.

    `rows` comes from `in_order`, or from it through steps without a shuffle; `group` names the columns it was
    sorted by first (longs, never null). With `xor` the values are joined bit by bit, else added up.
    Each task totals its own part. What a group brings along from earlier tasks is then put on
    top, so that only one row for each task passes through the driver.
    """
    spark = rows.sparkSession
    ensure_shipped(spark)
    join, part = (np.bitwise_xor, np.bitwise_xor) if xor else (np.add, np.subtract)
    rows, names = rows.select("*", *(value.cast("long").alias(name) for name, value in values.items())), list(values)

    def totals(columns: list[np.ndarray], keys: np.ndarray, last: np.ndarray | None, carried: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Totals of a batch that follows a row with the key `last` and the totals `carried`."""
        v = np.stack(columns, axis=1)
        new = np.ones(len(v), bool)
        new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
        new[0] = last is None or bool((keys[0] != last).any())
        whole = join.accumulate(v, axis=0)
        start = np.maximum.accumulate(np.where(new, np.arange(len(v)), -1))
        base = part(whole, v)[np.maximum(start, 0)]
        base[start < 0] = 0
        out = part(whole, base)
        out[start < 0] = join(out[start < 0], carried)
        return out, new

    def read(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
        keys = [batch.column(name).to_numpy() for name in group]
        return [batch.column(name).to_numpy() for name in names], np.stack(keys, axis=1) if keys else np.zeros((len(batch), 0), np.int64)

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's first and last group, whether they are one, and the totals at its end."""
        first = last = None
        carried, groups = np.zeros(len(names), np.int64), 0
        for batch in batches:
            if len(batch):
                columns, keys = read(batch)
                out, new = totals(columns, keys, last, carried)
                first, last, carried, groups = keys[0] if first is None else first, keys[-1], out[-1], groups + int(new.sum())
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first.tolist()], pa.list_(pa.int64())), pa.array([last.tolist()], pa.list_(pa.int64())),
                                              pa.array([groups == 1]), pa.array([carried.tolist()])], ["part", "first", "last", "one", "total"])

    brought: dict[int, tuple[list[int], list[int]]] = {}
    last, carried = None, np.zeros(len(names), np.int64)
    narrow = rows.select(*group, *names).mapInArrow(ends, "part long, first array<long>, last array<long>, one boolean, total array<long>")
    for r in sorted(narrow.collect()):
        total = np.array(r["total"], np.int64)
        if r["first"] == last:
            brought[r["part"]] = last, carried.tolist()
            total = join(total, carried) if r["one"] else total
        last, carried = r["last"], total

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = brought.get(TaskContext.get().partitionId(), (None, [0] * len(names)))
        last, carried = None if last is None else np.array(last, np.int64), np.array(carried, np.int64)
        for batch in batches:
            if len(batch):
                columns, keys = read(batch)
                out, _ = totals(columns, keys, last, carried)
                last, carried = keys[-1], out[-1]
                kept = [batch.column(i) for i in range(batch.num_columns - len(names))]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c) for c in out.T)], batch.schema.names)

    return rows.mapInArrow(add, rows.schema)


def list_places(links: DataFrame) -> DataFrame:
    """(id, place) for the elements of linked lists, given as (id, before); place is 0 for the first
    element of a list, which has a null `before`.

    In each round an element leaves its list if its hash is less than those of both neighbours, about
    every third one, and hands on how far it stood behind the element before it. When `SHORT` elements
    are left the driver walks them; then the others return, last round first, each behind the one
    that was before it. Work is in proportion to the elements, in about 2.5 log n rounds.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    none = F.lit(None).cast("long")
    both = links.select("id", "before", none.alias("after")).unionByName(
        links.where("before is not null").select(F.col("before").alias("id"), none.alias("before"), F.col("id").alias("after")))
    left = both.groupBy("id").agg(F.max("before").alias("before"), F.max("after").alias("after"), F.lit(1).cast("long").alias("gap")).checkpoint()
    gone = []
    while left.count() > SHORT:
        rank: Callable[[str], Column] = lambda name, turn=len(gone): F.xxhash64(F.lit(turn), F.col(name))
        goes = F.coalesce((rank("id") < rank("before")) & (rank("id") < rank("after")) & F.expr("before is not null and after is not null"), F.lit(False))
        going = left.where(goes)
        gone.append(going.select("id", "before", "gap"))
        told = (left.where(~goes).select("id", "before", "after", "gap", none.alias("new_before"), none.alias("new_after"))
                .union(going.select("after", none, none, "gap", "before", none))
                .union(going.select("before", none, none, F.lit(0).cast("long"), none, "after")))
        left = told.groupBy("id").agg(
            F.coalesce(F.max("new_before"), F.max("before")).alias("before"), F.coalesce(F.max("new_after"), F.max("after")).alias("after"),
            F.sum("gap").alias("gap")).checkpoint()
    rest = {r["id"]: (r["before"], r["after"], r["gap"]) for r in left.collect()}
    found = []
    for start in [i for i, (before, *_) in rest.items() if before is None]:
        at, place = start, 0
        while at is not None:
            found.append((at, place))
            at = rest[at][1]
            place += rest[at][2] if at is not None else 0
    places = spark.createDataFrame(found, "id long, place long")
    for going in reversed(gone):
        known = places.select(F.col("id").alias("before"), "place")
        places = places.union(going.join(known, "before").select("id", F.col("place") + F.col("gap"))).checkpoint()
    return places
