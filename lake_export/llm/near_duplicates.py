"""Near-duplicate documents: MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of sketches (`SIDE` each, of `ROWS` minhashes) give SIDE * SIDE table keys,
one for each pair, so a document needs 2 * SIDE * ROWS minhashes instead of SIDE * SIDE * 2 * ROWS.
Documents that meet under a key form candidate groups. There their full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.llm.components import connected_components
from lake_export.llm.textarrays import LOWER, MASK, mix, powers, split_words, text_slices
from lake_export.session import checkpoint_dir, ensure_shipped
from lake_export.sources.tables import read_table

SIDE = 16
ROWS = 4
PART_SHINGLES = 3_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit hashes of the runs of `words` words of each text, A-Z lower-cased, and where
    each text's set begins. A text with fewer words is one run; one without words has none."""
    found = split_words(LOWER[data], offsets)
    h = found.hash
    first = found.first
    counts = np.diff(first)
    runs = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for i in range(words):
        runs = runs * np.uint64(0xD1342543DE82EF95) + h[i:i + len(runs)]
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(text[:len(runs)] == text[words - 1:]) if len(runs) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < words))
    single = [int(sum((int(x) + 1) * pow(0xD1342543DE82EF95, i + words, 1 << 64) for i, x in enumerate(h[first[t]:first[t + 1]])) & MASK) for t in short]
    runs = mix(np.concatenate([runs[whole], np.array(single, np.uint64)]))
    text = np.concatenate([text[whole], short])
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def sketches(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """2 * SIDE sketches of each non-empty set, each a hash of ROWS minhashes."""
    out = np.zeros((len(first) - 1, 2 * SIDE), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for k, factor in enumerate(powers(0x9E6C63D0876A9A47, 2 * SIDE * ROWS + 1)[1:]):
            turned = sets * factor
            turned ^= turned >> np.uint64(31)
            turned *= np.uint64(0xBF58476D1CE4E5B9)
            out[full, k // ROWS] = out[full, k // ROWS] * np.uint64(0xD1342543DE82EF95) + np.minimum.reduceat(turned, first[full])
    return mix(out)


def linked_roots(sets: list[np.ndarray], ids: np.ndarray, other: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """(id, id) links that connect all sets whose likeness reaches `percent`. `other` splits the
    sets in two halves; if it isn't all False, only links between the halves count.

    A search from set to set: each looks up, by shingle, only sets that no search has reached.
    """
    sizes = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    own = np.split(flat, np.cumsum(sizes)[:-1])
    order = np.argsort(flat, kind="stable")
    holders, at = owner[order], np.searchsorted(flat[order], np.arange(len(names) + 1))
    unseen = np.ones(len(sets), bool)
    left = kept = len(sets)
    halves = bool(other.any())
    for start in range(len(sets)):
        if not unseen[start]:
            continue
        unseen[start] = False
        left -= 1
        queue = [start]
        while queue and left:
            i = queue.pop()
            if left < 0.7 * kept:  # forget the sets that were reached
                stays = unseen[holders]
                at = np.concatenate([[0], np.cumsum(stays)])[at]
                holders, kept = holders[stays], left
            spans = [holders[at[x]:at[x + 1]] for x in own[i].tolist()]
            shared = np.bincount(np.concatenate(spans), minlength=len(sets))
            near = (100 * shared >= percent * (sizes + sizes[i] - shared)) & unseen
            if halves:
                near &= other != other[i]
            for j in np.flatnonzero(near).tolist():
                unseen[j] = False
                left -= 1
                queue.append(j)
                yield int(ids[i]), int(ids[j])


def table_keys(classes: DataFrame) -> DataFrame:
    """id, key: the table keys of `classes` (id, sketches). A key can only be shared where both of
    its halves are, so keys of other halves are left out."""
    halves = classes.select("id", F.posexplode("sketches").alias("slot", "value"))
    shared = halves.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    halves = halves.join(shared, ["slot", "value"]).groupBy("id").agg(F.collect_list(F.struct("slot", "value")).alias("h"))
    keys = halves.select("id", "h", F.explode(F.filter("h", lambda x: x["slot"] < SIDE)).alias("one"))
    return keys.select("id", "one", F.explode(F.filter("h", lambda x: x["slot"] >= SIDE)).alias("two")).select("id", F.xxhash64("one", "two").alias("key"))


def comparisons(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts to compare in each task (root, unit, low, high): part, id.

    A group (node, root) of candidates is one task if it fits. A larger one is compared in the way
    that reads fewer shingles: cut into parts, where every part meets itself and every other part
    once, or key by key, so that texts meet only those they share a key with. Texts that have
    little but a template in common form large groups with few shared keys; many copies with small
    changes share nearly all.
    """

    def cut(members: DataFrame) -> DataFrame:
        sizes = members.groupBy("root", "unit").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
        return members.join(sizes, ["root", "unit"])

    def cost(members: DataFrame, name: str) -> DataFrame:
        return members.groupBy("root").agg(F.sum(F.col("n_shingles") * F.col("parts")).alias(name))

    whole = cut(groups.join(classes, groups["node"] == classes["id"]).select("root", F.lit(0).cast("long").alias("unit"), "id", "n_shingles"))
    large = whole.where("parts > 1").select("root", "id", "n_shingles").checkpoint()
    keyed = table_keys(classes.join(large.select("id"), "id")).checkpoint()
    # Keys that the same texts share need only one task.
    same = keyed.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    units = same.where("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key")
    keyed = cut(keyed.join(units, "key").join(large, "id").select("root", F.col("key").alias("unit"), "id", "n_shingles"))
    sparse = cost(keyed, "by_key").join(cost(whole.where("parts > 1"), "by_part"), "root").where("by_key < by_part").select("root").checkpoint()
    members = whole.join(sparse, "root", "left_anti").unionByName(keyed.join(sparse, "root", "left_semi"))
    members = members.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        F.least("part", p).alias("low"), F.greatest("part", p).alias("high")))
    return members.select("root", "unit", "part", "id", F.explode(meets).alias("task")).select("root", "unit", "task.low", "task.high", "part", "id")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of rows of `docs` (doc_id, text) whose sets of `words`-word shingles are alike:
    100 * shared >= percent * all, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept (whether
    that is the row's own). Null texts and texts without words are linked with nothing. Rows with a
    null doc_id get null component_id and are kept. Rows that share a doc_id are one document for
    linking: what one of them is like, the others join.

    Equal sets are one document from the start. `comparisons` says which texts meet in one task.
    """
    spark = docs.sparkSession
    ensure_shipped(spark)
    checkpoint_dir(spark)
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                sets, first = shingle_sets(data, offsets, words)
                sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(np.stack([sets, mix(sets ^ np.uint64(77))], axis=1), axis=0, dtype=np.uint64)])
                total = (sums[first[1:]] - sums[first[:-1]]).view(np.int64)
                flat = sketches(sets, first).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(np.diff(first)), pa.array(total[:, 0].copy()), pa.array(total[:, 1].copy()),
                     pa.ListArray.from_arrays(pa.array(np.arange(end - start + 1, dtype=np.int32) * 2 * SIDE), pa.array(flat))],
                    ["doc_id", "n_shingles", "sum", "sum2", "sketches"])

    rows = texts.mapInArrow(sketch, "doc_id long, n_shingles long, sum long, sum2 long, sketches array<long>").checkpoint()
    same = ["n_shingles", "sum", "sum2"]
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("sketches").alias("sketches"))
    # Copies only learn their class here and their group at the end, so no round of linking sees them.
    owners = rows.where("n_shingles > 0 and doc_id is not null").join(classes.drop("sketches"), same).select("doc_id", "id").distinct()
    homes = owners.groupBy("doc_id").agg(F.min("id").alias("home"), F.max("id").alias("last")).checkpoint()
    several = owners.join(homes.where("home < last"), "doc_id").select(F.col("id").alias("a"), F.col("home").alias("b"))

    keys = table_keys(classes)
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("key", "hub")
    groups = connected_components(keys.join(hubs, "key").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    members = comparisons(groups, classes)
    full = texts.join(members, texts["doc_id"] == members["id"]).select("root", "unit", "low", "high", "part", "id", "text")
    full = full.repartition("root", "unit", "low", "high").sortWithinPartitions("root", "unit", "low", "high", "id")

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(task: tuple, sets: list, ids: list, parts: list) -> pa.RecordBatch:
            other = np.array(parts) != task[2]
            links = list(linked_roots(sets, np.array(ids), other, percent)) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        now, sets, ids, parts = None, [], [], []
        for batch in batches:
            tasks = list(zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True))
            part, names = batch.column(4).to_pylist(), batch.column(5).to_pylist()
            for start, end, data, offsets in text_slices(batch.column(6)):
                found, first = shingle_sets(data, offsets, words)
                for i in range(start, end):
                    if tasks[i] != now:
                        if sets:
                            yield linked(now, sets, ids, parts)
                        now, sets, ids, parts = tasks[i], [], [], []
                    sets.append(found[first[i - start]:first[i - start + 1]].copy())
                    ids.append(names[i])
                    parts.append(part[i])
        if sets:
            yield linked(now, sets, ids, parts)

    links = full.mapInArrow(confirm, "a long, b long")
    roots = connected_components(links.union(several))
    groups = homes.join(roots, homes["home"] == roots["node"], "left").select("doc_id", F.coalesce("root", "home").alias("root"))
    return rows.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"), (F.coalesce("root", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by three-word shingles at a likeness of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)
