"""Removing lines that many sites repeat (menus, notices, licence lines), keeping one copy of each.

Built from SQL functions only. A small HyperLogLog sketch per line estimates on how many sites
it stands; sketches of different tasks merge in the aggregation. Only lines near the threshold
are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.sources.tables import read_table

MIN_SITES = 10
SKETCH_ERROR = 0.1
#: Tasks that share the copies of one line in a join.
PARTS = 16


def _name(line: Column) -> Column:
    """A line's 64-bit hash without the blanks at its ends; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _named_lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("source").alias("site"), F.explode(F.split("text", "\n", -1)).alias("line")).select(
        "doc_id", "site", _name(F.col("line")).alias("line")).where("line is not null")


def _those_in(lines: DataFrame, chosen: DataFrame, how: str = "inner") -> DataFrame:
    """`lines` joined with `chosen` (one row per line). A line may stand in every document, so
    its copies are dealt over PARTS tasks, and the far fewer chosen lines go to each of them."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return lines.withColumn("_part", part).join(chosen.withColumn("_part", parts), ["line", "_part"], how).drop("_part")


def spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, error: float = SKETCH_ERROR) -> DataFrame:
    """Lines of `docs` (doc_id, source, text) that stand on `min_sites` sources or more: line
    (its hash) and keeper, the smallest doc_id that has it. Null sources don't count."""
    lines = _named_lines(docs)
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", error).alias("sites"), F.min("doc_id").alias("keeper"))
    likely = spread.where(F.col("sites") >= int(min_sites * (1 - 4 * error)))
    sure = F.col("sites") > min_sites * (1 + 4 * error)
    near = likely.where(~sure).select("line")
    exact = (_those_in(lines, near, "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("site").alias("exact")))
    return likely.join(exact, "line", "left").where(sure | (F.col("exact") >= min_sites)).select("line", "keeper")


def drop_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, error: float = SKETCH_ERROR) -> DataFrame:
    """`docs` with boilerplate lines left out of `text`, and n_lines and n_removed added.

    Every row stays, and a removed line stays in the document with the smallest doc_id that has
    it. Documents without boilerplate keep their text as it is, null and empty texts too (n_lines
    0 and 1). Rows with equal doc_ids are judged alike; a row without doc_id keeps its text.
    """
    spread = spread_lines(docs, min_sites, error)
    found = (_those_in(_named_lines(docs), spread).where("doc_id > keeper").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set("line").alias("_drop")))
    drop, lines = found["_drop"], F.split(docs["text"], "\n", -1)
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(drop, _name(x)), F.lit(False)))
    joined = docs.join(found, docs["doc_id"] == found["_id"], "left")
    own = [docs[f"`{c}`"] for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    total = F.when(docs["text"].isNull(), 0).otherwise(F.size(lines))
    return joined.select(
        *own, F.when(drop.isNull(), docs["text"]).otherwise(F.array_join(kept, "\n")).alias("text"),
        total.alias("n_lines"), F.when(drop.isNull(), 0).otherwise(total - F.size(kept)).alias("n_removed"))


def document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten sources or more repeat: doc_id, n_lines, n_removed, text."""
    return drop_spread_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
