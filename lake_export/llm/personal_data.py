"""Personal data in texts: mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns give spans that always count. Looser generators propose more, often overlapping
candidates. Boosted trees learn how such spans look and what stands around them: from the strict
matches, from the same numbers written in other ways (without a plus or country code, with other
separators), and from numbers that are something else. Candidates with a possible value that score above
a threshold set on held-out examples are added.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.session import checkpoint_dir, ensure_shipped
from lake_export.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
#: Each takes a number of steps in proportion to the text: a match starts where a run of digits does.
STRICT = {
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Anything around an at sign, and runs of digits with usual separators.
LOOSE_MAIL = re.compile(r"[^\s@<>(),;:\"]{1,64}@[^\s@<>(),;:\"]{1,255}")
LOOSE_NUMBER = re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ().\-/]{0,3}[0-9]){6,22}(?![0-9])")
DATE = re.compile(r"(?:19|20)[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{2}")
SEPARATORS = ("-", ".", " ", "/")
PRECISION = 0.98
#: Thresholds that are tried between 0 and 1.
STEPS = 10000
SPAN = "struct<kind:int,start:int,end:int>"


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """Whether the value is possible, whatever its format."""
    if kind == "email":
        return bool(MAIL_HOST.fullmatch(found.rpartition("@")[2]))
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in found.split(".")]
        return len(parts) == 4 and all(len(part) <= 3 and part.isdecimal() and int(part) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap. From each at sign the name is read backwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        name = MAIL_NAME.match(text[done:at][::-1]).end() if at > done else 0
        host = MAIL_HOST.match(text, at + 1) if name else None
        if host:
            yield at - name, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of valid strict matches, by kind and start."""
    spans = [(0, start, end) for start, end in mail_spans(text)]
    kinds = [k for k, mark in ((1, "."), (2, ""), (3, "+")) if mark in text]
    return spans + [(k, m.start(), m.end()) for k in kinds for m in STRICT[KINDS[k]].finditer(text) if valid(KINDS[k], m[0])]


def other_ways(kind: int, found: str, turn: int) -> list[str]:
    """The same card or phone number as others might write it."""
    groups, between = re.findall("[0-9]+", found), SEPARATORS[turn % len(SEPARATORS)]
    if kind == 2:
        digits = "".join(groups)
        return [between.join(digits[i:i + 4] for i in range(0, len(digits), 4))]
    if kind == 3 and len(groups) > 2:
        local = groups[1:] if sum(map(len, groups[1:])) >= 9 else groups
        return [found[1:], between.join(groups), between.join(local), f"({local[0]}) {between.join(local[1:])}"]
    return []


def look(kind: int, found: str, before: str, after: str) -> list[float]:
    """Format and context of a span."""
    groups = re.findall("[0-9]+", found)
    return list(map(float, [
        kind, len(found), sum(map(len, groups)), len(groups), max(map(len, groups), default=0), found.count("."), found.count("-"), found.count(" "),
        found[0] == "+", "(" in found, found.count("/"), before[-1:].isalnum(), after[:1].isalnum(), before[-1:].isspace() or not before,
        after[:1].isspace() or not after, before.rstrip()[-1:] in (":", "=", "#"), sum(map(str.isdigit, before + after)), sum(map(str.isupper, found)),
    ]))


def candidates(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, list[float], float | None]]:
    """(kind, start, end, features, label) of examples and of loose matches to be judged, whose label is None.

    Examples for a kind are strict spans and the other ways to write them (start -1), against it
    strict spans of other kinds, dates and bare digits."""
    context = lambda start, end: (text[max(0, start - 12):start], text[end:end + 12])
    for kind, start, end in strict:
        yield kind, start, end, look(kind, text[start:end], *context(start, end)), 1.0
        for found in other_ways(kind, text[start:end], start):
            yield kind, -1, -1, look(kind, found, *context(start, end)), 1.0
        for wrong in {1, 2, 3} - {kind} if kind else ():
            yield wrong, -1, -1, look(wrong, text[start:end], *context(start, end)), 0.0
    taken = sorted((start, end) for _, start, end in strict)
    starts = [start for start, _ in taken]
    reach = list(itertools.accumulate((end for _, end in taken), max))

    def free(match: re.Match) -> bool:
        before = bisect.bisect_left(starts, match.end())
        return not before or reach[before - 1] <= match.start()

    loose = [(0, m) for m in LOOSE_MAIL.finditer(text) if free(m)] if "@" in text else []
    loose += [(kind, m) for m in LOOSE_NUMBER.finditer(text) if free(m) for kind in (1, 2, 3)]
    for kind, m in loose:
        if valid(KINDS[kind], m[0]):
            other = kind > 0 and (m[0].isdecimal() or bool(DATE.search(m[0])))
            yield kind, m.start(), m.end(), look(kind, m[0], *context(m.start(), m.end())), 0.0 if other else None


def written(spans: str) -> Column:
    """kind:start:end of sorted spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Personal data in each row of `docs` (doc_id, text): doc_id, n_email, n_ip, n_card, n_phone (strict
    matches), base_sha256 (of the strict spans as kind:start:end, in code points, comma-joined),
    spans (all spans, written likewise) and n_added.

    The trees learn from the examples of all rows; a quarter of the rows is held out. A span is added if it overlaps no strict span, has a possible
    value and scores above the lowest threshold at which `precision` of the held-out examples are
    right; where that can't be reached or learned, none is added. Null texts count as empty, repeated
    rows are rows of their own, an empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_shipped(spark)
    checkpoint_dir(spark)
    schema = f"doc_id long, strict array<{SPAN}>, base_sha256 string, loose array<struct<kind:int,start:int,end:int,features:array<double>,label:double>>"
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    loose = pa.struct([*span, pa.field("features", pa.list_(pa.float64())), pa.field("label", pa.float64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.slice(start, 512)
                strict, names, more = [], [], []
                for text in batch.column(1).to_pylist():
                    spans = strict_spans(text)
                    strict.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans])
                    names.append(hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans).encode()).hexdigest())
                    more.append([dict(zip(("kind", "start", "end", "features", "label"), c, strict=True)) for c in candidates(text, spans)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(strict, pa.list_(span)), pa.array(names, pa.string()), pa.array(more, pa.list_(loose))],
                    ["doc_id", "strict", "base_sha256", "loose"])

    found = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").mapInArrow(scan, schema)
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    proposed = found.select("row", F.explode("loose").alias("c")).select("row", "c.*")
    chosen = _choose(proposed, precision)
    if chosen is None:
        rows = found.withColumn("more", F.lit(None).cast(f"array<{SPAN}>"))
    else:
        rows = found.join(chosen, "row", "left")
    every = F.array_sort(F.concat("strict", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))))
    counts = [F.expr(f"cast(size(filter(strict, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return rows.withColumn("every", every).select(
        "doc_id", *counts, "base_sha256", written("every").alias("spans"), (F.size("every") - F.size("strict")).alias("n_added"))


def _choose(proposed: DataFrame, precision: float) -> DataFrame | None:
    """Spans to add to each row (row, more), or None if there is nothing to learn from."""
    # Examples that look the same are one row with their number.
    looks = proposed.where("label is not null").groupBy("features", "label", (F.pmod(F.xxhash64("row"), F.lit(4)) == 0).alias("held")).agg(
        F.count("*").alias("n")).checkpoint()
    sizes = {r["label"]: r["n"] for r in looks.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if min(sizes.get(0.0, 0), sizes.get(1.0, 0)) < 20:
        return None
    vector = array_to_vector("features").alias("x")
    # Both labels weigh the same in all.
    share = F.col("n") * (sum(sizes.values()) / 2) / F.when(F.col("label") == 1, sizes[1.0]).otherwise(sizes[0.0])
    examples = looks.select(vector, "label", "held", share.alias("weight"))
    model = GBTClassifier(featuresCol="x", labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=3).fit(examples.where("not held"))
    score = vector_to_array("probability")[1]
    held = model.transform(examples.where("held")).groupBy(F.floor(score * STEPS).alias("step")).agg(
        F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("right")).toPandas().sort_values("step", ascending=False)
    good = held["step"][held["right"].cumsum() >= precision * held["all"].cumsum()]
    if not len(good):
        return None
    loose = proposed.where("label is null").select("row", "kind", "start", "end", vector)
    added = model.transform(loose).withColumn("p", score).where(F.col("p") >= max(0.5, float(good.min()) / STEPS))
    best = added.groupBy("row", "start", "end").agg(F.max_by("kind", "p").alias("kind"))
    return best.groupBy("row").agg(F.collect_list(F.struct(F.col("kind"), F.col("start"), F.col("end"))).alias("more"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
