"""Corpus preparation against plain Python on small made-up rows: nulls, empty and long texts,
ties, repeated rows, and columns whose names the jobs use themselves."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lake_export.llm import (
    boilerplate,
    fingerprints,
    languages,
    mixing,
    near_duplicates,
    neighbours,
    personal_data,
    repeats,
    sentence_pieces,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, row string, id int, n int, span string"


def texts() -> list[tuple[int, str | None]]:
    draw = random.Random(1)
    say = lambda n, words="abcdefgh": " ".join("".join(draw.choices(words, k=3)) for _ in range(n))
    base, passage = say(120), say(40)
    changed = base.split()
    changed[60] = "other"
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, base), (5, base), (6, " ".join(changed)), (7, base.upper()), (8, "one two"),
            (9, "One two"), (10, say(50) + "\n" + passage), (11, passage + " " + say(50)), (12, "x " * 90), (13, say(30000)),
            (14, "é你好 \U0001F600 <|endoftext|> ab"), (4, base), (15, say(60))]
    return rows + [(20 + i, say(draw.randint(1, 80))) for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "fr"][k % 3], [None, "a", "b", "c"][k % 4], "r", k, 1, "s") for k, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_of(frame, *columns) -> Counter:
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def test_repeats_match_comparing_all_windows(docs):
    split = [(i, (t or "").encode().split()) for i, t in texts()]
    seen = Counter(tuple(w[s:s + 35]) for _, w in split for s in range(len(w) - 34))
    want = Counter()
    for i, w in split:
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for k in range(s, s + 35)}
        left = b" ".join(x for k, x in enumerate(w) if k not in gone)
        want[i, len(w), len(gone), hashlib.sha256(left).hexdigest()] += 1
    assert rows_of(repeats.drop_repeats(docs), "doc_id", "n_words", "n_removed", "kept_sha256") == want


@pytest.mark.parametrize("part", [near_duplicates.PART_SHINGLES, 150])
def test_near_duplicates_match_comparing_all_pairs(docs, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part)
    sets = []
    for i, t in texts():
        w = (t or "").lower().split()
        sets.append((i, {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())))
    root = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    want = Counter((i, len(s), root[i], root[i] == i) for i, s in sets)
    found = near_duplicates.near_duplicates(docs, words=3, percent=85)
    assert rows_of(found, "doc_id", "n_shingles", "component_id", "kept") == want


def test_pairs_just_at_the_threshold_are_found(spark):
    rows = []
    for pair in range(1000):  # 80 of 100 words are shared
        words = [f"w{pair}x{k}" for k in range(100)]
        rows += [(2 * pair, " ".join(words[:90])), (2 * pair + 1, " ".join(words[:80] + words[90:]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=80)
    assert found.where("not kept and component_id = doc_id - 1").count() >= 998


def test_texts_that_share_only_a_template_meet_key_by_key(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 2000)
    read = []
    plan = near_duplicates.comparisons
    monkeypatch.setattr(near_duplicates, "comparisons", lambda groups, classes: read.append(plan(groups, classes)) or read[-1])
    template = [f"t{k}" for k in range(46)]
    rows = [(i, " ".join(template + [f"w{i}x{k}" for k in range(54)])) for i in range(600)]  # 46 of 154 words are shared
    rows += [(1000 + i, rows[i][1] + " more") for i in range(0, 600, 10)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=80)
    want = Counter((i, i % 1000, i < 1000) for i, _ in rows)
    assert rows_of(found, "doc_id", "component_id", "kept") == want
    met = read[0].where("unit <> 0").count()
    assert 0 < met and read[0].count() < 660 * 660 * 100 / 2000  # fewer than parts against parts


def test_rows_that_share_an_id_link_what_each_is_like(spark):
    rows = [(3, "a b c d e"), (5, "A b c d e"), (5, "f g h i j"), (7, "f g h i j"), (7, ""), (7, "f g h i j"), (8, "k l m"), (9, None), (None, "k l m")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert rows_of(found, "doc_id", "component_id", "kept") == Counter(
        [(3, 3, True)] + [(5, 3, False)] * 2 + [(7, 3, False)] * 3 + [(8, 8, True), (9, 9, True), (None, None, True)])


def test_edited_fingerprints(docs):
    ordered = sorted((i, t or "") for i, t in texts())
    want = Counter()
    for k, (i, t) in enumerate(ordered):
        tail = len(t) // 4
        edited = t[:len(t) - tail] + ordered[(k + 1) % len(ordered)][1][:tail]
        want[i, len(t), hashlib.sha256(edited.encode()).hexdigest()] += 1
    found = fingerprints.compare_with_edits(docs)
    assert rows_of(found, "doc_id", "n_chars", "edited_sha256") == want
    prints = {r["doc_id"]: r["fingerprint"] for r in found.collect()}
    assert prints[4] == prints[5] != prints[6]


def test_short_texts_stay_alike_after_an_edit(spark):
    draw = random.Random(6)
    rows = [(n, "".join(draw.choices("abcdefghijklmnop ", k=n))) for n in range(20, 160)]
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and not [r["n_chars"] for r in found if r["near_edited"] == 0]


def test_winnowing_takes_the_rightmost_smallest():
    text = "".join(random.Random(2).choices("ab", k=500))
    hashes, positions = fingerprints.winnow(fingerprints.code_points(text))
    names = dict(zip(positions.tolist(), hashes.tolist(), strict=True))
    gram = fingerprints.GRAM
    for start in range(len(text) - fingerprints.GRAM - fingerprints.WINDOW + 2):
        inside = [p for p in names if start <= p < start + fingerprints.WINDOW]
        assert inside
        same = [p for p in range(inside[-1] + 1, start + fingerprints.WINDOW) if text[p:p + gram] == text[inside[-1]:inside[-1] + gram]]
        assert not same or names[inside[-1]] != min(names[p] for p in inside)


def test_tokens_and_pieces_match_the_libraries(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts())
    assert rows_of(token_counts.count_tokens(docs, f"{folder}/byte_bpe_50k.json"), "doc_id", "n_bytes", "n_tokens") == want
    library = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    encoded = sentence_pieces.encode_pieces(docs, f"{folder}/piece_bpe_32k.model")
    assert Counter((r["doc_id"], tuple(r["piece_ids"])) for r in encoded.collect()) == Counter((i, tuple(library.encode(t or ""))) for i, t in texts())
    assert rows_of(sentence_pieces.decode_pieces(encoded, f"{folder}/piece_bpe_32k.model")) == rows_of(docs.select("doc_id", F.coalesce("text", F.lit(""))))


def test_neighbours_match_ranking_all_rows(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [1.0, None] * 4)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5, searched=99)
    usable = [(i, np.array(v)) for i, v in vectors[:340]]
    want = Counter()
    for i, v in usable:
        if i % 20 == 0:
            near = sorted((-float((v * w).sum()), j) for j, w in usable if j != i)[:5]
            want.update((i, rank, j, round(-s, 9)) for rank, (s, j) in enumerate(near, 1))
    assert Counter((r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in found.collect()) == want


def test_neighbours_settle_ties_by_id_and_find_most(spark):
    draw = np.random.default_rng(4)
    bits = draw.integers(0, 2, size=(240, 8)).astype(float)
    found = neighbours.nearest_neighbours(spark.createDataFrame(list(enumerate(bits.tolist())), "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    want = Counter()
    for i in range(0, 240, 20):
        near = sorted((-float(bits[i] @ bits[j]), j) for j in range(240) if j != i and bits[j].any())[:20]
        want.update((i, rank, j, -s) for rank, (s, j) in enumerate(near, 1) if bits[i].any())
    assert rows_of(found, "query_id", "rank", "vec_id", "score") == want
    spread = draw.normal(size=(4000, 32))
    found = neighbours.nearest_neighbours(spark.createDataFrame(list(enumerate(spread.tolist())), "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0)
    near = {(i, int(j)) for i in range(0, 4000, 100) for j in [j for j in np.argsort(-spread @ spread[i]) if j != i][:20]}
    assert len(near & {(r["query_id"], r["vec_id"]) for r in found.collect()}) >= 0.9 * len(near)


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 60), [None, "a", "b", "c"][i % 4]) for i in range(800)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    first = rows_of(mix, "doc_id", "size", "taken")
    assert all(taken <= 3 * size for _, size, taken in first)
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) < 60
    assert first == rows_of(mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")), "doc_id", "size", "taken")


def test_boilerplate_keeps_one_copy(spark):
    rows = [(i, f"own {i}\n menu \nrare {i // 3}", f"s{i}") for i in range(12)] + [(50, None, "s1"), (51, "", None)]
    found = {r["doc_id"]: r for r in boilerplate.drop_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0]["text"] == rows[0][1] and found[5]["text"] == "own 5\nrare 1" and found[5]["n_removed"] == 1
    assert found[50]["text"] is None and found[51]["text"] == ""


def test_mixed_language_spans(spark):
    draw = random.Random(5)
    say = lambda parts, n: " ".join("".join(draw.choices(parts, k=3)) for _ in range(n))
    one, two = ["ba", "lo", "mi"], ["zur", "ekt", "ong"]
    rows = [(i, say(one if i % 2 else two, 40), "xx" if i % 2 else "yy") for i in range(60)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, say(one, 30) + " " + say(two, 20)), (2, None), (3, "12 !"), (4, say(two, 5))]
    found = {r["doc_id"]: r for r in languages.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [s["lang"] for s in found[1]["spans"]] == ["xx", "yy"] and found[1]["lang_pred"] in ("xx", "yy")
    assert found[2]["lang_pred"] == found[3]["lang_pred"] == "und" and found[4]["lang_pred"] == "yy"


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b@c.example.org or +1 (304) 555-3522, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "nothing")], "doc_id long, text string"))
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in spans[1].split(","))] == [
        "a.b@c.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (304) 555-3522"]
    assert spans[2] == spans[3] == ""


def test_personal_data_in_other_formats(spark):
    # Made-up numbers and addresses.
    draw = random.Random(13)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    rows = []
    for i in range(400):
        card = next(c for c in iter(lambda: digits(16), None) if personal_data.luhn(c))
        rows.append((i, f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} or pay {card} now, host 10.0.{i % 256}.1 on 2026-01-{10 + i % 20} 12, no {digits(10)}"))
    asked = [(1000 + i, f"call {digits(3)}-{digits(3)}-{digits(4)} or write") for i in range(50)]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows + asked, "doc_id long, text string")).collect()}
    assert sum(found[i]["n_added"] == 1 and found[i]["spans"] == "phone:5:17" for i, _ in asked) >= 45
    assert sum(found[i]["n_added"] for i, _ in rows) <= 4 and all(found[i]["n_phone"] == found[i]["n_card"] == found[i]["n_ip"] == 1 for i, _ in rows)


def test_trees_learn_from_every_example(spark, monkeypatch):
    # Made-up phone numbers: each row has fourteen examples, and one row in four is held out.
    learned = []

    def fit(self, examples):
        learned.append(examples.agg({"weight": "sum"}).first()[0])
        raise InterruptedError

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", fit)
    rows = spark.range(20000).selectExpr("id doc_id", "concat('call +1 304 555-', 1000 + id % 9000, ' or +44 20 7946 ', 1000 + id % 9000) text")
    with pytest.raises(InterruptedError):
        personal_data.find_personal_data(rows)
    assert 0.7 < learned[0] / (20000 * 14) < 0.8


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def test_strict_spans_match_plain_patterns_in_linear_time():
    draw = random.Random(14)
    for _ in range(3000):
        text = "".join(draw.choices("a1.@-+ 25é", k=draw.randint(0, 40)))
        want = [(0, *m.span()) for m in re.finditer(STRICT["email"], text)]
        want += [(1, *m.span()) for m in re.finditer(STRICT["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.strict_spans(text) if s[0] < 2] == want
    for long in ("a" * 10**6 + "@ .", "1" * 10**6 + ". @", "a@" * 300000, "1." * 300000, "+1" * 300000):
        start = time.monotonic()
        spans = personal_data.strict_spans(long)
        sum(1 for _ in personal_data.candidates(long, spans))
        assert time.monotonic() - start < 20


def test_columns_may_share_the_names_that_jobs_use(spark):
    names = ["_drop", "_id", "_copies", "_copy", "line", "row", "copies"]
    rows = [(i, f"own {i}\nmenu", f"s{i}", *([i] * len(names))) for i in range(12)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    kept = boilerplate.drop_spread_lines(frame)
    assert kept.where("text = concat('own ', doc_id)").count() == 11 and set(names) <= set(kept.columns)
    assert mixing.take_mix(frame).columns == frame.columns and mixing.take_mix(frame).where("_copy <> doc_id").count() == 0


def test_empty_tables(spark, docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    model = languages.fit_languages(none)
    for frame in (repeats.drop_repeats(none), near_duplicates.near_duplicates(none), fingerprints.compare_with_edits(none), mixing.take_mix(none),
                  boilerplate.drop_spread_lines(none), personal_data.find_personal_data(none), languages.identify_languages(none, model),
                  token_counts.count_tokens(none, f"{folder}/byte_bpe_50k.json"), sentence_pieces.encode_pieces(none, f"{folder}/piece_bpe_32k.model"),
                  neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert frame.count() == 0
