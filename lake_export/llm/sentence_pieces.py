"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

One pass over a word visits every vocabulary piece that ends at each character, longest first
(the automaton's output links), and relaxes the best way to reach that character:

* Unigram files: the path with the highest sum of piece scores.
* Merge-order files (whole scores, the earliest merge highest): the piece after which the word so far is split
  as the merges would split it. A split is right exactly if each two neighbours in it stay
  as they are when merged alone, so one look at the last piece before is enough, and exactly
  one piece passes at each character.

Both give the ids of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from lake_export.session import ensure_shipped
from lake_export.sources.tables import read_table

SPACE = "▁"
#: Words, and twice as many pairs of pieces, that a worker remembers before the older half of
#: what it knows makes way; what was used since then stays.
REMEMBERED = 1 << 17
ENCODED = "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean"


class PieceCoder:
    """Encoder and decoder for the content of a .model file."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(size)]
        self.score = {names[i]: library.get_score(i) for i in range(size) if not special[i] and not library.is_byte(i)}
        self.ids = {name: i for i, name in enumerate(names)}
        self.names, self.unknown = names, library.unk_id()
        self.bytes = [self.ids.get(f"<0x{b:02X}>") if library.is_byte(self.ids.get(f"<0x{b:02X}>", 0)) else None for b in range(256)]
        self.by_merges = all(score == int(score) for score in self.score.values())
        self.lowest = min(self.score.values()) - 10
        self.raw = [b"" if special[i] else bytes([int(n[3:5], 16)]) if library.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.raw[self.unknown] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        for piece in self.score:
            self.automaton.add_word(piece, (piece, len(piece), [{}, {}]))
        self.automaton.make_automaton()
        probe = "  a ﬁ  b ½\té\n "
        self.plain = library.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        # No piece holds a space after another character or a line end, so words are encoded apart.
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.score)
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else r"(?s).+")
        self.known: dict[str, tuple[int, ...]] = {}
        self.before: dict[str, tuple[int, ...]] = {}
        self.pairs = 0

    def merged(self, text: str) -> list[str]:
        """Join neighbours, best piece first and leftmost among equals, until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            score, i = max(joined)
            if score == -np.inf:
                break
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]
        return parts

    def split_by_merges(self, word: str) -> list[str]:
        """`last` has the piece that ends at each character, empty for a character without one."""
        last, done = [""], 0
        for end, (piece, size, after) in self.automaton.iter(word):
            if end < done:
                continue
            last += [""] * (end - done)
            done = end
            before = last[end + 1 - size]
            stays = after[0].get(before)
            if stays is None:
                stays = after[1].get(before)
                if stays is None:
                    stays = self.merged(before + piece) == ([before, piece] if before else [piece])
                self.pairs += 1
                if self.pairs > 2 * REMEMBERED:
                    self.pairs = 0
                    for _, _, pairs in self.automaton.values():
                        pairs[:] = {}, pairs[0]
                after[0][before] = stays
            if stays:
                last.append(piece)
                done += 1
        return last + [""] * (len(word) - done)

    def split_by_scores(self, word: str) -> list[str]:
        """As `split_by_merges`; a character without a piece takes part at a low score."""
        last, best = [""], [0.0]
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for end, single in enumerate(word):
            top, chosen = (-np.inf, "") if single in self.score else (best[end] + self.lowest, "")
            while match and match[0] == end:
                piece, size, _ = match[1]
                score = best[end + 1 - size] + self.score[piece]
                if score > top:
                    top, chosen = score, piece
                match = next(matches, None)
            best.append(top)
            last.append(chosen)
        return last

    def word_ids(self, word: str) -> tuple[int, ...]:
        """The ids of a word that isn't in `known`, which it joins."""
        if len(self.known) >= REMEMBERED:
            self.known, self.before = {}, self.known
        ids = self.known[word] = self.before.get(word) or self.split(word)
        return ids

    def split(self, word: str) -> tuple[int, ...]:
        last, end = self.split_by_merges(word) if self.by_merges else self.split_by_scores(word), len(word)
        ids: list[int] = []
        while end:
            if piece := last[end]:
                ids.append(self.ids[piece])
            elif self.bytes[0] is not None:
                ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            end -= len(piece) or 1
        ids.reverse()
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE) if self.plain else self.library.normalize(text)
        return list(chain.from_iterable([self.known.get(w) or self.word_ids(w) for w in self.words.findall(text)]))

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_pieces, piece_ids, and round_trip,
    whether decoding the ids gives the text back. A null text counts as empty and has no pieces.
    A text that holds the sign U+2581 itself reads back with a space there."""
    spark = docs.sparkSession
    ensure_shipped(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(model.value)
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                texts = batch.column(1).to_pylist()
                ids = [pieces.encode(text) for text in texts]
                same = [pieces.decode(x) == text for x, text in zip(ids, texts, strict=True)]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(same, pa.bool_())],
                    ["doc_id", "n_pieces", "piece_ids", "round_trip"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").mapInArrow(encode, ENCODED)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts of rows that `encode_pieces` returned: doc_id, text. Null ids give an empty text."""
    spark = encoded.sparkSession
    ensure_shipped(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(model.value)
        for batch in batches:
            texts = [pieces.decode(ids or ()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.selectExpr("cast(doc_id as long) doc_id", "piece_ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as ids of the 32k piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
