"""Token counts of whole texts, for budgets and length limits, without keeping the tokens."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lake_export.session import ensure_shipped
from lake_export.sources.tables import read_table

#: The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16


def split_safely(text: str, most: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text before single spaces between two words, where a byte-level token always
    ends; a stretch without such a place stays whole."""
    start = 0
    while len(text) - start > most:
        cut = start + most
        while cut < len(text) - 1 and not (text[cut] == " " and not text[cut - 1].isspace() and not text[cut + 1].isspace()):
            cut += 1
        if cut >= len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token bytes to ids, if the file is plain byte-level BPE whose ids follow the merge order."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
             and not before.get("add_prefix_space") and not spec.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if not plain:
        return None
    vocab, alphabet = model["vocab"], _byte_alphabet()
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    special = {t["content"] for t in spec["added_tokens"]}
    if merged != sorted(merged) or len(merged) + 256 != len(vocab.keys() - special):
        return None
    return {bytes(alphabet[c] for c in token): i for token, i in vocab.items() if token not in special}


@lru_cache(maxsize=2)
def counter(content: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of each text as the library for the vocabulary file does: `tokenizers`
    for .json, `sentencepiece` for .model. Added tokens inside a text count as one, and no
    begin or end tokens are added. The merges of byte-level BPE files run in `tiktoken`,
    which gives the same tokens several times faster."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    spec = json.loads(content)
    ranks = _merge_ranks(spec)
    if ranks is None:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    import tiktoken
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    cut = split_safely if not any(" " in t for t in added) else lambda text: [text]
    return lambda texts: [sum(len(encoding.encode_to_numpy(x, allowed_special="all")) for x in cut(text)) for text in texts]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    A null text counts as empty. Texts go to the tokenizer in batches of about a megabyte, so
    a batch of long texts takes no more memory than one of short texts. The vocabulary file is
    read once where the job is built and travels with it.
    """
    spark = docs.sparkSession
    ensure_shipped(spark)
    with open(tokenizer_file, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    kind = os.path.splitext(tokenizer_file)[1]

    def by_bytes(texts: list[str], sizes: list[int]) -> Iterator[list[str]]:
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > BATCH_BYTES:
                yield texts[start:i]
                start, held = i, 0
            held += size
        yield texts[start:]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(content.value, kind)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = batch.column(2).to_pylist()
            counts = [n for part in by_bytes(texts, sizes) if part for n in tokens(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text", "cast(octet_length(coalesce(text, '')) as long) n_bytes").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
