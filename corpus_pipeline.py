"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's docs. All but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lake_export.llm.boilerplate import drop_spread_lines
from lake_export.llm.languages import fit_languages, held_out, keep_languages
from lake_export.llm.mixing import take_mix
from lake_export.llm.near_duplicates import near_duplicates
from lake_export.llm.sentence_pieces import encode_pieces
from lake_export.session import new_work_dir
from lake_export.sources.tables import read_table


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label documents with their language; those without any (no text, no letter) go."""
    return keep_languages(docs, fit_languages(docs.where(~held_out())))


def boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one copy of each line that many sources repeat. All documents stay."""
    found = drop_spread_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return take_mix(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with the 32k piece vocabulary in TOKENIZER_DIR."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("languages", languages),
    ("boilerplate_lines", boilerplate_lines),
    ("near_copies", near_copies),
    ("source_mix", source_mix),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents below `data_dir`; each result stays in a new shared folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
