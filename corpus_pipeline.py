"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a table that is written and read
again before the next stage.  All stages but the last return documents.

Null and empty texts fail the quality rules.  Null sources form a source of their own, ids may be null or
repeated, further columns of any name pass through, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcilia.llm import bpe, mixing, quality, repeats, simhash
from reconcilia.llm.common import Scratch, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_first(spark, docs, shingle=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents of which the cut leaves fewer than 50 words go."""
    return repeats.unrepeated_documents(spark, docs, least_words=50)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents from each source up to its share; a source below its share repeats documents."""
    return mixing.mixed_documents(spark, docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs, bpe.default_vocabulary()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, tables_dir), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs
