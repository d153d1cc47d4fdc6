"""Turn the documents table into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, with
their columns; the last returns the training sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vantage.llm import packing, quality_rules, simhash, substring_dedup
from vantage.llm.queries import SEQUENCE_TOKENS, sequence_pieces
from vantage.llm.staging import staged
from vantage.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.accepted(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with near SimHash fingerprints."""
    return simhash.keep_one_each(docs, words_each=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 13-word passages that earlier ones have."""
    return substring_dedup.without_repeats(docs, window=13)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens: their 16-bit ids, and which piece of which document lies where."""
    return packing.packed_sequences(sequence_pieces(docs, id_bytes=2), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
