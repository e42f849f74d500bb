"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder), where docs is what the stage
before it kept.  Its result is written as Parquet, and the next stage reads that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainscope.llm import exact_dedup, mixing, packing, simhash, toxicity
from chainscope.llm.common import materialise, read


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the folder's labels don't teach to reject."""
    return toxicity.drop_toxic(docs, read(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-identical texts."""
    return simhash.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated until the languages have their shares of the tokens."""
    return mixing.repeat_to_targets(docs, mixing.LANGUAGE_TARGETS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their token ids and places in training sequences."""
    return packing.pack_documents(docs, packing.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
