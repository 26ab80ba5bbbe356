"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before
it kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velolake.llm import cleaning, queries
from velolake.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the model is reasonably sure of."""
    return cleaning.keep_identified(docs, queries.language_model(docs))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return cleaning.keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return cleaning.keep_first_of_groups(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier one has."""
    return cleaning.cut_repeated_text(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents with their token ids and their places in training sequences."""
    return queries.pack(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_text", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs, path = queries.table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
