"""Corpus jobs over the tables of a folder: ``documents``, ``labels`` and ``embeddings``.

Each function takes a session and the folder and works on whole tables. The
tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm import alignment, language, packing, quality_model, token_counts, token_files, vector_search, whitening, word_bpe
from velolake.llm.near_duplicates import near_duplicate_groups
from velolake.llm.quality_rules import judge_quality
from velolake.llm.repeated_bytes import remove_repeated_bytes
from velolake.llm.repeated_words import remove_repeated_words
from velolake.llm.samples import drawn, drawn_of_each, is_held_out
from velolake.session import new_run_dir

#: Labelled documents of each language that the language model is fitted on.
LANGUAGE_ROWS = 1000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The content of a tokenizer file."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into token files and read them back: where each document lies, and a checksum of its ids."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens: where each piece lies, and a checksum of its ids."""
    pieces = _written_pieces(spark, table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.place_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences of 2048 tokens, one row for each piece with its ids.

    The pieces of a ``sequence_id`` in the order of ``offset`` are the sequence.
    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    return packing.place_pieces(_written_pieces(spark, docs)).select("doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")


def _written_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = new_run_dir(spark, "pieces")
    packing.cut_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=1).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by words, decode the ids, and give digests of both."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return word_bpe.encode_and_decode(docs, tokenizer("word_bpe_49k.json")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the runs of 13 words that an earlier one has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier one has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many documents it is linked to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether the rules keep it."""
    return judge_quality(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by a model fitted on labelled ones; a quarter of all is kept from the fit."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~is_held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    sample = drawn(labels).join(docs, "doc_id").orderBy("doc_id", "quality", "text").toPandas()
    weights = quality_model.fit(sample["text"].tolist(), sample["quality"].to_numpy())
    scored = quality_model.score(docs, weights)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """A model of the languages that the documents are labelled with."""
    labelled = drawn_of_each(docs.where(~is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang"), "lang", LANGUAGE_ROWS)
    # The drawn ids are few, as their texts fit the driver next, so the other texts need not be moved.
    sample = docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id").orderBy("doc_id", "lang", "text").toPandas()
    return language.fit(sample["text"].tolist(), sample["lang"].tolist())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by a model fitted on labelled ones; a quarter of all is kept from the fit."""
    docs = table(spark, folder, "documents")
    found = language.identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer lie over each other in each document."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return alignment.align_tokens(docs, tokenizer("byte_bpe_50k.json"), model)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it is over 1024 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).drop("text")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of each embedding, whose entries are rounded down to 1024ths."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whitening.on_grid("embedding", 1024, 100_000).alias("x"))
    return whitening.whiten(vectors).drop("x")
