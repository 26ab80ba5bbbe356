"""Corpus queries over small tables made up for the tests, with missing ids, missing values and repeated rows."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velolake.llm import queries
from velolake.llm.samples import drawn_of_each
from tests.llm.test_corpus import texts, tokenizer

PER_DOCUMENT = [
    queries.quality_rules,
    queries.token_file_documents,
    queries.repeated_words,
    queries.languages,
    queries.repeated_bytes,
    queries.near_duplicates,
    queries.quality_scores,
    queries.word_bpe_round_trip,
    queries.token_alignment,
    queries.document_token_counts,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    # Columns after the language have names that the queries use for their own.
    schema = "doc_id long, text string, lang string, kept string, start string, node string"
    rows = [(i, t, "en" if i % 2 else None, None, "s", "n") for i, t in enumerate(texts())]
    rows += [rows[0], rows[0], (None, "a text without an id", None, None, None, None), (None, None, None, None, None, None)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, None) for i in range(20)] + [(3, None, None), (None, 1, None), (99, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, text string").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        queries.table(spark, folder, name).where(F.lit(False)).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_every_row_gets_one_answer(spark, folder, empty_folder, query):
    ids = sorted(r.doc_id if r.doc_id is not None else -1 for r in queries.table(spark, folder, "documents").collect())
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in query(spark, folder).collect()) == ids
    assert query(spark, empty_folder).isEmpty()


def test_every_document_is_packed(spark, folder, empty_folder):
    pieces = queries.packed_sequences(spark, folder)
    tokens = pieces.agg(F.sum("length"), F.sum(F.when(F.col("start") == 0, F.col("doc_tokens")))).first()
    assert tokens[0] == tokens[1]
    assert pieces.where("start = 0").count() == queries.table(spark, folder, "documents").count()
    assert queries.packed_sequences(spark, empty_folder).isEmpty()


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(queries, "LANGUAGE_ROWS", 20)
    rows = [(i, "a text", "rare" if i in (5, 6, 7) else "common") for i in range(5000)]
    assert queries.language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == ["common", "rare"]


def test_digests_of_ids_and_decoded_texts(spark, folder):
    rows = [(r.doc_id, r.text or "") for r in queries.table(spark, folder, "documents").collect()]
    order = lambda found: sorted(found, key=repr)
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()

    words = Tokenizer.from_str(tokenizer("word_bpe_49k.json"))
    words.no_truncation()
    words.no_padding()
    ids = [words.encode(text, add_special_tokens=False).ids for _, text in rows]
    want = [(i, len(x), sha256(" ".join(map(str, x))), sha256(words.decode(x, skip_special_tokens=False))) for (i, _), x in zip(rows, ids, strict=True)]
    assert order(map(tuple, queries.word_bpe_round_trip(spark, folder).collect())) == order(want)

    pieces = Tokenizer.from_str(tokenizer("byte_bpe_50k.json"))
    crc = lambda found: zlib.crc32(np.array(found, "<u4").tobytes())
    files = [[*pieces.encode(text, add_special_tokens=False).ids, 2] for _, text in rows]
    found = queries.token_file_documents(spark, folder).select("doc_id", "n_tokens", "ids_crc32").collect()
    assert order(map(tuple, found)) == order((i, len(x), crc(x)) for (i, _), x in zip(rows, files, strict=True))


def test_the_rows_with_the_least_hashes_are_drawn(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 50 = 0, 'rare', 'common') AS lang").withColumn("hash", F.xxhash64("doc_id"))
    found = drawn_of_each(rows, "lang", 500).collect()
    of_each = {lang: sorted(r.hash for r in rows.where(F.col("lang") == lang).collect()) for lang in ("rare", "common")}
    assert {lang: sorted(r.hash for r in found if r.lang == lang) for lang in of_each} == {lang: hashes[:500] for lang, hashes in of_each.items()}
