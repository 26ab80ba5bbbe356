"""The corpus pipeline, stage by stage, on small documents made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from velolake.llm.queries import tokenizer

# The last columns have names that the stages use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, node long, kept string, members array<int>"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeéghio", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    passage, base = prose(rng, 30), prose(rng, 200)
    texts = {i: prose(rng, 60) for i in range(1, 9)}
    texts |= {10: passage + " " + prose(rng, 40), 11: prose(rng, 40) + " " + passage, 12: prose(rng, 60_000)}
    texts |= {20: base, 21: base, 22: base + " end", 30: None, 31: "", 32: "12 34 " * 30, 33: "too short", 34: "again and " * 60}
    out = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, i, None, [i, None]) for i, t in texts.items()]
    return [*out, out[0], (None, prose(rng, 60), None, None, None, None, None)]


# Documents without an id, and rows that repeat one, are kept.
LEFT = [
    {None, *range(1, 9), 10, 11, 12, 20, 21, 22, 33, 34},
    {None, *range(1, 9), 10, 11, 12, 20, 21, 22},
    {None, *range(1, 9), 10, 11, 12, 20},
    {None, *range(1, 9), 10, 11, 12, 20},
    {None, *range(1, 9), 10, 11, 12, 20},
]


def test_stages_keep_clean_documents_and_their_columns(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for (name, stage), left in zip(corpus_pipeline.STAGES, LEFT, strict=True):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        found = [r.doc_id for r in docs.select("doc_id").collect()]
        assert set(found) == left, name
        if name != "packing":
            assert docs.schema == before.schema and len(found) == len(left) + 1, name
            others = [c for c in docs.columns if c != "text"]
            assert docs.select(others).exceptAll(before.select(others)).isEmpty(), name
    cut = {r.doc_id: r.text for r in before.where("doc_id IN (10, 11)").collect()}
    texts = {i: t for i, t, *_ in rows}
    assert cut[10] == texts[10] and len(cut[11]) < len(texts[11]) - 100
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    # The packed pieces alone give back every text.
    library, pieces = Tokenizer.from_str(tokenizer("byte_bpe_50k.json")), {}
    for r in docs.where("doc_id IS NOT NULL AND doc_id != 1").orderBy("doc_id", "start").collect():
        assert len(r.token_ids) == 4 * r.length
        pieces[r.doc_id] = pieces.get(r.doc_id, []) + np.frombuffer(r.token_ids, "<u4").tolist()
    left = {r.doc_id: r.text for r in before.where("doc_id IS NOT NULL AND doc_id != 1").collect()}
    assert {i: library.decode(ids[:-1], skip_special_tokens=False) for i, ids in pieces.items()} == left


def test_pipeline_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
