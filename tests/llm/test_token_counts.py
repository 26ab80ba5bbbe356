"""Token counts against the tokenizer's own encoding."""

import random

import pytest
from tokenizers import Tokenizer

from tests.llm.test_corpus import texts, tokenizer
from velolake.llm import token_counts
from velolake.llm.token_counts import count_tokens

NAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer(NAME))


def odd_texts():
    rng = random.Random(11)
    parts = ["<|endoftext|>", "don't", "I'LL", " ", "  ", "\n", "\r\n", "\t", " ", "　", "é", "漢字", "😀", "12345", "--", "aaaaaaaa", "word", "Ünïcode", "\x00", "\x1c", "'s"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]


def test_counts_equal_the_tokenizers(spark, library):
    every = [*texts(), *odd_texts(), "ab" * 100_000, " " * 5000]
    rows = spark.createDataFrame([(i, t, "n", 0) for i, t in enumerate(every)], "doc_id long, text string, n_tokens string, extra int")
    found = {r.doc_id: r for r in count_tokens(rows.repartition(3), tokenizer(NAME)).collect()}
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in every], add_special_tokens=False)]
    assert [found[i].n_tokens for i in range(len(every))] == want
    assert [found[i].n_bytes for i in range(len(every))] == [len((t or "").encode()) for t in every]
    assert [found[i].over_limit for i in range(len(every))] == [n > 1024 for n in want]
    assert {n > 1024 for n in want} == {True, False}


def test_forgotten_pieces_are_counted_again(spark, library, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    counter = token_counts.TextCounter(tokenizer(NAME))
    for text in ["some words here", "some other words here", "some words"]:
        column = token_counts.pa.array([text, None])
        assert counter.counts(token_counts.Texts(column)).tolist() == [len(library.encode(text).ids), 0]


def test_an_empty_table_stays_empty(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer(NAME)).isEmpty()
