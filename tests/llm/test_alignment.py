"""Alignment of two tokenizers against whole texts, token by token."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_corpus import texts, tokenizer
from velolake.llm import alignment
from velolake.llm.alignment import align_tokens
from velolake.llm.tokens import token_bytes


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def ends(tokens):
    at, out = 0, []
    for i, size in tokens:
        out.append((i, at, at + size))
        at += size
    return out


def tokens_of(a, b, text):
    """The tokens of a whole text with their bytes, by the ids alone."""
    if not text:
        return [], []
    data = (" " + text).encode()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    bytes_a = [token_bytes(a.id_to_token(i)) for i in ids_a]
    ids_b = b.encode(text)
    bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if b"".join(bytes_a) != data or b"".join(bytes_b) != data:
        return [], []
    return ends(zip(ids_a, map(len, bytes_a), strict=True)), ends(zip(ids_b, map(len, bytes_b), strict=True))


def brute_force(every):
    a = Tokenizer.from_str(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=model())
    found = []
    for text in every:
        of_a, of_b = tokens_of(a, b, text)
        common = sorted({e for *_, e in of_a} & {e for *_, e in of_b})
        groups = []
        for low, high in zip([0, *common], common, strict=False):
            groups.append("|".join(",".join(str(i) for i, s, e in of if low <= s and e <= high) for of in (of_a, of_b)))
        links = [(i, j) for i, s, e in of_a for j, t, f in of_b if s < f and t < e]
        found.append((len(of_a), len(of_b), groups, links))
    count = Counter(x for *_, links in found for x in links)
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return [
        (n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links))
        for n_a, n_b, groups, links in found
    ]


def odd_texts():
    rng = random.Random(4)
    parts = ["<|endoftext|>", "<s>", "don't", " ", "  ", "\n", "\r\n", "\t", ";\r", " ", "　", "é", "漢字", "漢", "😀", "12345", "--", "word", "Tokenization", "\x00", "\x85", "×"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)] + ["a ▁ b", "▁", "x" * 3000, " " * 300]


@pytest.mark.parametrize("block_bytes", [1 << 24, 3000])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    every = [*(t if not t or len(t) < 5000 else t[:3000] for t in texts()), *odd_texts()]
    rows = spark.createDataFrame([(i, t, "n", "r", None) for i, t in enumerate(every)], "doc_id long, text string, n_a string, row string, block string")
    found = {r.doc_id: tuple(r)[3:] for r in align_tokens(rows.repartition(3), tokenizer("byte_bpe_50k.json"), model()).collect()}
    assert [found[i] for i in range(len(every))] == brute_force(every)


def test_tables_without_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(empty, tokenizer("byte_bpe_50k.json"), model()).isEmpty()
    blank = spark.createDataFrame([(1, None), (2, ""), (None, None)], "doc_id long, text string")
    assert sorted(tuple(r)[1:] for r in align_tokens(blank, tokenizer("byte_bpe_50k.json"), model()).collect()) == [(0, 0, 0, 0, "", 0, 0)] * 3
