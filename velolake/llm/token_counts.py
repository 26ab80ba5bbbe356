"""Token counts of whole texts, without the tokens.

Byte-pair encoding starts from one symbol for each byte and every merge takes
one away, so a word has as many tokens as bytes less merges. The symbols are
linked to their neighbours, and a heap always gives the pair that merges first.
"""

from __future__ import annotations

import functools
import gc
import heapq
import json
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velolake.llm.pieces import distinct_pieces
from velolake.llm.texts import Texts, chunks
from velolake.llm.tokens import byte_symbols, special_tokens

#: Pieces whose counts a Python worker remembers, and the longest of them, which together bound its memory.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 60


class MergeCounter:
    """Counts the tokens of words by the merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.byte_symbol = {c: i for c, i in vocab.items() if len(c) == 1}
        #: For each symbol the ranks at which others merge with it from the right.
        self.ranks: dict[int, dict[int, int]] = {i: {} for i in [-1, *vocab.values()]}
        for rank, (a, b) in enumerate(pairs):
            self.ranks[vocab[a]][vocab[b]] = rank
        #: By rank what a pair becomes.
        self.merged = [vocab[a + b] for a, b in pairs]

    def count(self, word: str) -> int:
        """The tokens of a word, which is given in the characters that stand for its bytes."""
        ranks, merged, size = self.ranks, self.merged, len(word)
        # What a merge takes becomes -1, which also stands after the last symbol.
        symbols = [*map(self.byte_symbol.__getitem__, word), -1]
        following, previous = [*range(1, size + 1)], [*range(-1, size - 1)]
        heap = [(rank, i) for i in range(size) if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = following[i]
            if ranks[symbols[i]].get(symbols[j]) != rank:
                continue
            merges += 1
            symbols[i], symbols[j] = merged[rank], -1
            before, after = previous[i], following[j]
            following[i] = after
            if after < size:
                previous[after] = i
                if (new := ranks[symbols[i]].get(symbols[after])) is not None:
                    heapq.heappush(heap, (new, i))
            if before >= 0 and (new := ranks[symbols[before]].get(symbols[i])) is not None:
                heapq.heappush(heap, (new, before))
        return size - merges


class TextCounter:
    """Counts the tokens of texts, each distinct piece once as long as it is remembered."""

    def __init__(self, tokenizer_json: str):
        self.words = MergeCounter(tokenizer_json)
        self.split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.special = special_tokens(tokenizer_json)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, int] = {}

    def counts(self, texts: Texts) -> np.ndarray:
        codes, pieces, begin = distinct_pieces(texts, [s.encode() for s in self.special])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        counted = dict(zip(new, self._count(new), strict=True))
        sizes = np.array([counted.get(p) or self.known[p] for p in pieces], np.int64)
        self.known |= {p: n for p, n in counted.items() if len(p) <= LONGEST_REMEMBERED}
        total = np.concatenate([[0], np.cumsum(sizes[codes])])
        return np.diff(total[begin])

    def _count(self, pieces: list[str]) -> list[int]:
        # Most pieces are one word, with a space before it or not.
        single = [(piece[1:] if piece[0] == " " else piece).isalpha() for piece in pieces]
        words = iter(byte_symbols([*compress(pieces, single)]))
        return [self.words.count(next(words)) if one else self._split_and_count(piece) for piece, one in zip(pieces, single, strict=True)]

    def _split_and_count(self, piece: str) -> int:
        parts = self.at_special.split(piece) if self.special else [piece]
        return sum(1 if part in self.special else sum(self.words.count(w) for w, _ in self.split(part)) for part in parts if part)


@functools.lru_cache(maxsize=2)
def text_counter(tokenizer_json: str) -> TextCounter:
    counter = TextCounter(tokenizer_json)
    # The tables stay for good, so the garbage collector need not go through them again and again.
    gc.freeze()
    return counter


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """How many tokens the tokenizer gives a whole text, without added ones; null and empty texts have none.

    ``tokenizer_json`` is the content of a byte-level tokenizer file. Its special
    tokens inside a text count as one token each, as the tokenizer takes them.
    """

    @F.arrow_udf("long")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = text_counter(tokenizer_json)
        for column in columns:
            slices = chunks(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text")
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(counter.counts(Texts(x["text"])) for x in slices)]))

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """Adds ``n_bytes`` and ``n_tokens`` of the whole ``text``, and whether it is ``over_limit``.

    Columns of these names are replaced. A null text has no bytes and no tokens.
    """
    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
        .withColumn("n_tokens", token_count("text", tokenizer_json))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
