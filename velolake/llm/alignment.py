"""Alignment of the tokens that two tokenizers give the same text.

One is a byte-level tokenizer of the tokenizers library (A), the other a
sentencepiece model with byte fallback (B), which begins a text with a space;
so A gets the text after a space as well. Both end a token where a space or
newline follows a word, or punctuation an ASCII letter. Texts are cut there, and
each distinct piece of a block of documents is aligned once.

How often two tokens are linked is counted over the whole corpus. Each block
sends its distinct pairs and gets their counts back, so a pair that occurs
everywhere takes one row for each block.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from velolake.llm.pieces import IS_LETTER, IS_PUNCTUATION
from velolake.llm.texts import IS_WORD, Texts, chunks
from velolake.llm.tokens import token_bytes
from velolake.session import new_run_dir

#: Text of a block, and text that goes to the tokenizers at once.
BLOCK_BYTES = 12 << 20
TOGETHER_BYTES = 1 << 12

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass
class Aligned:
    """The tokens of some pieces: one entry for each piece, and ``links`` and ``pairs`` one after the other."""

    #: Tokens of A and of B, groups and links; no tokens where a piece is not kept byte for byte.
    counts: np.ndarray
    #: The ids of each group, as ``a1,a2|b1;``.
    groups: list[str]
    #: The ids of every two tokens that share bytes, A's in the upper half.
    pairs: np.ndarray

    @staticmethod
    def joined(parts: list[Aligned]) -> Aligned:
        return Aligned(np.concatenate([p.counts for p in parts]), [g for p in parts for g in p.groups], np.concatenate([p.pairs for p in parts]))


class Aligner:
    """Aligns pieces of text that :func:`distinct_words` cuts."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        special = {t["id"]: t["content"].encode() for t in json.loads(tokenizer_json)["added_tokens"]}
        self.a_bytes = {i: special.get(i) or token_bytes(token) for token, i in self.a.get_vocab().items()}
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        written = [p for i, p in enumerate(pieces) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        if any(regex.search(r"[^▁\s][▁\n]|[A-Za-z][!-/:-@\[-`{-~]", p) for p in written):
            raise ValueError("the model has tokens that reach beyond the end of a word")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def align(self, pieces: list[str]) -> Aligned:
        """Aligns some pieces, which are joined for the tokenizers."""
        # A word before them takes the space that B puts first.
        text = " a" + "".join(pieces)
        data = text.encode()
        ends = np.cumsum([2, *(len(p.encode()) for p in pieces)])
        a = self.a.encode(text, add_special_tokens=False)
        # By token: id, begin and end.
        b = np.array([x for t in self.b.encode(text[1:], return_type="proto").pieces for x in (t.id, t.begin, t.end)]).reshape(-1, 3)
        a_ids, b_ids = a.ids, b[:, 0].tolist()
        a_bytes, b_bytes = [*map(self.a_bytes.__getitem__, a_ids)], [*map(self.b_bytes.__getitem__, b_ids)]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            if len(pieces) == 1:
                return Aligned(np.zeros((1, 4), np.int64), [""], np.zeros(0, np.int64))
            half = len(pieces) // 2
            return Aligned.joined([self.align(pieces[:half]), self.align(pieces[half:])])
        # A's spans count characters, B's bytes from the text's first letter on.
        byte_at = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        a_ends = token_ends(byte_at[np.array([*chain.from_iterable(a.offsets)]).reshape(-1, 2)], a_bytes)
        b_ends = token_ends(b[:, 1:] + 1, b_bytes)
        return grouped(np.array(a_ids), a_ends, b[:, 0], b_ends, ends)


def token_ends(spans: np.ndarray, tokens: list[bytes]) -> np.ndarray:
    """The byte at which each token ends: that of its span, or of its own bytes where they cover part of a character."""
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.where(spans[:, 1] - spans[:, 0] == sizes, spans[:, 1], np.cumsum(sizes))


def grouped(a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray, ends: np.ndarray) -> Aligned:
    """Groups and links of tokens by where they end, for the pieces between ``ends``."""
    cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    again = np.diff(cuts, prepend=0) == 0
    # Between two neighbouring ends of any token lie one token of A and one of B, and each such pair lies there once.
    common, cuts = cuts[again], cuts[~again]
    pairs = a_ids[np.searchsorted(a_ends, cuts)] << 32 | b_ids[np.searchsorted(b_ends, cuts)]
    counts = np.diff([np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, common, cuts)]).T

    # Tokens in the order of their groups, A's first; each is followed by what separates it from the next.
    group = np.concatenate([np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)])
    of_b = np.repeat([0, 1], [len(a_ids), len(b_ids)])
    order = np.argsort(group * 2 + of_b, kind="stable")
    last = np.diff((group * 2 + of_b)[order], append=-1) != 0
    after = np.where(last, np.where(of_b[order] == 1, ";", "|"), ",").tolist()
    written = [f"{i}{x}" for i, x in zip(np.concatenate([a_ids, b_ids])[order].tolist(), after, strict=True)]
    begin = np.concatenate([[0], np.cumsum(counts[:, 0] + counts[:, 1])]) + np.searchsorted(a_ends, ends[0], "right") + np.searchsorted(b_ends, ends[0], "right")
    groups = ["".join(written[x:y]) for x, y in zip(begin, begin[1:], strict=False)]
    return Aligned(counts, groups, pairs[np.searchsorted(cuts, ends[0], "right") :])


@functools.lru_cache(maxsize=1)
def aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def distinct_words(texts: Texts) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For every piece its number among the distinct ones, those, and where each text's pieces begin.

    A cut lies before a space or newline, where a character ends that is no white space,
    and between an ASCII letter and punctuation.
    """
    data = texts.data
    cut = np.zeros(len(data), bool)
    cut[1:] = IS_WORD[data[:-1]] & ((data[1:] == 32) | (data[1:] == 10))
    # Only characters of one byte, and those of two after U+00BF, are sure not to be white space.
    at = np.flatnonzero(cut)
    at = at[data[at - 1] >= 0x80]
    before = data[np.maximum(at - 2, 0)]
    cut[at[(before < 0xC3) | (before > 0xDF)]] = False
    cut[1:] |= IS_LETTER[data[:-1]] & IS_PUNCTUATION[data[1:]]
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), np.searchsorted(starts, texts.offsets)


def align_block(found: Aligner, rows: pa.RecordBatch, block: int) -> pa.RecordBatch:
    """The rows with what needs no other block, and one more with the block's pairs and where each piece has them."""
    column = pc.fill_null(rows["text"], "").cast(pa.large_string())
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    column = pc.if_else(pc.equal(column, nothing), column, pc.binary_join_element_wise(space, column, nothing))
    codes, pieces, begin = distinct_words(Texts(column))
    # Pieces go to the tokenizers together, but nothing may follow white space at the end of a text,
    # and punctuation from the end of a word has to follow a letter, as it does when it comes first.
    size = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    closed = [j for i, p in enumerate(pieces) if p[-1].isspace() or p[0] not in " \n" for j in (i, i + 1)]
    bounds = np.unique([0, *np.searchsorted(size, range(TOGETHER_BYTES, sum(size[-1:]), TOGETHER_BYTES)), *closed, len(pieces)])
    parts = [found.align(pieces[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    if not parts:
        parts = [Aligned(np.zeros((0, 4), np.int64), [], np.zeros(0, np.int64))]
    aligned = Aligned.joined(parts)

    # A text with a piece that is not kept byte for byte has no tokens at all.
    lost = np.concatenate([[0], np.cumsum((aligned.counts[:, 0] == 0)[codes])])[begin]
    kept = np.diff(lost) == 0
    totals = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(aligned.counts[codes], axis=0)])[begin]
    counts = np.diff(totals, axis=0) * kept[:, None]
    names = np.array(aligned.groups, object)[codes] if len(codes) else np.zeros(0, object)
    groups = [hashlib.sha256("".join(names[a:b])[:-1].encode()).hexdigest() if k and a < b else "" for a, b, k in zip(begin, begin[1:], kept, strict=False)]
    numbers = [codes[a:b].astype("<u4").tobytes() if k else b"" for a, b, k in zip(begin, begin[1:], kept, strict=False)]

    # Pairs are counted for the texts that are kept, each piece as often as it occurs there.
    often = np.bincount(codes[np.repeat(kept, np.diff(begin))], minlength=len(pieces))
    pairs, links = np.unique(aligned.pairs, return_inverse=True)
    times = np.bincount(links, np.repeat(often, aligned.counts[:, 3]), len(pairs)).astype(np.int64)

    alone = [
        pa.array([None], rows["row"].type),
        *[pa.nulls(1, pa.int64())] * 4,
        pa.nulls(1, pa.string()),
        pa.array([links.astype("<u4").tobytes()]),
        pa.array([aligned.counts[:, 3].astype("<u4").tobytes()]),
        pa.array([pairs]),
        pa.array([times]),
    ]
    n = len(column)
    of_rows = [rows["row"], *map(pa.array, counts.T), pa.array(groups, pa.string()), pa.array(numbers, pa.binary()), *(pa.nulls(n, x.type) for x in alone[-3:])]
    columns = [pa.array([block] * (n + 1), pa.int64()), *(pa.concat_arrays(x) for x in zip(of_rows, alone, strict=True))]
    return pa.RecordBatch.from_arrays(columns, ["block", "row", *COUNTS, "groups_sha256", "places", "sizes", "pairs", "times"])


def score_block(rows: pa.Table, counted: pa.Table) -> pa.Table:
    """The rows of a block with sums over their links of what ``counted`` says about each pair."""
    mine = pc.is_valid(rows["pairs"])
    own, rows = rows.filter(mine), rows.filter(pc.invert(mine)).combine_chunks()
    counted = counted.sort_by("pair")
    links, sizes = (np.frombuffer(own[name][0].as_buffer(), "<u4") for name in ("places", "sizes"))
    bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    codes = np.frombuffer(b"".join(rows["places"].to_pylist()), "<u4")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(rows["places"]).to_numpy(), dtype=np.int64) // 4])

    def per_row(of_pair: np.ndarray) -> pa.Array:
        of_piece = np.diff(np.concatenate([[0], np.cumsum(of_pair[links])])[bounds])
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(of_piece[codes])])[ends]))

    kept = rows.select(["row", *COUNTS, "groups_sha256"])
    best = counted["is_best"].to_numpy().astype(np.int64)
    return kept.append_column("n_best", per_row(best)).append_column("count_sum", per_row(counted["total"].to_numpy()))


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every whole ``text``.

    ``tokenizer_json`` and ``model`` are the contents of both files. Where tokens of
    both end at one byte, a group ends: ``groups_sha256`` is the digest of the groups'
    ids, written as ``a1,a2|b1;a3|b2,b3``. Two tokens that share bytes are a link.
    A link counts as often as its pair of ids is linked in the whole table;
    ``count_sum`` is the sum of that, and ``n_best`` says for how many links no other
    partner of B's id counts more.

    A text that is null or empty, or that a tokenizer does not keep byte for byte,
    has no tokens: its counts are zero and its digest is empty. Rows keep their other
    columns, of which there must be one; those with the names of results are replaced.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "alignment")
    results = [*COUNTS, "groups_sha256", "n_best", "count_sum"]
    packed = docs.select(F.struct(*(c for c in docs.columns if c not in ("text", *results))).alias("row"), "text")
    row = T.StructField("row", packed.schema["row"].dataType)
    counted = [*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("groups_sha256", T.StringType())]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, rows in enumerate(chunks(batches, "text", BLOCK_BYTES)):
            yield align_block(aligner(tokenizer_json, model), rows, first + i)

    longs = T.ArrayType(T.LongType())
    of_block = {"places": T.BinaryType(), "sizes": T.BinaryType(), "pairs": longs, "times": longs}
    blocks_schema = T.StructType([T.StructField("block", T.LongType()), row, *counted, *(T.StructField(*x) for x in of_block.items())])
    packed.mapInArrow(aligned, blocks_schema).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)

    asked = blocks.where(F.col("pairs").isNotNull()).select(F.col("block").alias("asking"), F.explode(F.arrays_zip("pairs", "times")).alias("asked"))
    asked = asked.select("asking", F.col("asked.pairs").alias("pair"), "asked.times")
    # The pairs of one id are no more than the other vocabulary has entries.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    totals = asked.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("is_best", F.col("total") == F.max("total").over(of_b))
    answers = asked.join(totals, "pair").select("asking", "pair", "total", "is_best")

    scored_schema = T.StructType([row, *counted, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    scored = blocks.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(score_block, scored_schema)
    return scored.select("row.*", *results)
