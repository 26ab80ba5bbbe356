"""Byte-pair encoding with word ends, and its decoding.

New words of a batch are merged together: an index maps each pair of
neighbouring symbols to all its positions in the batch, the pairs present
are taken in ascending rank, and each merge updates the lists of the pairs
beside it.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from velolake.llm.pieces import PieceEncoder
from velolake.llm.texts import Texts, chunks
from velolake.llm.tokens import byte_symbols


#: Ids decoded at a time.
DECODED_TOGETHER = 1 << 20


class PairMerger:
    """The merges of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: By rank: the symbols that merge and what they become.
        self.first, self.second, self.merged = (np.array([self.vocab[x] for x in of], np.int64) for of in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        codes = self.first << 32 | self.second
        self.by_code = np.argsort(codes)
        self.codes = codes[self.by_code]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each non-empty word."""
        if not words:
            return []
        ends = np.cumsum([len(w) for w in words])
        symbols = np.array([self.vocab[c] for w in words for c in (*w[:-1], w[-1] + self.word_end)], np.int64)
        # A merged pair stays at its first symbol; -1 stands before and after each word.
        following, previous = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        following[ends - 1] = -1
        previous[np.concatenate([[0], ends[:-1]])] = -1

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(left: np.ndarray) -> None:
            """Enter the pairs that begin at these positions, where some merge takes them."""
            left = left[left >= 0]
            left = left[following[left] >= 0]
            code = symbols[left] << 32 | symbols[following[left]]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            found = self.codes[at] == code
            ranks, left = self.by_code[at[found]], left[found]
            order = np.argsort(ranks, kind="stable")
            ranks, left = ranks[order], left[order]
            begins = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, some in zip(ranks[begins].tolist(), np.split(left, begins[1:]), strict=bool(len(begins))):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(some)

        add(np.arange(len(symbols)))
        while active:
            rank = heapq.heappop(active)
            first, second = self.first[rank], self.second[rank]
            i = np.unique(np.concatenate(positions.pop(rank)))
            i = i[(symbols[i] == first) & (following[i] >= 0)]
            i = i[symbols[following[i]] == second]
            if first == second:
                # In a run of one symbol, every other pair overlaps the one before.
                place = np.arange(len(i))
                begins = np.concatenate([[True], following[i[:-1]] != i[1:]])[: len(i)]
                i = i[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            after = following[i]
            symbols[i], symbols[after] = self.merged[rank], -1
            following[i] = beyond = following[after]
            previous[beyond[beyond >= 0]] = i[beyond >= 0]
            add(np.concatenate([previous[i], i]))
        kept = symbols >= 0
        counts = np.cumsum(kept)[ends - 1].tolist()
        ids = symbols[kept].tolist()
        return [ids[a:b] for a, b in zip([0, *counts], counts, strict=False)]


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> PieceEncoder:
    """An encoder that cleans and splits text as the tokenizer file says and merges by pair positions."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    merger = PairMerger(tokenizer_json)
    special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
    at_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")

    def words_of(piece: str) -> list[str]:
        words: list[str] = []
        for part in at_special.split(piece) if "<" in piece else [piece]:
            if part in special:
                words.append(part)
            elif part:
                words += [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(part))]
        return words

    def encode_new(pieces: list[str]) -> list[list[int]]:
        # Most pieces are one word of letters, and those are cleaned in one go.
        single = [i for i, piece in enumerate(pieces) if piece.strip(" \n").isalpha()]
        cleaned = tokenizer.normalizer.normalize_str(" ".join([pieces[i].strip(" \n") for i in single])).split(" ")
        words = {i: [symbols] for i, word, symbols in zip(single, cleaned, byte_symbols(cleaned), strict=bool(single)) if word.isalpha()}
        split = [words.get(i) or words_of(piece) for i, piece in enumerate(pieces)]
        distinct = [*{w for words in split for w in words if w not in special}]
        ids = dict(zip(distinct, merger.encode(distinct), strict=True)) | {token: [i] for token, i in special.items()}
        return [ids[words[0]] if len(words) == 1 else [i for w in words for i in ids[w]] for words in split]

    return PieceEncoder(encode_new, [*special])


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of every whole text as an array; a null or empty text has none.

    A column named ``ids`` is replaced.
    """
    docs = docs.drop(ids)
    schema = T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(lambda batches: encoded(batches, tokenizer_json, text, ids), schema)


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text of every array of ids: the tokens with a space between them, as the file names no decoder.

    Special tokens are kept. A null array gives an empty text, and an id outside the vocabulary nothing.
    A column named ``text`` is replaced.
    """
    docs = docs.drop(text)
    schema = T.StructType([*docs.schema, T.StructField(text, T.StringType())])
    return docs.mapInArrow(lambda batches: decoded(batches, tokenizer_json, ids, text), schema)


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds the ``token_ids`` of every whole text and what they are ``decoded`` to, both by one Python worker.

    The text itself is left out. Columns of these names are replaced.
    """
    docs = docs.select("text", *(c for c in docs.columns if c not in ("text", "token_ids", "decoded")))
    schema = T.StructType([*docs.schema[1:], T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (rows.drop_columns("text") for rows in encoded(batches, tokenizer_json, "text", "token_ids"))
        return decoded(found, tokenizer_json, "token_ids", "decoded")

    return docs.mapInArrow(both, schema)


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    """The rows with the ids of their texts."""
    encoder = word_encoder(tokenizer_json)
    for rows in chunks(batches, text):
        found, offsets = encoder.encode(Texts(rows[text]))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int32)))
        yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, ids])


def decoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str, ids: str, text: str) -> Iterator[pa.RecordBatch]:
    """The rows with the texts of their ids."""
    tokens = token_names(tokenizer_json)
    known = pc.is_valid(tokens).to_numpy(zero_copy_only=False)
    for rows in chunks(batches, ids, DECODED_TOGETHER):
        lists = pc.fill_null(rows[ids], pa.scalar([], rows[ids].type)) if rows[ids].null_count else rows[ids]
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        known_id = (flat >= 0) & (flat < len(tokens)) & known[np.clip(flat, 0, len(tokens) - 1)]
        counts = np.concatenate([[0], np.cumsum(known_id)])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        words = pa.LargeListArray.from_arrays(pa.array(counts[ends]), tokens.take(pa.array(flat[known_id])))
        texts = pc.binary_join(words, pa.scalar(" ", pa.large_string()))
        yield pa.RecordBatch.from_arrays([*rows.columns, texts.cast(pa.string())], [*rows.schema.names, text])


@functools.lru_cache(maxsize=2)
def token_names(tokenizer_json: str) -> pa.Array:
    """The token of each id, or null, and one null at the end."""
    content = json.loads(tokenizer_json)
    vocab = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    names = np.full(max(vocab.values()) + 2, None, object)
    names[[*vocab.values()]] = [*vocab]
    return pa.array(names, pa.large_string())
