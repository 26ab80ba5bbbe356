"""Token ids of whole texts by a byte-level tokenizer file."""

from __future__ import annotations

import functools
import json

import numpy as np
from tokenizers import Tokenizer

from velolake.llm.pieces import PieceEncoder


@functools.lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_json: str) -> PieceEncoder:
    """An encoder that gives the ids of the tokenizer's own ``encode`` without added tokens.

    ``tokenizer_json`` is the content of the file, so that executors need no copy of it.
    A piece that is one word goes straight to the model; the tokenizer splits all others.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    newline = tokenizer.encode("\n", add_special_tokens=False).ids

    def encode_new(pieces: list[str]) -> list[list[int]]:
        out: list = [None] * len(pieces)
        rest, single = [], []
        for i, piece in enumerate(pieces):
            (single if (piece[1:] if piece[0] in " \n" else piece).isalpha() else rest).append(i)
        for i, word in zip(single, byte_symbols([pieces[i].removeprefix("\n") for i in single]), strict=True):
            ids = [t.id for t in model.tokenize(word)]
            out[i] = newline + ids if pieces[i][0] == "\n" else ids
        for i, found in zip(rest, tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = found.ids
        return out

    return PieceEncoder(encode_new, special_tokens(tokenizer_json))


def special_tokens(tokenizer_json: str) -> list[str]:
    """The texts that the tokenizer always takes as one token."""
    return [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]


def byte_symbols(words: list[str]) -> list[str]:
    """The words, which hold no newline, in the printable characters that byte-level vocabularies use for bytes."""
    return _SYMBOLS[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le").split("\n") if words else []


# Printable Latin-1 characters stand for themselves, all other bytes in order for the characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTES = {0x100 + i: b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# The character for each byte, in UTF-16; the newline between words stays.
_SYMBOLS = np.arange(256, dtype="<u2")
_SYMBOLS[[*_BYTES.values()]] = [*_BYTES]
_SYMBOLS[0x0A] = 0x0A


def token_bytes(token: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for."""
    return token.translate(_BYTES).encode("latin-1")
