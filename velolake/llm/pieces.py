"""Encoding texts piece by piece.

A piece is a run of white space with the run of other characters after it,
cut once more where an ASCII letter meets punctuation. The pre-tokenizers in
use never join characters across such a cut, so the tokens of a text are
those of its pieces in order, and each distinct piece is encoded only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from velolake.llm.texts import IS_WORD, Texts

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
IS_PUNCTUATION = np.zeros(256, bool)
IS_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
#: Bytes of pieces and their tokens after which a Python worker keeps only pieces that came again, and what each entry takes besides.
REMEMBERED_BYTES = 64 << 20
ENTRY_BYTES = 200


def distinct_pieces(texts: Texts, whole: Sequence[bytes] = ()) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For every piece its number among the distinct ones, those, and where each text's pieces begin.

    No piece ends inside one of the ``whole`` strings, the tokenizer's special tokens.
    """
    data, word = texts.data, IS_WORD[texts.data]
    cut = np.zeros(len(data), bool)
    cut[1:] = word[:-1] & ~word[1:]
    # Some white space takes two or three bytes; no cut follows what may be such a character.
    at = np.flatnonzero(cut)
    at = at[data[at - 1] >= 0x80]
    before = data[np.maximum(at - 2, 0)]
    last = data[at - 1]
    cut[at[((before == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((before >= 0x80) & (before < 0xC0))]] = False
    cut[1:] |= IS_LETTER[data[:-1]] & IS_PUNCTUATION[data[1:]]
    for token in whole:
        content = data.tobytes() if len(data) else b""
        found = content.find(token)
        while found >= 0:
            cut[found + 1 : found + len(token)] = False
            found = content.find(token, found + 1)
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts, len(data))
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist(), np.searchsorted(starts, texts.offsets)


class PieceEncoder:
    """Token ids of texts, by a function that gives the ids of new pieces."""

    def __init__(self, encode_new: Callable[[list[str]], list[Sequence[int]]], whole: Sequence[str] = ()):
        self.encode_new = encode_new
        self.whole = [x.encode() for x in whole]
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (unsigned 32-bit), and where each text's ids begin and the last ends."""
        codes, pieces, begin = distinct_pieces(texts, self.whole)
        if self.known_bytes > REMEMBERED_BYTES:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
            self.known_bytes = sum(len(p) + len(ids) + ENTRY_BYTES for p, ids in self.known.items())
        new = [p for p in pieces if p not in self.known]
        found = self.encode_new(new)
        packed, begin_new = np.fromiter(chain.from_iterable(found), "<u4").tobytes(), 0
        for piece, ids in zip(new, found, strict=True):
            end = begin_new + 4 * len(ids)
            self.known[piece], begin_new = packed[begin_new:end], end
        self.known_bytes += len(packed) + sum(map(len, new)) + ENTRY_BYTES * len(new)
        packed = [self.known[p] for p in pieces]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        table = np.frombuffer(b"".join(packed), "<u4")
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        first = (np.cumsum(sizes) - sizes)[codes]
        ids = table[np.repeat(first - ends[:-1], sizes[codes]) + np.arange(ends[-1])]
        return ids, ends[begin]
