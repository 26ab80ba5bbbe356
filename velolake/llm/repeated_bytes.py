"""Removing text that a document shares with an earlier one, by suffix arrays.

A string of the wanted length can only repeat where its rarest-looking part
(the short string with the smallest hash in it) repeats. Neighbouring strings
with one such part form a segment. Segments whose part occurs in several
documents go to the shard of that part, where equal strings therefore meet. A
shard sorts the suffixes of its distinct segments, and neighbours in that
order with a common prefix of the wanted length are copies.

Where many documents hold one passage amid different text, the segments across
its edge share a part but differ. The strings of such crowded parts are dealt
one by one, by a hash of the whole string, so that no shard gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velolake.llm.blocks import ANSWERS, Keys, answered, by_doc_id, in_blocks, mark_crowded, mark_shared
from velolake.llm.repeated_words import least_within
from velolake.llm.suffixes import common_prefixes, sorted_suffixes
from velolake.llm.texts import Texts, mixed, spread

PART = 24
LONGEST_SEGMENT = 200
#: Bytes whose hashes are held at a time.
STRETCH = 1 << 19
#: Segments whose strings are marked at a time.
MARKED = 1 << 12
#: Shards of segments for each block.
SHARDS = 4
#: A part with more distinct segments than this is crowded.
CROWDED = 2000

#: Levels of the answers: parts in several blocks, crowded parts, strings of segments, strings of crowded parts.
SHARED_PART, CROWDED_PART, IN_SEGMENT, BY_HASH = range(4)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Segments:
    """A block's documents as segments of ``length``-byte strings: first string, number of strings and part of each."""

    def __init__(self, block: pa.Table, length: int):
        self.table, self.rank_of_text = by_doc_id(block)
        column = self.table["text"]
        self.texts = texts = Texts(column.chunk(0) if column.num_chunks == 1 else column.combine_chunks())
        at_each = np.ndarray(len(texts.data) + 1, "<u8", texts.padded, strides=(1,))
        strings = np.diff(texts.offsets) - length + 1
        whole = np.ones(len(texts.data), bool)
        cut_off = np.minimum(np.diff(texts.offsets), length - 1)
        whole[_ragged(texts.offsets[1:] - cut_off, cut_off)] = False
        first = np.zeros(len(texts.data), bool)
        first[texts.offsets[:-1][strings > 0]] = True
        starts, parts = [], []
        for a in range(0, len(texts.data) - length + 1, STRETCH):
            b = min(a + STRETCH, len(texts.data) - length + 1)
            read = at_each[a : b + length - 8]
            hashes = mixed(read[: b - a + length - PART] * np.uint64(0x9E3779B97F4A7C15) ^ mixed(read[8:][: b - a + length - PART]) + read[16:][: b - a + length - PART])
            least = least_within(hashes, length - PART + 1)
            new = first[a:b].copy()
            new[0] = True
            new[1:] |= (least[1:] != least[:-1]) | (whole[a + 1 : b] != whole[a : b - 1])
            new = np.flatnonzero(new)
            starts.append(new + a)
            parts.append(least[new])
        starts = np.concatenate([*starts, [max(len(texts.data) - length + 1, 0)]]).astype(np.int64)
        counts, starts = np.diff(starts), starts[:-1]
        parts = np.concatenate([*parts, np.empty(0, np.uint64)])
        kept = whole[starts] if len(starts) else np.empty(0, bool)
        starts, counts, parts = starts[kept], counts[kept], parts[kept]
        pieces = -(-counts // LONGEST_SEGMENT)
        skipped = _ragged(np.zeros(len(counts), np.int64), pieces) * LONGEST_SEGMENT
        self.starts, self.parts = np.repeat(starts, pieces) + skipped, np.repeat(parts, pieces)
        self.counts = np.minimum(np.repeat(counts, pieces) - skipped, LONGEST_SEGMENT)
        self.rank = self.rank_of_text[texts.text_of(self.starts)]
        self.length = length

    def contents(self, which: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each of these segments."""
        return self.texts.hashes(self.starts[which], self.starts[which] + self.counts[which] + self.length - 1)

    def contents_of_parts(self, parts: Keys) -> np.ndarray:
        """How many distinct segments each part has."""
        out = np.bincount(parts.which, minlength=len(parts.first))
        several = np.flatnonzero(out[parts.which] > 1)
        first = several[np.unique(self.contents(several), return_index=True)[1]]
        return np.where(out > 1, np.bincount(parts.which[first], minlength=len(out)), out)


class _Strings:
    """The segments of some numbers by their distinct contents, and the strings of those."""

    def __init__(self, segments: _Segments, which: np.ndarray, shards: int):
        self.segments, self.which = segments, which
        self.contents = Keys(segments.contents(which), shards, dealt_by=segments.parts[which])
        self.first = which[self.contents.first]
        self.counts = segments.counts[self.first]

    def hashes(self, shards: int) -> Keys:
        at = _ragged(self.segments.starts[self.first], self.counts)
        return Keys(self.segments.texts.hashes(at, at + self.segments.length), shards)

    def later(self, strings: Keys) -> np.ndarray:
        """Marks the strings that a document of the block with a smaller rank has too."""
        rank = np.repeat(self.segments.rank[self.first], self.counts)
        least = np.full(len(strings.first), np.iinfo(np.int64).max)
        np.minimum.at(least, strings.which, rank)
        return rank > least[strings.which]

    def mark_gone(self, marks: np.ndarray, gone: np.ndarray) -> None:
        """Marks in ``gone`` where strings start that go, by the marks of the strings of the distinct contents."""
        segments, begins = self.segments, np.cumsum(self.counts) - self.counts
        for a in range(0, len(self.which), MARKED):
            which, same = self.which[a : a + MARKED], self.contents.which[a : a + MARKED]
            counts = segments.counts[which]
            later = segments.rank[which] > segments.rank[self.first[same]]
            gone[_ragged(segments.starts[which], counts)[marks[_ragged(begins[same], counts)] | np.repeat(later, counts)]] = True


def _repeated(segments: _Segments, blocks: int, answers: pa.Table) -> tuple[_Strings, _Strings]:
    """The segments whose part occurs in several documents: those to send whole, and those of crowded parts."""
    parts = Keys(segments.parts, blocks)
    several = np.zeros(len(parts.first), bool)
    several[parts.which[segments.rank != segments.rank[parts.first][parts.which]]] = True
    several |= parts.marked(_of_level(answers, SHARED_PART))
    crowded = parts.marked(_of_level(answers, CROWDED_PART))
    return tuple(_Strings(segments, np.flatnonzero((several & x)[parts.which]), SHARDS * blocks) for x in (~crowded, crowded))


def _of_level(answers: pa.Table, level: int) -> pa.Table:
    return answers.filter(pc.equal(answers["level"], level))


def remove_repeated_bytes(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Adds what is left of every text without the ``length``-byte strings that also start in one with a smaller ``doc_id``.

    Strings are judged on the input and never cross documents. ``kept`` holds the
    bytes left, ``n_bytes``, ``n_removed`` and ``n_spans`` count the bytes, those
    removed and the runs removed. With ``whole_characters``, a character of which
    a byte goes is removed whole, so that ``kept`` is UTF-8. A null text has no
    bytes. Rows without a ``doc_id`` count as later than all others, and rows of
    one ``doc_id`` take nothing from each other.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    clear = docs.drop("block", *added)
    dealt, blocks = in_blocks(clear)

    def block_number(segments: _Segments, rows: int) -> pa.Array:
        return pa.array(np.full(rows, segments.table["block"][0].as_py(), np.int32))

    def ask_parts(block: pa.Table) -> pa.Table:
        segments = _Segments(block, length)
        keys = Keys(segments.parts, blocks)
        bits = np.frexp(segments.contents_of_parts(keys))[1].astype(np.uint8)
        columns = {"keys": keys.per_shard(lambda a, b: keys.distinct[a:b].astype("<u4").tobytes()), "bits": keys.per_shard(lambda a, b: bits[a:b].tobytes())}
        sent = {name: pa.array(values, pa.binary()) for name, values in columns.items()}
        return pa.table({"block": block_number(segments, len(keys.shards)), "shard": pa.array(keys.shards.astype(np.int32)), **sent})

    def judge_parts(shard: pa.Table) -> pa.Table:
        return pa.concat_tables([mark_shared(shard, SHARED_PART, "<u4", earlier=False), mark_crowded(shard, CROWDED_PART, "<u4", CROWDED)])

    def ask_segments(block: pa.Table, answers: pa.Table) -> pa.Table:
        segments = _Segments(block, length)
        whole, crowded = _repeated(segments, blocks, answers)
        keys, strings = whole.contents, crowded.hashes(SHARDS * blocks)
        starts, counts, ranks = segments.starts[whole.first], whole.counts, segments.rank[whole.first]
        data = segments.texts.data
        columns = {
            "counts": keys.per_shard(lambda a, b: counts[a:b].astype("<u2").tobytes()),
            "ranks": keys.per_shard(lambda a, b: ranks[a:b].astype("<u4").tobytes()),
            "text": keys.per_shard(lambda a, b: data[_ragged(starts[a:b], counts[a:b] + length - 1)].tobytes()),
            "keys": [None] * len(keys.shards) + strings.per_shard(lambda a, b: strings.distinct[a:b].astype("<u8").tobytes()),
        }
        shards = np.concatenate([keys.shards, strings.shards]).astype(np.int32)
        sent = {name: pa.array(values + [None] * (len(shards) - len(values)), pa.binary()) for name, values in columns.items()}
        return pa.table({"block": block_number(segments, len(shards)), "shard": pa.array(shards), **sent})

    def find_copies(shard: pa.Table) -> pa.Table:
        by_hash = shard["keys"].is_valid()
        whole, strings = shard.filter(pc.invert(by_hash)), shard.filter(by_hash)
        out = [mark_shared(strings, BY_HASH, "<u8", earlier=True)] if strings.num_rows else []
        if whole.num_rows:
            counts = [np.frombuffer(x.as_buffer(), "<u2").astype(np.int64) for x in whole["counts"]]
            owner = np.repeat(whole["block"].to_numpy().astype(np.int64), [len(c) for c in counts]) << 32
            owner |= np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in whole["ranks"]]).astype(np.int64)
            found = copies_of_earlier(b"".join(whole["text"].to_pylist()), np.concatenate(counts), owner, length)
            out.append(answered(whole, IN_SEGMENT, found, [c.sum() for c in counts]))
        return pa.concat_tables(out)

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        segments = _Segments(block, length)
        texts, data = segments.texts, segments.texts.data
        whole, crowded = _repeated(segments, blocks, answers)
        strings = crowded.hashes(SHARDS * blocks)
        in_segment = whole.contents.marked(_of_level(answers, IN_SEGMENT), whole.counts)
        by_hash = strings.marked(_of_level(answers, BY_HASH))[strings.which] | crowded.later(strings)
        gone = np.zeros(len(data), bool)
        whole.mark_gone(in_segment, gone)
        crowded.mark_gone(by_hash, gone)
        gone = spread(gone, length)
        if whole_characters:
            fill_characters(gone, data)
        starts_run = gone.copy()
        starts_run[1:] &= ~gone[:-1]
        begin = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        starts_run[begin] = gone[begin]
        removed = texts.per_text(gone)
        ends = texts.offsets - np.concatenate([[0], np.cumsum(removed)])
        kept = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])]).cast(pa.binary())
        out = segments.table.drop_columns("block")
        for name, column in zip(added, (kept, np.diff(texts.offsets), removed, texts.per_text(starts_run)), strict=True):
            out = out.append_column(name, pa.array(column))
        return out

    parts = dealt.groupBy("block").applyInArrow(ask_parts, "block int, shard int, keys binary, bits binary").groupBy("shard").applyInArrow(judge_parts, ANSWERS)
    asked = dealt.groupBy("block").cogroup(parts.groupBy("block")).applyInArrow(ask_segments, "block int, shard int, counts binary, ranks binary, text binary, keys binary")
    answers = parts.union(asked.groupBy("shard").applyInArrow(find_copies, ANSWERS))
    fields = [T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in added[1:])]
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, T.StructType([*clear.schema, *fields]))


def fill_characters(gone: np.ndarray, data: np.ndarray) -> None:
    """Marks all bytes of every character that has a marked one."""
    inside = (data[1:] & 0xC0) == 0x80
    for one, other in ((gone[:-1], gone[1:]), (gone[1:], gone[:-1])):
        while (more := inside & other & ~one).any():
            one |= more


def copies_of_earlier(text: bytes, counts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Marks the strings of each segment that a segment of a smaller owner also has.

    ``text`` holds the segments, each with ``counts`` strings of ``length`` bytes that start one byte apart.
    """
    data = np.frombuffer(text, np.uint8)
    sizes = counts + length - 1
    starts = np.cumsum(sizes) - sizes
    # Blocks send many equal segments; each is sorted once, for its smallest owner.
    same = Texts(pa.array([text], pa.large_binary())).hashes(starts, starts + sizes)
    _, first, which = np.unique(same, return_index=True, return_inverse=True)
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, which, owner)
    data, counts_once = data[_ragged(starts[first], sizes[first])], counts[first]
    begins = np.cumsum(sizes[first]) - sizes[first]
    strings = _ragged(begins, counts_once)
    wanted = np.zeros(len(data), bool)
    wanted[strings] = True
    order = sorted_suffixes(data, wanted, length)
    groups = np.concatenate([[0], np.flatnonzero(common_prefixes(data, order, length) < length) + 1])
    owner_at = np.zeros(len(data), np.int64)
    owner_at[strings] = np.repeat(least, counts_once)
    smallest = np.minimum.reduceat(owner_at[order], groups)
    owner_at[order] = np.repeat(smallest, np.diff(np.append(groups, len(order))))
    return owner_at[_ragged(begins[which], counts)] < np.repeat(owner, counts)
