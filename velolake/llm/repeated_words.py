"""Removing passages that a document shares with an earlier one, by runs of words.

Runs are searched level by level: only where a short run occurs in several
documents is the run of twice its length looked up, until none is left or the
wanted length is reached. Of the short runs, the search needs one in every
long run: the one with the smallest hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velolake.llm.blocks import Keys, by_doc_id, in_blocks, shared_keys
from velolake.llm.texts import CHUNK_BYTES, Texts, covered, window_hashes

_QUESTIONS = "block int, shard int, keys binary"


class _Words:
    """The words of a block's documents."""

    def __init__(self, block: pa.Table):
        self.table, rank = by_doc_id(block)
        hashes, texts, self.spans = [], [], []
        for begin, rows in _slices(self.table):
            text = Texts(rows)
            starts, ends, of = text.words()
            hashes.append(text.hashes(starts, ends))
            texts.append(of + begin)
            self.spans.append((text, starts, ends))
        self.hashes, self.text = np.concatenate(hashes), np.concatenate(texts)
        self.rank = rank[self.text]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all runs of that length, and which lie in one document."""
        found = window_hashes(self.hashes, length)
        return found, self.text[: len(found)] == self.text[length - 1 :][: len(found)]


def _slices(block: pa.Table):
    """Texts of about a chunk at a time, with the number of their first row."""
    column = block["text"].combine_chunks() if block["text"].num_chunks != 1 else block["text"].chunk(0)
    sizes = np.cumsum([0, *(len(x.as_buffer() or b"") for x in column)])
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + CHUNK_BYTES, "right")) - 1)
        yield begin, column.slice(begin, end - begin)
        begin = end


def least_within(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive hashes."""
    size, out = 1, hashes
    while size * 2 <= width:
        out, size = np.minimum(out[:-size], out[size:]), size * 2
    return out if size == width else np.minimum(out[: len(hashes) - width + 1], out[width - size :])


def _levels(words: _Words, window: int, shards: int, answers: pa.Table | None) -> tuple[Keys, np.ndarray, Keys | None, np.ndarray | None]:
    """The short runs asked about and where they are; with their answers also the long ones."""
    short = -(-window // 2)
    runs, _ = words.runs(short)
    long_runs, whole = words.runs(window)
    least = least_within(runs, window - short + 1) if len(long_runs) else long_runs
    at = np.flatnonzero(whole)
    anchors = Keys(least[at], shards)
    if answers is None:
        return anchors, at, None, None
    # Documents of this block may share a run that no other block has.
    rank = words.rank[at]
    several = np.zeros(len(anchors.first), bool)
    several[anchors.which[rank != rank[anchors.first][anchors.which]]] = True
    alive = (anchors.marked(answers.filter(pc.equal(answers["level"], 0))) | several)[anchors.which]
    return anchors, at, Keys(long_runs[at[alive]], shards), at[alive]


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Every document without the words in runs of ``window`` that also start in one with a smaller ``doc_id``.

    Runs are judged on the input. The words left stand in ``text`` with one space
    between them, and ``n_words`` and ``n_removed`` count the words. A null text
    has no words. Rows without a ``doc_id`` count as later than all others, and
    rows of one ``doc_id`` take nothing from each other.
    """
    clear = docs.drop("block", "n_words", "n_removed")
    dealt, shards = in_blocks(clear)

    def questions(words: _Words, keys: Keys, width: str) -> pa.Table:
        sent = keys.per_shard(lambda a, b: keys.distinct[a:b].astype(width).tobytes())
        block = pa.array(np.full(len(sent), words.table["block"][0].as_py(), np.int32))
        return pa.table({"block": block, "shard": pa.array(keys.shards.astype(np.int32)), "keys": pa.array(sent, pa.binary())})

    def ask_short(block: pa.Table) -> pa.Table:
        words = _Words(block)
        return questions(words, _levels(words, window, shards, None)[0], "<u4")

    def ask_long(block: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(block)
        return questions(words, _levels(words, window, shards, answers)[2], "<u8")

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(block)
        _, _, keys, at = _levels(words, window, shards, answers)
        rank = words.rank[at]
        earlier = keys.marked(answers.filter(pc.equal(answers["level"], 1)))[keys.which] | (rank > rank[keys.first][keys.which])
        gone = covered(at[earlier], window, len(words.hashes))
        texts, begin = [], 0
        for text, starts, ends in words.spans:
            texts += _kept_words(text, starts, ends, ~gone[begin : begin + len(starts)])
            begin += len(starts)
        rows = words.table.num_rows
        out = words.table.set_column(words.table.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).drop_columns("block")
        counts = np.bincount(words.text, minlength=rows), np.bincount(words.text[gone], minlength=rows)
        return out.append_column("n_words", pa.array(counts[0])).append_column("n_removed", pa.array(counts[1]))

    short = shared_keys(dealt.groupBy("block").applyInArrow(ask_short, _QUESTIONS), 0, "<u4", earlier=False)
    long = dealt.groupBy("block").cogroup(short.groupBy("block")).applyInArrow(ask_long, _QUESTIONS)
    answers = short.union(shared_keys(long, 1, "<u8", earlier=True))
    schema = T.StructType([*clear.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)


def _kept_words(text: Texts, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> list[str]:
    """The kept words of each text, joined by single spaces."""
    edge = np.zeros(len(text.data) + 1, np.int8)
    edge[starts[kept]] += 1
    edge[ends[kept]] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    data = text.data.copy()
    # The byte after a word is white space or belongs to the next text, unless the word ends all texts.
    last = ends[kept][np.diff(text.text_of(starts[kept]), append=-1) == 0]
    data[last] = 32
    inside[last] = True
    ends_of_text = np.concatenate([[0], np.cumsum(inside)])[text.offsets]
    joined = data[inside].tobytes()
    return [joined[a:b].decode() for a, b in zip(ends_of_text, ends_of_text[1:], strict=False)]
