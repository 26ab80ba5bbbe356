"""Packing tokenized documents into sequences of equal length.

A document is cut into full sequences and a rest. How the rests share
sequences is a cutting-stock problem over the histogram of their lengths: a
linear program chooses among patterns (how many rests of each length go into
one sequence), a knapsack finds the next useful pattern, and the rounded
patterns are filled with the documents in the order of their ranks. The
problem's size depends on the sequence length alone, not on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from velolake.llm.texts import Texts, chunks
from velolake.llm.tokens import byte_level_encoder

#: Lengths are rounded up to this many steps of a sequence when patterns are chosen.
STEPS = 256
#: The linear program stops here at the latest; its patterns are usable at any time.
MOST_ROUNDS = 4000

PIECE_SCHEMA = "doc_id long, doc_tokens long, start long, length long, steps int, part int, rank_in_part long, token_ids binary"


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, sequence: int = 2048) -> DataFrame:
    """One row for each piece of a document, with its tokens as little-endian unsigned 32-bit integers.

    Each document's ids end with ``end_id``, which is all that a null text has.
    ``steps``, ``part`` and ``rank_in_part`` rank pieces of about one length and
    serve :func:`place_pieces`. Write the result before using it, as it is costly.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(STEPS + 1, np.int64)
        encoder = byte_level_encoder(tokenizer_json)
        for rows in chunks(batches, "text"):
            ids, offsets = encoder.encode(Texts(rows["text"]))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            counts = -(-sizes // sequence)
            doc = np.repeat(np.arange(len(sizes)), counts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * sequence
            length = np.minimum(sizes[doc] - start, sequence)
            steps = -(-length * STEPS // sequence)
            order = np.argsort(steps, kind="stable")
            number = np.bincount(steps, minlength=STEPS + 1)
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number - seen, number)
            seen += number
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            tokens = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())
            columns = [rows["doc_id"].take(pa.array(doc)), sizes[doc], start, length, steps.astype(np.int32), np.full(len(doc), part, np.int32), rank, tokens]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def place_pieces(pieces: DataFrame) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the written pieces; offsets leave no gap in a sequence."""
    counts = pieces.groupBy("part", "steps").count()
    demand = np.zeros(STEPS, np.int64)
    for steps, n in counts.groupBy("steps").sum("count").collect():
        demand[steps - 1] = n
    patterns, times = cutting_patterns(demand)
    # For each length, the ranks that every pattern takes.
    before = np.cumsum(patterns * times[:, None], axis=0) - patterns * times[:, None]
    base = np.cumsum(times) - times
    slots = np.cumsum(patterns, axis=1) - patterns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            steps, rank = rows["steps"].to_numpy() - 1, rows["rank"].to_numpy()
            pattern = np.zeros(len(rank), np.int64)
            for s in np.unique(steps):
                mine, using = steps == s, np.flatnonzero(patterns[:, s] * times)
                pattern[mine] = using[np.searchsorted(before[using, s], rank[mine], "right") - 1]
            copies, within = patterns[pattern, steps], rank - before[pattern, steps]
            found = [base[pattern] + within // copies, slots[pattern, steps] + within % copies]
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, found)], [*rows.schema.names, "sequence_id", "slot"])

    earlier = F.coalesce(F.sum("count").over(Window.partitionBy("steps").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = pieces.join(counts.select("part", "steps", earlier.alias("earlier")), ["part", "steps"])
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("rank_in_part")).drop("part", "rank_in_part", "earlier")
    out = ranked.mapInArrow(placed, T.StructType([*ranked.schema, T.StructField("sequence_id", T.LongType()), T.StructField("slot", T.LongType())]))
    so_far = Window.partitionBy("sequence_id").orderBy("slot")
    return out.withColumn("offset", F.sum("length").over(so_far) - F.col("length")).drop("steps", "rank", "slot")


def cutting_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often each is used, which together hold ``demand[i]`` items of size ``i + 1``.

    A sequence holds ``len(demand)`` units. Column generation solves the linear
    program over all patterns; what rounding down leaves over is packed largest first.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    need = demand[sizes - 1].astype(float)
    basis = np.diag(capacity // sizes).astype(float)
    inverse, amount = np.diag(1 / np.diag(basis)), need / np.diag(basis)
    for _ in range(MOST_ROUNDS if len(sizes) else 0):
        column = _best_pattern(sizes, inverse.sum(0), capacity)
        if column is None:
            break
        direction = inverse @ column
        ratio = np.where(direction > 1e-9, amount / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(ratio.argmin())
        pivot = inverse[leaves] / direction[leaves]
        amount = np.maximum(amount - direction * ratio[leaves], 0)
        amount[leaves] = ratio[leaves]
        inverse = inverse - np.outer(direction, pivot)
        inverse[leaves] = pivot
        basis[:, leaves] = column
    used = np.floor(amount + 1e-6).astype(np.int64)
    left = np.maximum(demand[sizes - 1] - basis.astype(np.int64) @ used, 0)
    columns, times = [basis.astype(np.int64)], [used]
    while left.any():
        room, column = capacity, np.zeros(len(sizes), np.int64)
        for i in np.flatnonzero(left)[::-1]:
            column[i] = min(left[i], room // sizes[i])
            room -= column[i] * sizes[i]
        often = (left[column > 0] // column[column > 0]).min()
        left = left - often * column
        columns.append(column[:, None])
        times.append(np.array([often]))
    patterns = np.zeros((sum(map(len, times)), capacity), np.int64)
    patterns[:, sizes - 1] = np.hstack(columns).T
    return patterns, np.concatenate(times).astype(np.int64)


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray | None:
    """The most valuable content of one sequence, by dynamic programming; None if it is worth no more than one sequence."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        best[room] = best[room - 1]
        if fits:
            value = best[room - sizes[:fits]] + worth[:fits]
            if value[i := int(value.argmax())] > best[room] + 1e-12:
                best[room], last[room] = value[i], i
    if best[capacity] <= 1 + 1e-7:
        return None
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            column[last[room]] += 1
            room -= sizes[last[room]]
    return column
