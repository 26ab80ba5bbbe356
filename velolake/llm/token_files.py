"""Token files: tokenized documents stored as wavelet matrices.

A shard holds the ids of consecutive documents as one bit-plane per bit of an
id. Each plane carries running counts of its ones, so that the compressed
file itself answers which token stands at a position, how often a token
occurs before one, and where its k-th occurrence is.

Shards are rows of a Parquet table, which any store that Spark can write may
hold. Documents lie in ascending ``doc_id``, nulls first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from velolake.llm.texts import Texts, chunks
from velolake.llm.tokens import byte_level_encoder

#: A shard takes whole documents until it has this many tokens.
SHARD_TOKENS = 1 << 20
#: Bits between two running counts of a plane.
COUNTED = 512

SHARD_SCHEMA = "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, matrix binary"


class WaveletMatrix:
    """A sequence of ids as bit-planes, highest bit first.

    Below each plane the ids with a 0 there come first, then those with a 1,
    both in the order that they had.
    """

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.counts = [_running_ones(p) for p in planes]
        self.zeros = [size - int(c[-1]) for c in self.counts]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for level in reversed(range(bits)):
            ones = (rest & rest.dtype.type(1 << level)) != 0
            planes.append(_packed(ones))
            rest = np.concatenate([np.compress(~ones, rest), np.compress(ones, rest)])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        """Size and number of planes, then for each plane its running counts and its bits."""
        head = np.array([self.size, len(self.planes)], "<u8").tobytes()
        return head + b"".join(c.astype("<u4").tobytes() + p.tobytes() for c, p in zip(self.counts, self.planes, strict=True))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, levels = map(int, np.frombuffer(data, "<u8", 2))
        out = cls(size, [])
        width = -(-size // COUNTED)
        at = 16
        for _ in range(levels):
            out.counts.append(np.frombuffer(data, "<u4", width + 1, at).astype(np.int64))
            at += 4 * (width + 1)
            out.planes.append(np.frombuffer(data, np.uint8, width * COUNTED // 8, at))
            at += width * COUNTED // 8
            out.zeros.append(size - int(out.counts[-1][-1]))
        return out

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[:zeros]
            above[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << level)
            out = above
        return out.astype("<u4")

    def access(self, position: int) -> int:
        """The id at a position."""
        token = 0
        for level in range(len(self.planes)):
            one = int(self.planes[level][position >> 3]) >> (position & 7) & 1
            before = self._ones(level, position)
            position = self.zeros[level] + before if one else position - before
            token = token << 1 | one
        return token

    def rank(self, token: int, position: int) -> int:
        """How often the id occurs before a position."""
        first, last = self._range(token, position)
        return last - first

    def select(self, token: int, k: int) -> int | None:
        """The position of the k-th occurrence of the id, from 0; None if there are fewer."""
        first, last = self._range(token, self.size)
        if not 0 <= k < last - first:
            return None
        position = first + k
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            position = self._nth(level, one, position - self.zeros[level] * one)
        return position

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where below the last plane the occurrences of the id before ``end`` lie."""
        if token >> len(self.planes):
            return 0, 0
        first, last = 0, end
        for level in range(len(self.planes)):
            a, b = self._ones(level, first), self._ones(level, last)
            if token >> (len(self.planes) - 1 - level) & 1:
                first, last = self.zeros[level] + a, self.zeros[level] + b
            else:
                first, last = first - a, last - b
        return first, last

    def _ones(self, level: int, position: int) -> int:
        """Ones of a plane before a position."""
        block = position // COUNTED
        bits = self.planes[level][block * COUNTED // 8 : (position + 7) // 8]
        return int(self.counts[level][block]) + int(np.unpackbits(bits, count=position - block * COUNTED, bitorder="little").sum()) if len(bits) else int(self.counts[level][block])

    def _nth(self, level: int, one: int, n: int) -> int:
        """The position of the n-th bit of that kind in a plane."""
        ones = self.counts[level]
        before = ones if one else np.arange(len(ones)) * COUNTED - ones
        block = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * COUNTED // 8 : (block + 1) * COUNTED // 8], bitorder="little")
        return block * COUNTED + int(np.flatnonzero(bits == one)[n - int(before[block])])


def _packed(ones: np.ndarray) -> np.ndarray:
    plane = np.zeros(-(-len(ones) // COUNTED) * COUNTED // 8, np.uint8)
    bits = np.packbits(ones, bitorder="little")
    plane[: len(bits)] = bits
    return plane


def _running_ones(plane: np.ndarray) -> np.ndarray:
    ones = np.bitwise_count(plane.view("<u8")).reshape(-1, COUNTED // 64).sum(1, dtype=np.int64)
    return np.concatenate([[0], np.cumsum(ones)])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenize every text and write the shards to a new folder.

    Each document's ids end with ``end_id``; a null text has only that.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        sizes: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            nonlocal done
            ids, counts = np.concatenate(held), np.concatenate(sizes)
            row = {"part": part, "start_in_part": done, "n_tokens": len(ids), "doc_ids": [*doc_ids], "doc_tokens": counts, "matrix": WaveletMatrix.of(ids).to_bytes()}
            done += len(ids)
            for x in (doc_ids, sizes, held):
                x.clear()
            return pa.RecordBatch.from_pylist([row], SHARD_ARROW)

        encoder = byte_level_encoder(tokenizer_json)
        for rows in chunks(batches, "text"):
            ids, offsets = encoder.encode(Texts(rows["text"]))
            held.append(np.insert(ids, offsets[1:], end_id))
            sizes.append(np.diff(offsets) + 1)
            doc_ids += rows["doc_id"].to_pylist()
            if sum(map(len, held)) >= SHARD_TOKENS:
                yield shard()
        if held:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


SHARD_ARROW = pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("matrix", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``token_ids``.

    ``token_ids`` are little-endian unsigned 32-bit integers. The driver gets
    one count for each part that was written, never one for each document.
    """
    table = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = sorted(table.groupBy("part").sum("n_tokens").collect())
    before, total = {}, 0
    for part, n in totals:
        before[part] = total
        total += n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in ("part", "start_in_part", "doc_ids", "doc_tokens", "matrix")}
                sizes = row["doc_tokens"].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = WaveletMatrix.from_bytes(row["matrix"].as_py()).ids()
                offsets = np.concatenate([[0], 4 * ends])
                start = before[row["part"].as_py()] + row["start_in_part"].as_py() + ends - sizes
                packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(start), pa.array(sizes), packed.cast(pa.binary())], ["doc_id", "start", "n_tokens", "token_ids"])

    return table.mapInArrow(documents, "doc_id long, start long, n_tokens long, token_ids binary")
