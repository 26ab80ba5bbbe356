"""Finding content that blocks of documents share, without a row for every piece of it.

Documents are dealt into blocks by ranges of ``doc_id``. A block asks about
the keys it holds, each once however often it occurs, and the keys are dealt
into shards by value. A shard marks those that other blocks hold too, and the
block gets one bit back for each key. So a key in a third of all documents
costs a shard one entry for each block, and an earlier block always means a
smaller ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block, of which there are at least some so that all cores have work.
BLOCK_BYTES = 24 << 20
LEAST_BLOCKS = 64

ANSWERS = "level int, block int, shard int, found binary"


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """The documents with their ``block``, dealt by it, and the number of blocks, which is also that of shards.

    Documents of one ``doc_id`` share a block; those without one are in the last.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK_BYTES))
    shares = F.array(*(F.lit(i / blocks) for i in range(1, blocks)))
    bounds = np.unique(docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or [])

    @F.pandas_udf("int")
    def block_of(doc_id: pd.Series) -> pd.Series:
        known = doc_id.notna()
        return pd.Series(np.where(known, np.searchsorted(bounds, doc_id.where(known, 0).astype("int64")), len(bounds))).astype("int32")

    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.withColumn("block", block_of("doc_id")).repartition(max(blocks, least), "block"), blocks


def by_doc_id(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows of a block in ascending order, those without an id last, and the rank of each row's id."""
    block = block.take(pc.sort_indices(block, [("doc_id", "ascending")])).combine_chunks()
    ids = block["doc_id"]
    new = pc.not_equal(pc.fill_null(ids[1:], -1), pc.fill_null(ids[:-1], -1)).to_numpy() | (ids[1:].is_null().to_numpy() != ids[:-1].is_null().to_numpy())
    return block, np.concatenate([[0], np.cumsum(new)])[: block.num_rows]


class Keys:
    """The distinct keys of a block, in the order in which it asks about them.

    Keys are dealt into shards by their own value, or by that of ``dealt_by``, which equal keys share.
    """

    def __init__(self, keys: np.ndarray, shards: int, dealt_by: np.ndarray | None = None):
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        shard = ((distinct if dealt_by is None else dealt_by[first]) >> np.uint64(32)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        #: Where each distinct key occurs first, and for every key its number among the distinct ones.
        self.first = first[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.which = place[which]
        self.distinct = distinct[order]
        self.shards, begins = np.unique(shard[order], return_index=True)
        self.bounds = np.append(begins, len(order))

    def per_shard(self, values: Callable[[int, int], bytes]) -> list[bytes]:
        """What to send to each shard, by a function of a range of distinct keys."""
        return [values(a, b) for a, b in zip(self.bounds, self.bounds[1:], strict=False)]

    def marked(self, answers: pa.Table, sizes: np.ndarray | None = None) -> np.ndarray:
        """The bits that came back: one for each distinct key, or as many as ``sizes`` says."""
        ends = self.bounds if sizes is None else np.concatenate([[0], np.cumsum(sizes)])[self.bounds]
        found = dict(zip(answers["shard"].to_pylist(), answers["found"].to_pylist(), strict=True))
        bits = [np.unpackbits(np.frombuffer(found[int(s)], np.uint8), count=int(b - a)) for s, a, b in zip(self.shards, ends, ends[1:], strict=False)]
        return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def shared_keys(questions: DataFrame, level: int, width: str, earlier: bool) -> DataFrame:
    """Marks the keys of ``questions`` (block, shard, keys) that another block, or only an earlier one, also has."""
    return questions.groupBy("shard").applyInArrow(lambda shard: mark_shared(shard, level, width, earlier), ANSWERS)


def mark_shared(shard: pa.Table, level: int, width: str, earlier: bool) -> pa.Table:
    """The answers of one shard for :func:`shared_keys`."""
    shard = shard.sort_by("block")
    keys, order, repeats = _in_order(shard, width)
    if not earlier:
        repeats[:-1] |= repeats[1:].copy()
    found = np.empty(len(keys), bool)
    found[order] = repeats
    return answered(shard, level, found, [k.as_buffer().size // np.dtype(width).itemsize for k in shard["keys"]])


def mark_crowded(shard: pa.Table, level: int, width: str, most: int) -> pa.Table:
    """Marks the keys behind which all blocks together may have over ``most`` contents.

    ``bits`` has a byte for each key: how many bits the block's number of contents takes.
    """
    keys, order, repeats = _in_order(shard, width)
    bits = np.concatenate([np.frombuffer(b.as_buffer(), np.uint8) for b in shard["bits"]])
    begins = np.flatnonzero(~repeats)
    total = np.add.reduceat(np.ldexp(1.0, bits[order].astype(np.int32)), begins)
    found = np.empty(len(keys), bool)
    found[order] = np.repeat(total > most, np.diff(np.append(begins, len(keys))))
    return answered(shard, level, found, [b.as_buffer().size for b in shard["bits"]])


def _in_order(shard: pa.Table, width: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a shard, their ascending order, and which of them in that order equal the one before."""
    keys = np.concatenate([np.frombuffer(k.as_buffer(), width) for k in shard["keys"]])
    order = np.argsort(keys, kind="stable")
    return keys, order, np.concatenate([[False], keys[order[1:]] == keys[order[:-1]]])


def answered(shard: pa.Table, level: int, found: np.ndarray, sizes: list[int]) -> pa.Table:
    """What a shard sends back: to each row as many of the marks as ``sizes`` says."""
    bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum(sizes)[:-1])]
    return pa.table({"level": pa.array([level] * len(bits), pa.int32()), "block": shard["block"], "shard": shard["shard"], "found": pa.array(bits, pa.binary())})
