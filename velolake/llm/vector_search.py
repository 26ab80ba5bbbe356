"""Exact search for the vectors with the highest inner products.

Every query is scored against every vector, a block of queries and a block of
vectors at a time. A block of vectors lists, for each component, the rows
where it is not zero; the components of a query scatter their weighted lists
into an array of scores, from which a partial sort takes the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows in a block of queries and in a block of vectors.
QUERY_ROWS, VECTOR_ROWS = 256, 4096

_BLOCK = "ids binary, lengths binary, weights binary"


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best vectors of each query: ``query_id``, ``rank`` from 1, the vector's id and ``score``.

    Components count as ``floor(scale * x)`` and scores are exact 64-bit
    integers. Ties go to the smaller id, and no row matches one of its own id.
    Rows without an id, without a vector, or with a null, infinite or NaN
    component take no part; a shorter vector counts as zero in what it lacks.
    """
    cells = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = _blocks(queries, row_id, vector, scale, QUERY_ROWS).withColumn("block", F.monotonically_increasing_id())
    asked = asked.select("block", *(F.col(c).alias(f"query_{c}") for c in ("ids", "lengths", "weights")), F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"))
    held = _blocks(vectors, row_id, vector, scale, VECTOR_ROWS).withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(cells)).cast("int"))
    pairs = asked.join(held, "cell")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_buffer() if name != "block" and name != "cell" else batch[name][i].as_py() for name in batch.schema.names}
                query_ids, query_lengths, query_weights = (np.frombuffer(row[f"query_{c}"], np.int64) for c in ("ids", "lengths", "weights"))
                ids, lengths, weights = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "weights"))
                found = _best(query_ids, np.split(query_weights, np.cumsum(query_lengths)[:-1]), ids, _postings(lengths, weights), k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[0]), row["block"])), *map(pa.array, found)], ["block", "place", "query_id", row_id, "score"])

    scored = pairs.mapInArrow(best, f"block long, place long, query_id long, {row_id} long, score long")
    order = Window.partitionBy("query_id", "block", "place").orderBy(F.desc("score"), row_id)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", row_id, "score")


def _blocks(table: DataFrame, row_id: str, vector: str, scale: int, size: int) -> DataFrame:
    """The usable rows in blocks, ascending by id within each."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_(pc.is_valid(batch[row_id]), pc.is_valid(batch[vector])))
            for begin in range(0, batch.num_rows, size):
                rows = batch.slice(begin, size)
                rows = rows.take(pc.sort_indices(rows[row_id]))
                lengths = pc.list_value_length(rows[vector]).to_numpy().astype(np.int64)
                values = rows[vector].flatten().to_numpy(zero_copy_only=False).astype(float)
                of = np.repeat(np.arange(len(lengths)), lengths)
                good = np.bincount(of, ~np.isfinite(values), len(lengths)) == 0
                weights = np.floor(scale * values[good[of]]).astype(np.int64)
                block = [rows[row_id].to_numpy()[good].astype(np.int64), lengths[good], weights]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in block], ["ids", "lengths", "weights"])

    return table.select(row_id, vector).mapInArrow(packed, _BLOCK)


def _postings(lengths: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each component the rows where it is not zero, and its values there."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    component = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = np.flatnonzero(weights)
    used = used[np.argsort(component[used], kind="stable")]
    ends = np.cumsum(np.bincount(component[used], minlength=int(lengths.max(initial=0))))
    return [(slice(None) if len(at) == len(lengths) else row[at], weights[at]) for at in np.split(used, ends[:-1])] if len(ends) else []


def _best(query_ids: np.ndarray, queries: list[np.ndarray], ids: np.ndarray, postings: list, k: int) -> list[np.ndarray]:
    """Place and id of the query, id of the vector and score, for the best vectors of each query."""
    out = []
    for place, (query_id, query) in enumerate(zip(query_ids, queries, strict=False)):
        scores = np.zeros(len(ids), np.int64)
        for component in np.flatnonzero(query[: len(postings)]):
            rows, values = postings[component]
            scores[rows] += query[component] * values
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            mine = scores[others]
            least = np.partition(mine, len(mine) - k)[len(mine) - k]
            above = others[mine > least]
            others = np.concatenate([above, others[mine == least][: k - len(above)]])
        out.append((np.full(len(others), place), np.full(len(others), query_id), ids[others], scores[others]))
    return [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 4
