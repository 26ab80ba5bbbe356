"""A quality score for documents: logistic regression on hashed words and word pairs.

The model is fitted by follow-the-regularised-leader updates, which keep a
weight at exactly zero until its feature has proved useful, and a score is
the sparse dot product of a text's features with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velolake.llm.texts import Texts, chunks, window_hashes

BITS = 20
PASSES = 3
#: Labelled texts whose features are computed at a time.
FIT_TOGETHER = 500


def features(texts: Texts, bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hashed feature and value of every distinct word and pair of neighbours; values of a text have length 1."""
    starts, ends, of = texts.words()
    words = texts.hashes(starts, ends)
    pairs = window_hashes(words, 2)
    same = of[:-1] == of[1:]
    cells = np.concatenate([words, pairs[same]]) >> np.uint64(64 - bits)
    both = np.unique(np.concatenate([of, of[:-1][same]]).astype(np.int64) << bits | cells.astype(np.int64))
    text = both >> bits
    return text, both & ((1 << bits) - 1), 1 / np.sqrt(np.bincount(text, minlength=len(texts)))[text]


def fit(texts: list[str | None], labels: np.ndarray, bits: int = BITS, passes: int = PASSES, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.1) -> np.ndarray:
    """Weights of all features, and of the constant at the end.

    Both labels weigh by their share, so that a score is a probability. Without
    any labelled text every weight is zero and every score one half.
    """
    cells: list[np.ndarray] = []
    for begin in range(0, len(texts), FIT_TOGETHER):
        some = Texts(pa.array(texts[begin : begin + FIT_TOGETHER], pa.string()))
        text, cell, _ = features(some, bits)
        cells += np.split(cell.astype(np.int32), np.searchsorted(text, np.arange(1, len(some))))
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.abs(z[at]) - l1
        return np.where(pull > 0, -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(texts)):
            at = np.append(cells[i], 1 << bits)
            x = np.append(np.full(len(cells[i]), 1 / np.sqrt(max(len(cells[i]), 1))), 1.0)
            w = weights(at)
            gradient = (sigmoid(w @ x) - labels[i]) * x
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return weights(slice(None)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Adds the probability of label 1 for every whole text; null and empty texts get that of no words."""
    bits = (len(weights) - 1).bit_length() - 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            text, cell, value = features(Texts(rows["text"]), bits)
            total = np.bincount(text, weights[cell] * value, rows.num_rows) + weights[-1]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sigmoid(total))], [*rows.schema.names, name])

    clear = docs.drop(name)
    return clear.mapInArrow(scored, T.StructType([*clear.schema, T.StructField(name, T.DoubleType())]))
