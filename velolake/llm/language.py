"""Language identification by a small convolutional network over bytes.

Every text is read whole, in windows of fixed length. Filters of several
widths slide over a window's bytes, each keeps its strongest response, and a
softmax layer turns those into the probability of each language. The
probabilities of a text are the mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velolake.llm.texts import Texts, chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
BYTE_VALUES = 8
STEPS = 600
BATCH = 128
UNKNOWN = "und"
#: Windows scored together.
TOGETHER = 256

_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


@dataclass
class LanguageModel:
    languages: list[str]
    #: What each byte looks like to the filters, the filters over the widest window, their bias, and the last layer.
    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the filters see at each place, and how they respond, for rows of bytes."""
        seen = self.bytes_[windows]
        places = windows.shape[1] - max(WIDTHS) + 1
        seen = np.concatenate([seen[:, j : j + places] for j in range(max(WIDTHS))], axis=2)
        return seen, seen @ self.filters

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        strongest = np.maximum(self.responses(windows)[1].max(1) + self.bias, 0)
        return _softmax(np.hstack([strongest, np.ones((len(windows), 1), np.float32)]) @ self.output)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def windows_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with zero bytes, and the text of each."""
    counts = -(-np.diff(texts.offsets) // WINDOW)
    of = np.repeat(np.arange(len(texts)), counts)
    out = np.zeros((len(of), WINDOW), np.uint8)
    position = np.arange(len(texts.data)) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets))
    out.reshape(-1)[np.repeat((np.cumsum(counts) - counts) * WINDOW, np.diff(texts.offsets)) + position] = texts.data
    return out, of


def fit(texts: list[str], languages: list[str], steps: int = STEPS) -> LanguageModel:
    """Train on labelled texts; every language counts alike, however many texts it has."""
    names = sorted(set(languages))
    windows, of = windows_of(Texts(pa.array(texts, pa.string())))
    label = np.array([names.index(x) for x in languages], np.int64)[of]
    random = np.random.default_rng(0)
    width, count = max(WIDTHS) * BYTE_VALUES, len(WIDTHS) * FILTERS
    # A filter narrower than the widest sees nothing of the bytes beyond its width.
    sees = np.repeat(np.stack([np.arange(width) < w * BYTE_VALUES for w in WIDTHS], 1), FILTERS, axis=1)
    model = LanguageModel(
        names,
        random.normal(0, 0.5, (256, BYTE_VALUES)).astype(np.float32),
        (random.normal(0, 0.3, (width, count)) * sees).astype(np.float32),
        np.zeros(count, np.float32),
        random.normal(0, 0.1, (count + 1, len(names))).astype(np.float32),
    )
    weights = [model.bytes_, model.filters, model.bias, model.output]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows = [np.flatnonzero(label == i) for i in range(len(names))]
    rows = [r for r in rows if len(r)]
    for step in range(1, steps + 1 if rows and len(names) > 1 else 1):
        batch = np.array([random.choice(rows[i]) for i in random.integers(0, len(rows), BATCH)])
        seen, response = model.responses(windows[batch])
        at = response.argmax(1)
        each = np.arange(BATCH)[:, None]
        strongest = np.take_along_axis(response, at[:, None], 1)[:, 0] + model.bias
        hidden = np.hstack([np.maximum(strongest, 0), np.ones((BATCH, 1), np.float32)])
        error = _softmax(hidden @ model.output)
        error[np.arange(BATCH), label[batch]] -= 1
        error /= BATCH
        back = (error @ model.output[:-1].T) * (strongest > 0)
        found = seen[each, at]
        to_bytes = (back[:, :, None] * model.filters.T).reshape(BATCH, count, max(WIDTHS), BYTE_VALUES)
        byte_gradient = np.zeros_like(model.bytes_)
        np.add.at(byte_gradient, windows[batch][each[:, :, None], at[:, :, None] + np.arange(max(WIDTHS))], to_bytes)
        gradients = [byte_gradient, np.einsum("bfw,bf->wf", found, back) * sees, back.sum(0), hidden.T @ error]
        for w, g, m, s in zip(weights, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    found = texts.per_text(_ASCII_LETTER[texts.data]) > 0
    for i in np.flatnonzero(~found & (np.diff(texts.offsets) > 1)):
        found[i] = any(map(str.isalpha, texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()))
    return found


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds the likeliest language of every whole text and its probability.

    Texts that are null or have no letter get ``und`` with score 0, as does
    every text if the model knows no language.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            texts = Texts(rows["text"])
            windows, of = windows_of(texts)
            total = np.zeros((len(texts), max(1, len(model.languages))))
            for i in range(0, len(of) if model.languages else 0, TOGETHER):
                np.add.at(total, of[i : i + TOGETHER], model.probabilities(windows[i : i + TOGETHER]))
            total /= np.maximum(np.bincount(of, minlength=len(texts)), 1)[:, None]
            known = has_letter(texts) & bool(model.languages)
            best = total.argmax(1)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores = np.where(known, np.clip(total.max(1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores)], [*rows.schema.names, language, score])

    clear = docs.drop(language, score)
    return clear.mapInArrow(identified, T.StructType([*clear.schema, T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())]))
