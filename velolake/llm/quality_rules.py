"""Rules that keep or reject a document by simple counts over its text.

The rules run as a cascade: each sees only what the earlier ones passed. A
sample tells what each rule costs and how many documents it rejects, and the
rules run in descending order of rejections per cost. The order changes the
time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velolake.llm.texts import IS_WORD, Texts, chunks, covered, mixed, window_hashes

#: Documents that the cost and selectivity of the rules are measured on.
SAMPLE_ROWS = 1000
REPEAT_WINDOW = 8

IS_SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])
IS_UPPER = np.isin(np.arange(256), range(65, 91))
IS_LETTER = IS_UPPER | np.isin(np.arange(256), range(97, 123)) | (np.arange(256) >= 0x80)
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def count_words(texts: Texts) -> np.ndarray:
    return np.bincount(texts.words()[2], minlength=len(texts))


def count_word_characters(texts: Texts) -> np.ndarray:
    """Code points in words."""
    return texts.per_text((IS_WORD & STARTS_CHARACTER)[texts.data])


def count_symbols(texts: Texts) -> np.ndarray:
    return texts.per_text(IS_SYMBOL[texts.data])


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the lines that have a word."""
    starts, ends, of = texts.lines()
    words = np.concatenate([[0], np.cumsum(IS_WORD[texts.data])])
    filled = words[ends] > words[starts]
    return starts[filled], ends[filled], of[filled]


def _repeats(texts: Texts, starts: np.ndarray, ends: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Marks the lines that equal an earlier line of their text."""
    repeats = np.ones(len(of), bool)
    repeats[np.unique(texts.hashes(starts, ends) ^ mixed(of.astype(np.uint64)), return_index=True)[1]] = False
    return repeats


def count_repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    starts, ends, of = _lines(texts)
    return np.bincount(of[_repeats(texts, starts, ends, of)], minlength=len(texts))


def count_repeated_words(texts: Texts, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words in runs of ``window`` words that their text has twice or more, the first included."""
    starts, ends, of = texts.words()
    keys = window_hashes(texts.hashes(starts, ends), window)
    inside = np.flatnonzero(of[: len(keys)] == of[window - 1 :][: len(keys)])
    _, group, size = np.unique(keys[inside] ^ mixed(of[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    return np.bincount(of, covered(inside[size[group] > 1], window, len(starts)), minlength=len(texts)).astype(np.int64)


#: Columns of :func:`judge_quality` with the counts behind the verdict.
COUNTS: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": count_words,
    "word_chars": count_word_characters,
    "n_symbols": count_symbols,
    "n_dup_lines": count_repeated_lines,
    "n_repeat_words": count_repeated_words,
}


def too_short(texts: Texts) -> np.ndarray:
    """Fewer than 20 words."""
    return count_words(texts) < 20


def repetitive(texts: Texts) -> np.ndarray:
    """Over 30% of the words in repeated runs of eight."""
    return 100 * count_repeated_words(texts) > 30 * count_words(texts)


def many_symbols(texts: Texts) -> np.ndarray:
    """More than one markup symbol for every five words."""
    return 5 * count_symbols(texts) > count_words(texts)


def odd_words(texts: Texts) -> np.ndarray:
    """Words of under 2 or over 20 characters on average."""
    words, characters = count_words(texts), count_word_characters(texts)
    return (characters < 2 * words) | (characters > 20 * words)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Over 30% of the characters are in lines that equal an earlier one, so a short line may come again."""
    starts, ends, of = _lines(texts)
    before = np.concatenate([[0], np.cumsum(STARTS_CHARACTER[texts.data])])
    characters, repeats = before[ends] - before[starts], _repeats(texts, starts, ends, of)
    repeated = np.bincount(of[repeats], characters[repeats], len(texts))
    return 10 * repeated > 3 * np.bincount(of, characters, len(texts))


def few_letters(texts: Texts) -> np.ndarray:
    """Letters are less than half of the characters in words."""
    return 2 * texts.per_text((IS_LETTER & STARTS_CHARACTER)[texts.data]) < count_word_characters(texts)


def shouting(texts: Texts) -> np.ndarray:
    """Over 40% of the letters are capitals."""
    return 5 * texts.per_text(IS_UPPER[texts.data]) > 2 * texts.per_text((IS_LETTER & STARTS_CHARACTER)[texts.data])


BASE_RULES = (too_short, repetitive)
FURTHER_RULES = (many_symbols, odd_words, repeated_lines, few_letters, shouting)

Rule = Callable[[Texts], np.ndarray]


def ordered_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, highest first, as measured on the first rows."""
    sample = Texts(pa.array([text for (text,) in docs.select("text").take(sample_rows)], pa.string()))
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = int(rule(sample).sum())
        gain[rule] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda rule: -gain[rule])


def passes(texts: pa.Array, rules: Sequence[Rule], candidates: np.ndarray) -> np.ndarray:
    """Which texts pass all rules; a rule reads only candidates that the earlier ones passed."""
    left = np.flatnonzero(candidates)
    for rule in rules:
        if len(left):
            left = left[~rule(Texts(texts.take(pa.array(left))))]
    out = np.zeros(len(texts), bool)
    out[left] = True
    return out


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns; null and empty texts fail."""
    ordered = ordered_rules(docs, rules)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            yield rows.filter(pa.array(passes(rows["text"], ordered, np.ones(rows.num_rows, bool))))

    return docs.mapInArrow(kept, docs.schema)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Adds to every document its counts, ``base_failed`` and ``kept``.

    ``base_failed`` tells whether a base rule rejects the text. The further
    rules then judge the others. A null text counts as an empty one.
    """
    ordered = ordered_rules(docs, FURTHER_RULES)
    names = [*COUNTS, "base_failed", "kept"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            texts = Texts(rows["text"])
            counts = {name: count(texts).astype(np.int64) for name, count in COUNTS.items()}
            failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
            added = [*counts.values(), failed, passes(rows["text"], ordered, ~failed)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, added)], [*rows.schema.names, *names])

    fields = [T.StructField(n, T.LongType()) for n in COUNTS] + [T.StructField(n, T.BooleanType()) for n in names[-2:]]
    clear = docs.drop(*names)
    return clear.mapInArrow(judged, T.StructType([*clear.schema, *fields]))
