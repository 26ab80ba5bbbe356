"""Sorting suffixes in two stages."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The wanted positions of a text, ordered by the first ``length`` bytes from there, or more.

    Only suffixes that are smaller than the one after them are sorted directly.
    The others follow from a scan over the buckets of first bytes: when a
    suffix is reached, the one a byte before it is next in its own bucket.
    """
    # A zero byte ends the text, as nothing is smaller.
    text, wanted = np.append(text, np.uint8(0)), np.append(wanted, False)
    size = len(text)
    at = np.arange(size, dtype=np.int32)
    # The next place where neighbouring bytes differ decides; the last suffix is sorted directly.
    differs = np.append(text[:-1] != text[1:], True)
    decides = np.minimum.accumulate(np.where(differs, at, size - 1)[::-1])[::-1]
    smaller = np.append(text[:-1] < text[1:], True)[decides]
    # A larger suffix needs all those after it up to the next smaller one.
    until = np.minimum.accumulate(np.where(smaller, at, size - 1)[::-1])[::-1]
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, np.flatnonzero(wanted), 1)
    np.add.at(edge, until[wanted] + 1, -1)
    needed = np.cumsum(edge[:-1]) > 0
    induced = needed & ~smaller

    padded = np.concatenate([text, np.zeros(length + 16, np.uint8)])
    words = np.ndarray(size + length + 8, ">u8", padded, strides=(1,))
    direct = np.flatnonzero(needed & smaller).astype(np.int32)
    direct = direct[np.lexsort([words[direct + i].astype(np.uint64) for i in reversed(range(0, length, 8))])]
    bounds = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        bucket = []
        new = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int32)
        while len(new):
            bucket.append(new)
            new = new[new > 0] - 1
            new = new[induced[new] & (text[new] == byte)]
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        found = np.concatenate(bucket)
        out.append(found)
        before = found[found > 0] - 1
        before = before[induced[before] & (text[before] > byte)]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        for b in np.flatnonzero(counts):
            waiting[b].append(before[ends[b] - counts[b] : ends[b]])
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes each suffix but the first shares with the one before it, up to ``limit``."""
    padded = np.concatenate([text, np.zeros(limit + 16, np.uint8)])
    words = np.ndarray(len(text) + limit + 8, "<u8", padded, strides=(1,))
    shared = np.zeros(max(len(order) - 1, 0), np.int32)
    same = np.arange(len(shared))
    for i in range(0, limit, 8):
        apart = words[order[same] + i] ^ words[order[same + 1] + i]
        # The zero bits below the lowest one that differs.
        shared[same] += (np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)) // 8).astype(np.int32)
        same = same[apart == 0]
    return np.minimum(shared, limit)
