"""Words of whole texts as numpy arrays, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  Fingerprints are polynomials modulo 2**64
over random letter values, taken as differences of running sums, so the hash
of any run of words costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
# All of ASCII but letters and digits, for words without the punctuation around them.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# ASCII letters in lower case, other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Texts are taken in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19


class Words(NamedTuple):
    data: np.ndarray    # bytes of the block
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    first: np.ndarray   # words first[i] to first[i + 1] belong to text i


def split_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = WHITE) -> Words:
    """Find the words of texts that lie end to end in ``data``, cut at ``bounds``; ``gaps`` tells which bytes part words."""
    solid = ~gaps[data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    head = bounds[:-1][bounds[:-1] < len(data)]
    tail = bounds[1:][bounds[1:] > 0] - 1
    start[head], end[tail] = solid[head], solid[tail]
    starts = np.flatnonzero(start)
    return Words(data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds))


def text_blocks(column: pa.Array, lower: bool = False, gaps: np.ndarray = WHITE) -> Iterator[tuple[int, int, Words]]:
    """Blocks of a text column: rows ``lo`` to ``hi`` and their words. A null text has no words."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, 8 * texts.offset)
    letters = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + BLOCK_BYTES, side="right")) - 1)
        block = letters[bounds[lo]:bounds[hi]]
        yield lo, hi, split_words(LOWER[block] if lower else block, bounds[lo:hi + 1] - bounds[lo], gaps)
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _letters(seed: int) -> np.ndarray:
    return np.random.default_rng(1000 + seed).integers(1, 2**64, 256, np.uint64, endpoint=False)


@lru_cache(maxsize=2)
def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(np.random.default_rng(2000 + seed).integers(2**40, 2**62)) * 4 + 3
    grown = []
    for factor in (base % 2**64, pow(base, -1, 2**64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        grown.append(np.cumprod(steps, dtype=np.uint64))
    return grown[0], grown[1]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each span."""
    # One table serves all usual blocks, so that workers keep little between tasks.
    power, inverse = _powers(max(2 * BLOCK_BYTES, 1 << int(len(values)).bit_length()), seed)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return (total[ends] - total[starts]) * inverse[starts]


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of each word."""
    return mix(_spans(_letters(seed)[words.data], words.starts, words.ends, seed))


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of the words ``start`` to ``end`` of each span, their number included."""
    return mix(_spans(hashes, starts, ends, seed) + (ends - starts).astype(np.uint64))


def run_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive words of one text start."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - before, counts)


def occurrence_labels(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Fingerprints that also tell apart the first, second and later occurrence of a value within its owner."""
    order = np.argsort(mix(hashes + mix(owner.astype(np.uint64))), kind="stable")
    value, text = hashes[order], owner[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(fresh)
    earlier = np.arange(len(order)) - np.repeat(at, np.diff(np.append(at, len(order))))
    out = np.empty_like(hashes)
    out[order] = mix(value + earlier.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit fingerprints as Spark's signed longs."""
    return values.view(np.int64)
