"""Find benchmark items in documents: SimHash of item-sized windows, then exact shingle similarity.

A benchmark item and a window of the same number of words are compared as
multisets of runs of ``SHINGLE`` words, each weighted by how often it occurs:
the sum of the smaller weights over the sum of the larger ones must reach the
threshold.

1. Two multisets of ``n`` runs can reach a similarity ``s`` only if they share
   at least ``2 n s / (1 + s)`` runs, so windows with fewer runs known from the
   benchmark are left out, exactly.
2. The other windows get a 64-bit SimHash from running sums, one for each start.
3. The fingerprint is cut into ``BLOCKS`` blocks.  Fingerprints within
   ``RADIUS`` bits differ by at most ``BLOCK_RADIUS`` bits in some block, and
   the index lists every item under all such block values, so no fingerprint
   within the radius is missed.
4. Candidates are verified by their exact similarity.

A text that is shorter than an item can be that item less a few words, so it is
compared as one window with every longer item that it can still be similar to.

The benchmark is taken in parts of at most ``ITEMS_AT_ONCE`` items; each part
is broadcast and all documents are searched for it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.words import run_starts, span_hashes, text_blocks, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 4
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
ITEMS_AT_ONCE = 1000
# A part of the benchmark also ends at this many characters.
CHARS_AT_ONCE = 8_000_000


class Index(NamedTuple):
    ids: list
    runs: list[np.ndarray]      # fingerprints of each item's runs of words
    sizes: np.ndarray           # their number
    prints: np.ndarray          # SimHash of each item
    known: np.ndarray           # sorted fingerprints of all runs
    filter: np.ndarray          # a bit table that most other fingerprints fail
    first: list[np.ndarray]     # for each block: where a value's items begin
    items: list[np.ndarray]


def _signs(runs: np.ndarray) -> np.ndarray:
    """One row for each fingerprint and one column for each of its bits, as -1 or 1."""
    bits = np.unpackbits(runs.view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _packed(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def build_index(items: list[tuple], shingle: int = SHINGLE) -> Index:
    """Index ``(item_id, text)`` pairs; items of fewer than ``shingle`` words have nothing to compare and are left out."""
    ids, runs = [], []
    texts = pa.array([text for _, text in items], pa.string())
    for lo, _, words in text_blocks(texts, lower=True):
        at = run_starts(words.first, shingle)
        own = span_hashes(word_hashes(words), at, at + shingle)
        cut = np.searchsorted(at, words.first)
        for k, (a, b) in enumerate(zip(cut, cut[1:], strict=False)):
            if b > a:
                ids.append(items[lo + k][0])
                runs.append(own[a:b])
    prints = np.concatenate([_packed(_signs(x).sum(axis=0, dtype=np.int32)[None]) for x in runs]) if runs else np.zeros(0, np.uint64)
    known = np.unique(np.concatenate(runs)) if runs else np.zeros(0, np.uint64)
    table = np.zeros(1 << 22, bool)
    table[known >> np.uint64(42)] = True
    near = np.array([sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)], np.uint16)
    first, members = [], []
    for block in prints.view(np.uint16).reshape(-1, BLOCKS).T:
        values = (block[:, None] ^ near).ravel()
        members.append((np.argsort(values, kind="stable") // len(near)).astype(np.int32))
        first.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << BLOCK_BITS))]))
    return Index(ids, runs, np.array([len(x) for x in runs], np.int64), prints, known, table, first, members)


def candidates(index: Index, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a fingerprint and an item within ``RADIUS`` bits of each other."""
    found = []
    for value, first, items in zip(prints.view(np.uint16).reshape(-1, BLOCKS).T, index.first, index.items, strict=True):
        count = first[value + np.int64(1)] - first[value]
        window = np.repeat(np.arange(len(prints)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[value], count)
        item = items[place]
        near = np.bitwise_count(prints[window] ^ index.prints[item]) <= RADIUS
        found.append(window[near] * len(index.ids) + item[near])
    pairs = np.unique(np.concatenate(found))
    return pairs // len(index.ids), pairs % len(index.ids)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / (x | y).total()


def _search(index: Index, shingle: int, similarity: float):
    sizes = np.unique(index.sizes)

    def one(own: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int]]:
        """The best window of each item found in one text: its similarity and start."""
        best: dict[int, tuple[float, int]] = {}
        total = np.concatenate([[0], np.cumsum(hits)])
        for size in sizes[sizes <= len(own)]:
            starts = np.flatnonzero(total[size:] - total[:-size] >= 2 * size * similarity / (1 + similarity) - 1e-9)
            # Stretches of many starts are taken in parts, to bound the memory of their running sums.
            for part in np.split(starts, np.flatnonzero((np.diff(starts) > size) | (np.diff(starts // 4096) > 0)) + 1) if len(starts) else ():
                low = part[0]
                sums = np.zeros((part[-1] + size - low + 1, 64), np.int32)
                np.cumsum(_signs(own[low:part[-1] + size]), axis=0, dtype=np.int32, out=sums[1:])
                windows, items = candidates(index, _packed(sums[part - low + size] - sums[part - low]))
                fits = index.sizes[items] == size
                for window, item in zip(part[windows[fits]].tolist(), items[fits].tolist(), strict=True):
                    alike = weighted_similarity(own[window:window + size], index.runs[item])
                    if alike >= similarity and (alike, -window) > best.get(item, (0.0, 0)):
                        best[item] = (alike, -window)
        longer = (index.sizes > len(own)) & (len(own) >= similarity * index.sizes - 1e-9)
        if longer.any() and total[-1] >= 2 * len(own) * similarity / (1 + similarity) - 1e-9:
            _, items = candidates(index, _packed(_signs(own).sum(axis=0, dtype=np.int32)[None]))
            for item in items[longer[items]].tolist():
                alike = weighted_similarity(own, index.runs[item])
                if alike >= similarity:
                    best[item] = (alike, 0)
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, starts, lengths, alike = [], [], [], [], []
            for lo, _, words in text_blocks(batch.column(1), lower=True):
                at = run_starts(words.first, shingle)
                own = span_hashes(word_hashes(words), at, at + shingle)
                hits = index.filter[own >> np.uint64(42)]
                maybe = np.flatnonzero(hits)
                hits[maybe] = np.isin(own[maybe], index.known)
                cut = np.searchsorted(at, words.first)
                found = np.add.reduceat(np.append(hits, False), cut[:-1], dtype=np.int64) * (np.diff(cut) > 0)
                for text in np.flatnonzero(found):
                    a, b = cut[text], cut[text + 1]
                    for item, (score, start) in one(own[a:b], hits[a:b]).items():
                        rows.append(lo + text)
                        items.append(index.ids[item])
                        starts.append(-start)
                        lengths.append(int(min(index.sizes[item], b - a)) + shingle - 1)
                        alike.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(alike, pa.float64())],
                ["doc_id", "item_id", "start_word", "n_words", "similarity"],
            )
    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each benchmark item found in a document, at its most similar window (the first, if several tie).

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    (a whole number) and ``text``; other columns are ignored.  Words compare
    without regard to ASCII case.  A text shorter than an item is one window.
    Null texts and those of fewer than ``shingle`` words match nothing, and a
    document without matches has no row.  Repeated rows match each by itself.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id long, start_word long, n_words long, similarity double"
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    # Half the bound on average, so that the uneven parts of a hash stay below it.
    parts = 1 if size.n <= ITEMS_AT_ONCE and size.chars <= CHARS_AT_ONCE else 2 * max(size.n // ITEMS_AT_ONCE, size.chars // CHARS_AT_ONCE) + 1
    result = spark.createDataFrame([], schema)
    for part in range(parts):
        index = build_index([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()], shingle)
        if index.ids:
            result = result.unionByName(texts.mapInArrow(_search(index, shingle, similarity), schema))
    return result
