"""Remove passages that already stand in an earlier document, by super-k-mers.

A window is ``WINDOW`` consecutive words.  The minimiser of a window is the
smallest fingerprint among its runs of ``SEED`` words.  Consecutive windows
that share a minimiser form one super-k-mer, which travels as one packed
128-bit string with its place instead of a row for each window:

1. Minimisers seen in one document only are set aside, since equal windows
   have equal minimisers.  Their windows never travel again.
2. Equal super-k-mers are counted first: all but those of the smallest
   document id repeat as a whole.
3. Different super-k-mers under one minimiser may still share some windows.
   Only these are unpacked, and their windows counted one by one.

Counts are combined before each shuffle, so a passage that a third of all
documents share costs one row for each task that saw it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.tables import stored
from sweepledger.llm.words import run_starts, signed, span_hashes, text_blocks, word_hashes

WINDOW = 50
SEED = 10
# Stands in for a missing id: such a document comes after all others.
LAST = 2**63 - 1


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of ``size`` consecutive values, for each place where as many follow."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return values if width == size else np.minimum(values[:width - size], values[size - width:])


def _super_kmers(window: int, seed: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, _, words in text_blocks(batch.column(1)):
                at = run_starts(words.first, window)
                if not len(at):
                    continue
                low, high = word_hashes(words, 0), word_hashes(words, 1)
                every = np.arange(len(low) - seed + 1)
                least = _sliding_minimum(span_hashes(low, every, every + seed), window - seed + 1)[at]
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
                head = np.flatnonzero(new)
                count = np.diff(np.append(head, len(at)))
                start = at[head]
                text = np.searchsorted(words.first, start, side="right") - 1
                end = start + count + window - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[lo + text]), pa.array((start - words.first[text]).astype(np.int32)),
                    pa.array(count.astype(np.int32)), pa.array(signed(least[head])),
                    pa.array(signed(span_hashes(low, start, end, 0))), pa.array(signed(span_hashes(high, start, end, 1))),
                ], ["id", "start", "windows", "minimiser", "packed_1", "packed_2"])
    return pack


def _unpack(window: int):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            runs = batch.column(2)
            for lo, hi, words in text_blocks(batch.column(1)):
                part = runs.slice(lo, hi - lo)
                spans, owner = part.flatten(), np.repeat(np.arange(hi - lo), [len(x) for x in part])
                start, count = (spans.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place, text = np.repeat(start, count) + inner, np.repeat(owner, count)
                at = place + words.first[text]
                fits = at + window <= words.first[text + 1]  # always, unless another text has the same id
                place, text, at = place[fits], text[fits], at[fits]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[lo + text]), pa.array(place.astype(np.int32)),
                    *(pa.array(signed(span_hashes(word_hashes(words, s), at, at + window, s))) for s in (0, 1)),
                ], ["id", "start", "window_1", "window_2"])
    return unpack


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, digest, kept_texts = [], [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                total.append(len(words))
                gone = 0
                if spans.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    runs = spans.values
                    start = np.minimum(runs.field(0).to_numpy(zero_copy_only=False), len(words))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, np.minimum(start + runs.field(1).to_numpy(zero_copy_only=False) + window - 1, len(words)), -1)
                    keep = np.cumsum(edge)[:-1] == 0
                    gone = len(words) - int(keep.sum())
                    words = list(compress(words, keep.tolist()))
                removed.append(gone)
                kept = b" ".join(words)
                kept_texts.append(kept)
                digest.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string()),
                pa.array(kept_texts, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return cut


def repeated_spans(documents: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``(id, start, windows)``: runs of windows whose words also stand in a document with a smaller id."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), "text")
    every = texts.mapInArrow(_super_kmers(window, seed), "id long, start int, windows int, minimiser long, packed_1 long, packed_2 long")
    shared = every.groupBy("minimiser").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("minimiser")
    packed = stored(every.join(shared, "minimiser", "left_semi"), "super-kmers")

    key = ["packed_1", "packed_2"]
    owners = packed.groupBy(*key).agg(F.min("id").alias("owner"), F.min("minimiser").alias("minimiser"))
    held = packed.drop("minimiser").join(owners, key)
    whole = held.where("id > owner").select("id", "start", "windows")
    mixed = owners.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("minimiser")
    open_runs = (
        held.where("id = owner").join(mixed, "minimiser", "left_semi")
        .groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    )
    windows = stored(
        texts.join(open_runs, "id").mapInArrow(_unpack(window), "id long, start int, window_1 long, window_2 long"), "open-windows"
    )
    key = ["window_1", "window_2"]
    first = windows.groupBy(*key).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    single = windows.join(first, key).where("id > lo").select("id", "start", F.lit(1).alias("windows"))
    return whole.unionByName(single)


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Each document without the words of windows that also start in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and
    ``kept_text`` (kept words joined by one space).  A null text has no words;
    texts of fewer words than a window are kept whole.  A null id counts as
    larger than any other.  Rows that repeat an id are one document: their
    windows never make each other repeats.  Other columns are ignored.
    """
    removed = repeated_spans(documents, window, seed).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    texts = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"))
    return texts.join(removed, "id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut(window), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
