"""Encode texts with a SentencePiece model by a table of distinct words, and decode them.

The model turns each space into a marker, and no piece holds a marker after
another letter, nor a line feed.  So a text falls apart into marked words, each
with the spaces before it, whose ids follow one another as if the text had been
encoded whole.

1. All marked words of all texts are counted.
2. Those that occur again are segmented once each, and the ``TABLE_WORDS`` most
   common ones are sent to all tasks.
3. Every text takes its words' ids from the table and joins them by position.

Words outside the table are segmented where they stand, once for each block of
texts.  Joining them back as well would move every text through a shuffle, as
nearly all texts hold a rare word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.tables import stored

MARKER = "▁"
TABLE_WORDS = 250_000
# Texts are taken in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _processor(model_file: str):
    """The model of a file; fails when its marked words are not independent."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    apart = all("\n" not in piece and MARKER not in piece.lstrip(MARKER) for piece in pieces)
    if not apart or model.normalize(" ﬁ\n  b ") != f"{MARKER * 2}ﬁ\n{MARKER * 2}b{MARKER}":
        raise ValueError(f"{model_file}: words cannot be encoded one by one, as pieces cross spaces or texts are changed first")
    return model


def _segment(words: list[str], model) -> list[list[int]]:
    """The ids of marked words. Behind a line feed each is encoded as inside a text; the first two ids are the feed's."""
    return [ids[2:] for ids in model.encode(["\n" + word for word in words], num_threads=1)]


def marked_words(column: pa.Array, marker: str = MARKER, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, pa.DictionaryArray, np.ndarray]]:
    """Blocks of a text column: rows ``lo`` to ``hi``, their marked words end to end, and where each text's begin.

    ``marker`` is a letter that the model takes for a space, or a space if there is none.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + block_bytes, side="right")))
        # There is a marker before every text but an empty one.
        texts = [(" " + t.replace(marker, " ")).encode() if t else b"" for t in column.slice(lo, hi - lo).to_pylist()]
        letters = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        space = letters == 32
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut | (letters == 10))
        offsets = pa.py_buffer(np.append(starts, len(letters)).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(letters)])
        yield lo, hi, words.dictionary_encode(), np.searchsorted(starts, bounds)
        lo = hi


def word_table(documents: DataFrame, model_file: str, words: int = TABLE_WORDS) -> pa.Table:
    """The ids of the most common marked words, at most ``words`` of them, as ``(word, ids)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, found, _ in marked_words(batch.column(0)):
                often = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                yield pa.RecordBatch.from_arrays([found.dictionary.cast(pa.binary()), pa.array(often)], ["word", "n"])

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _processor(model_file)
        for batch in batches:
            ids = _segment([word.decode() for word in batch.column(0).to_pylist()], model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    counted = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    again = stored(counted.where("n > 1").withColumn("level", F.floor(8 * F.log2("n"))), "marked-words")
    levels = again.groupBy("level").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("level")).collect()
    total = np.cumsum([r.n for r in levels])
    common = again.where(F.col("level").isin([r.level for r, n in zip(levels, total, strict=True) if n <= words]))
    return common.select("word").mapInArrow(segment, "word binary, ids array<int>").toArrow()


def encode_texts(documents: DataFrame, model_file: str, words: int = TABLE_WORDS) -> DataFrame:
    """``(doc_id, ids)``: what the model gives for each whole text, without begin and end ids.

    A null text is an empty one and has no ids.  Repeated rows are encoded each
    by itself, and other columns are ignored.  A text of any length is encoded
    whole; a single word of many million letters needs memory in proportion.
    """
    table = word_table(documents, model_file, words).combine_chunks()
    known = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _processor(model_file)
        names = pa.chunked_array(known.value["word"]).combine_chunks().cast(pa.large_binary())
        shared = pa.chunked_array(known.value["ids"]).combine_chunks()
        values, edges = shared.values.to_numpy(), shared.offsets.to_numpy().astype(np.int64)
        for batch in batches:
            for lo, hi, found, first in marked_words(batch.column(1)):
                place = pc.index_in(found.dictionary, value_set=names)
                rare = place.is_null().to_numpy(zero_copy_only=False)
                own = _segment([word.decode() for word in found.dictionary.filter(pa.array(rare)).to_pylist()], model)
                at = pc.fill_null(place, 0).to_numpy()
                start, size = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
                start[~rare], size[~rare] = edges[at[~rare]], np.diff(edges)[at[~rare]]
                size[rare] = [len(ids) for ids in own]
                start[rare] = len(values) + np.cumsum(size[rare]) - size[rare]
                every = np.concatenate([values, *(np.array(ids, np.int32) for ids in own)])
                order = found.indices.to_numpy()
                ends = np.concatenate([[0], np.cumsum(size[order])])
                ids = every[np.arange(ends[-1]) + np.repeat(start[order] - ends[:-1], size[order])]
                lists = pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text that the model gives for each list of ids; null and empty lists give an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _processor(model_file)
        for batch in batches:
            texts = [model.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
