"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``LENGTH`` tokens.  Full pieces are
sequences by themselves.  The others are dealt into groups of about
``GROUP_PIECES`` at random; each group is packed best-fit, longest first, and
then improved by local search: pieces move, or change places one for one or
two for one, between underfull sequences whenever that makes the sum of
squared fills larger, until sequences run empty.  A group is large enough that
its one or two underfull sequences do not count, and small enough for a task.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.pieces import marked_words
from sweepledger.llm.tables import stored
from sweepledger.llm.words import LOWER

LENGTH = 4096
END = 1
GROUP_PIECES = 20_000
# Words whose ids a Python worker remembers from task to task.
KNOWN_WORDS = 250_000
# Texts are taken in blocks of about this many bytes, in each of which a word is encoded once.
BLOCK_BYTES = 1 << 22
UNITS_AT_ONCE = 20_000

# How the tokenizer must change and part texts, for words to be parted here.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
GAP, LETTER, DIGIT, SIGN, ODD = range(5)
# The kind of each byte. Letters from À to ÿ are a byte 0xC3 and one more; other bytes beyond ASCII follow an odd one.
KINDS = np.array([
    GAP if b in b" \t\n\v\f\r" else ODD if b < 32 or b == 127 or b > 191 and b != 0xC3 else LETTER if b > 127 or chr(b).isalpha() else DIGIT if chr(b).isdigit() else SIGN
    for b in range(256)
], np.uint8)


class WordMemory:
    """The ids of words, for a tokenizer that drops white space and so encodes each word by itself.

    Words are kept in two generations.  When the younger one is full it becomes
    the older one, whose words are forgotten unless they are met again, so common
    words stay.
    """

    def __init__(self, tokenizer_file: str, words: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(tokenizer_file), words // 2
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit numbers."""
        young, old = self.young, self.old
        new = [word for word in words if word not in young and word not in old]
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False), strict=True):
            young[word] = np.array(encoding.ids, "<u4").tobytes()
        for word in old.keys() & words:
            young[word] = old[word]
        found = [young[word] for word in words]
        if len(young) > self.limit:
            self.old, self.young = young, {}
        return found


def joined_spans(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all spans end to end, and where each span begins there, with the end of the last one."""
    ends = np.concatenate([[0], np.cumsum(size)])
    places = np.repeat(start - ends[:-1], size)
    places += np.arange(ends[-1])
    return values[places], ends


def split_units(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Part words, which lie end to end in ``data``, as ``SPLIT`` does.

    Returns the data in lower case, where its units begin, which of them are not
    white space, and which words hold something that only the tokenizer can part.
    """
    after, wide = np.append(data[1:], 0), data == 0xC3
    kind = KINDS[data]
    odd = (kind == ODD) | wide & ((after == 0x97) | (after == 0xB7)) | (data == ord("<")) & (after == ord("|"))  # signs × and ÷, special tokens
    lower = np.append(LOWER[data], np.zeros(3, np.uint8))
    lower[1:len(data)][wide[:-1] & (data[1:] < 0x9F)] += 32
    start = np.ones(len(data) + 3, bool)
    start[1:len(data)] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    quotes = np.flatnonzero(start & (lower == ord("'")))
    one, two = lower[quotes + 1], lower[quotes + 2]
    short = np.isin(one, list(b"stmd"))
    long = np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = start[quotes[long] + 3] = True
    heads = np.flatnonzero(start[:len(data)])
    return lower[:len(data)], heads, kind[heads] != GAP, np.logical_or.reduceat(odd, edges[:-1])


class WordEncoder:
    """Encodes many words at once.

    Words in letters of ASCII and from À to ÿ are parted into units here, and
    the distinct units are encoded as one text, which spares the tokenizer most
    of its work on each word.  All other words are encoded as they are.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.memory = WordMemory(tokenizer_file)
        parts = json.loads(self.memory.tokenizer.to_str())
        bytes_only = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        split = {"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Removed", "invert": True}
        changes = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
        self.parts_words = (
            parts["normalizer"] == {"type": "Sequence", "normalizers": changes}
            and parts["pre_tokenizer"] == {"type": "Sequence", "pretokenizers": [split, bytes_only]}
            and parts["model"]["end_of_word_suffix"] == "</w>" and all(t["content"].startswith("<|") for t in parts["added_tokens"])
        )
        names = parts["model"]["vocab"]
        self.last = np.zeros(max(names.values()) + 1, bool)
        self.last[[k for name, k in names.items() if name.endswith("</w>")]] = True
        parts |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, bytes_only]}}
        self.units = Tokenizer.from_str(json.dumps(parts))

    def _unit_ids(self, units: pa.LargeBinaryArray) -> np.ndarray:
        """The ids of units end to end, some thousand at a time, as the tokenizer needs much memory for each letter."""
        texts = (b" ".join(units.slice(k, UNITS_AT_ONCE).to_pylist()).decode() for k in range(0, len(units), UNITS_AT_ONCE))
        return np.concatenate([np.zeros(0, "<u4"), *(np.array(self.units.encode_batch_fast([t], add_special_tokens=False)[0].ids, "<u4") for t in texts)])

    def ids(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words that each begin with white space, and where each word's begin and how many they are."""
        ids, start, size, rare = np.zeros(0, "<u4"), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.ones(len(words), bool)
        if self.parts_words and len(words):
            _, offsets, data = words.buffers()
            edges = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
            lower, heads, solid, rare = split_units(np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0])
            solid &= ~rare[np.searchsorted(edges - edges[0], heads, side="right") - 1]
            bounds = pa.py_buffer(np.append(heads, len(lower)))
            units = pa.Array.from_buffers(pa.large_binary(), len(heads), [None, bounds, pa.py_buffer(lower)]).filter(pa.array(solid)).dictionary_encode()
            found = self._unit_ids(units.dictionary)
            ends, order = np.concatenate([[0], np.flatnonzero(self.last[found]) + 1]), units.indices.to_numpy()
            ids, places = joined_spans(found, ends[order], np.diff(ends)[order])
            places = places[np.searchsorted(heads[solid], edges - edges[0])]
            start, size = places[:-1].copy(), np.diff(places)
        own = self.memory.ids(words.filter(pa.array(rare)).to_pylist())
        size[rare] = [len(i) // 4 for i in own]
        start[rare] = len(ids) + np.cumsum(size[rare]) - size[rare]
        return np.concatenate([ids, np.frombuffer(b"".join(own), "<u4")]), start, size


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_ids(column: pa.Array, encoder: WordEncoder) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a text column: the first row, the ids of its texts with an end id after each, and where each text's begin."""
    for lo, _, words, first in marked_words(column, " ", BLOCK_BYTES):
        every, start, size = encoder.ids(words.dictionary)
        order = words.indices.to_numpy()
        ids, ends = joined_spans(every, start[order], size[order])
        yield lo, np.insert(ids, ends[first[1:]], END), ends[first] + np.arange(len(first))


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for every piece of every document; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for lo, ids, first in token_ids(batch.column(1), encoder):
                rows, cuts = [], []
                for k, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist(), strict=False)):
                    for piece, start in enumerate(range(a, b, length)):
                        own = ids[start:min(start + length, b)]
                        rows.append(lo + k)
                        cuts.append((piece, start - a, len(own), zlib.crc32(own)))
                columns = zip(*cuts, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each size, largest first, where the least room is left that holds it. Returns the numbers of each bin's sizes."""
    rooms: list[tuple[int, int]] = []  # free room and bin, in order
    bins: list[list[int]] = []
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        at = bisect_left(rooms, (sizes[k], -1))
        room, own = rooms.pop(at) if at < len(rooms) else (capacity, len(bins))
        if own == len(bins):
            bins.append([])
        bins[own].append(k)
        insort(rooms, (room - sizes[k], own))
    return bins


def _improve(a: list[int], b: list[int], sizes: list[int], capacity: int) -> bool:
    """Shift load from the emptier bin ``b`` to the fuller ``a``: the best move, one-for-one or two-for-one exchange."""
    room = capacity - sum(sizes[k] for k in a)
    best, change = 0, None
    singles = [((), 0), *(((k,), sizes[k]) for k in a)]
    order = sorted((sizes[k], k) for k in b)
    for out, gone in singles:
        at = bisect_left(order, (room + gone + 1, -1)) - 1  # one from b, as large as fits
        if at >= 0 and order[at][0] - gone > best:
            best, change = order[at][0] - gone, (out, (order[at][1],))
        low, high = 0, len(order) - 1
        while low < high:  # two from b
            pair = order[low][0] + order[high][0]
            if pair > room + gone:
                high -= 1
            else:
                if pair - gone > best:
                    best, change = pair - gone, (out, (order[low][1], order[high][1]))
                low += 1
    if change:
        out, into = change
        a[:] = [k for k in a if k not in out] + list(into)
        b[:] = [k for k in b if k not in into] + list(out)
    return change is not None


def local_search(bins: list[list[int]], sizes: list[int], capacity: int, patience: int = 50) -> list[list[int]]:
    """Raise the sum of squared fills by exchanges between underfull bins, and drop bins that run empty.

    Each round takes the emptiest bin that the last rounds have not tried in
    vain.  The search ends when the bins are as few as their content allows, or
    when ``patience`` bins in a row cannot be improved.
    """
    least, vain = -(-sum(sizes) // capacity), 0
    while len(bins) > least and vain < patience:
        fill = {id(b): sum(sizes[k] for k in b) for b in bins}
        loose = sorted((b for b in bins if fill[id(b)] < capacity), key=lambda b: -fill[id(b)])
        if vain >= len(loose):
            break
        source, better = loose.pop(-1 - vain), False
        for target in loose:
            # Load moves from the emptier bin to the fuller one.
            while source and sum(sizes[k] for k in target) >= sum(sizes[k] for k in source) and _improve(target, source, sizes, capacity):
                better = True
            if not source:
                break
        bins = [b for b in bins if b]
        vain = 0 if better else vain + 1
    return bins


def pack_group(sizes: list[int], capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each size."""
    own, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for number, members in enumerate(local_search(best_fit(sizes, capacity), sizes, capacity)):
        own[members] = number
        offset[members] = np.cumsum([0] + [sizes[k] for k in members[:-1]])
    return own, offset


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row for each piece of each document with its ``sequence_id`` and ``offset``.

    Only documents of more than ``length`` tokens are cut, into pieces of that
    length and a last one that may be shorter.  Null texts are empty and take
    the end token alone.  Repeated rows are packed each by itself.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, length), "pieces")
    groups = max(1, round(pieces.where(F.col("length") < length).count() / group_pieces))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    whole = pieces.where(F.col("length") == length).select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
        own, offset = pack_group(group["length"].tolist(), length)
        return group[columns].assign(sequence_id=group["part"] * 2**32 + own, offset=offset)

    dealt = pieces.where(F.col("length") < length).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "start"), F.lit(groups)))
    return whole.unionByName(dealt.groupBy("part").applyInPandas(pack, whole.schema))
