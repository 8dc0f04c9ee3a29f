"""Group near-duplicate documents by order MinHash and banded alignment.

A text is the sequence of its runs of ``SHINGLE`` words, each labelled with
how often it occurred before, so no element repeats.  Each of ``SKETCHES``
hash functions picks the ``PICKS`` smallest elements and joins them in text
order; texts that agree in one such sketch are candidates.  Order MinHash is
thus sensitive to edits and moves, not only to the set of shingles.

Candidates are verified by an exact alignment.  As no element repeats, the
longest common subsequence of two texts is the longest rising run of matched
positions.  ``similarity = common / (a + b - common)``; matches too far off the
diagonal to belong to an alignment that similar lie outside the band.

Copies are joined before anything else.  Each sketch first compares its members
with its smallest and its largest document, and candidates that are already in
one group need no check, so large groups cost no pairs of all members.

The other members of a sketch that are still in different groups are then held
against each other by their marks.  A mark has one bit for each of many slots:
whether an odd number of the text's elements falls there.  Two texts differ in
at least as many elements as their marks differ in bits, so a pair whose marks
differ too much is not similar, for certain.  Of the rest, one pair for each
text is aligned first, and then all that are still in different groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.tables import among, stored
from sweepledger.llm.words import Words, mix, occurrence_labels, run_starts, signed, span_hashes, text_blocks, word_hashes
from sweepledger.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 32
PICKS = 6
# Members of a sketch and bytes of their marks that are compared in one go; larger sketches are split into blocks.
BLOCK_MEMBERS = 2048
BLOCK_MARKS = 16 << 20


def _elements(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingles of a block, in text order, and where each text's begin."""
    at = run_starts(words.first, shingle)
    text = np.searchsorted(words.first, at, side="right") - 1
    labels = occurrence_labels(span_hashes(word_hashes(words), at, at + shingle), text)
    return labels, np.searchsorted(text, np.arange(len(words.first)))


def _sketch(shingle: int, sketches: int, picks: int):
    random = np.random.default_rng(7)
    factor = random.integers(2**62, 2**63, sketches, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    shift = random.integers(1, 2**63, sketches, np.uint64)[:, None]
    place = mix(np.arange(1, picks + 1, dtype=np.uint64)) | np.uint64(1)

    def smallest(own: np.ndarray) -> np.ndarray:
        """Each hash function's picks, in text order, as one value."""
        if len(own) > picks:
            step = max(1, (1 << 20) // len(own))
            at = np.concatenate([
                np.argpartition((own ^ shift[k:k + step]) * factor[k:k + step], picks, axis=1)[:, :picks] for k in range(0, sketches, step)
            ])
            own = own[np.sort(at, axis=1)]
        else:
            own = np.broadcast_to(own, (sketches, len(own)))
        return mix((own * place[:own.shape[1]]).sum(axis=1, dtype=np.uint64) + factor[:, 0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in text_blocks(batch.column(1)):
                labels, first = _elements(words, shingle)
                whole = [signed(span_hashes(word_hashes(words, s), words.first[:-1], words.first[1:], s)) for s in (0, 1)]
                keys = [signed(smallest(labels[a:b])) if b > a else None for a, b in zip(first, first[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(whole[0]), pa.array(whole[1]), pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "copy_1", "copy_2", "sketches"],
                )
    return run


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Similarity of two sequences without repeats; exact if it is ``least`` or more, else at most the true value."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    needed = ceil(least / (1 + least) * (len(a) + len(b)) - 1e-9)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(left)
    left, right = left[order], right[order]
    right = right[np.abs(left - right) <= max(len(a), len(b)) - needed]
    if len(right) < needed:
        return 0.0
    common = len(right)
    if (np.diff(right) < 0).any():
        ends: list[int] = []
        for x in right.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        common = len(ends)
    return common / (len(a) + len(b) - common)


def _verify(shingle: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (2, 3):
                own: list[np.ndarray] = []
                for _, _, words in text_blocks(batch.column(column)):
                    labels, first = _elements(words, shingle)
                    own += [labels[a:b] for a, b in zip(first, first[1:], strict=False)]
                sides.append(own)
            alike = pa.array([aligned_similarity(a, b, similarity) >= similarity for a, b in zip(*sides, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(alike), batch.column(1).filter(alike)], ["src", "dst"])
    return run


def _marks(shingle: int):
    """The number of elements of each text, and its mark of at least eight bits for each of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks = [], []
            for _, _, words in text_blocks(batch.column(1)):
                labels, first = _elements(words, shingle)
                for a, b in zip(first, first[1:], strict=False):
                    bits = max(6, int(8 * (b - a) - 1).bit_length())
                    odd = np.bincount((labels[a:b] & np.uint64((1 << bits) - 1)).view(np.int64), minlength=1 << bits) & 1
                    sizes.append(b - a)
                    marks.append(np.packbits(odd.astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary())], ["id", "size", "mark"])
    return run


def possible_pairs(sizes: np.ndarray, marks: list[bytes], groups: np.ndarray, similarity: float, every: bool) -> Iterator[tuple[int, int]]:
    """Pairs of different groups whose marks do not rule out the similarity: all, or the first of each text."""
    length = np.array([len(m) for m in marks])
    for width in np.unique(length):
        # Similar texts differ in size by less than two, so a mark is at most twice as long as the other; its halves are then added.
        own, wide = np.flatnonzero(length == width), np.flatnonzero(length == 2 * width)
        table = np.frombuffer(b"".join(marks[k] for k in own), np.uint64).reshape(len(own), -1)
        halves = np.frombuffer(b"".join(marks[k] for k in wide), np.uint64).reshape(len(wide), 2, table.shape[1])
        members, table = np.concatenate([own, wide]), np.concatenate([table, halves[:, 0] ^ halves[:, 1]])
        for k, one in enumerate(own):
            others = members[k + 1:]
            most = (1 - similarity) / (1 + similarity) * (sizes[one] + sizes[others]) + 1e-9
            near = np.flatnonzero((groups[others] != groups[one]) & (np.abs(sizes[others] - sizes[one]) <= most))
            near = near[np.bitwise_count(table[k + 1 + near] ^ table[k]).sum(axis=1) <= most[near]]
            for other in others[near if every else near[:1]].tolist():
                yield int(one), other


def _compare(similarity: float, every: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                fields = {name: members.values.field(name) for name in ("id", "group", "size", "mark")}
                groups = fields["group"].dictionary_encode().indices.to_numpy(zero_copy_only=False)
                pairs = list(possible_pairs(fields["size"].to_numpy(), fields["mark"].to_pylist(), groups, similarity, every))
                if pairs:
                    yield pa.RecordBatch.from_arrays([fields["id"].take(pa.array(side)) for side in zip(*pairs, strict=True)], ["src", "dst"])
    return run


def _open_pairs(members: DataFrame, marks: DataFrame, groups: DataFrame, similarity: float, every: bool) -> DataFrame:
    """Pairs ``(src, dst)`` of ``members`` (``key``, ``id``) of one sketch that are in different groups and may be similar."""
    placed = members.join(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id", "left").withColumn("group", F.coalesce("group", "id"))
    undecided = placed.groupBy("key").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi").select("key")
    marked = stored(placed.join(undecided, "key", "left_semi").join(marks, "id"), "undecided")
    load = F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum(F.length("mark")) / BLOCK_MARKS)
    blocks = marked.groupBy("key").agg(F.ceil(load).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Every two blocks of a sketch meet in one row.
    cells = (
        marked.join(blocks, "key").withColumn("block", block).withColumn("other", other)
        .groupBy("key", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
        .agg(F.collect_list(F.struct("id", "group", "size", "mark")).alias("members"))
    )
    kind = members.schema["id"].dataType.simpleString()
    found = cells.select("members").mapInArrow(_compare(similarity, every), f"src {kind}, dst {kind}")
    return stored(found.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "open-pairs")


def near_duplicate_classes(
    documents: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY, sketches: int = SKETCHES, picks: int = PICKS,
) -> DataFrame:
    """``(doc_id, class_id)`` for every row: the smallest id of the documents it is linked to, directly or in a chain.

    Texts with the same words are always linked; texts of fewer than
    ``shingle`` words only then.  Null and empty texts are copies of each
    other.  Rows that repeat an id are one document.  A null id gives a null
    class.  Two texts at the threshold itself share a sketch with a
    probability above 0.999; more similar ones with a higher one.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    seen = stored(
        texts.mapInArrow(_sketch(shingle, sketches, picks), f"id {id_type}, copy_1 long, copy_2 long, sketches array<long>"), "sketches"
    )
    copies = seen.groupBy("copy_1", "copy_2").agg(F.min("id").alias("head"))
    heads = seen.join(copies.select(F.col("head").alias("id")).distinct(), "id", "left_semi").select("id", F.explode("sketches").alias("key"))
    ends = heads.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    links = stored(
        heads.join(ends, "key").select(F.col("id").alias("dst"), F.explode(F.array("lo", "hi")).alias("src")).where("src != dst")
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("shared")), "candidates",
    )
    ids = stored(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), "candidate-ids")
    involved = stored(among(texts, ids, "id").groupBy("id").agg(F.min("text").alias("text")), "candidate-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(involved.toDF("src", "a"), "src").join(involved.toDF("dst", "b"), "dst").select("src", "dst", "a", "b")
        return stored(both.mapInArrow(_verify(shingle, similarity), f"src {id_type}, dst {id_type}"), "links")

    # The candidate that shares most sketches with a document comes first; most others are then in its group already.
    best = links.groupBy("dst").agg(F.max(F.struct("shared", "src")).alias("best")).select(F.col("best.src").alias("src"), "dst")
    found = verified(best)
    groups = stored(connected_components(spark, found), "groups")
    group = {side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")) for side in ("src", "dst")}
    rest = (
        links.join(best, ["src", "dst"], "left_anti").join(group["src"], "src", "left").join(group["dst"], "dst", "left")
        .where(F.coalesce("src_group", "src") != F.coalesce("dst_group", "dst")).select("src", "dst")
    )
    same_id = seen.join(copies, ["copy_1", "copy_2"]).select(F.col("id").alias("src"), F.col("head").alias("dst"))
    # Copies hang on their first document; an id that repeats with another text ties two groups of copies.
    edges = found.unionByName(verified(rest)).unionByName(same_id.where("src != dst"))
    classes = connected_components(spark, edges)
    # A sketch whose members are all in one group is settled, and so are the pairs with its smallest and largest document.
    placed = heads.join(classes.select(F.col("node").alias("id"), F.col("component").alias("group")), "id", "left").withColumn("group", F.coalesce("group", "id"))
    open_keys = placed.groupBy("key").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.min("group").alias("first"), F.max("group").alias("last"), F.count(F.lit(1)).alias("n"),
    ).where("first < last and n > 3").select("key", "lo", "hi")
    others = stored(heads.join(open_keys, "key").where("id != lo and id != hi").select("key", "id").distinct(), "other-members")
    marks = involved.mapInArrow(_marks(shingle), f"id {id_type}, size long, mark binary")
    for every in (False, True):
        pairs = _open_pairs(others, marks, classes, similarity, every)
        if pairs.isEmpty():
            break
        fresh = pairs.join(links, ["src", "dst"], "left_anti")
        links = links.select("src", "dst").unionByName(pairs)
        edges = edges.unionByName(verified(fresh))
        classes = connected_components(spark, edges)
    return documents.select("doc_id").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id")
    )
