"""Quality scores from random-indexing word vectors and a two-layer network.

Every word bucket has a sparse random index vector.  A word's vector is the
sum of the index vectors of its neighbours over the whole corpus, counted in
one pass and added up by bucket, so its size does not depend on the corpus.
A document is pooled as the mean of its word vectors and the mean product of
neighbouring ones, which tells running text from lists and repetition.  The
network's probabilities are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.tables import bounded_sample
from sweepledger.llm.words import Words, text_blocks, word_hashes

BUCKETS = 1 << 14
DEPTH = 32
# Entries of an index vector that are not zero: one 1 and one -1.
MARKS = 2
HIDDEN = 32
# The network is fitted on at most this many labelled texts, a fifth of them for calibration.
TRAINING_TEXTS = 6000
PASSES = 40


class Network(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray   # a weight for each hidden unit, then the bias
    temperature: float


def _index_vectors() -> np.ndarray:
    """The places of the 1 and the -1 in each bucket's index vector."""
    return np.random.default_rng(11).integers(0, DEPTH, (BUCKETS, MARKS))


def _buckets(words: Words) -> np.ndarray:
    return (word_hashes(words) >> np.uint64(50)).astype(np.int64)


def context_vectors(documents: DataFrame) -> np.ndarray:
    """A vector for each word bucket, of length 1, from the neighbours of all words of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, total = _index_vectors(), np.zeros(BUCKETS * DEPTH)
        for batch in batches:
            for _, _, words in text_blocks(batch.column(0)):
                own = _buckets(words)
                joined = np.ones(max(len(own) - 1, 0), bool)
                edge = words.first[1:-1]
                joined[edge[(edge > 0) & (edge < len(own))] - 1] = False
                left, right = own[:-1][joined], own[1:][joined]
                for word, near in ((left, right), (right, left)):
                    for mark, sign in enumerate((1, -1)):
                        total += sign * np.bincount(word * DEPTH + places[near, mark], minlength=len(total))
        rows = total.reshape(BUCKETS, DEPTH)
        used = np.flatnonzero(rows.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in rows[used].T)], ["bucket", *(f"c{k}" for k in range(DEPTH))])

    names = [f"c{k}" for k in range(DEPTH)]
    counted = documents.select("text").mapInArrow(count, "bucket long, " + ", ".join(f"{c} double" for c in names))
    sums = counted.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    vectors = np.zeros((BUCKETS, DEPTH), np.float32)
    vectors[sums["bucket"].to_numpy(np.int64)] = sums[names].to_numpy(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled(words: Words, vectors: np.ndarray) -> np.ndarray:
    """The features of each text of a block; an empty text has zeros."""
    count = np.diff(words.first)
    own = np.concatenate([vectors[_buckets(words)], np.zeros((2, DEPTH), np.float32)])
    pairs = own[:-1] * own[1:]
    last = words.first[1:][count > 0] - 1
    pairs[last] = 0
    filled = (count > 0)[:, None]
    size = np.maximum(count, 1)[:, None]
    sums = [np.add.reduceat(x, words.first[:-1], axis=0) * filled / size for x in (own, pairs)]
    return np.concatenate([*sums, np.log1p(count)[:, None]], axis=1)


def _log_odds(model: Network, features: np.ndarray) -> np.ndarray:
    hidden = np.tanh((features - model.centre) / model.scale @ model.inner + model.inner_bias)
    return hidden @ model.outer[:-1] + model.outer[-1]


def fit_network(features: np.ndarray, good: np.ndarray) -> Network:
    """Train on pooled texts; without both labels every text gets their common share as its score."""
    random = np.random.default_rng(13)
    width = features.shape[1]
    cut = max(1, len(good) * 4 // 5)
    blank = Network(np.zeros(width), np.ones(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN + 1), 1.0)
    if len(np.unique(good)) < 2:
        blank.outer[-1] = np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5))
        return blank
    model = blank._replace(centre=features[:cut].mean(axis=0), scale=features[:cut].std(axis=0) + 1e-6, inner=random.normal(0, width**-0.5, (width, HIDDEN)), outer=random.normal(0, 0.1, HIDDEN + 1))
    inputs = (features - model.centre) / model.scale
    values = [model.inner, model.inner_bias, model.outer]
    squares, moments = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(PASSES):
        for batch in np.array_split(random.permutation(cut), max(1, cut // 64)):
            hidden = np.tanh(inputs[batch] @ model.inner + model.inner_bias)
            wrong = (1 / (1 + np.exp(-(hidden @ model.outer[:-1] + model.outer[-1]))) - good[batch]) / len(batch)
            back = wrong[:, None] * model.outer[:-1] * (1 - hidden**2)
            slopes = (inputs[batch].T @ back + 1e-4 * model.inner, back.sum(axis=0), np.append(wrong @ hidden, wrong.sum()))
            step += 1
            for value, slope, moment, square in zip(values, slopes, moments, squares, strict=True):
                moment += 0.1 * (slope - moment)
                square += 0.001 * (slope**2 - square)
                value -= 0.003 * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    # The temperature under which the texts held back are likeliest.
    odds, held = _log_odds(model, features[cut:]), good[cut:]
    options = np.geomspace(0.5, 8, 33)
    loss = [np.logaddexp(0, -(2 * held - 1) * odds / t).sum() for t in options]
    return model._replace(temperature=float(options[int(np.argmin(loss))]) if len(held) else 1.0)


def train_quality_network(labelled: DataFrame, vectors: np.ndarray, texts: int = TRAINING_TEXTS) -> Network:
    """Fit a network on at most ``texts`` rows of ``text`` and ``quality`` (0 or 1); rows without either are ignored."""
    rows = bounded_sample(labelled.select("text", "quality").where("text is not null and quality in (0, 1)"), texts).collect()
    features = [pooled(words, vectors) for _, _, words in text_blocks(pa.array([r.text for r in rows], pa.string()))]
    return fit_network(np.concatenate(features) if features else np.zeros((0, 2 * DEPTH + 1)), np.array([r.quality for r in rows], float))


def score_quality(documents: DataFrame, vectors: np.ndarray, model: Network) -> DataFrame:
    """``(doc_id, score)``: the calibrated probability that a document is good.

    Only the text counts. A null text is an empty one, which has a score too.
    Repeated rows are scored each by itself; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in text_blocks(batch.column(1)):
                odds = _log_odds(model, pooled(words, vectors)) / model.temperature
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")
