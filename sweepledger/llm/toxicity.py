"""Toxicity scores from a convolutional text classifier, trained and run in numpy.

Words and their stems (the first ``STEM`` bytes) fall into hashed buckets with
a learnt vector each; a word's embedding is the sum of both, so inflected forms
of a known word are known too.  Filters over one, two and three neighbouring
words are maximised over the text and feed a logistic output.

The decision threshold is calibrated for each language, as told by its most
common function words, and scores are shifted so that 0.5 is the threshold in
every language.  Calibration takes every training text, scored by a model that
has not seen it, so that languages with few toxic texts have a threshold too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sweepledger.llm.tables import bounded_sample
from sweepledger.llm.words import PUNCTUATION, Words, text_blocks, word_hashes

BUCKETS = 1 << 15
DEPTH = 16
STEM = 4
WIDTHS = (1, 2, 3)
FILTERS = 12
# The classifier is fitted on at most this many labelled texts.
TRAINING_TEXTS = 8000
# Thresholds come from this many further models, each fitted without its share of the texts.
FOLDS = 4
BATCH = 64
STEPS = 500
# Fewer toxic or other calibration texts than this leave a language at the common threshold.
LEAST_TEXTS = 20

# Common function words, by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for with on",
    "fr": "le la les des et une du dans est qui que pour",
    "de": "der die das und ist nicht von mit den ein zu auf",
    "es": "el los las que del y una por con para es se",
}


class Classifier(NamedTuple):
    vectors: np.ndarray          # BUCKETS + 1 rows; the last stands for the end of a text
    filters: list[np.ndarray]    # for each width: width x DEPTH x FILTERS
    biases: np.ndarray           # width x FILTERS
    output: np.ndarray           # a weight for each feature, then the bias
    shifts: np.ndarray           # the threshold of each language as a log-odds, the last for others


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    names = [(word, k) for k, words in enumerate(FUNCTION_WORDS.values()) for word in words.split()]
    column = pa.array([" ".join(word for word, _ in names)])
    hashes = np.concatenate([word_hashes(words) for _, _, words in text_blocks(column)])
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in names])[order]


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two buckets of each word, with end marks after each text, where each text begins, and each text's language."""
    hashes, count = word_hashes(words), np.diff(words.first)
    stems = word_hashes(words._replace(ends=np.minimum(words.ends, words.starts + STEM)), 1)
    pad = max(WIDTHS)
    first = words.first[:-1] + pad * np.arange(len(count))
    out = np.full((len(hashes) + pad * len(count), 2), BUCKETS, np.int32)
    text = np.repeat(np.arange(len(count)), count)
    out[np.arange(len(hashes)) + pad * text] = np.stack([hashes, stems], axis=1) >> np.uint64(49)
    known, language = _function_words()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    votes = np.bincount(text[hit] * len(FUNCTION_WORDS) + language[at[hit]], minlength=len(count) * len(FUNCTION_WORDS)).reshape(len(count), -1)
    return out, first, np.where(votes.any(axis=1), votes.argmax(axis=1), len(FUNCTION_WORDS))


def _responses(model: Classifier, buckets: np.ndarray) -> Iterator[np.ndarray]:
    """For each width, every filter's response at every word."""
    vectors = np.concatenate([model.vectors[buckets[:, 0]] + model.vectors[buckets[:, 1]], np.zeros((max(WIDTHS), DEPTH), np.float32)])
    for width, filters, bias in zip(WIDTHS, model.filters, model.biases, strict=True):
        total = np.tile(bias, (len(buckets), 1)).astype(np.float32)
        for step in range(width):
            total += vectors[step:step + len(buckets)] @ filters[step]
        yield total


def _features(model: Classifier, buckets: np.ndarray, first: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The largest response of each filter in each text, the first end mark included so that an empty text has one."""
    edges = np.stack([first, stops], axis=1).ravel()
    return np.concatenate([np.maximum.reduceat(np.concatenate([r, r[-1:]]), edges)[::2] for r in _responses(model, buckets)], axis=1)


def _log_odds(model: Classifier, words: Words) -> tuple[np.ndarray, np.ndarray]:
    buckets, first, language = _buckets(words)
    features = np.maximum(_features(model, buckets, first, first + np.diff(words.first) + 1), 0)
    return features @ model.output[:-1] + model.output[-1], language


def _fit(parts: list[np.ndarray], labels: np.ndarray) -> Classifier:
    """Train on the buckets of each text, end marks included; without both labels every text gets their common share."""
    random = np.random.default_rng(3)
    vectors = random.normal(0, 0.1, (BUCKETS + 1, DEPTH)).astype(np.float32)
    filters = [random.normal(0, 0.2, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS]
    model = Classifier(vectors, filters, np.zeros((len(WIDTHS), FILTERS), np.float32), np.full(len(WIDTHS) * FILTERS + 1, 0.1, np.float32), np.zeros(len(FUNCTION_WORDS) + 1, np.float32))
    if labels.min(initial=1) >= labels.max(initial=0):
        model.output[:] = 0
        model.output[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        return model
    # The first number of a word's vector starts as how much likelier a toxic text is with the word than without;
    # a few imagined texts of the common mix keep rare words near 0.
    common = np.array([[1 - labels.mean()], [labels.mean()]]).clip(0.01, 0.99)
    seen = np.tile(4 * common, (1, BUCKETS + 1))
    for own, label in zip(parts, labels.astype(int), strict=True):
        seen[label, np.unique(own)] += 1
    share = seen / common
    vectors[:, 0] = np.log(share[1] / share[0])
    vectors[BUCKETS] = 0
    for own in filters:
        own[:, 0, :FILTERS // 2] = np.abs(own[:, 0, :FILTERS // 2])
    values = [*filters, model.biases, model.output, vectors]
    squares = [np.full_like(v, 1e-3) for v in values]
    for _ in range(-(-STEPS * BATCH // len(parts))):
        for batch in np.array_split(random.permutation(len(parts)), max(1, len(parts) // BATCH)):
            buckets = np.concatenate([parts[k] for k in batch])
            first = np.cumsum([0] + [len(parts[k]) for k in batch])
            tops = []
            for response in _responses(model, buckets):
                tops.append(np.array([a + response[a:b - max(WIDTHS) + 1].argmax(axis=0) for a, b in zip(first, first[1:], strict=False)]))
            padded = np.concatenate([buckets, np.full((max(WIDTHS), 2), BUCKETS, np.int32)])
            chosen = [[padded[top + step] for step in range(width)] for width, top in zip(WIDTHS, tops, strict=True)]
            sums = np.concatenate([
                sum(np.einsum("nfd,df->nf", vectors[ids].sum(axis=2), own[step]) for step, ids in enumerate(words)) + bias
                for words, own, bias in zip(chosen, filters, model.biases, strict=True)
            ], axis=1)
            active = np.maximum(sums, 0)
            wrong = (1 / (1 + np.exp(-(active @ model.output[:-1] + model.output[-1]))) - labels[batch]) / len(batch)
            back = (wrong[:, None] * model.output[:-1] * (sums > 0)).reshape(len(batch), len(WIDTHS), FILTERS)
            slopes = [np.zeros_like(v) for v in values[:-1]]
            rows, moves = [], []
            for k, words in enumerate(chosen):
                slopes[len(WIDTHS)][k] = back[:, k].sum(axis=0)
                for step, ids in enumerate(words):
                    slopes[k][step] = np.einsum("nfd,nf->df", vectors[ids].sum(axis=2), back[:, k])
                    rows.append(ids.ravel())
                    moves.append((back[:, k, :, None] * filters[k][step].T).reshape(-1, DEPTH).repeat(2, axis=0))
            slopes[-1][:-1], slopes[-1][-1] = wrong @ active, wrong.sum()
            for value, slope, square in zip(values, slopes, squares, strict=False):
                square += slope**2
                value -= 0.05 * slope / np.sqrt(square)
            ids, place = np.unique(np.concatenate(rows), return_inverse=True)
            move = np.zeros((len(ids), DEPTH), np.float32)
            np.add.at(move, place, np.concatenate(moves))
            squares[-1][ids] += move**2
            vectors[ids] -= 0.05 * move / np.sqrt(squares[-1][ids])
            vectors[BUCKETS] = 0
    return model


def fit_classifier(texts: list[str], toxic: list[int]) -> Classifier:
    """Train on labelled texts and calibrate the threshold of each language by cross-validation."""
    labels, parts, languages = np.array(toxic, np.float32), [], []
    for _, _, words in text_blocks(pa.array(texts, pa.string()), lower=True, gaps=PUNCTUATION):
        buckets, first, language = _buckets(words)
        parts += np.split(buckets, first[1:])
        languages += language.tolist()
    model = _fit(parts, labels)
    if labels.min(initial=1) < labels.max(initial=0):
        # Each fold holds its share of the toxic texts of every language.
        fold = np.empty(len(parts), int)
        fold[np.lexsort((languages, labels))] = np.arange(len(parts)) % FOLDS
        odds = np.zeros(len(parts))
        for k in range(FOLDS):
            unseen = np.flatnonzero(fold == k)
            part = _fit([parts[j] for j in np.flatnonzero(fold != k)], labels[fold != k])
            for own in np.array_split(unseen, -(-len(unseen) // BATCH)) if len(unseen) else []:
                first = np.cumsum([0] + [len(parts[j]) for j in own])
                features = _features(part, np.concatenate([parts[j] for j in own]), first[:-1], first[1:] - max(WIDTHS) + 1)
                odds[own] = np.maximum(features, 0) @ part.output[:-1] + part.output[-1]
        _calibrate(model, odds, np.array(languages), labels)
    return model


def _calibrate(model: Classifier, odds: np.ndarray, language: np.ndarray, labels: np.ndarray) -> None:
    """Set each language's threshold in the middle of those with the best balance of precision and recall (F1)."""

    def threshold(own: np.ndarray) -> float | None:
        toxic = labels[own]
        if min(toxic.sum(), len(toxic) - toxic.sum()) < LEAST_TEXTS:
            return None
        order = np.argsort(odds[own])
        # With the threshold below the k-th text: toxic texts caught, and all texts caught.
        caught = toxic.sum() - np.concatenate([[0], np.cumsum(toxic[order])])
        score = 2 * caught / (toxic.sum() + np.arange(len(order), -1, -1))
        best = np.flatnonzero(score == score.max())
        edges = np.concatenate([[odds[own].min() - 1], odds[own][order], [odds[own].max() + 1]])
        return float((edges[best[0]] + edges[best[-1] + 1]) / 2)

    common = threshold(np.ones(len(odds), bool)) or 0.0
    for k in range(len(model.shifts)):
        own = threshold(language == k)
        model.shifts[k] = common if own is None else own


def train_toxicity_classifier(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> Classifier:
    """Fit a classifier on at most ``texts`` rows of ``text`` and ``toxic`` (0 or 1); rows without either are ignored."""
    rows = bounded_sample(labelled.select("text", "toxic").where("text is not null and toxic in (0, 1)"), texts).collect()
    return fit_classifier([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(documents: DataFrame, model: Classifier) -> DataFrame:
    """``(doc_id, score)`` for each document, from 0 to 1; toxic from 0.5 on.

    Only the text counts. A null text is an empty one, which has a score too.
    Repeated rows are scored each by itself; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words in text_blocks(batch.column(1), lower=True, gaps=PUNCTUATION):
                odds, language = _log_odds(model, words)
                score = 1 / (1 + np.exp(-np.clip(odds - model.shifts[language], -30, 30).astype(np.float64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(score)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")
