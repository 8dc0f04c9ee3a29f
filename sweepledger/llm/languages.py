"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lowered and every run of other characters than letters becomes one
space.  N-grams of 1 to ``LONGEST`` characters fall into ``BUCKETS`` buckets.
The model is a matrix of log probabilities, one row for each bucket, which is
broadcast; texts are scored in numpy by adding up the rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.tables import bounded_sample

LONGEST = 3
BUCKETS = 1 << 15
# The model is fitted on at most this many labelled texts.
TRAINING_TEXTS = 6000
UNKNOWN = "und"
# Characters scored at once; longer texts are cut for scoring only and their parts added up.
BLOCK = 1 << 19
ROWS_AT_ONCE = 500


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of texts: the first text's number, where each text begins, and the buckets of the n-grams of one length."""
    at = 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) <= BLOCK):
            size += len(texts[to])
            to += 1
        # Each text starts with a space, which also keeps n-grams from crossing into the next.
        code = np.frombuffer((" " + " ".join(texts[at:to]) + " ").encode("utf-32-le"), np.uint32)
        begin = np.cumsum([0] + [len(t) + 1 for t in texts[at:to]])
        letter = _letters()[code]
        keep = letter.copy()
        keep[:-1] |= letter[1:]
        keep[begin] = True
        code = np.where(letter, code, 32)[keep].astype(np.uint64)
        begin = np.cumsum(keep)[begin] - 1
        value = np.zeros(len(code), np.uint64)
        for length in range(1, LONGEST + 1):
            value = value[:len(code) - length + 1] * np.uint64(0x100000001B3) + code[length - 1:] + np.uint64(length)
            bucket = ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int32)
            yield at, np.minimum(begin, len(bucket)), bucket
        at = to


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Count the n-grams of labelled texts, with a count of one half added everywhere."""
    names = sorted(set(languages))
    counts = np.full((BUCKETS, len(names)), 0.5)
    for k, name in enumerate(names):
        for _, _, bucket in _ngrams([t.lower() for t, own in zip(texts, languages, strict=True) if own == name]):
            counts[:, k] += np.bincount(bucket, minlength=BUCKETS)
    share = np.array([languages.count(name) for name in names], float)
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(share / max(1, len(languages))))


def score_languages(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Log probability of each text in each language, up to a constant for each text."""
    total = np.tile(model.prior, (len(texts), 1))
    for at, begin, bucket in _ngrams([t.lower() for t in texts]):
        for k in range(len(model.languages)):
            running = np.concatenate([[0.0], np.cumsum(model.weights[:, k][bucket], dtype=np.float64)])
            total[at:at + len(begin) - 1, k] += np.diff(running[begin])
    return total


def train_language_model(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on at most ``texts`` rows of ``text`` and ``lang``; rows without either are ignored."""
    rows = bounded_sample(labelled.select("text", "lang").where("text is not null and lang is not null"), texts).collect()
    return fit_languages([r.text for r in rows], [r.lang for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred`` and ``lang_score``, the probability of the predicted language.

    Null texts and texts without a letter are ``und`` with a score of 0, as
    is every text when the model has learnt no language.  Columns with the
    added names are replaced, all others kept.
    """
    columns = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
            texts = pc.fill_null(batch.column(batch.schema.get_field_index("text")), "").to_pylist()
            names, scores = [], []
            if model.languages:
                logs = score_languages(model, texts)
                best = logs.argmax(axis=1)
                sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            for k, text in enumerate(texts):
                known = bool(model.languages) and any(map(str.isalpha, text))
                names.append(model.languages[best[k]] if known else UNKNOWN)
                scores.append(float(sure[k]) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "lang_score"])

    kept = documents.select(*[F.col(f"`{c}`") for c in columns])
    schema = kept.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(run, schema)
