"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns catch assignments, access keys and long hexadecimal strings.
The field then tags every token as the begin of a secret, inside of one or
outside, from the token's shape, its neighbours and features of the whole
text.  It learns from tokens that the patterns mark in a bounded sample, and
finds secrets of like shape or context that no pattern names.

Decoding is exact.  Most tokens are outside by such a margin that no choice of
neighbours could change it; they cut a text into short independent chains,
and Viterbi runs over all chains of a block at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.tables import bounded_sample
from sweepledger.llm.words import LOWER, Words, text_blocks, word_hashes

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
# A run of these characters that is long enough is the same as a run whose length is checked afterwards.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
SHORTEST_VALUE = 6

# The field is fitted on at most this many texts that may hold a secret, and as many others.
TRAINING_TEXTS = 1000
OUTSIDE, BEGIN, INSIDE = range(3)
STATES = 3
REACH = 6  # tokens of context on either side of a secret in training

# Tokens are runs of letters, digits, bytes beyond ASCII and + / _ . -
GAPS = np.array([b < 128 and not (chr(b).isalnum() or chr(b) in "+/_.-") for b in range(256)])
DIGIT, UPPER, SMALL = (np.array([a <= b <= z for b in range(256)]) for a, z in ((48, 57), (65, 90), (97, 122)))
HEXES = DIGIT | np.array([97 <= b <= 102 for b in range(256)])
HASHED = 1024
# Values that each feature of a token can take.
WIDTHS = (24, 7 * 4, 2 * 24, 8, 256, 256, HASHED, HASHED, 7 * 4, 7 * 4, 8, 1)
BASES = np.cumsum((0, *WIDTHS[:-1]))
# The characters and words around a token, and the value that stands for "not looked at".
AROUND = slice(4, 8)
HIDDEN = sum(WIDTHS)


class Field(NamedTuple):
    weights: np.ndarray      # a row for each feature value, a column for each state
    transitions: np.ndarray  # from state, to state


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, start of the value)`` of all pattern matches, in order."""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def features(words: Words) -> np.ndarray:
    """One row of feature numbers for each token of a block."""
    data, starts, ends = words.data, words.starts, words.ends
    size = ends - starts

    def count(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        return total[ends] - total[starts]

    digits, upper, small = count(DIGIT), count(UPPER), count(SMALL)
    kind = DIGIT[data].astype(np.int8)
    turns = np.concatenate([[0, 0], np.cumsum(kind[1:] != kind[:-1], dtype=np.int32)]) if len(data) else np.zeros(1, np.int32)
    length = np.minimum(size, 23)
    shape = (digits * 6 // np.maximum(size, 1)) * 4 + 2 * (upper > 0) + (small > 0)
    names = (word_hashes(words._replace(data=LOWER[data])) >> np.uint64(54)).astype(np.int64)
    edge = np.concatenate([data, [32]]) if len(data) else np.array([32])
    text = np.searchsorted(words.first, np.arange(len(starts)), side="right") - 1
    total = np.maximum(np.diff(words.first), 1)
    holding = np.bincount(text, digits > 0, minlength=len(total))
    share = np.minimum((16 * holding / total).astype(np.int64), 7)

    def moved(values: np.ndarray, step: int, missing: int = 0) -> np.ndarray:
        """The value of the token before (1) or after (-1), within the same text."""
        out = np.roll(values, step)
        at = words.first[:-1] if step == 1 else words.first[1:] - 1
        out[at[np.diff(words.first) > 0]] = missing
        return out

    columns = (
        length, shape, (count(HEXES) == size) * 24 + length, np.minimum(turns[ends] - turns[np.minimum(starts + 1, ends)], 7),
        edge[starts - 1] * (starts > 0), edge[ends], moved(names, 1), moved(names, -1), moved(shape, 1), moved(shape, -1),
        share[text], np.zeros(len(starts), np.int64),
    )
    return np.stack(columns, axis=1) + BASES


def viterbi(emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best state of each token; chains begin at ``first``, whose last entry is the number of tokens."""
    swing = transitions.max() - transitions.min()
    # Whatever its neighbours are, an outer token's score beats any other state's by more than two transitions can give back.
    free = emissions[:, 1:].max(axis=1, initial=-np.inf) + 2 * swing >= emissions[:, OUTSIDE]
    states = np.zeros(len(emissions), np.int64)
    at = np.flatnonzero(free)
    if not len(at):
        return states
    head = np.ones(len(at), bool)
    opens = np.zeros(len(emissions) + 1, bool)
    opens[first] = True
    head[1:] = (at[1:] != at[:-1] + 1) | opens[at[1:]]
    start = at[head]
    length = np.diff(np.append(np.flatnonzero(head), len(at)))
    # A chain hangs between outer tokens, or begins or ends with its text.
    before = np.where(opens[start][:, None], 0.0, transitions[OUTSIDE])
    after = np.where(opens[start + length][:, None], 0.0, transitions[:, OUTSIDE])
    order = np.argsort(-length, kind="stable")
    start, length, before, after = start[order], length[order], before[order], after[order]
    score = before + emissions[start]
    back = []
    for step in range(1, length[0]):
        live = int(np.searchsorted(-length, -step, side="left"))  # chains longer than step come first
        ways = score[:live, :, None] + transitions
        back.append(ways.argmax(axis=1))
        score[:live] = ways.max(axis=1) + emissions[start[:live] + step]
    state = (score + after).argmax(axis=1)
    for step in range(length[0] - 1, -1, -1):
        live = int(np.searchsorted(-length, -step, side="left"))
        states[start[:live] + step] = state[:live]
        if step:
            state[:live] = back[step - 1][np.arange(live), state[:live]]
    return states


def _spread(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_field(rows: np.ndarray, states: np.ndarray, steps: int = 80, decay: float = 1e-3) -> Field:
    """Maximise the likelihood of tagged chains of equal length: ``rows`` is chain x token x feature, ``states`` chain x token."""
    weights, transitions = np.zeros((HIDDEN + 1, STATES)), np.zeros((STATES, STATES))
    moments = [np.zeros_like(weights), np.zeros_like(transitions)]
    chains, length = states.shape
    for _ in range(steps):
        emissions = weights[rows].sum(axis=2)
        ahead, behind = np.zeros((2, chains, length, STATES))
        ahead[:, 0] = emissions[:, 0]
        for t in range(1, length):
            ahead[:, t] = _spread(ahead[:, t - 1, :, None] + transitions, 1) + emissions[:, t]
            u = length - 1 - t
            behind[:, u] = _spread(transitions + (emissions[:, u + 1] + behind[:, u + 1])[:, None], 2)
        total = _spread(ahead[:, -1], 1)[:, None]
        wrong = np.eye(STATES)[states] - np.exp(ahead + behind - total[..., None])
        slope = np.zeros_like(weights)
        for feature in range(rows.shape[2]):
            for state in range(STATES):
                slope[:, state] += np.bincount(rows[:, :, feature].ravel(), wrong[:, :, state].ravel(), minlength=len(slope))
        pairs = np.exp(ahead[:, :-1, :, None] + transitions + (emissions[:, 1:] + behind[:, 1:])[:, :, None] - total[..., None, None])
        turn = np.bincount((states[:, :-1] * STATES + states[:, 1:]).ravel(), minlength=STATES**2).reshape(STATES, STATES) - pairs.sum(axis=(0, 1))
        slope[HIDDEN] = 0
        for value, gradient, moment in zip((weights, transitions), (slope, turn), moments, strict=True):
            gradient -= decay * chains * value
            moment += gradient**2
            value += 0.3 * gradient / np.sqrt(moment + 1e-8)
    return Field(weights.astype(np.float32), transitions)


def _tags(words: Words, texts: list[str]) -> np.ndarray:
    """The state of each token as the patterns have it."""
    states = np.zeros(len(words.starts), np.int64)
    for k, text in enumerate(texts):
        a, b = words.first[k], words.first[k + 1]
        base = len("".join(texts[:k]).encode()) if k else 0
        for _, _, end, value in pattern_spans(text):
            low, high = (base + len(text[:x].encode()) for x in (value, end))
            inner = np.flatnonzero((words.ends[a:b] > low) & (words.starts[a:b] < high)) + a
            states[inner], states[inner[:1]] = INSIDE, BEGIN
    return states


def train_secret_field(documents: DataFrame, texts: int = TRAINING_TEXTS) -> Field | None:
    """Fit the field on bounded samples of texts with and without pattern matches; None if no text has any."""
    hint = r"(?i)password|passwd|secret|token|api_?key|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
    # Few texts may hold a secret, so hints are looked for in all of them before the samples are drawn.
    known = documents.select("text").where("text is not null").withColumn("hint", F.col("text").rlike(hint))
    rows = [r.text for flag in (True, False) for r in bounded_sample(known.where(F.col("hint") == flag).select("text"), texts).collect()]
    chains, states = [], []
    random = np.random.default_rng(5)
    for text in rows:
        for _, _, words in text_blocks(pa.array([text], pa.string()), gaps=GAPS):
            tags, own = _tags(words, [text]), features(words)
            if len(tags) < 2 * REACH:
                continue
            # Besides secrets: a few tokens with digits that are none, and one of any kind.
            digits = np.flatnonzero((own[:, 1] >= BASES[1] + 4) & (tags == OUTSIDE))
            centres = np.concatenate([np.flatnonzero(tags == BEGIN), random.permutation(digits)[:3], random.integers(0, len(tags), 1)])
            begin = np.clip(centres - REACH, 0, len(tags) - 2 * REACH)
            for a in np.unique(begin):
                chains.append(own[a:a + 2 * REACH])
                states.append(tags[a:a + 2 * REACH])
    if not states or not np.any(np.concatenate(states)):
        return None
    rows, tags = np.stack(chains), np.stack(states)
    # Once more without the surroundings, so that a secret's shape alone can give it away.
    bare = rows.copy()
    bare[:, :, AROUND] = HIDDEN
    return fit_field(np.concatenate([rows, bare]), np.concatenate([tags, tags]))


def find_secrets(documents: DataFrame, field: Field | None) -> DataFrame:
    """One row for each document with all spans found.

    Returns ``doc_id``, the number of pattern matches of each kind
    (``n_assign``, ``n_access``, ``n_hex``), ``n_tagged`` (further secrets
    that the field found), ``base_sha256`` (of the pattern spans alone) and
    ``spans``: ``kind:start:end``, by start and then kind, joined by commas;
    positions count characters.  Null texts are empty, repeated rows are
    searched each by itself, other columns are ignored.
    """

    def tagged(words: Words, texts: list[str], found: list[list]) -> None:
        weights = np.zeros((len(words.starts), STATES), np.float32)
        for column in features(words).T:
            weights += field.weights[column]
        states = viterbi(weights, field.transitions, words.first)
        begin = np.flatnonzero((states != OUTSIDE) & ((states == BEGIN) | (np.roll(states, 1) == OUTSIDE) | np.isin(np.arange(len(states)), words.first)))
        for token in begin:
            k = int(np.searchsorted(words.first, token, side="right")) - 1
            last = token
            while last + 1 < words.first[k + 1] and states[last + 1] == INSIDE:
                last += 1
            base = words.data[:words.starts[token]].tobytes()
            start = len(base.decode()) - sum(map(len, texts[:k]))
            end = start + len(words.data[words.starts[token]:words.ends[last]].tobytes().decode())
            if all(end <= s or e <= start for s, _, e, _ in found[k]):
                found[k].append((start, 3, end, start))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for lo, hi, words in text_blocks(texts, gaps=GAPS):
                own = texts.slice(lo, hi - lo).to_pylist()
                found = [pattern_spans(t) for t in own]
                base = [hashlib.sha256(name(x).encode()).hexdigest() for x in found]
                if field is not None and len(words.starts):
                    tagged(words, own, found)
                counts = [pa.array([sum(s[1] == kind for s in x) for x in found], pa.int64()) for kind in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), *counts[:3], pa.array(base), pa.array([name(sorted(x)) for x in found]), counts[3]],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_tagged"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_tagged long")
