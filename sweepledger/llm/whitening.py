"""Whiten embeddings along their principal components.

Entries are rounded down to multiples of ``1 / SCALE``, so that equal vectors
stay equal and sums are exact.  The covariance is taken over each distinct
vector once, so copies do not turn the components.

The components come from spectral divide and conquer: the polar factor of the
covariance less a shift has the eigenvalues 1 and -1, and so gives projectors
on the two subspaces above and below the shift.  Each is split again until
single components are left.  Polar factors are computed by the QDWH iteration
(Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer
Algorithms", 2013), which needs nothing but QR decompositions.

Only sums over all vectors reach the Spark driver, one for each pair of
dimensions; the whitening itself is a small matrix sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepledger.llm.tables import stored

SCALE = 256
COMPONENTS = 4
EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: the same eigenvectors, with the signs of the eigenvalues."""
    size = len(matrix)
    found = matrix / np.abs(matrix).sum(axis=1).max()
    low, change = EPSILON, np.inf  # no eigenvalue of ``found`` is nearer to 0 than ``low``
    while 1 - low > 4 * EPSILON or change > EPSILON ** (1 / 3):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * found, np.eye(size)]))
        new = b / c * found + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        change, found = np.linalg.norm(new - found), new
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return found


def spectrum(matrix: np.ndarray, norm: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (as columns) of a symmetric matrix."""
    size, own = len(matrix), matrix.diagonal()
    norm = np.linalg.norm(matrix) if norm is None else norm
    if np.linalg.norm(matrix - np.diag(own)) <= EPSILON * norm:
        order = np.argsort(-own, kind="stable")
        return own[order], np.eye(size)[:, order]
    random, one = np.random.default_rng(size), np.eye(size)
    mean = own.mean()
    spread = np.linalg.norm(matrix - mean * one) / np.sqrt(size)
    shift, tried = float(np.median(own)), 0
    while True:
        above = (polar_factor(matrix - shift * one) + one) / 2
        count = round(float(np.trace(above)))
        # A shift that meets an eigenvalue gives no projector, one outside the spectrum splits nothing.
        if 0 < count < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            break
        shift = mean + spread * random.uniform(-1, 1) * tried / (1 + tried**2)
        tried += 1
    start, parts = random.normal(size=(size, size)), []
    for projector, columns in ((above, start[:, :count]), (one - above, start[:, count:])):
        for _ in range(3):
            columns, _ = np.linalg.qr(projector @ columns)
        parts.append(columns)
    basis, _ = np.linalg.qr(np.concatenate(parts, axis=1))
    values, vectors = [], []
    for part in (basis[:, :count], basis[:, count:]):
        inner = part.T @ matrix @ part
        found, turned = spectrum((inner + inner.T) / 2, norm)
        values.append(found)
        vectors.append(part @ turned)
    return np.concatenate(values), np.concatenate(vectors, axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(vectors: DataFrame, width: int) -> np.ndarray:
    """The exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _matrix(batch.column(0), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["place", "total"])

    rows = vectors.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    return np.array([r.total for r in rows], np.int64)


def _covariance(vectors: DataFrame, centre: np.ndarray, turn: np.ndarray, count: int) -> np.ndarray:
    """The covariance of ``(x - centre) @ turn`` over ``count`` vectors whose mean is ``centre``."""
    width = turn.shape[1]
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            moved = (_matrix(batch.column(0), len(centre)) - centre) @ turn
            total += moved.T @ moved
        yield pa.RecordBatch.from_arrays([pa.array(upper[0] * width + upper[1]), pa.array(total[upper])], ["place", "total"])

    rows = vectors.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(width * width)
    found[[r.place for r in rows]] = [r.total / count for r in rows]
    found = found.reshape(width, width)
    return np.triu(found) + np.triu(found, 1).T


def _deviation(x: np.ndarray, count: int, total: np.ndarray) -> pa.Array:
    """The sum of the squares of ``count * x - total`` for each row; null where it exceeds 64 bits."""
    with np.errstate(over="ignore"):
        exact = ((count * x - total) ** 2).sum(axis=1)  # right modulo 2**64
    size = ((float(count) * x - total.astype(float)) ** 2).sum(axis=1)
    return pa.array(exact, mask=size >= 2.0**63)


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Each vector along the first principal components, scaled to unit variance.

    ``embeddings`` has ``vec_id`` and ``embedding``, an array of numbers.  One
    row for each vector and component: ``n`` distinct vectors, ``deviation``
    (the squared distance from their mean, times ``n`` squared), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error``, how far the covariance of all whitened components is
    from the identity.

    Vectors that are null, or hold a null or an entry that is not finite, have
    no row.  Repeated rows and ids have rows of their own, and other columns are
    ignored.  Along a component without variance, ``whitened`` is null, as is
    ``explained`` if there is no variance at all.  Components with equal
    variance come in any order.  All vectors must be of one length.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    kept = embeddings.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    kept = kept.select("vec_id", F.transform(entries, lambda c: F.floor(c * scale)).alias("x"))
    distinct = stored(kept.select("x").distinct(), "distinct-vectors")
    found = distinct.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if found.least != found.most:
        raise ValueError(f"embeddings have {found.least} to {found.most} entries; all must have as many")
    schema = (
        f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    if not found.n:
        return embeddings.sparkSession.createDataFrame([], schema)
    count, width = found.n, found.most
    total = _sums(distinct, width)
    centre = total / count
    values, vectors = spectrum(_covariance(distinct, centre, np.eye(width), count))
    variance = values.sum()
    values, vectors = values[:components], vectors[:, :components]
    varied = values > width * EPSILON * max(values[0], 0)
    turn = vectors / np.sqrt(np.where(varied, values, np.inf))
    error = float(np.abs(_covariance(distinct, centre, turn[:, varied], count) - np.eye(varied.sum())).max()) if varied.any() else None
    shares = [float(v / variance) if variance > 0 else None for v in values]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, often = np.arange(1, len(values) + 1), len(values)
        for batch in batches:
            x = _matrix(batch.column(1), width)
            row = np.repeat(np.arange(len(x)), often)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), pa.array(np.tile(numbers, len(x)), pa.int32()), pa.array(np.full(len(row), count)),
                _deviation(x, count, total).take(pa.array(row)), pa.array(((x - centre) @ turn).ravel(), mask=np.tile(~varied, len(x))),
                pa.array(shares * len(x), pa.float64()), pa.array([error] * len(row), pa.float64()),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(run, schema)
