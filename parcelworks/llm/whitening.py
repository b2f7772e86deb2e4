"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors X stay distributed. A step multiplies them by a direction v,
gives u = Xv to the tasks' rows and returns the transposed product of X and u, so
one pass over the data yields the next direction. All directions are kept
orthogonal to all earlier ones, on both sides. The singular values and vectors of
the small bidiagonal matrix that the steps build are those of X: its components
and their deviations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.llm.storage import stored

#: Numbers that one task holds as a matrix, on average.
NUMBERS_PER_PARTITION = 1 << 23
#: A singular vector counts as found when its residual is this small, relative to the largest deviation.
PRECISION = 1e-14


@dataclass(frozen=True)
class Whitening:
    """Mean of the distinct vectors, their number, and components as rows with the deviation along each."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        # The mean is a sum of two numbers, which keeps small differences of large values exact.
        return ((vectors - self.mean[0]) - self.mean[1]) @ (self.components / self.deviations[:, None]).T


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows with a non-empty vector of finite numbers."""
    numbers = F.transform(vectors[vector_column], lambda x: x.cast("double") + F.lit(0.0))  # -0.0 becomes 0.0
    rows = vectors.select(vectors[id_column].alias("vec_id"), numbers.alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return rows.filter((F.size("vector") > 0) & finite)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sums(rows: DataFrame, width: int, of) -> np.ndarray:
    """Sum over all rows of the numbers that ``of`` gives for a matrix of vectors; every task sends one such row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of(matrix(batch.column("vector"), width)) for batch in batches if len(batch)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0)], pa.list_(pa.float64()))], ["sums"])

    return np.sum([r["sums"] for r in rows.select("vector").mapInArrow(partial, "sums array<double>").collect()], axis=0)


def bidiagonalise(step, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X, at most, and their right vectors as rows.

    ``step(q)`` returns the transposed product of X and u = Xq, followed by u's
    squared length. A left vector u is never stored: it is X times a short vector
    ``p``, by which it is also made orthogonal to earlier ones.
    """
    random = np.random.default_rng(7)
    V, P, W = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))
    B = np.zeros((width, width + 1))
    v = random.normal(size=width)
    v /= np.linalg.norm(v)
    beta, scale = 0.0, 0.0
    for k in range(width):
        V = np.vstack([V, v])
        q = v - (beta * P[-1] if k else 0.0)
        *w, square = step(q)
        w = np.array(w)
        along = P @ w  # what is left of earlier left vectors in u
        q, w, square = q - along @ P, w - along @ W, square - along @ along
        alpha = np.sqrt(max(square, 0.0))
        scale = max(scale, alpha)
        if alpha <= PRECISION * scale * width:  # nothing of X lies along v
            alpha, p, w = 0.0, np.zeros(width), np.zeros(width)
        else:
            p, w = q / alpha, w / alpha
        P, W = np.vstack([P, p]), np.vstack([W, w])
        B[k, k] = alpha
        v = w - alpha * v
        for _ in range(2):
            v = v - (V @ v) @ V
        beta = np.linalg.norm(v)
        left, values, right = np.linalg.svd(B[: k + 1, : k + 1])
        if k + 1 == width:
            break
        if beta <= PRECISION * scale * width:  # these directions are closed under X: go on with any other
            beta, v = 0.0, random.normal(size=width)
            for _ in range(2):
                v = v - (V @ v) @ V
            v /= np.linalg.norm(v)
        else:
            if k >= wanted and (beta * np.abs(left[k, :wanted]) <= PRECISION * scale).all():
                break
            v /= beta
        B[k, k + 1] = beta
    return values[:wanted], right[:wanted] @ V


def learn_whitening(vectors: DataFrame, components: int = 16, id_column: str = "vec_id", vector_column: str = "embedding") -> Whitening | None:
    """Components of the distinct vectors, by falling deviation; None if there is no vector to learn from.

    Equal vectors count once. Null vectors, those with a null or non-finite
    number and those that are not of the most frequent length (of several, the
    smallest) take no part. A component along which nothing varies is left out,
    so there may be fewer than asked for.
    """
    rows = usable(vectors, id_column, vector_column).select("vector")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return None
    width, most = lengths
    spread = max(1, most * width // NUMBERS_PER_PARTITION)
    fit = stored(rows.filter(F.size("vector") == width).distinct().coalesce(spread), "distinct-vectors").persist()
    n = fit.count()
    mean = sums(fit, width, lambda x: x.sum(axis=0)) / n
    mean = np.stack([mean, sums(fit, width, lambda x: (x - mean).sum(axis=0)) / n])

    def step(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            x = (x - mean[0]) - mean[1]
            u = x @ q
            return np.append(u @ x, u @ u)

        return sums(fit, width, product)

    total = sums(fit, width, lambda x: np.array([(((x - mean[0]) - mean[1]) ** 2).sum()]))[0]
    values, found = bidiagonalise(step, width, min(components, width))
    fit.unpersist()
    real = values > values.max(initial=0.0) * np.sqrt(np.finfo(float).eps) * 1e-3
    values, found = values[real], found[real]
    return Whitening(n, mean, found, values / np.sqrt(n), values**2 / total)


def whiten(vectors: DataFrame, model: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per usable row: ``vec_id`` and ``whitened``, its place along each component in units of the deviation.

    Rows that learning leaves out are left out here, too; repeated rows and ids
    are kept. Without a model there are no rows. Other columns are left out.
    """
    rows = usable(vectors, id_column, vector_column)
    schema = T.StructType([rows.schema["vec_id"], T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = model.mean.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = model(matrix(batch.column("vector"), width))
            offsets = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(places.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], ["vec_id", "whitened"])

    return rows.filter(F.size("vector") == width).mapInArrow(project, schema)


def identity_error(vectors: DataFrame, model: Whitening, vector_column: str = "embedding") -> float:
    """Largest absolute entry of the whitened distinct vectors' covariance minus the identity."""
    width, k = model.mean.shape[1], len(model.deviations)
    rows = usable(vectors, vector_column, vector_column).select("vector").filter(F.size("vector") == width).distinct()

    def moments(x: np.ndarray) -> np.ndarray:
        y = model(x)
        return np.append((y.T @ y).ravel(), y.sum(axis=0))

    found = sums(rows, width, moments) / model.n
    covariance = found[: k * k].reshape(k, k) - np.outer(found[k * k :], found[k * k :])
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))
