"""Whitening of embeddings: principal components scaled to unit variance.

The covariance of the distinct vectors is factored by a Cholesky decomposition with pivoting. One-sided Jacobi rotations
then make the columns of that triangular factor orthogonal: their squared norms are the eigenvalues, their directions the
components. Working on the factor keeps small eigenvalues accurate, which the covariance itself would lose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import load, written

COMPONENTS = 16
STEPS, ORIGIN = 64, 1_000_000  # a quantised entry is floor(STEPS * entry) + ORIGIN
LARGEST = 2.0 ** 56            # larger entries have no quantised value
ENTRIES = 1 << 20              # entries of a block of vectors handled at once


def pivoted_cholesky(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A trapezoidal factor l and an order of the rows with v[order][:, order] = l @ l.T, up to rounding."""
    rest, size = v.astype(float), len(v)
    order, l, least = np.arange(size), np.zeros_like(rest), np.finfo(float).eps * size * v.diagonal().max(initial=0)
    for k in range(size):
        best = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[best, best] <= least:
            return l[:, :k], order
        for m in (order, l, rest, rest.T):
            m[[k, best]] = m[[best, k]]
        l[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k + 1:, k + 1:] -= np.outer(l[k + 1:, k], l[k + 1:, k])
    return l, order


def orthogonal_columns(l: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """l times the rotation that makes its columns orthogonal to double precision.

    Every pair of columns is rotated once a sweep; the pairs of one step share no column and are rotated together.
    """
    g = np.c_[l, np.zeros((len(l), l.shape[1] % 2))]
    half, places = g.shape[1] // 2, np.arange(g.shape[1])
    for _ in range(sweeps):
        turned = False
        for _ in range(max(len(places) - 1, 0)):
            p, q = places[:half], places[half:][::-1]
            a, b = g[:, p], g[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            due = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if due.any():
                turned = True
                ratio = (bb - aa)[due] / (2 * ab[due])
                t = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio))
                cos = 1 / np.hypot(1, t)
                a, b = a[:, due], b[:, due]
                g[:, p[due]], g[:, q[due]] = cos * (a - t * b), cos * (t * a + b)
            places = np.r_[places[:1], places[-1:], places[1:-1]]
        if not turned:
            break
    return g


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding, largest first, and the unit eigenvectors as columns."""
    l, order = pivoted_cholesky(covariance)
    g = orthogonal_columns(l)
    norms = np.sqrt((g * g).sum(0))
    falling = np.argsort(-norms, kind="stable")
    falling = falling[norms[falling] ** 2 > 1e-13 * np.square(norms).max(initial=0)]
    vectors = np.empty((len(g), len(falling)))
    vectors[order] = g[:, falling] / norms[falling]
    return norms[falling] ** 2, vectors


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors x as one matrix of integers."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, ENTRIES // len(batch["x"][0]))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield part, part["x"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of of(block), a matrix of fixed shape, over all blocks of vectors: tasks add up their own, Spark adds theirs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches):
            total = of(x) if total is None else total + of(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["row", "sums"])

    entries = vectors.mapInArrow(add, f"row int, sums array<{kind}>").select("row", F.posexplode("sums").alias("col", "v"))
    found = entries.groupBy("row", "col").agg(F.sum("v").alias("v")).toArrow()
    total = np.zeros((max(found["row"].to_pylist()) + 1, max(found["col"].to_pylist()) + 1), np.int64 if kind == "long" else float)
    total[found["row"].to_numpy(), found["col"].to_numpy()] = found["v"].to_numpy()
    return total


@dataclass
class Whitening:
    """n distinct vectors with sums s per dimension; a vector's whitened form is its distance from their mean times scaled."""

    n: int
    s: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray

    def apart(self, x: np.ndarray) -> np.ndarray:
        """n * x - s without rounding; Python integers where 64 bits are too few."""
        wide = int(np.abs(x).max(initial=0)) * self.n + int(np.abs(self.s).max()) >= 1 << 63
        return self.n * (x.astype(object) if wide else x) - self.s

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.apart(x).astype(float) / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of squares of n * x - s for each vector; None beyond 64 bits."""
        apart = self.apart(x)
        if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 1 << 63:
            return (apart * apart).sum(1).tolist()
        return [d if d < 1 << 63 else None for d in np.square(apart.astype(object)).sum(1)]


def usable(vector: Column) -> Column:
    """True for a vector of finite numbers that can be quantised."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)), F.lit(False)) & (F.size(vector) > 0)


def fit_whitening(distinct: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Fit on distinct vectors x array<long> of one length, one row each."""
    sums = _summed(distinct, lambda x: np.r_[x.sum(0), len(x)][None], "long")[0]
    fitted = Whitening(int(sums[-1]), sums[:-1], np.zeros((len(sums) - 1, 0)), np.zeros(0))

    def scatter(x: np.ndarray) -> np.ndarray:
        z = fitted.centred(x)
        return z.T @ z

    covariance = _summed(distinct, scatter, "double") / fitted.n
    values, vectors = components(covariance)
    fitted.scaled, fitted.explained = vectors[:, :most] / np.sqrt(values[:most]), values[:most] / (np.trace(covariance) or 1)
    return fitted


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on the vectors themselves."""

    def moments(x: np.ndarray) -> np.ndarray:
        w = fitted.centred(x) @ fitted.scaled
        return np.r_[w.T @ w, w.sum(0)[None]]

    total = _summed(distinct, moments, "double") / fitted.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(total) - 1)).max())


def whiten(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Every vector of (vec_id, embedding) in up to `most` whitened components, one row for each.

    Columns: vec_id, component (from 1, largest variance first), n (distinct quantised vectors), deviation (the vector's exact
    squared distance from their mean, times n squared; null beyond 64 bits), whitened, explained (the component's share
    of all variance), identity_error. Left out are rows whose vector is null or empty, holds a null, an entry that is not
    finite or one from 2^56, or has another length than most vectors (on ties: than the longest). Repeated rows are all
    returned but count once in the fit. Components without variance are left out, so equal vectors alone give no rows.
    """
    spark, id_type = embeddings.sparkSession, embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(usable(F.col("v")))
    common = rows.groupBy(F.size("v").alias("k")).count().orderBy(F.desc("count"), F.desc("k")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    quantised = rows.where(F.size("v") == common.k).select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS) + ORIGIN).alias("x"))
    distinct = written(quantised.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, most)
    if not len(fitted.explained):
        return spark.createDataFrame([], schema)
    error, shared = identity_error(distinct, fitted), spark.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.explained)
        for batch, x in _blocks(batches):
            row = pa.array(np.repeat(np.arange(len(x)), k))
            whitened = model.centred(x) @ model.scaled
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), model.n)),
                pa.array(model.deviations(x), pa.int64()).take(row), pa.array(whitened.ravel()), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(row), error))], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return quantised.mapInArrow(project, schema)


def corpus_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whiten(load(spark, tables_dir, "embeddings"))
