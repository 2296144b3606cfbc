"""Embedding whitening: components with unit variance and no correlation.

Vectors are laid on an integer grid first. Their sums and products are then whole
numbers that add up exactly, in any order and on any number of tasks, so every
run gives the same covariance. Each vector counts once, however often it is
repeated. Products are taken after centring on the rounded mean; the remainder,
less than half a grid step, is taken off exactly afterwards.

The covariance has as many rows as a vector has entries, whatever the table's
size, and is solved on the driver. Its eigenvectors come from a fast solver in
single precision. Ogita and Aishima's iteration corrects them with matrix
products in extended precision: how far the vectors are from orthogonal, and how
far the covariance is from diagonal between them, gives a correction that about
doubles the right digits each time. Where eigenvalues lie too close together for
that, the small problem within their common subspace is solved by itself.

Vectors that are null, or hold null, non-finite or too large entries (beyond
2**52 grid steps), are dropped, and so are those of another length than most
have (of two equally common lengths, the greater counts). A component without
variance is null in every row. An empty table gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shipping import ship, shipped
from cohortlens.sources.storage import cut_lineage

# Functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FINE = np.longdouble
_ROUNDS, _IDLE_ROUNDS = 40, 3  # at most, and without progress at the end
_CLOSE = 1e-9  # relative gap of eigenvalues below which dividing by it would magnify rounding
_SMALL = 1 << 20  # products of centred entries below this add up exactly in doubles, 4,096 at a time
_ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Grid:
    """Entry ``c`` becomes ``floor(scale * c) + offset``."""

    scale: float = 64.0
    offset: int = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` distinct vectors with their sums, and components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # one column each, divided by its standard deviation
    explained: np.ndarray  # each component's share of all variance
    identity_error: float | None  # largest difference of the whitened covariance from the identity


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, in extended precision."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or _FINE(1)
    a = matrix.astype(_FINE) / scale
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(_FINE)
    best, idle = np.inf, 0
    for _ in range(_ROUNDS):
        skew = np.eye(size, dtype=_FINE) - vectors.T @ vectors
        inner = vectors.T @ a @ vectors
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        error = inner - np.diag(values)
        doubt = 2 * (np.linalg.norm(error.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float)))
        gaps, close = values[None, :] - values[:, None], max(doubt, _CLOSE)
        near = np.abs(gaps) <= close
        step = np.where(near, skew / 2, (inner + values[None, :] * skew) / np.where(near, 1, gaps))
        vectors = vectors + vectors @ step
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
            if len(cluster) > 1:
                basis = vectors[:, cluster]
                within = basis.T @ (a @ basis - values[cluster].mean() * basis)
                height = np.abs(within).max() or _FINE(1)
                vectors[:, cluster] = basis @ np.linalg.eigh((within / height).astype(float))[1].astype(_FINE)
        idle = 0 if doubt < best / 2 else idle + 1
        best = min(best, doubt)
        if idle == _IDLE_ROUNDS:
            break
    vectors = vectors + vectors @ (np.eye(size, dtype=_FINE) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, a @ vectors) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _steps(vector: Column, grid: Grid) -> Column:
    """The vector's grid steps, without the offset; null if an entry has none."""

    def usable(c: Column) -> Column:
        return F.coalesce(F.abs(c.cast("double") * grid.scale) < float(1 << 52), F.lit(False))

    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * grid.scale).cast("long"))
    return F.when(F.forall(vector, usable), steps)


def on_grid(vectors: DataFrame, vector_col: str, grid: Grid = Grid(), col: str = "x") -> DataFrame:
    """The rows whose vector is whole and of the usual length, with their grid vector added."""
    placed = vectors.withColumn(col, _steps(F.col(vector_col), grid)).where(F.size(col) > 0)
    lengths = placed.groupBy(F.size(col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usual = lengths["length"] if lengths else 0
    return placed.where(F.size(col) == usual).withColumn(col, F.transform(col, lambda x: x + F.lit(grid.offset).cast("long")))


def _products(centred: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as whole numbers of any size."""
    total = np.zeros((centred.shape[1],) * 2, dtype=object)
    large = (np.abs(centred) >= _SMALL).any(axis=1)
    small = centred[~large].astype(float)
    for at in range(0, len(small), _ROWS_AT_ONCE):
        block = small[at : at + _ROWS_AT_ONCE]
        total += (block.T @ block).astype(np.int64).astype(object)
    for row in centred[large].astype(object):
        total += np.outer(row, row)
    return total


def fit_whitening(grid_vectors: DataFrame, col: str = "x", max_components: int = 16) -> Whitening | None:
    """Fit the transform to the distinct vectors of a column made by ``on_grid``; None without any."""
    distinct = cut_lineage(grid_vectors.select(F.col(col).alias("x")).distinct())
    first = distinct.first()
    if first is None:
        return None
    size = len(first["x"])
    totals = distinct.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(k)).cast("decimal(20,0)")) for k in range(size)]).first()
    n, sums = totals[0], [int(s) for s in totals[1:]]
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + _products(np.stack(batch["x"].to_numpy()) - middle)
        if not isinstance(total, int):
            rows, columns = np.triu_indices(size)
            yield pd.DataFrame({"i": rows, "j": columns, "total": [str(v) for v in total[rows, columns]]})

    partial = distinct.mapInPandas(add_up, "i int, j int, total string")
    exact = partial.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    rest = [s - n * int(m) for s, m in zip(sums, middle)]  # what centring on whole numbers left over
    covariance = np.zeros((size, size), dtype=_FINE)
    for i, j, total in exact.collect():  # as many rows as the matrix has entries
        covariance[i, j] = covariance[j, i] = _FINE(n * int(total) - rest[i] * rest[j]) / _FINE(n) / _FINE(n)
    values, vectors = eigenvectors(covariance)
    count = min(max_components, size)
    trace = covariance.trace()
    flat = values <= size * np.finfo(float).eps * max(values[0], 0)
    deviations = np.sqrt(np.where(flat, np.nan, values))[:count]
    components = (vectors[:, :count] / deviations).astype(float)
    explained = (values[:count] / trace if trace > 0 else np.full(count, np.nan)).astype(float)
    return Whitening(n, sums, components, explained, _identity_error(distinct, n, sums, components))


def _projected(x: np.ndarray, n: int, sums: list[int], components: np.ndarray) -> np.ndarray:
    """Centred vectors on the components."""
    middle = np.array([s // n for s in sums], dtype=np.int64)
    rest = np.array([s % n / n for s in sums])
    return (x - middle - rest) @ components


def _identity_error(distinct: DataFrame, n: int, sums: list[int], components: np.ndarray) -> float | None:
    """Measure how far the covariance of the whitened vectors is from the identity."""
    varied = components[:, ~np.isnan(components).any(axis=0)]
    size = varied.shape[1]
    if not size:
        return None

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                whitened = _projected(np.stack(batch["x"].to_numpy()), n, sums, varied)
                total += whitened.T @ whitened
        rows, columns = np.triu_indices(size)
        yield pd.DataFrame({"i": rows, "j": columns, "total": total[rows, columns]})

    entries = distinct.mapInPandas(add_up, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    same = F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)
    return entries.agg(F.max(F.abs(F.col("total") / n - same))).first()[0]


def with_whitened(grid_vectors: DataFrame, fitted: Whitening, vector_col: str = "x", col: str = "whitened") -> DataFrame:
    """Add a struct of ``deviation`` and ``components``, the whitened entries.

    ``deviation`` is the sum over all entries of ``(n * x - sum) ** 2``, null where it
    passes 64 bits. An existing column of the new one's name is replaced.
    """
    shared = ship(grid_vectors.sparkSession.sparkContext, fitted)

    @F.pandas_udf("deviation long, components array<double>")
    def whiten(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shipped(shared)
        sums = np.array(model.sums, dtype=object)
        for batch in batches:
            x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, len(sums)), np.int64)
            apart = x.astype(float) * model.n - sums.astype(float)
            rough = (apart * apart).sum(axis=1)
            if (np.abs(apart) < 2.0**62).all() and model.n < 2**40:
                steps = x * np.int64(model.n) - sums.astype(np.int64)  # what passes 64 bits on the way comes back
                exact = (steps * steps).sum(axis=1).astype(object)
            else:
                exact = ((x.astype(object) * model.n - sums) ** 2).sum(axis=1)
            fits = [int(e) if r < 2.0**63 * (1 - 1e-9) else None for e, r in zip(exact, rough)]
            entries = [[None if np.isnan(v) else v for v in row] for row in _projected(x, model.n, model.sums, model.components).tolist()]
            yield pd.DataFrame({"deviation": pd.Series(fits, dtype="Int64"), "components": pd.Series(entries, dtype=object)})

    return grid_vectors.withColumn(col, whiten(F.col(vector_col)))
