"""Whitening of embeddings: their leading principal components, scaled to unit variance.

Vectors are rounded to whole numbers, so that equal ones are recognised and sums stay
exact. The covariance is summed up by the tasks, around whole numbers next to the
mean, and is the only thing that reaches the driver. Its eigenvectors are found in
single precision and then corrected with matrix products in extended precision;
eigenvalues too close to be told apart by that are solved among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.storage import stored

WIDE = np.longdouble


def eigenvectors(matrix: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Starts from single-precision vectors X. With R = I - X'X and S = X'AX, the
    correction of column j by column i is (S + value_j R) / (value_j - value_i), which
    squares the error every time. Where two values are not much further apart than the
    error of S, the quotient means little; such columns are only made orthogonal, and
    then turned by the eigenvectors of their own part of S less its mean, which shows
    their differences at full precision. The first nonzero entry of every vector is positive.
    """
    matrix = np.asarray(matrix, WIDE)
    scale = np.abs(matrix).max(initial=0) or WIDE(1)
    a, one = matrix / scale, np.eye(len(matrix), dtype=WIDE)
    x, before = np.linalg.eigh(a.astype(np.float32))[1].astype(WIDE), np.inf
    for _ in range(rounds):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(values)
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        unsure = 1e-9 + 100 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float)))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= unsure
        change = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
        x = x + x @ change
        for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > unsure) + 1):
            if len(group) > 1:
                part = x[:, group].T @ a @ x[:, group]
                part = part - np.eye(len(group), dtype=WIDE) * np.trace(part) / len(group)
                size = np.abs(part).max()
                if size > 8 * np.finfo(WIDE).eps:
                    turn = np.linalg.eigh((part / size).astype(float))[1].astype(WIDE)
                    x[:, group] = x[:, group] @ turn
        x = x @ (3 * one - x.T @ x) / 2
        moved = np.abs(change).max(initial=0)
        if before <= 2 * moved < 1e-8:  # as close as the products' own rounding allows
            break
        before = moved
    values = np.diag(x.T @ a @ x) * scale
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    signs = np.where(x[np.argmax(np.abs(x) > 1e-12, axis=0), np.arange(len(x))] < 0, -1, 1)
    return values[order], x * signs


@dataclass
class Whitening:
    """What a vector's whitening needs: ``n`` and ``sums`` of the fitted vectors, and one column and share per component."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x * np.int64(self.n) - self.sums) / self.n @ self.components

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of ``(n * x - sums)^2`` per vector; None where it needs over 64 bits."""
        about = (((x - self.sums / self.n) * self.n) ** 2).sum(1)
        exact = ((x * np.int64(self.n) - self.sums) ** 2).sum(1)
        found: list[int | None] = exact.tolist()
        for i in np.flatnonzero(about > 2.0**62):
            value = sum((int(c) * self.n - int(s)) ** 2 for c, s in zip(x[i], self.sums, strict=True)) if about[i] < 2.0**64 else 2**63
            found[i] = value if value < 2**63 else None
        return found


def whole_vectors(rows: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """``rows`` with ``_x``, the vector times ``scale`` rounded down.

    Rows go whose vector is null, holds a null or non-finite entry, or differs in length
    from most (of equally common lengths the longest stays).
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = rows.where(F.col(column).isNotNull() & finite)
    sizes = usable.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * scale))
    return usable.where(F.size(column) == (sizes.size if sizes else 0)).withColumn("_x", whole)


def _matrix(batch: pa.RecordBatch, place: int, size: int) -> np.ndarray:
    return batch.column(place).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(vectors: DataFrame, size: int, values) -> np.ndarray:
    """The sum of v'v over ``values(x)`` of all vectors; tasks add up their own, and one task per row of the result the rest."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            v = values(_matrix(batch, 0, size))
            total = v.T @ v if total is None else total + v.T @ v
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

    def add(key: tuple, group: pa.Table) -> pa.Table:
        parts = np.array(group.column("sums").to_pylist())
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([np.sort(parts, axis=0).sum(0)], pa.list_(pa.float64()))})

    kind = "row int, sums array<double>"
    found = vectors.select("_x").mapInArrow(multiply, kind).groupBy("row").applyInArrow(add, kind).orderBy("row").collect()
    return np.array([r.sums for r in found])


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fits on every distinct ``_x`` once; None without vectors.

    Components without variance, as of equal vectors, get NaN as their column.
    ``identity_error`` is measured on the fitted vectors: how far the covariance of
    their whitened values is from the identity, at its worst entry.
    """
    first = vectors.select(F.size("_x").alias("size")).first()
    if first is None or not first.size:
        return None
    size = first.size
    distinct = stored(vectors.select("_x").distinct())
    n, *sums = distinct.agg(F.count(F.lit(1)), *(F.sum(F.col("_x")[i]) for i in range(size))).first()
    sums = np.array(sums, np.int64)
    middle = np.array([round(int(s) / n) for s in sums], np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, middle, strict=True)]).astype(WIDE)
    covariance = (_products(distinct, size, lambda x: (x - middle).astype(float)).astype(WIDE) - np.outer(rest, rest) / n) / n
    values, vectors_ = eigenvectors(covariance)
    values, vectors_ = values[:components], vectors_[:, :components]
    there = values > size * np.finfo(float).eps * values[0]
    columns = np.where(there, vectors_ / np.sqrt(np.where(there, values, 1)), np.nan).astype(float)
    trace = np.trace(covariance)
    model = Whitening(n, sums, columns, (values / trace if trace > 0 else values * 0).astype(float))
    if there.any():
        used = Whitening(n, sums, columns[:, there], model.explained)
        model.identity_error = float(np.abs(_products(distinct, size, used.whitened) / n - np.eye(int(there.sum()))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id") -> DataFrame:
    """One row per row of ``vectors`` and component, numbered from 1 by falling variance.

    ``deviation`` is a vector's exact squared distance from the mean times n squared,
    null if it needs over 64 bits; ``whitened`` is null for a component without variance.
    """
    size = len(model.sums) if model else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if model else ():
            x, count = _matrix(batch, 1, size), model.components.shape[1]
            each = np.repeat(np.arange(len(x)), count)
            values = model.whitened(x).ravel()
            made = [
                pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                pa.array(np.full(len(each), model.n)),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(values, mask=np.isnan(values)),
                pa.array(np.tile(model.explained, len(x))),
                pa.array([model.identity_error] * len(each), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(each)), *made], names)

    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return vectors.select(key, "_x").mapInArrow(run, kind)
