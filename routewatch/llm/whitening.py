"""Embedding whitening: decorrelated coordinates of unit variance, from exact integer statistics.

Entries are put on a grid of 1/64, as whole numbers, so that counts and sums are exact
however they are added up. The components come from the covariance of the distinct grid
vectors in two steps: a Cholesky factorisation that takes the largest remaining variance
first, and one-sided Jacobi rotations of the factor's columns until they are orthogonal.
The squared lengths of the columns are then the eigenvalues, and the columns made unit
length the components. The covariance itself is never rotated, which keeps small
eigenvalues accurate.

Left out are rows whose vector is null, holds a null, NaN or infinite entry, is empty, or
is of another length than most. Repeated vectors count once in the statistics, and every
row gets its own result. Equal eigenvalues leave the choice of their components open; it is
the same for all rows. Directions without variance have no component, so a table with one
distinct vector, or none, gives an empty result. Only tables with the square of the vector
length in rows reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import tables

#: Steps of the grid per unit, and the number that stands for zero.
GRID, ZERO = 64, 1_000_000
MOST_COMPONENTS = 16
#: Whole numbers below this are exact as doubles.
EXACT = 2 ** 53

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double")


def on_grid(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and the vector ``x`` in whole grid steps, of the rows with a complete vector."""
    vector = F.transform(F.col(column), lambda c: c.cast("double"))
    complete = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(math.inf)))
    rows = rows.select("vec_id", vector.alias("v")).where(F.col("v").isNotNull() & complete & (F.size("v") > 0))
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    x = F.transform("v", lambda c: F.floor(c * GRID) + ZERO)
    return rows.where(F.size("v") == (lengths["length"] if lengths else 0)).select("vec_id", x.alias("x"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one per row."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of an array of whole numbers that ``part`` makes of the vectors of each batch."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch)).astype(object)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": [str(v) for v in total]})

    sums = fit.select("x").mapInArrow(parts, "place long, value string").groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    return np.array([int(r["value"]) for r in sums.orderBy("place").collect()], object)


def products(d: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns (the upper triangle, row by row)."""
    upper = np.triu_indices(d.shape[1])
    largest = int(np.abs(d).max(initial=1))
    rows = EXACT // (largest * largest)  # so many products at least add up without rounding
    if rows < 1:
        whole = d.astype(object)
        return whole.T.dot(whole)[upper]
    total = np.zeros((d.shape[1], d.shape[1]), object)
    for at in range(0, len(d), rows):
        block = d[at:at + rows].astype(float)
        total = total + (block.T @ block).astype(np.int64)
    return total[upper]


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """A factor ``l`` with l @ l.T = v, one column for each dimension of variance that v has.

    Each step takes the dimension with the largest variance left. Reordered by these steps,
    the factor is lower triangular.
    """
    left, columns = v.copy(), []
    least = np.finfo(float).eps * len(v) * max(np.diag(v).max(initial=0.0), 0.0)
    for _ in range(len(v)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / math.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(v), -1)


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotates pairs of columns until every two are orthogonal.

    Columns meet as in a round-robin tournament, so the rotations of a round are independent.
    """
    a = np.array(factor, float)
    k = a.shape[1]
    places = np.arange(k + k % 2)  # an odd column out meets a place that is none
    for _ in range(sweeps if k > 1 else 0):
        largest = 0.0
        for _ in range(len(places) - 1):
            p, q = places[:len(places) // 2], places[::-1][:len(places) // 2]
            met = (p < k) & (q < k)
            p, q = p[met], q[met]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            largest = max(largest, float((np.abs(xy) / np.sqrt(xx * yy)).max(initial=0.0)))
            turn = xy != 0
            zeta = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turn)
            t = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cos = 1 / np.hypot(1.0, t)
            a[:, p], a[:, q] = cos * (x - t * y), cos * (y + t * x)
            places = np.concatenate([places[:1], np.roll(places[1:], 1)])
        if largest < 1e-15 * math.sqrt(len(a)):
            break
    return a


@dataclass
class Whitener:
    """What is needed to whiten a vector: count, sums, centre, and the components by falling eigenvalue."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    def __post_init__(self) -> None:
        self.centre = np.array([(2 * int(s) + self.n) // (2 * self.n) for s in self.sums], np.int64)
        rest = [int(s) - self.n * int(c) for s, c in zip(self.sums, self.centre)]
        self.rest = np.array([r / self.n for r in rest])
        self.scaled = self.components / np.sqrt(self.eigenvalues)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest) @ self.scaled

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of n * x from the sums; null where a long cannot hold it."""
        rest = np.array([int(s) - self.n * int(c) for s, c in zip(self.sums, self.centre)], object)
        d = x - self.centre
        most = (self.n * int(np.abs(d).max(initial=0)) + max(map(abs, rest))) ** 2 * x.shape[1]
        if most < 2 ** 63:
            d = self.n * d - rest.astype(np.int64)
            return (d * d).sum(1).tolist()
        exact = ((self.n * d.astype(object) - rest) ** 2).sum(1)
        return [int(v) if v < 2 ** 63 else None for v in exact]


def fit(distinct: DataFrame, most: int = MOST_COMPONENTS) -> Whitener | None:
    """The whitener of a table of distinct grid vectors ``x``; none if they do not vary."""
    totals = _summed(distinct, lambda x: np.concatenate([[len(x)], x.astype(object).sum(0)]))
    if not len(totals):
        return None
    n, sums = int(totals[0]), totals[1:]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = sums - n * centre.astype(object)
    # The centre is rounded to whole steps, so products of the differences add up exactly;
    # what rounding left over is taken off afterwards, exactly too.
    scatter = np.zeros((len(sums), len(sums)), object)
    scatter[np.triu_indices(len(sums))] = _summed(distinct, lambda x: products(x - centre))
    scatter = np.triu(scatter) + np.triu(scatter, 1).T
    covariance = np.array([[int(v) / (n * n) for v in row] for row in n * scatter - np.outer(rest, rest)])
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    values = (rotated * rotated).sum(0)
    order = np.argsort(-values, kind="stable")[:most]
    if not len(order):
        return None
    return Whitener(n, sums, values[order], rotated[:, order] / np.sqrt(values[order]), float(np.trace(covariance)))


def identity_error(distinct: DataFrame, whitener: Whitener) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = whitener.scaled.shape[1]
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = whitener.whiten(matrix(batch))
            total += np.vstack([w.T @ w, w.sum(0)])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = distinct.select("x").mapInArrow(parts, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.array([r["value"] for r in sums.orderBy("place").collect()]).reshape(-1, whitener.scaled.shape[1]) / whitener.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(total) - 1)).max())


def whiten(rows: DataFrame, column: str = "embedding", most: int = MOST_COMPONENTS) -> DataFrame:
    """Per row and component: the whitened coordinate, with the figures of the fit.

    ``n`` is the number of distinct vectors, ``deviation`` the exact squared distance of n
    times the grid vector from the sum of them, ``explained`` the component's share of the
    variance, and ``identity_error`` how far the whitened covariance is from the identity.
    """
    gridded = on_grid(rows, column)
    distinct = tables.stored(gridded.select("x").distinct(), "grid_vectors")
    whitener = fit(distinct, most)
    if whitener is None:
        return rows.sparkSession.createDataFrame([], f"{RESULT}, identity_error double")
    shared = rows.sparkSession.sparkContext.broadcast(whitener)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.eigenvalues)
        for batch in batches:
            if batch.num_rows:
                x, count = matrix(batch), batch.num_rows
                each = pa.array(np.repeat(np.arange(count), k))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(each), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), count),
                    "n": np.full(count * k, model.n), "deviation": pa.array(model.deviations(x), pa.int64()).take(each),
                    "whitened": model.whiten(x).ravel(), "explained": np.tile(model.eigenvalues / model.trace, count)})

    return gridded.mapInArrow(coordinates, RESULT).withColumn("identity_error", F.lit(identity_error(distinct, whitener)))


def embedding_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings, for clustering and similarity search."""
    return whiten(tables.read(spark, data_dir, "embeddings"))
