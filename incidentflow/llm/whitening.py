"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Sums of products are gathered as whole numbers in Spark, so the centred scatter matrix is exact however
many vectors there are. Pivoted Cholesky turns it into a triangular factor, and one-sided Jacobi rotations
make the factor's columns orthogonal: their squared lengths are the eigenvalues of the covariance and the
columns, scaled to unit length, its components. Only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from incidentflow.session import checkpoint_root

#: Sweeps of rotations at most; each one squares what is left of the columns' overlap, so about ten do.
SWEEPS = 60


def by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length among the vectors of a batch: the length, the rows that have it, and their matrix."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def products(matrix: np.ndarray) -> np.ndarray:
    """Sums of products of the columns of whole numbers, exactly, as Python integers."""
    largest = max(1, int(np.abs(matrix.astype(float)).max(initial=0)))
    step = 2**53 // largest**2  # so many rows add up without rounding
    if not step:
        exact = matrix.astype(object)
        return exact.T @ exact
    total = np.zeros((matrix.shape[1],) * 2, dtype=object)
    for begin in range(0, len(matrix), step):
        part = matrix[begin : begin + step].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def moments(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Exact sums of products over vectors of whole numbers, for each length, with a 1 put before each vector.

    Row 0 of a matrix so holds the number of vectors and the sums of their components.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, rows, matrix in by_length(batch["vector"]):
                sums[length] = sums.get(length, 0) + products(np.column_stack([np.ones(len(rows), np.int64), matrix]))
        for length, total in sums.items():
            row, column = np.triu_indices(length + 1)
            cells = pa.array(map(Decimal, total[row, column]), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), length)), pa.array(row), pa.array(column), cells], ["length", "row", "column", "total"])

    partial = vectors.select("vector").mapInArrow(run, "length long, row long, column long, total decimal(38,0)")
    found: dict[int, np.ndarray] = {}
    for cell in partial.groupBy("length", "row", "column").agg(F.sum("total").alias("total")).toLocalIterator():
        matrix = found.setdefault(cell.length, np.zeros((cell.length + 1,) * 2, dtype=object))
        matrix[cell.row, cell.column] = matrix[cell.column, cell.row] = int(cell.total)
    return found


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L L' = matrix, positive semidefinite; it has as many columns as the matrix has rank.

    Rows are in the order of the matrix; taken in the order of the pivots, the factor is triangular.
    """
    left = np.diag(matrix).astype(float)
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    columns: list[np.ndarray] = []
    while len(columns) < len(matrix) and left.max() > least:
        pivot = int(left.argmax())
        known = np.array(columns).reshape(-1, len(matrix))
        column = (matrix[pivot] - known[:, pivot] @ known) / np.sqrt(left[pivot])
        column[left == 0] = 0
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after one-sided Jacobi rotations of its columns: these are orthogonal, longest first.

    Columns are rotated in disjoint pairs, half of them at a time, until a sweep over all pairs changes nothing.
    """
    width = factor.shape[1]
    factor = np.column_stack([factor, np.zeros((len(factor), width % 2))])
    half, order = factor.shape[1] // 2, np.arange(factor.shape[1])
    for _ in range(SWEEPS):
        turned = False
        for _ in range(2 * half - 1):
            i, j = order[:half], order[half:]
            a, b = factor[:, i], factor[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            off = np.abs(ab) > 1e-15 * len(factor) ** 0.5 * np.sqrt(aa * bb)
            if off.any():
                turned = True
                ratio = np.where(off, (bb - aa) / np.where(off, 2 * ab, 1), np.inf)
                tangent = np.where(off, np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                factor[:, i], factor[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            ring = np.concatenate([order[1:half], order[half:][::-1]])  # the first stays, the others move on by one
            order = np.concatenate([order[:1], np.roll(ring, 1)])
            order[half:] = order[half:][::-1]
        if not turned:
            break
    lengths = (factor**2).sum(0)
    return factor[:, np.argsort(-lengths, kind="stable")[:width]]


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above 0 of a positive semidefinite matrix, falling, and their unit eigenvectors, a column each."""
    factor = orthogonal_columns(pivoted_cholesky(matrix))
    values = (factor**2).sum(0)
    return values, factor / np.sqrt(values)


@dataclass
class Whitening:
    """What whitens vectors of one length: component i is `(vector - sums / n) @ directions[:, i] / sqrt(values[i])`."""

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @classmethod
    def of(cls, moments: np.ndarray, components: int) -> Whitening:
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)
        covariance = (scatter / (n * n)).astype(float).reshape(scatter.shape)
        values, directions = eigen(covariance)
        return cls(n, sums.tolist(), values[:components], directions[:, :components], (values / np.trace(covariance))[:components])

    def away(self, matrix: np.ndarray) -> np.ndarray:
        """n times each vector less the sums: how far it lies from the mean, as whole numbers."""
        largest = self.n * int(np.abs(matrix.astype(float)).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = np.int64 if matrix.shape[1] * largest**2 < 2**62 else object
        return matrix.astype(exact) * exact(self.n) - np.array(self.sums, dtype=exact)

    def whiten(self, away: np.ndarray) -> np.ndarray:
        return away.astype(float) / self.n @ (self.directions / np.sqrt(self.values))


def _identity_errors(fitted: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """The largest difference between the covariance of the whitened vectors and the identity, for each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, matrix in by_length(batch["vector"]):
                white = models[length].whiten(models[length].away(matrix))
                sums[length] = sums.get(length, 0) + white.T @ white
        for length, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * total.size, pa.int64()), pa.array(range(total.size), pa.int64()), pa.array(total.ravel())], ["length", "cell", "total"])

    errors = {length: 0.0 for length in models}
    for row in fitted.mapInArrow(run, "length long, cell long, total double").groupBy("length", "cell").agg(F.sum("total").alias("total")).collect():
        model = models[row.length]
        errors[row.length] = max(errors[row.length], abs(row.total / model.n - (row.cell % (len(model.values) + 1) == 0)))
    return errors


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The first whitened components of every vector, fitted on each distinct vector once.

    vectors has vec_id and vector (whole numbers, as array<long>). Returns for each row and component:
    vec_id, component (from 1, by falling eigenvalue), n (distinct vectors), deviation (the sum of squares
    of n times the vector less the sum of all distinct ones, exact; an error if it needs more than 64 bits),
    whitened, explained (the component's share of the total variance) and identity_error (how far the
    covariance of the whitened distinct vectors is from the identity).

    Null and empty vectors and those with a null component are left out. Vectors of different lengths are
    fitted and whitened apart. There are no more components than the covariance has rank, so a single
    distinct vector gives no rows. Rows with equal or null vec_id are kept one by one. Further input
    columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    usable = vectors.select("vec_id", "vector").where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    distinct = usable.select("vector").distinct().checkpoint()
    models = {length: Whitening.of(matrix, components) for length, matrix in moments(distinct).items()}
    for length, error in _identity_errors(distinct, models).items():
        models[length].identity_error = error

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, matrix in by_length(batch["vector"]):
                model = models[length]
                away, count = model.away(matrix), len(model.values)
                several = lambda values: pa.array(np.repeat(values, count))
                every = lambda values, kind: pa.array(np.tile(np.array(values, dtype=kind), len(rows)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"].take(several(rows)),
                        every(range(1, count + 1), np.int32),
                        every([model.n] * count, np.int64),
                        several((away * away).sum(axis=1).astype(np.int64)),
                        pa.array(model.whiten(away).ravel()),
                        every(model.explained, float),
                        every([model.identity_error] * count, float),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(run, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
