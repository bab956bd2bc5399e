"""Whitening of embeddings: decorrelated components of unit variance, by an exact eigensolver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.storage import saved

# A pivot this much smaller than the largest is rounding error, not variance.
RANK_TOLERANCE = 1e-13
# Columns whose cosine is below this count as orthogonal.
ORTHOGONAL = 1e-14
MOST_SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components of a set of vectors, all of one length.

    ``components`` holds one unit vector a row, by falling ``eigenvalues`` of
    the covariance; ``trace`` is the sum of all variances.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``matrix = L @ L.T``, one column per pivot, largest remaining diagonal first.

    Its rows keep the order of ``matrix``; sorted by pivot they form a
    triangle.  It has as many columns as the matrix has numerical rank.
    """
    rest = np.array(matrix, np.float64)
    columns, largest = [], max(rest.diagonal().max(initial=0), 0)
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= RANK_TOLERANCE * largest:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(rest)).T


def _pairings(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Disjoint pairs of columns, one set after another, until every two columns have met."""
    seats = np.arange(size + size % 2)
    for _ in range(len(seats) - 1):
        left, right = seats[:len(seats) // 2], seats[::-1][:len(seats) // 2]
        both = (left < size) & (right < size)
        yield left[both], right[both]
        seats = np.concatenate((seats[:1], seats[-1:], seats[1:-1]))


def orthogonalised(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated among each other until all are orthogonal (one-sided Jacobi).

    Rotations from the right leave ``factor @ factor.T`` as it is, so the
    squared column norms are its eigenvalues and the columns its eigenvectors.
    """
    columns = np.array(factor, np.float64)
    for _ in range(MOST_SWEEPS):
        furthest = 0.0
        for a, b in _pairings(columns.shape[1]):
            p, q = columns[:, a], columns[:, b]
            pp, qq, pq = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            cosine = np.abs(pq) / np.sqrt(pp * qq)
            furthest = max(furthest, cosine.max(initial=0))
            turn = cosine > 0
            zeta = (qq - pp) / np.where(turn, 2 * pq, 1)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cos * (p - tangent * q), cos * (tangent * p + q)
        if furthest <= ORTHOGONAL:
            break
    return columns


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of (vector, ...) with their vectors as one matrix of integers; all have one length."""
    for batch in batches:
        if len(batch):
            vectors = batch.column("vector")
            yield batch, vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``vectors - sums / n``, where whole parts cancel before anything is rounded."""
    return (vectors - sums // n) - (sums % n) / n


def _length_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and exact sums of the vectors with the most common length (the longest of such lengths)."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                some = batch.filter(pa.array(lengths == length)).column("vector")
                matrix = some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), length)
                total = totals.setdefault(int(length), [0, np.zeros(length, np.int64)])
                total[0] += len(some)
                total[1] += matrix.sum(axis=0)
        for length, (n, sums) in totals.items():
            yield pa.record_batch({"length": np.full(length, length), "dimension": np.arange(length),
                                   "n": np.full(length, n), "total": sums})

    sums = (vectors.select("vector").mapInArrow(add_up, "length long, dimension long, n long, total long")
            .groupBy("length", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    common = sums.where("dimension = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return 0, np.zeros(0, np.int64)
    rows = sums.where(F.col("length") == common.length).orderBy("dimension").collect()
    return common.n, np.array([row.total for row in rows], np.int64)


def _scatter(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Sum of the outer products of the centred vectors with themselves."""
    size = len(sums)
    upper = np.triu_indices(size)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((size, size)), False
        for _, matrix in _matrices(batches):
            centred = _centred(matrix, n, sums)
            total += centred.T @ centred
            seen = True
        if seen:
            yield pa.record_batch({"a": upper[0], "b": upper[1], "product": total[upper]})

    cells = (vectors.select("vector").mapInArrow(multiply, "a long, b long, product double")
             .groupBy("a", "b").agg(F.sum("product").alias("product")).toPandas())
    scatter = np.zeros((size, size))
    scatter[cells.a, cells.b] = scatter[cells.b, cells.a] = cells["product"]
    return scatter


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """The principal components of ``vectors`` (vector: integers), largest variance first.

    Two passes: exact sums first, then products of the centred vectors, so that
    a mean far from zero costs no precision.  Every task sends its totals, one
    number for each pair of dimensions, and only their sums reach the driver.
    There the scatter is factored by pivoted Cholesky and the triangular factor
    is orthogonalised, which gives small eigenvalues as precisely as large ones.

    Vectors of another length than the most common one are left out.  There are
    as many components as the vectors span dimensions; none for equal vectors.
    ``None`` without vectors.
    """
    n, sums = _length_and_sums(vectors)
    if not n or not len(sums):
        return None
    scatter = _scatter(vectors.where(F.size("vector") == len(sums)), n, sums)
    columns = orthogonalised(pivoted_cholesky(scatter))
    norms = np.sqrt((columns ** 2).sum(axis=0))
    order = np.argsort(-norms, kind="stable")
    return Whitening(n, sums, (columns[:, order] / norms[order]).T, norms[order] ** 2 / n, float(scatter.trace() / n))


def whitened(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """Vectors (vec_id, vector) as ``whitened``, their place on each of the first ``components``.

    ``deviation`` is the exact squared distance of n times the vector from the
    sums of all n vectors, null where it doesn't fit a 64-bit integer.
    """
    n, sums = model.n, model.sums
    some = model.components[:components]
    scaled = some.T / np.sqrt(model.eigenvalues[:components])

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches):
            places = _centred(matrix, n, sums) @ scaled
            apart = n * matrix - sums
            # Integers wrap around, so a total that fits is exact whatever its parts did.
            near = ((n * _centred(matrix, n, sums)) ** 2).sum(axis=1)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(some)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"),
                "deviation": pa.array((apart * apart).sum(axis=1), mask=near >= 2.0 ** 63 * (1 - 1e-9)),
                "whitened": pa.ListArray.from_arrays(ends, places.ravel())})

    return (vectors.where(F.size("vector") == len(sums)).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
            .mapInArrow(project, "vec_id long, deviation long, whitened array<double>"))


def identity_error(places: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    row = places.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs))


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector's place on the first ``components`` components, one row for each.

    ``vectors`` holds vec_id and ``vector``, integers without nulls (see
    ``vector_search.quantised``).  Returns vec_id, ``component`` from 1, the
    number ``n`` of vectors fitted, ``deviation``, ``whitened``, the component's
    share ``explained`` of all variance, and ``identity_error``, measured on the
    rows returned.  Repeated rows and ids, and rows without an id, count as they
    are.  Vectors that span fewer dimensions have fewer components; equal ones,
    and an empty table, give no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    model = fit_whitening(vectors)
    kept = min(components, len(model.eigenvalues)) if model else 0
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    places = saved(whitened(vectors, model, kept), "whitened")
    shares = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues[:kept]))
    return (places.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"),
                    F.lit(identity_error(places, kept)).alias("identity_error")))
