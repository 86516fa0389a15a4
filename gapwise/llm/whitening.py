"""Whitening of embeddings: project them on their principal directions, each with variance one.

The covariance matrix is never formed, since squaring costs half the digits. Blocks of centred rows are reduced to small
triangles by QR, triangles are stacked and reduced again, and the last one is made bidiagonal by Householder reflections. Its
singular values come from the differential qd algorithm with shifts, which finds small ones as accurately as large ones, and
its singular vectors from twisted factorisations. Only matrices with a side of the vectors' length reach the driver.

Vectors are put on a grid first. Sums are then exact in whatever order they are added up, and copies stay equal, so that each
distinct vector can count once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gapwise.session import checkpoint_root

EPSILON = np.finfo(float).eps
#: How many triangles one task stacks and reduces.
STACKED = 64


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``rows`` vectors: their sums, and unit directions (columns) with their variances, greatest first."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Grid vectors less their mean; the mean's whole part goes first, which loses nothing."""
        return _centred(vectors, self.sums, self.rows)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variances))


def _centred(vectors: np.ndarray, sums: list[int], rows: int) -> np.ndarray:
    whole, rest = zip(*(divmod(total, rows) for total in sums))
    return (vectors - np.array(whole)).astype(float) - np.array(rest) / rows


def on_grid(vector: Column, steps: int, offset: int = 0) -> Column:
    """A vector as whole numbers: ``floor(steps * entry) + offset``; NULL if it or an entry is null, NaN or infinite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda v: F.floor(v.cast("double") * F.lit(float(steps))) + F.lit(offset)))


# --- Singular values and vectors of a small triangle -----------------------------------------------


def bidiagonalise(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of the bidiagonal matrix B, where ``square`` is U B V' with orthogonal U, V."""
    a, size = square.astype(float).copy(), len(square)
    right = np.eye(size)
    for k in range(size):
        mirror = _reflection(a[k:, k])
        a[k:, k:] -= np.outer(mirror, mirror @ a[k:, k:])
        if k + 2 < size:
            mirror = _reflection(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ mirror, mirror)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflection(column: np.ndarray) -> np.ndarray:
    """w, of length root two or zero, so that I - w w' turns the column towards the first axis."""
    w = column.copy()
    w[0] += np.copysign(np.linalg.norm(column), column[0])
    length = np.linalg.norm(w)
    return w * (np.sqrt(2) / length) if length else w


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """Squared singular values of a bidiagonal matrix from its squared diagonal ``q`` and superdiagonal ``e``, by dqds."""
    q, e, found, shifted = q.copy(), e.copy(), [], 0.0
    while len(q) > 1:
        small = np.flatnonzero(e <= EPSILON**2 * (shifted + np.minimum(q[:-1], q[1:])))
        if len(small):
            cut = small[-1] + 1
            found += [shifted + value for value in squared_singular_values(q[cut:], e[cut:])]
            q, e = q[:cut], e[: cut - 1]
            continue
        if q[0] < q[-1]:
            q, e = q[::-1].copy(), e[::-1].copy()
        # The last two rows suggest a shift. One above the least value makes a pivot negative, and a smaller one is tried.
        half, product = (q[-2] + q[-1] + e[-1]) / 2, q[-2] * q[-1]
        shift = product / (half + np.sqrt(max(half * half - product, 0.0)))
        for shift in (shift * 0.999, shift * 0.5, shift * 0.1, 0.0):
            step = _qd_step(q, e, shift)
            if step is not None:
                q, e = step
                shifted += shift
                break
    return found + [shifted + q[0]]


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit vectors z with B'B z near ``value`` z, for a bidiagonal B, the best one first.

    B'B less the value is factorised from the top and from the bottom. Where the two meet, the twist, the vector's entry is one
    and the others follow by one product each; the smaller the pivot at the twist, the better the vector.
    """
    size, tiny = len(diagonal), EPSILON**2 * (value or 1.0)
    q, e, off = diagonal**2, above**2, diagonal[:-1] * above
    down, up, s, p = np.empty(size - 1), np.empty(size - 1), np.empty(size), np.empty(size)
    s[0], p[-1] = -value, q[-1] - value or tiny
    for i in range(size - 1):
        pivot = (s[i] + q[i]) or tiny
        down[i] = off[i] / pivot
        s[i + 1] = e[i] * s[i] / pivot - value
    for i in range(size - 2, -1, -1):
        pivot = (e[i] + p[i + 1]) or tiny
        up[i] = off[i] / pivot
        p[i] = q[i] * (p[i + 1] / pivot) - value or tiny
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and squared singular values, greatest first and without those that are zero."""
    diagonal, above, right = bidiagonalise(triangle)
    norm = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    diagonal = np.where(np.abs(diagonal) < EPSILON * norm, EPSILON * norm, diagonal)
    values = sorted(squared_singular_values(diagonal**2, above**2), reverse=True) if norm else []
    values = [v for v in values[:most] if v > (EPSILON * len(triangle)) ** 2 * values[0] * 100]
    vectors: list[np.ndarray] = []
    for n, value in enumerate(values):
        # Equal values share a plane, in which each vector has to differ from those before it.
        close = [vectors[m] for m in range(n) if values[m] - value <= 1e-3 * value]
        for z in twisted_vectors(diagonal, above, value):
            for _ in range(2):
                for other in close:
                    z = z - (other @ z) * other
            length = np.linalg.norm(z)
            if length > 0.1:
                break
        vectors.append(z / length)
    return right @ np.array(vectors).reshape(-1, len(triangle)).T, np.array(values)


# --- Fitting and applying ----------------------------------------------------------------------------


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _triangles(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The triangle that all rows of a task reduce to."""
    triangle = None
    for rows in batches:
        triangle = np.linalg.qr(rows if triangle is None else np.vstack([triangle, rows]), mode="r")
    if triangle is not None:
        yield pa.RecordBatch.from_arrays([_lists(triangle.reshape(1, -1))], ["entries"])


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each different vector of the column ``vector`` once, written to the session's checkpoint folder; null ones are left out."""
    path = f"{checkpoint_root(vectors.sparkSession)}/distinct-vectors/{uuid.uuid4().hex}"
    vectors.select("vector").where("vector is not null").distinct().write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn up to ``components`` directions from the column ``vector``: whole numbers, see ``on_grid``, all of one length.

    Directions without variance are left out, so there are fewer of them than asked for where the vectors fill fewer
    dimensions. None if there are no vectors. The column is read twice, so it should be a stored table.
    """
    entries = vectors.select(F.posexplode("vector").alias("place", "entry")).groupBy("place")
    totals = entries.agg(F.sum("entry").alias("total"), F.count("*").alias("rows")).orderBy("place").collect()
    if not totals:
        return None
    rows, sums = totals[0]["rows"], [t["total"] for t in totals]
    size = len(sums)
    centred = lambda batches: _triangles(_centred(_matrix(b.column(0)), sums, rows) for b in filter(len, batches))
    stacked = lambda batches: _triangles(_matrix(b.column(0)).reshape(-1, size) for b in filter(len, batches))
    triangles = vectors.select("vector").mapInArrow(centred, "entries array<double>").checkpoint()
    while (left := triangles.count()) > 1:
        triangles = triangles.repartition(-(-left // STACKED)).mapInArrow(stacked, "entries array<double>").checkpoint()
    triangle = np.zeros((size, size))
    last = np.array(triangles.first()["entries"]).reshape(-1, size)
    triangle[: len(last)] = last
    directions, squares = principal_directions(triangle, components)
    return Whitening(rows, sums, directions, squares / rows, float((triangle**2).sum() / rows))


def whiten(table: DataFrame, model: Whitening) -> DataFrame:
    """The table's (vec_id, vector) rows with ``whitened``, their projections. Repeated ids stay."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(model.whiten(_matrix(batch.column(1))))], ["vec_id", "vector", "whitened"])

    return table.select("vec_id", "vector").mapInArrow(project, "vec_id bigint, vector array<bigint>, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, by its worst entry."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            whitened = model.whiten(_matrix(batch.column(0)))
            yield pa.RecordBatch.from_arrays([_lists((whitened.T @ whitened).reshape(1, -1))], ["entries"])

    summed = vectors.select("vector").mapInArrow(products, "entries array<double>").select(F.posexplode("entries").alias("place", "entry"))
    sums = [r["total"] for r in summed.groupBy("place").agg(F.sum("entry").alias("total")).orderBy("place").collect()]
    covariance = np.array(sums).reshape(2 * [len(model.variances)]) / model.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
