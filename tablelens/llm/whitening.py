"""Whiten embeddings: project them on the principal components and scale each to unit variance.

Tasks add up the scatter of the centred vectors, a matrix as wide as a vector is long. Pivoted Cholesky
factors it, largest remaining variance first, and stops at its rank. One-sided Jacobi then rotates the
columns of the triangular factor until they are orthogonal. Their squared norms are the eigenvalues of the
covariance and the normalised columns are the components, without a product that would square small errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import shared_dir

#: Vectors with larger entries take no part, so that sums over a batch of rows stay exact.
LARGEST = 1 << 40
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What is known of the vectors fitted: a few numbers per dimension, however many vectors there were."""

    n: int
    #: Exact sum of every dimension.
    sums: list[int]
    #: Total variance.
    trace: float
    #: Variances along the components, falling.
    values: np.ndarray
    #: Components as columns.
    components: np.ndarray


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semi-definite matrix, one column per rank.

    Its rows are triangular in the order in which they were taken as pivots.
    """
    size = len(matrix)
    factor, left = np.zeros((size, size)), matrix.diagonal().copy()
    least = size * _EPS * left.max(initial=0)
    for k in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        factor[:, k] = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal, longest first.

    A sweep meets all pairs of columns, half as many pairs at a time as there are columns.
    """
    rank = factor.shape[1]
    columns = np.pad(factor, ((0, 0), (0, rank % 2)))
    order = np.arange(columns.shape[1])
    for _ in range(sweeps):
        turned = False
        for _ in range(order.size - 1):
            i, j = order[: order.size // 2], order[order.size // 2 :][::-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            apart = np.abs(ab) > 4 * _EPS * np.sqrt(aa * bb)
            slope = (bb - aa) / np.where(apart, 2 * ab, 1)
            tangent = np.where(apart, np.copysign(1, slope) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            turned |= bool(apart.any())
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    longest = np.argsort(-(columns**2).sum(axis=0), kind="stable")
    return columns[:, longest[:rank]]


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            total = _matrix(batch, "vector").sum(axis=0)
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total})


def _scatter(rows: DataFrame, column: str, centred) -> np.ndarray:
    """Sum of the outer products of ``centred(matrix)`` over all rows; tasks send one number per pair of dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                apart = centred(_matrix(batch, column))
                total = total + apart.T @ apart
        if np.ndim(total):
            i, j = np.tril_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": total[i, j]})

    cells = rows.select(column).mapInArrow(run, "i long, j long, value double")
    found = cells.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    size = int(found["i"].max()) + 1 if len(found) else 0
    matrix = np.zeros((size, size))
    matrix[found["i"], found["j"]] = matrix[found["j"], found["i"]] = found["value"]
    return matrix


def _split(sums: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Means as whole numbers and the remainders of the sums, which keeps centring exact."""
    return np.array([s // n for s in sums], dtype=np.int64), np.array([s % n for s in sums], dtype=np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is as long as most are and has no null or very large entry."""
    whole = F.forall("vector", lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    vectors = vectors.where(F.col("vector").isNotNull() & whole & (F.size("vector") > 0))
    length = F.size("vector").alias("length")
    usual = vectors.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("vector") == (usual["length"] if usual else 0))


def fit(vectors: DataFrame) -> Whitening | None:
    """Components of the rows that :func:`usable` keeps of ``vectors(vector)``, whole numbers; None without rows."""
    shape = vectors.select("vector").mapInArrow(_sums, "place long, total long")
    totals = shape.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place")
    sums = [int(row["total"]) for row in totals.collect()]
    if not sums:
        return None
    n = vectors.count()
    whole, rest = _split(sums, n)
    covariance = _scatter(vectors, "vector", lambda x: (x - whole) - rest / n) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((columns**2).sum(axis=0))
    return Whitening(n, sums, float(covariance.trace()), norms**2, columns / norms)


def _deviations(apart: np.ndarray, rest: np.ndarray, n: int) -> list[Decimal | None]:
    """Exact sums of ``(n * apart - rest) ** 2`` by row; null beyond 38 digits."""
    largest = int(np.abs(apart).max())
    if largest * max(largest, n) * len(rest) >= 2**63:
        apart, rest = apart.astype(object), rest.astype(object)
    squares, products = (apart * apart).sum(axis=1).tolist(), (apart * rest).sum(axis=1).tolist()
    constant = sum(int(r) ** 2 for r in rest)
    found = (n * n * a - 2 * n * b + constant for a, b in zip(squares, products))
    return [Decimal(x) if x < 10**38 else None for x in found]


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per row and component up to ``k``.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; other columns are ignored. All rows
    that :func:`usable` keeps are fitted and returned, repeated ones and those without an id too. There are
    fewer components where the vectors span fewer dimensions, and no rows where all vectors are equal.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum of x) ** 2``, a decimal. ``explained`` is
    the component's share of the variance. ``identity_error`` is measured on the result: the largest entry by
    which the covariance of the whitened values differs from the identity.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vectors = usable(vectors.select("id", "vector"))
    model = fit(vectors)
    k = min(k, len(model.values)) if model else 0
    schema = "id long, deviation decimal(38,0), scores array<double>"
    if not k:
        scored, error, explained = spark.createDataFrame([], schema), 0.0, []
    else:
        n, (whole, rest) = model.n, _split(model.sums, model.n)
        directions = model.components[:, :k] / np.sqrt(model.values[:k])

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    apart = _matrix(batch, "vector") - whole
                    deviations = pa.array(_deviations(apart, rest, n), pa.decimal128(38, 0))
                    scores = pa.FixedSizeListArray.from_arrays(((apart - rest / n) @ directions).ravel(), k)
                    columns = [batch.column("id"), deviations, scores.cast(pa.list_(pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "scores"])

        scored = vectors.select(F.col("id").cast("long"), "vector").mapInArrow(project, schema).checkpoint()
        means = np.array(scored.agg(*(F.avg(F.get("scores", F.lit(i))) for i in range(k))).first(), dtype=float)
        covariance = _scatter(scored, "scores", lambda x: x - means) / n
        error, explained = float(np.abs(covariance - np.eye(k)).max()), (model.values[:k] / model.trace).tolist()
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return scored.select("id", "deviation", F.posexplode("scores").alias("place", "whitened")).select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
