"""Exact top-k inner-product search by distributed histogram selection.

Every query is scored against every candidate in each pass. Tasks count scores in a histogram per
query; the summed histograms show in which bin a query's k-th best score lies, and the next pass
counts that bin alone in finer steps, until the k-th score itself is known. A last pass returns the
candidates at or above it, with ties broken by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 256
_ROWS = 1024


def quantise(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 1024) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``.

    Vectors that are null or hold null, NaN or infinity are left out, and so are rows without an id.
    """
    whole = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & whole).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("vector"),
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros, longer ones are cut to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(lengths), width), dtype=np.int64)
    for i, (end, n) in enumerate(zip(np.cumsum(lengths), lengths)):
        rows[i, : min(n, width)] = flat[end - n : end][:width]
    return rows


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """Candidate ids, their scores for every query, and a mask that leaves out a query's own row."""
    largest = float(np.abs(queries).max(initial=1))
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            found, vectors = part.column("id").to_numpy(), _matrix(part.column("vector"), queries.shape[1])
            exact = largest * float(np.abs(vectors).max(initial=1)) * queries.shape[1] < 2**53
            kind = np.float64 if exact else np.int64  # products of floats are much faster, where none is rounded
            scores = (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
            yield found, scores, ids[:, None] != found[None, :]


def _histogram(batches, ids, queries, low, step, k):
    """Counts by bin of each query's range, from the bin above it down to the one with the task's own k-th score."""
    counts = np.zeros((ids.size, BINS + 1), dtype=np.int64)
    for _, scores, other in _scored(batches, ids, queries):
        place = np.minimum((scores - low[:, None]) // step[:, None], BINS)
        row, column = np.nonzero((place >= 0) & other)
        counts += np.bincount(row * (BINS + 1) + place[row, column], minlength=counts.size).reshape(counts.shape)
    higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
    row, column = np.nonzero((counts > 0) & (higher < k))
    yield pa.RecordBatch.from_pydict({"query": row, "bin": column.astype(np.int64), "n": counts[row, column]})


def _at_least(batches, ids, queries, kth, k):
    """Pairs above each query's k-th score, and the k smallest ids among those equal to it."""
    tied: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * ids.size
    for found, scores, other in _scored(batches, ids, queries):
        row, column = np.nonzero((scores > kth[:, None]) & other)
        yield pa.RecordBatch.from_pydict({"query_id": ids[row], "vec_id": found[column], "score": scores[row, column]})
        equal = (scores == kth[:, None]) & other
        for i in np.flatnonzero(equal.any(axis=1)):
            tied[i] = np.sort(np.append(tied[i], found[equal[i]]))[:k]
    sizes = [t.size for t in tied]
    yield pa.RecordBatch.from_pydict(
        {"query_id": np.repeat(ids, sizes), "vec_id": np.concatenate(tied), "score": np.repeat(kth, sizes)}
    )


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, reach: int) -> DataFrame:
    """Best pairs of one block of queries; ``reach`` bounds the size of every score."""
    low, step = np.full(ids.size, -reach), np.full(ids.size, -(-(2 * reach + 1) // BINS))
    while True:
        part = vectors.mapInArrow(
            lambda batches, low=low, step=step: _histogram(batches, ids, queries, low, step, k),
            "query long, bin long, n long",
        )
        found = part.groupBy("query", "bin").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros((ids.size, BINS + 1), dtype=np.int64)
        counts[found["query"], found["bin"]] = found["n"]
        total = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        place = np.maximum((total >= k).sum(axis=1) - 1, 0)  # the highest bin with k scores at or above its start
        low = low + place * step
        if (step == 1).all():
            break
        step = -(-step // BINS)
    return vectors.mapInArrow(
        lambda batches: _at_least(batches, ids, queries, low, k), "query_id long, vec_id long, score long"
    )


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, block_size: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products, all when there are fewer.

    Both inputs hold ``(id, vector)`` with whole-number components, as :func:`quantise` makes them. A
    candidate with a query's own id is left out for that query; ties go to the smaller id. Queries are
    taken in blocks of about ``block_size``, each sent to all tasks, so memory does not grow with
    their number.
    """
    size = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    absolute = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.agg(F.max(F.sqrt(absolute))).first()[0] or 0.0
    results = [vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")]
    blocks = -(-size[0] // block_size)
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        column = block.column("vector").chunk(0)
        matrix = _matrix(column, max(1, size[1]))
        norm = float(np.sqrt((matrix.astype(float) ** 2).sum(axis=1).max()))
        reach = min(int(norm * longest * 1.001) + 1, 2**61)
        results.append(_search_block(vectors, block.column("id").to_numpy(), matrix, k, reach))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(best))
    return pairs.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
