"""K-means for several numbers of clusters at once, on tables too large for one fit after another.

Every pass over the rows serves all clusterings: it finds each point's nearest center under every ``k``
that still moves. The number of passes is therefore that of a single fit. Points are packed into blocks of
numbers, which stay persisted between passes; the driver sees only centers and sums per cluster.

The starts follow k-means||: rows far from the points drawn so far are drawn more often, and every row then
counts towards the drawn point nearest to it. The restarts cluster these few weighted means, and the
cheapest clustering for each ``k`` is moved over all rows until it settles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAW_ROUNDS = 2
DRAWN_PER_CLUSTER = 20
RESTARTS = 20
SLICE = 4096  # points looked at together, few enough for the processor's cache


def _sq_dist(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    apart = points - center[:, None]
    return np.einsum("ij,ij->j", apart, apart)


def _nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each point's nearest center and the squared distance to it; ``points`` has a row per feature."""
    nearest = np.zeros(points.shape[1], dtype=np.intp)
    least = np.full(points.shape[1], np.inf)
    for j, center in enumerate(centers):
        away = _sq_dist(points, center)
        np.putmask(nearest, away < least, j)
        np.minimum(least, away, out=least)
    return nearest, least


def _tally(points: np.ndarray, centers: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Per center: the weight of its points, their sum in every feature, and their summed squared distance."""
    nearest, away = _nearest(points, centers)
    values = [weights, *(v if weights is None else v * weights for v in (*points, away))]
    return np.column_stack([np.bincount(nearest, v, len(centers)) for v in values])


def _means(tally: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Mean of each center's points; a center without points stays."""
    size = tally[:, :1]
    return np.where(size > 0, tally[:, 1:-1] / np.maximum(size, 1), centers)


def _blocks(rows: DataFrame, d: int) -> DataFrame:
    """The ``scaled`` points, packed: ``id`` and ``points``, the numbers of one feature after the other."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for i, batch in enumerate(batches):
            if batch.num_rows:
                packed = np.stack([c.to_numpy() for c in batch.columns]).tobytes()
                yield pa.RecordBatch.from_pydict({"id": pa.array([first + i], pa.int64()), "points": pa.array([packed], pa.binary())})

    features = rows.select(*[F.col("scaled")[j].alias(f"x{j}") for j in range(d)])
    # One even task per core: there are many short passes, and a table may come in a single piece.
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    return features.mapInArrow(pack, "id bigint, points binary").repartition(tasks)


def _unpacked(batches: Iterator[pa.RecordBatch], d: int) -> Iterator[tuple[list[int], np.ndarray]]:
    """Points of all blocks, a slice at a time, each with numbers that name the slice."""
    for batch in batches:
        for block, packed in zip(batch.column("id"), batch.column("points")):
            points = np.frombuffer(packed.as_buffer()).reshape(d, -1)
            for at in range(0, points.shape[1], SLICE):
                yield [block.as_py(), at], points[:, at : at + SLICE]


def _tallies(blocks: DataFrame, models: dict, d: int) -> dict:
    """:func:`_tally` of all rows for every clustering, from one pass."""
    names = list(models)
    centers = [models[m] for m in names]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), d + 2)) for c in centers]
        for _, points in _unpacked(batches, d):
            for total, c in zip(sums, centers):
                total += _tally(points, c)
        at = [(m, j) for m, c in enumerate(centers) for j in range(len(c))]
        columns = [pa.array([m for m, _ in at], pa.int32()), pa.array([j for _, j in at], pa.int32()), *map(pa.array, np.vstack(sums).T)]
        yield pa.RecordBatch.from_arrays(columns, ["model", "center", *[f"s{i}" for i in range(d + 2)]])

    sums = [f"s{i}" for i in range(d + 2)]
    parts = blocks.mapInArrow(partial, "model int, center int, " + ", ".join(f"{s} double" for s in sums))
    out = {m: np.zeros((len(c), d + 2)) for m, c in models.items()}
    for r in parts.collect():
        out[names[r["model"]]][r["center"]] += [r[s] for s in sums]
    return out


def _draw(blocks: DataFrame, drawn: np.ndarray, expected: int, seed: list[int], d: int) -> np.ndarray:
    """About ``expected`` more points, the likelier the farther they are from those drawn so far."""
    cost = _tallies(blocks, {0: drawn}, d)[0][:, -1].sum()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, points in _unpacked(batches, d):
            chance = np.random.default_rng([*seed, *name]).random(points.shape[1])
            picked = points[:, chance * cost < expected * _nearest(points, drawn)[1]].T.tolist()
            if picked:
                yield pa.RecordBatch.from_pydict({"point": pa.array(picked, pa.list_(pa.float64()))})

    more = [r["point"] for r in blocks.mapInArrow(pick, "point array<double>").collect()]
    return np.unique(np.vstack([drawn, *more]), axis=0)


def _start(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The cheapest of some k-means++ clusterings of a few weighted points; fewer than ``k`` centers if there are fewer points."""
    rng = np.random.default_rng([seed, k])
    best, least = points[:1], np.inf
    for _ in range(RESTARTS):
        centers = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centers) < k and (far := _nearest(points.T, centers)[1] * weights).sum() > 0:
            centers = np.vstack([centers, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(30):
            centers = _means(_tally(points.T, centers, weights), centers)
        cost = _tally(points.T, centers, weights)[:, -1].sum()
        if cost < least:
            best, least = centers, cost
    return best


def _silhouettes(blocks: DataFrame, models: dict[int, np.ndarray], tallies: dict[int, np.ndarray], d: int) -> dict[int, float]:
    """Mean silhouette of every clustering, from one pass.

    The mean squared distance from a point to a cluster is that to the cluster's mean plus the cluster's variance.
    """
    known = {}
    for k, centers in models.items():
        size, means = tallies[k][:, 0], _means(tallies[k], centers)
        variance = tallies[k][:, -1] / np.maximum(size, 1) - ((means - centers) ** 2).sum(axis=1)
        known[k] = (centers, size, means, np.maximum(variance, 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(known, 0.0)
        for _, points in _unpacked(batches, d):
            for k, (centers, size, means, variance) in known.items():
                own = _nearest(points, centers)[0]
                a, b = np.zeros(len(own)), np.full(len(own), np.inf)
                for j in np.flatnonzero(size):
                    mean = _sq_dist(points, means[j]) + variance[j]
                    np.putmask(a, own == j, mean * size[j] / max(size[j] - 1, 1))
                    np.minimum(b, np.where(own == j, np.inf, mean), out=b)
                scored = (size[own] > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
                total[k] += ((b[scored] - a[scored]) / np.maximum(a[scored], b[scored])).sum()
        yield pa.RecordBatch.from_pydict({"k": pa.array(list(total), pa.int32()), "s": pa.array(list(total.values()), pa.float64())})

    sums = blocks.mapInArrow(score, "k int, s double").groupBy("k").agg(F.sum("s").alias("s")).collect()
    return {r["k"]: r["s"] / tallies[r["k"]][:, 0].sum() for r in sums}


def sweep(rows: DataFrame, d: int, ks: list[int], seed: int, maxIter: int, tol: float) -> list[tuple[int, float, float]]:
    """``(k, silhouette, cost)`` for each ``k``; ``rows`` has ``scaled``, an array of ``d`` features."""
    blocks = _blocks(rows, d).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        origin = np.zeros((1, d))
        drawn = _means(_tallies(blocks, {0: origin}, d)[0], origin)
        for turn in range(DRAW_ROUNDS):
            drawn = _draw(blocks, drawn, DRAWN_PER_CLUSTER * max(ks), [seed, turn], d)
        tally = _tallies(blocks, {0: drawn}, d)[0]
        models = {k: _start(_means(tally, drawn), tally[:, 0], k, seed) for k in ks}

        moving = set(ks)
        for _ in range(maxIter):
            for k, tally in _tallies(blocks, {k: models[k] for k in sorted(moving)}, d).items():
                before, models[k] = models[k], _means(tally, models[k])
                if ((models[k] - before) ** 2).sum(axis=1).max() <= tol**2:
                    moving.remove(k)
            if not moving:
                break
        tallies = _tallies(blocks, models, d)
        silhouettes = _silhouettes(blocks, models, tallies, d)
        return [(k, float(silhouettes[k]), float(tallies[k][:, -1].sum())) for k in ks]
    finally:
        blocks.unpersist()
