"""K-means clustering in scaled units, cluster sizes, silhouette, labelled rows and a sweep over k.

Features are divided by their sample standard deviations without centering, then clustered with
MLlib's Euclidean k-means. Centers and per-cluster sums are model parameters (``k`` rows of
``d`` numbers), so they are the only things brought to the driver; every per-row computation runs
as column expressions on the executors.

The silhouette uses squared Euclidean distance and runs in linear time: with each cluster's size
``N``, vector sum ``Y`` and sum of squared norms ``P``, the mean squared distance from ``x`` to the
cluster is ``|x|^2 + P/N - 2 x.Y/N``. ``a`` rescales that for the point's own cluster by
``N / (N - 1)``, ``b`` is the smallest mean to another cluster, ``s = (b - a) / max(a, b)``, and a
point alone in its cluster scores 0.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.stats import col
from tablelens.operators.features import feature_stddevs, scale_by, usable

KMEANS_PARAMS = {"seed": 42, "maxIter": 20, "tol": 1e-4}
RESTARTS = 4


@dataclass
class Clustering:
    """A fitted clustering: the scaled rows, the model, feature names and their deviations."""

    rows: DataFrame
    model: KMeansModel
    features: list[str]
    stddevs: list[float | None]
    k: int

    @property
    def centers(self) -> list[list[float]]:
        return [list(map(float, c)) for c in self.model.clusterCenters()]

    def release(self) -> None:
        """Drop the persisted scaled rows once every result has been computed."""
        self.rows.unpersist()


def scaled_rows(df: DataFrame, features: list[str], keep: list[str] | None = None) -> tuple[DataFrame, list[float | None]]:
    """Usable rows with ``scaled``, each feature divided by its sample deviation over those rows."""
    if not features:
        raise ValueError("the feature list is empty")
    keep = keep or []
    rows = df.where(usable(df, features)).select(
        *[col(k) for k in keep], F.array(*[col(c).cast("double") for c in features]).alias("_raw")
    )
    stddevs = feature_stddevs(rows, "_raw", len(features))
    return rows.select(*[col(k) for k in keep], scale_by(F.col("_raw"), stddevs).alias("scaled")), stddevs


def best_of_restarts(vectors: DataFrame, k: int, restarts: int = RESTARTS, **params) -> KMeansModel:
    """Fit k-means from ``restarts`` seeds (the seed, then the following integers); keep the lowest cost.

    A single k-means|| start can merge two well-separated groups; restarts make that unlikely and
    stay repeatable because every seed follows from the first. The caller persists ``vectors``.
    """
    settings = {**KMEANS_PARAMS, **params}
    first = int(settings.pop("seed"))
    seeds = list(range(first, first + max(restarts, 1)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, featuresCol="_vec", predictionCol="cluster", seed=seed, **settings).fit(vectors)

    # The fits are independent Spark jobs; submitting them together lets their small tasks share the cores.
    with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
        models = list(pool.map(fit, seeds))
    costs = [m.summary.trainingCost for m in models]
    return models[costs.index(min(costs))]


def fit_kmeans(
    df: DataFrame, features: list[str], k: int = 5, keep: list[str] | None = None, restarts: int = RESTARTS, **params
) -> Clustering:
    """Scale the features and fit Euclidean k-means (seed 42, at most 20 iterations, tolerance 1e-4).

    The scaled rows stay persisted on the result; call :meth:`Clustering.release` when done.
    """
    if not 2 <= k:
        raise ValueError("k must be at least 2")
    rows, stddevs = scaled_rows(df, features, keep)
    # The fit reads the rows many times, and results are computed from them afterwards: spread them evenly.
    rows = rows.hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = best_of_restarts(rows.withColumn("_vec", array_to_vector("scaled")), k, restarts, **params)
    except Exception:
        rows.unpersist()
        raise
    return Clustering(rows, model, features, stddevs, k)


def centers(c: Clustering) -> DataFrame:
    """One row per cluster and feature: ``center`` in scaled units and ``center_original``."""
    spark = c.rows.sparkSession
    out = [
        (i, name, center[j], center[j] * (c.stddevs[j] or 0.0))
        for i, center in enumerate(c.centers)
        for j, name in enumerate(c.features)
    ]
    return spark.createDataFrame(out, "cluster int, feature string, center double, center_original double")


def _sq_dist(v: Column, center: list[float]) -> Column:
    return sum(((v[j] - F.lit(x)) * (v[j] - F.lit(x)) for j, x in enumerate(center)), F.lit(0.0))


def assign(c: Clustering, keep: list[str] | None = None) -> DataFrame:
    """Every row with its ``cluster`` (the nearest center) and Euclidean ``distance`` to it, in scaled units."""
    keep = keep or []
    labelled = c.model.transform(c.rows.withColumn("_vec", array_to_vector("scaled")))
    dist = F.lit(None).cast("double")
    for i, center in enumerate(c.centers):
        dist = F.when(F.col("cluster") == i, F.sqrt(_sq_dist(F.col("scaled"), center))).otherwise(dist)
    return labelled.select(*[col(k) for k in keep], "scaled", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Rows per cluster and their share of all rows."""
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return sizes.select("cluster", "size", (F.col("size") / F.sum("size").over(Window.partitionBy())).alias("share"))


def silhouette(labelled: DataFrame, k: int, d: int) -> DataFrame:
    """One row: ``k``, ``rows`` and the mean ``silhouette`` over rows, from per-cluster sums."""
    sums = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(sum((F.col("scaled")[j] * F.col("scaled")[j] for j in range(d)), F.lit(0.0))).alias("psi"),
        *[F.sum(F.col("scaled")[j]).alias(f"y{j}") for j in range(d)],
    ).collect()
    stats = {int(r["cluster"]): (int(r["n"]), float(r["psi"]), [float(r[f"y{j}"]) for j in range(d)]) for r in sums}
    ids = sorted(stats)
    x = F.col("scaled")
    norm = sum((x[j] * x[j] for j in range(d)), F.lit(0.0))
    dists = F.array(*[
        norm + F.lit(stats[c][1] / stats[c][0])
        - F.lit(2.0 / stats[c][0]) * sum((x[j] * F.lit(stats[c][2][j]) for j in range(d)), F.lit(0.0))
        for c in ids
    ])
    slot = F.array_position(F.array(*[F.lit(c) for c in ids]), F.col("cluster")).cast("int") - 1
    sizes = F.array(*[F.lit(stats[c][0]) for c in ids])
    with_d = labelled.select(dists.alias("_d"), slot.alias("_slot"))
    own_n = F.col("_sizes")[F.col("_slot")]
    a = F.col("_d")[F.col("_slot")] * own_n / (own_n - F.lit(1))
    b = F.array_min(F.filter("_d", lambda v, i: i != F.col("_slot")))
    scored = with_d.withColumn("_sizes", sizes).select(
        F.when(own_n <= 1, F.lit(0.0)).otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))).alias("s")
    )
    return scored.agg(F.lit(k).alias("k"), F.count(F.lit(1)).alias("rows"), F.avg("s").alias("silhouette"))
