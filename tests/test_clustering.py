"""K-means on planted blobs and the linear-time silhouette against MLlib's evaluator."""

import random

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from tablelens.operators import clustering
from tablelens.plans import models
from tablelens.sources.tables import read_table


def _blobs(spark):
    random.seed(5)
    centers = [(0.0, 0.0), (10.0, 10000.0), (20.0, 0.0)]
    rows = [(i, cx + random.gauss(0, 0.5), cy + random.gauss(0, 500.0), 1.0, t)
            for t, (cx, cy) in enumerate(centers) for i in range(t * 1000, t * 1000 + 300)]
    rows.append((9999, 100.0, 50000.0, 1.0, 3))
    return spark.createDataFrame(rows, "id bigint, x double, y double, constant double, truth int")


def test_recovers_planted_groups_and_silhouette_matches_evaluator(spark):
    df = _blobs(spark)
    c = clustering.fit_kmeans(df, ["x", "y"], 4, keep=["id", "truth"])
    labelled = clustering.assign(c, keep=["id", "truth"])
    pairs = {(r.truth, r.cluster) for r in labelled.select("truth", "cluster").distinct().collect()}
    assert len(pairs) == 4 and len({p[1] for p in pairs}) == 4
    ours = clustering.silhouette(labelled, 4, 2).first()["silhouette"]
    evaluator = ClusteringEvaluator(featuresCol="v", predictionCol="cluster", distanceMeasure="squaredEuclidean")
    expected = evaluator.evaluate(labelled.withColumn("v", array_to_vector("scaled")))
    assert ours == pytest.approx(expected, abs=1e-9)
    sizes = {r.cluster: r.size for r in clustering.cluster_sizes(labelled).collect()}
    assert sorted(sizes.values()) == [1, 300, 300, 300]


def test_constant_feature_scales_to_zero(spark):
    rows, stddevs = clustering.scaled_rows(_blobs(spark), ["x", "constant"])
    assert stddevs[1] == 0.0
    assert {r.scaled[1] for r in rows.collect()} == {0.0}


def test_empty_feature_list_is_rejected(spark):
    with pytest.raises(ValueError):
        clustering.fit_kmeans(_blobs(spark), [], 3)


def test_observations_get_their_nearest_center(spark, sf001):
    centers = {}
    for r in models.kmeans(spark, sf001).collect():
        centers.setdefault(r.cluster, {})[r.feature] = (r.center, r.center_original / r.center)
    labels = {r.obs_id: (r.cluster, r.distance) for r in models.assign_clusters(spark, sf001).collect()}
    rows = read_table(spark, sf001, "observations").where("x1 IS NOT NULL AND x2 IS NOT NULL AND NOT isnan(x1) AND NOT isnan(x2)").collect()
    assert len(labels) == len({r.obs_id for r in rows})
    # The two reports fit apart and may number the same clusters differently.
    pairs = set()
    for r in rows:
        away = {k: sum((r[f] / scale - at) ** 2 for f, (at, scale) in c.items()) ** 0.5 for k, c in centers.items()}
        cluster, distance = labels[r.obs_id]
        nearest = min(away, key=away.get)
        assert abs(distance - away[nearest]) < 1e-6
        pairs.add((cluster, nearest))
    assert len(pairs) == len(centers)
