"""The sweep over k on large tables: the same clusterings as MLlib's, in as many passes as one fit."""

import random

import pytest
from pyspark.ml.functions import array_to_vector

from tablelens.operators import clustering, kmeans_sweep
from tablelens.plans import models


@pytest.fixture
def observations(spark, scratch):
    # Made-up points around five places, one of them twice, and rows without a usable point.
    random.seed(3)
    places = [(2.0, 8.0), (9.0, 1.0), (5.0, 5.0), (-3.0, 0.0), (12.0, 11.0)]
    rows = [(i, random.gauss(places[i % 5][0], 0.5), random.gauss(places[i % 5][1], 0.5)) for i in range(3000)]
    rows += [rows[0], (3000, None, 1.0), (3001, 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "obs_id bigint, x1 double, x2 double")
    df.repartition(3).write.parquet(f"{scratch}/observations.parquet")
    return scratch


def test_every_k_shares_the_passes_of_one_fit(spark, observations, monkeypatch):
    passes = []
    tallies = kmeans_sweep._tallies
    monkeypatch.setattr(kmeans_sweep, "_tallies", lambda *args: passes.append(1) or tallies(*args))
    monkeypatch.setattr(models, "SHARED_SWEEP_ROWS", 1)
    sweep = {r.k: r for r in models.kmeans_k_sweep(spark, observations).collect()}
    assert sorted(sweep) == list(range(2, 11))
    assert 0 < len(passes) <= clustering.KMEANS_PARAMS["maxIter"] + 5

    c = clustering.fit_kmeans(spark.read.parquet(f"{observations}/observations.parquet"), ["x1", "x2"], 5)
    expected = clustering.silhouette(clustering.assign(c), 5, 2).first()["silhouette"]
    cost = c.model.summary.trainingCost
    c.release()
    assert sweep[5].silhouette == pytest.approx(expected, abs=1e-9)
    assert sweep[5].cost == pytest.approx(cost, rel=1e-9)
    assert all(sweep[k].cost < sweep[k - 1].cost for k in range(3, 11))


def test_no_k_is_clustered_worse_than_by_single_fits(spark, observations):
    rows, _ = clustering.scaled_rows(spark.read.parquet(f"{observations}/observations.parquet"), ["x1", "x2"])
    vectors = rows.withColumn("_vec", array_to_vector("scaled")).persist()
    shared = kmeans_sweep.sweep(rows, 2, [3, 7], **clustering.KMEANS_PARAMS)
    for k, _, cost in shared:
        assert cost <= clustering.best_of_restarts(vectors, k).summary.trainingCost * 1.02
    vectors.unpersist()
    assert shared == [(k, pytest.approx(s), pytest.approx(c)) for k, s, c in kmeans_sweep.sweep(rows, 2, [3, 7], **clustering.KMEANS_PARAMS)]


def test_fewer_distinct_points_than_clusters(spark):
    rows = spark.createDataFrame([([float(i % 3), 1.0],) for i in range(30)], "scaled array<double>")
    (_, silhouette, cost), = kmeans_sweep.sweep(rows, 2, [5], **clustering.KMEANS_PARAMS)
    assert cost == pytest.approx(0, abs=1e-12) and silhouette == pytest.approx(1)
