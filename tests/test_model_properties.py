"""Fits on the observations table recover the law the rows were generated from (sf0.01)."""

import pytest
from pyspark.sql import functions as F

from tablelens.plans import models


def test_linear_regression_recovers_planted_law(spark, sf001):
    terms = {r.term: r.coefficient for r in models.linear_regression(spark, sf001).collect()}
    assert terms["x1"] == pytest.approx(3, abs=0.05)
    assert terms["x2"] == pytest.approx(-2, abs=0.05)
    assert terms["x3"] == pytest.approx(0.002, abs=0.001)
    metrics = models.regression_metrics(spark, sf001).first()
    assert metrics.r2 >= 0.98 and metrics.rmse <= 1.6
    worst = models.predict(spark, sf001).select(F.max(F.abs(F.col("prediction") - F.col("y")))).first()[0]
    assert worst <= 10


def test_forest_and_comparison(spark, sf001):
    rows = models.random_forest(spark, sf001).collect()
    importance = {r.feature: r.importance for r in rows}
    assert abs(sum(importance.values()) - 1) < 1e-6 and importance["x1"] + importance["x2"] >= 0.6
    assert rows[0].r2 >= 0.7 and rows[0].num_trees == 10
    compared = {r.model: r for r in models.model_comparison(spark, sf001).collect()}
    assert compared["linear_regression"].test_rows == compared["random_forest"].test_rows
    assert compared["linear_regression"].rmse < compared["random_forest"].rmse


def test_per_dataset_regressions(spark, sf001):
    for r in models.regression_by_dataset(spark, sf001).collect():
        assert abs(r.coef_x1 - 3) <= 0.15 and abs(r.coef_x2 + 2) <= 0.15 and r.r2 >= 0.95, r


def test_clustering_finds_the_five_groups(spark, sf001):
    job = models.kmeans_job(spark, sf001).first()
    assert job.silhouette >= 0.75
    assert 0.18 * job.total_samples <= job.smallest_cluster <= job.largest_cluster <= 0.22 * job.total_samples
    sweep = {r.k: r for r in models.kmeans_k_sweep(spark, sf001).collect()}
    assert sweep[5].silhouette >= 0.75
    assert sweep[5].cost < sweep[2].cost / 3 and sweep[5].cost < 0.7 * sweep[4].cost
