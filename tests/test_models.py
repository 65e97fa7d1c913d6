"""Splits, the grouped elastic net against MLlib, metrics against MLlib's evaluator."""

import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tablelens.operators import features, models


def _planted(spark, n=3000, seed=3):
    random.seed(seed)
    rows = []
    for i in range(n):
        x1, x2, x3 = random.gauss(0, 2), random.gauss(5, 1), random.gauss(1000, 200)
        y = 3 * x1 - 2 * x2 + 0.002 * x3 + 5 + random.gauss(0, 0.5)
        rows.append((i, i % 3, x1, x2, x3, y))
    rows.append((n, 0, None, 1.0, 1.0, 1.0))
    rows.append((n + 1, 0, 1.0, float("nan"), 1.0, 1.0))
    return spark.createDataFrame(rows, "obs_id bigint, g bigint, x1 double, x2 double, x3 double, y double")


def test_split_depends_only_on_key(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "obs_id")
    a = {r.obs_id: r.split for r in features.train_test_split(df).collect()}
    b = {r.obs_id: r.split for r in features.train_test_split(df.repartition(7).orderBy(F.rand(1))).collect()}
    c = {r.obs_id: r.split for r in features.train_test_split(df, seed=7).collect()}
    assert a == b and a != c
    assert 0.19 <= sum(v == "test" for v in a.values()) / len(a) <= 0.21


def test_grouped_elastic_net_matches_mllib(spark):
    df = _planted(spark)
    usable = df.where(features.usable(df, ["x1", "x2", "x3", "y"]))
    ours = {r.g: r for r in models.grouped_elastic_net(usable, "g", ["x1", "x2", "x3"], "y").collect()}
    for g in range(3):
        part = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="f").transform(usable.where(F.col("g") == g))
        lr = LinearRegression(featuresCol="f", labelCol="y", maxIter=50, regParam=0.01, elasticNetParam=0.8).fit(part)
        assert ours[g].coef_x1 == pytest.approx(lr.coefficients[0], abs=1e-4)
        assert ours[g].coef_x2 == pytest.approx(lr.coefficients[1], abs=1e-4)
        assert ours[g].coef_x3 == pytest.approx(lr.coefficients[2], abs=1e-6)
        assert ours[g].intercept == pytest.approx(lr.intercept, abs=1e-3)


def test_metrics_match_evaluator(spark):
    df = _planted(spark)
    prepared = models.prepare(df, "y", ["x1", "x2", "x3"])
    model = models.linear_pipeline(["x1", "x2", "x3"], [], "y").fit(prepared.train)
    scored = models.predict(model, prepared.test, ["obs_id"], "y")
    ours = models.regression_metrics(scored, "y").first()
    for name in ("rmse", "r2", "mae"):
        expected = RegressionEvaluator(labelCol="y", predictionCol="prediction", metricName=name).evaluate(scored)
        assert ours[name] == pytest.approx(expected, rel=1e-9)
    assert prepared.rows_dropped.first()["rows_dropped"] == 2
    terms = dict(models.linear_terms(model, ["x1", "x2", "x3"], []))
    assert terms["x1"] == pytest.approx(3, abs=0.05) and terms["x2"] == pytest.approx(-2, abs=0.05)


def test_empty_feature_list_is_rejected(spark):
    with pytest.raises(ValueError):
        models.prepare(_planted(spark, 10), "y", [])


def test_string_index_table(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "s string")
    got = {r.value: (r["index"], r["count"]) for r in features.string_index_table(df, ["s"]).collect()}
    assert got == {"c": (0, 2), "a": (1, 1), "b": (2, 1), None: (3, 1)}


def test_scale_features_without_centering(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "id int, features array<double>")
    got = {r.id: list(r.scaled) for r in features.scale_features(df, keep=["id"]).collect()}
    assert got == {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [3.0, 0.0]}
