"""Regression models: elastic-net linear regression, regression forests, scoring and metrics.

Fits use ``pyspark.ml`` pipelines: string features are indexed on the training rows
(``handleInvalid='keep'`` puts null and unseen values in one extra index), features are assembled
into a vector, and the model is fitted on the training rows of a repeatable hash split. Metrics are
one aggregate over the scored rows.

:func:`grouped_elastic_net` fits one linear model per group without a driver loop: a grouped
aggregate builds each group's sufficient statistics (means, standard deviations and the
correlation matrix of features and label), and a tiny per-group solve finds the same optimum as
MLlib's ``LinearRegression`` (standardized features, penalty scaled by the label's deviation).
"""

from __future__ import annotations

from collections.abc import Iterator

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.stats import col
from tablelens.operators.features import split_side, usable

LINEAR_PARAMS = {"maxIter": 50, "regParam": 0.01, "elasticNetParam": 0.8}
FOREST_PARAMS = {"numTrees": 10, "maxDepth": 4, "seed": 42}


@dataclass
class Prepared:
    """Usable rows split into training and test sides, with the count of rows dropped."""

    train: DataFrame
    test: DataFrame
    rows_dropped: DataFrame


def prepare(
    df: DataFrame,
    label: str,
    numeric: list[str],
    key: str = "obs_id",
    seed: int = 42,
    test_share: float = 0.2,
) -> Prepared:
    """Keep rows whose label and numeric features are usable and split them by a hash of ``key``."""
    if not numeric:
        raise ValueError("the feature list is empty")
    ok = usable(df, [label, *numeric])
    sided = df.withColumn("_usable", ok).withColumn("split", split_side(col(key), seed, test_share))
    rows = sided.where("_usable").drop("_usable")
    dropped = sided.agg(F.count_if(~F.col("_usable")).alias("rows_dropped"))
    return Prepared(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), dropped)


def _indexers(text: list[str]) -> list[StringIndexer]:
    if not text:
        return []
    return [
        StringIndexer(
            inputCols=text, outputCols=[f"{c}_indexed" for c in text], handleInvalid="keep",
            stringOrderType="frequencyDesc",
        )
    ]


def feature_names(numeric: list[str], text: list[str]) -> list[str]:
    return [*numeric, *[f"{c}_indexed" for c in text]]


def linear_pipeline(numeric: list[str], text: list[str], label: str, **params) -> Pipeline:
    """String indexing, assembly and an elastic-net ``LinearRegression``."""
    settings = {**LINEAR_PARAMS, **params}
    assembler = VectorAssembler(inputCols=feature_names(numeric, text), outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction", **settings)
    return Pipeline(stages=[*_indexers(text), assembler, model])


def category_counts(train: DataFrame, text: list[str]) -> int:
    """Largest number of distinct non-null values among the text features."""
    if not text:
        return 0
    row = train.agg(*[F.count_distinct(col(c)).alias(c) for c in text]).first()
    return max(int(row[c] or 0) for c in text)


def forest_pipeline(numeric: list[str], text: list[str], label: str, max_bins: int, **params) -> Pipeline:
    """String indexing, assembly and a ``RandomForestRegressor`` with enough bins for every category."""
    settings = {**FOREST_PARAMS, **params, "maxBins": max_bins}
    assembler = VectorAssembler(inputCols=feature_names(numeric, text), outputCol="features")
    model = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", **settings)
    return Pipeline(stages=[*_indexers(text), assembler, model])


def forest_bins(train: DataFrame, text: list[str], minimum: int = 32) -> int:
    """Bins for a forest: at least ``minimum`` and above the largest category count (plus the null bucket)."""
    return max(minimum, category_counts(train, text) + 1)


def linear_terms(model: PipelineModel, numeric: list[str], text: list[str]) -> list[tuple[str, float]]:
    """``('intercept', b)`` followed by each feature name and its coefficient."""
    lr = model.stages[-1]
    names = feature_names(numeric, text)
    return [("intercept", float(lr.intercept)), *zip(names, [float(c) for c in lr.coefficients])]


def forest_importances(model: PipelineModel, numeric: list[str], text: list[str]) -> list[tuple[str, float]]:
    rf = model.stages[-1]
    names = feature_names(numeric, text)
    return list(zip(names, [float(v) for v in rf.featureImportances.toArray()]))


def predict(model: PipelineModel, rows: DataFrame, keep: list[str], label: str) -> DataFrame:
    """Score rows: ``keep`` columns, the label and ``prediction``."""
    return model.transform(rows).select(*[col(k) for k in keep], col(label).alias(label), "prediction")


def regression_metrics(scored: DataFrame, label: str = "y", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """One row, or one per ``by``: ``rows``, ``rmse``, ``r2`` (null when the label has no variance) and ``mae``."""
    e = F.col(prediction) - F.col(label)
    return scored.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.when(F.var_pop(label) > 0, F.var_pop(label)))).alias("r2"),
        F.avg(F.abs(e)).alias("mae"),
    )


def backtest(rows: DataFrame, period: str, pipeline: Pipeline, label: str) -> DataFrame:
    """Fit on all rows of earlier periods and test on each next one: a row per ``period`` but the first.

    Returns ``period``, ``train_rows``, ``test_rows``, ``rmse``, ``mae`` and ``r2``. There is one fit per
    period, so periods should be few, such as calendar years. ``rows`` are read for each fit.
    """
    sizes = dict(sorted(tuple(r) for r in rows.groupBy(period).agg(F.count(F.lit(1))).collect()))
    kind = rows.schema[period].dataType.simpleString()
    tested, seen = [], 0
    for at, size in sizes.items():
        if seen:
            model = pipeline.fit(rows.where(F.col(period) < at))
            scored = predict(model, rows.where(F.col(period) == at), [], label)
            m = regression_metrics(scored, label).first()
            tested.append((at, seen, size, m["rmse"], m["mae"], m["r2"]))
        seen += size
    return rows.sparkSession.createDataFrame(
        tested, f"{period} {kind}, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double"
    )


def grouped_elastic_net(
    rows: DataFrame, key: str, features: list[str], label: str, split: str | None = None, min_rows: int = 0,
    reg: float = LINEAR_PARAMS["regParam"], alpha: float = LINEAR_PARAMS["elasticNetParam"],
) -> DataFrame:
    """One elastic-net linear model per ``key`` with at least ``min_rows`` rows.

    Returns ``key``, ``train_rows``, ``test_rows``, ``coef_<feature>``, ``intercept`` and ``r2``. Rows whose
    ``split`` column is ``test`` measure the model's ``r2`` (null without any, or when their label has no
    variance); without ``split`` all rows train it. Fit and test need only each group's means and
    covariances, so the rows are read and aggregated once.
    """
    d = len(features)
    names = [*features, label]
    is_test = F.col(split) == "test" if split else F.lit(False)
    aggs = []
    for side, chosen in (("train", ~is_test), ("test", is_test)):
        cols = [F.when(chosen, col(c).cast("double")) for c in names]
        means = F.array(*[F.avg(c) for c in cols])
        covariances = F.array(*[F.covar_pop(a, b) for a in cols for b in cols])
        aggs += [F.count_if(chosen).alias(f"{side}_rows"), means.alias(f"_{side}_mean"), covariances.alias(f"_{side}_cov")]
    stats = rows.groupBy(col(key).alias(key)).agg(*aggs).where(F.col("train_rows") + F.col("test_rows") >= min_rows)
    coef_cols = [f"coef_{c}" for c in features]
    schema = f"{key} bigint, train_rows bigint, test_rows bigint, " + ", ".join(f"{c} double" for c in coef_cols)

    # Defined here so that it is shipped to executors with the function that calls it.
    def _solve_elastic_net(mean: np.ndarray, cov: np.ndarray, max_iter: int = 1000, tol: float = 1e-12):
        """Coefficients and intercept from the means and population covariances of a group.

        Minimizes ``1/2n ||y - Xw - b||^2 + reg (alpha |w|_1 + (1-alpha)/2 |w|^2)`` with features and
        label standardized by population deviations and the penalty divided by the label's deviation,
        as MLlib does with ``standardization=True``.
        """
        std = np.sqrt(np.clip(np.diag(cov), 0.0, None))
        x_std, y_std = std[:d], std[d]
        if y_std == 0:
            return np.zeros(d), float(mean[d])
        active = x_std > 0
        safe = np.where(active, x_std, 1.0)
        corr_xx = cov[:d, :d] / np.outer(safe, safe)
        corr_xy = cov[:d, d] / (safe * y_std)
        e = reg / y_std
        beta = np.zeros(d)
        for _ in range(max_iter):
            largest = 0.0
            for j in np.flatnonzero(active):
                rho = corr_xy[j] - corr_xx[j] @ beta + corr_xx[j, j] * beta[j]
                new = np.sign(rho) * max(abs(rho) - e * alpha, 0.0) / (corr_xx[j, j] + e * (1 - alpha))
                largest = max(largest, abs(new - beta[j]))
                beta[j] = new
            if largest < tol:
                break
        coef = np.where(active, beta * y_std / safe, 0.0)
        return coef, float(mean[d] - coef @ mean[:d])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for group in batch.to_dict("records"):
                side = lambda name: (np.array(group[f"_{name}_mean"], float), np.array(group[f"_{name}_cov"], float).reshape(d + 1, d + 1))
                if group["train_rows"]:
                    coef, intercept = _solve_elastic_net(*side("train"))
                else:
                    coef, intercept = np.full(d, np.nan), np.nan
                mean, cov = side("test") if group["test_rows"] else (np.zeros(d + 1), np.zeros((d + 1, d + 1)))
                weights = np.append(-coef, 1.0)  # of the features and the label in the error
                error = weights @ cov @ weights + (weights @ mean - intercept) ** 2
                r2 = 1 - error / cov[d, d] if cov[d, d] > 0 else None
                out.append([group[key], group["train_rows"], group["test_rows"], *coef.tolist(), intercept, r2])
            yield pd.DataFrame(out, columns=[key, "train_rows", "test_rows", *coef_cols, "intercept", "r2"])

    return stats.mapInPandas(solve, schema + ", intercept double, r2 double")
