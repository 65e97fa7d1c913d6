"""Model reports and whole model jobs over the ``observations`` table.

Rows used by the regressions have a label ``y`` and numeric features ``x1, x2, x3, units`` that are
present and not NaN; they are split 80/20 by a hash of ``obs_id`` with seed 42. Clustering uses the
rows with ``x1`` and ``x2`` present and not NaN, repeated rows included.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_date_text
from tablelens.operators import clustering, features, kmeans_sweep, models
from tablelens.session import job_dir, results_root
from tablelens.sources.sinks import free_moment, sink_json
from tablelens.sources.tables import read_table

LABEL = "y"
NUMERIC = ["x1", "x2", "x3", "units"]
LINEAR_TEXT = ["grade"]
FOREST_TEXT = ["site", "grade"]
INDEXED_TEXT = ["site", "region", "grade"]
CLUSTER_FEATURES = ["x1", "x2"]
MIN_DATASET_ROWS = 200
# From this many rows on, the clusterings of a sweep share their passes over the rows.
SHARED_SWEEP_ROWS = 200_000


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def index_strings(spark: SparkSession, root: str) -> DataFrame:
    """Index of every distinct value of ``site``, ``region`` and ``grade``, most frequent first."""
    return features.string_index_table(_obs(spark, root), INDEXED_TEXT)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """``[x1, x2, x3, units]`` of each usable observation."""
    return features.assemble(_obs(spark, root), NUMERIC, keep=["obs_id"])


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Assembled features divided by their sample deviations, not centered."""
    return features.scale_features(assemble_features(spark, root), "features", "scaled", keep=["obs_id"])


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """``train`` or ``test`` for every observation, from a hash of ``obs_id`` and seed 42."""
    return features.train_test_split(_obs(spark, root).select("obs_id"), "obs_id", 42, 0.2)


def _prepared(spark: SparkSession, root: str) -> models.Prepared:
    return models.prepare(_obs(spark, root), LABEL, NUMERIC, key="obs_id")


def _fit_linear(spark: SparkSession, root: str) -> tuple[models.Prepared, PipelineModel]:
    prepared = _prepared(spark, root)
    model = models.linear_pipeline(NUMERIC, LINEAR_TEXT, LABEL).fit(prepared.train)
    return prepared, model


def _fit_forest(prepared: models.Prepared) -> tuple[PipelineModel, int]:
    bins = models.forest_bins(prepared.train, FOREST_TEXT)
    return models.forest_pipeline(NUMERIC, FOREST_TEXT, LABEL, bins).fit(prepared.train), bins


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficients of the elastic-net regression of ``y``."""
    _, model = _fit_linear(spark, root)
    terms = models.linear_terms(model, NUMERIC, LINEAR_TEXT)
    return spark.createDataFrame(terms, "term string, coefficient double")


def predict(spark: SparkSession, root: str) -> DataFrame:
    """Held-out observations scored by the linear regression."""
    prepared, model = _fit_linear(spark, root)
    return models.predict(model, prepared.test, ["obs_id"], LABEL)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, R2 and MAE of the linear regression on the test rows."""
    return models.regression_metrics(predict(spark, root), LABEL)


def _counts(prepared: models.Prepared) -> tuple[int, int, int]:
    train = prepared.train.count()
    test = prepared.test.count()
    dropped = prepared.rows_dropped.first()["rows_dropped"]
    return int(dropped), int(train), int(test)


def linear_regression_job(spark: SparkSession, root: str, results: str | None = None, models_dir: str | None = None) -> DataFrame:
    """Fit, evaluate and save the linear regression; one summary row."""
    prepared, model = _fit_linear(spark, root)
    dropped, train, test = _counts(prepared)
    metrics = models.regression_metrics(models.predict(model, prepared.test, ["obs_id"], LABEL), LABEL).first()
    terms = models.linear_terms(model, NUMERIC, LINEAR_TEXT)
    model.write().save(f"{models_dir or job_dir(spark, 'linear_regression')}/model")
    out = results or results_root(spark)
    at = free_moment(spark, out, "linear_regression_coefficients", "linear_regression")
    sink_json(spark.createDataFrame(terms, "term string, coefficient double"), out, "linear_regression_coefficients", at)
    summary = spark.createDataFrame(
        [(dropped, train, test, len(terms) - 1, terms[0][1], metrics["rmse"], metrics["r2"], metrics["mae"])],
        "rows_dropped bigint, train_rows bigint, test_rows bigint, num_features int, intercept double, "
        "rmse double, r2 double, mae double",
    )
    sink_json(summary, out, "linear_regression", at)
    return summary


def _forest_result(spark: SparkSession, root: str):
    prepared = _prepared(spark, root)
    model, bins = _fit_forest(prepared)
    metrics = models.regression_metrics(models.predict(model, prepared.test, ["obs_id"], LABEL), LABEL).first()
    return prepared, model, bins, metrics


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of the regression forest, with its test fit."""
    prepared, model, _, metrics = _forest_result(spark, root)
    _, train, test = _counts(prepared)
    rows = [
        (name, value, models.FOREST_PARAMS["numTrees"], train, test, metrics["rmse"], metrics["r2"])
        for name, value in models.forest_importances(model, NUMERIC, FOREST_TEXT)
    ]
    return spark.createDataFrame(
        rows, "feature string, importance double, num_trees int, train_rows bigint, test_rows bigint, rmse double, r2 double"
    )


def random_forest_job(spark: SparkSession, root: str, results: str | None = None, models_dir: str | None = None) -> DataFrame:
    """Fit, evaluate and save the regression forest; one summary row."""
    prepared, model, bins, metrics = _forest_result(spark, root)
    dropped, train, test = _counts(prepared)
    importances = models.forest_importances(model, NUMERIC, FOREST_TEXT)
    model.write().save(f"{models_dir or job_dir(spark, 'random_forest')}/model")
    out = results or results_root(spark)
    at = free_moment(spark, out, "random_forest_importances", "random_forest")
    sink_json(spark.createDataFrame(importances, "feature string, importance double"), out, "random_forest_importances", at)
    top = max(importances, key=lambda kv: kv[1])[0]
    summary = spark.createDataFrame(
        [(dropped, train, test, models.FOREST_PARAMS["numTrees"], bins, metrics["rmse"], metrics["r2"], top)],
        "rows_dropped bigint, train_rows bigint, test_rows bigint, num_trees int, max_bins_used int, "
        "rmse double, r2 double, top_feature string",
    )
    sink_json(summary, out, "random_forest", at)
    return summary


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Linear regression and regression forest scored on the same test rows."""
    prepared, linear = _fit_linear(spark, root)
    forest, _ = _fit_forest(prepared)
    scored = [
        models.regression_metrics(models.predict(m, prepared.test, ["obs_id"], LABEL), LABEL).withColumn("model", F.lit(name))
        for name, m in (("linear_regression", linear), ("random_forest", forest))
    ]
    both = scored[0].unionByName(scored[1])
    return both.select("model", F.col("rows").alias("test_rows"), "rmse", "mae", "r2")


def regression_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """One elastic-net regression of ``y`` on ``x1, x2, x3`` per dataset with at least 200 usable rows."""
    feats = ["x1", "x2", "x3"]
    obs = _obs(spark, root)
    rows = obs.where(features.usable(obs, [LABEL, *NUMERIC])).withColumn(
        "split", features.split_side(F.col("obs_id"), 42, 0.2)
    )
    fits = models.grouped_elastic_net(rows, "dataset_id", feats, LABEL, split="split", min_rows=MIN_DATASET_ROWS)
    return fits.select("dataset_id", "train_rows", "test_rows", "coef_x1", "coef_x2", "coef_x3", "intercept", "r2")


def backtest_regression_job(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """Whether the regression holds over time: fitted on past years and tested on the next, for every year.

    Saves the metrics of all years as run-stamped JSON.
    """
    obs = _obs(spark, root)
    rows = obs.where(features.usable(obs, [LABEL, *NUMERIC])).select(
        F.year(parse_date_text(F.col("observed_on"))).alias("test_year"), LABEL, *NUMERIC, *LINEAR_TEXT
    ).where("test_year IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tested = models.backtest(rows, "test_year", models.linear_pipeline(NUMERIC, LINEAR_TEXT, LABEL), LABEL)
    finally:
        rows.unpersist()
    sink_json(tested, results or results_root(spark), "backtest_regression")
    return tested


def fit_on_past(spark: SparkSession, root: str, before: str) -> PipelineModel:
    """The linear regression fitted on all usable observations that arrived before a time."""
    past = _obs(spark, root).where(F.col("ingested_at") < F.lit(before).cast("timestamp_ntz"))
    return models.linear_pipeline(NUMERIC, LINEAR_TEXT, LABEL).fit(past.where(features.usable(past, [LABEL, *NUMERIC])))


def _clustering(spark: SparkSession, root: str, k: int = 5) -> clustering.Clustering:
    if not 2 <= k <= 10:
        raise ValueError(f"k must be from 2 to 10, not {k}")
    return clustering.fit_kmeans(_obs(spark, root), CLUSTER_FEATURES, k, keep=["obs_id"])


def _small_result(c: clustering.Clustering, df: DataFrame) -> DataFrame:
    """Compute a small result (one row per cluster or one row) while the rows are persisted, then release them."""
    try:
        return df.sparkSession.createDataFrame(df.collect(), df.schema)
    finally:
        c.release()


def kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """K-means centers for ``k`` from 2 to 10 on ``x1`` and ``x2``, in scaled and original units."""
    c = _clustering(spark, root, k)
    c.release()
    return clustering.centers(c)


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Observations assigned to each of the five clusters."""
    c = _clustering(spark, root)
    return _small_result(c, clustering.cluster_sizes(clustering.assign(c)))


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the five-cluster k-means."""
    c = _clustering(spark, root)
    return _small_result(c, clustering.silhouette(clustering.assign(c), c.k, len(c.features)))


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable observation with its cluster and distance to the cluster's center."""
    c = _clustering(spark, root)
    # The labels are a lazy result as large as the input; they are recomputed from the fitted model.
    c.release()
    return clustering.assign(c, keep=["obs_id"]).select("obs_id", "cluster", "distance")


def kmeans_job(spark: SparkSession, root: str, results: str | None = None, labelled_dir: str | None = None) -> DataFrame:
    """Cluster, evaluate, write every labelled row and save centers, sizes and silhouette; one summary row."""
    obs = _obs(spark, root)
    c = clustering.fit_kmeans(obs, CLUSTER_FEATURES, 5, keep=["obs_id"])
    labelled_path = f"{labelled_dir or job_dir(spark, 'kmeans')}/labelled"
    try:
        clustering.assign(c, keep=["obs_id"]).select("obs_id", "cluster", "distance", "scaled").write.parquet(labelled_path)
    finally:
        c.release()
    labelled = spark.read.parquet(labelled_path)
    sizes = clustering.cluster_sizes(labelled)
    sil = clustering.silhouette(labelled, c.k, len(c.features))
    out = results or results_root(spark)
    at = free_moment(spark, out, "kmeans_centers", "kmeans_sizes", "kmeans_silhouette")
    sink_json(clustering.centers(c), out, "kmeans_centers", at)
    sink_json(sizes, out, "kmeans_sizes", at)
    sink_json(sil, out, "kmeans_silhouette", at)
    counts = sizes.agg(F.sum("size").alias("total"), F.min("size").alias("smallest"), F.max("size").alias("largest")).first()
    score = sil.first()
    all_rows = obs.count()
    return spark.createDataFrame(
        [(int(score["k"]), int(counts["total"]), all_rows - int(counts["total"]), score["silhouette"],
          int(counts["smallest"]), int(counts["largest"]))],
        "k int, total_samples bigint, rows_dropped bigint, silhouette double, smallest_cluster bigint, largest_cluster bigint",
    )


def kmeans_k_sweep(spark: SparkSession, root: str, ks: range = range(2, 11)) -> DataFrame:
    """Silhouette and cost for every k from 2 to 10, to choose k."""
    rows, stddevs = clustering.scaled_rows(_obs(spark, root), CLUSTER_FEATURES, keep=["obs_id"])
    if rows.count() >= SHARED_SWEEP_ROWS:
        out = kmeans_sweep.sweep(rows, len(CLUSTER_FEATURES), list(ks), **clustering.KMEANS_PARAMS)
        return spark.createDataFrame(out, "k int, silhouette double, cost double")
    rows = rows.hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = []
        for k in ks:
            vectors = rows.withColumn("_vec", array_to_vector("scaled"))
            model = clustering.best_of_restarts(vectors, k)
            c = clustering.Clustering(rows, model, CLUSTER_FEATURES, stddevs, k)
            labelled = clustering.assign(c)
            sil = clustering.silhouette(labelled, k, len(CLUSTER_FEATURES)).first()
            out.append((k, float(sil["silhouette"]), float(model.summary.trainingCost)))
        return spark.createDataFrame(out, "k int, silhouette double, cost double")
    finally:
        rows.unpersist()
