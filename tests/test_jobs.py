"""Whole jobs leave the outputs they promise: stamped JSON folders, saved models, written tables."""

import glob
import os
import re

import pytest
from pyspark.ml import PipelineModel

from tablelens.operators import clustering
from tablelens.plans import baskets, landing, models, observations, scaling
from tablelens.sources.sinks import sink_json
from tablelens.sources.tables import read_table

STAMP = r"^\d{8}_\d{6}_"


def _folders(root, name):
    return [p for p in os.listdir(root) if re.match(STAMP + re.escape(name) + "_results$", p)]


def test_sink_keeps_nulls_and_never_overwrites(spark, scratch):
    df = spark.createDataFrame([("a", None), ("b", 1.5)], "k string, v double")
    first = sink_json(df, scratch, "demo")
    second = sink_json(df, scratch, "demo")
    assert first != second and len(_folders(scratch, "demo")) == 2
    text = "".join(open(p).read() for p in glob.glob(f"{first}/*.json"))
    assert '"v":null' in text


def test_time_series_job(spark, sf001, scratch):
    with pytest.raises(ValueError):
        observations.time_series_job(spark, sf001, period="weekly", results=scratch)
    assert os.listdir(scratch) == []
    daily = observations.time_series_job(spark, sf001, period="daily", results=scratch)
    rows = daily.collect()
    assert {r.period for r in rows} == {"daily"} and {r.num_periods for r in rows} == {len(rows)}
    assert len(_folders(scratch, "time_series_daily")) == 1


def test_model_jobs_save_models_and_reports(spark, sf001, scratch):
    summary = models.linear_regression_job(spark, sf001, results=scratch, models_dir=f"{scratch}/lr").first()
    assert summary.num_features == 5 and summary.r2 >= 0.98
    loaded = PipelineModel.load(f"{scratch}/lr/model")
    assert loaded.stages[-1].coefficients.size == 5
    assert _folders(scratch, "linear_regression") and _folders(scratch, "linear_regression_coefficients")
    forest = models.random_forest_job(spark, sf001, results=scratch, models_dir=f"{scratch}/rf").first()
    assert forest.max_bins_used >= 61 and forest.top_feature in ("x1", "x2")
    assert PipelineModel.load(f"{scratch}/rf/model").stages[-1].getNumTrees == 10


def test_kmeans_job_writes_every_used_row(spark, sf001, scratch):
    summary = models.kmeans_job(spark, sf001, results=scratch, labelled_dir=f"{scratch}/km").first()
    labelled = spark.read.parquet(f"{scratch}/km/labelled")
    assert labelled.count() == summary.total_samples
    for name in ("kmeans_centers", "kmeans_sizes", "kmeans_silhouette"):
        assert _folders(scratch, name)
    with pytest.raises(ValueError):
        clustering.fit_kmeans(read_table(spark, sf001, "observations"), [], 5)


def test_basket_and_scaling_jobs(spark, sf001, scratch):
    top = baskets.basket_rules_job(spark, sf001, results=scratch).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) <= 10
    for name in ("frequent_itemsets", "association_rules", "pattern_summary"):
        assert _folders(scratch, name)
    report = scaling.scaling_report_job(spark, sf001, results=scratch)
    folder = _folders(scratch, "scaling_report")[0]
    per_test = [p for p in os.listdir(f"{scratch}/{folder}") if p.startswith("report=")]
    assert len(per_test) == report.count()


def test_admission_tables_are_stable_across_reruns(spark, sf001, scratch):
    first = sorted(tuple(r) for r in landing.upload_admission(spark, sf001, out=scratch).collect())
    again = sorted(tuple(r) for r in landing.upload_admission(spark, sf001, out=scratch).collect())
    assert first == again
    run = f"{scratch}/{os.listdir(scratch)[0]}"
    admitted = spark.read.parquet(f"{run}/admitted")
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert admitted.where("NOT accepted").count() == 0 and quarantine.where("reason IS NULL").count() == 0
    assert admitted.count() + quarantine.count() == len(first)


def test_profile_uploads_reports_invalid_files(spark, sf001, scratch):
    from tablelens.plans import uploads

    profiled = uploads.profile_uploads(spark, sf001, results=scratch)
    folder = _folders(scratch, "upload_validation")[0]
    invalid = spark.read.json(f"{scratch}/{folder}")
    assert invalid.count() > 0 and invalid.where("reason IS NULL").count() == 0
    bad = {r.file_id for r in invalid.collect()}
    assert not bad & {r.file_id for r in profiled.select("file_id").distinct().collect()}
    per_file = [p for p in os.listdir(f"{scratch}/{_folders(scratch, 'upload_profile')[0]}") if p.startswith("report=")]
    assert len(per_file) == profiled.select("file_id").distinct().count()


def test_outliers_are_written_and_counted(spark, sf001, scratch):
    report = {(r.dataset_id, r.column_name): r.outliers for r in observations.outlier_report_job(spark, sf001, out=scratch).collect()}
    written = spark.read.parquet(f"{scratch}/{os.listdir(scratch)[0]}/outliers")
    counts = {(r.dataset_id, r.column_name): r["count"] for r in written.groupBy("dataset_id", "column_name").count().collect()}
    assert counts and counts == {group: n for group, n in report.items() if n}


def test_broken_links_are_used_files_without_listing(spark, sf001, scratch):
    lineage = landing.file_lineage_job(spark, sf001, out=scratch)
    broken = spark.read.parquet(f"{scratch}/{os.listdir(scratch)[0]}/broken_links")
    want = lineage.where("file_name IS NULL AND datasets + observations + tests > 0")
    assert sorted(r.file_id for r in broken.collect()) == sorted(r.file_id for r in want.collect())


def test_backtest_uses_only_the_past(spark, sf001, scratch):
    got = {r.test_year: r for r in models.backtest_regression_job(spark, sf001, results=scratch).collect()}
    assert sorted(got) == list(range(2019, 2025)) and len(_folders(scratch, "backtest_regression")) == 1
    for year, row in got.items():
        earlier = got.get(year - 1)
        assert earlier is None or row.train_rows == earlier.train_rows + earlier.test_rows
        assert row.r2 >= 0.98 and row.rmse <= 1.6
