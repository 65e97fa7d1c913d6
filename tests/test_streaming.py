"""Streaming jobs resumed from their checkpoints give the batch results, with no loss or double count."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tablelens.operators import landing, patterns, profile, quality, scaling, timeseries
from tablelens.sources.tables import read_table, table_path
from tablelens.streaming import jobs


def _land(df, root, name, part):
    df.coalesce(1).write.mode("append").parquet(table_path(root, name))
    assert os.path.isdir(table_path(root, name)), part


def _split_by(df, column, parts):
    return [df.where(F.pmod(F.col(column), F.lit(parts)) == i) for i in range(parts)]


def _norm(v):
    return float(f"{v:.9g}") if isinstance(v, float) else v


def _same(a, b, key):
    cols = a.columns
    left = Counter(tuple(_norm(r[c]) for c in cols) for r in a.collect())
    right = Counter(tuple(_norm(r[c]) for c in cols) for r in b.select(*cols).collect())
    assert left == right, key


def test_item_counts_resume(spark, sf001, scratch):
    root, work = f"{scratch}/land", f"{scratch}/work"
    txns = read_table(spark, sf001, "transactions")
    pieces = _split_by(txns, "txn_id", 4)
    for i in (0, 1):
        _land(pieces[i], root, "transactions", i)
    _land(txns.limit(50), root, "transactions", "repeats")
    jobs.stream_item_counts(spark, root, work, max_files_per_trigger=1)
    for i in (2, 3):
        _land(pieces[i], root, "transactions", i)
    got = jobs.stream_item_counts(spark, root, work, max_files_per_trigger=1)
    _same(got, patterns.item_frequency(patterns.to_baskets(txns)).select("item", "baskets", "share", "rank"), "items")


def test_scaling_metrics_with_late_baselines(spark, sf001, scratch):
    root, work = f"{scratch}/land", f"{scratch}/work"
    runs = read_table(spark, sf001, "perf_runs")
    later = runs.where(F.col("run_order") > 1)
    first = runs.where(F.col("run_order") == 1)
    _land(later, root, "perf_runs", "later")
    early = jobs.stream_scaling_metrics(spark, root, work)
    assert early.count() > 0
    _land(first, root, "perf_runs", "baselines")
    _land(runs.limit(10), root, "perf_runs", "repeats")
    got = jobs.stream_scaling_metrics(spark, root, work)
    _same(got, scaling.scaling_metrics(runs).select(*scaling.METRIC_COLUMNS), "runs")


def test_observation_streams_resume(spark, sf001, scratch):
    root = f"{scratch}/land"
    obs = read_table(spark, sf001, "observations")
    pieces = _split_by(obs, "obs_id", 3)
    _land(pieces[0], root, "observations", 0)
    works = {name: f"{scratch}/{name}" for name in ("ingest", "missing", "daily")}
    jobs.stream_observation_ingest(spark, root, works["ingest"])
    jobs.stream_missing_counts(spark, root, works["missing"])
    jobs.stream_daily_rollup(spark, root, works["daily"])
    for i in (1, 2):
        _land(pieces[i], root, "observations", i)
    ingested = jobs.stream_observation_ingest(spark, root, works["ingest"], max_files_per_trigger=1)
    assert ingested.count() == obs.select("obs_id").distinct().count()
    again = jobs.stream_observation_ingest(spark, root, works["ingest"])
    assert again.count() == ingested.count()
    missing = jobs.stream_missing_counts(spark, root, works["missing"]).drop("rows")
    _same(missing, profile.missing_values(obs), "missing")
    daily = jobs.stream_daily_rollup(spark, root, works["daily"])
    _same(daily, timeseries.rollup(obs, "observed_on", "amount", "daily"), "daily")


def test_upload_admission_stream(spark, sf001, scratch):
    root, work = f"{scratch}/land", f"{scratch}/work"
    listing = read_table(spark, sf001, "upload_files")
    halves = _split_by(listing, "file_id", 2)
    _land(halves[0], root, "upload_files", 0)
    jobs.stream_upload_admission(spark, root, work)
    _land(halves[1], root, "upload_files", 1)
    _land(listing, root, "upload_files", "relisted")
    got = jobs.stream_upload_admission(spark, root, work)
    _same(got, landing.admission(listing).select(*landing.ADMISSION_COLUMNS), "admission")


def test_replay_from_a_new_checkpoint_adds_nothing(spark, sf001, scratch):
    root, work = f"{scratch}/land", f"{scratch}/work"
    runs = read_table(spark, sf001, "perf_runs")
    pieces = _split_by(runs, "run_id", 2)
    _land(pieces[0], root, "perf_runs", 0)
    jobs.stream_scaling_metrics(spark, root, work)
    _land(pieces[1], root, "perf_runs", 1)
    os.rename(f"{work}/checkpoint", f"{work}/lost")
    got = jobs.stream_scaling_metrics(spark, root, work, max_files_per_trigger=1)
    _same(got, scaling.scaling_metrics(runs).select(*scaling.METRIC_COLUMNS), "runs")
    assert spark.read.parquet(f"{work}/runs").count() == runs.select("run_id").distinct().count()


def test_dataset_quality_resumes(spark, sf001, scratch):
    root, work = f"{scratch}/land", f"{scratch}/work"
    obs, datasets = read_table(spark, sf001, "observations"), read_table(spark, sf001, "datasets")
    datasets.write.parquet(table_path(root, "datasets"))
    repeats = obs.where("obs_id % 7 = 0")
    _land(obs, root, "observations", 0)
    jobs.stream_dataset_quality(spark, root, work)
    _land(repeats, root, "observations", "repeats")
    got = jobs.stream_dataset_quality(spark, root, work)
    _same(got, quality.dataset_quality(obs.unionByName(repeats), datasets), "quality")


def test_scoring_resumes_with_the_saved_model(spark, sf001, scratch):
    root, work = f"{scratch}/land", f"{scratch}/work"
    obs = read_table(spark, sf001, "observations")
    past, new = obs.where("ingested_at < '2024-01-01'"), obs.where("ingested_at >= '2024-01-01'")
    _land(past, root, "observations", "past")
    halves = _split_by(new, "obs_id", 2)
    _land(halves[0], root, "observations", 0)
    first = {r.obs_id: r.prediction for r in jobs.stream_scoring_job(spark, root, work).collect()}
    # Made-up old rows that would change the model if it were fitted again.
    _land(past.withColumn("y", F.lit(0.0)), root, "observations", "spoiled")
    _land(halves[1], root, "observations", 1)
    _land(halves[0], root, "observations", "repeats")
    got = jobs.stream_scoring_job(spark, root, work, max_files_per_trigger=1)
    rows = got.collect()
    scores = {r.obs_id: r.prediction for r in rows}
    complete = new.where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("x1", "x2", "x3", "units")))
    assert len(scores) == len(rows) == complete.select("obs_id").distinct().count()
    assert first and all(scores[i] == p for i, p in first.items())
    errors = [r.prediction - r.y for r in rows if r.y is not None and r.y == r.y]
    assert max(map(abs, errors)) < 10 and (sum(e * e for e in errors) / len(errors)) ** 0.5 <= 1.6
    aside = spark.read.parquet(f"{work}/quarantine")
    assert aside.count() == new.select("obs_id").distinct().count() - len(rows) > 0
