"""Scaling analysis of a run log: speedup, efficiency, per-test summaries and verdicts.

A run log has one row per run of a scaling test (``job_id``), in ``run_order``, on a configuration
with ``num_cores``. A run's time is model time plus load time (or model time alone when there is no
load time); a run is valid when it has no error and a time. The baseline of a test is its valid run
with the lowest ``run_order``. Baselines and summaries are grouped aggregates; the fall check orders the runs of each test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.stats import ratio

# Verdict thresholds on last / first speedup: the library's and the interactive view's.
LIBRARY_THRESHOLDS = (2.5, 1.5)
UI_THRESHOLDS = (6.0, 4.0)


def run_time(load_time: Column, model_time: Column) -> Column:
    """Model time plus load time, or model time alone when load time is null."""
    return F.when(load_time.isNull(), model_time).otherwise(model_time + load_time)


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``run_id``; rows that repeat a ``run_id`` are copies."""
    return runs.dropDuplicates(["run_id"])


def with_times(runs: DataFrame, include_load: bool = True) -> DataFrame:
    """Add ``time`` and ``valid`` to de-duplicated runs."""
    time = run_time(F.col("data_load_time"), F.col("ml_execution_time")) if include_load else F.col("ml_execution_time")
    return distinct_runs(runs).withColumn("time", time).withColumn(
        "valid", F.col("error").isNull() & F.col("time").isNotNull()
    )


def _speedups(valid: DataFrame) -> DataFrame:
    # The baseline is a grouped aggregate (combined on each task) joined back, not a window, so a
    # test with very many runs is never gathered in one task.
    baselines = valid.groupBy("job_id").agg(F.min_by("time", "run_order").alias("baseline_time"))
    with_base = valid.join(baselines, "job_id")
    return with_base.withColumn("_raw", F.try_divide(F.col("baseline_time"), F.col("time"))).select(
        "*",
        F.round("_raw", 3).alias("speedup"),
        F.when(F.col("num_cores") <= 0, F.lit(0.0))
        .otherwise(F.round(F.try_divide(F.col("_raw") * F.lit(100.0), F.col("num_cores")), 2))
        .alias("efficiency"),
    ).drop("_raw")


def scaling_metrics(runs: DataFrame, include_load: bool = True) -> DataFrame:
    """Speedup and efficiency of every valid run against its test's baseline run.

    ``speedup`` = baseline time / run time, rounded half up to 3 decimals (null when the run time is
    0); ``efficiency`` = 100 * unrounded speedup / cores, to 2 decimals (0 when cores <= 0). Keeps the
    run columns and adds ``time``, ``baseline_time``, ``speedup`` and ``efficiency``.
    """
    timed = with_times(runs, include_load)
    return _speedups(timed.where("valid"))


METRIC_COLUMNS = ["run_id", "job_id", "run_order", "configuration", "num_cores", "time", "speedup", "efficiency"]


def scaling_summary(runs: DataFrame, include_load: bool = True) -> DataFrame:
    """Per test with a valid run: runs, baseline, best speedup and efficiency with configurations, mean speedup."""
    timed = with_times(runs, include_load)
    tested = timed.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs_tested"), F.count_if("valid").alias("runs_valid")
    )
    metrics = _speedups(timed.where("valid"))
    best = metrics.groupBy("job_id").agg(
        F.first("baseline_time").alias("baseline_time"),
        F.max("speedup").alias("best_speedup"),
        F.max_by(F.col("configuration"), F.struct(F.col("speedup").isNotNull(), F.col("speedup"), -F.col("run_order")))
        .alias("best_speedup_config"),
        F.max("efficiency").alias("best_efficiency"),
        F.max_by(F.col("configuration"), F.struct(F.col("efficiency").isNotNull(), F.col("efficiency"), -F.col("run_order")))
        .alias("best_efficiency_config"),
        F.avg("speedup").alias("mean_speedup"),
    )
    return tested.join(best, "job_id").select(
        "job_id", "runs_tested", "runs_valid", "baseline_time", "best_speedup", "best_speedup_config",
        "best_efficiency", "best_efficiency_config", "mean_speedup",
    )


def scaling_verdict(
    runs: DataFrame, thresholds: tuple[float, float] = LIBRARY_THRESHOLDS, include_load: bool = True
) -> DataFrame:
    """Per test: ``valid_runs`` with a speedup, ``ratio`` of last to first speedup by cores, and ``verdict``.

    Runs are ordered by cores, then run order. Fewer than 2: ``'insufficient'``; any fall in speedup:
    ``'poor'``; otherwise ratio above ``thresholds[0]`` is ``'excellent'``, above ``thresholds[1]``
    ``'good'``, else ``'moderate'`` (also when the first speedup is 0 and the ratio is undefined).
    """
    timed = with_times(runs, include_load)
    jobs = timed.select("job_id").distinct()
    scored = _speedups(timed.where("valid")).where(F.col("speedup").isNotNull())
    # A test's runs are one per configuration of its suite, so ordering them within the test is small.
    by_cores = Window.partitionBy("job_id").orderBy("num_cores", "run_order")
    scored = scored.withColumn("_fell", F.col("speedup") < F.lag("speedup").over(by_cores))
    per_job = scored.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("valid_runs"),
        F.bool_or(F.coalesce("_fell", F.lit(False))).alias("_any_fall"),
        F.min_by("speedup", F.struct("num_cores", "run_order")).alias("_first"),
        F.max_by("speedup", F.struct("num_cores", "run_order")).alias("_last"),
    )
    ratio_value = F.try_divide(F.col("_last"), F.col("_first"))
    high, low = thresholds
    out = jobs.join(per_job, "job_id", "left").select(
        "job_id",
        F.coalesce("valid_runs", F.lit(0)).cast("bigint").alias("valid_runs"),
        F.when((F.col("valid_runs") >= 2) & ~F.col("_any_fall"), ratio_value).alias("ratio"),
        F.col("_any_fall"),
    )
    verdict = (
        F.when(F.col("valid_runs") < 2, F.lit("insufficient"))
        .when(F.col("_any_fall"), F.lit("poor"))
        .when(F.col("ratio") > high, F.lit("excellent"))
        .when(F.col("ratio") > low, F.lit("good"))
        .otherwise(F.lit("moderate"))
    )
    return out.withColumn("verdict", verdict).drop("_any_fall")


def ui_scaling_report(runs: DataFrame, thresholds: tuple[float, float] = UI_THRESHOLDS) -> DataFrame:
    """The interactive view: model time only, verdict from last / first speedup in run order."""
    metrics = scaling_metrics(runs.where(F.col("suite") == "ui"), include_load=False)
    high, low = thresholds
    per_job = metrics.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs_valid"),
        F.avg("speedup").alias("avg_speedup"),
        F.max("efficiency").alias("peak_efficiency"),
        F.try_divide(F.max_by("speedup", "run_order"), F.min_by("speedup", "run_order")).alias("_ratio"),
    )
    verdict = (
        F.when(F.col("_ratio") > high, F.lit("excellent"))
        .when(F.col("_ratio") > low, F.lit("good"))
        .otherwise(F.lit("moderate"))
    )
    return per_job.select("job_id", "runs_valid", "avg_speedup", "peak_efficiency", verdict.alias("verdict"))


def config_efficiency(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Per configuration: runs, failures, failure share, mean speedup and mean efficiency."""
    timed = with_times(runs)
    metrics = _speedups(timed.where("valid"))
    counts = timed.groupBy(F.col("configuration").alias("config_name")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("valid")).alias("failed")
    )
    means = (
        metrics.where(F.col("speedup").isNotNull())
        .groupBy(F.col("configuration").alias("config_name"))
        .agg(F.avg("speedup").alias("mean_speedup"), F.avg("efficiency").alias("mean_efficiency"))
    )
    return (
        configs.select("config_name", "suite", "num_cores")
        .join(counts, "config_name", "left")
        .join(means, "config_name", "left")
        .select(
            "config_name", "suite", "num_cores",
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
            F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
            ratio(F.col("failed"), F.col("runs")).alias("failure_share"),
            "mean_speedup", "mean_efficiency",
        )
    )


def model_time_trend(runs: DataFrame) -> DataFrame:
    """Valid run times per model, core count and month of ``started_at``."""
    valid = with_times(runs).where("valid")
    return valid.groupBy("model", "num_cores", F.trunc(F.to_date("started_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("time").alias("mean_time"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def scaling_report(runs: DataFrame) -> DataFrame:
    """Per test: model, suite, input file, summary figures and verdict, for every test in the log."""
    timed = with_times(runs)
    info = timed.groupBy("job_id").agg(
        F.min_by("model", "run_order").alias("model"),
        F.min_by("suite", "run_order").alias("suite"),
        F.min_by("input_file_id", "run_order").alias("input_file_id"),
    )
    summary = scaling_summary(runs).select(
        "job_id", "runs_tested", "runs_valid", "baseline_time", "best_speedup", "mean_speedup"
    )
    verdict = scaling_verdict(runs).select("job_id", "verdict")
    return (
        info.join(summary, "job_id", "left")
        .join(verdict, "job_id", "left")
        .select(
            "job_id", "model", "suite", "input_file_id", "runs_tested", "runs_valid",
            "baseline_time", "best_speedup", "mean_speedup", "verdict",
        )
    )
