"""Scaling reports over the ``perf_runs`` log (and ``cluster_configs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import scaling
from tablelens.session import results_root
from tablelens.sources.sinks import sink_json
from tablelens.sources.tables import read_table


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "perf_runs")


def scaling_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Speedup and efficiency of every valid run."""
    return scaling.scaling_metrics(_runs(spark, root)).select(*scaling.METRIC_COLUMNS)


def scaling_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-test summary of the scaling runs."""
    return scaling.scaling_summary(_runs(spark, root))


def scaling_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Per-test verdict with the library thresholds."""
    return scaling.scaling_verdict(_runs(spark, root))


def ui_scaling_report(spark: SparkSession, root: str) -> DataFrame:
    """The interactive view of the ``ui`` suite with its thresholds."""
    return scaling.ui_scaling_report(_runs(spark, root))


def config_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Failure share, mean speedup and efficiency per configuration."""
    return scaling.config_efficiency(_runs(spark, root), read_table(spark, root, "cluster_configs"))


def model_time_trend(spark: SparkSession, root: str) -> DataFrame:
    """Valid run times per model, cores and month."""
    return scaling.model_time_trend(_runs(spark, root))


def scaling_report_job(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """The per-test scaling report, saved as one run-stamped JSON report per test."""
    report = scaling.scaling_report(_runs(spark, root))
    out = results or results_root(spark)
    sink_json(report, out, "scaling_report", per="job_id")
    return report
