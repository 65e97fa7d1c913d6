"""Plan shape and invariance: scans, pruning, no Python in column statistics, results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from tablelens.operators import landing, profile, quality, scaling, timeseries
from tablelens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> int:
    return _plan(df).count("FileScan parquet")


def test_one_scan_for_one_pass_statistics(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    for df in (profile.missing_values(obs), profile.numeric_stats(obs), profile.dataset_size(obs)):
        assert _scans(df) == 1
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rollup_reads_only_the_columns_it_needs(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    plan = _plan(timeseries.rollup(obs, "observed_on", "amount", "monthly"))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "observed_on" in schema and "amount" in schema and "x1" not in schema and "note" not in schema


def test_filters_reach_the_scan(spark, sf001):
    listing = read_table(spark, sf001, "upload_files")
    plan = _plan(landing.admission(listing))
    assert "PushedFilters: [IsNotNull(folder), EqualTo(folder,uploads)]" in plan


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "build",
    [
        lambda obs: profile.missing_values(obs),
        lambda obs: profile.distinct_exact(obs),
        lambda obs: profile.top_values(obs),
        lambda obs: timeseries.rollup(obs, "observed_on", "amount", "daily"),
        lambda obs: quality.duplicate_rows(obs),
        lambda obs: timeseries.late_arrivals(obs),
    ],
)
def test_results_survive_repartitioning(spark, sf001, build):
    obs = read_table(spark, sf001, "observations")
    shuffled = obs.repartition(13).orderBy(F.rand(3)).repartition(7)
    assert _rows(build(obs)) == _rows(build(shuffled))


def test_scaling_survives_repartitioning(spark, sf001):
    runs = read_table(spark, sf001, "perf_runs")
    assert _rows(scaling.scaling_metrics(runs)) == _rows(scaling.scaling_metrics(runs.repartition(5).orderBy(F.rand(1))))
