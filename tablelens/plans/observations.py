"""Reports over the ``observations`` table (and ``datasets`` where titles are needed).

Each function takes a session and the root folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import outliers, profile, quality, timeseries
from tablelens.session import job_dir, results_root
from tablelens.sources import sinks
from tablelens.sources.tables import read_table


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def dataset_size(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and cells of the observations table."""
    return profile.dataset_size(_obs(spark, root))


def dtype_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the observations table per type name."""
    return profile.dtype_distribution(_obs(spark, root))


def select_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Column roles of the observations table and the default model features for label ``y``."""
    return profile.select_by_type(_obs(spark, root), label="y")


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (null or NaN) per column of observations, over all rows."""
    return profile.missing_values(_obs(spark, root))


def missing_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Columns of observations with missing values, worst first."""
    return profile.missing_ranked(profile.missing_values(_obs(spark, root)))


def missing_values_sampled(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value percentages of observations from a uniform sample of 1,000 rows."""
    return profile.missing_values_sampled(_obs(spark, root), sample_rows=1000)


def numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and sample std of every numeric column of observations."""
    return profile.numeric_stats(_obs(spark, root))


def distinct_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values per column of observations, missing counted as one value."""
    return profile.distinct_exact(_obs(spark, root))


def distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct values per column of observations."""
    return profile.distinct_approx(_obs(spark, root))


def correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns of observations."""
    return profile.correlations(_obs(spark, root))


def correlations_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the measure columns within each dataset of observations."""
    return profile.correlations_by(_obs(spark, root), "dataset_id", quality.MEASURES)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values of each text column of observations."""
    return profile.top_values(_obs(spark, root), k=10)


def profile_report(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """The full profile of observations with exact distinct counts, saved as a stamped JSON report.

    The saved records carry ``generated_at``, the time the report was made.
    """
    report = profile.profile_report(_obs(spark, root), method="exact")
    stamped = report.withColumn("generated_at", F.lit(_dt.datetime.now()).cast("timestamp_ntz"))
    sinks.sink_json(stamped, results or results_root(spark), "profile")
    return report


def profile_report_approx(spark: SparkSession, root: str) -> DataFrame:
    """The full profile of observations, estimating distinct counts above 10,000 rows."""
    return profile.profile_report(_obs(spark, root), method="auto", with_method=True)


def profile_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per dataset and column of observations."""
    return profile.missing_values_by(_obs(spark, root), "dataset_id")


def numeric_stats_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Numeric summaries of each measure column per dataset."""
    return profile.numeric_stats_by(_obs(spark, root), "dataset_id", quality.MEASURES)


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each observation's parsed date with year, month and day."""
    return timeseries.date_parts(_obs(spark, root), "observed_on", keep=["obs_id", "observed_on"])


def rollup_daily(spark: SparkSession, root: str) -> DataFrame:
    """Total, average and count of amount per day of observation."""
    return timeseries.rollup(_obs(spark, root), "observed_on", "amount", "daily")


def rollup_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Total, average and count of amount per month of observation."""
    return timeseries.rollup(_obs(spark, root), "observed_on", "amount", "monthly")


def rollup_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Total, average and count of amount per year of observation."""
    return timeseries.rollup(_obs(spark, root), "observed_on", "amount", "yearly")


def rollup_monthly_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Monthly total, average and count of amount for every dataset."""
    return timeseries.rollup(_obs(spark, root), "observed_on", "amount", "monthly", by=["dataset_id"])


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows and the largest lag per month of observation."""
    return timeseries.late_arrivals(_obs(spark, root))


def date_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unparsable observation dates per dataset."""
    return timeseries.date_quality(_obs(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Datasets with observations loaded more than once."""
    return quality.duplicate_rows(_obs(spark, root))


def dataset_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One quality row per dataset of observations."""
    return quality.dataset_quality(_obs(spark, root), read_table(spark, root, "datasets"))


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every registered dataset with its file, volume and date range."""
    return quality.dataset_catalog(
        read_table(spark, root, "datasets"),
        read_table(spark, root, "upload_files"),
        _obs(spark, root),
        read_table(spark, root, "transactions"),
    )

def clean_observations_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write dated observations with uniform regions to a clean table, the others to quarantine with a reason.

    Every run writes both tables whole to a new folder under ``out`` (by default under the shared
    folder), so a rerun yields the same tables. Returns the clean table, read back.
    """
    out = f"{out.rstrip('/')}/{uuid.uuid4().hex}" if out else job_dir(spark, "clean_observations")
    clean, quarantine = quality.clean_observations(_obs(spark, root))
    quarantine.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/clean")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean")


def outlier_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Implausible measurements: values far outside the quartiles of their dataset, such as placeholder amounts.

    Every run writes the report and a table of all outliers to a new folder under ``out`` (by default
    under the shared folder). Returns the report, read back.
    """
    out = f"{out.rstrip('/')}/{uuid.uuid4().hex}" if out else job_dir(spark, "outlier_report")
    obs = _obs(spark, root)
    values = outliers.measure_values(obs, "dataset_id", "obs_id", quality.MEASURES)
    limits = outliers.quartiles(values, "dataset_id")
    found = outliers.outliers(values, limits, "dataset_id", "obs_id")
    found.write.parquet(f"{out}/outliers")
    found = spark.read.schema(found.schema).parquet(f"{out}/outliers")
    report = outliers.outlier_report(obs, limits, found, "dataset_id", quality.MEASURES)
    report.write.parquet(f"{out}/report")
    return spark.read.schema(report.schema).parquet(f"{out}/report")


def sink_json(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """Save missing values of observations as JSON records in a new run-stamped folder and read them back."""
    rows = profile.missing_values(_obs(spark, root))
    path = sinks.sink_json(rows, results or results_root(spark), "missing_values")
    return sinks.read_json_results(spark, path, rows.schema)


def time_series_job(
    spark: SparkSession,
    root: str,
    period: str = "monthly",
    date_col: str = "observed_on",
    value_col: str = "amount",
    results: str | None = None,
) -> DataFrame:
    """The calendar rollup asked for, with all period columns and ``num_periods``, saved as run-stamped JSON.

    An unknown period is an error and writes nothing.
    """
    parts = timeseries.period_columns(period)
    rolled = timeseries.rollup(_obs(spark, root), date_col, value_col, period)
    periods = rolled.count()
    full = rolled.withColumn("num_periods", F.lit(periods).cast("bigint")).select(
        F.lit(period).alias("period"),
        *[(F.col(p) if p in parts else F.lit(None).cast("int")).alias(p) for p in ("year", "month", "day")],
        "total", "average", "count", "num_periods",
    )
    sinks.sink_json(full, results or results_root(spark), f"time_series_{period}")
    return full
