"""Dataset-level quality: repeated rows, unusable dates, missing measures, late arrivals, catalog.

All reports are grouped aggregates per dataset; partial aggregation on each task keeps a dataset
that holds a large share of the rows from landing in one task. Distinct id counts are a two-step
aggregate (``(dataset, id)`` groups first), never a per-dataset set held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.dates import days_from_midnight, parse_date_text
from tablelens.functions.stats import is_floating, is_missing, present, ratio

MEASURES = ["units", "x1", "x2", "x3", "amount", "y"]


def _id_counts(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Per key: rows, distinct ids and ids seen more than once."""
    per_id = df.groupBy(key, id_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy(key).agg(
        F.sum("_n").alias("rows"),
        F.count(id_col).alias("distinct_ids"),
        F.count_if(F.col("_n") > 1).alias("repeated_ids"),
        F.max((F.col(id_col).isNull()).cast("int")).alias("_null_id"),
    )


def duplicate_rows(df: DataFrame, key: str = "dataset_id", id_col: str = "obs_id") -> DataFrame:
    """Per key with any repeated id: ``rows``, ``distinct_ids``, ``repeated_ids``, ``extra_rows``."""
    counts = _id_counts(df, key, id_col)
    return counts.where(F.col("repeated_ids") > 0).select(
        key, "rows", "distinct_ids", "repeated_ids", (F.col("rows") - F.col("distinct_ids")).alias("extra_rows")
    )


def id_tallies(observations: DataFrame, measures: list[str] | None = None, late_days: int = 30) -> DataFrame:
    """Per dataset and observation id: rows, undated rows, missing measure cells and late rows."""
    measures = measures if measures is not None else MEASURES
    types = {f.name: f.dataType for f in observations.schema.fields}
    date = parse_date_text(F.col("observed_on"))
    missing_cells = sum(
        (is_missing(F.col(m), types[m]).cast("int") for m in measures), F.lit(0)
    )
    rows = observations.select(
        "dataset_id",
        "obs_id",
        date.isNull().alias("_bad"),
        missing_cells.alias("_missing"),
        (days_from_midnight(date, F.col("ingested_at")) >= late_days).alias("_late"),
    )
    return rows.groupBy("dataset_id", "obs_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_bad").alias("_bad"),
        F.sum("_missing").alias("_missing"),
        F.count_if(F.col("_late")).alias("_late"),
    )


def merged_tallies(tallies: DataFrame) -> DataFrame:
    """One row per dataset and observation id from tallies of several batches."""
    return tallies.groupBy("dataset_id", "obs_id").agg(*[F.sum(c).alias(c) for c in ("_n", "_bad", "_missing", "_late")])


def quality_of_tallies(per_id: DataFrame, datasets: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """The rows of :func:`dataset_quality` from tallies that hold each dataset and id once."""
    measures = measures if measures is not None else MEASURES
    per_dataset = per_id.groupBy("dataset_id").agg(
        F.sum("_n").alias("rows"),
        F.count("obs_id").alias("distinct_ids"),
        F.sum("_bad").alias("_bad"),
        F.sum("_missing").alias("_missing"),
        F.sum("_late").alias("_late"),
    )
    titles = datasets.select("dataset_id", "title")
    return per_dataset.join(titles, "dataset_id", "left").select(
        "dataset_id",
        "title",
        "rows",
        "distinct_ids",
        ratio(F.col("_bad"), F.col("rows")).alias("bad_date_share"),
        ratio(F.col("_missing"), F.col("rows") * F.lit(len(measures))).alias("missing_share"),
        ratio(F.col("_late"), F.col("rows") - F.col("_bad")).alias("late_share"),
    )


def dataset_quality(
    observations: DataFrame,
    datasets: DataFrame,
    measures: list[str] | None = None,
    late_days: int = 30,
) -> DataFrame:
    """One quality row per dataset of the observations.

    ``bad_date_share`` is the share of rows without a parsable date, ``missing_share`` the share of
    missing measure cells, and ``late_share`` the share of dated rows that arrived ``late_days`` or
    more whole days after the date's midnight (null when no row has a date).
    """
    return quality_of_tallies(id_tallies(observations, measures, late_days), datasets, measures)


def clean_observations(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: observations with a date, one row per ``obs_id``, and the others unchanged.

    In the clean rows ``observed_on`` is the date, ``region`` is trimmed and lower-cased (null when
    blank), and NaN measures are null. Quarantined rows carry a ``reason``. Repeats of an id are equal
    rows, so both sides are told apart before repeats are dropped, and each row is shuffled once.
    """
    date = parse_date_text(F.col("observed_on"))
    region = F.lower(F.trim("region"))
    changed = {"observed_on": date, "region": F.when(region != "", region)}
    changed |= {
        f.name: present(F.col(f.name), f.dataType)
        for f in observations.schema.fields
        if f.name in MEASURES and is_floating(f.dataType)
    }
    clean = observations.where(date.isNotNull()).dropDuplicates(["obs_id"]).withColumns(changed)
    reason = F.when(F.col("observed_on").isNull(), "missing_date").otherwise("bad_date")
    return clean, observations.where(date.isNull()).dropDuplicates(["obs_id"]).withColumn("reason", reason)


def dataset_catalog(
    datasets: DataFrame, files: DataFrame, observations: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Every registered dataset with its source file name, row counts and observation date range."""
    obs = observations.select(
        "dataset_id", F.col("obs_id").alias("_id"), parse_date_text(F.col("observed_on")).alias("_date")
    )
    txn = transactions.select("dataset_id", F.col("txn_id").alias("_id"), F.lit(None).cast(T.DateType()).alias("_date"))
    # Observation and transaction ids are separate id spaces; tag them so they never collide.
    rows = obs.withColumn("_src", F.lit(0)).unionByName(txn.withColumn("_src", F.lit(1)))
    per_id = rows.groupBy("dataset_id", "_src", "_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_date").alias("_first"), F.max("_date").alias("_last")
    )
    volume = per_id.groupBy("dataset_id").agg(
        F.sum("_n").alias("rows"),
        F.count("_id").alias("distinct_rows"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )
    names = files.dropDuplicates(["file_id"]).select("file_id", "file_name")
    return (
        datasets.select("dataset_id", "title", "kind", "file_id")
        .join(names, "file_id", "left")
        .join(volume, "dataset_id", "left")
        .select(
            "dataset_id", "title", "kind", "file_name",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
            "first_date", "last_date",
        )
    )
