"""Structured Streaming jobs that keep reports current as landing-zone files arrive.

Each job reads a table as a file stream with its declared schema, keeps its state (seen ids, running
aggregates) in a checkpoint, and writes output that a replayed micro-batch rewrites rather than
duplicates:

- tables keyed by an id take only the rows whose id they don't hold yet, so a batch may be replayed in
  part or whole, from any checkpoint, and no id is kept in streaming state; they are partitioned by month
  of arrival, and a batch looks only at its own months;
- tallies go to a ``batch_id=<n>`` folder per batch, overwritten on replay;
- complete-mode aggregates write each epoch's whole result to ``epoch=<n>`` and readers take the
  latest epoch.

Stopping a job and starting it again with the same ``work`` folder resumes from the checkpoint, so
rows are neither lost nor counted twice. The functions run with ``availableNow`` (process what has
landed, then stop) and return the current result as a DataFrame; pass ``once=False`` to keep the
query running and get the ``StreamingQuery`` back instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablelens.functions.dates import parse_date_text
from tablelens.functions.stats import is_missing, percentage
from tablelens.operators import landing, patterns, quality, scaling
from tablelens.operators.features import usable
from tablelens.plans import models
from tablelens.session import job_dir, path_exists
from tablelens.sources.tables import read_table, stream_table

MONTH = "_arrived_in"


def _run(writer, once: bool) -> StreamingQuery | None:
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        return None
    return writer.start()


def _batches_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def _add_new(batch: DataFrame, path: str, key: str, at: str) -> None:
    """Append the rows of a batch whose key the table at ``path`` lacks, one per key.

    The table is partitioned by the month of the time ``at``. Rows with the same key are copies and share
    that month, so only the months that the batch holds are looked at, however long the table has grown.
    """
    month = F.coalesce(F.date_format(at, "yyyy-MM"), F.lit("none"))
    rows = batch.dropDuplicates([key]).withColumn(MONTH, month)
    if path_exists(batch.sparkSession, path):
        # At most one value per calendar month.
        months = [r[0] for r in batch.select(month).distinct().collect()]
        known = batch.sparkSession.read.schema(rows.schema).parquet(path).where(F.col(MONTH).isin(months))
        rows = rows.join(known.select(key), key, "left_anti").select(*rows.columns)
    # Keeps the rows of a month together in few files, but spreads a month that holds very many.
    rows.hint("rebalance", F.col(MONTH)).write.mode("append").partitionBy(MONTH).parquet(path)


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by :func:`_add_new`, without its partition column."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    epochs = spark.read.parquet(path)
    latest = epochs.agg(F.max("epoch").alias("_latest")).first()["_latest"]
    return epochs.where(F.col("epoch") == latest).drop("epoch")


def _epoch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={batch_id}")

    return write


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or job_dir(spark, name)


def stream_upload_admission(
    spark: SparkSession, root: str, work: str | None = None, once: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame | StreamingQuery:
    """Admit listed uploads as they arrive, each ``file_id`` once, into admitted and quarantine tables."""
    work = _work(spark, "stream_upload_admission", work)
    listing = stream_table(spark, root, "upload_files", max_files_per_trigger)
    schema = landing.admission(listing).select(*landing.ADMISSION_COLUMNS).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        decided = landing.admission(batch).select(*landing.ADMISSION_COLUMNS, "modified_at")
        _add_new(decided.where("accepted"), f"{work}/admitted", "file_id", "modified_at")
        _add_new(decided.where(~F.col("accepted")), f"{work}/quarantine", "file_id", "modified_at")

    writer = listing.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    query = _run(writer, once)
    if query is not None:
        return query
    parts = [_stored(spark, f"{work}/{side}", schema) for side in ("admitted", "quarantine")]
    return parts[0].unionByName(parts[1]).select(*landing.ADMISSION_COLUMNS)


def stream_observation_ingest(
    spark: SparkSession, root: str, work: str | None = None, once: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame | StreamingQuery:
    """Ingest observations into a table keyed by ``obs_id``, one row per id, whatever arrives again."""
    work = _work(spark, "stream_observation_ingest", work)
    rows = stream_table(spark, root, "observations", max_files_per_trigger)
    writer = (
        rows.writeStream.foreachBatch(lambda batch, _: _add_new(batch, f"{work}/table", "obs_id", "ingested_at"))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    query = _run(writer, once)
    if query is not None:
        return query
    return _stored(spark, f"{work}/table", rows.schema)


def stream_missing_counts(
    spark: SparkSession, root: str, work: str | None = None, once: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame | StreamingQuery:
    """Running missing-value counts per column of observations, every arriving row counted."""
    work = _work(spark, "stream_missing_counts", work)
    rows = stream_table(spark, root, "observations", max_files_per_trigger)
    fields = rows.schema.fields
    totals = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"_null_{i}") for i, f in enumerate(fields)],
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_epoch_writer(f"{work}/totals"))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    query = _run(writer, once)
    if query is not None:
        return query
    latest = _latest_epoch(spark, f"{work}/totals")
    return latest.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_null_{i}").alias("null_count"),
                        percentage(F.col(f"_null_{i}"), F.col("_rows")).alias("null_percentage"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def stream_daily_rollup(
    spark: SparkSession, root: str, work: str | None = None, once: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame | StreamingQuery:
    """Daily total, average and count of amount, late rows updating their day whenever they arrive.

    The state holds one row per calendar day, so it is bounded by the calendar, not by the data.
    """
    work = _work(spark, "stream_daily_rollup", work)
    rows = stream_table(spark, root, "observations", max_files_per_trigger)
    date = parse_date_text(F.col("observed_on"))
    days = rows.select(
        F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day"), "amount"
    ).groupBy("year", "month", "day").agg(F.sum("amount").alias("_sum"), F.count("amount").alias("count"))
    writer = (
        days.writeStream.outputMode("complete")
        .foreachBatch(_epoch_writer(f"{work}/days"))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    query = _run(writer, once)
    if query is not None:
        return query
    latest = _latest_epoch(spark, f"{work}/days")
    total = F.coalesce(F.col("_sum"), F.lit(0).cast(latest.schema["_sum"].dataType))
    return latest.select(
        "year", "month", "day", total.alias("total"),
        F.try_divide(total.cast("double"), F.col("count")).alias("average"), "count",
    )


def stream_item_counts(
    spark: SparkSession, root: str, work: str | None = None, once: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame | StreamingQuery:
    """Item popularity kept current as transactions arrive; a repeated ``txn_id`` adds nothing.

    Each transaction's basket is stored once, and the counts are derived from everything stored, so no
    id is kept in streaming state.
    """
    work = _work(spark, "stream_item_counts", work)
    txns = stream_table(spark, root, "transactions", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        _add_new(patterns.to_baskets(batch, keep=["txn_at"]), f"{work}/baskets", "txn_id", "txn_at")

    writer = txns.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    query = _run(writer, once)
    if query is not None:
        return query
    stored = spark.read.schema("txn_id bigint, basket array<string>").parquet(f"{work}/baskets")
    return patterns.item_frequency(stored)


def stream_scaling_metrics(
    spark: SparkSession, root: str, work: str | None = None, once: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame | StreamingQuery:
    """Speedups of runs as they arrive; a baseline arriving after later runs re-bases them.

    Each run is stored once by its ``run_id``; the metrics are derived from everything stored, so a late baseline updates every run of its test.
    """
    work = _work(spark, "stream_scaling_metrics", work)
    runs = stream_table(spark, root, "perf_runs", max_files_per_trigger)
    writer = (
        runs.writeStream.foreachBatch(lambda batch, _: _add_new(batch, f"{work}/runs", "run_id", "started_at"))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    query = _run(writer, once)
    if query is not None:
        return query
    stored = _stored(spark, f"{work}/runs", runs.schema)
    return scaling.scaling_metrics(stored).select(*scaling.METRIC_COLUMNS)


def stream_dataset_quality(
    spark: SparkSession, root: str, work: str | None = None, once: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame | StreamingQuery:
    """Quality of every dataset as observations arrive; every row counts, but an id counts once as distinct.

    Each batch stores its tallies per dataset and id, and :func:`current_dataset_quality` derives the
    report from all that is stored. A replayed batch rewrites its own tallies.
    """
    work = _work(spark, "stream_dataset_quality", work)
    rows = stream_table(spark, root, "observations", max_files_per_trigger)
    store = _batches_writer(f"{work}/tallies")
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: store(quality.id_tallies(batch), batch_id)).option(
        "checkpointLocation", f"{work}/checkpoint"
    )
    query = _run(writer, once)
    return query if query is not None else current_dataset_quality(spark, root, work)


def current_dataset_quality(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The quality report of everything that the stream with this ``work`` folder has taken in so far."""
    tallies = quality.merged_tallies(spark.read.parquet(f"{work}/tallies"))
    return quality.quality_of_tallies(tallies, read_table(spark, root, "datasets"))


def _saved_model(spark: SparkSession, work: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model of a job, fitted and saved at its first start and loaded from there ever after.

    Its path is noted only when it is saved whole, so a start that was cut short fits it again.
    """
    note = f"{work}/model_path"
    noted = spark.read.schema("path string").parquet(note).first() if path_exists(spark, note) else None
    path = noted["path"] if noted else f"{work}/models/{uuid.uuid4().hex}"
    if not noted:
        fit().write().save(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(note)
    return PipelineModel.load(path)


def stream_scoring_job(
    spark: SparkSession, root: str, work: str | None = None, once: bool = True, max_files_per_trigger: int | None = None,
    cutoff: str = "2024-01-01 00:00:00",
) -> DataFrame | StreamingQuery:
    """Score observations as they arrive with the regression fitted on those that arrived before ``cutoff``.

    The model is fitted and saved when the job first starts; later rows never change it. Each ``obs_id``
    is scored once. Rows that lack a feature go to the quarantine table; the label may be missing.
    """
    work = _work(spark, "stream_scoring", work)
    model = _saved_model(spark, work, lambda: models.fit_on_past(spark, root, cutoff))
    arriving = stream_table(spark, root, "observations", max_files_per_trigger)
    arriving = arriving.where(F.col("ingested_at") >= F.lit(cutoff).cast("timestamp_ntz"))

    def write(batch: DataFrame, batch_id: int) -> None:
        complete = usable(batch, models.NUMERIC)
        scored = model.transform(batch.where(complete))
        _add_new(scored.select("obs_id", "dataset_id", "ingested_at", "y", "prediction"), f"{work}/scored", "obs_id", "ingested_at")
        _add_new(batch.where(~complete), f"{work}/quarantine", "obs_id", "ingested_at")

    writer = arriving.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    query = _run(writer, once)
    if query is not None:
        return query
    return spark.read.parquet(f"{work}/scored").select("obs_id", "dataset_id", "y", "prediction")
