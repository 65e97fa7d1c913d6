"""Reports over the ``upload_files`` listing of the landing folders."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import landing
from tablelens.session import job_dir
from tablelens.sources.tables import read_table


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_files")


def _admitted(spark: SparkSession, root: str) -> DataFrame:
    return landing.admission(_listing(spark, root))


def admission_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Admission decision for every distinct uploaded file, without writing anything."""
    return _admitted(spark, root).select(*landing.ADMISSION_COLUMNS)


def upload_admission(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide admission of every distinct upload and write the admitted and quarantine tables.

    The listing is read with its declared schema. Every run writes both tables whole to a new folder
    under ``out`` (by default under the shared folder), so a rerun yields the same tables and leaves
    earlier results readable. Returns the decisions read back from the two tables.
    """
    out = f"{out.rstrip('/')}/{uuid.uuid4().hex}" if out else job_dir(spark, "upload_admission")
    decided = admission_decisions(spark, root)
    decided.where("accepted").write.parquet(f"{out}/admitted")
    decided.where(~F.col("accepted")).write.parquet(f"{out}/quarantine")
    tables = [spark.read.schema(decided.schema).parquet(f"{out}/{side}") for side in ("admitted", "quarantine")]
    return tables[0].unionByName(tables[1])


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The uploads folder newest first, with size labels."""
    return landing.manifest(_listing(spark, root), "uploads")


def result_listing(spark: SparkSession, root: str) -> DataFrame:
    """Saved ``.json`` results newest first, with their kind."""
    return landing.result_listing(_listing(spark, root))


def stale_files(
    spark: SparkSession, root: str, as_of: _dt.datetime | str = "2025-01-01 00:00:00", days: int = 7, out: str | None = None
) -> DataFrame:
    """Files of both folders older than the retention period; the paths to remove are written as text.

    The list goes to a new folder per run (``out`` or one under the shared folder) for housekeeping
    to act on; nothing is deleted here.
    """
    stale = landing.stale_files(_listing(spark, root), as_of, days)
    stale.select("path").write.mode("errorifexists").text(out or f"{job_dir(spark, 'stale_files')}/paths")
    return stale


def upload_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded files and bytes per day and extension, with admitted counts."""
    return landing.upload_volume_daily(_admitted(spark, root))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected uploads per reason and extension."""
    return landing.rejection_summary(_admitted(spark, root))


def user_upload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Uploads per user."""
    return landing.user_upload_summary(_admitted(spark, root))


def file_lineage_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trace every file from landing to use, so that housekeeping spares files in use and broken links show.

    Every run writes the lineage, and the files that are used but not listed as broken links, to a new
    folder under ``out`` (by default under the shared folder). Returns the lineage, read back.
    """
    out = f"{out.rstrip('/')}/{uuid.uuid4().hex}" if out else job_dir(spark, "file_lineage")
    contents = [read_table(spark, root, name) for name in ("upload_lines", "upload_json", "upload_blobs")]
    tables = [read_table(spark, root, name) for name in ("datasets", "observations", "perf_runs")]
    lineage = landing.file_lineage(read_table(spark, root, "upload_files"), contents, *tables)
    lineage.write.parquet(f"{out}/lineage")
    lineage = spark.read.schema(lineage.schema).parquet(f"{out}/lineage")
    lineage.where("NOT listed AND datasets + observations + tests > 0").drop("listed").write.parquet(f"{out}/broken_links")
    return lineage.drop("listed")
