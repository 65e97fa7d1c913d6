"""Landing-zone listings: admission by extension and size, manifests, result listings, housekeeping.

A listing has one row per file (``file_id``, ``folder``, ``file_name``, ``path``, ``size_bytes``,
``modified_at``, ``user_id``). Producers may list a file twice; every report first keeps one row per
``file_id`` (a grouped de-duplication, pre-aggregated on each task).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.dates import whole_days_between
from tablelens.functions.stats import ratio
from tablelens.functions.text import file_extension, size_label
from tablelens.operators.prefix import global_rank

# Extensions accepted for upload, and the size limit in bytes (500 MiB).
ALLOWED_EXTENSIONS = ["csv", "json", "txt", "pdf", "xlsx", "xls"]
MAX_UPLOAD_BYTES = 524_288_000

# Saved results are named <YYYYmmdd_HHMMSS>_<kind>_results.json.
RESULT_NAME = r"^[0-9]{8}_[0-9]{6}_(.+)_results\.json$"


def distinct_files(listing: DataFrame) -> DataFrame:
    """One row per ``file_id``; rows that repeat a ``file_id`` are copies of one file."""
    return listing.dropDuplicates(["file_id"])


def admission(
    listing: DataFrame,
    allowed: list[str] | None = None,
    max_bytes: int = MAX_UPLOAD_BYTES,
    folder: str | None = "uploads",
) -> DataFrame:
    """Decide for each distinct file whether it is admitted.

    ``accepted`` is true when the lower-cased extension is allowed and the size is at most
    ``max_bytes``. ``reason`` is null when accepted, ``'unsupported_extension'`` when the extension
    fails (checked first), else ``'too_large'``. Keeps every listing column and adds ``extension``,
    ``accepted`` and ``reason``.
    """
    allowed = allowed if allowed is not None else ALLOWED_EXTENSIONS
    files = listing if folder is None else listing.where(F.col("folder") == folder)
    ext = file_extension(F.col("file_name"))
    ext_ok = F.coalesce(ext.isin(allowed), F.lit(False))
    size_ok = F.coalesce(F.col("size_bytes") <= F.lit(max_bytes), F.lit(False))
    return distinct_files(files).select(
        "*",
        ext.alias("extension"),
        (ext_ok & size_ok).alias("accepted"),
        F.when(~ext_ok, F.lit("unsupported_extension")).when(~size_ok, F.lit("too_large")).alias("reason"),
    )


ADMISSION_COLUMNS = ["file_id", "file_name", "extension", "size_bytes", "user_id", "accepted", "reason"]


def newest_first() -> list:
    """Sort order of listings: newest ``modified_at`` first, ties by ``file_id``."""
    return [F.desc("modified_at"), F.asc("file_id")]


def manifest(listing: DataFrame, folder: str = "uploads") -> DataFrame:
    """Files of one folder newest first, with a human-readable ``size_label`` and a ``rank``.

    The rank is a global ordering, computed by one range-partitioned sort.
    """
    files = distinct_files(listing.where(F.col("folder") == folder))
    labelled = files.select(
        "file_id", "file_name", "path", "size_bytes", "modified_at",
        size_label(F.col("size_bytes")).alias("size_label"),
    )
    return global_rank(labelled, newest_first()).withColumn("rank", F.col("rank").cast("int"))


def result_listing(listing: DataFrame, folder: str = "results", suffix: str = ".json") -> DataFrame:
    """Saved result files newest first, keeping names that end with ``suffix`` (case matters).

    ``result_kind`` is the kind in ``<YYYYmmdd_HHMMSS>_<kind>_results.json``, or null for other names.
    """
    files = distinct_files(listing.where((F.col("folder") == folder) & F.col("file_name").endswith(suffix)))
    kind = F.regexp_extract(F.col("file_name"), RESULT_NAME, 1)
    labelled = files.select(
        "file_id", "file_name", "path", "size_bytes", "modified_at",
        size_label(F.col("size_bytes")).alias("size_label"),
        F.when(kind != "", kind).alias("result_kind"),
    )
    return global_rank(labelled, newest_first()).select(
        "file_id", "file_name", "path", "size_bytes", "modified_at", "size_label", "rank", "result_kind"
    )


def stale_files(listing: DataFrame, as_of: _dt.datetime | str = "2025-01-01 00:00:00", days: int = 7) -> DataFrame:
    """Files in any folder modified strictly before ``as_of`` minus ``days`` whole days.

    ``age_days`` is the whole days from ``modified_at`` to ``as_of``, rounded down.
    """
    ref = F.lit(str(as_of)).cast("timestamp_ntz")
    cutoff = ref - F.expr(f"INTERVAL {int(days)} DAYS")
    files = distinct_files(listing.where(F.col("modified_at") < cutoff))
    return files.select(
        "file_id", "folder", "path", "modified_at",
        whole_days_between(F.col("modified_at"), ref).alias("age_days"),
    )


def upload_volume_daily(admitted: DataFrame) -> DataFrame:
    """Per calendar day of ``modified_at`` and extension: ``files``, ``total_bytes``, ``admitted``.

    Takes the rows of :func:`admission` (one per file).
    """
    return admitted.groupBy(F.to_date("modified_at").alias("day"), "extension").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if("accepted").alias("admitted"),
    )


def rejection_summary(admitted: DataFrame) -> DataFrame:
    """Per rejection reason and extension: ``files``, ``total_bytes`` and ``largest_bytes``."""
    return (
        admitted.where(~F.col("accepted"))
        .groupBy("reason", "extension")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
    )


def user_upload_summary(admitted: DataFrame) -> DataFrame:
    """Per user: ``files``, ``total_bytes``, ``admitted``, ``admitted_share`` and ``last_upload``."""
    return admitted.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if("accepted").alias("admitted"),
        ratio(F.count_if("accepted"), F.count(F.lit(1))).alias("admitted_share"),
        F.max("modified_at").alias("last_upload"),
    )


def file_lineage(
    listing: DataFrame, contents: list[DataFrame], datasets: DataFrame, observations: DataFrame, runs: DataFrame
) -> DataFrame:
    """Every file id with its listing, whether its content is stored, and what uses it.

    ``listed`` and ``stored`` tell whether ``listing`` and any of ``contents`` have the file;
    ``datasets``, ``observations`` and ``tests`` count what refers to it, repeats once. A file that
    many rows refer to is counted in two steps: distinct references first, then references per file.
    """

    def references(rows: DataFrame, kind: str, file: str, by: str | None = None) -> DataFrame:
        by = F.col(by) if by else F.lit(None)
        return rows.select(F.col(file).alias("file_id"), F.lit(kind).alias("_kind"), by.cast("bigint").alias("_by"))

    used = references(datasets, "dataset", "file_id", "dataset_id")
    used = used.unionByName(references(observations, "observation", "file_id", "obs_id"))
    used = used.unionByName(references(runs, "test", "input_file_id", "job_id"))
    for content in contents:
        used = used.unionByName(references(content, "content", "file_id"))
    listed = distinct_files(listing).select("file_id", "file_name", "folder", F.lit("listing").alias("_kind"))
    every = used.distinct().unionByName(listed, allowMissingColumns=True).where(F.col("file_id").isNotNull())
    count = lambda kind: F.count_if((F.col("_kind") == kind) & F.col("_by").isNotNull())
    return every.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("folder").alias("folder"),
        F.bool_or(F.col("_kind") == "listing").alias("listed"),
        F.bool_or(F.col("_kind") == "content").alias("stored"),
        count("dataset").alias("datasets"),
        count("observation").alias("observations"),
        count("test").alias("tests"),
    )
