"""Reports over uploaded file contents: delimited text, JSON bodies and workbooks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import landing, upload_models, uploads
from tablelens.session import job_dir, results_root, shared_dir
from tablelens.sources import delimited, json_bodies, workbooks
from tablelens.sources.sinks import free_moment, sink_json
from tablelens.sources.tables import read_table


def _parsed(spark: SparkSession, root: str, extensions: list[str], reuse: bool = False) -> tuple[DataFrame, DataFrame]:
    files = delimited.delimited_files(read_table(spark, root, "upload_files"), extensions)
    if reuse:
        # Several reports read the parsed records: write them once to the shared checkpoint folder,
        # which also cuts the lineage and survives the loss of an executor.
        shared_dir(spark)
    return delimited.parse_delimited(files, read_table(spark, root, "upload_lines"), materialize=reuse)


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every uploaded ``.csv`` file under its own header."""
    headers, records = _parsed(spark, root, ["csv"])
    return delimited.cells(headers, records).drop("separator")


def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every uploaded ``.txt`` file, tab-separated unless the header has only commas."""
    headers, records = _parsed(spark, root, ["txt"])
    return delimited.cells(headers, records)


def _described(spark: SparkSession, root: str):
    headers, records = _parsed(spark, root, ["csv", "txt"], reuse=True)
    cells = delimited.cells(headers, records)
    types = uploads.column_types(headers, cells)
    return headers, records, cells, types


def infer_upload_schema(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type of every column of every parsed delimited upload."""
    return _described(spark, root)[3]


def table_info(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, names, types and missing cells of every parsed delimited upload."""
    headers, records, _, types = _described(spark, root)
    return uploads.table_info(headers, records, types)


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ten data records of every parsed delimited upload."""
    headers, records = _parsed(spark, root, ["csv", "txt"])
    return uploads.preview(headers, records, n)


def scan_json(spark: SparkSession, root: str) -> DataFrame:
    """Records and fields of every uploaded JSON body, with its layout."""
    return json_bodies.json_cells(read_table(spark, root, "upload_json")).drop("field_no")


def scan_xlsx(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every uploaded workbook's first sheet under its own header; unreadable files keep one row."""
    return workbooks.workbook_cells(workbooks.workbook_records(read_table(spark, root, "upload_blobs")))


def _admitted_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Header and records of the admitted workbooks, decoded once and stored in the shared folder."""
    admitted = landing.admission(read_table(spark, root, "upload_files")).where("accepted AND extension IN ('xlsx', 'xls')")
    books = read_table(spark, root, "upload_blobs").join(admitted.select("file_id"), "file_id", "left_semi")
    shared_dir(spark)
    return workbooks.workbook_records(books).checkpoint()


def _loads(spark: SparkSession, root: str, described: tuple | None = None, books: DataFrame | None = None) -> DataFrame:
    admitted = landing.admission(read_table(spark, root, "upload_files"))
    headers, records, _, types = described or _described(spark, root)
    info = uploads.table_info(headers, records, types)
    layouts = json_bodies.json_layouts(read_table(spark, root, "upload_json"))
    return uploads.load_status(admitted, info, layouts, books)


def load_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Load status, rows and columns of every admitted upload, read by its extension's reader."""
    return _loads(spark, root)


def validate_table(spark: SparkSession, root: str) -> DataFrame:
    """Whether each loaded upload is usable: not empty, at least 10 rows and 2 columns."""
    return uploads.validate(_loads(spark, root))


def profile_uploads(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """Profile every column of each admitted, valid delimited upload and save one report per file.

    Admission and validation come first; files that fail validation are saved as a report of
    reasons instead of being profiled.
    """
    listing = read_table(spark, root, "upload_files")
    admitted = landing.admission(listing).where("accepted AND extension IN ('csv', 'txt')").select("file_id")
    headers, records, cells, types = _described(spark, root)
    info = uploads.table_info(headers, records, types)
    checked = uploads.validate(info.join(admitted, "file_id", "left_semi").withColumn("status", F.lit("loaded")))
    out = results or results_root(spark)
    at = free_moment(spark, out, "upload_validation", "upload_profile")
    # Files that fail validation are reported with their reason and not profiled.
    sink_json(checked.where(~F.col("is_valid")), out, "upload_validation", at)
    valid = checked.where("is_valid").select("file_id")
    profile = uploads.profile_cells(
        cells.join(valid, "file_id", "left_semi"), types.join(valid, "file_id", "left_semi"), info
    ).checkpoint()
    sink_json(profile, out, "upload_profile", at, per="file_id")
    return profile


def _intake(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What became of every uploaded file, with the cells of the delimited uploads and the records of the workbooks."""
    described, books = _described(spark, root), _admitted_workbooks(spark, root)
    loads = _loads(spark, root, described, uploads.workbook_info(books))
    outcome = uploads.intake(landing.admission(read_table(spark, root, "upload_files")), loads)
    return outcome.checkpoint(), described[2], books


def upload_intake_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit, load and validate every uploaded file of any format, and tell what became of each.

    Files that are ready and files that are set aside, with status and reason, go to two tables in a new
    folder under ``out`` (by default under the shared folder). Returns both, read back.
    """
    out = f"{out.rstrip('/')}/{uuid.uuid4().hex}" if out else job_dir(spark, "upload_intake")
    outcome, _, _ = _intake(spark, root)
    outcome.where("status = 'ready'").write.parquet(f"{out}/ready")
    outcome.where("status <> 'ready'").write.parquet(f"{out}/set_aside")
    return spark.read.schema(outcome.schema).parquet(f"{out}/ready", f"{out}/set_aside")


def upload_bytes_profile(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """Profile every column of each admitted, valid workbook and save one report per file.

    Unreadable and invalid workbooks are saved as a report of reasons instead of being profiled.
    """
    records = _admitted_workbooks(spark, root)
    info = uploads.workbook_info(records)
    reason = F.when(~F.col("readable"), F.lit("Not a readable workbook")).otherwise(uploads.failed_check())
    checked = info.withColumn("reason", reason)
    out = results or results_root(spark)
    at = free_moment(spark, out, "workbook_validation", "workbook_profile")
    sink_json(checked.where("reason IS NOT NULL").select("file_id", "reason"), out, "workbook_validation", at)
    valid = records.join(checked.where("reason IS NULL").select("file_id"), "file_id", "left_semi")
    cells = workbooks.workbook_cells(valid)
    types = uploads.column_types(valid.where("record_no = 0").select("file_id", "columns"), cells)
    # Stored whole: reading back very many small reports takes longer than writing them.
    profile = uploads.profile_cells(cells, types, info).checkpoint()
    sink_json(profile, out, "workbook_profile", at, per="file_id")
    return profile


def upload_regression_job(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """Fit the default regression to every usable uploaded file of any format and test it on a fifth of its records.

    Files are admitted and validated first. The first numeric column is the label, the next three are
    features. Coefficients and metrics are saved as one run-stamped JSON report per file.
    """
    outcome, delimited_cells, books = _intake(spark, root)
    ready = outcome.where("status = 'ready'")
    bodies = json_bodies.json_cells(read_table(spark, root, "upload_json")).withColumnsRenamed(
        {"field_no": "column_no", "field": "column_name"}
    )
    # A file counts in the format of its extension only.
    formats = {("csv", "txt"): delimited_cells, ("xlsx", "xls"): workbooks.workbook_cells(books), ("json",): bodies}
    columns = ["file_id", "record_no", "column_no", "column_name", "value"]
    parts = [
        cells.join(ready.where(F.col("extension").isin(*kinds)).select("file_id"), "file_id", "left_semi").select(*columns)
        for kinds, cells in formats.items()
    ]
    # Written once: types, fits and tests all read the cells.
    cells = parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint()
    fits = upload_models.fit_files(ready.select("file_id", "num_rows"), cells).checkpoint()
    sink_json(fits, results or results_root(spark), "upload_regression", per="file_id")
    return fits.drop("intercept", "coefficients")
