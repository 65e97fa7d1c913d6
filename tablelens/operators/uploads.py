"""Describe parsed uploads: inferred column types, table info, previews, load status, validation, profiles.

Inputs are the outputs of :mod:`tablelens.sources.delimited` (headers, records and their cells) and
:mod:`tablelens.sources.json_bodies`. Everything is a grouped aggregate per file and column, built in
two steps where distinct values are needed, so one very large file is combined on many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.stats import percentage

# Candidate types, in the order they are tried: the first that fits every non-null value wins.
TYPE_ORDER = ["int", "bigint", "double", "boolean", "date"]

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MIN_ROWS = 10
MIN_COLUMNS = 2


def fits(value: Column) -> dict[str, Column]:
    """For each candidate type, whether a non-null text value fits it."""
    return {
        "int": value.rlike(INTEGER_TEXT) & value.try_cast("int").isNotNull(),
        "bigint": value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DECIMAL_TEXT),
        "boolean": F.lower(value).isin("true", "false"),
        "date": value.rlike(DATE_TEXT) & F.try_to_date(value, "yyyy-MM-dd").isNotNull(),
    }


def infer_types(cells: DataFrame) -> DataFrame:
    """Per file and column: ``column_name``, ``inferred_type`` and ``non_null`` values."""
    tests = fits(F.col("value"))
    grouped = cells.groupBy("file_id", "column_no", "column_name").agg(
        F.count("value").alias("non_null"),
        *[F.bool_and(F.when(F.col("value").isNotNull(), tests[t])).alias(f"_{t}") for t in TYPE_ORDER],
    )
    inferred = F.lit("string")
    for t in reversed(TYPE_ORDER):
        inferred = F.when(F.coalesce(F.col(f"_{t}"), F.lit(False)), F.lit(t)).otherwise(inferred)
    return grouped.select("file_id", "column_no", "column_name", inferred.alias("inferred_type"), "non_null")


def column_types(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Inferred type of every header column, header-only files included (their columns are ``string``)."""
    columns = headers.select("file_id", F.posexplode("columns").alias("_pos", "column_name")).select(
        "file_id", (F.col("_pos") + 1).cast("int").alias("column_no"), "column_name"
    )
    types = infer_types(cells).select("file_id", "column_no", "inferred_type", "non_null")
    return columns.join(types, ["file_id", "column_no"], "left").select(
        "file_id", "column_no", "column_name",
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
    )


def table_info(headers: DataFrame, records: DataFrame, types: DataFrame) -> DataFrame:
    """Per file: ``num_rows``, ``num_columns``, ``column_names``, ``column_types`` and ``has_missing``.

    A cell is missing when its field is null or absent from a short record.
    """
    width = F.size("columns")
    per_record = records.join(headers.select("file_id", F.size("columns").alias("_width")), "file_id").select(
        "file_id",
        (
            (F.size("fields") < F.col("_width"))
            | F.exists(F.slice("fields", 1, F.col("_width")), lambda v: v.isNull())
        ).alias("_missing"),
    )
    counts = per_record.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("num_rows"), F.bool_or("_missing").alias("has_missing")
    )
    ordered = types.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("column_no", "inferred_type"))), lambda x: x["inferred_type"]).alias(
            "column_types"
        )
    )
    return (
        headers.join(counts, "file_id", "left")
        .join(ordered, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
            width.cast("int").alias("num_columns"),
            F.col("columns").alias("column_names"),
            "column_types",
            F.coalesce("has_missing", F.lit(False)).alias("has_missing"),
        )
    )


def preview(headers: DataFrame, records: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` data records of each file, cells in header order (short records padded with nulls)."""
    first = records.where(F.col("record_no") <= n).join(headers.select("file_id", F.size("columns").alias("_w")), "file_id")
    values = F.transform(F.sequence(F.lit(0), F.col("_w") - 1), lambda i: F.get(F.col("fields"), i))
    return first.select("file_id", "record_no", F.when(F.col("_w") > 0, values).otherwise(F.array().cast("array<string>")).alias("values"))


def workbook_info(records: DataFrame) -> DataFrame:
    """Per workbook: ``readable``, ``num_rows`` (data records) and ``num_columns`` (header columns)."""
    return records.groupBy("file_id").agg(
        F.count("record_no").cast("boolean").alias("readable"),
        F.count_if(F.col("record_no") > 0).alias("num_rows"),
        F.max(F.size("columns")).cast("int").alias("num_columns"),
    )


def load_status(
    admitted: DataFrame, delimited_info: DataFrame, json_info: DataFrame, workbooks: DataFrame | None = None
) -> DataFrame:
    """Per admitted file: ``format`` (extension), ``status``, ``num_rows`` and ``num_columns``.

    ``loaded`` for content that its format's reader could parse, ``unreadable`` for invalid JSON and
    damaged workbooks, ``no_content`` for files without stored content, ``unsupported`` for pdf.
    Without ``workbooks`` (from :func:`workbook_info`) spreadsheets count as files without content.
    """
    files = admitted.where("accepted").select("file_id", F.col("extension").alias("format"))
    found = delimited_info.select(
        "file_id", F.array(F.lit("csv"), F.lit("txt")).alias("_formats"), F.lit(True).alias("_readable"), "num_rows", "num_columns"
    ).unionByName(
        json_info.select(
            "file_id", F.array(F.lit("json")).alias("_formats"), (F.col("layout") != "invalid").alias("_readable"),
            "num_rows", "num_columns",
        )
    )
    if workbooks is not None:
        found = found.unionByName(
            workbooks.select(
                "file_id", F.array(F.lit("xlsx"), F.lit("xls")).alias("_formats"), F.col("readable").alias("_readable"),
                "num_rows", "num_columns",
            )
        )
    content = found.select("file_id", F.explode("_formats").alias("format"), "_readable", "num_rows", "num_columns")
    status = (
        F.when(F.col("format") == "pdf", F.lit("unsupported"))
        .when(F.col("_readable").isNull(), F.lit("no_content"))
        .when(F.col("_readable"), F.lit("loaded"))
        .otherwise(F.lit("unreadable"))
    )
    return files.join(content, ["file_id", "format"], "left").select(
        "file_id", "format", status.alias("status"),
        F.when(F.col("_readable"), F.col("num_rows")).cast("bigint").alias("num_rows"),
        F.when(F.col("_readable"), F.col("num_columns")).cast("int").alias("num_columns"),
    )


def failed_check(min_rows: int = MIN_ROWS, min_columns: int = MIN_COLUMNS) -> Column:
    """The first check that a file with ``num_rows`` and ``num_columns`` fails, or null."""
    rows, cols = F.col("num_rows"), F.col("num_columns")
    return (
        F.when((rows == 0) | (cols == 0), F.lit("Dataset is empty"))
        .when(rows < min_rows, F.lit(f"Dataset too small (minimum {min_rows} rows required)"))
        .when(cols < min_columns, F.lit(f"Dataset must have at least {min_columns} columns"))
    )


def validate(loaded: DataFrame, min_rows: int = MIN_ROWS, min_columns: int = MIN_COLUMNS) -> DataFrame:
    """Per loaded file: ``is_valid`` and the first failing ``reason``."""
    reason = failed_check(min_rows, min_columns)
    return loaded.where(F.col("status") == "loaded").select("file_id", reason.isNull().alias("is_valid"), reason.alias("reason"))


def intake(admission: DataFrame, loads: DataFrame) -> DataFrame:
    """What became of every uploaded file: ``extension``, ``status``, ``reason``, ``num_rows``, ``num_columns``.

    ``status`` is ``rejected`` for files not admitted, ``invalid`` for loaded files that fail a check,
    ``ready`` for those that pass, and otherwise the load status.
    """
    files = admission.select("file_id", "extension", F.col("reason").alias("_rejection"))
    failure = F.when(F.col("status") == "loaded", failed_check())
    status = (
        F.when(F.col("_rejection").isNotNull(), F.lit("rejected"))
        .when(failure.isNotNull(), F.lit("invalid"))
        .when(F.col("status") == "loaded", F.lit("ready"))
        .otherwise(F.col("status"))
    )
    return files.join(loads.drop("format"), "file_id", "left").select(
        "file_id", "extension", status.alias("status"), F.coalesce("_rejection", failure).alias("reason"),
        "num_rows", "num_columns",
    )


def typed_value(value: Column, inferred: Column) -> Column:
    """A cell's value normalised by its column's inferred type, as text for distinct counting."""
    return (
        F.when(inferred.isin("int", "bigint"), value.try_cast("bigint").cast("string"))
        .when(inferred == "double", (value.try_cast("double") + F.lit(0.0)).cast("string"))
        .when(inferred == "boolean", F.lower(value))
        .when(inferred == "date", F.try_to_date(value, "yyyy-MM-dd").cast("string"))
        .otherwise(value)
    )


def profile_cells(cells: DataFrame, types: DataFrame, info: DataFrame) -> DataFrame:
    """Per file and column: nulls, distinct values (null as one value) and numeric summaries.

    Numeric summaries are for ``int``, ``bigint`` and ``double`` columns; they are null otherwise.
    """
    typed = cells.join(types.select("file_id", "column_no", "inferred_type"), ["file_id", "column_no"]).select(
        "file_id", "column_no", "inferred_type", typed_value(F.col("value"), F.col("inferred_type")).alias("_v"),
        F.when(F.col("inferred_type").isin("int", "bigint", "double"), F.col("value").try_cast("double")).alias("_x"),
    )
    stats = typed.groupBy("file_id", "column_no").agg(
        F.count_if(F.col("_v").isNull()).alias("null_count"),
        F.min("_x").alias("min"), F.max("_x").alias("max"),
        F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("std"),
    )
    distinct = typed.select("file_id", "column_no", "_v").distinct().groupBy("file_id", "column_no").agg(
        F.count(F.lit(1)).alias("unique_values")
    )
    per_column = stats.join(distinct, ["file_id", "column_no"])
    rows = info.select("file_id", F.col("num_rows").alias("_rows"))
    numeric = F.col("inferred_type").isin("int", "bigint", "double")
    return (
        types.join(per_column, ["file_id", "column_no"], "left")
        .join(rows, "file_id")
        .select(
            "file_id", "column_no", "column_name", "inferred_type",
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            percentage(F.coalesce("null_count", F.lit(0)), F.col("_rows")).alias("null_percentage"),
            F.coalesce("unique_values", F.lit(0)).cast("bigint").alias("unique_values"),
            F.when(numeric, F.col("min")).alias("min"),
            F.when(numeric, F.col("max")).alias("max"),
            F.when(numeric, F.col("mean")).alias("mean"),
            F.when(numeric, F.col("std")).alias("std"),
        )
    )
