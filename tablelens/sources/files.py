"""Readers for data files on disk or object storage, and listings of landing folders.

Every reader returns a DataFrame; ``load_table`` picks one by the lower-cased extension. Readers
work on a single file or a folder of files of one format. Multi-line JSON documents and
spreadsheets are parsed one file per task, since a file cannot be split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.text import file_extension, size_label
from tablelens.sources.json_bodies import _decoder
from tablelens.sources.workbooks import workbook_records


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ",",
    schema: T.StructType | str | None = None,
    multi_line: bool = True,
    null_value: str | None = None,
) -> DataFrame:
    """CSV with a header row; types are inferred unless ``schema`` is given.

    Doubled quotes inside quoted fields are decoded (``escape='"'``) and quoted fields may span
    lines. ``null_value`` names a text, such as ``NA``, to read as null.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, **options) -> DataFrame:
    """Tab-separated text, read again as comma-separated when the tab header gives one column with a comma."""
    df = read_csv(spark, path, sep="\t", **options)
    if len(df.columns) == 1 and "," in df.columns[0]:
        return read_csv(spark, path, sep=",", **options)
    return df


def json_cells(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON files in any layout as ``path, layout, record_no, field, value`` (text values)."""
    decode = _decoder()
    docs = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), F.col("value").alias("body"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for p, body in zip(batch["path"], batch["body"]):
                layout, rows = decode(body)
                if layout == "invalid":
                    out.append((p, layout, None, None, None))
                else:
                    out += [(p, layout, r, f, v) for r, f, v in rows]
            yield pd.DataFrame(out, columns=["path", "layout", "record_no", "field", "value"]).astype({"record_no": "Int32"})

    return docs.mapInPandas(run, "path string, layout string, record_no int, field string, value string")


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON as a table: an array of records, a column -> row index -> value object, or JSON Lines.

    Arrays of records and JSON Lines use Spark's JSON reader with its type inference; the
    column-oriented layout is pivoted from the decoded cells, with text values. A file that is not
    valid JSON in any layout is an error.
    """
    layouts = {r.layout for r in json_cells(spark, path).select("layout").distinct().collect()}
    if "invalid" in layouts:
        raise ValueError(f"{path} holds a document that is not valid JSON in any supported layout")
    if layouts == {"records"}:
        return spark.read.option("multiLine", True).json(path)
    if layouts == {"lines"}:
        return spark.read.json(path)
    cells = json_cells(spark, path)
    fields = [r.field for r in cells.select("field").distinct().orderBy("field").collect()]
    return cells.groupBy("path", "record_no").pivot("field", fields).agg(F.first("value")).orderBy("path", "record_no")


def xlsx_records(spark: SparkSession, path: str) -> DataFrame:
    """Header and records of each workbook's first sheet: ``path, record_no, columns, fields`` (text values)."""
    books = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(path)
    return workbook_records(books.select("path", "content"), "path")


def read_xlsx(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet of a workbook, or of a folder of workbooks with one header, as a table of text.

    Columns are told apart by position: a repeated or empty header name gets its column number added.
    """
    records = xlsx_records(spark, path)
    headers = records.where("record_no IS NULL OR record_no = 0").select("columns").distinct().take(2)
    if len(headers) != 1 or headers[0]["columns"] is None:
        raise ValueError(f"{path} holds no workbook, a damaged one, or workbooks with different headers")
    names: list[str] = []
    for number, name in enumerate(headers[0]["columns"], 1):
        label = name or f"column_{number}"
        while label in names:
            label = f"{label}_{number}"
        names.append(label)
    return records.where("record_no > 0").select(*[F.col("fields")[i].alias(n) for i, n in enumerate(names)])


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with the reader its lower-cased extension names: csv, txt, json, xlsx or parquet."""
    ext = path.rstrip("/").rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    readers = {"csv": read_csv, "txt": read_delimited, "json": read_json, "xlsx": read_xlsx}
    if ext in readers:
        return readers[ext](spark, path)
    if ext == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"no reader for extension {ext!r} of {path}")


def list_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """A listing of a folder, newest first: ``name``, ``path``, ``size_bytes``, ``modified_at``, ``size_label``.

    Only file metadata is read. The binary-file source skips empty files and names starting with
    ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.option("recursiveFileLookup", True).load(folder).select("path", "length", "modificationTime")
    return listing.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        size_label(F.col("length")).alias("size_label"),
    ).orderBy(F.desc("modified_at"), "path")


def admit_files(listing: DataFrame, allowed: list[str], max_bytes: int) -> DataFrame:
    """Admission of a :func:`list_files` listing by extension and size, with ``accepted`` and ``reason``."""
    ext = file_extension(F.col("name"))
    ext_ok = F.coalesce(ext.isin(allowed), F.lit(False))
    size_ok = F.col("size_bytes") <= F.lit(max_bytes)
    return listing.select(
        "*", ext.alias("extension"), (ext_ok & size_ok).alias("accepted"),
        F.when(~ext_ok, F.lit("unsupported_extension")).when(~size_ok, F.lit("too_large")).alias("reason"),
    )
