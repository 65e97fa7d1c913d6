"""Read the first sheet of xlsx workbooks from their bytes, one row per record.

Row 1 is the header, up to its last filled cell; the rows below it, up to the last filled one, are the
records. Values are text: numbers as plain decimals, formatted dates as ``yyyy-MM-dd``, with a time of
day unless it is midnight. Empty cells, empty text and errors are null.

Spark has no spreadsheet source, so tasks unpack the files and pass on the stored cells: row, type, number
format and text. What these mean, and which records they make up, is worked out with Spark expressions. A
sheet is read to its end before any row is passed on, so a damaged file gives no half-read records; one too long
to hold is then read again, row by row. A workbook can't be split, and its table of shared texts is held in
memory. Small files can take long to read, so they are dealt out over tasks by number, not by size.
"""

from __future__ import annotations

import io
import posixpath
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from math import isfinite

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.skew import deal_out

# Number formats that show a date or time and that workbooks use without defining them.
DATE_FORMATS = [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
#: Size of the largest sheet that the format allows.
MOST_ROWS, MOST_COLUMNS = 1_048_576, 16_384
BATCH_ROWS = 5_000
#: A number of at most 15 digits without needless zeros, which is already its own shortest text.
SHORTEST = r"^(?=.{1,15}\z)-?(?:0|[1-9][0-9]*)(?:\.[0-9]*[1-9])?\z"
_CELL = "struct<kind:string,format:string,stored:string>"
_MALFORMED = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, TypeError, AttributeError, StopIteration,
    OverflowError, RuntimeError,
)


def _text_of(node: ET.Element) -> str:
    """Plain text, or the runs of text in mixed fonts; phonetic hints are left out."""
    return "".join(t.text or "" for t in node.findall("{*}t") + node.findall("{*}r/{*}t"))


class _Workbook:
    """The parts of a workbook that its first sheet refers to."""

    def __init__(self, content: bytes):
        self.files = zipfile.ZipFile(io.BytesIO(content))
        book = ET.fromstring(self.files.read("xl/workbook.xml"))
        properties = book.find("{*}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        link = next(v for k, v in book.find("{*}sheets/{*}sheet").attrib.items() if k.endswith("}id"))
        links = ET.fromstring(self.files.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in links}[link]
        self.sheet = posixpath.normpath(posixpath.join("xl", target)).lstrip("/")
        self.texts = [_text_of(t) for t in self._part("sharedStrings", "{*}si")]
        own = {f.get("numFmtId"): f.get("formatCode", "") for f in self._part("styles", "{*}numFmts/{*}numFmt")}
        # A format of the workbook's own is its code; another is known by its number.
        self.formats = [own.get(n := x.get("numFmtId", "0"), f"#{n}") for x in self._part("styles", "{*}cellXfs/{*}xf")]

    def _part(self, name: str, path: str) -> list[ET.Element]:
        name = f"xl/{name}.xml"
        return ET.fromstring(self.files.read(name)).findall(path) if name in self.files.namelist() else []

    def cell(self, node: ET.Element) -> tuple[str, str | None, str | None]:
        kind, stored = node.get("t", "n"), node.findtext("{*}v")
        if kind == "inlineStr":
            inline = node.find("{*}is")
            return kind, None, _text_of(inline) if inline is not None else None
        if kind == "s" and stored:
            return kind, None, self.texts[int(stored)]
        if kind == "n" and stored:
            style = int(node.get("s", "0"))
            if not isfinite(float(stored)):
                raise ValueError("not a number")
            return kind, self.formats[style] if style < len(self.formats) else None, stored.strip()
        return kind, None, stored

    def rows(self) -> Iterator[tuple[int, list]]:
        """Row numbers, ascending, with the cells of columns 1 up to the last one stored."""
        row_no = 0
        with self.files.open(self.sheet) as stream:
            for _, node in ET.iterparse(stream):
                if node.tag.rpartition("}")[2] != "row":
                    continue
                before, row_no = row_no, int(node.get("r", row_no + 1))
                cells: list = []
                for cell in node.findall("{*}c"):
                    column = len(cells) + 1
                    if cell.get("r"):
                        column = 0
                        for letter in cell.get("r").rstrip("0123456789"):
                            column = column * 26 + ord(letter) - 64
                    if not len(cells) < column <= MOST_COLUMNS:
                        raise ValueError("columns out of order")
                    cells += [None] * (column - len(cells) - 1) + [self.cell(cell)]
                if not before < row_no <= MOST_ROWS:
                    raise ValueError("rows out of order")
                node.clear()
                yield row_no, cells


def _stored_rows(content: bytes | None) -> Iterator[tuple[int | None, bool, list]]:
    """Row 0, which has no cells, and the rows of a workbook; for other content one row without a number."""
    try:
        book = _Workbook(content)
        rows = book.rows()
        held = list(islice(rows, BATCH_ROWS))
        longer = sum(1 for _ in rows) > 0
    except _MALFORMED:
        yield None, False, []
        return
    yield 0, book.from_1904, []
    for row_no, cells in book.rows() if longer else held:
        yield row_no, book.from_1904, cells


def plain_number(text: Column) -> Column:
    """A number's shortest text that reads back as the same double, without an exponent; below 1e-307 it may be longer."""
    number = text.try_cast("double")
    exact = [F.format_string(f"%.{digits}e", number) for digits in (14, 15, 16)]
    shortest = F.coalesce(*(F.when(e.cast("double") == number, e) for e in exact), exact[-1])
    digits = F.regexp_replace(F.regexp_extract(shortest, r"^-?([0-9.]+)", 1), r"[.]|\.?0+$", "")
    digits = F.when(digits == "", "0").otherwise(digits)
    power = F.regexp_extract(shortest, r"e(.*)$", 1).cast("int")
    plain = (
        F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
        .when(F.length(digits) <= power + 1, F.rpad(digits, power + 1, "0"))
        .otherwise(F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits))))
    )
    # Most numbers are stored in this form; working the text out takes many times as long as the look at it.
    return F.when(text.rlike(SHORTEST), text).otherwise(F.concat(F.when(shortest.startswith("-"), "-").otherwise(""), plain))


def shows_date(code: Column) -> Column:
    """Whether a number format has date or time parts outside quoted, escaped and bracketed text."""
    shown = F.regexp_replace(code, r'"[^"]*"|[\\_*].', "")
    shown = F.regexp_replace(shown, r"(?i)\[(?!h+\]|m+\]|s+\])[^\]]*\]", "")
    return code.isin([f"#{n}" for n in DATE_FORMATS]) | ~code.startswith("#") & F.substring_index(shown, ";", 1).rlike("(?i)[ymdhs]")


def date_text(text: Column, from_1904: Column) -> Column:
    """The day, and the time unless it is midnight, that a number of days stands for; null beyond the year 9999."""
    number = text.try_cast("double")
    seconds = F.floor(number * 86_400 + 0.5)
    # Day 60 of the 1900 calendar is a 29 February that never was; days before it count one less.
    first = F.when(from_1904, "1904-01-01").when(number >= 60, "1899-12-30").otherwise("1899-12-31").cast("date")
    day = F.date_add(first, F.floor(seconds / 86_400).cast("int")).cast("string")
    hour, minute, second = (F.floor(seconds % 86_400 / size) % 60 for size in (3600, 60, 1))
    time = F.when(seconds % 86_400 == 0, "").otherwise(F.format_string(" %02d:%02d:%02d", hour, minute, second))
    return F.when((number >= 0) & (number < 2_957_003), F.concat(day, time))


def _value(cell: Column, from_1904: Column) -> Column:
    kind, code, stored = cell["kind"], cell["format"], cell["stored"]
    value = (
        F.when(kind == "n", F.coalesce(F.when(shows_date(code), date_text(stored, from_1904)), plain_number(stored)))
        .when(kind == "b", F.when(F.trim(stored).isin("1", "true"), "true").otherwise("false"))
        .when(kind == "d", F.regexp_replace(F.replace(stored, F.lit("T"), F.lit(" ")), " 00:00:00$", ""))
        .when(kind != "e", stored)
    )
    return F.when(stored != "", value)


def workbook_records(books: DataFrame, key: str = "file_id") -> DataFrame:
    """Header and records of workbooks given as ``key`` and ``content`` (bytes).

    Returns ``key``, ``record_no``, ``columns`` (the header) and ``fields``. Record 0 is the header
    itself. Content that is no whole xlsx workbook gives one row with only ``key`` filled.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            (book, k, *row)
            for batch in batches
            for book, k, content in zip(batch["book"], batch[key], batch["content"])
            for row in _stored_rows(content)
        )
        while chunk := list(islice(rows, BATCH_ROWS)):
            yield pd.DataFrame(chunk, columns=["book", key, "row_no", "from_1904", "cells"]).astype({"row_no": "Int32"})

    kind = books.schema[key].dataType.simpleString()
    stored = deal_out(books.select(key, "content")).select(F.monotonically_increasing_id().alias("book"), key, "content").mapInPandas(
        run, f"book long, {key} {kind}, row_no int, from_1904 boolean, cells array<{_CELL}>"
    )
    values = F.transform("cells", lambda cell: _value(cell, F.col("from_1904")))
    rows = stored.select("book", key, "row_no", values.alias("values"))
    rows = rows.where(F.coalesce("row_no", F.lit(0)).isin(0, 1) | F.exists("values", lambda v: v.isNotNull()))
    book = Window.partitionBy("book")
    header = F.coalesce(F.first(F.when(F.col("row_no") == 1, F.col("values")), True).over(book), F.array().cast("array<string>"))
    filled = F.array_max(F.transform(header, lambda v, i: F.when(v.isNotNull(), i + 1).otherwise(0)))
    before = F.greatest(F.lag("row_no").over(book.orderBy("row_no")), F.lit(1))
    rows = rows.select(
        key, "row_no", "values", F.slice(header, F.lit(1), F.coalesce(filled, F.lit(0))).alias("columns"), before.alias("before")
    )
    # The blank rows before a filled one are records too.
    numbers = F.when(F.col("row_no") > 1, F.sequence(F.col("before") + 1, F.col("row_no"))).otherwise(F.array("row_no"))
    records = rows.where("row_no is null or row_no <> 1").withColumn("number", F.explode(numbers))
    field = F.transform("columns", lambda name, i: F.when(F.col("number") == F.col("row_no"), F.get("values", i)))
    return records.select(
        key,
        F.greatest(F.col("number") - 1, F.lit(0)).alias("record_no"),
        F.when(F.col("row_no").isNotNull(), F.col("columns")).alias("columns"),
        F.when(F.col("row_no") == 0, F.col("columns")).when(F.col("row_no") > 1, field).alias("fields"),
    ).withColumn("record_no", F.when(F.col("columns").isNotNull(), F.col("record_no")))


def workbook_cells(records: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per workbook, record and header column; unreadable workbooks keep one row with only ``key``."""
    kept = records.where("record_no IS NULL OR (record_no > 0 AND size(columns) > 0)")
    return kept.select(key, "record_no", "fields", F.posexplode_outer("columns").alias("_pos", "column_name")).select(
        key, "record_no", (F.col("_pos") + 1).cast("int").alias("column_no"), "column_name",
        F.get("fields", F.col("_pos")).alias("value"),
    )
