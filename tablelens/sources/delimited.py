"""Parse uploaded delimited text, stored as one row per physical line, into header columns and records.

A file's text is its lines in ``line_no`` order, each less a trailing carriage return, the first
less a byte-order mark. A field that starts with a double quote runs to the next lone quote and may
hold separators and line breaks; a doubled quote inside stands for one quote. Where no lone quote
follows in the whole file, the field ends with its line. A quote anywhere else is an ordinary character. Empty lines outside quotes are skipped. The first record is the header.

Finding where records start needs, for every line, whether the text before it ends inside a quoted
field. Each line is a step of a two-state machine (outside or inside quotes) computed with one
regular expression per start state, and the state before each line comes from
:func:`tablelens.operators.prefix.running_state_and_count`, which scans a file in blocks of
consecutive lines and numbers the records in the same pass.
A file that holds a third of all lines is therefore spread over many tasks, and only the lines of
one record are ever gathered together. A quoted field can only open or close on a line with an odd run
of quotes, so one that is still open after the file's last such line never closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import file_extension
from tablelens.operators.landing import distinct_files
from tablelens.operators.prefix import running_state_and_count

SEPARATORS = {",": ",", "\t": "\\t"}
ODD_QUOTES = '(?<!")"(?:"")*+(?!")'


def _quoted(sep: str) -> str:
    # An opening quote, then runs of non-quotes and doubled quotes, then the closing lone quote.
    return '"[^"]*+(?:""[^"]*+)*+"'


def _field(sep: str) -> str:
    s = SEPARATORS[sep]
    return f'(?:{_quoted(sep)}[^{s}]*+|[^"{s}][^{s}]*+|)'


def _complete_from_outside(sep: str) -> str:
    s = SEPARATORS[sep]
    f = _field(sep)
    return f"^{f}(?:{s}{f})*+\\z"


def _complete_from_inside(sep: str) -> str:
    s = SEPARATORS[sep]
    f = _field(sep)
    return f'^[^"]*+(?:""[^"]*+)*+"[^{s}]*+(?:{s}{f})*+\\z'


def _field_pattern(sep: str) -> str:
    s = SEPARATORS[sep]
    return f'{s}({_quoted(sep)}[^{s}]*+|"[\\s\\S]*+|[^"{s}][^{s}]*+|)'


def _by_separator(sep: Column, make) -> Column:
    return F.when(sep == ",", make(",")).otherwise(make("\t"))


def _steps(text: Column, sep: Column) -> tuple[Column, Column]:
    """State after a line entered outside quotes, and after it entered inside quotes (0 outside, 1 inside)."""
    # A line without a double quote cannot open or close a quoted field: it keeps the state.
    plain = ~text.contains('"')
    out0 = F.when(plain, 0).otherwise(
        _by_separator(sep, lambda s: F.when(text.rlike(_complete_from_outside(s)), 0).otherwise(1))
    )
    out1 = F.when(plain, 1).otherwise(
        _by_separator(sep, lambda s: F.when(text.rlike(_complete_from_inside(s)), 0).otherwise(1))
    )
    return out0, out1


def split_fields(record: Column, sep: Column) -> Column:
    """The fields of a record as written; a null for an empty unquoted field, quotes decoded."""
    # Records without quotes split on the separator; others need the field pattern.
    raw = F.when(~record.contains('"'), F.split(record, _by_separator(sep, lambda s: F.lit(SEPARATORS[s])), -1)).otherwise(
        _by_separator(sep, lambda s: F.regexp_extract_all(F.concat(F.lit(s), record), F.lit(_field_pattern(s)), 1))
    )

    def decode(f: Column) -> Column:
        quoted = f.startswith('"')
        closed = _by_separator(sep, lambda s: F.regexp_extract(f, f'^"([^"]*+(?:""[^"]*+)*+)"([^{SEPARATORS[s]}]*+)\\z', 1))
        junk = _by_separator(sep, lambda s: F.regexp_extract(f, f'^"[^"]*+(?:""[^"]*+)*+"([^{SEPARATORS[s]}]*+)\\z', 1))
        is_closed = _by_separator(sep, lambda s: f.rlike(f'^{_quoted(s)}[^{SEPARATORS[s]}]*+\\z'))
        return (
            F.when(f == "", F.lit(None).cast("string"))
            .when(~quoted, f)
            .when(is_closed, F.concat(F.replace(closed, F.lit('""'), F.lit('"')), junk))
            .otherwise(F.replace(F.substring(f, 2, 1 << 30), F.lit('""'), F.lit('"')))
        )

    return F.transform(raw, decode)


def delimited_files(listing: DataFrame, extensions: list[str] | None = None) -> DataFrame:
    """Distinct uploaded files with a delimited-text extension: ``file_id``, ``extension``."""
    extensions = extensions or ["csv", "txt"]
    files = distinct_files(listing.where(F.col("folder") == "uploads"))
    return files.select("file_id", file_extension(F.col("file_name")).alias("extension")).where(
        F.col("extension").isin(extensions)
    )


def parse_delimited(files: DataFrame, lines: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse the lines of the given files into ``(headers, records)``.

    ``files`` has ``file_id`` and ``extension`` (``csv`` is comma-separated; ``txt`` is
    tab-separated unless its header line has no tab and a comma). ``headers`` has one row per file:
    ``file_id``, ``separator``, ``columns`` (header fields). ``records`` has one row per data record:
    ``file_id``, ``record_no`` from 1, ``fields``. With ``materialize`` the parsed records are
    written once to the checkpoint folder, for callers that read them several times.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, r"^\uFEFF", "")).otherwise(text)
    cleaned = lines.join(files, "file_id").select("file_id", "extension", "line_no", text.alias("text"))

    first = cleaned.where(F.col("text") != "").groupBy("file_id", "extension").agg(
        F.min_by("text", "line_no").alias("_header_line"),
        F.max(F.when(F.col("text").contains('"') & F.col("text").rlike(ODD_QUOTES), F.col("line_no"))).alias("_last_quote"),
    )
    seps = first.select(
        "file_id",
        F.when(F.col("extension") == "csv", F.lit(","))
        .when(F.col("_header_line").contains("\t"), F.lit("\t"))
        .when(F.col("_header_line").contains(","), F.lit(","))
        .otherwise(F.lit("\t"))
        .alias("separator"),
        "_last_quote",
    )
    with_sep = cleaned.join(seps, "file_id")
    # No field is open after the last line that could close one.
    closing = F.col("line_no") == F.col("_last_quote")
    s0, s1 = (F.when(closing, 0).otherwise(s) for s in _steps(F.col("text"), F.col("separator")))
    stepped = with_sep.withColumn("_s0", s0).withColumn("_s1", s1)
    # A record starts at a non-empty line entered outside quotes; its number counts those starts.
    numbered = running_state_and_count(
        stepped, ["file_id"], "line_no", "_s0", "_s1",
        lambda inside: ((inside == 0) & (F.col("text") != "")).cast("int"), "_inside", "_rec",
    )
    belongs = (F.col("_inside") == 1) | (F.col("text") != "")
    records = numbered.where(belongs).groupBy("file_id", "separator", "_rec").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n"
        ).alias("_record")
    )
    parsed = records.select("file_id", "separator", "_rec", split_fields(F.col("_record"), F.col("separator")).alias("fields"))
    if materialize:
        parsed = parsed.checkpoint(eager=True)
    headers = parsed.where(F.col("_rec") == 1).select("file_id", "separator", F.col("fields").alias("columns"))
    data = parsed.where(F.col("_rec") > 1).select(
        "file_id", (F.col("_rec") - 1).cast("int").alias("record_no"), "fields"
    )
    return headers, data


def cells(headers: DataFrame, records: DataFrame) -> DataFrame:
    """One row per file, data record and header column: ``column_no`` from 1, ``column_name``, ``value``.

    Field i belongs to header column i; missing fields are null and extra fields are dropped.
    """
    joined = records.join(headers, "file_id")
    return joined.select(
        "file_id", "record_no", "separator", "fields", F.posexplode("columns").alias("_pos", "column_name")
    ).select(
        "file_id",
        "record_no",
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        "column_name",
        F.get(F.col("fields"), F.col("_pos")).alias("value"),
        "separator",
    )
