"""The distributed delimited-text parser against a character-by-character reading of the same rules."""

import random

import pytest
from tablelens.sources import delimited
from tablelens.sources.tables import read_table


def _scan_quoted(t, i):
    """Index after the lone closing quote of a quoted field whose content starts at ``i``, or None."""
    n = len(t)
    while i < n:
        if t[i] == '"':
            if i + 1 < n and t[i + 1] == '"':
                i += 2
                continue
            return i + 1
        i += 1
    return None


def _ends_inside(t, inside, sep):
    i = 0
    if inside:
        j = _scan_quoted(t, 0)
        if j is None:
            return True
        k = t.find(sep, j)
        if k < 0:
            return False
        i = k + 1
    while True:
        if i < len(t) and t[i] == '"':
            j = _scan_quoted(t, i + 1)
            if j is None:
                return True
            i = j
        k = t.find(sep, i)
        if k < 0:
            return False
        i = k + 1


def _split(record, sep):
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j = _scan_quoted(record, i + 1)
            if j is None:
                fields.append(record[i + 1:].replace('""', '"'))
                return fields
            k = record.find(sep, j)
            end = n if k < 0 else k
            fields.append(record[i + 1:j - 1].replace('""', '"') + record[j:end])
        else:
            k = record.find(sep, i)
            end = n if k < 0 else k
            fields.append(record[i:end] or None)
        if k < 0:
            return fields
        i = k + 1


def brute_force(lines, extension):
    texts = []
    for no, line in sorted(lines):
        t = line[:-1] if line.endswith("\r") else line
        if no == 1 and t.startswith("\ufeff"):
            t = t[1:]
        texts.append(t)
    header_line = next((t for t in texts if t != ""), None)
    if header_line is None:
        return None, []
    sep = "," if extension == "csv" else ("\t" if "\t" in header_line else ("," if "," in header_line else "\t"))
    records, current, inside = [], [], False
    for i, t in enumerate(texts):
        if not inside and t == "":
            continue
        current.append(t)
        # A field that no later line closes ends with its line.
        inside = _ends_inside(t, inside, sep) and any(_scan_quoted(u, 0) is not None for u in texts[i + 1:])
        if not inside:
            records.append("\n".join(current))
            current = []
    if current:
        records.append("\n".join(current))
    parsed = [_split(r, sep) for r in records]
    return (sep, parsed[0]), parsed[1:]


def _compare(spark, listing, lines):
    files = delimited.delimited_files(listing)
    headers, records = delimited.parse_delimited(files, lines)
    got_headers = {r.file_id: (r.separator, list(r.columns)) for r in headers.collect()}
    got_records = {(r.file_id, r.record_no): list(r.fields) for r in records.collect()}
    ext = {r.file_id: r.extension for r in files.collect()}
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_id, []).append((r.line_no, r.line))
    checked = 0
    for file_id, file_lines in by_file.items():
        if file_id not in ext:
            continue
        header, data = brute_force(file_lines, ext[file_id])
        assert got_headers.get(file_id) == (None if header is None else (header[0], header[1])), file_id
        for i, fields in enumerate(data, start=1):
            assert got_records[(file_id, i)] == fields, (file_id, i)
        assert not any(k[0] == file_id and k[1] > len(data) for k in got_records), file_id
        checked += 1
    return checked


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_reading_of_rules_on_uploads(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    checked = _compare(spark, read_table(spark, root, "upload_files"), read_table(spark, root, "upload_lines"))
    assert checked > 50


def test_stray_quotes_spoil_one_record_only(spark):
    # Made-up file contents: random quotes, and one stray quote followed by many plain lines.
    rng = random.Random(5)
    lines = [(f, n, "".join(rng.choices('"",ab', k=rng.randint(0, 6)))) for f in range(1, 300) for n in range(1, rng.randint(3, 9))]
    lines += [(300, n, 'x,"12 inch' if n == 3 else f"{n},ok") for n in range(1, 5001)]
    listing = spark.createDataFrame([(f, "uploads", "a.csv") for f in range(1, 301)], "file_id bigint, folder string, file_name string")
    df = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    assert _compare(spark, listing, df) == 299 + 1
    _, records = delimited.parse_delimited(delimited.delimited_files(listing), df)
    long = {r.record_no: list(r.fields) for r in records.where("file_id = 300").collect()}
    assert len(long) == 4999 and long[2] == ["x", "12 inch"] and long[4999] == ["5000", "ok"]


def test_parser_on_hand_built_lines(spark):
    # Made-up file contents exercising quotes, line breaks in quotes, padding, BOM and ragged rows.
    listing = spark.createDataFrame(
        [(1, "uploads", "a.CSV"), (2, "uploads", "b.txt"), (3, "uploads", "c.txt"), (4, "uploads", "d.csv")],
        "file_id bigint, folder string, file_name string",
    )
    lines = [
        (1, 1, "\ufeffid,name,note\r"),
        (1, 2, '1,"Smith, ""Jo""",plain\r'),
        (1, 3, ""),
        (1, 4, '2,"line one'),
        (1, 5, ""),
        (1, 6, 'line two",x'),
        (1, 7, ' "ka, sol"  ,5'),
        (1, 8, 'ab"c,,'),
        (1, 9, "3"),
        (2, 1, "a\tb"),
        (2, 2, "1\t\t"),
        (2, 3, '"x\ty"\t2'),
        (3, 1, "a,b"),
        (3, 2, "1,NA"),
        (4, 1, "only,header"),
    ]
    df = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    assert _compare(spark, listing, df) == 4
    headers, records = delimited.parse_delimited(delimited.delimited_files(listing), df)
    cells = {(r.file_id, r.record_no, r.column_no): r.value for r in delimited.cells(headers, records).collect()}
    assert cells[(1, 1, 2)] == 'Smith, "Jo"'
    assert cells[(1, 2, 2)] == "line one\n\nline two"
    assert cells[(1, 3, 1)] == ' "ka'
    assert cells[(1, 4, 1)] == 'ab"c' and cells[(1, 4, 2)] is None
    assert cells[(1, 5, 2)] is None and cells[(1, 5, 3)] is None
    assert cells[(2, 2, 1)] == "x\ty"
    assert cells[(3, 1, 2)] == "NA"
    seps = {r.file_id: r.separator for r in headers.collect()}
    assert seps == {1: ",", 2: "\t", 3: ",", 4: ","}
    assert not any(k[0] == 4 for k in cells)
