"""Readers for real files, on small files that the tests write (all made up for the test)."""

import json
import os
import zipfile

import pytest

from tablelens.operators import profile
from tablelens.sources import files

ROWS = [(i, f"name {i}", i * 1.5, f"2024-01-{i:02d}") for i in range(1, 13)]


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _xlsx(path):
    cells = "".join(
        f'<row r="{r + 1}">' + "".join(
            f'<c r="{chr(65 + c)}{r + 1}" t="s"><v>{r * 2 + c}</v></c>' for c in range(2)) + "</row>"
        for r in range(3)
    )
    strings = ["id", "name", "1", "a", "2", "b"]
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return path


def test_csv_with_quotes_and_newlines(spark, scratch):
    body = "id,name,amount,day\n" + "".join(f'{i},"{n}",{a},{d}\n' for i, n, a, d in ROWS)
    body += '13,"Smith, ""Jo""\nsecond line",1.0,NA\n'
    df = files.load_table(spark, _write(os.path.join(scratch, "a.CSV"), body))
    rows = {r.id: r for r in df.collect()}
    assert len(rows) == 13 and rows[13].name == 'Smith, "Jo"\nsecond line' and rows[13].day == "NA"
    assert dict(df.dtypes)["amount"] == "double"


def test_tab_text_and_comma_fallback(spark, scratch):
    tab = "id\tname\n" + "".join(f"{i}\tn{i}\n" for i in range(12))
    comma = "id,name\n" + "".join(f"{i},n{i}\n" for i in range(12))
    assert files.load_table(spark, _write(os.path.join(scratch, "t.txt"), tab)).columns == ["id", "name"]
    assert files.load_table(spark, _write(os.path.join(scratch, "c.txt"), comma)).columns == ["id", "name"]


def test_json_layouts(spark, scratch):
    records = [{"id": i, "name": n} for i, n, _, _ in ROWS]
    a = _write(os.path.join(scratch, "r.json"), json.dumps(records, indent=1))
    b = _write(os.path.join(scratch, "l.json"), "\n".join(json.dumps(r) for r in records))
    c = _write(os.path.join(scratch, "c.json"), json.dumps({"id": {str(k): r["id"] for k, r in enumerate(records)},
                                                               "name": {str(k): r["name"] for k, r in enumerate(records)}}))
    for path in (a, b, c):
        df = files.load_table(spark, path)
        assert df.count() == 12 and {"id", "name"} <= set(df.columns)
    bad = _write(os.path.join(scratch, "bad.json"), '[{"id": 1')
    with pytest.raises(ValueError):
        files.read_json(spark, bad)


def test_xlsx_first_sheet(spark, scratch):
    df = files.load_table(spark, _xlsx(os.path.join(scratch, "book.xlsx")))
    got = sorted((r.id, r.name) for r in df.collect())
    assert got == [("1", "a"), ("2", "b")]


def test_unknown_extension_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        files.load_table(spark, _write(os.path.join(scratch, "x.docx"), "x"))


def test_listing_and_admission(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.csv"), "x" * 1023)
    _write(os.path.join(folder, "b.PDF"), "x" * 1024)
    _write(os.path.join(folder, "notes"), "x" * 10)
    listing = files.list_files(spark, folder)
    labels = {r.name: r.size_label for r in listing.collect()}
    assert labels == {"a.csv": "1023.00 B", "b.PDF": "1.00 KB", "notes": "10.00 B"}
    admitted = {r.name: r.reason for r in files.admit_files(listing, ["csv", "pdf"], 1023).collect()}
    assert admitted == {"a.csv": None, "b.PDF": "too_large", "notes": "unsupported_extension"}


def test_table_info_validate_preview(spark):
    df = spark.createDataFrame([(i, None if i == 3 else f"s{i}") for i in range(12)], "id int, s string")
    info = profile.table_info(df).first()
    assert (info.num_rows, info.num_columns, info.has_missing) == (12, 2, True)
    assert list(info.column_types) == ["int", "string"]
    assert profile.validate_table(df).first().is_valid
    small = profile.validate_table(df.limit(9)).first()
    assert small.reason == "Dataset too small (minimum 10 rows required)"
    assert profile.validate_table(df.select("id")).first().reason == "Dataset must have at least 2 columns"
    assert profile.validate_table(df.limit(0)).first().reason == "Dataset is empty"
    assert [r.id for r in profile.preview(df, 3, ["id"]).collect()] == [0, 1, 2]
