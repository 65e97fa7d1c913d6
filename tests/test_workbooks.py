"""Workbook cells, and the intake and profile of uploaded workbooks, on small files made up for the test."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tablelens.operators import uploads
from tablelens.operators.skew import deal_out
from tablelens.plans import uploads as reports
from tablelens.sources import workbooks
from tablelens.sources.workbooks import date_text, plain_number, workbook_cells, workbook_records

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _book(rows, texts=()):
    """A workbook whose second-listed sheet is a decoy; style 1 is a date, style 2 a number with quoted text."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="D" sheetId="2" r:id="b"/>'
                   '<sheet name="Remarks" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="0.0&quot; paid&quot;"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si>{t}</si>" for t in texts) + "</sst>")
    return out.getvalue()


ODD = _book(
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>0</v></c></row>'
    '<row r="2"><c r="A2"><v>10</v></c><c r="B2" t="b"><v>1</v></c><c r="C2" s="1"><v>45040.5</v></c><c r="D2"><v>7</v></c></row>'
    '<row r="4"><c r="A4" s="2"><v>0.10000000000000001</v></c><c r="B4" t="e"><v>#N/A</v></c><c r="C4" s="1"><v>45040</v></c></row>'
    '<row r="5"><c r="A5"><v>1.5E+21</v></c><c r="B5" t="str"><f>A1</f><v>x</v></c><c r="C5" t="s"><v>1</v></c></row>'
    '<row r="6"><c r="A6" s="1"/></row>',
    ["<t>a</t>", '<r><t xml:space="preserve"> b</t></r><r><t>c</t></r><rPh><t>no</t></rPh>'],
)


def test_cells_of_odd_workbooks(spark):
    books = [(1, ODD), (2, ODD[:300]), (3, b""), (4, b"a,b\n1,2\n"), (5, _book("")), (6, _book('<row r="1"><c t="inlineStr"><is><t>h</t></is></c></row>'))]
    records = workbook_records(spark.createDataFrame(books, "file_id long, content binary"))
    got = sorted(tuple(r) for r in workbook_cells(records).where("file_id = 1").collect())
    assert got == [
        (1, r, c, {2: None}.get(c, "a"), v)
        for r, values in enumerate([("10", "true", "2023-04-24 12:00:00"), (None,) * 3, ("0.1", None, "2023-04-24"),
                                    ("1500000000000000000000", "x", " bc")], 1)
        for c, v in enumerate(values, 1)
    ]
    rest = [tuple(r) for r in workbook_cells(records).where("file_id > 1").orderBy("file_id").collect()]
    assert rest == [(i, None, None, None, None) for i in (2, 3, 4)]
    info = {r.file_id: (r.readable, r.num_rows, r.num_columns) for r in uploads.workbook_info(records).collect()}
    assert info[1] == (True, 4, 3) and info[5] == (True, 0, 0) and info[6] == (True, 0, 1) and not info[2][0]


@pytest.mark.parametrize("old, new", [
    (' r:id="b"', ""), ('Id="b" Target="/xl/worksheets/sheet2.xml"', 'Id="b"'), ("<sheets>", "<none>"), ('r="1"', 'r="x"'), ("<v>1</v>", "<v>one</v>"),
])
def test_a_malformed_workbook_stands_beside_good_ones(spark, old, new):
    good = _book('<row r="1"><c><v>1</v></c></row><row r="2"><c><v>2</v></c></row>')
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as source, zipfile.ZipFile(out, "w") as z:
        for name in source.namelist():
            z.writestr(name, source.read(name).decode().replace(old, new).replace("</sheets>", "</none>" if new == "<none>" else "</sheets>"))
    books = spark.createDataFrame([(1, good), (2, out.getvalue()), (None, good)], "file_id long, content binary")
    found = {(r.file_id, r.record_no): r["fields"] for r in workbook_records(books).collect()}
    assert found == {(1, 0): ["1"], (1, 1): ["2"], (2, None): None, (None, 0): ["1"], (None, 1): ["2"]}


def test_numbers_and_dates_as_text(spark):
    from decimal import Decimal

    texts = ["0", "-0.5", "1e-7", "123456789.125", "0.30000000000000004", "5e-300", "1.7976931348623157e308", "9007199254740993", "100", "2e-3", "1E23"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", plain_number(F.col("t"))).collect()
    assert {t: p for t, p in rows} == {t: format(Decimal(repr(float(t))), "f").removesuffix(".0") for t in texts}
    days = {"0": "1899-12-31", "59": "1900-02-28", "61": "1900-03-01", "45040.999999": "2023-04-25", "45040.25": "2023-04-24 06:00:00", "3000000": None}
    rows = spark.createDataFrame([(t,) for t in days], "t string").select("t", date_text(F.col("t"), F.lit(False))).collect()
    assert dict(map(tuple, rows)) == days


def _write_tables(spark, root):
    sheet = '<row r="1"><c t="inlineStr"><is><t>n</t></is></c><c t="inlineStr"><is><t>n</t></is></c></row>' + "".join(
        f'<row r="{r}"><c><v>{r}</v></c><c><v>{r % 2}.5</v></c></row>' for r in range(2, 13) if r != 5)
    names = {1: "good.XLSX", 2: "small.xlsx", 3: "cut.xls", 4: "gone.xlsx", 5: "big.xlsx", 6: "a.pdf", 7: "a.csv", 8: "a.json", 9: "noext"}
    files = [(i, "uploads", n, n, 600_000_000 if i == 5 else 5, None, None, None) for i, n in names.items()]
    tables = {
        "upload_files": (files + files[:1], "file_id long, folder string, file_name string, path string, size_bytes long, "
                         "modified_at timestamp_ntz, user_id long, content_type string"),
        "upload_blobs": ([(1, _book(sheet)), (2, ODD), (3, ODD[:99]), (5, ODD)], "file_id long, content binary"),
        "upload_lines": ([(7, i, f"{i},b") for i in range(1, 12)], "file_id long, line_no int, line string"),
        "upload_json": ([(8, "{")], "file_id long, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_intake_and_profile(spark, scratch):
    _write_tables(spark, scratch)
    got = {r.file_id: tuple(r)[2:] for r in reports.upload_intake_job(spark, scratch, f"{scratch}/out").collect()}
    assert got == {
        1: ("ready", None, 11, 2), 2: ("invalid", "Dataset too small (minimum 10 rows required)", 4, 3),
        3: ("unreadable", None, None, None), 4: ("no_content", None, None, None), 5: ("rejected", "too_large", None, None),
        6: ("unsupported", None, None, None), 7: ("ready", None, 10, 2), 8: ("unreadable", None, None, None),
        9: ("rejected", "unsupported_extension", None, None),
    }
    profile = [tuple(r) for r in reports.upload_bytes_profile(spark, scratch, f"{scratch}/results").orderBy("column_no").collect()]
    assert [p[:7] for p in profile] == [(1, 1, "n", "int", 1, 9.09, 11), (1, 2, "n", "double", 1, 9.09, 3)]
    assert profile[1][7:10] == (0.5, 1.5, 0.9)


def test_workbooks_of_one_partition_are_read_by_many_tasks(spark):
    books = spark.createDataFrame([(i, ODD) for i in range(40)], "file_id long, content binary").coalesce(1)
    readers = workbooks.workbook_records(books).where("record_no = 0")
    assert readers.count() == 40
    dealt = deal_out(books).groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) > 1 and max(r["count"] for r in dealt) < 40
    assert "REPARTITION_BY_NUM" in readers._jdf.queryExecution().toString()


def test_a_sheet_too_long_to_hold_is_read_whole(monkeypatch):
    rows = list(workbooks._stored_rows(ODD))
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 1)
    assert list(workbooks._stored_rows(ODD)) == rows and len(rows) > 2
