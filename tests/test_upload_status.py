"""Load status and validation of uploads against a direct reading of the listing, lines and bodies."""

import json

from pyspark.sql import functions as F

from tablelens.plans import uploads
from tablelens.sources.tables import read_table
from test_delimited import brute_force


def _layout(body):
    try:
        doc = json.loads(body)
    except ValueError:
        doc = None
    if isinstance(doc, list) and all(isinstance(r, dict) for r in doc):
        return len(doc), len({k for r in doc for k in r})
    if isinstance(doc, dict) and all(isinstance(v, dict) for v in doc.values()) and all(k.isdigit() for v in doc.values() for k in v):
        return len({k for v in doc.values() for k in v}), len(doc)
    objs = []
    for line in body.split("\n"):
        if line.strip():
            try:
                obj = json.loads(line)
            except ValueError:
                return None
            if not isinstance(obj, dict):
                return None
            objs.append(obj)
    return (len(objs), len({k for o in objs for k in o})) if objs else None


def test_load_status_and_validation(spark, sf001):
    listing = {r.file_id: r for r in read_table(spark, sf001, "upload_files").where(F.col("folder") == "uploads").collect()}
    lines = {}
    for r in read_table(spark, sf001, "upload_lines").collect():
        lines.setdefault(r.file_id, []).append((r.line_no, r.line))
    bodies = {r.file_id: r.body for r in read_table(spark, sf001, "upload_json").collect()}
    got = {r.file_id: r for r in uploads.load_uploads(spark, sf001).collect()}
    checked = 0
    for file_id, row in got.items():
        ext = row.format
        if ext in ("csv", "txt"):
            header, data = brute_force(lines.get(file_id, []), ext)
            assert row.status == "loaded" and row.num_rows == len(data)
            assert row.num_columns == (len(header[1]) if header else 0)
            checked += 1
        elif ext == "json":
            expected = _layout(bodies[file_id])
            if expected is None:
                assert row.status == "unreadable" and row.num_rows is None
            else:
                assert row.status == "loaded" and (row.num_rows, row.num_columns) == expected
            checked += 1
        else:
            assert row.status == {"xlsx": "no_content", "xls": "no_content", "pdf": "unsupported"}[ext]
    assert checked > 50
    assert set(got) == {f for f, r in listing.items() if r.file_name.lower().rsplit(".", 1)[-1] in {"csv", "json", "txt", "pdf", "xlsx", "xls"}
                        and "." in r.file_name and r.size_bytes <= 524_288_000}
    valid = {r.file_id: r for r in uploads.validate_table(spark, sf001).collect()}
    for file_id, r in valid.items():
        rows, cols = got[file_id].num_rows, got[file_id].num_columns
        expected = ("Dataset is empty" if rows == 0 or cols == 0 else
                    "Dataset too small (minimum 10 rows required)" if rows < 10 else
                    "Dataset must have at least 2 columns" if cols < 2 else None)
        assert r.reason == expected and r.is_valid == (expected is None)
