"""Admission, size labels, result names and retention on a hand-built listing."""

import datetime as dt

from tablelens.operators import landing

MIB = 1024 * 1024


def _listing(spark):
    t = dt.datetime(2024, 12, 25, 0, 0, 0)
    rows = [
        (1, "uploads", "README", 10, t, 1),
        (2, "uploads", "a.b.CSV", 1023, t, 1),
        (3, "uploads", "x.pdf", 1024, t, 2),
        (4, "uploads", "big.csv", 500 * MIB, t, 2),
        (5, "uploads", "bigger.csv", 500 * MIB + 1, t, None),
        (6, "uploads", "huge.docx", 600 * MIB, dt.datetime(2024, 12, 25, 0, 0, 1), None),
        (6, "uploads", "huge.docx", 600 * MIB, dt.datetime(2024, 12, 25, 0, 0, 1), None),
        (7, "results", "20240101_101010_profile_results.json", 5 * 1024**4, dt.datetime(2024, 1, 1), None),
        (8, "results", "notes_results.JSON", 1, dt.datetime(2024, 1, 2), None),
        (9, "results", "run.log", 1, dt.datetime(2024, 1, 3), None),
    ]
    rows = [(*r[:3], f"/land/{r[1]}/{r[2]}", *r[3:]) for r in rows]
    return spark.createDataFrame(
        rows, "file_id bigint, folder string, file_name string, path string, size_bytes bigint, modified_at timestamp_ntz, user_id bigint"
    )


def test_admission_reasons(spark):
    got = {r.file_id: (r.extension, r.accepted, r.reason) for r in landing.admission(_listing(spark)).collect()}
    assert got[1] == (None, False, "unsupported_extension")
    assert got[2] == ("csv", True, None)
    assert got[3] == ("pdf", True, None)
    assert got[4] == ("csv", True, None)
    assert got[5] == ("csv", False, "too_large")
    assert got[6] == ("docx", False, "unsupported_extension")
    assert 7 not in got


def test_manifest_labels_and_rank(spark):
    got = {r.file_id: (r.size_label, r["rank"]) for r in landing.manifest(_listing(spark)).collect()}
    assert got[2][0] == "1023.00 B" and got[3][0] == "1.00 KB" and got[4][0] == "500.00 MB"
    assert got[6] == ("600.00 MB", 1) and got[1][1] == 2 and got[5][1] == 6


def test_result_listing_kinds(spark):
    got = {r.file_id: (r.result_kind, r.size_label) for r in landing.result_listing(_listing(spark)).collect()}
    assert got == {7: ("profile", "5.00 TB")}


def test_stale_cutoff(spark):
    got = {r.file_id: r.age_days for r in landing.stale_files(_listing(spark), "2025-01-01 00:00:00", 7).collect()}
    assert 6 not in got
    assert 1 not in got
    assert got[7] == 366
