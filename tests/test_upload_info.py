"""Table info and previews of uploaded text, on small files made up for the test."""

from tablelens.plans import uploads


def _land(spark, scratch, names, texts):
    listing = [(i, "uploads", n, n, 9, None, None, None) for i, n in names.items()]
    schema = "file_id long, folder string, file_name string, path string, size_bytes long, modified_at timestamp_ntz, user_id long, content_type string"
    spark.createDataFrame(listing, schema).write.parquet(f"{scratch}/upload_files.parquet")
    lines = [(i, no, line) for i, text in texts.items() for no, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{scratch}/upload_lines.parquet")


def test_table_info_and_preview(spark, scratch):
    texts = {1: ["n,name", *(f"{i},row {i}" for i in range(12))], 2: ["a,b,c", "1,2", "1.5,2,3,4"], 3: ["x,y"]}
    _land(spark, scratch, {1: "full.csv", 2: "short.CSV", 3: "header.csv"}, texts)

    info = {r.file_id: r for r in uploads.table_info(spark, scratch).collect()}
    assert {i: (r.num_rows, r.num_columns, r.column_names, r.has_missing) for i, r in info.items()} == {
        1: (12, 2, ["n", "name"], False), 2: (2, 3, ["a", "b", "c"], True), 3: (0, 2, ["x", "y"], False),
    }
    assert len(info[1].column_types) == 2 and info[1].column_types[1] == "string"

    shown = {(r.file_id, r.record_no): r["values"] for r in uploads.preview(spark, scratch).collect()}
    assert shown == {(1, i + 1): [str(i), f"row {i}"] for i in range(10)} | {(2, 1): ["1", "2", None], (2, 2): ["1.5", "2", "3"]}


def test_types_are_the_first_that_fit_every_value(spark, scratch):
    columns = {
        "i": (["1", "-2", "2147483647"], "int"), "l": (["1", "2147483648", ""], "bigint"), "f": (["1", ".5", "2e3"], "double"),
        "t": (["true", "FALSE", ""], "boolean"), "d": (["2024-02-29", "2023-01-01", ""], "date"),
        "bad_date": (["2023-02-29", "2023-01-01", ""], "string"), "mixed": (["1", "NA", "2"], "string"), "empty": (["", "", ""], "string"),
    }
    rows = [",".join(columns), *(",".join(row) for row in zip(*(values for values, _ in columns.values())))]
    _land(spark, scratch, {1: "types.csv"}, {1: rows})
    got = {r.column_name: (r.inferred_type, r.non_null) for r in uploads.infer_upload_schema(spark, scratch).collect()}
    assert got == {name: (kind, sum(v != "" for v in values)) for name, (values, kind) in columns.items()}
