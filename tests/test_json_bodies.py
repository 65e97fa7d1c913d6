"""JSON body layouts on made-up documents."""

from tablelens.sources import json_bodies


def test_layouts_and_literal_values(spark):
    bodies = [
        (1, '[{"id": 1, "amount": 1.50, "ok": true}, {"id": 2, "note": null}, {"id": 3, "name": "Zoë"}]'),
        (2, '{"id": {"0": 1, "1": 2}, "name": {"0": "a", "2": "c"}}'),
        (3, '{"id": 1, "v": 1e5}\n\n{"id": 2}\n'),
        (4, '[{"id": 1}, {"id": 2'),
        (5, '{"id": 1} trailing'),
        (6, '[1, 2]'),
        (7, '[{"id": 1, "tags": ["a", 2.50], "meta": {"k": 1e3}}]'),
    ]
    df = spark.createDataFrame(bodies, "file_id bigint, body string")
    cells = {(r.file_id, r.record_no, r.field): (r.layout, r.value) for r in json_bodies.json_cells(df).collect()}
    assert cells[(1, 1, "amount")] == ("records", "1.50")
    assert cells[(1, 1, "ok")] == ("records", "true")
    assert cells[(1, 2, "note")] == ("records", None)
    assert (1, 2, "amount") not in cells
    assert cells[(1, 3, "name")] == ("records", "Zoë")
    assert cells[(2, 2, "id")] == ("columns", "2") and cells[(2, 3, "name")] == ("columns", "c")
    assert (2, 2, "name") not in cells
    assert cells[(3, 1, "v")] == ("lines", "1e5") and cells[(3, 2, "id")] == ("lines", "2")
    assert cells[(7, 1, "tags")][1] == '["a",2.5]' and cells[(7, 1, "meta")][1] == '{"k":1000.0}'
    assert cells[(7, 1, "id")][1] == "1"
    for f in (4, 5, 6):
        assert cells[(f, None, None)] == ("invalid", None)
    layouts = {r.file_id: (r.layout, r.num_rows, r.num_columns) for r in json_bodies.json_layouts(df).collect()}
    assert layouts[1] == ("records", 3, 5) and layouts[2] == ("columns", 3, 2) and layouts[4] == ("invalid", None, None)


def test_an_odd_body_stands_beside_good_ones(spark):
    # Made-up bodies: a table keyed by dates in milliseconds, very deep nesting, and a very long number.
    digits = "7" * 5000
    bodies = [
        (1, '{"price": {"1704067200000": 1.5}}'),
        (2, '{"a": ' + "[" * 200_000 + "]" * 200_000 + "}"),
        (3, '[{"a": [' + digits + '], "b": ' + digits + "}]"),
        (4, '[{"a": 1}]'),
        (5, '{"a": {"' + "9" * 6000 + '": 1}}'),
        (6, None),
    ]
    df = spark.createDataFrame(bodies, "file_id bigint, body string")
    cells = {(r.file_id, r.field): (r.layout, r.value) for r in json_bodies.json_cells(df).collect()}
    assert cells[1, "price"] == ("lines", '{"1704067200000":1.5}')
    assert cells[2, None] == ("invalid", None) == cells[6, None]
    assert cells[3, "a"] == ("records", f'["{digits}"]') and cells[3, "b"] == ("records", digits)
    assert cells[4, "a"] == ("records", "1") and cells[5, "a"][0] == "lines"
    assert {r.file_id: r.layout for r in json_bodies.json_layouts(df).collect()}[2] == "invalid"
