"""Parse uploaded JSON bodies, whatever their layout, into one row per record and field.

Layouts: ``records`` (an array of objects), ``columns`` (an object whose values are all objects keyed
by row index), ``lines`` (every non-empty line is an object), else ``invalid``, as is nesting too deep to
decode. Keys beyond the range of an int, such as dates in milliseconds, are no row index. Values keep the
literal text of numbers (``1.50`` stays ``1.50``), so the documents are decoded with the standard
``json`` module inside ``mapInPandas``; Spark's JSON functions rewrite number text and accept
trailing garbage. One body is one row; bodies are dealt
out over tasks by number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tablelens.operators.skew import deal_out

CELL_SCHEMA = "file_id bigint, layout string, record_no int, field_no int, field string, value string"
LAYOUT_SCHEMA = "file_id bigint, layout string, num_rows bigint, num_columns int"


def _decoder():
    """The body decoder, built inside a function so that it ships to executors by value."""
    import json

    longest = 4_300  # digits that Python turns into a number
    plain_json = lambda body: json.loads(body, parse_int=lambda digits: int(digits) if len(digits) <= longest else digits)

    def text(value, plain):
        """Literal text of a scalar; a nested object or array is written as JSON from ``plain``."""
        if value is None:
            return None
        if value is True:
            return "true"
        if value is False:
            return "false"
        if isinstance(value, str):
            return value
        return json.dumps(plain, ensure_ascii=False, separators=(",", ":"))

    def reject(constant):
        raise ValueError(f"{constant} is not JSON")

    def load(body):
        return json.loads(body, parse_float=str, parse_int=str, parse_constant=reject)

    def records(body):
        """``(layout, [(record_no, field, value), ...])`` of one body."""
        try:
            doc = load(body)
        except ValueError:
            doc = ValueError
        nested = lambda: plain_json(body)
        if isinstance(doc, list) and all(isinstance(r, dict) for r in doc):
            plain = nested() if any(isinstance(v, (dict, list)) for r in doc for v in r.values()) else None
            return "records", [
                (i + 1, k, text(v, plain[i][k] if plain else None)) for i, r in enumerate(doc) for k, v in r.items()
            ]
        if (
            isinstance(doc, dict)
            and all(isinstance(v, dict) for v in doc.values())
            and all(k.isascii() and k.isdigit() and len(k.lstrip("0")) < 11 and int(k) < 2**31 - 1 for v in doc.values() for k in v)
        ):
            plain = nested() if any(isinstance(x, (dict, list)) for v in doc.values() for x in v.values()) else None
            return "columns", [
                (int(i) + 1, f, text(v, plain[f][i] if plain else None)) for f, col in doc.items() for i, v in col.items()
            ]
        rows, n = [], 0
        for line in body.split("\n"):
            if not line.strip():
                continue
            try:
                obj = load(line)
            except ValueError:
                return "invalid", []
            if not isinstance(obj, dict):
                return "invalid", []
            n += 1
            plain = plain_json(line) if any(isinstance(v, (dict, list)) for v in obj.values()) else None
            rows += [(n, k, text(v, plain[k] if plain else None)) for k, v in obj.items()]
        if n == 0:
            return "invalid", []
        return "lines", rows

    def guarded(body):
        try:
            return records(body) if body is not None else ("invalid", [])
        except RecursionError:
            return "invalid", []

    return guarded


def json_cells(bodies: DataFrame) -> DataFrame:
    """One row per file, record and field present; an invalid file gives one row with nulls.

    ``field_no`` numbers the fields of a file from 1 in the order in which they first appear.
    """
    decode = _decoder()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for file_id, body in zip(batch["file_id"], batch["body"]):
                layout, rows = decode(body)
                if layout == "invalid":
                    out.append((file_id, layout, None, None, None, None))
                else:
                    numbers = {f: i for i, f in enumerate(dict.fromkeys(f for _, f, _ in rows), start=1)}
                    out += [(file_id, layout, r, numbers[f], f, v) for r, f, v in rows]
            yield pd.DataFrame(out, columns=["file_id", "layout", "record_no", "field_no", "field", "value"]).astype(
                {"record_no": "Int32", "field_no": "Int32"}
            )

    return deal_out(bodies.select("file_id", "body")).mapInPandas(run, CELL_SCHEMA)


def json_layouts(bodies: DataFrame) -> DataFrame:
    """One row per file: ``layout``, ``num_rows`` (distinct records) and ``num_columns`` (distinct fields)."""
    decode = _decoder()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for file_id, body in zip(batch["file_id"], batch["body"]):
                layout, rows = decode(body)
                if layout == "invalid":
                    out.append((file_id, layout, None, None))
                else:
                    out.append((file_id, layout, len({r for r, _, _ in rows}), len({f for _, f, _ in rows})))
            yield pd.DataFrame(out, columns=["file_id", "layout", "num_rows", "num_columns"]).astype(
                {"num_rows": "Int64", "num_columns": "Int32"}
            )

    return deal_out(bodies.select("file_id", "body")).mapInPandas(run, LAYOUT_SCHEMA)
