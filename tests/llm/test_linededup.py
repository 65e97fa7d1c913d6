import numpy as np
import pandas as pd
import pytest

from tablelens.llm import linededup


def test_templates_are_kept_in_their_first_document_only(spark):
    own = "This sentence belongs to document number {} and to no other text: {}."
    rows = []
    for i in range(6):
        lines = [
            f"Posted on 2023-01-{i:02d} by the editors of the daily news",
            f"Thanks for reading our letter this week dear friend {'Ann Bob Cid Dot Eve Flo'.split()[i]} and goodbye",
            own.format("abcdef"[i] * 3, " ".join("ghijkl"[i] + c for c in "mnopqrst")),
            "Yes.",
        ]
        rows.append((10 - i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text.split("\n") for r in linededup.drop_repeated_lines(docs).collect()}
    given = {doc_id: text.split("\n") for doc_id, text in rows}
    assert found[5] == given[5]
    assert all(found[i] == given[i][2:] for i in range(6, 11))


def test_long_lines_are_compared_in_all_words(spark):
    line = [chr(97 + i % 26) + chr(97 + i // 26) for i in range(200)]
    spread = [i * 200 // 48 for i in range(48)]
    few, many = set(spread[4:40:3]), set(sorted(set(range(4, 200)) - set(spread))[::2])
    texts = [" ".join("new" if i in changed else word for i, word in enumerate(line)) for changed in ((), few, many)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in linededup.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "", 2: texts[2]}


def test_lines_with_few_fixed_words_are_repeated_only_when_equal(spark):
    texts = [
        "2021 14.2 15.1 13.9 16.0\nHe was born in Paris.\nTotal of 7 and 12 in May",
        "2022 11.8 15.1 12.4 17.3\nHe was born in London.\nTotal of 9 and 31 in May",
        "2021 14.2 15.1 13.9 16.0\nHe was born in Paris.\nTotal of 9 and 12 in May",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in linededup.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "Total of 9 and 12 in May"}


def test_short_lines_are_repeated_when_many_documents_have_them(spark):
    rows = [(i, "All rights reserved.\nYes.\nYes.") for i in range(9)]
    rows += [(i, "All rights reserved.\nWhy?") for i in range(9, 14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in linededup.drop_repeated_lines(docs).collect()}
    assert found == {i: text if i == 0 else text.partition("\n")[2] for i, text in rows}


def test_short_code_lines_are_kept(spark):
    rows = [(i, f"int value{'abcdefghijkl'[i]}() {{\n  return {i};\n}}\nelse {{\nYes.") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as _lines", "2 as _doc", "3 as lines")
    found = linededup.drop_repeated_lines(docs)
    assert found.columns == docs.columns and {r.doc_id: r.text for r in found.collect()} == dict(rows)


def brute_force(lines):
    """First document of the first template like each line, trying all templates in turn."""
    templates, found = [], []
    for words, low in lines:
        for other, first in templates:
            agree = [a == b != 0 for a, b in zip(words, other)]
            if sum(agree) / len(words) >= linededup.SIMILAR and sum(agree[linededup.DEPTH :]) >= linededup.BEYOND:
                found.append(first)
                break
        else:
            templates.append((words, low))
            found.append(low)
    return found


@pytest.mark.parametrize("width", [8, 9, 10, 23])
def test_indexed_templates_match_brute_force(width):
    random = np.random.default_rng(width)
    base = random.integers(0, 256, (12, width), dtype=np.uint8)
    lines = []
    for i in range(600):
        words = base[random.integers(0, 12)].copy()
        words[random.integers(0, width, random.integers(0, width // 3 + 1))] = random.integers(0, 4)
        lines.append((words.tobytes(), i // 3))
    leaf = linededup.Leaf(width)
    found = [leaf.document(*line) for line in lines]
    assert found == brute_force(lines) and 12 < len(set(found)) < 200


@pytest.mark.parametrize("width, most", [(5, 1.0), (12, 0.15)])
def test_templates_do_not_depend_on_batches(width, most):
    random = np.random.default_rng(3)
    signs = random.integers(0, 3, (200, width), dtype=np.uint8)
    signs[random.random(signs.shape) >= most] = 1
    rows = pd.DataFrame({"leaf": np.sort(random.integers(0, 6, 200)), "line": np.arange(200), "low": np.arange(200) // 2})
    rows["high"], rows["words"] = rows["low"] + random.integers(0, 2, 200), [s.tobytes() for s in signs]
    whole = pd.concat(linededup._recurring(iter([rows])))
    for size in (1, 7, 64):
        parts = (rows[i : i + size] for i in range(0, 200, size))
        assert pd.concat(linededup._recurring(parts)).values.tolist() == whole.values.tolist()
    assert 50 < len(whole) < 200
    assert width == 5 or len(whole) > (rows['high'] > rows['low']).sum()


def test_odd_rows(odd_docs, no_docs):
    found = linededup.drop_repeated_lines(odd_docs)
    assert found.columns == odd_docs.columns and found.count() == odd_docs.count()
    texts = {r.doc_id: r.text for r in found.collect()}
    given = {r.doc_id: r.text for r in odd_docs.collect()}
    assert texts.pop(2) == "Another document that is about something else."
    assert texts == {i: given[i] for i in texts}
    assert linededup.drop_repeated_lines(no_docs).count() == 0
