"""Rows without an id, made up for these tests, have a defined place in every result."""

import pytest

from tablelens.llm import linededup, mixing, simhash, topk

LINE = "The committee met on Monday to discuss the budget for the coming year."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, f"{LINE}\nOther words stand here."), (None, LINE), (None, None), (2**53 + 1, LINE)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' as source")


def test_documents_without_ids_stay(docs):
    texts = sorted((r.doc_id or 0, r.text or "") for r in linededup.drop_repeated_lines(docs).collect())
    assert texts == [(0, ""), (0, LINE), (1, f"{LINE}\nOther words stand here."), (2**53 + 1, "")]
    assert simhash.keep_one(docs).where("doc_id is null").count() == 2
    assert mixing.mixed_documents(docs, weights=(1,), most=1).count() == 4


def test_vectors_without_ids_take_no_part(spark):
    rows = [(None, [9.0]), (1, [1.0]), (2, [2.0])]
    whole = topk.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert [tuple(r)[:3] for r in topk.search(whole, whole.where("id = 1")).collect()] == [(1, 1, 2)]
