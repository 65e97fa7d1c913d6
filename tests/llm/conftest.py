"""Small made-up documents with the odd rows that real corpora have."""

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and extra columns named like results and helpers."""
    line = "The committee met on Monday to discuss the budget for the coming year."
    rows = [
        (1, f"{line}\nA first document about trees and rivers.", "en", "a"),
        (1, f"{line}\nA first document about trees and rivers.", "en", "a"),
        (2, f"{line}\nAnother document that is about something else.", "en", "a"),
        (3, None, None, None),
        (4, "", "en", None),
        (5, "word " * 60_000, "en", "b"),
        (6, "ÄÖÜ ñandú 東京\n\n\r\n\t ", None, "b"),
        (7, "!!! ??? 123", "de", ""),
    ]
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(rows, schema)
    return docs.selectExpr("*", "1 as size", "2 as score", "'x' as fingerprint", "3 as component_id", "4 as n_words")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
