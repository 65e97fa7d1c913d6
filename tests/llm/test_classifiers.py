import os

import pytest
from pyspark.sql import functions as F

from tablelens.llm import language, quality


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_held_out_languages(documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(documents.where(~held_out), rows_per_class=150)
    found = language.identify(documents.where(held_out), model).join(documents, "doc_id")
    row = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.98 and 0 < row[1] and row[2] <= 1
    accepted = found.where("accepted").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert accepted[0] >= row[0]


def test_language_of_odd_rows(documents, odd_docs, no_docs):
    model = language.fit(documents, rows_per_class=20, epochs=1)
    found = language.identify(odd_docs, model)
    assert found.count() == odd_docs.count()
    assert {r.doc_id for r in found.where("lang_pred = 'und' and score = 0 and not accepted").collect()} == {3, 4, 7}
    assert language.identify(no_docs, language.fit(no_docs)).count() == 0


def test_held_out_quality(spark, sf001, documents):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit(documents, labels.where(~held_out), pairs=50_000)
    found = quality.score(documents, model).join(labels.where(held_out), "doc_id")
    right = (F.col("score") >= quality.CUT_SCORE).cast("int") == F.col("quality")
    assert found.agg(F.avg(right.cast("int"))).first()[0] > 0.93


def test_quality_cut_covers_all_documents(spark, sf001, documents):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    model = quality.fit(documents, labels, rows_per_class=40, pairs=20_000, poor=0.3)
    poor = quality.score(documents, model).agg(F.avg((F.col("score") < quality.CUT_SCORE).cast("int"))).first()[0]
    assert abs(poor - 0.3) <= 0.002


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (5, 0), (7, 0), (6, None)], "doc_id long, quality int")
    model = quality.fit(odd_docs, labels, pairs=2000)
    scores = {r.doc_id: r.score for r in quality.score(odd_docs, model).collect()}
    assert min(scores[1], scores[2]) > 0.3 > max(scores[5], scores[7]) and scores[3] == scores[4]
    assert quality.keep_good(odd_docs, model).columns == odd_docs.columns
    untrained = quality.fit(no_docs, labels.where("false"))
    assert quality.keep_good(odd_docs, untrained).count() == odd_docs.count()
