import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left
        left = docs.count()
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() <= left
