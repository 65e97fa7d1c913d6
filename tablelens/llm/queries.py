"""The corpus operators applied to whole tables, with the settings used in production.

Every function takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import language, licences, linededup, mixing, packing, quality, repeats, simhash, topk, urls, whitening

#: Hosts and paths whose pages are known to be wanted or not.
URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int):
    """A document's fold, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, on components times 1024."""
    vectors = topk.quantise(_table(spark, root, "embeddings"), "vec_id", "embedding")
    return topk.search(vectors, vectors.where(F.col("id") % 100 == 0), k=10)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two of three folds; ``held_out`` marks the third."""
    docs = _table(spark, root, "documents")
    held_out = _fold(3) == 1
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL."""
    return urls.judge(_table(spark, root, "pages"), URL_RULES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with weights 1, 2 and 3 in turn takes from every document."""
    return mixing.mix(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels; ``held_out`` marks the fifth."""
    docs, held_out = _table(spark, root, "documents"), _fold(5) == 0
    model = quality.fit(docs.where(~held_out), _table(spark, root, "labels").where(~held_out))
    predicted = (F.col("score") >= quality.CUT_SCORE).cast("int")
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens; TOKENIZER_DIR names the vocabulary's folder."""
    return packing.pack(_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"], 1024)


def licence_findings(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan(_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the lines that an earlier document has too."""
    return linededup.drop_repeated_lines(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, max_bits=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding, on components times 1024 moved up by 100,000."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    moved = F.transform("embedding", lambda x: F.try_add(F.floor(F.lit(1024.0) * x.cast("double")), F.lit(100_000)))
    vectors = _table(spark, root, "embeddings").where(finite).select(F.col("vec_id").alias("id"), moved.alias("vector"))
    deviation = F.col("deviation").try_cast("long").alias("deviation")
    return whitening.whiten(vectors, k=8).select(
        F.col("id").alias("vec_id"), "component", "n", deviation, "whitened", "explained", "identity_error"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when strings of 50 bytes that an earlier one has are cut out."""
    found = repeats.cut_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
